"""Passage-level deduplication using sliding sentence spans and word windows.

Each sentence starts one span: the shortest sequence of sentences long enough not to repeat by
chance. Span hashes are joined across the corpus, and a sentence is removed if any span covering it
occurred earlier. Duplicate detection shuffles only hashes.

A long passage may not contain such a span, so a word is also removed if a sufficiently long word
window covering it occurred earlier. Identical windows share an anchor, their n-gram with the
minimum hash (winnowing), so comparing only the windows around recurring anchors loses no recall.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    sort_array,
    when,
)

from ripplewatch.llm.documents import DOC_KEY, with_doc_key, join_decisions
from ripplewatch.llm.ragged import (
    lengths_to_bounds,
    pack,
    row_indices,
    row_sums,
    unpack,
)
from ripplewatch.llm.tasks import (
    iter_chunks,
    coalesce_to_cores,
    staging,
    materialize_narrow,
    make_struct_array,
)
from ripplewatch.llm.words import Words, is_white_space, window_hashes
from ripplewatch.operators.joins import salted_join
from ripplewatch.sources.storage import materialize

# The two columns form a 96-bit hash, wide enough to avoid collisions across trillions of spans.
_HASH_COLUMNS = ("hash", "check")
_DIGEST_DTYPE = np.dtype([("hash", "<i8"), ("check", "<i4"), ("unused", "<i4")])
_SENTENCE_MARKS = list(b".!?")
_CLAUSE_MARKS = list(b",;:")
_CLOSERS = list(b"\"')]")
# Sentence terminators that need no trailing space: CJK, Devanagari and the Arabic question mark.
_MULTIBYTE_TERMINATORS = "。！？।؟"
_WORDS_PER_PAUSE = 8
# Anchor length affects how many windows are compared, but not the result.
_ANCHOR_WORDS = 16
_HASHED_SCHEMA = "number int, hash long, check int, is_echo boolean"
_REPARTITION_KEYS = (*DOC_KEY, "number")

# The source text index of each output row, and the output columns.
_ChunkResult = tuple[np.ndarray, dict[str, np.ndarray]]


@dataclass(frozen=True)
class Sentences:
    """Sentence segmentation of a batch of texts, with the span that starts at each sentence.

    ``span_stops`` is the exclusive end sentence of each span, or -1 if the text ends too early.
    ``word_bounds`` and ``text_words`` are the word offsets of sentences and texts respectively.
    ``starts`` and ``ends`` are each word's byte offsets, and ``ends_line`` flags line-final words.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ends_line: np.ndarray
    span_stops: np.ndarray
    word_bounds: np.ndarray
    text_words: np.ndarray
    word_hashes: np.ndarray

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each ``[start, stop)`` range of words."""
        words = memoryview(self.word_hashes)
        ranges = zip(starts.tolist(), stops.tolist(), strict=True)
        digests = b"".join(
            [xxhash.xxh3_128_digest(words[start:stop]) for start, stop in ranges]
        )
        return np.frombuffer(digests, _DIGEST_DTYPE)


def _find_multibyte_terminator_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions directly after any of ``_MULTIBYTE_TERMINATORS``."""
    after_terminator = np.zeros(len(data) + 1, bool)
    for terminator in _MULTIBYTE_TERMINATORS:
        pattern = np.frombuffer(terminator.encode(), np.uint8)
        candidates = np.flatnonzero(
            data[: max(len(data) - len(pattern) + 1, 0)] == pattern[0]
        )
        matches = (data[candidates[:, None] + np.arange(len(pattern))] == pattern).all(
            axis=1
        )
        after_terminator[candidates[matches] + len(pattern)] = True
    return after_terminator


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` values, indexed by window start."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    start_counts, stop_counts = (
        np.bincount(edges, minlength=size + 1) for edges in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


@dataclass(frozen=True)
class SpanRule:
    """Settings for sentence segmentation and duplicate passage matching.

    A span has at least ``min_sentences`` sentences and ``min_words`` words. A sentence ends at a
    line break, or at a period, question mark or exclamation mark followed by whitespace. Sentences
    longer than ``run_on_words`` words are split further, after commas and after words selected by
    hash. Span comparison ignores the whitespace between words. A duplicate passage of at least
    ``passage_words`` words is removed in full, regardless of sentence and line boundaries.
    """

    min_sentences: int = 2
    min_words: int = 25
    run_on_words: int = 24
    passage_words: int = 51

    def sentences(self, texts: pa.Array) -> Sentences:
        data, text_bounds = unpack(texts)
        in_word = np.concatenate([[False], ~is_white_space(data), [False]])
        after_terminator = _find_multibyte_terminator_ends(data)
        is_edge = (in_word[:-1] != in_word[1:]) | after_terminator
        is_edge[text_bounds] = True
        starts = np.flatnonzero(is_edge & in_word[1:])
        ends = np.flatnonzero(is_edge & in_word[:-1])
        flat_words = pack(
            data[in_word[1:-1]], lengths_to_bounds(ends - starts), pa.string()
        )
        words = Words.of(flat_words, np.searchsorted(starts, text_bounds))
        hashes = words.hashes()

        last_bytes = data[ends - 1]
        last_bytes = np.where(
            np.isin(last_bytes, _CLOSERS),
            data[np.maximum(ends - 2, starts)],
            last_bytes,
        )
        ends_line = np.zeros(len(starts) + 1, bool)
        ends_line[np.searchsorted(starts, np.flatnonzero(data == ord("\n")))] = True
        ends_line[words.bounds] = True
        ends_line = ends_line[1:]
        ends_sentence = (
            ends_line | np.isin(last_bytes, _SENTENCE_MARKS) | after_terminator[ends]
        )
        lengths = np.diff(np.flatnonzero(ends_sentence), prepend=-1)
        is_split_point = np.isin(last_bytes, _CLAUSE_MARKS) | (
            hashes % _WORDS_PER_PAUSE == 0
        )
        ends_sentence |= is_split_point & np.repeat(
            lengths > self.run_on_words, lengths
        )

        last_words = np.flatnonzero(ends_sentence)
        word_bounds = np.append(0, last_words + 1)
        bounds = np.searchsorted(word_bounds, words.bounds)
        span_stops = np.maximum(
            np.searchsorted(word_bounds, word_bounds[:-1] + self.min_words),
            np.arange(len(last_words)) + self.min_sentences,
        )
        span_stops[span_stops > np.repeat(bounds[1:], np.diff(bounds))] = -1
        return Sentences(
            bounds=bounds,
            starts=starts,
            ends=ends,
            ends_line=ends_line,
            span_stops=span_stops,
            word_bounds=word_bounds,
            text_words=words.bounds,
            word_hashes=hashes,
        )

    @property
    def anchor_reach(self) -> int:
        """Maximum offset, in words, from the start of a window to the start of its anchor."""
        return max(self.passage_words - _ANCHOR_WORDS, 0)

    def starts_window(self, sentences: Sentences) -> np.ndarray:
        """Return a mask of the words that start a full ``passage_words`` window in their text."""
        stops = np.repeat(sentences.text_words[1:], np.diff(sentences.text_words))
        return np.arange(len(stops)) + self.passage_words <= stops

    def anchors(self, sentences: Sentences) -> np.ndarray:
        """Return the word indices that start a window's minimum-hash n-gram, including ties."""
        max_offset = self.anchor_reach
        ngram_hashes = window_hashes(
            sentences.word_hashes, self.passage_words - max_offset
        ) | np.uint64(1)
        if len(ngram_hashes) <= max_offset:
            return np.zeros(0, np.int64)
        min_hashes = _sliding_extreme(np.minimum, ngram_hashes, max_offset + 1)
        min_hashes = min_hashes * self.starts_window(sentences)[: len(min_hashes)]
        return np.flatnonzero(
            _sliding_extreme(np.maximum, np.pad(min_hashes, max_offset), max_offset + 1)
            == ngram_hashes
        )


def _flatten_run_endpoints(runs: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Convert :func:`_collect_runs` output to batch-level first and last indices of each run."""
    lengths = runs.value_lengths().fill_null(0).to_numpy()
    return (
        (runs.flatten().to_numpy() + np.repeat(bounds[:-1], lengths)).reshape(-1, 2).T
    )


def _build_hash_columns(
    starts: np.ndarray, bounds: np.ndarray, digests: np.ndarray
) -> _ChunkResult:
    """Build each span's or window's index in its text, hash, and within-text duplicate flag."""
    text_indices = row_indices(bounds)[starts]
    order = np.lexsort((digests["hash"], text_indices))
    is_local_duplicate = np.zeros(len(starts), bool)
    is_local_duplicate[order[1:]] = (
        np.diff(digests["hash"][order]) | np.diff(text_indices[order])
    ) == 0
    return text_indices, (
        {"number": (starts - bounds[text_indices]).astype(np.int32)}
        | {name: np.ascontiguousarray(digests[name]) for name in _HASH_COLUMNS}
        | {"is_echo": is_local_duplicate}
    )


def _map_sentence_chunks(
    df: DataFrame, rule: SpanRule, chunk_fn: Callable, schema: str
) -> DataFrame:
    """Apply ``chunk_fn`` to each chunk's sentences and rows, and add the document key columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_chunks(batch["text"]):
                text_indices, columns = chunk_fn(
                    rule.sentences(texts), batch[row_slice]
                )
                keys = {
                    name: batch[name][row_slice].take(text_indices) for name in DOC_KEY
                }
                yield pa.record_batch(keys | columns)

    return df.mapInArrow(process_batches, f"place long, text_hash long, {schema}")


def _hash_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one hashed row per sentence span, indexed by its first sentence."""

    def hash_chunk(sentences: Sentences, _: pa.RecordBatch) -> _ChunkResult:
        span_starts = np.flatnonzero(sentences.span_stops >= 0)
        starts, stops = sentences.word_bounds[
            [span_starts, sentences.span_stops[span_starts]]
        ]
        return _build_hash_columns(
            span_starts, sentences.bounds, sentences.digests(starts, stops)
        )

    return _map_sentence_chunks(
        with_doc_key(docs).select(*DOC_KEY, "text"), rule, hash_chunk, _HASHED_SCHEMA
    )


def _find_recurring_anchors(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the ``anchors`` that recur in the corpus, for each document that has any."""

    def hash_chunk(sentences: Sentences, _: pa.RecordBatch) -> _ChunkResult:
        anchors = rule.anchors(sentences)
        bounds = np.searchsorted(anchors, sentences.text_words)
        text_indices = row_indices(bounds)
        anchor_indices = (np.arange(len(anchors)) - bounds[text_indices]).astype(
            np.int32
        )
        digests = sentences.digests(
            anchors, anchors + rule.passage_words - rule.anchor_reach
        )
        return text_indices, {
            "number": anchor_indices,
            "hash": np.ascontiguousarray(digests["hash"]),
        }

    with staging(docs.sparkSession) as persist:
        texts = with_doc_key(docs).select(*DOC_KEY, "text")
        anchors = materialize(
            _map_sentence_chunks(texts, rule, hash_chunk, "number int, hash long")
        )
        duplicate_hashes = materialize_narrow(
            anchors.groupBy("hash").count().where("count > 1")
        )
        recurring = salted_join(
            anchors,
            duplicate_hashes.drop("count"),
            ["hash"],
            _REPARTITION_KEYS,
            loads=duplicate_hashes,
        )
        return persist(_collect_runs(recurring, "anchors"))


def _hash_windows(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one hashed row per window containing a recurring anchor, indexed by its first word."""

    def hash_chunk(sentences: Sentences, batch: pa.RecordBatch) -> _ChunkResult:
        anchors = rule.anchors(sentences)
        is_window_start = rule.starts_window(sentences)
        bounds = np.searchsorted(anchors, sentences.text_words)
        first_anchors, last_anchors = anchors[
            _flatten_run_endpoints(batch["anchors"], bounds)
        ]
        near_anchor = _coverage_mask(
            np.maximum(first_anchors - rule.anchor_reach, 0),
            last_anchors + 1,
            len(is_window_start),
        )
        starts = np.flatnonzero(near_anchor & is_window_start)
        digests = sentences.digests(starts, starts + rule.passage_words)
        return _build_hash_columns(starts, sentences.text_words, digests)

    candidates = join_decisions(docs, _find_recurring_anchors(docs, rule), "inner")
    return _map_sentence_chunks(
        candidates.select(*DOC_KEY, "text", "anchors"), rule, hash_chunk, _HASHED_SCHEMA
    )


def _collect_runs(df: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's ``number`` values as runs of consecutive integers.

    The values are mostly consecutive, so only the first and last of each run are stored.
    """
    sorted_numbers = sort_array(collect_set("number")).alias("numbers")
    run_starts = (
        "filter(numbers, (number, no) -> NOT get(numbers, no - 1) <=> number - 1)"
    )
    run_ends = (
        "filter(numbers, (number, no) -> NOT get(numbers, no + 1) <=> number + 1)"
    )
    runs = f"sort_array(concat({run_starts}, {run_ends})) AS {output_col}"
    return coalesce_to_cores(
        df.groupBy(*DOC_KEY).agg(sorted_numbers).selectExpr(*DOC_KEY, runs)
    )


def _find_duplicate_runs(hashed: DataFrame, output_col: str) -> DataFrame:
    """Return duplicate spans or windows per affected document, encoded by :func:`_collect_runs`."""
    with staging(hashed.sparkSession) as persist:
        hashed = materialize(hashed)
        first_in_doc = hashed.where("NOT is_echo")
        duplicate_hashes = materialize(
            first_in_doc.groupBy(*_HASH_COLUMNS)
            .agg(F.min("place").alias("first_place"), count("*").alias("count"))
            .where("count > 1")
        )
        matches = salted_join(
            first_in_doc,
            duplicate_hashes.drop("count"),
            _HASH_COLUMNS,
            DOC_KEY,
            loads=duplicate_hashes,
        )
        cross_doc_duplicates = matches.where("place > first_place").select(
            *DOC_KEY, "number"
        )
        within_doc_duplicates = hashed.where("is_echo").select(*DOC_KEY, "number")
        return persist(
            _collect_runs(cross_doc_duplicates.union(within_doc_duplicates), output_col)
        )


def _find_repeats(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the duplicate ``spans`` and ``windows`` for each document that has any."""
    with staging(docs.sparkSession) as persist:
        spans = _find_duplicate_runs(_hash_spans(docs, rule), "spans")
        windows = _find_duplicate_runs(_hash_windows(docs, rule), "windows")
        return persist(coalesce_to_cores(spans.join(windows, list(DOC_KEY), "full")))


def _remove_byte_ranges(
    data: bytes, start: int, stop: int, byte_ranges: list[tuple[int, int]]
) -> bytes:
    edges = [start, *(edge for byte_range in byte_ranges for edge in byte_range), stop]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _cut(
    texts: pa.Array, spans: pa.Array, windows: pa.Array, rule: SpanRule
) -> pa.Array:
    """Remove the given spans and windows from each text and count the affected sentences.

    The returned ``text`` is null where nothing was removed.
    """
    sentences = rule.sentences(texts)
    data, text_bounds = unpack(texts)
    data = data.tobytes()
    first_spans, last_spans = _flatten_run_endpoints(spans, sentences.bounds)
    first_windows, last_windows = _flatten_run_endpoints(windows, sentences.text_words)
    span_stops = sentences.word_bounds[sentences.span_stops[last_spans]]
    is_removed = _coverage_mask(
        np.append(sentences.word_bounds[first_spans], first_windows),
        np.append(span_stops, last_windows + rule.passage_words),
        len(sentences.starts),
    )
    n_removed = row_sums(
        row_sums(is_removed, sentences.word_bounds) > 0, sentences.bounds
    )
    deduped_texts = [None] * len(texts)
    for row in np.flatnonzero(n_removed):
        text_start, text_stop = sentences.text_words[row : row + 2]
        edges = np.flatnonzero(
            np.diff(is_removed[text_start:text_stop], prepend=False, append=False)
        )
        byte_ranges = []
        for start, stop in text_start + edges.reshape(-1, 2):
            # Keep the whitespace on one side of the removed range, preferring a line break.
            if start == text_start:
                resume_offset = (
                    sentences.starts[stop] if stop < text_stop else text_bounds[row + 1]
                )
                byte_ranges.append((text_bounds[row], resume_offset))
            elif sentences.ends_line[stop - 1]:
                byte_ranges.append(
                    (sentences.ends[start - 1], sentences.ends[stop - 1])
                )
            else:
                byte_ranges.append((sentences.starts[start], sentences.starts[stop]))
        deduped_texts[row] = _remove_byte_ranges(
            data, *text_bounds[row : row + 2], byte_ranges
        )
    return make_struct_array(
        text=pa.array(deduped_texts, pa.string()), n_removed=n_removed
    )


def remove_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), count_as: str | None = None
) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving all rows and columns of ``docs``.

    The retained occurrence of a span is the earliest one in the document with the smallest
    ``doc_id``, with nulls last. Rows with the same id tie and are not deduplicated against each
    other. Texts without duplicates, including null and empty ones, are unchanged. A fully
    duplicated text becomes empty unless it is too short to contain a span or a window. If given,
    ``count_as`` names a column to add or replace with the number of fully or partially removed
    sentences. Empty input produces empty output.
    """

    def dedup_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans, windows in batches:
            for row_slice, chunk in iter_chunks(texts):
                yield _cut(chunk, spans[row_slice], windows[row_slice], rule)

    affected_text = when(
        coalesce("spans", "windows").isNotNull(), col("text")
    ).otherwise("")
    dedup_udf = arrow_udf(
        dedup_batches, "text string, n_removed long"
    ).asNondeterministic()
    df = join_decisions(docs, _find_repeats(docs, rule))
    df = df.select("doc", dedup_udf(affected_text, "spans", "windows").alias("cut"))
    doc = col("doc").withField("text", coalesce("cut.text", "doc.text"))
    if count_as:
        doc = doc.withField(count_as, col("cut.n_removed"))
    return df.select(doc.alias("doc")).select("doc.*")
