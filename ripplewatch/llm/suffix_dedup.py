"""Exact substring deduplication using suffix arrays.

A single suffix array of the corpus would not fit in memory, and only suffixes that share a full
window need to be compared. Texts are therefore split into pieces by :mod:`.anchors`, and a separate
suffix array is built for each *bucket*, the set of pieces with the same anchor. Identical windows
are adjacent in that suffix array.

* A piece with a unique anchor cannot contain a repeat, so its bytes are never shuffled.
* Identical pieces are deduplicated before bucketing and carry their occurrence count.
* Oversized buckets are split recursively with longer anchors. At the last level the anchor is the
  whole window, so every bucket has a bounded size and no window is missed.

To mitigate skew, each occurrence of a piece is assigned a *salt* that is part of the join key.
Per-anchor and per-piece results are replicated only to the salts they occur with, so a hot key is
spread across all tasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.llm.anchors import split_at_anchors
from ripplewatch.llm.documents import DOC_KEY, with_doc_key
from ripplewatch.llm.ragged import (
    to_list_array,
    lengths_to_bounds,
    pack,
    concat_ranges,
    row_indices,
    row_sums,
    run_bounds,
    slices,
    unpack,
)
from ripplewatch.llm.suffix_array import build_suffix_arrays
from ripplewatch.llm.tasks import iter_chunks, staging, make_struct_array
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.ordering import TIE_BREAK
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.sources.storage import materialize

MIN_REPEAT_BYTES = 200
# Bytes of bucket data to suffix-sort at a time. Sorting uses about 100 times as much memory.
_SORT_BYTES = 2**19
# Bytes of bucket data to buffer before grouping similarly sized buckets into sort batches.
_GATHER_BYTES = 2**24
_COMPARE_BATCH_SIZE = 2**12
_MAX_CONTINUATION_BYTES = 3

# A piece is identified by a 128-bit hash of its bytes.
_PIECE_KEY = ("piece_high", "piece_low")
_PIECE_SCHEMA = (
    "place long, text_hash long, copies long, start int, length int, anchor long, recurs boolean,"
    " piece_high long, piece_low long"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
# ``windows`` is set for searched pieces, and ``bytes`` for pieces in oversized buckets.
_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_PIECE_KEY, "copies"), pa.int64()),
        "windows": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "bytes": pa.binary(),
    }
)


@dataclass(frozen=True)
class RepeatFinder:
    """Finds windows of ``length`` bytes that occur at more than one position in a corpus."""

    length: int = MIN_REPEAT_BYTES
    max_bucket_bytes: int = 2**14

    def __post_init__(self):
        if not 1 <= self.length <= 2**16:
            raise ValueError("length must be between 1 and 65,536 bytes")

    @property
    def anchor_lengths(self) -> list[int]:
        """Anchor length per recursion level. Shorter gives fewer pieces, longer smaller buckets."""
        return sorted(
            {-(-self.length // 3), self.length - self.length // 8, self.length}
        )

    def repeats(
        self, texts: DataFrame, anchor_lengths: Sequence[int] = ()
    ) -> DataFrame:
        """Return ``windows``, the sorted ranges of repeat start offsets, for each text that has any.

        ``texts`` must have the ``DOC_KEY`` columns, ``bytes``, and ``copies``, the number of
        occurrences that each row represents.
        """
        anchor_length, *remaining_lengths = anchor_lengths or self.anchor_lengths
        with staging(texts.sparkSession) as keep_result:
            occurrences = self._shared_cuts(texts, anchor_length)
            source_aggs = {
                name: f"first({name})"
                for name in (*DOC_KEY, "start", "length", "anchor")
            }
            piece_aggs = aliased_columns(
                salts="collect_set(salt)", copies="sum(copies)", **source_aggs
            )
            pieces = materialize(occurrences.groupBy(*_PIECE_KEY).agg(*piece_aggs))
            matches = self._search(pieces, texts, remaining_lengths)
            matched_pieces = pieces.selectExpr(*_PIECE_KEY, "salts").join(
                matches, list(_PIECE_KEY)
            )
            salted_matches = matched_pieces.selectExpr(
                *_PIECE_KEY, "windows", "explode(salts) AS salt"
            )
            endpoint_aggs = aliased_columns(
                starts="collect_set(start + found.start)",
                ends="collect_set(start + found.end)",
            )
            return keep_result(
                occurrences.join(salted_matches, [*_PIECE_KEY, "salt"])
                .selectExpr(*DOC_KEY, "start", "explode(windows) AS found")
                .groupBy(*DOC_KEY)
                .agg(*endpoint_aggs)
                # Merge adjacent ranges by dropping their shared endpoints.
                .selectExpr(
                    *DOC_KEY,
                    "sort_array(array_except(starts, ends)) AS start",
                    "sort_array(array_except(ends, starts)) AS end",
                )
                .select(*DOC_KEY, arrays_zip("start", "end").alias("windows"))
            )

    def _shared_cuts(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the positions of the pieces whose anchor occurs more than once."""
        window_size = self.length

        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, chunk in iter_chunks(batch["bytes"]):
                    yield _build_piece_batch(
                        batch[rows], chunk, window_size, anchor_length
                    )

        salt = f"int(pmod(xxhash64({TIE_BREAK}), {get_shuffle_partitions(texts.sparkSession)}))"
        with staging(texts.sparkSession) as keep_result:
            occurrences = materialize(
                derive(texts.mapInArrow(split_texts, _PIECE_SCHEMA), salt=salt)
            )
            counts = occurrences.groupBy("anchor", "salt").agg(
                *aliased_columns(n="sum(copies + int(recurs))")
            )
            shared_anchors = (
                derive(counts, n="sum(n) OVER (PARTITION BY anchor)")
                .where("n > 1")
                .drop("n")
            )
            return keep_result(
                occurrences.join(materialize(shared_anchors), ["anchor", "salt"])
            )

    def _search(
        self, pieces: DataFrame, texts: DataFrame, remaining_lengths: Sequence[int]
    ) -> DataFrame:
        """Return the repeated ``windows`` of each distinct piece that has any."""
        window_size = self.length

        def search_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_bucket(batches):
                if len(deferred := batch.filter(batch["is_crowded"])):
                    yield _build_result_batch(deferred, bytes=deferred["bytes"])
                for group in _batch_buckets_by_size(
                    batch.filter(pc.invert(batch["is_crowded"]))
                ):
                    windows = find_repeated_windows(
                        group["bytes"], group["bucket"], group["copies"], window_size
                    )
                    has_repeats = pc.greater(windows.value_lengths(), 0)
                    yield _build_result_batch(group, windows=windows).filter(
                        has_repeats
                    )

        sizes = pieces.groupBy("anchor").agg(F.sum("length").alias("bucket_bytes"))
        is_oversized = (col("bucket_bytes") > self.max_bucket_bytes) & bool(
            remaining_lengths
        )
        bucketed_pieces = derive(
            lookup_join(
                pieces,
                materialize(sizes.where(is_oversized)),
                ["anchor"],
                _PIECE_KEY,
                "left",
            ),
            is_crowded="bucket_bytes IS NOT NULL",
            # Pieces of oversized buckets are only passed through, so they can go to any partition.
            bucket="nvl2(bucket_bytes, piece_high, anchor)",
        )
        buckets = (
            _with_piece_bytes(bucketed_pieces, texts).repartition("bucket").distinct()
        )
        buckets = buckets.sortWithinPartitions("bucket")
        results = materialize(
            buckets.mapInArrow(search_buckets, from_arrow_schema(_RESULT_SCHEMA))
        )
        matches = results.where("bytes IS NULL").select(*_PIECE_KEY, "windows")
        oversized = results.where("bytes IS NOT NULL").select(
            *_PIECE_KEY, "copies", "bytes"
        )
        if oversized.count() == 0:
            return matches
        return matches.union(
            self.repeats(oversized.toDF(*DOC_KEY, "copies", "bytes"), remaining_lengths)
        )


def _join_positions(texts: DataFrame, positions: DataFrame, how: str) -> DataFrame:
    """Join texts to ``positions``, which has at most one row per ``DOC_KEY``.

    ``positions`` grows with the corpus, so it is never broadcast. A shuffle hash join streams the
    texts without sorting them. Only identical rows share a join key and salting cannot separate
    them, so heavy duplication is left to Spark's skew join handling.
    """
    return texts.join(positions.hint("shuffle_hash"), list(DOC_KEY), how)


def _build_result_batch(pieces: pa.RecordBatch, **arrays: pa.Array) -> pa.RecordBatch:
    arrays |= {name: pieces[name] for name in (*_PIECE_KEY, "copies")}
    columns = [
        arrays.get(field.name, pa.nulls(len(pieces), field.type))
        for field in _RESULT_SCHEMA
    ]
    return pa.record_batch(columns, _RESULT_SCHEMA)


def _build_piece_batch(
    batch: pa.RecordBatch, texts: pa.Array, window_size: int, anchor_length: int
) -> pa.RecordBatch:
    data, bounds = unpack(texts)
    starts, lengths, anchors, recurs = split_at_anchors(
        data, bounds, window_size, anchor_length
    )
    rows = np.searchsorted(bounds, starts, "right") - 1
    buffer = data.tobytes()
    digest = xxhash.xxh3_128_digest
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    hash_halves = np.frombuffer(
        b"".join([digest(buffer[start:end]) for start, end in spans]), np.int64
    )
    columns = {
        **{name: batch[name].take(rows) for name in (*DOC_KEY, "copies")},
        "start": (starts - bounds[rows]).astype(np.int32),
        "length": lengths.astype(np.int32),
        "anchor": anchors,
        "recurs": recurs,
        **dict(zip(_PIECE_KEY, (hash_halves[0::2], hash_halves[1::2]))),
    }
    return pa.record_batch(columns)


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each piece with its ``bytes``, extracted from one of its occurrences."""
    piece_cols = (*_PIECE_KEY, "bucket", "is_crowded", "copies")

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            # Deduplicate rows within the task so that their pieces are extracted only once.
            keys = zip(*(batch[name].to_pylist() for name in DOC_KEY))
            row_by_key = {key: i for i, key in enumerate(keys)}
            batch = batch.take(
                np.array([i for key, i in row_by_key.items() if key not in seen], int)
            )
            seen.update(row_by_key)
            data, bounds = unpack(batch["bytes"].cast(pa.binary()))
            piece_batch = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
            starts, lengths = (
                bounds[rows] + piece_batch["start"].to_numpy(),
                piece_batch["length"].to_numpy(),
            )
            buffer, ends = data.tobytes(), starts + lengths
            for chunk in slices(lengths, _GATHER_BYTES):
                piece_bytes = [
                    buffer[a:b]
                    for a, b in zip(starts[chunk].tolist(), ends[chunk].tolist())
                ]
                yield piece_batch[chunk].select(piece_cols).append_column(
                    "bytes", pa.array(piece_bytes)
                )

    piece_list = collect_list(struct(*piece_cols, "start", "length")).alias("wanted")
    pieces_by_text = materialize(pieces.groupBy(*DOC_KEY).agg(piece_list))
    sources = _join_positions(texts, pieces_by_text, "inner").select(
        *DOC_KEY, "bytes", "wanted"
    )
    piece_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in pieces.select(*piece_cols).dtypes
    )
    return sources.mapInArrow(extract_pieces, f"{piece_schema}, bytes binary")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine rows sorted by bucket into large batches without splitting any bucket."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(buffered.nbytes for buffered in pending) >= _GATHER_BYTES:
            combined = pa.concat_batches(pending)
            last_bucket_start = run_bounds(combined["bucket"].to_numpy())[-2]
            yield combined[:last_bucket_start]
            pending = [combined[last_bucket_start:]]
    if pending:
        yield pa.concat_batches(pending)


def _batch_buckets_by_size(buckets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Batch buckets by size, since a batch takes as many sort steps as its largest bucket needs."""
    bounds = run_bounds(buckets["bucket"].to_numpy())
    sizes = row_sums(pc.binary_length(buckets["bytes"]).to_numpy(), bounds)
    size_order = sizes.argsort()
    n_pieces = np.diff(bounds)
    for group in slices(sizes[size_order], _SORT_BYTES):
        yield buckets.take(
            concat_ranges(bounds[size_order[group]], n_pieces[size_order[group]])
        )


def find_repeated_windows(
    pieces: pa.Array, buckets: pa.Array, copies: pa.Array, window_size: int
) -> pa.ListArray:
    """Return each piece's start offset ranges of windows that occur more than once in its bucket.

    A bucket's pieces must be contiguous and each at least one window long. They are suffix-sorted
    as a single text.
    """
    data, bounds = unpack(pieces.cast(pa.binary()))
    piece_indices = row_indices(bounds)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(bounds[:-1], np.diff(bounds) - window_size + 1)] = (
        True
    )
    suffixes = build_suffix_arrays(data, bounds[run_bounds(buckets.to_numpy())])
    suffixes = suffixes[is_window_start[suffixes]]

    windows = np.ndarray(
        len(data) - window_size + 1, f"S{window_size}", data, strides=1
    )
    is_boundary = np.ones(len(suffixes) + 1, bool)
    for offset in range(0, len(suffixes) - 1, _COMPARE_BATCH_SIZE):
        chunk = windows[suffixes[offset : offset + _COMPARE_BATCH_SIZE + 1]]
        is_boundary[offset + 1 : offset + len(chunk)] = chunk[1:] != chunk[:-1]
    group_bounds = is_boundary.nonzero()[0]
    n_occurrences = row_sums(copies.to_numpy()[piece_indices[suffixes]], group_bounds)

    repeat_starts = np.sort(suffixes[(n_occurrences > 1).repeat(np.diff(group_bounds))])
    return _merge_ranges(
        repeat_starts, repeat_starts + 1, piece_indices[repeat_starts], bounds
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, bounds: np.ndarray
):
    """Merge overlapping or adjacent ranges into row-relative spans, one list per row.

    The input ranges are offsets into the flat buffer and must be sorted by start.
    """
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    group_bounds = is_boundary.nonzero()[0]
    rows = rows[group_bounds[:-1]]
    spans = make_struct_array(
        start=(starts[group_bounds[:-1]] - bounds[rows]).astype(np.int32),
        end=(max_ends[group_bounds[1:] - 1] - bounds[rows]).astype(np.int32),
    )
    return to_list_array(spans, np.searchsorted(rows, np.arange(len(bounds))))


def _flatten_spans(
    spans: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's start and end as offsets into the flat buffer, and its row index."""
    rows = row_indices(
        lengths_to_bounds(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    starts, ends = (
        bounds[rows] + offsets.to_numpy() for offsets in spans.flatten().flatten()
    )
    return starts, ends, rows


def _snap_to_char_boundary(
    offsets: np.ndarray, data: np.ndarray, limits: np.ndarray, step: int
):
    """Move each offset by ``step`` to a UTF-8 character boundary, stopping at its text's limit."""
    for _ in range(_MAX_CONTINUATION_BYTES):
        offsets = offsets + step * (
            (offsets != limits) & (data.take(offsets, mode="clip") >> 6 == 0b10)
        )
    return offsets


def remove_repeated_bytes(
    docs: DataFrame,
    finder: RepeatFinder = RepeatFinder(),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of ``finder.length`` bytes that occurs more than once.

    All rows and columns are preserved, and two columns are added or overwritten: ``removed`` lists
    the maximal removed spans (``start`` and ``end`` as UTF-8 byte offsets), and ``kept`` holds the
    remaining bytes. ``kept`` is binary because a span may split a multi-byte character. With
    ``whole_characters``, the rest of that character is removed too.

    All occurrences are removed, including the first, even if they overlap or are in the same text.
    Substrings never cross text boundaries and are matched against the original input. Null text is
    treated as empty, and texts shorter than ``finder.length`` are unchanged. Duplicate rows count
    as separate occurrences, so all of them are emptied. IDs may be null or duplicated. Long texts
    are scanned in slices. Empty input produces empty output.
    """
    window_tail_bytes = finder.length - 1

    def remove_spans(texts: pa.Array, windows: pa.Array) -> pa.Array:
        data, bounds = unpack(texts.cast(pa.binary()))
        starts, ends, rows = _flatten_spans(windows, bounds)
        ends += window_tail_bytes
        if whole_characters:
            starts = _snap_to_char_boundary(starts, data, bounds[rows], step=-1)
            ends = _snap_to_char_boundary(ends, data, bounds[rows + 1], step=1)
        removed = _merge_ranges(starts, ends, rows, bounds)
        starts, ends, rows = _flatten_spans(removed, bounds)
        segment_bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = (np.arange(len(segment_bounds) - 1) % 2 == 0).repeat(
            np.diff(segment_bounds)
        )
        n_removed_before = lengths_to_bounds(ends - starts)[removed.offsets.to_numpy()]
        return make_struct_array(
            removed=removed, kept=pack(data[keep_mask], bounds - n_removed_before)
        )

    text_bytes = coalesce(col("doc.text").cast("string"), lit("")).cast("binary")
    texts = with_doc_key(docs).select(
        *DOC_KEY, expr("1L AS copies"), text_bytes.alias("bytes")
    )
    result = arrow_udf(remove_spans, f"removed {_SPANS_TYPE}, kept binary")(
        text_bytes, "windows"
    )
    joined = _join_positions(with_doc_key(docs), finder.repeats(texts), "left").select(
        "doc", result.alias("cut")
    )
    doc = col("doc").withField("removed", col("cut.removed"))
    return joined.select(doc.withField("kept", col("cut.kept")).alias("doc")).select(
        "doc.*"
    )


def remove_repeated_text(
    docs: DataFrame, finder: RepeatFinder = RepeatFinder()
) -> DataFrame:
    """Apply :func:`remove_repeated_bytes` to ``text``, keeping only intact characters.

    All rows are preserved and only ``text`` changes. Null text stays null.
    """
    wrapped = docs.select(struct("*").alias("row"), "doc_id", "text")
    deduplicated = remove_repeated_bytes(wrapped, finder, whole_characters=True)
    row = col("row").withField("text", expr("nvl2(text, string(kept), NULL)"))
    return deduplicated.select(row.alias("row")).select("row.*")
