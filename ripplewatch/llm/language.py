"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions
and are bit-sliced, so each slot is a bitmask over the languages, and the AND of an n-gram's slots
gives all languages that contain it. A text is assigned the language with the highest hit rate,
after correcting for each filter's false positive rate.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if

from ripplewatch.llm.ragged import row_indices, row_sums, unpack
from ripplewatch.llm.tasks import (
    apply_in_chunks,
    iter_chunks,
    cache_per_worker,
    staging,
    materialize_narrow,
    make_struct_array,
    text_or_empty,
)
from ripplewatch.llm.words import GOLDEN_GAMMA, Words, character_mask, mix64
from ripplewatch.session import create_local_dataframe

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
N_HASH_FUNCTIONS = 3
MAX_LANGUAGES = 1024
MIN_SCORE = 0.25
# Minimum expected n-gram coverage on unseen text for a filter to rely on those n-gram lengths.
KNOWN_SHARE = 2 / 3
_MAX_PENDING_COUNTS = 1_000_000
# Each character starts several n-grams, so use a smaller chunk size than usual.
_CHUNK_BYTES = 3 * 2**19
_SLICE_BYTES = 2**20


def _iter_char_slices(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the lowercased, space-padded words in slices that overlap by one n-gram.

    Each slice is a tuple of its code points, their word indices, and its length without overlap.
    """
    data, bounds = unpack(
        pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    )
    for start in range(0, len(data), _SLICE_BYTES):
        encoded = data[start : start + _SLICE_BYTES + 4 * MAX_NGRAM_LENGTH]
        # Decoding only drops characters split at a boundary, and another slice has them in full.
        code_points = np.frombuffer(
            encoded.tobytes().decode(errors="ignore").encode("utf-32-le"), "<u4"
        )
        byte_offsets = (
            start + np.flatnonzero(encoded & 0xC0 != 0x80)[: len(code_points)]
        )
        word_ids = row_indices(np.searchsorted(byte_offsets, bounds))
        yield code_points.astype(np.intp), word_ids, np.searchsorted(
            byte_offsets, start + _SLICE_BYTES
        )


def _hash_ngrams(
    code_points: np.ndarray, word_ids: np.ndarray, n_starts: int
) -> Iterator[tuple]:
    """Yield a slice's n-gram hashes and their word indices for each n-gram length.

    N-grams are extracted from runs of letters and marks, padded with a space on each side.
    """
    is_letter = character_mask(
        code_points, lambda c: unicodedata.category(c)[0] in "LM"
    )
    char_hashes = mix64(np.where(is_letter, code_points, 1).astype(np.uint64))
    hashes, is_ngram = char_hashes, is_letter
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = hashes[:-1] * GOLDEN_GAMMA + char_hashes[length - 1 :]
        if length == 2:
            is_ngram = is_letter[:-1] | is_letter[1:]
        elif length > 2:
            is_ngram = is_ngram[:-1] & is_letter[length - 2 : -1]
        starts = np.flatnonzero(is_ngram[:n_starts])
        yield hashes[starts], word_ids[starts]


def _hash_to_slots(ngram_hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' Bloom filter slots for each hash function, using double hashing."""
    base = ngram_hashes.view(np.int64) >> 40
    step = (ngram_hashes.view(np.int64) >> 16) | 1
    return ((base + probe * step) & (n_slots - 1) for probe in range(N_HASH_FUNCTIONS))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram occurrences per language, pre-aggregating within each batch."""

    def merge_counts(
        tables: list[pa.Table], language: pa.Scalar
    ) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("gram", use_threads=False)
        sums = grouped.aggregate([("length", "min"), ("n", "sum")])
        columns = [pa.repeat(language, len(sums)), *sums.columns]
        return pa.table(columns, ["lang", "gram", "length", "n"]).to_batches()

    def iter_partial_counts(words: Words) -> Iterator[pa.Table]:
        word_counts = np.bincount(words.codes)
        for char_slice in _iter_char_slices(words.vocabulary):
            for length, (hashes, word_ids) in enumerate(
                _hash_ngrams(*char_slice), start=1
            ):
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                n = np.bincount(
                    encoded.indices.to_numpy(), word_counts[word_ids]
                ).astype(np.int64)
                lengths = np.full(len(n), length, np.int8)
                yield pa.table({"gram": encoded.dictionary, "length": lengths, "n": n})

    for batch in batches:
        for language in batch["lang"].unique():
            pending = []
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, texts in iter_chunks(language_texts, _CHUNK_BYTES):
                for counts in iter_partial_counts(Words.split(texts)):
                    pending.append(counts)
                    if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                        yield from merge_counts(pending, language)
                        pending = []
            if pending:
                yield from merge_counts(pending, language)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``masks[i // 8, slot]`` holds that slot of the filter for ``languages[i]``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    known_shares: np.ndarray
    """Expected fraction of an unseen text's n-grams in the filter, by language and n-gram length."""

    @classmethod
    def from_bitmaps(cls, bitmaps: dict[str, tuple], n_slots: int) -> "LanguageFilters":
        """Build the filters from a mapping of language to ``(bitmap, known_shares)``."""
        languages = tuple(sorted(bitmaps))
        masks = np.zeros((-(-len(languages) // 8), n_slots), np.uint8)
        fp_rates = np.zeros(len(languages))
        known_shares = np.zeros((len(languages), MAX_NGRAM_LENGTH))
        for i, language in enumerate(languages):
            bitmap, known_shares[i] = bitmaps[language]
            bits = np.unpackbits(np.frombuffer(bitmap, np.uint8))
            masks[i // 8] |= bits << (i % 8)
            fp_rates[i] = bits.mean() ** N_HASH_FUNCTIONS
        return cls(languages, masks, fp_rates, known_shares)

    def telling_lengths(self, language_index: int) -> range:
        """Return a language's two longest n-gram lengths with enough coverage, or else unigrams.

        Short n-grams only identify the alphabet, which many languages share. But for scripts with
        thousands of characters, or with little training data, most long n-grams are unseen.
        """
        shares = self.known_shares[language_index]
        for max_length in range(MAX_NGRAM_LENGTH, 1, -1):
            if shares[max_length - 2 : max_length].mean() >= KNOWN_SHARE:
                return range(max_length - 1, max_length + 1)
        return range(1, 2)

    def _coverage(
        self, words: Words, lengths: list[range]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated n-gram coverage per language, and whether it has a letter."""
        n_slots = self.masks.shape[1]
        n_words = len(words.vocabulary)
        hits, ngram_counts = np.zeros((2, len(words.counts), len(self.languages)))
        has_letter = np.zeros(n_words, bool)
        required_lengths = set().union(*lengths)
        for code_points, word_ids, n_starts in _iter_char_slices(words.vocabulary):
            has_letter[word_ids[character_mask(code_points, str.isalpha)]] = True
            slots, bounds = {}, {}
            for n, (hashes, ngram_word_ids) in enumerate(
                _hash_ngrams(code_points, word_ids, n_starts), start=1
            ):
                if n in required_lengths:
                    slots[n] = [
                        slot.astype(np.int32)
                        for slot in _hash_to_slots(hashes, n_slots)
                    ]
                    bounds[n] = np.searchsorted(ngram_word_ids, np.arange(n_words + 1))
            totals = {
                ns: words.total(sum(np.diff(bounds[n]) for n in ns))
                for ns in set(lengths)
            }
            for byte_index, masks in enumerate(self.masks):
                matches = {
                    n: np.bitwise_and.reduce(list(map(masks.take, slots[n])))
                    for n in slots
                }
                for i in range(
                    8 * byte_index, min(8 * byte_index + 8, len(self.languages))
                ):
                    word_hits = sum(
                        row_sums(matches[n] >> i % 8 & 1, bounds[n]) for n in lengths[i]
                    )
                    hits[:, i] += words.total(word_hits)
                    ngram_counts[:, i] += totals[lengths[i]]
        fp_rates = self.false_positive_rates
        coverage = (hits / np.maximum(ngram_counts, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        return coverage, words.total(has_letter) > 0

    def predict(self, texts: pa.Array, telling_only: bool = False) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            lengths = [
                (
                    self.telling_lengths(i)
                    if telling_only
                    else range(1, MAX_NGRAM_LENGTH + 1)
                )
                for i in range(len(self.languages))
            ]
            coverage, has_letter = self._coverage(Words.split(texts), lengths)
            predictions[has_letter] = np.array(self.languages, object)[
                coverage[has_letter].argmax(axis=1)
            ]
            scores[has_letter] = coverage[has_letter].max(axis=1).clip(0, 1)
        return make_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def fit_language_filters(
    docs: DataFrame,
    min_share: float = 4e-6,
    min_ratio: float = 0.2,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Fit the filters on the ``text`` of all rows with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at
    least ``min_share``, which bounds the n-gram count, and at least ``min_ratio`` times its highest
    relative frequency in any language. This keeps quotations and mislabeled rows from saturating
    the filters as the corpus grows. Each filter has ``2 ** slot_bits`` slots. Raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` languages.
    """
    if not 3 <= slot_bits <= 24:
        raise ValueError("slot_bits must be between 3 and 24")
    spark, n_slots = docs.sparkSession, 2**slot_bits

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        for slot in _hash_to_slots(ngrams["gram"].to_numpy(), n_slots):
            bits[slot] = True
        known_shares = np.bincount(
            ngrams["length"], ngrams["known_share"], MAX_NGRAM_LENGTH + 1
        )[1:]
        bitmap = np.packbits(bits).tobytes()
        return pa.table(
            {"lang": ngrams["lang"][:1], "bitmap": [bitmap], "known": [known_shares]}
        )

    labeled_docs = docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    with staging(spark):
        schema = "lang string, gram long, length byte, n long"
        grouped = labeled_docs.mapInArrow(_count_ngrams, schema).groupBy(
            "lang", "length", "gram"
        )
        counts = materialize_narrow(grouped.agg(F.sum("n").alias("n")))
        totals = counts.groupBy("lang", "length").sum("n").orderBy("lang")
        totals = totals.take(MAX_LANGUAGES * MAX_NGRAM_LENGTH + 1)
        language_totals = Counter()
        for language, _, n in totals:
            language_totals[language] += n
        if len(language_totals) > MAX_LANGUAGES:
            raise ValueError(
                f"the lang column has more than {MAX_LANGUAGES} different values"
            )
        totals = [(*row, language_totals[row.lang]) for row in totals]
        totals = create_local_dataframe(
            spark, totals, "lang string, length byte, of_length long, total long"
        )
        bitmaps = (
            counts.join(broadcast(totals), ["lang", "length"])
            .withColumn("share", col("n") / col("total"))
            .where(col("share") >= min_share)
            .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
            .where(col("share") >= min_ratio * col("top_share"))
            # Leave-one-out estimate: an n-gram seen once would be unseen without its own text.
            .selectExpr(
                "lang", "gram", "length", "IF(n > 1, n / of_length, 0) AS known_share"
            )
            .groupBy("lang")
            .applyInArrow(
                build_bloom_filter, "lang string, bitmap binary, known array<double>"
            )
            .collect()
        )
    return LanguageFilters.from_bitmaps({row.lang: row[1:] for row in bitmaps}, n_slots)


def predict_language(
    spark: SparkSession,
    text: Column | str,
    filters: LanguageFilters,
    telling_only: bool = False,
) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, the text's n-gram coverage in that language.

    Each row is scored independently on its full text, and ties go to the first language by name.
    The result is ``und`` and 0 if the text is null or has no letters, or if ``filters`` has no
    languages. Long texts are processed in slices. With ``telling_only``, each language is scored
    only on the n-gram lengths from :meth:`LanguageFilters.telling_lengths`.
    """
    get_model = cache_per_worker(spark, LanguageFilters, *vars(filters).values())
    schema = "lang_pred string, score double"
    text = text_or_empty(text)
    return apply_in_chunks(
        lambda texts: get_model().predict(texts, telling_only),
        schema,
        text,
        _CHUNK_BYTES,
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` (> 0) in any language.

    Each language is scored on its discriminative n-gram lengths, so a known alphabet alone is not
    enough to pass, and languages with large alphabets are not dropped. Empty input stays empty.
    """
    return docs.where(_is_known_language(docs, filters, min_score))


def count_rejections_by_label(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Count all rows and those :func:`filter_known_languages` drops, per ``lang`` including null."""
    flagged = docs.select(
        "lang", _is_known_language(docs, filters, min_score).alias("is_known")
    )
    n_dropped = count_if(~col("is_known")).alias("n_dropped")
    return flagged.groupBy("lang").agg(count("*").alias("n_rows"), n_dropped)


def _is_known_language(
    docs: DataFrame, filters: LanguageFilters, min_score: float
) -> Column:
    return (
        predict_language(docs.sparkSession, "text", filters, telling_only=True)["score"]
        >= min_score
    )
