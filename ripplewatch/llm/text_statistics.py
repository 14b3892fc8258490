"""Vectorized per-text counts and ratios, computed over a batch of texts.

Words are delimited by ASCII whitespace, and characters are Unicode code points.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ripplewatch.llm.ragged import concat_ranges, row_indices, row_sums
from ripplewatch.llm.words import (
    Words,
    character_mask,
    code_points,
    mix64,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURE_NAMES = (
    "n_words",
    "word_length",
    "words_per_line",
    "symbol_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "dup_line_share",
    "repeat_share",
    "distinct_word_share",
    "top_word_share",
    "letterless_word_share",
    "full_stop_share",
)


def _count_distinct_per_text(text_indices: np.ndarray, codes: np.ndarray, n_texts: int):
    """Return each text's number of distinct codes and the count of its most frequent code."""
    keys = np.sort(text_indices << 32 | codes)
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    run_text_indices = keys[run_starts] >> 32
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(run_text_indices, minlength=n_texts), max_counts


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    text_indices = row_indices(lines.offsets.to_numpy())[has_word]
    codes = lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return (
        n_lines,
        n_lines - _count_distinct_per_text(text_indices, codes, len(texts))[0],
    )


def _count_repeated_words(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Count each text's words covered by an n-gram of ``REPEAT_WINDOW`` words that repeats in it."""
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    text_word_hashes = mix64(
        (text_indices << 32 | words.codes).astype(np.uint64) + np.uint64(1)
    )
    ngram_hashes = window_hashes(text_word_hashes, REPEAT_WINDOW)[starts]
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    starts = starts[
        pc.is_in(pa.array(ngram_hashes), duplicates).to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return row_sums(is_covered, words.bounds)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all statistics in ``COUNT_NAMES`` and ``FEATURE_NAMES`` for each text.

    A ratio with a zero denominator is 0.
    """
    words = Words.split(texts)
    text_indices = row_indices(words.bounds)
    codepoints, word_bounds = code_points(words.vocabulary)

    def count_matching_chars(predicate) -> np.ndarray:
        return row_sums(character_mask(codepoints, predicate), word_bounds)

    letter_counts = count_matching_chars(str.isalpha)
    n_lines, n_dup_lines = _count_lines(texts)
    n_distinct, n_top_word = _count_distinct_per_text(
        text_indices, words.codes, len(texts)
    )
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(np.diff(word_bounds)),
        "n_symbols": words.total(count_matching_chars(SYMBOLS.__contains__)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words, text_indices),
    }
    n_words, n_chars, n_lines = (
        np.maximum(n, 1) for n in (words.counts, counts["word_chars"], n_lines)
    )
    return counts | {
        "word_length": counts["word_chars"] / n_words,
        "words_per_line": words.counts / n_lines,
        "symbol_share": counts["n_symbols"] / n_chars,
        "letter_share": words.total(letter_counts) / n_chars,
        "capital_share": words.total(count_matching_chars(str.isupper)) / n_chars,
        "digit_share": words.total(count_matching_chars(str.isdigit)) / n_chars,
        "dup_line_share": n_dup_lines / n_lines,
        "repeat_share": counts["n_repeat_words"] / n_words,
        "distinct_word_share": n_distinct / n_words,
        "top_word_share": n_top_word / n_words,
        "letterless_word_share": words.total(letter_counts == 0) / n_words,
        "full_stop_share": words.total(codepoints[word_bounds[1:] - 1] == ord("."))
        / n_words,
    }
