"""Test suffix arrays, anchors and byte-level deduplication against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplewatch.llm import anchors, jobs, suffix_array
from ripplewatch.llm.ragged import lengths_to_bounds
from ripplewatch.llm.suffix_array import (
    lyndon_groups,
    stable_argsort_pairs,
    build_suffix_arrays,
)
from ripplewatch.llm.suffix_dedup import (
    RepeatFinder,
    remove_repeated_bytes,
    remove_repeated_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)
periodic_bytes = st.builds(bytes.__mul__, st.binary(max_size=4), st.integers(0, 12))
text_lists = st.lists(
    small_alphabet_bytes | periodic_bytes | st.binary(max_size=40), max_size=5
)


def flat(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_bounds(
        [len(text) for text in texts]
    )


def brute_force_dedup(texts, window_size):
    """Yield the removed byte spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[pos : pos + window_size]
        for t in texts
        for pos in range(len(t) - window_size + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window_size + 1):
            if counts[text[pos : pos + window_size]] > 1:
                duplicate_mask[pos : pos + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)], kept_bytes


def assert_matches_brute_force(docs_df, finder):
    rows = remove_repeated_bytes(docs_df, finder).collect()
    assert Counter(row[: len(docs_df.columns)] for row in rows) == Counter(
        map(tuple, docs_df.collect())
    )
    expected = brute_force_dedup([row.text for row in rows], finder.length)
    assert [([*map(tuple, row.removed)], row.kept) for row in rows] == list(expected)


@given(text_lists)
@settings(deadline=None)
def test_suffix_arrays_match_naive_sort(texts):
    data, bounds = flat(texts)
    expected = [
        offset + start
        for offset, text in zip(bounds, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert build_suffix_arrays(data, bounds).tolist() == expected
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_FEW_KEYS", 0)
        assert build_suffix_arrays(data, bounds).tolist() == expected


@pytest.mark.parametrize("bits", [(0, 0), (3, 8), (17, 1), (16, 16), (31, 31)])
def test_radix_sort_matches_lexsort(bits):
    rng = np.random.default_rng(0)
    major, minor = (
        rng.choice(rng.integers(2**n, size=50, dtype=np.int32), 9000) for n in bits
    )
    assert (
        stable_argsort_pairs(major, minor).tolist()
        == np.lexsort([minor, major]).tolist()
    )


@given(small_alphabet_bytes | periodic_bytes)
@settings(deadline=None)
def test_groups_are_longest_lyndon_prefixes_in_descending_order(text):
    def get_lyndon_prefix(start):
        smaller_suffix_starts = (
            end for end in range(start + 1, len(text) + 1) if text[end:] < text[start:]
        )
        return text[start : next(smaller_suffix_starts)]

    actual = [
        {get_lyndon_prefix(start) for start in group.members}
        for group in lyndon_groups(*flat([text]))
    ]
    assert actual == [
        {word}
        for word in sorted(set(map(get_lyndon_prefix, range(len(text)))), reverse=True)
    ]


@given(text_lists, st.integers(1, 9), st.integers(0, 8))
@settings(deadline=None)
def test_each_window_is_in_one_piece_and_equal_windows_share_an_anchor(
    texts, anchor_size, extra_bytes
):
    data, bounds = flat(texts)
    window_size = anchor_size + extra_bytes
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "SLICE_WINDOWS", 11)
        patch.setattr(anchors, "LONG_RUN_WINDOWS", 7)
        pieces = anchors.split_at_anchors(data, bounds, window_size, anchor_size)
    windows = [
        (pos, anchor_hash, has_repeats)
        for start, length, anchor_hash, has_repeats in zip(*pieces)
        for pos in range(start, start + length - window_size + 1)
    ]
    expected_starts = [
        pos
        for start, end in zip(bounds, bounds[1:])
        for pos in range(start, end - window_size + 1)
    ]
    assert [pos for pos, _, _ in windows] == expected_starts
    window_counts = Counter(
        data[pos : pos + window_size].tobytes() for pos in expected_starts
    )
    anchor_by_window = {}
    anchor_counts = Counter(pieces.anchors)
    for pos, anchor_hash, has_repeats in windows:
        window = data[pos : pos + window_size].tobytes()
        assert anchor_by_window.setdefault(window, anchor_hash) == anchor_hash
        assert (
            window_counts[window] == 1 or has_repeats or anchor_counts[anchor_hash] > 1
        )


def test_job_matches_brute_force(spark, small_dir):
    docs = jobs.read_corpus_table(spark, small_dir, "documents").collect()
    expected = {
        doc.doc_id: (
            len(doc.text.encode()),
            len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_dedup([doc.text for doc in docs], 200)
        )
    }
    rows = jobs.repeated_byte_removal(spark, small_dir).collect()
    actual = {
        r.doc_id: (r.n_bytes, r.n_bytes - r.n_removed, r.n_spans, r.kept_sha256)
        for r in rows
    }
    assert actual == expected and len(rows) == len(docs)
    assert 0 < sum(row.n_removed > 0 for row in rows) < len(rows)


def test_handles_edge_case_rows_boundary_lengths_and_long_texts(spark):
    at_threshold = generate_text(1, 60)[:200]
    below_threshold = generate_text(2, 60)[:199]
    split_text = generate_text(3, 60)[:300]
    long_text = generate_text(4, 30_000)
    duplicate_text = generate_text(5, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{at_threshold}>{below_threshold}<",
        f"[{at_threshold}]{below_threshold}[",
        # A match must not cross a document boundary.
        split_text[:150],
        split_text[150:],
        split_text,
        # The final characters of these two texts share their first UTF-8 byte.
        f"{generate_text(6, 50)}é",
        f"{generate_text(6, 50)}è",
        f"{long_text}#{long_text[32_700:33_000]}",
        "abc" * 67 + "ab",
    ]
    rows = [
        *enumerate(texts),
        (None, duplicate_text),
        (None, duplicate_text),
        (3, generate_text(7, 50)),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), RepeatFinder()
    )


def test_splits_oversized_buckets_without_missing_duplicates(cramped):
    rng = random.Random(0)
    line = "the same line again"

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 30)))

    rows = [
        (i, generate_noise() + line[rng.randint(0, 6) :] + generate_noise())
        for i in range(150)
    ]
    assert_matches_brute_force(
        documents(cramped, rows + rows[:1] * 70), RepeatFinder(24, 60)
    )


def test_cleaned_texts_contain_no_partial_utf8_characters(spark):
    rng = random.Random(1)
    # Use UTF-8 characters of two to four bytes that share leading or trailing bytes.
    texts = [
        None,
        "",
        *("".join(rng.choices("aéèĩ数敱😀😁🐀", k=i % 14)) for i in range(70)),
    ]

    def iter_chars_outside_spans(text, spans):
        byte_offsets = lengths_to_bounds([len(char.encode()) for char in text])
        for char, char_start, char_end in zip(text, byte_offsets, byte_offsets[1:]):
            if not any(char_start < end and start < char_end for start, end in spans):
                yield char

    byte_results = list(brute_force_dedup(texts, 9))
    expected = [
        text and "".join(iter_chars_outside_spans(text, spans))
        for text, (spans, _) in zip(texts, byte_results)
    ]
    assert any(
        text and text.encode() != kept_bytes
        for text, (_, kept_bytes) in zip(expected, byte_results)
    )
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts))).selectExpr(
        "*", "7 AS kept"
    )
    cleaned_df = remove_repeated_text(docs_df, RepeatFinder(9)).sort("doc_id")
    assert cleaned_df.columns == docs_df.columns
    assert [(row.text, row.kept) for row in cleaned_df.collect()] == [
        (text, 7) for text in expected
    ]


def test_handles_empty_input_and_output_column_name_collision(spark):
    docs_df = documents(spark, [], "doc_id long, kept int, text string")
    result_df = remove_repeated_bytes(docs_df)
    assert result_df.collect() == []
    assert (
        result_df.columns == [*docs_df.columns, "removed"]
        and dict(result_df.dtypes)["kept"] == "binary"
    )
