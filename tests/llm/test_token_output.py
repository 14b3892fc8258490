"""Test sequence packing and token files against full-text encoding by the tokenizers library."""

import heapq
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers

from ripplewatch.llm import jobs
from ripplewatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packs,
)
from ripplewatch.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)
from ripplewatch.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
    (21, generate_text(0, 30_000)),
    (None, "last"),
]


def unpack_token_ids(ids) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    return lambda text, end_id: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer(
        spark, resolve_tokenizer_path(jobs.WORD_TOKENIZER), end_id=2
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    tokenized_df = DocumentTokenizer(spark, path, 7).tokenize(
        documents(spark, enumerate(EDGE_CASE_TEXTS))
    )
    expected = [
        [*reference_tokenizer.encode(t or "", add_special_tokens=False).ids, 7]
        for t in EDGE_CASE_TEXTS
    ]
    assert [
        unpack_token_ids(ids) for _, ids in collect_sorted(tokenized_df)
    ] == expected


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_plan_matches_sequential_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_sizes and pack_sizes[0] + length <= 32
        heapq.heappush(pack_sizes, length + (heapq.heappop(pack_sizes) if fits else 0))
    patterns = plan_packs(histogram, 32)
    assert sorted(p.filled for p in patterns for _ in range(p.n_packs)) == sorted(
        pack_sizes
    )
    packed_lengths = (
        length for p in patterns for length, n in p.runs for _ in range(n * p.n_packs)
    )
    assert Counter(packed_lengths) == histogram


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 4097)}
    patterns = plan_packs(histogram, 4096)
    assert len(patterns) <= 3 * 4096
    pack_sizes, _, counts = zip(*patterns, strict=True)
    assert np.average(pack_sizes, weights=counts) > 0.99 * 4096


def test_sequences_contain_every_token_exactly_once(cramped, tokenizer, ids_of):
    docs_df = with_conflicting_columns(documents(cramped, ROWS))
    pieces_df = split_into_pieces(tokenizer.tokenize(docs_df), 48)
    pieces_df = pieces_df.selectExpr("*", "1 AS rank", "2 AS offset")
    sequences = assemble_sequences(pack_pieces(pieces_df, 48), 48, pad_id=9).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    actual = Counter()
    for row in sequences:
        ids, ends = unpack_token_ids(row.ids), list(accumulate(row.lengths))
        assert ends[-1] == row.n_tokens
        assert ids[ends[-1] :] == [9] * (
            0 if ends[-1].bit_count() == 1 else 48 - ends[-1]
        )
        for doc_id, start, length, end in zip(
            row.doc_ids, row.starts, row.lengths, ends
        ):
            actual.update(
                (doc_id, start + i, token)
                for i, token in enumerate(ids[end - length : end])
            )
    assert actual == Counter(
        (doc_id, i, token)
        for doc_id, text in ROWS
        for i, token in enumerate(ids_of(text, 2))
    )


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark, tokenizer):
    empty_df = split_into_pieces(tokenizer.tokenize(documents(spark, [])))
    assert assemble_sequences(pack_pieces(empty_df)).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(documents(spark, [(9,), (None,), (8,)], "length long"), 8)


def test_packing_job_fills_sequences_without_gaps(spark, small_dir, ids_of):
    texts = jobs.read_corpus_table(spark, small_dir, "documents")[
        "doc_id", "text"
    ].collect()
    ids_by_doc = {doc_id: ids_of(text, 2) for doc_id, text in texts}
    sequence_lengths = defaultdict(int)
    doc_lengths = Counter()
    for row in (
        jobs.packed_pieces(spark, small_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert row.offset == sequence_lengths[
            row.sequence_id
        ] and row.doc_tokens == len(ids_by_doc[row.doc_id])
        assert row.ids_crc32 == checksum(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        sequence_lengths[row.sequence_id] += row.length
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) == 4096 and sum(
        sequence_lengths.values()
    ) > 0.97 * 4096 * len(sequence_lengths)


def test_token_files_round_trip_all_documents_in_order(
    spark, tokenizer, ids_of, folder
):
    docs_df = with_conflicting_columns(documents(spark, ROWS[::-1]))
    folder = folder / "a corpus"
    for input_df in (docs_df.limit(0), docs_df.limit(3), docs_df):
        manifest_df = write_token_files(
            input_df, tokenizer, folder, TokenFileLayout(16, batch_rows=4)
        )
        assert read_token_files(folder).count() == input_df.count()
    expected = [ids_of(text, 2) for _, text in ROWS]
    actual = read_token_files(folder).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in ROWS]
    assert [unpack_token_ids(row.ids) for row in actual] == expected
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    assert sum(row.n_tokens for row in manifest_df.collect()) == sum(map(len, expected))


def test_failed_export_leaves_previous_export_readable(
    spark, tokenizer, folder, monkeypatch
):
    write_token_files(documents(spark, [(1, "old")]), tokenizer, folder)
    with monkeypatch.context() as patch, pytest.raises(PythonException):
        patch.setattr(tokenizer, "encode_chunk", None)
        write_token_files(documents(spark, [(2, "lost")]), tokenizer, folder)
    assert collect_sorted(read_token_files(folder), "doc_id") == [(1,)]


@pytest.mark.parametrize("change", ["added word", "normalizer"])
def test_per_word_encoding_requires_compatible_tokenizer_config(
    spark, tokenizer, tmp_path, change
):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    text = "a Ripplet sun\x0cset"
    if change == "added word":
        reference_tokenizer.add_tokens(["ripplet"])
    else:
        reference_tokenizer.normalizer = normalizers.BertNormalizer()
    reference_tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    (row,) = (
        DocumentTokenizer(spark, path, 2)
        .tokenize(documents(spark, [(1, text)]))
        .collect()
    )
    assert unpack_token_ids(row.ids) == [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]
    assert tokenizer.by_word


def test_token_file_supports_zero_copy_random_access(spark, tokenizer, ids_of, folder):
    ids = ids_of(generate_text(1, 99), 2)
    layout = TokenFileLayout(sequence_length=16, batch_rows=4, pad_id=5)
    docs_df = documents(spark, [(1, generate_text(1, 99))])
    (manifest_entry,) = write_token_files(docs_df, tokenizer, folder, layout).collect()
    padded = np.array(ids + [5] * (-len(ids) % 16)).reshape(-1, 16)
    with TokenFile(
        Path(os.path.join(folder.path, manifest_entry.name)).as_uri()
    ) as token_file:
        assert len(token_file) == len(padded) == manifest_entry.n_sequences
        allocated_before = pa.total_allocated_bytes()
        rows = [token_file[i] for i in range(len(token_file))]
        assert pa.total_allocated_bytes() <= allocated_before
        assert np.array_equal([tokens for tokens, _ in rows], padded)
        assert [bit for _, mask in rows for bit in mask.to_pylist()] == [
            i < len(ids) for i in range(padded.size)
        ]


def test_export_job_assigns_global_token_offsets_across_files(
    cramped, small_dir, ids_of, tmp_path
):
    texts = collect_sorted(
        jobs.read_corpus_table(cramped, small_dir, "documents"), "doc_id", "text"
    )
    token_ids = [ids_of(text, 1) for _, text in texts]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), ids, start in zip(texts, token_ids, starts)
    ]
    assert (
        collect_sorted(jobs.token_file_export(cramped, small_dir, str(tmp_path)))
        == expected
    )
    assert len(list(tmp_path.glob("tokens/exports/*/*.arrow"))) > 1
