"""Tests that the relational BPE produces the same token IDs as tiktoken and decodes them back."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplewatch.llm import byte_bpe, jobs
from ripplewatch.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from ripplewatch.llm.token_cache import TokenCache
from ripplewatch.llm.tokenizing import resolve_tokenizer_path
from ripplewatch.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe._Codec(ranks)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab 'stl1.\n\t \u0085 \x1céàß漢😀", max_size=40), max_size=12))
def test_encode_matches_tiktoken(codec, expected_ids, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("length", [511, 512, 513, 40_000])
def test_encodes_words_around_query_length_limit(codec, expected_ids, length):
    long_word = "".join(filter(str.isalpha, generate_text(length, length)))[:length]
    texts = ["a" * length, "-" * length, long_word]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_round_trips_edge_case_duplicate_and_long_rows(spark, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(0, 60_000)]
    bpe = ByteBpe(spark, resolve_tokenizer_path(jobs.BYTE_RANKS))
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    round_trip_df = docs.withColumn("ids", bpe.encode("text")).withColumn(
        "bytes", bpe.decode("ids")
    )
    rows = round_trip_df.select("text", "ids", "bytes").collect()
    assert rows == [(text, expected_ids(text), (text or "").encode()) for text in texts]
    assert round_trip_df.limit(0).collect() == []


def test_decode_skips_unknown_ids(codec, expected_ids):
    ids = (
        expected_ids("to")
        + np.array([50_256, 2**32 - 1], "<u4").tobytes()
        + expected_ids(" be")
    )
    assert codec.decode(pa.array([ids, b""])).to_pylist() == [b"to be", b""]


def test_cache_eviction_does_not_change_results():
    cache = TokenCache(lambda words: words.cast(pa.binary()), capacity=100)
    for seed in range(9):
        text = generate_text(seed // 2, 40)
        ids = cache.ids_of_texts(Words.split(pa.array([text])))
        assert ids.to_pylist() == [text.replace(" ", "").encode()]


def test_job_computes_digests_for_every_document(spark, small_dir, expected_ids):
    def expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    docs = (
        jobs.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.byte_bpe_round_trip(spark, small_dir).collect()
    assert sorted(actual) == sorted(expected_row(*doc) for doc in docs)
