"""Integration tests for the five-stage corpus pipeline. All personal data is synthetic."""

import random
import string

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ripplewatch.llm.documents import read_corpus_table
from ripplewatch.llm.jobs import WORD_TOKENIZER
from ripplewatch.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import collect_sorted
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(99, 63)


def make_corpus(spark, rows):
    full_rows = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows
    ]
    return with_conflicting_columns(documents(spark, full_rows, DOCS_SCHEMA))


def test_pipeline_applies_every_stage(spark, tmp_path):
    first_text = f"{generate_text(1, 180)} {PASSAGE}"
    long_text = generate_text(4, 20_000)
    rows = [
        (1, first_text, "ka"),
        (1, first_text, "ka"),
        (2, f"{first_text} Again.", "ka"),
        (3, f"{generate_text(2, 90)} {PASSAGE}", None),
        (4, f"{generate_text(3, 90)} jo@example.com", "ka"),
        (None, long_text, "ka"),
        (5, "Это совсем другой язык.", None),
        (6, None, "ka"),
        (7, "", None),
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    chunks_by_doc = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        for doc_id, start, ids in zip(row.doc_ids, row.starts, chunks):
            chunks_by_doc.setdefault(doc_id, []).append((start, ids.tolist()))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = {
        1: first_text,
        3: generate_text(2, 90),
        4: f"{generate_text(3, 90)} [EMAIL]",
        None: long_text,
    }
    actual = {
        doc_id: [x for _, ids in sorted(doc_chunks) for x in ids]
        for doc_id, doc_chunks in chunks_by_doc.items()
    }
    assert actual == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in expected.items()
    }


def test_stages_preserve_schema_on_empty_input(spark):
    docs = make_corpus(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        assert result.collect() == []
        assert name == "packing" or result.dtypes == docs.dtypes


def test_downstream_stages_handle_null_texts_and_duplicate_rows(spark):
    docs = make_corpus(
        spark, [(1, None, None), (2, "", None), *[(3, PASSAGE, None)] * 2]
    )
    _, near_dedup, passage_dedup, masking, packing = (
        stage for _, stage in corpus_pipeline.STAGES
    )
    rows = collect_sorted(docs, "doc_id", "text")
    for stage, expected in (
        (near_dedup, rows[:3]),
        (passage_dedup, rows[2:]),
        (masking, rows),
    ):
        assert collect_sorted(stage(spark, docs, ""), "doc_id", "text") == expected
    (sequence,) = packing(spark, docs, "").collect()
    assert sorted(sequence.doc_ids) == [1, 2, 3, 3]


def test_passage_deduplication_updates_n_chars(spark):
    docs = make_corpus(
        spark, [(1, PASSAGE, None), (2, f"Hé. {PASSAGE}", None), (3, PASSAGE, None)]
    )
    lengths_df = corpus_pipeline.deduplicate_passages(spark, docs, "").select(
        "doc_id", "n_chars"
    )
    assert sorted(lengths_df.collect()) == [(1, len(PASSAGE)), (2, 3)]


def test_unlabeled_corpus_drops_only_documents_without_letters(spark):
    docs = make_corpus(spark, [(1, "Ωμέγα", None), (2, "1 + 1", None), (3, None, None)])
    assert corpus_pipeline.identify_languages(spark, docs, "").select(
        "doc_id"
    ).collect() == [(1,)]


def test_drops_unseen_languages_in_known_alphabet(spark, medium_dir):
    # Synthetic samples: Indonesian, Finnish and Polish sentences, and random letters.
    rng = random.Random(0)
    unseen_texts = [
        "Pemerintah kota akan membangun jembatan baru di atas sungai pada tahun depan.",
        "Kaupunki rakentaa ensi vuonna uuden sillan joen yli, koska vanha tie ei enää riitä.",
        "Miasto zbuduje w przyszłym roku nowy most na rzece, ponieważ stara droga jest za wąska.",
        " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(200)),
    ]
    docs = read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    short_texts = [
        " ".join(text.split()[:8]) for _, text, _ in collect_sorted(docs)[:20]
    ]
    rows = [(-1, text, None) for text in unseen_texts] + [
        (-2, text, None) for text in short_texts
    ]
    docs = docs.union(documents(spark, rows, "doc_id long, text string, lang string"))
    filtered_df = corpus_pipeline.identify_languages(spark, docs, "")
    assert collect_sorted(filtered_df, "doc_id") == collect_sorted(
        docs.where("doc_id != -1"), "doc_id"
    )
