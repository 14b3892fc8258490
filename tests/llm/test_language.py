"""Tests for language identification on held-out documents, saturated filters and edge cases."""

import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ripplewatch.llm import jobs, language
from ripplewatch.llm.language import (
    fit_language_filters,
    filter_known_languages,
    predict_language,
    count_rejections_by_label,
)
from tests.helpers import collect_sorted
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, enough to need more than one byte of bitmask.
SYLLABLES = {
    f"l{i}": " ".join(c + v for v in "aeiou") for i, c in enumerate("bcdfghjklm")
}


def predict_languages(spark, filters, texts):
    docs = documents(spark, [(0, text) for text in texts])
    return [
        row[0]
        for row in docs.select(predict_language(spark, "text", filters)).collect()
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1, generate_text(0, 400, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [rows[0], (None, None, "l0"), (2, "", "silent"), (3, "zzz zzz", None)]
    return with_conflicting_columns(documents(spark, rows, DOCS_SCHEMA))


@pytest.fixture(scope="module")
def filters(training):
    return fit_language_filters(training)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    pdf = (
        jobs.language_predictions(spark, medium_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert len(pdf) == labels_df.count()
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98
    assert pdf.score.between(0, 1).all()


def test_supports_many_languages_and_scores_full_text(spark, filters):
    texts = [generate_text(7, 12, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        generate_text(1, 20_000, SYLLABLES["l2"])
        + " "
        + generate_text(2, 400_000, SYLLABLES["l9"])
    )
    assert [p.lang_pred for p in predict_languages(spark, filters, texts)] == [
        *SYLLABLES,
        "l9",
    ]


def test_texts_without_letters_are_undetermined_and_ties_break_by_name(spark, filters):
    predictions = predict_languages(spark, filters, [None, "", " 12 + 3! ́", "ЖЖЖ"])
    assert [p.lang_pred for p in predictions[:3]] == ["und"] * 3
    assert predictions[3].lang_pred in SYLLABLES and {p.score for p in predictions} == {
        0
    }
    tied_filters = fit_language_filters(
        documents(spark, [(1, "abc", "y"), (2, "abc", "x")], DOCS_SCHEMA)
    )
    assert predict_languages(spark, tied_filters, ["abc"]) == [("x", 1)]


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    wide_syllables = " ".join(a + b for a in "npqrstvwxz" for b in "npqrstvwxz")
    rows = [
        (1, generate_text(0, 3000, wide_syllables), "wide"),
        (2, generate_text(0, 200, "ba be"), "narrow"),
    ]
    filters = fit_language_filters(documents(spark, rows, DOCS_SCHEMA), slot_bits=14)
    assert max(filters.false_positive_rates) > 0.5
    mostly_unknown = (
        generate_text(1, 100, "ba be")
        + " "
        + generate_text(2, 300, "αβ γδ εζ ηθ ικ λμ νξ οπ ρσ τυ")
    )
    (prediction,) = predict_languages(spark, filters, [mostly_unknown])
    assert prediction.lang_pred == "narrow" and prediction.score == pytest.approx(
        0.25, abs=0.05
    )


def test_filtering_preserves_all_columns(training, filters):
    filtered_df = filter_known_languages(training, filters)
    assert filtered_df.collect() == training.where("doc_id = 1").collect()


def test_empty_training_set_predicts_undetermined(spark, training):
    assert predict_languages(
        spark, fit_language_filters(training.limit(0)), ["some"]
    ) == [("und", 0)]


@pytest.mark.parametrize("slice_bytes", [7, 2**20])
def test_scores_match_exact_ngram_sets(spark, monkeypatch, slice_bytes):
    def count_ngrams(text):
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        ngrams = (
            w[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    syllables_by_lang = {"a": "ka lö mi 数", "b": "ka lu 𐐨é to", "c": "жа lu mi ß"}
    rows = [
        (1, generate_text(1, 60, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
    ]
    counts_by_lang = {lang: count_ngrams(text) for _, text, lang in rows}

    def is_in_language(ngram, lang):
        frequencies = {
            other: counts[ngram] / counts.total()
            for other, counts in counts_by_lang.items()
        }
        return 0 < frequencies[lang] >= 0.2 * max(frequencies.values())

    monkeypatch.setattr(language, "_SLICE_BYTES", slice_bytes)
    texts = [generate_text(seed, 9, "Ka lö lu 𐐨é жа zz 数 7") for seed in range(30)]
    filters = fit_language_filters(documents(spark, rows, DOCS_SCHEMA))
    for text, prediction in zip(texts, predict_languages(spark, filters, texts)):
        text_ngrams = list(count_ngrams(text).elements())
        scores = {
            lang: np.mean([is_in_language(ngram, lang) for ngram in text_ngrams])
            for lang in counts_by_lang
        }
        assert (
            scores[prediction.lang_pred]
            == max(scores.values())
            == pytest.approx(prediction.score)
        )


@pytest.mark.parametrize("n_documents", [100, 400, 4000])
def test_keeps_large_alphabet_language_at_any_corpus_size(spark, n_documents):
    # Synthetic text without spaces: 40,000 Zipf-distributed words over 4,000 characters.
    rng = np.random.default_rng(0)
    code_points = rng.integers(0x4E00, 0x4E00 + 4000, (40_000, 4))
    words = np.array(
        ["".join(map(chr, word[: 1 + word[3] % 4])) for word in code_points]
    )
    weights = 1 / np.arange(1, len(words) + 1)
    texts = map(
        "".join, rng.choice(words, (n_documents + 50, 120), p=weights / weights.sum())
    )
    rows = [(i, text, "zh" if i >= 50 else None) for i, text in enumerate(texts)]
    rows += [(-1, generate_text(seed, 200), "ka") for seed in range(20)]
    filters = fit_language_filters(documents(spark, rows, DOCS_SCHEMA))
    rows += [
        (-2, generate_text(seed, 50, "ak ol im un ep ar"), "unlearned")
        for seed in range(5)
    ]
    assert collect_sorted(
        count_rejections_by_label(documents(spark, rows, DOCS_SCHEMA), filters)
    ) == [
        (None, 50, 0),
        ("ka", 20, 0),
        ("unlearned", 5, 5),
        ("zh", n_documents, 0),
    ]


def test_scores_full_text_without_whitespace_in_bounded_memory(filters):
    samples = (generate_text(1, 100, SYLLABLES[lang]) for lang in ("l2", "l9"))
    first, second = (re.sub("[ .]", "", text) for text in samples)
    text = pa.array([first * 5_000 + second * 10_000])
    tracemalloc.start()
    (prediction,), (_, peak_bytes) = (
        filters.predict(text).to_pylist(),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert text.nbytes > 8e6 and prediction["lang_pred"] == "l9" and peak_bytes < 250e6
