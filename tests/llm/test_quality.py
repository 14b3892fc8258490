"""Tests for text statistics, monotonic tree constraints and accuracy on held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplewatch.llm import jobs
from ripplewatch.llm.monotone_trees import BoostingParams
from ripplewatch.llm.quality import fit_quality_model, score_quality
from ripplewatch.llm.text_statistics import COUNT_NAMES, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LABELS_SCHEMA = "doc_id long, quality int"


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é\n", "#", " \r\n", " ", "a a a a "]))
    )
)
def test_text_statistics_match_reference_counts(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists] + [""]
    stats = compute_text_statistics(pa.array(texts))
    assert list(zip(*(stats[name] for name in COUNT_NAMES), strict=True)) == list(
        map(counted, texts)
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0]
        - features[:, 1]
        + 0.4 * np.sin(12 * features[:, 0]) * np.cos(9 * features[:, 2])
    )
    targets = (signal + rng.normal(0, 0.1, 3000) > 0).astype(float)

    def probability_deltas(model, feature_index):
        grid = np.repeat(features[:200], 40, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-0.1, 1.1, 40), 200)
        return np.diff(model.probabilities(grid).reshape(200, 40))

    assert (
        probability_deltas(
            BoostingParams().fit(features, targets, np.array([0, 0, 0])), 0
        ).min()
        < -0.05
    )
    model = BoostingParams().fit(features, targets, np.array([1, -1, 0]))
    assert probability_deltas(model, 0).min() >= 0 >= probability_deltas(model, 1).max()
    assert ((model.probabilities(features) > 0.5) == targets).mean() > 0.82


def test_predicts_held_out_labels(spark, medium_dir):
    docs = jobs.read_corpus_table(spark, medium_dir, "documents")
    labels = jobs.read_corpus_table(spark, medium_dir, "labels")
    model = fit_quality_model(docs, labels.where("doc_id % 3 != 0"))
    held_out = docs.join(labels.where("doc_id % 3 = 0"), "doc_id")
    scored = held_out.select("quality", score_quality("text", model).alias("q")).select(
        "quality", "q.*"
    )
    scored = scored.toPandas()
    assert (scored.kept == (scored.quality == 1))[~scored.base_failed].mean() > 0.97
    assert not (scored.kept & scored.base_failed).any()
    assert (~scored.kept & ~scored.base_failed).any()


def test_handles_edge_case_rows_and_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 19),
        generate_text(1, 20),
        generate_text(1, 20),
        generate_text(2, 200_000),
        "spam " * 30,
    ]
    doc_rows = [(i // 2 or None, text) for i, text in enumerate(texts)]
    docs = with_conflicting_columns(documents(spark, doc_rows))
    labels = documents(
        spark, [(None, 0), (1, None), (4, 1), (4, 1), (5, 1), (99, 0)], LABELS_SCHEMA
    )
    for model in (
        fit_quality_model(docs, labels),
        fit_quality_model(docs.limit(0), labels),
    ):
        rows = (
            docs.select(score_quality("text", model).alias("q")).select("q.*").collect()
        )
        assert [row[:5] for row in rows] == list(map(counted, texts))
        assert [row.kept for row in rows] == [False] * 9 + [True, True, True, False]


def test_job_scores_every_document(spark, small_dir):
    docs = jobs.read_corpus_table(spark, small_dir, "documents").collect()
    rows = jobs.quality_verdicts(spark, small_dir).collect()
    assert sorted(row[:6] for row in rows) == sorted(
        (d.doc_id, *counted(d.text)) for d in docs
    )


def test_predictions_match_tree_traversal_and_root_split_maximizes_gain():
    rng = np.random.default_rng(5)
    rows = rng.integers(0, 8, (400, 3)).astype(float)
    targets = (rows @ [1, -2, 0.5] + rng.normal(size=400) > -2).astype(float)
    model = BoostingParams(n_trees=5, depth=3).fit(rows, targets, np.zeros(3, int))

    def predict_by_traversal(row) -> float:
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    np.testing.assert_allclose(
        model.probabilities(rows), [predict_by_traversal(row) for row in rows]
    )

    def split_gain(right_mask) -> float:
        p = 1 / (1 + np.exp(-model.prior))
        masks = (right_mask, ~right_mask)
        return sum(
            (p - targets[m]).sum() ** 2 / (p * (1 - p) * m.sum() + 5) for m in masks
        )

    best_split = max(
        (column > threshold for column in rows.T for threshold in range(8)),
        key=split_gain,
    )
    assert list(rows[:, model.features[0, 0]] > model.thresholds[0, 0]) == list(
        best_split
    )
