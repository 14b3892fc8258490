"""Test the trainers for numerical correctness and row-order invariance on small synthetic data."""

from dataclasses import astuple

import numpy as np
import pytest
from pyspark.ml import Pipeline

from ripplewatch.functions.columns import derive
from ripplewatch.models import boosting, site_detectors
from ripplewatch.models.base import ModelError
from ripplewatch.models.baseline import Baseline
from ripplewatch.models.boosting import GRID_STEPS, GradientBoostingTrainer
from ripplewatch.models.classifier import compute_class_margins
from ripplewatch.models.detector import IsolationForest
from ripplewatch.models.regimes import RegimeTrainer
from ripplewatch.models.regressor import RulForestTrainer
from ripplewatch.models.site_detectors import SiteDetectors
from ripplewatch.operators.features import LIFE_FEATURES, feature_names
from ripplewatch.schema import SENSORS
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.storage import Folder
from tests.helpers import assert_same_rows, collect_sorted

FEATURE_NAMES = feature_names()
IDENTITY_BASELINE = Baseline(FEATURE_NAMES, (0.0,) * 18, (1.0,) * 18)

random = np.random.default_rng(11)
FEATURES = random.normal(size=(700, 18))
FEATURES[:, 5] = 3.0
FEATURES[:, 6] = FEATURES[:, 6].round()
CLASSES = (FEATURES[:, 0] * FEATURES[:, 1] + FEATURES[:, 6] > 0.3) + 1 * (
    FEATURES[:, 2] > 1
)


def _rows(spark, matrix, names, keys=("run_id", "seq"), **extra_columns):
    """Build a DataFrame from a matrix, adding generated key columns.

    ``extra_columns`` maps additional column names to ``(data_type, values)`` pairs.
    """
    fields = [f"{key} long" for key in keys] + [f"{name} double" for name in names]
    fields += [f"{name} {data_type}" for name, (data_type, _) in extra_columns.items()]
    rows = (
        (i % 7, i, *row, *(values[i] for _, values in extra_columns.values()))
        for i, row in enumerate(matrix)
    )
    return create_local_dataframe(spark, rows, ", ".join(fields))


def _reorder_rows(df):
    return df.repartition(5).sortWithinPartitions(df.columns[3])


def _assert_same_trees(first, second):
    for first_field, second_field in zip(astuple(first), astuple(second), strict=True):
        np.testing.assert_array_equal(first_field, second_field)


@pytest.fixture(scope="module")
def labelled(spark):
    return _rows(
        spark,
        FEATURES,
        FEATURE_NAMES,
        fault_label=("string", ["Baé"[i] for i in CLASSES]),
    )


def test_isolation_trees_split_subsample_to_depth_limit(labelled):
    detector = IsolationForest(n_trees=20, subsample_size=100, contamination=0.1).fit(
        labelled
    )
    trees = detector.forest
    is_internal = ~trees.is_leaf
    assert list(trees.n_samples[trees.roots]) == [100] * 20
    n_child_samples = trees.n_samples[trees.left] + trees.n_samples[trees.right]
    assert (n_child_samples == trees.n_samples)[is_internal].all()
    assert trees.n_samples.min() == 1
    assert set(trees.layout[1][trees.is_leaf & (trees.n_samples > 1)]) == {7}
    assert set(trees.feature[is_internal]) == set(range(18)) - {5}
    assert detector.transform(labelled).where("anomaly_flag = -1").count() == 70


def test_each_isolation_tree_samples_from_full_dataset(spark):
    # A shared sample pool would grow with the number of trees and change each tree's subsample.
    df = derive(spark.range(5000), run_id="0L", seq="id", x="double(id)", n_rows="5000")
    forests = (
        IsolationForest(n, subsample_size=2).grow(df, ["x"], "run_id")
        for n in (30, 600)
    )
    few_roots, many_roots = (
        collect_sorted(nodes.where("node_depth = 0"), "tree_id", "threshold")
        for nodes in forests
    )
    assert len(many_roots) == 600 and many_roots[:30] == few_roots


def test_detector_is_independent_of_row_order(labelled):
    first, second = (
        IsolationForest(n_trees=10).fit(df)
        for df in (labelled, _reorder_rows(labelled))
    )
    assert (first.baseline, first.offset) == (second.baseline, second.offset)
    _assert_same_trees(first.forest, second.forest)


def test_detector_handles_few_identical_rows(spark):
    df = _rows(spark, np.ones((3, 18)), FEATURE_NAMES)
    detector = IsolationForest().fit(df)
    assert detector.subsample_size == 3
    scores = collect_sorted(detector.transform(df), "raw_score", "anomaly_flag")
    assert scores == [(pytest.approx(-0.5), 1)] * 3
    with pytest.raises(ModelError):
        IsolationForest().fit(df.limit(1))


def _brute_force_boost(n_rounds: int, max_depth: int, n_bins: int) -> np.ndarray:
    """Return reference softmax boosting margins, evaluating every split on the raw rows."""
    quantiles = np.quantile(
        FEATURES, np.arange(1, n_bins) / n_bins, 0, method="inverted_cdf"
    ).T
    edges = np.sinh((np.rint(np.arcsinh(quantiles) * GRID_STEPS) + 0.5) / GRID_STEPS)
    split_masks = [
        FEATURES[:, feature] <= edge for feature in range(18) for edge in edges[feature]
    ]

    def fit_predict_tree(node_mask, gradient, hessian, remaining_depth):
        def score_node(mask):
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

        splits = (
            (node_mask & mask, node_mask & ~mask)
            for mask in split_masks
            if remaining_depth
        )
        valid_splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= 1
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if (
            best_split is None
            or sum(map(score_node, best_split)) - score_node(node_mask) <= 1e-6
        ):
            return (
                node_mask
                * -0.1
                * gradient[node_mask].sum()
                / (hessian[node_mask].sum() + 1)
            )
        return sum(
            fit_predict_tree(child, gradient, hessian, remaining_depth - 1)
            for child in best_split
        )

    margins = np.zeros((3, len(FEATURES)))
    for _ in range(n_rounds):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=0)
        for index, p in enumerate(probabilities):
            margins[index] += fit_predict_tree(
                p > -1, p - (CLASSES == index), 2 * p * (1 - p), max_depth
            )
    return margins


def test_default_boosting_matches_reference_implementation(labelled):
    trainer = GradientBoostingTrainer(
        IDENTITY_BASELINE, n_rounds=12, max_depth=3, n_bins=8
    )
    classifier = trainer.fit(labelled)
    assert classifier.classes == ("B", "a", "é")
    np.testing.assert_allclose(
        compute_class_margins(classifier.forests, FEATURES.T),
        _brute_force_boost(12, 3, 8),
        atol=1e-4,
    )
    assert {
        n for trees in classifier.forests for n in trees.n_samples[trees.roots]
    } == {700}


def test_overlapping_rounds_have_comparable_loss_and_ignore_row_order(
    labelled, monkeypatch
):
    def log_loss(margins):
        return np.mean(
            np.log(np.exp(margins).sum(axis=0)) - np.choose(CLASSES, margins)
        )

    trainer = GradientBoostingTrainer(
        IDENTITY_BASELINE, n_rounds=25, max_depth=3, n_bins=8, overlap=True
    )
    classifier = trainer.fit(labelled)
    margins = compute_class_margins(classifier.forests, FEATURES.T)
    assert log_loss(margins) < 1.05 * log_loss(_brute_force_boost(25, 3, 8))
    assert {
        (len(trees.roots), trees.layout[1].max()) for trees in classifier.forests
    } == {(25, 3)}

    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 100)
    for first, second in zip(
        classifier.forests, trainer.fit(_reorder_rows(labelled)).forests
    ):
        _assert_same_trees(first, second)


def test_boosting_recovers_from_cache_eviction(spark, labelled, monkeypatch):
    trainer = GradientBoostingTrainer(
        IDENTITY_BASELINE, n_rounds=14, max_depth=2, n_bins=8
    )
    expected = trainer.fit(labelled)
    original_summed = boosting._summed

    def evict_cache_and_sum(arrays):
        context = spark.sparkContext._jsc
        for rdd_id in context.getPersistentRDDs():
            context.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_summed(arrays)

    monkeypatch.setattr(boosting, "_summed", evict_cache_and_sum)
    for first, second in zip(expected.forests, trainer.fit(labelled).forests):
        _assert_same_trees(first, second)


def test_boosting_handles_single_class_and_rejects_empty_input(labelled):
    trainer = GradientBoostingTrainer(IDENTITY_BASELINE, n_rounds=2)
    df = labelled.where("fault_label = 'a'")
    assert set(
        collect_sorted(trainer.fit(df).transform(df), "fault_type", "confidence")
    ) == {("a", 1)}
    with pytest.raises(ModelError):
        trainer.fit(df.limit(0))


def test_trainers_chain_in_ml_pipeline(labelled):
    stages = [
        IsolationForest(n_trees=5),
        GradientBoostingTrainer(IDENTITY_BASELINE, n_rounds=2, max_depth=2),
    ]
    scored_df = Pipeline(stages=stages).fit(labelled).transform(labelled)
    assert scored_df.dropna(subset=["anomaly_score", "fault_type"]).count() == 700


def test_truncated_forest_matches_shallower_forest_regardless_of_row_order(spark):
    inputs = FEATURES[:, :4]
    target = ("long", (20 * np.abs(inputs[:, 0] + inputs[:, 2])).astype(int))
    cycles_df = _rows(spark, inputs, LIFE_FEATURES, ("life_id", "cycle_id"), rul=target)
    deep = RulForestTrainer(n_trees=5, max_depth=6).fit(cycles_df).forest
    shallow = (
        RulForestTrainer(n_trees=5, max_depth=3).fit(_reorder_rows(cycles_df)).forest
    )
    np.testing.assert_allclose(deep.cut_at(3).total(inputs.T), shallow.total(inputs.T))


def test_forest_trained_on_single_cycle_predicts_its_rul(spark):
    cycle_df = _rows(
        spark,
        np.ones((1, 4)),
        LIFE_FEATURES,
        ("life_id", "cycle_id"),
        rul=("long", [9]),
    )
    actual = collect_sorted(
        RulForestTrainer().fit(cycle_df).transform(cycle_df),
        "rul_prediction",
        "rul_spread",
    )
    assert actual == [(9, 0)]


def test_site_detectors_match_independently_trained_detectors(
    cramped, monkeypatch, tmp_path
):
    monkeypatch.setattr(site_detectors, "ROWS_PER_SHARD", 90)
    site_expr = (
        "CASE WHEN seq < 500 THEN 'large' WHEN seq < 660 THEN 'Ölby ' ELSE 'tiny' END"
    )
    df = derive(
        _rows(cramped, FEATURES, FEATURE_NAMES),
        site=site_expr,
        is_training="seq % 4 > 0",
    )
    trainer = IsolationForest(n_trees=10, subsample_size=64)
    detectors, scored_df = SiteDetectors.fit_and_score(df, trainer)
    detectors.save(Folder(cramped, tmp_path))
    reloaded = SiteDetectors.load(Folder(cramped, tmp_path))
    assert_same_rows(reloaded.score(df, trainer.settings.row_keys), scored_df)

    columns = ("seq", "anomaly_score", "anomaly_flag")
    for name in ("large", "Ölby "):
        site_df = df.where(df.site == name)
        expected_df = trainer.fit(site_df.where("is_training")).transform(site_df)
        assert_same_rows(
            scored_df.where(f"has_model AND site = '{name}'").select(*columns),
            expected_df.select(*columns),
        )
    assert collect_sorted(scored_df.where("NOT has_model"), *columns) == [
        (seq, None, None) for seq in range(660, 700)
    ]


def test_largest_site_is_scored_without_shuffle(spark, monkeypatch):
    df = derive(
        _rows(spark, FEATURES, FEATURE_NAMES),
        site="IF(seq < 500, 'a', 'b')",
        is_training="true",
    )
    trainer = IsolationForest(n_trees=10, subsample_size=64)
    detectors, expected_df = SiteDetectors.fit_and_score(df, trainer)
    shuffled_counts = []
    original_cogroup = site_detectors.cogroup_in_shards

    def spy_cogroup(input_df, *args):
        shuffled_counts.extend(collect_sorted(input_df.groupBy("site").count()))
        return original_cogroup(input_df, *args)

    monkeypatch.setattr(site_detectors, "cogroup_in_shards", spy_cogroup)
    monkeypatch.setattr(site_detectors, "ROWS_PER_SHARD", 90)
    monkeypatch.setattr(site_detectors, "MAX_BROADCAST_SITES", 1, raising=False)
    assert_same_rows(detectors.score(df, trainer.settings.row_keys), expected_df)
    assert shuffled_counts == [("b", 200)]


def test_regimes_recover_separated_clusters_regardless_of_row_order(spark):
    true_centres = 50 * np.eye(4)[np.arange(200) % 4]
    samples_df = _rows(
        spark, true_centres + FEATURES[:200, :4], SENSORS, ("device_id", "seq")
    )
    regimes = RegimeTrainer().fit(samples_df)
    assigned_df = regimes.transform(samples_df)
    assert (
        len(
            set(
                collect_sorted(
                    derive(assigned_df, corner="seq % 4"), "corner", "regime"
                )
            )
        )
        == 4
    )
    regime_stats = np.array(
        collect_sorted(regimes.describe(assigned_df), "n_samples", *SENSORS)
    )
    np.testing.assert_allclose(np.sort(regime_stats), [[0, 0, 0, 50, 50]] * 4, atol=0.5)
    np.testing.assert_array_equal(
        RegimeTrainer().fit(_reorder_rows(samples_df)).centres, regimes.centres
    )
