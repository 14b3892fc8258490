"""Test tree evaluation, persistence and explanations against naive reference implementations."""

import cProfile
import math
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ripplewatch.models import forest as forest_module
from ripplewatch.models.base import ModelError
from ripplewatch.models.baseline import FeatureTransformer
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.classifier import Classifier
from ripplewatch.models.detector import (
    Detector,
    average_path_length,
    compute_raw_scores,
)
from ripplewatch.models.explain import compute_shapley_values
from ripplewatch.models.forest import Forest
from ripplewatch.models.regressor import Regressor
from ripplewatch.models.versions import ModelVersionStore
from ripplewatch.plans.scoring import batch_monitor, fault_explanations
from tests.helpers import SqlResults, assert_same_rows
from tests.rough_data import MODEL_TABLES, copy_models

FEATURES = ["a", "b", "c", "d", "e"]


def _make_random_forest(seed: int, depths: list[int]) -> Forest:
    """Build unbalanced trees with integer thresholds, so feature values often equal a threshold."""
    rng, nodes = np.random.default_rng(seed), []

    def add_subtree(remaining_depth: int) -> int:
        if remaining_depth == 0 or (remaining_depth < 3 and rng.random() < 0.2):
            nodes.append(
                (0, 0.0, len(nodes), len(nodes), rng.integers(1, 9), rng.normal())
            )
        else:
            left = add_subtree(remaining_depth - 1)
            right = add_subtree(remaining_depth - 1)
            split = rng.integers(len(FEATURES)), float(rng.integers(-2, 3))
            nodes.append((*split, left, right, nodes[left][4] + nodes[right][4], 0.0))
        return len(nodes) - 1

    roots = [add_subtree(depth) for depth in depths]
    return Forest(*map(np.array, zip(*nodes)), roots=np.array(roots))


def _expected_tree_value(forest: Forest, node: int, row, known_features) -> float:
    """Return the tree's expected output conditioned on the row's ``known_features``."""
    left = forest.left[node]
    right = forest.right[node]
    if left == node:
        return forest.value[node]
    if forest.feature[node] in known_features:
        child = left if row[forest.feature[node]] <= forest.threshold[node] else right
        return _expected_tree_value(forest, child, row, known_features)
    weighted_sum = sum(
        forest.n_samples[child]
        * _expected_tree_value(forest, child, row, known_features)
        for child in (left, right)
    )
    return weighted_sum / forest.n_samples[node]


def _get_subtree_features(forest: Forest, node: int) -> set[int]:
    if forest.left[node] == node:
        return set()
    child_features = (
        _get_subtree_features(forest, children[node])
        for children in (forest.left, forest.right)
    )
    return {forest.feature[node]}.union(*child_features)


def _brute_force_shapley(forest: Forest, row) -> np.ndarray:
    contributions = np.zeros(len(row))
    for root in forest.roots:
        features = _get_subtree_features(forest, root)
        subsets = (
            frozenset(s)
            for size in range(len(features) + 1)
            for s in combinations(features, size)
        )
        subset_values = {
            subset: _expected_tree_value(forest, root, row, subset)
            for subset in subsets
        }
        for subset in subset_values:
            for feature in features - subset:
                normalizer = len(features) * math.comb(len(features) - 1, len(subset))
                contributions[feature] += (
                    subset_values[subset | {feature}] - subset_values[subset]
                ) / normalizer
    return contributions


ROWS = np.random.default_rng(0).integers(-3, 4, (len(FEATURES), 60)).astype(float)


@pytest.mark.parametrize("depth", [0, 1, 6, 10])
def test_small_and_large_trees_route_rows_to_correct_leaves(depth):
    forest = _make_random_forest(depth, [depth, 2, depth])
    expected = [
        [_expected_tree_value(forest, root, row, range(5)) for row in ROWS.T]
        for root in forest.roots
    ]
    np.testing.assert_array_equal(list(forest.leaf_values(ROWS)), expected)


def test_small_tree_evaluation_is_vectorized_across_splits(monkeypatch):
    monkeypatch.setattr(forest_module, "_SWEEP_WORDS", 1, raising=False)
    forest = _make_random_forest(2, [6] * 40 + [0, 13])
    rows = np.tile(ROWS, 3)
    expected = [
        [_expected_tree_value(forest, root, row, range(5)) for row in rows.T]
        for root in forest.roots
    ]
    np.testing.assert_array_equal(list(forest.leaf_values(rows)), expected)
    with cProfile.Profile() as profile:
        forest.total(rows)
    assert sum(entry.callcount for entry in profile.getstats()) < 1000


def test_node_table_round_trips_regardless_of_row_order():
    forest = _make_random_forest(1, [4, 0, 7])
    table = forest.to_table(FEATURES, first_id=1000)
    shuffled = table.take(np.random.default_rng(0).permutation(table.num_rows))
    np.testing.assert_array_equal(
        Forest.from_table(shuffled, FEATURES).total(ROWS), forest.total(ROWS)
    )


def test_malformed_and_oversized_trees_are_rejected(monkeypatch):
    table = _make_random_forest(1, [4]).to_table(FEATURES)
    with pytest.raises(ModelError, match="feature other than"):
        Forest.from_table(table, ["z"])
    with pytest.raises(ModelError, match="does not exist"):
        Forest.from_table(table.slice(1), FEATURES)
    monkeypatch.setattr(forest_module, "MAX_NODES", 3)
    with pytest.raises(ModelError, match="may have 3 nodes"):
        Forest.from_table(table, FEATURES)


def test_average_path_length_scores_minus_one_half():
    assert average_path_length(np.array([1, 2, 256])) == pytest.approx(
        [0, 1, 10.244771]
    )
    single_leaf_forest = replace(_make_random_forest(0, [0]), n_samples=np.array([256]))
    assert set(compute_raw_scores(single_leaf_forest, 256, ROWS)) == {-0.5}


def test_shapley_values_match_brute_force():
    forest = _make_random_forest(2, [0, 3, 7])
    rows = ROWS[:, :6]
    base_value, contributions = compute_shapley_values(forest, rows)
    assert base_value == pytest.approx(
        sum(_expected_tree_value(forest, root, None, ()) for root in forest.roots)
    )
    expected = [_brute_force_shapley(forest, row) for row in rows.T]
    np.testing.assert_allclose(contributions.T, expected, atol=1e-12)


def test_latest_fault_explanations_use_scored_feature_vector(
    cramped, rough_dir, models, tmp_path
):
    expected = SqlResults(rough_dir)
    verdicts = expected["fleet_verdicts"].to_pandas(integer_object_nulls=True)
    latest_faults = (
        verdicts[verdicts.color == "red"].sort_values("seq").groupby("unit").last()
    )
    vectors = expected["fleet_vectors"].to_pandas().set_index(["unit", "seq"]).x

    explanations = fault_explanations(cramped, rough_dir, str(tmp_path)).collect()
    stored = pq.read_table(tmp_path / "fault_contributions.parquet").to_pandas()
    assert len(explanations) == len(latest_faults) > 1
    for row in explanations:
        verdict = latest_faults.loc[row.device_id]
        assert (row.seq, row.fault_type) == (verdict.seq, verdict.fault_type)
        forest = models.classifier.forests[
            models.classifier.classes.index(row.fault_type)
        ]
        shapley_values = _brute_force_shapley(
            forest, vectors[row.device_id, verdict.feature_seq]
        )
        stored_values = (
            stored[stored.device_id == row.device_id]
            .sort_values("feature_no")
            .contribution
        )
        np.testing.assert_allclose(stored_values, shapley_values, atol=1e-10)
        assert (
            row.top_feature
            == models.classifier.baseline.features[shapley_values.argmax()]
        )
        assert (row.top_contribution, row.margin - row.base_margin) == pytest.approx(
            (max(shapley_values), sum(shapley_values))
        )


def test_saved_models_produce_same_verdicts(spark, models, folder, rough_dir):
    for model in (models.detector, models.classifier, models.regressor):
        model.deploy(folder)
    assert_same_rows(
        batch_monitor(spark, rough_dir, model_dir=folder.path),
        batch_monitor(spark, rough_dir),
    )
    table_paths = Path(folder.path).glob("*_versions/*/model_nodes.parquet")
    node_ids = [
        node_id
        for path in table_paths
        for node_id in pq.read_table(path)["node_id"].to_pylist()
    ]
    assert len(node_ids) == len(set(node_ids)) > 0


@pytest.mark.parametrize(
    "missing", [*MODEL_TABLES, "detector", "classifier", "regressor"]
)
def test_load_fails_when_table_or_model_is_missing(small_dir, folder, missing):
    for table in set(MODEL_TABLES) - {missing}:
        filters = [("model_name", "!=", missing)] if table == "model_nodes" else None
        rows = pq.read_table(f"{small_dir}/{table}.parquet", filters=filters)
        pq.write_table(rows, f"{folder.path}/{table}.parquet")
    with pytest.raises(ModelError, match="missing"):
        ModelBundle.load(folder)


def test_load_rejects_mismatched_baseline(models, folder):
    replace(models.classifier.baseline, means=(0.0,) * 18).write_tables(folder)
    models.classifier.write_tables(folder)
    with pytest.raises(ModelError, match="another baseline"):
        Classifier.load_current(folder)


def test_deploying_one_model_does_not_affect_others(small_dir, models, folder):
    copy_models(small_dir, folder.path)
    shifted_baseline = replace(models.detector.baseline, means=(0.0,) * 18)
    replace(models.detector, baseline=shifted_baseline).deploy(folder)
    replace(shifted_baseline, scales=(1.0,) * 18).deploy(folder)
    loaded = ModelBundle.load(folder)
    assert loaded.detector.baseline == shifted_baseline
    assert loaded.classifier.baseline == models.classifier.baseline


def test_interrupted_save_keeps_previous_models_current(small_dir, models, folder):
    class Interrupted(Classifier):
        def write_tables(self, version):
            raise InterruptedError

    copy_models(small_dir, folder.path)
    version_store = ModelVersionStore(folder, Detector, Classifier)
    detector = replace(models.detector, offset=0.0)
    with pytest.raises(InterruptedError):
        version_store.add(detector, Interrupted(detector.baseline, (), ()))
    assert ModelBundle.load(folder).detector.offset == models.detector.offset
    version_store.promote(version_store.add(detector, models.classifier))
    assert ModelBundle.load(folder).detector.offset == 0


def test_features_standardized_by_any_baseline_are_not_scaled_twice(
    spark, small_dir, models
):
    telemetry_df = spark.read.parquet(f"{small_dir}/telemetry.parquet")
    expected = SqlResults(small_dir)["anomaly_scores"]
    detector_baseline = models.detector.baseline
    for baseline in (
        detector_baseline,
        replace(detector_baseline, means=(0.0,) * 18, scales=(2.0,) * 18),
    ):
        scored_df = models.detector.transform(
            FeatureTransformer(baseline).transform(telemetry_df)
        )
        assert_same_rows(scored_df.select(*expected.schema.names), expected)


def test_version_is_loaded_only_after_promotion(small_dir, models, folder):
    def count_loaded_trees() -> int:
        return len(ModelBundle.load(folder).regressor.forest.roots)

    copy_models(small_dir, folder.path)
    version_store = ModelVersionStore(folder, Regressor)
    trees = models.regressor.forest
    version = version_store.add(Regressor(replace(trees, roots=trees.roots[:3])))
    assert count_loaded_trees() == 100
    version_store.promote(version)
    assert count_loaded_trees() == 3

    version_store.location(version + 1).mark("_left_by_an_interrupted_save")
    with pytest.raises(ModelError):
        version_store.promote(version + 1)
    assert count_loaded_trees() == 3
    version_store.promote(0)
    assert count_loaded_trees() == 100
