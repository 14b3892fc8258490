"""Tests that the optimized RUL random forest builds the same trees as MLlib on synthetic cycles."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from ripplewatch.models import bagging, bootstrap, forest
from ripplewatch.models.base import ModelError, as_matrix, repartition_deterministically
from ripplewatch.models.regressor import RulForestTrainer, life_estimates
from ripplewatch.operators.features import LIFE_FEATURES


def _cycles(spark, n_rows: int, seed: int = 5):
    """Generate cycles with a continuous, a discrete, a constant and an uninformative feature."""
    rng = np.random.default_rng(seed)
    continuous, discrete, uninformative, noise = rng.normal(size=(4, n_rows))
    features = dict(
        zip(
            LIFE_FEATURES,
            (continuous, discrete.round(), np.full(n_rows, 3.0), uninformative),
        )
    )
    rul = np.abs(20 * continuous + 10 * discrete + 3 * noise).astype(int).clip(max=40)
    keys = {"life_id": np.arange(n_rows) % 7, "cycle_id": np.arange(n_rows)}
    return spark.createDataFrame(pa.table({**keys, **features, "rul": rul}))


def _assert_matches_mllib(trainer: RulForestTrainer, cycles_df):
    settings = trainer.settings
    assembler = VectorAssembler(inputCols=list(LIFE_FEATURES), outputCol="features")
    model = RandomForestRegressor(
        labelCol="rul",
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.n_bins,
        seed=settings.seed,
        featureSubsetStrategy="all",
    ).fit(
        assembler.transform(
            repartition_deterministically(cycles_df, settings.row_keys, "")
        )
    )
    holdout_df = model.transform(
        assembler.transform(_cycles(cycles_df.sparkSession, 2000, seed=6))
    )
    *features, expected = as_matrix(
        holdout_df.select(*LIFE_FEATURES, "prediction").toArrow().columns
    )
    actual = life_estimates(trainer.fit(cycles_df).forest, np.array(features))
    np.testing.assert_allclose(actual["rul_prediction"], expected, rtol=0, atol=1e-11)


@pytest.mark.parametrize("seed, n_expected", [(43, 300_000), (-7, 0), (2**40 + 5, 100)])
def test_poisson_sampler_matches_jvm_across_chunk_sizes(
    spark, monkeypatch, seed, n_expected
):
    monkeypatch.setattr(bootstrap, "MAX_LANES", 19)
    jvm = spark._jvm
    poisson = jvm.org.apache.commons.math3.distribution.PoissonDistribution(1.0)
    poisson.reseedRandomGenerator(seed)
    sampler = bootstrap.PoissonSampler(seed, n_expected)
    actual = np.concatenate([sampler.take(n) for n in (1, 0, 999, 200_000, 99_000)])
    expected = jvm.java.util.Arrays.toString(poisson.sample(300_000))[1:-1].split(", ")
    np.testing.assert_array_equal(actual, np.array(expected, int))


@pytest.mark.parametrize("n_rows, max_depth", [(40, 10), (3000, 10), (300, 0)])
def test_trees_match_mllib(spark, n_rows, max_depth):
    _assert_matches_mllib(
        RulForestTrainer(n_trees=4, max_depth=max_depth), _cycles(spark, n_rows)
    )


def test_trees_match_mllib_with_shards_tree_groups_and_deferred_leaves(
    spark, monkeypatch
):
    monkeypatch.setattr(bagging, "ROWS_PER_SHARD", 10_000)
    monkeypatch.setattr(bagging, "TREES_PER_GROVE", 2)
    monkeypatch.setattr(bagging, "MAX_TALLIED_BINS", 7 * 4 * 300)
    trainer = RulForestTrainer(n_trees=3, max_depth=5, seed=9, n_bins=300)
    _assert_matches_mllib(trainer, _cycles(spark, 26_000))


def test_sampled_bins_match_mllib_on_large_input(spark):
    _assert_matches_mllib(
        RulForestTrainer(n_trees=2, max_depth=4), _cycles(spark, 200_000)
    )


def test_later_passes_aggregate_at_most_half_the_samples_and_survive_cache_eviction(
    spark, monkeypatch
):
    trainer = RulForestTrainer(n_trees=3, max_depth=4)
    cycles_df = _cycles(spark, 500)
    expected = trainer.fit(cycles_df)
    sc = spark.sparkContext
    fractions = []
    original_broadcast = sc.broadcast

    def evict_cache_and_broadcast(tree_groups):
        for rdd_id in sc._jsc.getPersistentRDDs():
            sc._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        (group,) = tree_groups
        node_sizes = group.trees.n_samples
        fractions.append(
            node_sizes[group.tips].sum() / max(1, node_sizes[group.trees.roots].sum())
        )
        return original_broadcast(tree_groups)

    monkeypatch.setattr(sc, "broadcast", evict_cache_and_broadcast)
    assert trainer.fit(cycles_df).contents == expected.contents
    assert len(fractions) == 4 and all(
        0 < fraction <= 0.5 for fraction in fractions[1:]
    )


def test_training_does_not_mutate_forest_class(spark):
    RulForestTrainer(n_trees=1, max_depth=1).fit(_cycles(spark, 20))
    assert forest.Forest.__post_init__.__globals__ is vars(forest)


def test_pickled_sampler_works_without_package_installed():
    sampler = bootstrap.PoissonSampler(1, 0)
    script = (
        "import pickle, sys; sys.modules['ripplewatch'] = None;"
        " print(pickle.load(sys.stdin.buffer).take(50_000).sum())"
    )
    total = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(sampler)
    )
    assert int(total) == sampler.take(50_000).sum()


def test_fit_rejects_missing_values(spark):
    cycles_df = _cycles(spark, 20).replace(3.0, None, LIFE_FEATURES[2])
    with pytest.raises(ModelError, match="finite"):
        RulForestTrainer(n_trees=2).fit(cycles_df)
