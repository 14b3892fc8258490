"""Test the accuracy and saved artifacts of the training jobs at full settings on sample data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from ripplewatch.models.base import ModelError
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.regressor import Regressor
from ripplewatch.models.release import publish_models
from ripplewatch.models.versions import ModelVersionStore
from ripplewatch.plans import training
from ripplewatch.schema import SENSORS
from ripplewatch.sources.storage import Folder
from tests.helpers import SqlResults, prefetch_results

OVERLAPPING = ("train_and_monitor", "fault_classifier_holdout")


def parametrize_job(name: str):
    return pytest.mark.parametrize("name", [name])


@pytest.fixture(scope="module")
def runs(request, spark, medium_dir, tmp_path_factory):
    """Provide each job's result and output directory, keyed by job name."""
    root = tmp_path_factory.mktemp("training")

    def run_job(name: str) -> tuple[pd.DataFrame, Path]:
        output_dirs = [str(root / name)] * {
            "rul_depth_tuning": 0,
            "train_and_monitor": 2,
        }.get(name, 1)
        # One job covers exact classifier training; the other two use the faster overlapping rounds.
        options = {"overlap_rounds": True} if name in OVERLAPPING else {}
        result_df = getattr(training, name)(spark, medium_dir, *output_dirs, **options)
        return result_df.toPandas(), root / name

    yield from prefetch_results(request, "name", run_job)


@pytest.fixture(scope="module")
def expected(medium_dir):
    results = SqlResults(medium_dir)
    return lambda table: results[table].to_pandas()


@pytest.fixture(scope="module")
def cycles(expected):
    return (
        expected("cycle_features")
        .dropna()
        .merge(expected("life_split").drop(columns="n_cycles"))
    )


@parametrize_job("train_and_monitor")
def test_newly_trained_models_detect_worn_capacitors(runs, name, expected, spark):
    verdicts, output_dir = runs[name].result()
    inputs = expected("fleet_inputs")
    rows = verdicts.merge(inputs, validate="1:1")
    assert len(rows) == len(verdicts) == len(inputs)
    assert (rows.is_scored == rows.is_ready).all()
    assert (rows.is_scored == rows.rul_prediction.notna()).all()
    scored = rows[rows.is_scored].assign(is_green=rows.color == "green")
    metrics = ["anomaly_score", "rul_prediction", "is_green"]
    worn = scored[scored.v_ripple_pkpk > 0.1]
    healthy = scored[scored.v_ripple_pkpk < 0.04]
    assert (worn[metrics].mean() < healthy[metrics].mean()).all()

    models = ModelBundle.load(Folder(spark, output_dir))
    forests = (
        models.detector.forest,
        models.regressor.forest,
        *models.classifier.forests,
    )
    assert [len(trees.roots) for trees in forests] == [100] * 6
    depths = [trees.layout[1].max() for trees in forests]
    assert (*depths[:2], max(depths[2:])) == (8, 10, 5)


@parametrize_job("rul_depth_tuning")
def test_every_depth_beats_mean_baseline_in_cross_validation(runs, name, cycles):
    scores, _ = runs[name].result()
    assert len(scores) == 15
    for row in scores.itertuples():
        in_test_fold = cycles.life_no % 5 == row.fold
        assert (row.n_train, row.n_test) == ((~in_test_fold).sum(), in_test_fold.sum())
        baseline_mae = (
            (cycles.rul[in_test_fold] - cycles.rul[~in_test_fold].mean()).abs().mean()
        )
        assert row.baseline_mae == pytest.approx(baseline_mae)
    by_depth = scores.groupby("max_depth").mean()
    assert (by_depth.mae <= 0.6 * by_depth.baseline_mae).all()
    assert (scores.is_best == (scores.max_depth == by_depth.mae.idxmin())).all()


@parametrize_job("train_rul_model")
def test_regressor_beats_mean_baseline_on_holdout(runs, name, cycles):
    rows, output_dir = runs[name].result()
    train = cycles[cycles.split == "train"]
    holdout = cycles[cycles.split == "holdout"]
    assert len(rows) == len(holdout) == len(rows.merge(holdout))
    assert rows.predicted_rul.between(train.rul.min(), train.rul.max()).all()
    mae = (rows.predicted_rul - rows.rul).abs().mean()
    assert mae <= 0.6 * (rows.rul - train.rul.mean()).abs().mean()
    assert pd.read_parquet(output_dir / "reports/rul_holdout.parquet").mae[
        0
    ] == pytest.approx(mae)


@parametrize_job("rul_retrain_and_promote")
def test_candidate_is_promoted_only_if_mae_improves(
    runs, name, expected, cycles, spark
):
    lives, output_dir = runs[name].result()
    lives = lives.set_index("life_id").sort_index()
    assert list(lives.n_cycles.items()) == list(
        cycles[cycles.split == "holdout"].groupby("life_id").size().items()
    )
    errors = expected("cycle_errors")
    np.testing.assert_allclose(
        lives.deployed_mae,
        errors.error.abs().groupby(errors.life_id).mean()[lives.index],
    )
    is_better = (lives.candidate_mae - lives.deployed_mae) @ lives.n_cycles < 0
    assert set(lives.is_promoted) == {is_better}

    version_store = ModelVersionStore(Folder(spark, output_dir), Regressor)
    assert version_store.current == (2 if is_better else 1)
    decision = pd.read_parquet(f"{version_store.location(2).path}/decision.parquet")
    assert decision.is_promoted[0] == is_better


@parametrize_job("site_detectors")
def test_each_site_flags_one_percent_of_its_training_rows(runs, name, expected):
    rows, output_dir = runs[name].result()
    labels = expected("rule_labels").merge(
        expected("designed_samples")[["device_id", "seq", "site"]]
    )
    assert len(rows) == len(expected("feature_table"))
    assert len(rows) == len(
        rows.merge(labels.assign(is_training=labels.fault_label == "Healthy"))
    )
    for _, site_rows in rows.groupby("site"):
        n_training = site_rows.is_training.sum()
        assert (
            set(site_rows.has_model)
            == set(site_rows.anomaly_score.notna())
            == {n_training >= 256}
        )
        if n_training >= 256:
            assert (
                abs(
                    (site_rows.anomaly_flag[site_rows.is_training] == -1).sum()
                    - n_training / 100
                )
                <= 1
            )
    mean_scores = rows.groupby("is_training").anomaly_score.mean()
    assert mean_scores[False] < mean_scores[True]
    assert set(pd.read_parquet(output_dir / "site_offsets.parquet").site) == set(
        rows.site[rows.has_model]
    )


@parametrize_job("operating_regimes")
def test_fleet_samples_cluster_into_four_regimes(runs, name, expected):
    assigned, output_dir = runs[name].result()
    sensors = list(SENSORS)
    samples = expected("samples").dropna(subset=sensors)
    rows = assigned.merge(samples)
    assert len(rows) == len(assigned) == len(samples)
    assert set(rows.regime) == {0, 1, 2, 3}
    assert rows.squared_distance.mean() < 2.2
    z = (rows[sensors] - rows[sensors].mean()) / rows[sensors].std(ddof=0)
    centroid_sq_distances = ((z - z.groupby(rows.regime).transform("mean")) ** 2).sum(
        axis=1
    )
    assert 0.99 < centroid_sq_distances.mean() / rows.squared_distance.mean() < 1 + 1e-6
    assert pd.read_parquet(
        output_dir / "regime_centres.parquet"
    ).n_samples.sum() == len(rows)


def test_model_is_published_only_if_it_reloads_unchanged(models, folder):
    class Lossy(Regressor):
        def write_tables(self, version):
            Regressor(self.forest.cut_at(2)).write_tables(version)

    # Truncation leaves unreachable nodes. They are not saved, so the reload check must ignore them.
    shallow = models.regressor.forest.cut_at(3)
    publish_models(folder, Regressor(shallow))
    with pytest.raises(ModelError, match="differ when reloaded"):
        publish_models(folder, Lossy(shallow))
    assert ModelVersionStore(folder, Lossy).current == 0
    assert Regressor.load_current(folder).contents == Regressor(shallow).contents


def test_training_fails_when_train_or_holdout_split_is_empty(
    spark, rough_dir, tmp_path
):
    lives_df = spark.read.parquet(f"{rough_dir}/life_samples.parquet")
    lives_df.where("life_id = 7").write.parquet(str(tmp_path / "life_samples.parquet"))
    with pytest.raises(ModelError, match="too few"):
        training.train_rul_model(spark, str(tmp_path))
