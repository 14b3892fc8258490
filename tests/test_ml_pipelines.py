"""Tests that estimators and models work with Spark ML params, pipelines, tuning and persistence."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from ripplewatch.models import cascade as cascading
from ripplewatch.models.base import ModelError
from ripplewatch.models.baseline import FeatureScaler, FeatureTransformer
from ripplewatch.models.boosting import GradientBoostingTrainer
from ripplewatch.models.chains import (
    PipelineModelStore,
    AucEvaluator,
    WindowTrial,
    select_best_trial,
    build_detector_pipeline,
    fingerprint,
)
from ripplewatch.models.classifier import Classifier, diagnoses
from ripplewatch.models.detector import Detector, IsolationForest
from ripplewatch.models.regimes import RegimeTrainer, Regimes
from ripplewatch.models.regressor import RulForestTrainer
from ripplewatch.operators.features import (
    LIFE_FEATURES,
    extract_features,
    feature_names,
)
from ripplewatch.plans.inputs import fault_runs, healthy_runs, load_labelled_features
from ripplewatch.plans.training import feature_window_tuning, tuned_anomaly_scores
from ripplewatch.schema import SENSORS
from ripplewatch.sources.storage import Folder, materialize
from ripplewatch.sources.tables import read_table
from tests.helpers import SqlResults, assert_same_rows, collect_sorted, write_table


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return materialize(load_labelled_features(spark, small_dir))


def test_settings_are_validated_and_copied_as_spark_params():
    trainer = IsolationForest(7, contamination=0)
    assert (trainer.settings.n_trees, trainer.getOrDefault("seed")) == (7, 42)
    assert (
        "n_trees: the number of trees (default: 100, current: 7)"
        in trainer.explainParams()
    )
    copy = trainer.copy({trainer.seed: 1, IsolationForest().n_trees: 2})
    assert (copy.settings.seed, copy.settings.n_trees, trainer.settings.seed) == (
        1,
        7,
        42,
    )
    for invalid_kwargs in ({"n_trees": "many"}, {"depth": 3}, {"baseline": 1}):
        with pytest.raises(TypeError):
            IsolationForest(**invalid_kwargs)


def test_window_param_propagates_to_all_pipeline_stages(spark, small_dir):
    runs_df = fault_runs(spark, small_dir).fillna("Healthy")
    pipeline = build_detector_pipeline()
    scaler, forest = pipeline.getStages()
    pipeline.setStages(
        [scaler, forest, GradientBoostingTrainer(n_rounds=1, max_depth=2)]
    )
    pipeline_model = pipeline.fit(runs_df, {scaler.window: 7, forest.n_trees: 10})
    transformer, detector, classifier = pipeline_model.stages
    assert transformer.baseline == detector.baseline == classifier.baseline
    assert (
        detector.baseline.features == feature_names(7) and scaler.settings.window == 10
    )

    features_df = materialize(extract_features(runs_df, "run_id", 7))
    assert detector.contents == IsolationForest(10, window=7).fit(features_df).contents
    telemetry_df = read_table(spark, small_dir, "telemetry")
    scored_df = pipeline_model.transform(telemetry_df, {transformer.key: "device_id"})
    assert scored_df.dropna(subset=["anomaly_score", "fault_type"]).count() > 3000


def test_unfitted_pipeline_round_trip_preserves_settings(spark, models, tmp_path):
    stages = [
        FeatureScaler(15, "run_id"),
        IsolationForest(row_keys=("unit", "seq"), baseline=None),
        GradientBoostingTrainer(models.classifier.baseline, overlap=True),
        RulForestTrainer(max_depth=3),
        RegimeTrainer(),
    ]
    Pipeline(stages=stages).save(str(tmp_path))
    for stage, loaded in zip(
        stages, Pipeline.load(str(tmp_path)).getStages(), strict=True
    ):
        assert (type(loaded), loaded.uid, loaded.settings) == (
            type(stage),
            stage.uid,
            stage.settings,
        )


def test_saved_pipeline_scores_identically_in_new_application(
    spark, models, small_dir, tmp_path
):
    baseline = models.detector.baseline
    sensor_baseline = replace(
        baseline, features=SENSORS, means=(0.0,) * 4, scales=(1.0, 2.0, 3.0, 4.0)
    )
    life_feature_aliases = ", ".join(f"{name}_10 AS {name}" for name in LIFE_FEATURES)
    pipeline_model = PipelineModel(
        [
            FeatureTransformer(baseline, "run_id"),
            models.detector,
            models.classifier,
            SQLTransformer(statement=f"SELECT *, {life_feature_aliases} FROM __THIS__"),
            models.regressor,
            Regimes(
                sensor_baseline,
                np.array([[0.0, 1, 0, 0], [1, 0, 0.5, 0], [0, 0, 2, 2]]),
            ),
        ]
    )
    pipeline_model.save(str(tmp_path))
    script = f"""if True:
        from pyspark.ml import PipelineModel
        from pyspark.sql import SparkSession
        from ripplewatch.models.chains import fingerprint
        from ripplewatch.plans.inputs import fault_runs
        settings = {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "1"}}
        spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
        print(fingerprint(PipelineModel.load({str(tmp_path)!r}), fault_runs(spark, {small_dir!r})))
    """
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root, timeout=600
    )
    expected = fingerprint(pipeline_model, fault_runs(spark, small_dir))
    assert stdout.decode().splitlines()[-1] == str(expected)


def test_save_requires_explicit_overwrite_and_load_checks_model_type(
    spark, models, tmp_path
):
    path = str(tmp_path / "model")
    with pytest.raises(ModelError, match="no stage"):
        Detector.load(path)
    models.detector.save(path)
    stricter_detector = replace(models.detector, offset=0.0)
    with pytest.raises(FileExistsError):
        stricter_detector.save(path)
    assert Detector.load(path).contents == models.detector.contents
    stricter_detector.write().overwrite().save(path)
    assert Detector.load(path).offset == 0
    with pytest.raises(ModelError, match="not a Classifier"):
        Classifier.load(path)


def test_deploy_rejects_pipeline_that_scores_differently_after_reload(
    spark, models, small_dir, folder, monkeypatch
):
    pipeline_model = PipelineModel(
        [FeatureTransformer(models.detector.baseline, "run_id"), models.detector]
    )
    monkeypatch.setattr(
        Detector, "read_tables", lambda _: replace(models.detector, offset=0.0)
    )
    with pytest.raises(ModelError, match="scores differently"):
        PipelineModelStore(folder).deploy(
            pipeline_model, healthy_runs(spark, small_dir)
        )
    with pytest.raises(ModelError, match="no chain"):
        PipelineModelStore(folder).load_current()


def test_deployed_pipeline_scores_raw_telemetry(spark, models, small_dir, folder):
    pipeline_model = PipelineModel(
        [FeatureTransformer(models.detector.baseline, "run_id"), models.detector]
    )
    PipelineModelStore(folder).deploy(pipeline_model, healthy_runs(spark, small_dir))
    actual_df = tuned_anomaly_scores(spark, small_dir, folder.path).where(
        "window_size = 10"
    )
    expected = SqlResults(small_dir)["anomaly_scores"].drop_columns("raw_score")
    assert_same_rows(actual_df.drop("window_size"), expected)


def test_train_validation_split_selects_best_detector(labelled):
    forest = IsolationForest(n_trees=20)
    grid = ParamGridBuilder().addGrid(forest.subsample_size, [2, 128]).build()
    evaluator = AucEvaluator("v_ripple_pkpk_std_10 > 0.004 OR i_load_std_10 > 1")
    tuned = TrainValidationSplit(
        estimator=forest, estimatorParamMaps=grid, evaluator=evaluator
    )
    tuned = tuned.setSeed(0).setParallelism(2).fit(labelled)
    # With a subsample size of 2, every row gets the same score, so the AUC is 0.5.
    assert tuned.validationMetrics[0] == 0.5 and tuned.bestModel.subsample_size == 128


def test_window_tuning_reports_and_saves_best_pipeline(spark, medium_dir, folder):
    trials = feature_window_tuning(spark, medium_dir, folder.path).toPandas()
    trials = trials.set_index("window_size").sort_index()
    assert list(trials.index) == [5, 10, 15] and list(trials.is_best).count(True) == 1
    assert (trials.auc > 0.65).all() and (trials.false_alarm_rate < 0.15).all()

    def load_full_window_rows(table: str, window: int) -> pd.DataFrame:
        rows = pd.read_parquet(f"{medium_dir}/{table}.parquet").drop_duplicates(
            ["run_id", "seq"]
        )
        is_valid = np.isfinite(rows.sort_values("seq")[list(SENSORS)]).all(axis=1)
        n_valid = is_valid.groupby(rows.run_id).rolling(window).sum().droplevel(0)
        return rows[n_valid.reindex(rows.index) == window]

    run_ids = sorted(set(pd.read_parquet(f"{medium_dir}/healthy_runs.parquet").run_id))
    first_holdout_id = run_ids[len(run_ids) * 8 // 10]
    for window, trial in trials.iterrows():
        is_holdout = (
            load_full_window_rows("healthy_runs", window).run_id >= first_holdout_id
        )
        n_faulty = (
            load_full_window_rows("fault_runs", window).fault_label.dropna()
            != "Healthy"
        ).sum()
        assert tuple(trial.iloc[:3]) == (
            (~is_holdout).sum(),
            is_holdout.sum(),
            n_faulty,
        )

    pipeline_model = PipelineModelStore(folder).load_current()
    best = trials.loc[trials.auc.idxmax()]
    assert best.is_best and pipeline_model.stages[0].baseline.window == best.name
    healthy = pipeline_model.transform(healthy_runs(spark, medium_dir)).where(
        f"run_id >= {first_holdout_id}"
    )
    faulty = pipeline_model.transform(fault_runs(spark, medium_dir)).where(
        "fault_label != 'Healthy'"
    )
    healthy, faulty = (
        np.array(collect_sorted(df, "anomaly_score")).ravel()
        for df in (healthy, faulty)
    )
    auc = np.mean(
        [np.mean(score < healthy) + np.mean(score == healthy) / 2 for score in faulty]
    )
    expected = (np.mean(healthy < 0), np.mean(faulty < 0), auc)
    assert (best.false_alarm_rate, best.detection_rate, best.auc) == pytest.approx(
        expected
    )


def test_tuning_skips_windows_with_too_few_rows_and_prefers_smallest_on_ties(
    spark, tmp_path
):
    def make_run(run_id: int, length: int) -> list[dict]:
        readings = dict.fromkeys(SENSORS, 1.0) | {"fault_label": "Overheat"}
        return [{"run_id": run_id, "seq": seq, **readings} for seq in range(length)]

    write_table(tmp_path, "healthy_runs", make_run(1, 12) + make_run(2, 5))
    write_table(tmp_path, "fault_runs", make_run(1, 16))
    actual = collect_sorted(
        feature_window_tuning(spark, str(tmp_path), str(tmp_path / "models"))
    )
    expected_counts = [(5, 8, 1, 12), (10, 3, 0, 7), (15, 0, 0, 2)]
    assert actual == [(*row, None, None, None, False) for row in expected_counts]
    assert not Folder(spark, tmp_path / "models").exists()

    tied_trials = [
        WindowTrial(window, 9, 9, 9, auc=0.7, chain=PipelineModel([]))
        for window in (15, 5, 10)
    ]
    assert select_best_trial(tied_trials).window_size == 5


def test_cascade_classifies_only_anomalous_rows(models, labelled, monkeypatch):
    shifted_baseline = replace(models.classifier.baseline, means=(0.5,) * 18)
    classifier = replace(models.classifier, baseline=shifted_baseline)
    feature_cols = feature_names()[::-1]
    expected = classifier.transform(models.detector.transform(labelled)).toPandas()
    matrix = expected[list(feature_cols)].to_numpy().T.copy()
    matrix[3, ::10] = np.nan
    is_scored = np.arange(len(expected)) % 10 > 0
    is_classified = is_scored & (expected.anomaly_flag == -1).to_numpy()

    batch_sizes = []
    monkeypatch.setattr(
        cascading,
        "diagnoses",
        lambda trees, x: batch_sizes.append(x.shape[1]) or diagnoses(trees, x),
    )
    actual = cascading.build_cascade_scorer(models.detector, classifier, feature_cols)(
        matrix
    )
    assert (
        batch_sizes == [is_classified.sum()]
        and 0 < is_classified.sum() < is_scored.sum()
    )
    np.testing.assert_array_equal(
        actual["anomaly_score"], expected.anomaly_score.where(is_scored)
    )
    np.testing.assert_array_equal(
        actual["confidence"], expected.confidence.where(is_classified)
    )
    class_index = expected.fault_type.map(classifier.classes.index).where(
        is_classified, -1
    )
    assert list(actual["class_index"]) == list(class_index)
