"""Jobs that train, evaluate and save the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.models.base import ModelError
from ripplewatch.models.baseline import Baseline
from ripplewatch.models.boosting import GradientBoostingTrainer
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.chains import (
    PipelineModelStore,
    select_best_trial,
    build_detector_pipeline,
    evaluate_windows,
)
from ripplewatch.models.detector import IsolationForest
from ripplewatch.models.regimes import RegimeTrainer
from ripplewatch.models.regressor import RulForestTrainer, Regressor
from ripplewatch.models.release import publish_models
from ripplewatch.models.selection import compare_regressors, cross_validate_depths
from ripplewatch.models.site_detectors import SiteDetectors
from ripplewatch.models.versions import ModelVersionStore
from ripplewatch.operators.deliveries import SAMPLE_KEYS
from ripplewatch.operators.electrical import (
    NO_FAULT,
    with_device_attributes,
    with_rule_label,
)
from ripplewatch.operators.features import feature_names
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.lifecycle import HOLDOUT, TRAIN, split_in_order
from ripplewatch.operators.metrics import (
    compute_classification_report,
    compute_flag_rates,
    compute_rul_errors,
)
from ripplewatch.operators.monitor import (
    VERDICT_COLUMNS,
    build_buffered_series,
    monitor_series,
)
from ripplewatch.plans.inputs import (
    NOMINAL_RESISTANCES,
    fault_runs,
    load_fleet_features,
    load_fleet_samples,
    load_healthy_features,
    healthy_runs,
    load_labelled_features,
    register,
    load_split_cycles,
)
from ripplewatch.schema import GROUND_TRUTH_COLUMNS, SENSORS
from ripplewatch.session import run_concurrently, create_local_dataframe
from ripplewatch.sources.storage import (
    Folder,
    materialize,
    publish_table,
    publish_report,
)
from ripplewatch.sources.tables import read_telemetry

TUNING_DEPTHS = (4, 7, 10)
TUNING_FOLDS = 5
TUNING_WINDOWS = (5, 10, 15)
_TRIAL_SCHEMA = (
    "window_size int, n_train bigint, n_holdout bigint, n_faulty bigint,"
    " false_alarm_rate double, detection_rate double, auc double, is_best boolean"
)


def isolation_forest_fit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit the detector on the healthy runs, calibrated to flag 1% of them, and score those runs."""
    healthy_df = materialize(load_healthy_features(spark, data_dir))
    fitted_detector = IsolationForest().fit(healthy_df)
    models = Folder.or_scratch(spark, model_dir)
    _, detector = publish_models(
        models, fitted_detector.baseline, fitted_detector, rescoring=healthy_df
    )
    scored_df = detector.transform(healthy_df)
    return scored_df.select(
        "run_id", "seq", "raw_score", "anomaly_score", "anomaly_flag"
    )


def train_health_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    overlap_rounds: bool = False,
) -> DataFrame:
    """Train and save the detector and the fault classifier, and score the labelled rows with them.

    The detection rate and classification report are saved under ``reports`` in the model folder.
    ``overlap_rounds`` trains a slightly coarser classifier in a fifth of the passes.
    """
    models = Folder.or_scratch(spark, model_dir)
    return _train_health_models(spark, data_dir, models, overlap_rounds)


def train_rul_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the remaining useful life (RUL) regressor, and score the holdout cycles.

    The holdout error and R squared are saved under ``reports`` in the model folder.
    """
    return _train_rul_model(spark, data_dir, Folder.or_scratch(spark, model_dir))


def train_and_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    overlap_rounds: bool = False,
) -> DataFrame:
    """Train all models on bench data, save and reload them, then score the fleet telemetry."""
    models = Folder.or_scratch(spark, model_dir)
    telemetry_df = read_telemetry(spark, data_dir, *SENSORS)
    series, *_ = run_concurrently(
        spark,
        lambda: build_buffered_series(telemetry_df),
        lambda: _train_health_models(
            spark, data_dir, models, overlap_rounds, rescore=True
        ),
        lambda: _train_rul_model(spark, data_dir, models, rescore=True),
    )
    verdicts_df = monitor_series(series, ModelBundle.load(models)).rows
    verdicts_df = verdicts_df.selectExpr(
        *SAMPLE_KEYS, "is_ready AS is_scored", *VERDICT_COLUMNS
    )
    return publish_table(verdicts_df, Folder.or_scratch(spark, output_dir), "verdicts")


def _train_health_models(
    spark: SparkSession,
    data_dir: str,
    models: Folder,
    overlap_rounds: bool,
    rescore: bool = False,
) -> DataFrame:
    pipeline_model, labelled_df = run_concurrently(
        spark,
        lambda: build_detector_pipeline().fit(healthy_runs(spark, data_dir)),
        lambda: materialize(load_labelled_features(spark, data_dir)),
    )
    transformer, detector = pipeline_model.stages
    baseline = transformer.baseline
    classifier = GradientBoostingTrainer(baseline, overlap=overlap_rounds).fit(
        labelled_df
    )
    _, detector, classifier = publish_models(
        models,
        baseline,
        detector,
        classifier,
        rescoring=labelled_df if rescore else None,
    )
    scored_df = materialize(
        classifier.transform(detector.transform(labelled_df)).selectExpr(
            "run_id",
            "seq",
            "fault_label",
            "anomaly_score",
            "anomaly_flag",
            "fault_type AS predicted_label",
            "confidence",
        )
    )
    reports_folder = models / "reports"
    run_concurrently(
        spark,
        lambda: publish_report(
            compute_flag_rates(scored_df), reports_folder, "detection_rate"
        ),
        lambda: publish_report(
            compute_classification_report(scored_df), reports_folder, "class_report"
        ),
    )
    return scored_df


def _train_rul_model(
    spark: SparkSession, data_dir: str, models: Folder, rescore: bool = False
) -> DataFrame:
    train_df, holdout_df = _split_train_holdout(load_split_cycles(spark, data_dir))
    (regressor,) = publish_models(
        models,
        RulForestTrainer().fit(train_df),
        rescoring=holdout_df if rescore else None,
    )
    predictions_df = materialize(regressor.transform(holdout_df))
    publish_report(
        compute_rul_errors(predictions_df), models / "reports", "rul_holdout"
    )
    return predictions_df.selectExpr(
        "life_id", "cycle_id", "rul", "rul_prediction AS predicted_rul"
    )


def _split_train_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into training and holdout sets, raising if either is empty."""
    train_df, holdout_df = (
        df.where(f"split = '{split}'") for split in (TRAIN, HOLDOUT)
    )
    if train_df.isEmpty() or holdout_df.isEmpty():
        raise ModelError("there are too few usable units to both train and test on")
    return train_df, holdout_df


def fault_classifier_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overlap_rounds: bool = False,
) -> DataFrame:
    """Train the classifier on the first 80% of the fault runs, and score the remaining runs."""
    baseline, labelled_df = run_concurrently(
        spark,
        lambda: Baseline.for_training(load_healthy_features(spark, data_dir)),
        lambda: materialize(load_labelled_features(spark, data_dir)),
    )
    run_splits_df = materialize(
        split_in_order(labelled_df.select("run_id").distinct(), ["run_id"], "run_no")
    )
    train_df, holdout_df = _split_train_holdout(
        materialize(
            lookup_join(labelled_df, run_splits_df, ["run_id"], spread_by=["seq"])
        )
    )
    classifier = GradientBoostingTrainer(baseline, overlap=overlap_rounds).fit(train_df)
    predictions_df = classifier.transform(holdout_df).selectExpr(
        "run_id", "seq", "fault_label", "fault_type AS predicted_label", "confidence"
    )
    output_folder = Folder.or_scratch(spark, output_dir)
    predictions_df = publish_table(predictions_df, output_folder, "holdout_predictions")
    publish_report(
        compute_classification_report(predictions_df),
        output_folder,
        "holdout_class_report",
    )
    return predictions_df


def rul_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the RUL forest's depth using cross-validation grouped by ``life_id``."""
    cycles_df = load_split_cycles(spark, data_dir)
    return cross_validate_depths(
        cycles_df, RulForestTrainer(), TUNING_DEPTHS, TUNING_FOLDS
    )


def feature_window_tuning(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    windows: Sequence[int] = TUNING_WINDOWS,
) -> DataFrame:
    """Tune the feature window size by fitting the detector pipeline once per candidate.

    Each pipeline is trained on the first 80% of the healthy runs, and evaluated on how well it
    separates the faulty rows of the fault runs from the healthy holdout runs. The best one is saved
    as a ``PipelineModel`` under ``chain_versions``, with the comparison in its ``trials`` table.
    """
    healthy_df = healthy_runs(spark, data_dir)
    run_splits_df = materialize(
        split_in_order(healthy_df.select("run_id").distinct(), ["run_id"], "run_no")
    )
    split_df = materialize(
        lookup_join(healthy_df, run_splits_df, ["run_id"], spread_by=["seq"])
    )
    train_df, holdout_df = (
        split_df.where(f"split = '{split}'") for split in (TRAIN, HOLDOUT)
    )
    faults_df = derive(
        fault_runs(spark, data_dir), is_faulty=f"fault_label != '{NO_FAULT}'"
    )

    trials = evaluate_windows(
        train_df, holdout_df, faults_df, sorted(set(windows)), "run_id"
    )
    best_trial = select_best_trial(trials)
    trials_df = create_local_dataframe(
        spark, [(*trial[:-1], trial is best_trial) for trial in trials], _TRIAL_SCHEMA
    )
    if best_trial is None:
        return trials_df
    version_folder = PipelineModelStore(Folder.or_scratch(spark, model_dir)).deploy(
        best_trial.chain, holdout_df
    )
    return publish_report(trials_df.coalesce(1), version_folder, "trials")


def tuned_anomaly_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score raw fleet telemetry with the tuned pipeline, tuning one first if none is saved."""
    models = Folder.or_scratch(spark, model_dir)
    if not PipelineModelStore(models).has_current:
        feature_window_tuning(spark, data_dir, models.path)
    pipeline_model = PipelineModelStore(models).load_current()
    transformer, _ = pipeline_model.stages
    telemetry_df = read_telemetry(spark, data_dir, *SENSORS)
    return pipeline_model.transform(
        telemetry_df, {transformer.key: "device_id"}
    ).selectExpr(
        *SAMPLE_KEYS,
        f"{transformer.baseline.window} window_size",
        "anomaly_score",
        "anomaly_flag",
    )


def rul_retrain_and_promote(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Retrain the RUL model, and promote it only if its holdout MAE beats the deployed model's.

    The candidate is saved as a new version, with both holdout errors and the promotion decision.
    An empty model folder is first seeded with the regressor from the data folder.
    """
    models = Folder.or_scratch(spark, model_dir)
    version_store = ModelVersionStore(models, Regressor)
    if not version_store.has_current:
        Regressor.load_current(Folder(spark, data_dir)).deploy(models)
    deployed_model = Regressor.load_current(models)

    train_df, holdout_df = _split_train_holdout(load_split_cycles(spark, data_dir))
    candidate_model = RulForestTrainer().fit(train_df)
    version, life_errors_df = run_concurrently(
        spark,
        lambda: version_store.add(candidate_model),
        lambda: materialize(
            compare_regressors(holdout_df, deployed_model, candidate_model)
        ),
    )
    mae_columns = ("deployed_mae", "candidate_mae")
    weighted_mae_exprs = {
        name: f"sum({name} * n_cycles) / sum(n_cycles)" for name in mae_columns
    }
    decision_df = derive(
        life_errors_df.agg(
            *aliased_columns(
                deployed_version=str(version_store.current), **weighted_mae_exprs
            )
        ),
        is_promoted="candidate_mae < deployed_mae",
    )
    is_promoted = (
        publish_report(decision_df, version_store.location(version), "decision")
        .first()
        .is_promoted
    )
    if is_promoted:
        version_store.promote(version)
    return derive(life_errors_df, is_promoted=str(is_promoted))


def site_detectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a detector for each site on its own healthy telemetry, and score the site with it."""
    devices_df = register(spark, data_dir, "site", *NOMINAL_RESISTANCES)
    labelled_df = with_rule_label(
        with_device_attributes(
            load_fleet_features(spark, data_dir, *GROUND_TRUTH_COLUMNS), devices_df
        )
    )
    features_df = labelled_df.selectExpr(
        *SAMPLE_KEYS,
        "site",
        f"fault_label = '{NO_FAULT}' AS is_training",
        *feature_names(),
    )
    trainer = IsolationForest(row_keys=SAMPLE_KEYS)
    detectors, scored_df = SiteDetectors.fit_and_score(
        materialize(features_df), trainer
    )
    detectors.save(Folder.or_scratch(spark, model_dir))
    return scored_df.select(
        *SAMPLE_KEYS,
        "site",
        "is_training",
        "has_model",
        "anomaly_score",
        "anomaly_flag",
    )


def operating_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the fleet's samples into four operating regimes, and write the cluster centres."""
    samples_df = load_fleet_samples(spark, data_dir, *SENSORS).select(
        *SAMPLE_KEYS, *SENSORS
    )
    non_null_df = materialize(samples_df.dropna())
    regime_model = RegimeTrainer().fit(non_null_df)
    clustered_df = regime_model.transform(non_null_df)
    publish_report(
        regime_model.describe(clustered_df),
        Folder.or_scratch(spark, output_dir),
        "regime_centres",
    )
    return clustered_df.select(*SAMPLE_KEYS, "regime", "squared_distance")
