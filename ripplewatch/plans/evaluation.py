"""Evaluation and threshold calibration jobs for the deployed models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.classifier import Classifier
from ripplewatch.models.detector import Detector, IsolationForest
from ripplewatch.models.explain import compute_ablation_importance
from ripplewatch.models.regressor import Regressor
from ripplewatch.operators.backtests import (
    compute_alarm_agreement,
    compute_detection_delays,
    compute_warning_lead_times,
)
from ripplewatch.operators.electrical import with_device_attributes, with_rule_label
from ripplewatch.operators.lifecycle import HOLDOUT, filter_complete_features, with_rul
from ripplewatch.operators.metrics import (
    compute_classification_report,
    compute_confusion_matrix,
    compute_flag_rates,
    compute_rul_errors,
    compute_auc_by_label,
)
from ripplewatch.operators.monitor import build_buffered_series, monitor_series
from ripplewatch.operators.ordering import exact_quantile
from ripplewatch.operators.series import Series
from ripplewatch.plans.inputs import (
    NOMINAL_RESISTANCES,
    resolve_model_folder,
    load_fleet_and_models,
    load_fleet_features,
    load_healthy_features,
    load_labelled_features,
    load_life_cycles,
    load_life_samples,
    register,
    load_split_cycles,
)
from ripplewatch.schema import GROUND_TRUTH_COLUMNS, SENSORS
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import materialize

ALARM_BUDGETS_PER_MILLE = (5, 10, 20, 50, 100)
HORIZON_BAND = 10


def anomaly_threshold(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    contamination: float = IsolationForest.contamination.default,
) -> DataFrame:
    """Recalibrate the detector offset on the current healthy bench data.

    The new offset flags a ``contamination`` fraction of rows (1% by default). The result includes
    the number of rows flagged by both the current and the new offset.
    """
    detector = Detector.load_current(resolve_model_folder(spark, data_dir, model_dir))
    scored = detector.transform(
        load_healthy_features(spark, data_dir, detector.baseline.window)
    )
    scores = materialize(scored.select("raw_score"))
    offset = (
        exact_quantile(scores, [], "raw_score", contamination)
        .select("quantile")
        .scalar()
    )
    aggs = aliased_columns(
        n_rows="count(*)",
        new_offset="max(offset)",
        n_flagged_now=f"count_if(raw_score < {double(detector.offset)})",
        n_flagged_new="count_if(raw_score < offset)",
    )
    return scores.withColumn("offset", offset).agg(*aggs)


def anomaly_threshold_approx(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    per_milles: Sequence[int] = ALARM_BUDGETS_PER_MILLE,
) -> DataFrame:
    """Estimate the offsets that flag given fractions of fleet samples, to meet an alarm budget.

    Uses a single-pass, mergeable quantile sketch with a rank error of 0.01%.
    """
    detector = Detector.load_current(resolve_model_folder(spark, data_dir, model_dir))
    scored = detector.transform(
        load_fleet_features(spark, data_dir, window=detector.baseline.window)
    )
    fractions_sql = ", ".join(double(per_mille / 1000) for per_mille in per_milles)
    offsets_sql = f"percentile_approx(raw_score, array({fractions_sql}), 10000)"
    quantiles = scored.agg(*aliased_columns(n_rows="count(*)", offsets=offsets_sql))
    estimates = quantiles.selectExpr(
        "n_rows", "posexplode(offsets) AS (no, offset_estimate)"
    )
    per_mille_sql = f"array({', '.join(map(str, per_milles))})[no] AS per_mille"
    return estimates.selectExpr(per_mille_sql, "n_rows", "offset_estimate")


def detection_rate(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the detector's flag rate on the fault runs, per label and overall."""
    detector = Detector.load_current(resolve_model_folder(spark, data_dir, model_dir))
    labelled = load_labelled_features(spark, data_dir, detector.baseline.window)
    return compute_flag_rates(detector.transform(labelled))


def detector_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the detector's threshold-independent ROC AUC for each label against healthy data."""
    detector = Detector.load_current(resolve_model_folder(spark, data_dir, model_dir))
    labelled, healthy = run_concurrently(
        spark,
        lambda: load_labelled_features(spark, data_dir, detector.baseline.window),
        lambda: load_healthy_features(spark, data_dir, detector.baseline.window),
    )
    return compute_auc_by_label(
        detector.transform(labelled), detector.transform(healthy)
    )


def _load_classifier_and_features(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[Classifier, DataFrame]:
    classifier = Classifier.load_current(
        resolve_model_folder(spark, data_dir, model_dir)
    )
    return classifier, load_labelled_features(
        spark, data_dir, classifier.baseline.window
    )


def classification_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the classifier's precision, recall, F1 and support on the labelled bench data."""
    classifier, labelled = _load_classifier_and_features(spark, data_dir, model_dir)
    return compute_classification_report(
        classifier.transform(labelled), "fault_label", "fault_type"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the classifier's confusion matrix, with the prediction confidence for each cell."""
    classifier, labelled = _load_classifier_and_features(spark, data_dir, model_dir)
    return compute_confusion_matrix(classifier.transform(labelled))


def fault_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by the drop in classifier accuracy when each one is ablated."""
    classifier, labelled = _load_classifier_and_features(spark, data_dir, model_dir)
    return compute_ablation_importance(labelled, classifier)


def rul_holdout_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the remaining useful life (RUL) model's MAE and R squared on the holdout split."""
    regressor = Regressor.load_current(resolve_model_folder(spark, data_dir, model_dir))
    holdout = load_split_cycles(spark, data_dir).where(f"split = '{HOLDOUT}'")
    return compute_rul_errors(regressor.transform(holdout)).select(
        "n_lives", "n_cycles", "mae", "r2"
    )


def rul_error_by_horizon(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the RUL model's error and bias, bucketed by the actual remaining life."""
    regressor = Regressor.load_current(resolve_model_folder(spark, data_dir, model_dir))
    predictions = regressor.transform(
        filter_complete_features(load_life_cycles(spark, data_dir))
    )
    bucketed = derive(predictions, horizon_from=f"rul - rul % {HORIZON_BAND}")
    errors = compute_rul_errors(bucketed, ["horizon_from"])
    return errors.select(
        "horizon_from", "n_cycles", "n_lives", "mae", "bias", "max_error"
    )


def life_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest the monitor on each life test, reporting warning lead time and RUL error."""
    life_series, models = run_concurrently(
        spark,
        lambda: build_buffered_series(
            load_life_samples(spark, data_dir, *SENSORS), "life_id"
        ),
        lambda: ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir)),
    )
    return compute_warning_lead_times(with_rul(monitor_series(life_series, models)))


def _compute_labelled_verdicts(
    spark: SparkSession, data_dir: str, model_dir: str | None, name_faults: bool = True
) -> Series:
    verdicts = monitor_series(
        *load_fleet_and_models(spark, data_dir, model_dir, *GROUND_TRUTH_COLUMNS),
        name_faults,
    )
    devices = register(spark, data_dir, *NOMINAL_RESISTANCES)
    return verdicts.apply(
        lambda df: with_rule_label(with_device_attributes(df, devices))
    )


def detection_delay(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the samples between the onset of each device's fault and the monitor's first alarm."""
    return compute_detection_delays(
        _compute_labelled_verdicts(spark, data_dir, model_dir)
    )


def threshold_vs_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the monitor with the legacy temperature threshold alarm, per ground-truth label."""
    return compute_alarm_agreement(
        _compute_labelled_verdicts(spark, data_dir, model_dir, name_faults=False).rows
    )
