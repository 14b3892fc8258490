"""Batch scoring jobs that apply the deployed models to stored telemetry."""

import time

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.functions.columns import derive, name_at, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.models.baseline import Baseline, FeatureTransformer
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.classifier import Classifier
from ripplewatch.models.detector import Detector
from ripplewatch.models.explain import with_contributions
from ripplewatch.models.regressor import Regressor
from ripplewatch.models.versions import ModelVersionStore
from ripplewatch.operators.deliveries import SAMPLE_KEYS
from ripplewatch.operators.features import BUFFER_SIZE, feature_names
from ripplewatch.operators.lifecycle import filter_complete_features
from ripplewatch.operators.monitor import (
    FAULT,
    STATUS_COUNTS,
    VERDICT_COLUMNS,
    alerts,
    build_buffered_series,
    find_verdict_corrections,
    monitor_series,
    with_late_flag,
    with_model_inputs,
    with_verdicts,
)
from ripplewatch.operators.ordering import get_last_rows
from ripplewatch.plans.features import buffer_rul_features
from ripplewatch.plans.inputs import (
    resolve_model_folder,
    load_fleet_and_models,
    load_fleet_features,
    load_fleet_series,
)
from ripplewatch.schema import SENSORS
from ripplewatch.sources.captures import (
    parse_capture_samples,
    validate_uploads,
    read_uploads,
)
from ripplewatch.sources.csv_logs import validate_log_lines, parse_log_samples
from ripplewatch.sources.storage import (
    Folder,
    materialize,
    publish_table,
    publish_report,
)
from ripplewatch.sources.tables import read_telemetry


def batch_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each stored sample's verdict: status, fault type and remaining useful life (RUL)."""
    verdicts = monitor_series(*load_fleet_and_models(spark, data_dir, model_dir)).rows
    output = Folder.or_scratch(spark, output_dir)
    return publish_table(
        verdicts.select(*SAMPLE_KEYS, *VERDICT_COLUMNS), output, "verdicts"
    )


def anomaly_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every fleet feature row with the detector. Negative scores indicate anomalies."""
    detector = Detector.load_current(resolve_model_folder(spark, data_dir, model_dir))
    scored = detector.transform(
        load_fleet_features(spark, data_dir, window=detector.baseline.window)
    )
    return scored.select(*SAMPLE_KEYS, "raw_score", "anomaly_score", "anomaly_flag")


def fault_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the most probable class of every fleet feature row, whether anomalous or not."""
    classifier = Classifier.load_current(
        resolve_model_folder(spark, data_dir, model_dir)
    )
    features = load_fleet_features(spark, data_dir, window=classifier.baseline.window)
    return classifier.transform(features).select(
        *SAMPLE_KEYS, "fault_type", "confidence"
    )


def rul_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each sample's RUL in cycles, with the spread across trees as its uncertainty."""
    regressor = Regressor.load_current(resolve_model_folder(spark, data_dir, model_dir))
    predictions = regressor.transform(
        filter_complete_features(buffer_rul_features(spark, data_dir))
    )
    return predictions.select(*SAMPLE_KEYS, "rul_prediction", "rul_spread")


def alert_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish an operator alert for every fault verdict on stored telemetry."""
    verdicts = monitor_series(
        *load_fleet_and_models(spark, data_dir, model_dir, "received_at")
    ).rows
    alerts_df = alerts(verdicts).select(
        *SAMPLE_KEYS,
        "received_at",
        "fault_type",
        "anomaly_score",
        "confidence",
        "message",
    )
    return publish_table(alerts_df, Folder.or_scratch(spark, output_dir), "alerts")


def status_counts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count samples and distinct devices across the fleet by status and fault type."""
    verdicts = monitor_series(*load_fleet_and_models(spark, data_dir, model_dir)).rows
    agg_exprs = aliased_columns(
        n_samples="count(*)", n_devices="count(DISTINCT device_id)"
    )
    return verdicts.groupBy("status", "fault_type").agg(*agg_exprs)


def csv_replay_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Replay each uploaded capture through the monitor, and count its verdicts.

    This is the post-deployment acceptance check. Its summary reports throughput in samples per
    second and whether any fault was detected.
    """
    output = Folder.or_scratch(spark, output_dir)
    models = ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir))
    uploads = read_uploads(spark, data_dir)
    start_time = time.monotonic()
    samples = parse_capture_samples(validate_uploads(uploads))
    samples = samples.selectExpr("file_id", "line_no AS seq", *SENSORS)
    series = build_buffered_series(materialize(samples), "file_id")
    verdicts = monitor_series(series, models, name_faults=False).rows
    agg_exprs = aliased_columns(
        n_samples="count(*)",
        **STATUS_COUNTS,
        first_fault_line=f"min(IF(status = '{FAULT}', seq, NULL))",
    )
    file_stats = uploads.join(
        verdicts.groupBy("file_id").agg(*agg_exprs), "file_id", "left"
    ).selectExpr(
        "file_id",
        "device_id",
        *(f"coalesce({name}, 0) AS {name}" for name in ("n_samples", *STATUS_COUNTS)),
        "first_fault_line IS NOT NULL AS fault_seen",
        "first_fault_line",
    )
    file_stats = publish_table(file_stats, output, "replay_check")
    summary_exprs = aliased_columns(
        samples_per_second=f"coalesce(sum(n_samples), 0) / {double(time.monotonic() - start_time)}",
        any_fault_seen="count_if(fault_seen) > 0",
    )
    publish_report(file_stats.agg(*summary_exprs), output, "replay_summary")
    return file_stats


def csv_log_replay(
    spark: SparkSession, log: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a plain CSV log through the monitor as one series, and return a verdict per line.

    ``log`` is a single file, or a folder of part files with headers, read in name order. Rejected
    files and lines go to ``log_quarantine``; throughput and verdict counts go to ``log_summary``.
    """
    output = Folder.or_scratch(spark, output_dir)
    models = ModelBundle.load(Folder(spark, model_dir))
    start_time = time.monotonic()
    lines = validate_log_lines(Folder(spark, log))
    publish_report(lines.where("reason IS NOT NULL"), output, "log_quarantine")
    samples = parse_log_samples(lines).selectExpr(
        "0 AS log_no", "seq", "elapsed_s", *SENSORS
    )
    samples = materialize(samples)
    verdicts = monitor_series(build_buffered_series(samples, "log_no"), models).rows
    verdicts = verdicts.selectExpr("seq AS sample_no", "elapsed_s", *VERDICT_COLUMNS)
    verdicts = publish_table(verdicts, output, "log_verdicts")
    summary_exprs = aliased_columns(
        samples_per_second=f"count(*) / {double(time.monotonic() - start_time)}",
        **STATUS_COUNTS,
        any_fault_seen=f"{STATUS_COUNTS['n_fault']} > 0",
    )
    publish_report(verdicts.agg(*summary_exprs), output, "log_summary")
    return verdicts


def alert_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Reconcile live verdicts with late samples, listing missed, false and misclassified faults."""
    models = ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir))
    flagged_series = with_late_flag(load_fleet_series(spark, data_dir, *SENSORS))
    buffered_series = build_buffered_series(materialize(flagged_series.to_df()))
    # Verdicts can differ only for rows with a late sample in their buffer, so score only those.
    samples = materialize(
        buffered_series.derive(
            is_affected=f"bool_or(is_late) {buffered_series.trailing(BUFFER_SIZE)}"
        ).to_df()
    )

    def compute_verdicts(df: DataFrame) -> DataFrame:
        return monitor_series(
            build_buffered_series(df), models, wanted="is_affected"
        ).rows

    corrections = find_verdict_corrections(
        live=compute_verdicts(samples.where("NOT is_late")),
        final=compute_verdicts(samples),
    )
    return publish_table(
        corrections, Folder.or_scratch(spark, output_dir), "alert_corrections"
    )


def staged_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score in separate stages: write standardized features, then run detection and classification.

    The transformer, detector, classifier and label encoding are first copied to ``models`` in the
    output folder to pin all stages to one version. Each stage loads only its own model from there.
    """
    output = Folder.or_scratch(spark, output_dir)
    model_classes = (Baseline, Detector, Classifier)
    snapshot_folder = output / "models"
    source_folder = resolve_model_folder(spark, data_dir, model_dir)
    for model in [
        model_class.load_current(source_folder) for model_class in model_classes
    ]:
        version_store = ModelVersionStore(snapshot_folder, type(model))
        version_store.promote(version_store.add(model), verify=False)

    transformer = FeatureTransformer.load_current(snapshot_folder)
    features = transformer.transform(read_telemetry(spark, data_dir, *SENSORS))
    features = features.select(
        *SAMPLE_KEYS, *feature_names(transformer.baseline.window)
    )
    features = publish_table(features, output, "standardized_features")

    classifier = Classifier.load_current(snapshot_folder)
    scored = classifier.transform(
        Detector.load_current(snapshot_folder).transform(features)
    )
    diagnosis_columns = ("class_index", "fault_type", "confidence")
    return scored.withColumn("class_index", classifier.encode("fault_type")).selectExpr(
        *features.columns,
        "anomaly_score",
        "anomaly_flag",
        *(
            f"IF(anomaly_flag = -1, {name}, NULL) AS {name}"
            for name in diagnosis_columns
        ),
    )


def fault_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the feature that contributed most to each device's latest fault diagnosis.

    All 18 Shapley contributions per device are written to the ``fault_contributions`` table.
    """
    series, models = load_fleet_and_models(spark, data_dir, model_dir)
    inputs = with_model_inputs(series, models.window).where("is_ready")
    # Only the detector needs every sample. The classifier runs on each device's latest fault only.
    scored_series = inputs.apply(
        lambda df: with_verdicts(df, models, name_faults=False)
    )
    fault_series = scored_series.where(f"status = '{FAULT}'")
    latest_faults = get_last_rows(
        fault_series.apply(lambda df: df.select(*inputs.rows.columns))
    )
    explanations = with_contributions(
        with_verdicts(latest_faults, models), models.classifier, "scored."
    )

    diagnosis_columns = (*SAMPLE_KEYS, "fault_type", "base_margin", "margin")
    feature_name = name_at(models.classifier.baseline.features, "feature_no")
    contributions = derive(
        explanations.selectExpr(
            *diagnosis_columns,
            "posexplode(contributions) AS (feature_no, contribution)",
        ),
        feature_name=feature_name,
    )
    published_contributions = publish_table(
        contributions, Folder.or_scratch(spark, output_dir), "fault_contributions"
    )
    top_feature_exprs = aliased_columns(
        top_feature="max_by(feature_name, (contribution, -feature_no))",
        top_contribution="max(contribution)",
    )
    return published_contributions.groupBy(*diagnosis_columns).agg(*top_feature_exprs)
