"""Fleet operations reports: charts, incidents, worklists and drift."""

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.functions.columns import derive, name_at, aliased_columns
from ripplewatch.models.baseline import Baseline, column_statistics
from ripplewatch.operators.charts import (
    HISTORY_LENGTH,
    downsample_min_max,
    with_chart_columns,
)
from ripplewatch.operators.deliveries import SAMPLE_KEYS
from ripplewatch.operators.drift import (
    detect_cusum_alarms,
    compute_drift_by_group,
    rank_devices_by_drift,
)
from ripplewatch.operators.electrical import with_device_attributes
from ripplewatch.operators.envelopes import roll_up_envelopes, build_site_day_envelopes
from ripplewatch.operators.episodes import find_overtemp_episodes, find_incidents
from ripplewatch.operators.features import (
    MODEL_WINDOW,
    feature_names,
    unpivot_features,
    with_features,
)
from ripplewatch.operators.monitor import (
    STATUS_COUNTS,
    monitor_series,
    with_model_inputs,
    with_verdicts,
)
from ripplewatch.operators.ordering import (
    get_last_rows,
    get_latest_rows,
    get_top_n_per_key,
)
from ripplewatch.operators.summaries import roll_up_summaries, build_site_day_summaries
from ripplewatch.plans.inputs import (
    resolve_model_folder,
    load_fleet_and_models,
    load_fleet_features,
    load_fleet_samples,
    load_fleet_series,
    load_healthy_features,
    register,
)
from ripplewatch.schema import CHART_COLUMNS, SENSORS
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder, publish_table

WORKLIST_LENGTH = 10


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart time series, with ripple in millivolts and an overtemperature flag."""
    samples = with_chart_columns(load_fleet_samples(spark, data_dir, *CHART_COLUMNS))
    value_cols = ("v_in", "v_out", "i_load", "ripple_mv", "temp_heatsink")
    return samples.select(*SAMPLE_KEYS, "elapsed_s", *value_cols, "is_overtemp")


def chart_downsample(
    spark: SparkSession, data_dir: str, n_points: int = HISTORY_LENGTH
) -> DataFrame:
    """Downsample each device's full history for charting, using min/max to preserve spikes."""
    return downsample_min_max(load_fleet_series(spark, data_dir, *SENSORS), n_points)


def recent_history(
    spark: SparkSession, data_dir: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the latest ``length`` samples for each device, ranked newest first."""
    samples = load_fleet_samples(spark, data_dir, *CHART_COLUMNS)
    recent = get_top_n_per_key(samples, ["device_id"], "seq DESC", length, "recency")
    return recent.select(*SAMPLE_KEYS, "recency", *CHART_COLUMNS)


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest sample and the last ``seq`` that had complete features."""
    columns = ("sampled_at", "received_at", "v_in", *SENSORS)
    features = with_features(
        load_fleet_series(spark, data_dir, *columns, overlap=MODEL_WINDOW - 1)
    ).to_df()
    latest = get_latest_rows(
        features.select(*SAMPLE_KEYS, *columns, "is_complete"),
        ["device_id"],
        last_feature_seq="max(IF(is_complete, seq, NULL))",
    )
    return latest.drop("is_complete")


def overtemp_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heatsink overtemperature episodes, with the length and peak temperature of each."""
    return find_overtemp_episodes(load_fleet_series(spark, data_dir, "temp_heatsink"))


def fault_episodes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Group consecutive fault verdicts into incidents, with the main fault type and worst score."""
    series, models = load_fleet_and_models(spark, data_dir, model_dir)
    return find_incidents(monitor_series(series, models), models.classifier.classes)


def maintenance_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    length: int = WORKLIST_LENGTH,
) -> DataFrame:
    """List each site's devices with the lowest remaining life, as of their latest scored sample."""
    series, models = load_fleet_and_models(spark, data_dir, model_dir)
    latest = get_last_rows(with_model_inputs(series, models.window).where("is_ready"))
    devices = with_device_attributes(
        with_verdicts(latest, models), register(spark, data_dir, "site")
    )
    priority_order = "rul_prediction, anomaly_score, device_id"
    worklist = get_top_n_per_key(
        devices, ["site"], priority_order, length, "priority"
    ).select(
        "site",
        "priority",
        *SAMPLE_KEYS,
        "status",
        "fault_type",
        "anomaly_score",
        "rul_prediction",
    )
    return publish_table(worklist, Folder.or_scratch(spark, output_dir), "worklist")


def site_health_daily(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count verdicts and affected devices per site and arrival date."""
    series, models = load_fleet_and_models(spark, data_dir, model_dir, "received_at")
    verdicts = monitor_series(series, models, name_faults=False).rows
    device_aggs = aliased_columns(
        seq="min(seq)", **STATUS_COUNTS, min_rul="min(rul_prediction)"
    )
    dated = derive(verdicts, received_on="to_date(received_at)")
    device_days = dated.groupBy("device_id", "received_on").agg(*device_aggs)
    site_aggs = aliased_columns(
        n_devices="count(*)",
        n_faulty_devices="count_if(n_fault > 0)",
        **{name: f"sum({name})" for name in STATUS_COUNTS},
        fault_share="try_divide(sum(n_fault), sum(n_healthy + n_fault))",
        min_rul="min(min_rul)",
    )
    device_days_with_site = with_device_attributes(
        device_days, register(spark, data_dir, "site")
    )
    return device_days_with_site.groupBy("site", "received_on").agg(*site_aggs)


def faulty_device_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct counts of reporting and faulty devices per week, site and fleet.

    Writes one summary per site and day to ``site_days`` and derives every rollup level from it.
    """
    series, models = load_fleet_and_models(spark, data_dir, model_dir, "received_at")
    verdicts = monitor_series(series, models, name_faults=False).rows
    summaries = build_site_day_summaries(verdicts, register(spark, data_dir, "site"))
    return roll_up_summaries(
        publish_table(summaries, Folder.or_scratch(spark, output_dir), "site_days")
    )


def sensor_envelope_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each sensor's percentiles per week, site and fleet to track its operating envelope.

    Writes one sketch per site, arrival date and sensor to ``site_day_envelopes`` and derives every
    rollup level from it. Missing readings are ignored.
    """
    samples = load_fleet_samples(spark, data_dir, "received_at", *SENSORS)
    summaries = build_site_day_envelopes(samples, register(spark, data_dir, "site"))
    output_folder = Folder.or_scratch(spark, output_dir)
    return roll_up_envelopes(
        publish_table(summaries, output_folder, "site_day_envelopes")
    )


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's operating envelope: the 1st, 50th and 99th percentile of every sensor.

    The percentiles use mergeable sketches with a rank error of 0.05%. Count, min and max are exact.
    """
    sites = register(spark, data_dir, "site")
    samples = with_device_attributes(
        load_fleet_samples(spark, data_dir, *SENSORS), sites
    )
    aggs = aliased_columns(
        sensor=name_at(SENSORS, "feature_no"),
        n_values="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        at="percentile_approx(value, array(0.01, 0.5, 0.99), 2000)",
    )
    readings = unpivot_features(samples, ["site"], SENSORS).where("value IS NOT NULL")
    quantile_exprs = (
        "min_value",
        "at[0] AS p01",
        "at[1] AS p50",
        "at[2] AS p99",
        "max_value",
    )
    envelopes = readings.groupBy("site", "feature_no").agg(*aggs)
    return envelopes.selectExpr("site", "sensor", "n_values", *quantile_exprs)


def feature_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each feature's daily drift from the deployed models' baseline."""
    baseline = Baseline.load_current(resolve_model_folder(spark, data_dir, model_dir))
    features = load_fleet_features(
        spark, data_dir, "received_at", window=baseline.window
    )
    dated = derive(features, received_on="to_date(received_at)")
    return compute_drift_by_group(dated, baseline, ["received_on"])


def fleet_drift_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by the drift of their latest features from the healthy bench runs."""
    features, healthy = run_concurrently(
        spark,
        lambda: load_fleet_features(spark, data_dir),
        lambda: load_healthy_features(spark, data_dir),
    )
    return rank_devices_by_drift(features, column_statistics(healthy, feature_names()))


def ripple_drift_onset(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Detect the onset of each device's upward ripple drift with CUSUM, ignoring isolated spikes."""
    baseline = Baseline.load_current(resolve_model_folder(spark, data_dir, model_dir))
    series = load_fleet_series(spark, data_dir, "v_ripple_pkpk")
    return detect_cusum_alarms(series, baseline.z_scores()["v_ripple_pkpk"])
