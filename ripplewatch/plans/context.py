"""Reports that correlate monitor results with capture uploads and overtemperature episodes."""

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.models.bundle import ModelBundle
from ripplewatch.operators.context import (
    with_last_verdict,
    with_next_upload,
    with_overlapping_overtemp,
)
from ripplewatch.operators.episodes import find_overtemp_episodes, find_incidents
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.monitor import monitor_series, with_late_flag
from ripplewatch.plans.inputs import (
    resolve_model_folder,
    load_fleet_and_models,
    load_fleet_series,
    register,
)
from ripplewatch.schema import SENSORS
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import materialize
from ripplewatch.sources.tables import read_table

_UPLOAD_COLUMNS = ("file_id", "device_id", "uploaded_at")
_EPISODE_COLUMNS = ("device_id", "first_seq", "main_fault_type")


def capture_last_verdict(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Join each uploaded capture to its device's latest live verdict as of the upload time.

    If several verdicts share an arrival time, the last one is used. Late rows are excluded because
    they produce no verdict.
    """

    def load_on_time_samples() -> DataFrame:
        flagged = with_late_flag(
            load_fleet_series(spark, data_dir, "received_at", *SENSORS)
        )
        return materialize(flagged.where("NOT is_late").to_df())

    on_time_samples, models = run_concurrently(
        spark,
        load_on_time_samples,
        lambda: ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir)),
    )
    uploads = read_table(spark, data_dir, "csv_files", _UPLOAD_COLUMNS)
    verdict_cols = (
        "status",
        "anomaly_score",
        "fault_type",
        "confidence",
        "rul_prediction",
    )
    return with_last_verdict(uploads, "uploaded_at", on_time_samples, models).select(
        *_UPLOAD_COLUMNS, "ingest_id", "seq", "received_at", "age_s", *verdict_cols
    )


def fault_service_delay(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the delay from each fault episode's alert to the device's next technician capture."""
    series, models = load_fleet_and_models(spark, data_dir, model_dir, "received_at")
    classes = models.classifier.classes
    alerted_at_agg = ("min", "received_at")
    episodes = find_incidents(
        monitor_series(series, models), classes, alerted_at=alerted_at_agg
    )
    episodes = materialize(
        episodes.select(*_EPISODE_COLUMNS, "n_samples", "alerted_at")
    )
    return with_next_upload(
        episodes, read_table(spark, data_dir, "csv_files", _UPLOAD_COLUMNS)
    )


def fault_heat_overlaps(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Join fault episodes to overlapping overtemperature episodes at the same site.

    This helps distinguish site-wide heat from a device fault. Both kinds of episode span their
    earliest to latest ``sampled_at``, which comes from the device's clock.
    """
    interval_aggs = {
        "started_at": ("min", "sampled_at"),
        "ended_at": ("max", "sampled_at"),
    }
    sites = register(spark, data_dir, "site")

    def with_site(df: DataFrame, *columns: str) -> DataFrame:
        materialized = materialize(df.select(*columns, *interval_aggs))
        joined = lookup_join(
            materialized, sites, ["device_id"], spread_by=["first_seq"], how="left"
        )
        return materialize(joined.select(*columns, "site", *interval_aggs))

    def build_fault_episodes() -> DataFrame:
        series, models = load_fleet_and_models(spark, data_dir, model_dir, "sampled_at")
        episodes = find_incidents(
            monitor_series(series, models), models.classifier.classes, **interval_aggs
        )
        return with_site(episodes, *_EPISODE_COLUMNS)

    def build_overtemp_episodes() -> DataFrame:
        episodes = find_overtemp_episodes(
            load_fleet_series(spark, data_dir, "temp_heatsink", "sampled_at"),
            **interval_aggs
        )
        return with_site(episodes, "device_id", "first_seq", "peak_temp")

    return with_overlapping_overtemp(
        *run_concurrently(spark, build_fault_episodes, build_overtemp_episodes)
    )
