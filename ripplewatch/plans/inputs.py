"""Input loaders shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.models.bundle import ModelBundle
from ripplewatch.operators.deliveries import deduplicate_telemetry
from ripplewatch.operators.features import LIFE_SENSORS, MODEL_WINDOW, extract_features
from ripplewatch.operators.lifecycle import (
    aggregate_cycles,
    split_lives,
    filter_complete_features,
    with_split,
)
from ripplewatch.operators.monitor import build_buffered_series
from ripplewatch.operators.series import Series, build_sample_series
from ripplewatch.schema import SENSORS
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder, materialize
from ripplewatch.sources.tables import read_table, read_telemetry

NOMINAL_RESISTANCES = ("r_c_esr_nominal", "r_ds_on_nominal")


class OutputValidationError(RuntimeError):
    """Raised when a job's output fails its post-write validation."""


def resolve_model_folder(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Folder:
    """Return the folder to load models from: ``model_dir`` if set, otherwise ``data_dir``."""
    return Folder(spark, model_dir or data_dir)


def register(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "devices", ("device_id", *columns))


def load_fleet_samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate_telemetry(read_telemetry(spark, data_dir, *columns))


def load_fleet_series(
    spark: SparkSession, data_dir: str, *columns: str, overlap: int = 0
) -> Series:
    return build_sample_series(
        read_telemetry(spark, data_dir, *columns), "device_id", overlap
    )


def load_fleet_features(
    spark: SparkSession, data_dir: str, *columns: str, window: int = MODEL_WINDOW
) -> DataFrame:
    telemetry = read_telemetry(spark, data_dir, *SENSORS, *columns)
    return extract_features(telemetry, "device_id", window)


def load_fleet_and_models(
    spark: SparkSession, data_dir: str, model_dir: str | None, *columns: str
) -> tuple[Series, ModelBundle]:
    """Load the buffered fleet series and the model bundle for ``monitor_series`` concurrently."""
    series, models = run_concurrently(
        spark,
        lambda: build_buffered_series(
            read_telemetry(spark, data_dir, *SENSORS, *columns)
        ),
        lambda: ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir)),
    )
    return series, models


def healthy_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "healthy_runs", ("run_id", "seq", *SENSORS))


def fault_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "fault_runs", ("run_id", "seq", *SENSORS, "fault_label")
    )


def load_healthy_features(
    spark: SparkSession, data_dir: str, window: int = MODEL_WINDOW
) -> DataFrame:
    return extract_features(healthy_runs(spark, data_dir), "run_id", window)


def load_labelled_features(
    spark: SparkSession, data_dir: str, window: int = MODEL_WINDOW
) -> DataFrame:
    """Return labelled fault-run features. Unlabelled samples still count toward window frames."""
    features = extract_features(fault_runs(spark, data_dir), "run_id", window)
    return features.where("fault_label IS NOT NULL")


def load_life_samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(
        spark, data_dir, "life_samples", ("life_id", "seq", "cycle_id", *columns)
    )


def load_life_series(spark: SparkSession, data_dir: str, *columns: str) -> Series:
    return build_sample_series(load_life_samples(spark, data_dir, *columns), "life_id")


def load_life_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_cycles(load_life_series(spark, data_dir, *LIFE_SENSORS))


def load_split_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cycles that have all four features, with their life number and split."""
    complete_cycles, life_splits = run_concurrently(
        spark,
        lambda: filter_complete_features(load_life_cycles(spark, data_dir)),
        lambda: materialize(
            split_lives(load_life_samples(spark, data_dir, "logged_at"))
        ),
    )
    return materialize(with_split(complete_cycles, life_splits))
