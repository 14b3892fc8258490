"""Jobs that build fleet and bench features and fit the baselines used to standardize them."""

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.functions.columns import aliased_columns
from ripplewatch.models.baseline import (
    Baseline,
    FeatureScaler,
    FeatureTransformer,
    sigma_clipped_statistics,
    column_statistics,
)
from ripplewatch.models.versions import ModelVersionStore
from ripplewatch.operators.deliveries import SAMPLE_KEYS
from ripplewatch.operators.episodes import with_run_numbers
from ripplewatch.operators.features import (
    BUFFER_SIZE,
    DEFAULT_WINDOW,
    LIFE_FEATURES,
    LIFE_SENSORS,
    MODEL_WINDOW,
    feature_names,
    rolling_feature_names,
    with_buffer_features,
    with_input_power_proxy,
    with_power,
    with_rolling_stats,
)
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.labels import encode_labels
from ripplewatch.operators.series import Series
from ripplewatch.operators.spectra import Spectrum
from ripplewatch.plans.inputs import (
    fault_runs,
    load_fleet_features,
    load_fleet_samples,
    load_fleet_series,
    load_healthy_features,
    healthy_runs,
    load_labelled_features,
)
from ripplewatch.schema import SENSORS
from ripplewatch.sources.storage import Folder, materialize, publish_table
from ripplewatch.sources.tables import read_table
from ripplewatch.streaming.daily import FeatureLoader


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 18 unscaled detector and classifier features from fleet telemetry.

    A sample is included only if it and the nine preceding samples have all four sensor readings.
    """
    features = load_fleet_features(spark, data_dir).selectExpr(
        *SAMPLE_KEYS, *feature_names()
    )
    return publish_table(features, Folder.or_scratch(spark, output_dir), "features")


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Build the feature table incrementally by day, recomputing windows affected by late samples.

    ``ready_on`` is the date on which the last sample in a row's window frame arrived. A rerun with
    the same output directory loads only unprocessed rows, up to and including ``last_day`` if
    given.
    """
    loader = FeatureLoader(Folder.or_scratch(spark, output_dir) / "daily_features")
    return loader.catch_up(
        read_table(spark, data_dir, "telemetry", loader.columns), last_day
    )


def power_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's power and temperature rise per watt, which need no warm-up period."""
    samples = load_fleet_samples(
        spark, data_dir, "v_in", "v_out", "i_load", "temp_heatsink"
    )
    features = with_power(with_input_power_proxy(samples))
    return features.select(*SAMPLE_KEYS, "p_in", "p_out", "temp_rise_per_watt")


def rolling_statistics(
    spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each sensor's rolling mean, standard deviation and delta; null where incomplete."""
    series = load_fleet_series(spark, data_dir, *SENSORS, overlap=window - 1)
    return (
        with_rolling_stats(series, window)
        .to_df()
        .selectExpr(*SAMPLE_KEYS, *rolling_feature_names(window))
    )


def buffer_rul_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four remaining-life features that the monitor uses after its warm-up period."""
    series = load_fleet_series(spark, data_dir, *LIFE_SENSORS, overlap=BUFFER_SIZE - 1)
    post_warmup = with_buffer_features(series).where(f"n_buffered > {MODEL_WINDOW}")
    return post_warmup.rows.select(*SAMPLE_KEYS, "n_buffered", *LIFE_FEATURES)


def ripple_spectrum(
    spark: SparkSession,
    data_dir: str,
    frame: int = Spectrum.frame,
    band_hz: int = Spectrum.band_hz,
) -> DataFrame:
    """Compute each run's ripple power per frequency band, to distinguish drift from oscillation.

    Power is in square millivolts, averaged over all gap-free frames in the run.
    """
    samples = with_run_numbers(
        load_fleet_series(spark, data_dir, "elapsed_s", "v_ripple_pkpk")
    ).to_df()
    materialized = materialize(samples.select(*SAMPLE_KEYS, "run_no", "v_ripple_pkpk"))
    runs = Series.split(
        materialized, ["device_id", "run_no"], overlap=frame - 1
    ).spread()
    return Spectrum(frame, band_hz).of(runs, "v_ripple_pkpk * 1000")


def scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the baseline: each feature's mean and standard deviation over the healthy bench runs."""
    statistics = column_statistics(
        load_healthy_features(spark, data_dir), feature_names()
    )
    return publish_table(statistics, Folder.or_scratch(spark, output_dir), "baseline")


def robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline that is robust to spikes and load steps, using 3-sigma clipping."""
    return sigma_clipped_statistics(
        load_healthy_features(spark, data_dir), feature_names()
    )


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an index to each fault class and count its feature rows and runs."""
    count_aggs = aliased_columns(n_rows="count(*)", n_runs="count(DISTINCT run_id)")
    classes = encode_labels(
        load_labelled_features(spark, data_dir).groupBy("fault_label").agg(*count_aggs)
    )
    return classes.select("fault_label", "class_index", "n_rows", "n_runs", "row_share")


def standardized_training_set(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Standardize the labelled fault runs against the healthy baseline and encode their labels.

    The transformer and label encoding are saved, and the reloaded transformer produces the output.
    """
    version_store = ModelVersionStore(Folder.or_scratch(spark, model_dir), Baseline)
    fitted_transformer = FeatureScaler(MODEL_WINDOW, "run_id").fit(
        healthy_runs(spark, data_dir)
    )
    version = version_store.add(fitted_transformer.baseline)
    reloaded_transformer = FeatureTransformer(*version_store.read(version), "run_id")
    features = reloaded_transformer.transform(fault_runs(spark, data_dir))
    labelled = materialize(features.where("fault_label IS NOT NULL"))
    classes = encode_labels(
        labelled.groupBy("fault_label").agg(*aliased_columns(n_rows="count(*)"))
    )
    encoding = classes.select("fault_label", "class_index")
    encoding = publish_table(encoding, version_store.location(version), "model_labels")
    version_store.promote(version, verify=False)
    encoded = lookup_join(
        labelled, encoding, ["fault_label"], spread_by=["run_id", "seq"]
    )
    return encoded.selectExpr(
        "run_id", "seq", "fault_label", "class_index", *feature_names()
    )
