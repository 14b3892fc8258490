"""Health monitor that produces one verdict per sample, identically for batch and streaming."""

from dataclasses import fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from ripplewatch.functions.columns import derive
from ripplewatch.functions.display import (
    alert_message,
    format_confidence,
    format_reading,
    format_status,
)
from ripplewatch.functions.numeric import round_half_even
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.stages import Setting, Trained
from ripplewatch.operators.cuts import OVERLAP_COLUMN
from ripplewatch.operators.features import (
    BUFFER_SIZE,
    MODEL_WINDOW,
    feature_names,
    with_buffer_features,
    with_features,
)
from ripplewatch.operators.series import SeriesAggregate, Series, build_sample_series
from ripplewatch.sources.storage import Folder

# Verdict status values.
BUFFERING = "Buffering"
HEALTHY = "Healthy"
FAULT = "Fault Detected"
UNSCORABLE = "Processing..."

VERDICT_COLUMNS = (
    "status",
    "color",
    "anomaly_score",
    "fault_type",
    "confidence",
    "rul_prediction",
)
STATUS_COUNTS = {
    "n_buffering": f"count_if(status = '{BUFFERING}')",
    "n_healthy": f"count_if(status = '{HEALTHY}')",
    "n_fault": f"count_if(status = '{FAULT}')",
}


def with_model_inputs(
    series: Series, window: int = MODEL_WINDOW, buffer_size: int = BUFFER_SIZE
) -> Series:
    """Add the model input columns to each sample.

    ``scored`` holds the ``seq`` and features of the latest complete frame, which is forward-filled
    after a missing reading. ``is_ready`` is true when that frame is within the buffer and warm-up
    has finished. The four remaining useful life (RUL) features are computed over the whole buffer.
    """
    if window >= buffer_size:
        raise ValueError("the buffer must be longer than the feature window")
    feature_cols = feature_names(window)
    numbered = series.derive(_row_no=f"row_number() {series.over()}")
    featurized = with_features(with_buffer_features(numbered, buffer_size), window)
    frame_sql = (
        f"IF(is_complete, struct(_row_no, seq, {', '.join(feature_cols)}), NULL)"
    )
    running_window = series.over("ROWS UNBOUNDED PRECEDING")
    filled = featurized.derive(scored=f"last({frame_sql}, true) {running_window}")
    in_buffer = f"(_row_no - scored._row_no <= {buffer_size - window}) <=> true"
    added_cols = set(feature_cols) - set(series.rows.columns)
    return filled.derive(is_ready=f"n_buffered > {window} AND {in_buffer}").apply(
        lambda df: df.drop("_row_no", "is_complete", *added_cols)
    )


def ready_frame() -> Column:
    """Return the ``scored`` frame from :func:`with_model_inputs`, or null if it is not ready."""
    return when(col("is_ready"), col("scored"))


def with_verdicts(
    inputs_df: DataFrame,
    models: ModelBundle,
    name_faults: bool = True,
    **extra_cols: Column,
) -> DataFrame:
    """Add the verdict columns to the output of :func:`with_model_inputs`.

    The status is based on the unrounded score, and only anomalous rows are classified. If
    ``name_faults`` is false, classification is skipped and ``fault_type`` and ``confidence`` are
    omitted. All models run in one Python stage, and the regressor is pruned if its output is not
    selected. ``extra_cols`` adds the outputs of other models in the same stage.
    """
    if name_faults:
        detection = models.examine(ready_frame())
    else:
        detection = struct(
            models.detector.anomaly_score("scored.").alias("anomaly_score")
        )
    scored_df = inputs_df.withColumns(
        {"_found": detection, "_life": models.regressor.estimate(), **extra_cols}
    )
    return _derive_verdict_columns(scored_df, models, name_faults)


def _derive_verdict_columns(
    scored_df: DataFrame, models: ModelBundle, name_faults: bool
) -> DataFrame:
    """Derive the verdict columns from the model outputs ``_found`` and ``_life``."""

    def by_status(healthy: str, faulty: str, buffering: str = "NULL") -> str:
        return f"IF(is_ready, IF(_found.anomaly_score < 0, {faulty}, {healthy}), {buffering})"

    df = derive(
        scored_df,
        status=by_status(f"'{HEALTHY}'", f"'{FAULT}'", f"'{BUFFERING}'"),
        color=by_status("'green'", "'red'", "'gray'"),
        anomaly_score=f"IF(is_ready, {round_half_even('_found.anomaly_score', 3)}, NULL)",
    )
    if name_faults:
        df = derive(
            df.withColumn("fault_type", models.classifier.decode("_found.class_index")),
            fault_type=by_status("'None'", "fault_type"),
            confidence=by_status("NULL", round_half_even("_found.confidence", 2)),
        )
    rul_sql = f"IF(is_ready, {round_half_even('_life.rul_prediction', 1)}, NULL)"
    return derive(df, rul_prediction=rul_sql).drop("_found", "_life")


def monitor_series(
    series: Series, models: ModelBundle, name_faults: bool = True, wanted: str = "true"
) -> Series:
    """Return the samples matching the ``wanted`` predicate, with ``is_ready`` and a verdict.

    The series needs an overlap of at least ``BUFFER_SIZE - 1`` rows. The verdicts match those of
    :func:`with_verdicts`, but the model inputs are never materialized as columns.
    """
    if models.window >= BUFFER_SIZE:
        raise ValueError("the buffer must be longer than the feature window")
    series.require_overlap(BUFFER_SIZE - 1)
    detection, rul = models.follow(
        "_row_no", f"NOT {OVERLAP_COLUMN} AND ({wanted})", name_faults
    )

    def score(df: DataFrame) -> DataFrame:
        scored_df = df.withColumns({"_found": detection, "_life": rul}).drop("_row_no")
        return _derive_verdict_columns(
            derive(scored_df, is_ready="_found.is_ready"), models, name_faults
        )

    return (
        series.derive(_row_no=f"row_number() {series.over()}")
        .apply(score)
        .where(wanted)
    )


def build_buffered_series(df: DataFrame, key: str = "device_id") -> Series:
    """Build a series from logged rows, with the overlap that the monitor requires."""
    return build_sample_series(df, key, overlap=BUFFER_SIZE - 1)


class HealthMonitor(Trained):
    """Spark ML stage that transforms logged rows into samples with verdicts."""

    key = Setting("device_id", "the column that tells one series from another")
    name_faults = Setting(
        True, "whether to give the fault's type and the confidence in it"
    )

    def __init__(self, models: ModelBundle, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.models = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        series = build_buffered_series(dataset, self.settings.key)
        verdicts_df = monitor_series(
            series, self.models, self.settings.name_faults
        ).to_df()
        output_cols = {*dataset.columns, *VERDICT_COLUMNS}
        return verdicts_df.drop(
            *(name for name in verdicts_df.columns if name not in output_cols)
        )

    def write_tables(self, version_dir: Folder) -> None:
        """Write each model to its own subfolder, since their baselines may differ."""
        for field in fields(ModelBundle):
            getattr(self.models, field.name).write_tables(version_dir / field.name)

    @classmethod
    def read_tables(cls, version_dir: Folder) -> "HealthMonitor":
        models = (
            field.type.read_tables(version_dir / field.name)
            for field in fields(ModelBundle)
        )
        return cls(ModelBundle(*models))


def with_late_flag(samples: Series) -> Series:
    """Add ``is_late``, true if the live monitor skipped the sample as a later one arrived first."""
    marked = samples.with_along(is_late=SeriesAggregate("min", "ingest_id", "later"))
    return marked.derive(is_late="(is_late < ingest_id) <=> true")


def find_verdict_corrections(live: DataFrame, final: DataFrame) -> DataFrame:
    """Return the samples whose ``live`` and ``final`` verdicts disagree about a fault."""
    live_status_df = live.selectExpr(
        "device_id", "seq", "status AS live_status", "fault_type AS live_fault_type"
    )
    joined_df = derive(
        final.join(live_status_df, ["device_id", "seq"], "left"),
        live_status=f"coalesce(live_status, '{UNSCORABLE}')",
    )
    correction_sql = f"""CASE
        WHEN status = '{FAULT}' AND live_status != '{FAULT}' THEN 'missed'
        WHEN status != '{FAULT}' AND live_status = '{FAULT}' THEN 'withdrawn'
        WHEN status = '{FAULT}' AND fault_type != live_fault_type THEN 'renamed' END"""
    return joined_df.selectExpr(
        "device_id",
        "seq",
        "ingest_id",
        f"{correction_sql} AS correction",
        "live_status",
        "live_fault_type",
        "status",
        "fault_type",
        "anomaly_score",
    ).where("correction IS NOT NULL")


def alerts(verdicts_df: DataFrame) -> DataFrame:
    """Return the fault verdicts, each with an operator-facing ``message``."""
    faults_df = verdicts_df.where(col("status") == FAULT)
    return derive(faults_df, message=alert_message("fault_type", "anomaly_score"))


def format_display_rows(verdicts_df: DataFrame) -> DataFrame:
    """Format readings and verdicts as text for the operator display."""
    return verdicts_df.selectExpr(
        "device_id",
        "seq",
        f"{format_reading('v_out', 2, 'V')} AS voltage_text",
        f"{format_reading('i_load', 2, 'A')} AS current_text",
        f"{format_reading('temp_heatsink', 1, '°C')} AS temp_text",
        f"{format_reading('rul_prediction', 1)} AS rul_text",
        f"{format_status('status', 'fault_type')} AS status_text",
        f"{format_confidence('confidence')} AS confidence_text",
        f"status = '{HEALTHY}' AS is_healthy",
    )
