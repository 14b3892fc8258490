"""Streaming sinks that monitor each device using a buffer of its latest samples."""

from contextlib import nullcontext

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, name_at, aliased_columns
from ripplewatch.functions.moments import merge_moments, moments, std_from_moments
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.operators.charts import HISTORY_LENGTH
from ripplewatch.operators.features import BUFFER_SIZE, LIFE_FEATURES, feature_names
from ripplewatch.operators.monitor import (
    HEALTHY,
    UNSCORABLE,
    VERDICT_COLUMNS,
    alerts,
    format_display_rows,
    monitor_series,
    with_model_inputs,
)
from ripplewatch.operators.series import Series
from ripplewatch.schema import CHART_COLUMNS, SENSORS, TABLE_SCHEMAS
from ripplewatch.sources.batch_tables import AppendTable, UpsertTable, union_with_stored
from ripplewatch.sources.storage import Folder, cached, materialize
from ripplewatch.sources.tables import DELIVERY_KEYS
from ripplewatch.streaming.buffers import Arrivals, SampleBuffers
from ripplewatch.streaming.runner import Sink

SAMPLES_PER_CHECK = 10


class BufferedSink(Sink):
    """Base sink that updates the sample buffers each batch and writes output in :meth:`handle`."""

    table = "telemetry"
    columns = (*DELIVERY_KEYS, *SENSORS)
    buffers = SampleBuffers(SENSORS, BUFFER_SIZE)
    rereads_arrivals = True
    """Whether to cache the rows because :meth:`handle` reads them more than once."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def recall(self, stream_df: DataFrame) -> DataFrame:
        return self.buffers.advance(stream_df, gives="before")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals = Arrivals.of(batch_df, self.buffers)
        with cached(arrivals.marked.rows) if self.rereads_arrivals else nullcontext():
            self.handle(arrivals, batch_id)

    def handle(self, arrivals: Arrivals, batch_id: int) -> None:
        """Write this batch's output."""


class HistorySink(BufferedSink):
    """Keeps each device's last 200 samples in the state store for the operator's charts."""

    columns = (*DELIVERY_KEYS, *CHART_COLUMNS)
    buffers = SampleBuffers(CHART_COLUMNS, HISTORY_LENGTH)

    def recall(self, stream_df: DataFrame) -> DataFrame:
        return self.buffers.advance(stream_df, gives="nothing")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.count()

    def result(self) -> DataFrame:
        return self.buffers.stored(self.folder)


class DeadLetterSink(BufferedSink):
    """Routes stale rows and bad readings to a dead-letter table, and the rest to a clean table."""

    columns = tuple(TABLE_SCHEMAS["telemetry"].names)
    buffers = SampleBuffers(readings=(), size=1)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.dead_letters = AppendTable(folder / "dead_letters")
        self.clean = AppendTable(folder / "clean")

    def handle(self, arrivals: Arrivals, batch_id: int) -> None:
        null_sensors_sql = ", ".join(
            f"IF({sensor} IS NULL, '{sensor}', NULL)" for sensor in SENSORS
        )
        df = derive(
            arrivals.new_rows, bad_sensors=f"concat_ws(',', {null_sensors_sql})"
        )
        is_rejected = "is_stale OR bad_sensors != ''"
        rejected_df = df.where(is_rejected).selectExpr(
            *DELIVERY_KEYS,
            "IF(is_stale, 'stale', 'bad_reading') AS reason",
            "bad_sensors",
            "highest_seq_before",
        )
        self.dead_letters.write(batch_id, rejected_df)
        self.clean.write(
            batch_id, df.where(f"NOT ({is_rejected})").selectExpr(*self.columns)
        )

    def result(self) -> DataFrame:
        return self.dead_letters.read()


class FeatureSink(BufferedSink):
    """Appends the features of every accepted sample. They are null until the buffer is ready."""

    rereads_arrivals = False

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.features = AppendTable(folder / "features")

    def handle(self, arrivals: Arrivals, batch_id: int) -> None:
        inputs_df = with_model_inputs(arrivals.accepted).where("is_new").rows
        source_columns = {
            "feature_seq": "scored.seq",
            **{name: f"scored.{name}" for name in feature_names()},
            **{name: name for name in LIFE_FEATURES},
        }
        exprs = (
            f"IF(is_ready, {source}, NULL) AS {name}"
            for name, source in source_columns.items()
        )
        features_df = inputs_df.selectExpr(
            "device_id", "seq", "n_buffered", "is_ready", *exprs
        )
        self.features.write(batch_id, features_df)

    def result(self) -> DataFrame:
        return self.features.read()


class ScoringSink(BufferedSink):
    """Base class for sinks that score samples with the monitor's models."""

    def __init__(self, folder: Folder, models: ModelBundle):
        super().__init__(folder)
        self.models = models

    def verdicts(self, series: Series, wanted: str) -> DataFrame:
        """Return verdicts for rows matching ``wanted``. Other rows only fill the buffers."""
        return monitor_series(series, self.models, wanted=wanted).rows


class VerdictSink(ScoringSink):
    """Appends one verdict per input row. Stale rows get a gray verdict with the reason."""

    def __init__(self, folder: Folder, models: ModelBundle):
        super().__init__(folder, models)
        self.output = AppendTable(folder / "verdicts")

    def handle(self, arrivals: Arrivals, batch_id: int) -> None:
        verdicts_df = self.verdicts(arrivals.accepted, "is_new")
        self.output.write(
            batch_id, union_stale_verdicts(verdicts_df, arrivals.new_rows)
        )

    def result(self) -> DataFrame:
        return self.output.read()


def union_stale_verdicts(verdicts_df: DataFrame, new_rows_df: DataFrame) -> DataFrame:
    """Union the verdicts of a batch's accepted rows with gray verdicts for its stale rows."""
    stale_df = new_rows_df.where("is_stale").selectExpr(
        *DELIVERY_KEYS,
        f"'{UNSCORABLE}' AS status",
        "'gray' AS color",
        "concat('stale sample: the device had already reached seq ', highest_seq_before) AS debug",
    )
    scored_df = verdicts_df.selectExpr(*DELIVERY_KEYS, *VERDICT_COLUMNS)
    return scored_df.unionByName(stale_df, allowMissingColumns=True)


class AlertSink(ScoringSink):
    """Scores every tenth sample per device, matching the display, and alerts on red verdicts."""

    columns = (*DELIVERY_KEYS, "received_at", *SENSORS)
    buffers = SampleBuffers(SENSORS, BUFFER_SIZE, counts_samples=True)
    rereads_arrivals = False

    def __init__(self, folder: Folder, models: ModelBundle):
        super().__init__(folder, models)
        self.alerts = AppendTable(folder / "alerts")

    def handle(self, arrivals: Arrivals, batch_id: int) -> None:
        should_score = f"is_new AND sample_no % {SAMPLES_PER_CHECK} = 0"
        alerts_df = alerts(self.verdicts(arrivals.accepted, should_score))
        columns = (
            *DELIVERY_KEYS,
            "received_at",
            "fault_type",
            "anomaly_score",
            "message",
        )
        self.alerts.write(batch_id, alerts_df.selectExpr(*columns))

    def result(self) -> DataFrame:
        return self.alerts.read()


class StatusBoardSink(ScoringSink):
    """Upserts each device's latest readings and verdict, formatted for display."""

    def __init__(self, folder: Folder, models: ModelBundle):
        super().__init__(folder, models)
        self.board = UpsertTable(folder / "status_board", ["device_id"])

    def recall(self, stream_df: DataFrame) -> DataFrame:
        return self.buffers.advance(stream_df, gives="after")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        buffers = Series.short(batch_df.where("NOT is_new"), ["device_id"])
        self.board.write(
            batch_id, format_display_rows(self.verdicts(buffers, "recency = 1"))
        )

    def result(self) -> DataFrame:
        return self.board.read()


class DeviceBaselineSink(ScoringSink):
    """Maintains running statistics per device and sensor over samples scored as healthy."""

    rereads_arrivals = False

    def __init__(self, folder: Folder, models: ModelBundle):
        super().__init__(folder, models)
        self.baselines = UpsertTable(folder / "baselines", ["device_id", "sensor"])

    def handle(self, arrivals: Arrivals, batch_id: int) -> None:
        healthy_df = self.verdicts(arrivals.accepted, "is_new").where(
            f"status = '{HEALTHY}'"
        )
        readings_df = healthy_df.selectExpr(
            "device_id",
            "seq",
            f"posexplode(array({', '.join(SENSORS)})) AS (sensor_no, value)",
        ).where("value IS NOT NULL")
        aggs = aliased_columns(
            sensor=name_at(SENSORS, "sensor_no"),
            moments=moments("value"),
            last_seq="max(seq)",
        )
        delta_df = (
            readings_df.groupBy("device_id", "sensor_no").agg(*aggs).drop("sensor_no")
        )
        delta_df = materialize(delta_df)
        stored_df = self.baselines.read(before=batch_id, matching=delta_df)
        merge_aggs = aliased_columns(
            moments=merge_moments("moments"), last_seq="max(last_seq)"
        )
        self.baselines.write(
            batch_id,
            union_with_stored(delta_df, stored_df)
            .groupBy(*self.baselines.keys)
            .agg(*merge_aggs),
        )

    def result(self) -> DataFrame:
        return self.baselines.read().selectExpr(
            "device_id",
            "sensor",
            "moments.n AS n_values",
            "moments.mean AS mean_value",
            f"{std_from_moments('moments')} AS std_value",
            "last_seq",
        )
