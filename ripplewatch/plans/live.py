"""Streaming jobs.

Each job reads landing files from ``feed``, or replays the stored table if no feed is given.
When restarted with the same ``output_dir``, it resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.models.bundle import ModelBundle
from ripplewatch.models.challenge import MAX_FALSE_ALARM_SHARE
from ripplewatch.models.regressor import Regressor
from ripplewatch.plans.inputs import resolve_model_folder
from ripplewatch.sources.storage import Folder
from ripplewatch.sources.tables import read_table
from ripplewatch.streaming.captures import CaptureSink
from ripplewatch.streaming.incidents import IncidentSink
from ripplewatch.streaming.monitors import (
    AlertSink,
    DeadLetterSink,
    DeviceBaselineSink,
    FeatureSink,
    HistorySink,
    StatusBoardSink,
    VerdictSink,
)
from ripplewatch.streaming.retraining import (
    LOOKBACK_PERIODS,
    PERIOD_HOURS,
    RetrainingSink,
)
from ripplewatch.streaming.rollups import LifeEstimateSink, SensorWindowSink
from ripplewatch.streaming.runner import Feed, Sink, replay, start
from ripplewatch.streaming.sessions import (
    SESSION_GAP_S,
    ALLOWED_LATENESS_S,
    SessionSink,
)


def _run_stream(sink: Sink, data_dir: str, feed: Feed | None) -> DataFrame:
    spark = sink.folder.spark
    if feed is None:
        return replay(sink, read_table(spark, data_dir, sink.table, sink.columns))
    if not feed.interval and not Folder(spark, feed.source_dir).has_data():
        raise FileNotFoundError(f"nothing has landed in {feed.source_dir}")
    start(sink, feed).awaitTermination()
    return sink.result()


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Compute a verdict for each incoming row, using a 20-sample buffer per device.

    Duplicate and late rows get a gray verdict with the reason, and do not update the buffer.
    """
    models = ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir))
    sink = VerdictSink(Folder.or_scratch(spark, output_dir) / "live_monitor", models)
    return _run_stream(sink, data_dir, feed)


def stream_status_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain each device's latest readings and verdict, formatted for the operator dashboard."""
    models = ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir))
    sink = StatusBoardSink(Folder.or_scratch(spark, output_dir) / "live_status", models)
    return _run_stream(sink, data_dir, feed)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Emit operator alerts at the dashboard refresh rate: one check per ten samples of a device."""
    models = ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir))
    sink = AlertSink(Folder.or_scratch(spark, output_dir) / "live_alerts", models)
    return _run_stream(sink, data_dir, feed)


def stream_fault_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Group fault verdicts into incidents, logging closed incidents and keeping open ones in state.

    Duplicate and late rows neither extend nor close an incident. Ties for the most frequent fault
    are broken by name. The result is independent of micro-batch boundaries and restarts.
    """
    models = ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir))
    sink = IncidentSink(Folder.or_scratch(spark, output_dir) / "live_incidents", models)
    return _run_stream(sink, data_dir, feed)


def stream_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain running baseline statistics per device, using only its healthy samples."""
    models = ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir))
    sink = DeviceBaselineSink(
        Folder.or_scratch(spark, output_dir) / "live_baseline", models
    )
    return _run_stream(sink, data_dir, feed)


def stream_retrain_and_swap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feed: Feed | None = None,
    period_hours: int = PERIOD_HOURS,
    lookback: int = LOOKBACK_PERIODS,
    max_false_alarm_share: float = MAX_FALSE_ALARM_SHARE,
) -> DataFrame:
    """Monitor the stream while retraining the baseline and detector on recent healthy samples.

    Every ``period_hours`` of arrival time, a candidate is trained on the last ``lookback`` periods
    and calibrated to match the deployed detector's recall on each fault. It is promoted unless the
    cost in false alarms exceeds ``max_false_alarm_share``. Each verdict records the
    ``detector_version`` that produced it.
    """
    models = ModelBundle.load(resolve_model_folder(spark, data_dir, model_dir))
    folder = Folder.or_scratch(spark, output_dir) / "live_retraining"
    sink = RetrainingSink(folder, models, period_hours, lookback, max_false_alarm_share)
    return _run_stream(sink, data_dir, feed)


def stream_cycle_rul(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Predict the remaining useful life of each unit under test from its latest complete burst."""
    regressor = Regressor.load_current(resolve_model_folder(spark, data_dir, model_dir))
    sink = LifeEstimateSink(
        Folder.or_scratch(spark, output_dir) / "live_life_tests", regressor
    )
    return _run_stream(sink, data_dir, feed)


def stream_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Publish the model features of each incoming sample, with its buffer's warm-up state."""
    sink = FeatureSink(Folder.or_scratch(spark, output_dir) / "live_features")
    return _run_stream(sink, data_dir, feed)


def stream_bad_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Route stale rows and invalid readings to a dead-letter table without stopping the stream."""
    sink = DeadLetterSink(Folder.or_scratch(spark, output_dir) / "live_screening")
    return _run_stream(sink, data_dir, feed)


def stream_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Keep each device's last 200 samples for the operator's charts."""
    sink = HistorySink(Folder.or_scratch(spark, output_dir) / "live_history")
    return _run_stream(sink, data_dir, feed)


def stream_sensor_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Aggregate the stream into one-second windows per device, updated as late samples arrive."""
    sink = SensorWindowSink(Folder.or_scratch(spark, output_dir) / "live_windows")
    return _run_stream(sink, data_dir, feed)


def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    gap_s: int = SESSION_GAP_S,
    lateness_s: int = ALLOWED_LATENESS_S,
) -> DataFrame:
    """Sessionize each device's telemetry by inactivity gap, accounting for every late row.

    A gap longer than ``gap_s`` closes a session. Rows sampled more than ``lateness_s`` before the
    latest arrival time seen so far go to a side table, as do rows from devices without a clock.
    """
    sink = SessionSink(
        Folder.or_scratch(spark, output_dir) / "live_sessions", gap_s, lateness_s
    )
    return _run_stream(sink, data_dir, feed)


def stream_csv_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Load CSV captures as they are uploaded. A re-upload replaces the capture's earlier rows."""
    sink = CaptureSink(Folder.or_scratch(spark, output_dir) / "live_captures")
    return _run_stream(sink, data_dir, feed)
