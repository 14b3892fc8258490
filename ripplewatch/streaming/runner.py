"""Run streaming queries that read from a landing folder and write to a sink."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.schema import get_table_schema, validate_schema
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.batch_tables import AppendTable
from ripplewatch.sources.storage import Folder, cached, materialize, scratch_tables

MIN_REPLAY_BATCHES = 3
REPLAY_BATCH_ROWS = 10_000_000_000
# Cap file size to preserve parallelism: a replay batch comes from only a few input splits, and a
# file with a single row group is read by a single task.
LANDED_FILE_ROWS = 100_000
# One task processes this many rows faster than a micro-batch could redistribute them.
MIN_BLOCK_ROWS = 32_768

# Unique key of each table. A stored table is replayed in order of its last key column.
_TABLE_KEYS = {
    "telemetry": ["ingest_id"],
    "life_samples": ["life_id", "seq"],
    "csv_files": ["file_id"],
}
# The only table whose arrival order affects the results.
_ORDERED_TABLE = "telemetry"


class OutOfOrder(RuntimeError):
    """Raised when telemetry lands out of ``ingest_id`` order."""


class Sink(ABC):
    """Base class for micro-batch sinks. Reprocessing the last batch must be idempotent."""

    table: str
    """Name of the input table."""
    columns: Sequence[str]
    folder: Folder
    """Root folder for the sink's tables and checkpoint."""
    output_mode = "append"

    def recall(self, stream_df: DataFrame) -> DataFrame | None:
        """Return the output of the sink's stateful operator, or None if it is stateless.

        In each batch, these rows are unioned with the input rows, for which ``is_new`` is true.
        The sink must consume the whole batch, because that is what commits the state.
        """
        return None

    @abstractmethod
    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output so far. At least one batch must have been processed."""


def get_checkpoint_folder(folder: Folder) -> Folder:
    return folder / "checkpoint"


def read_stream_state(folder: Folder) -> DataFrame | None:
    """Return the keys and values in a stream's state store, or None before the first commit."""
    checkpoint = get_checkpoint_folder(folder)
    if not (checkpoint / "commits").has_data():
        return None
    state_df = folder.spark.read.format("statestore").load(checkpoint.path)
    return state_df.select("key.*", "value.groupState.*")


@dataclass(frozen=True)
class Feed:
    """A Parquet landing folder, read recursively. Telemetry must land in ``ingest_id`` order."""

    source_dir: str
    interval: str | None = None
    """Trigger interval, such as ``"10 seconds"``. If None, process available files and stop."""
    max_files: int | None = None
    """Maximum number of files per micro-batch."""


class _InputValidator:
    """Fails the stream on an invalid or out-of-order file, before the batch writes any output."""

    def __init__(self, sink: Sink):
        self._sink = sink
        self._reached = AppendTable(sink.folder / "reached")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        sink = self._sink
        order_col = _TABLE_KEYS[self._sink.table][-1]
        # Spark reads a missing column as nulls, so only files with an all-null column need checking.
        aggs = aliased_columns(
            is_suspect=" OR ".join(f"count({name}) = 0" for name in sink.columns),
            first=f"min({order_col})",
            last=f"max({order_col})",
        )
        # Safe to collect: one row per file, and the stream has already listed them on the driver.
        file_stats = (
            batch_df.where("_file IS NOT NULL").groupBy("_file").agg(*aggs).collect()
        )
        for path, *_ in (row for row in file_stats if row.is_suspect):
            file_schema = (
                Folder.at_uri(batch_df.sparkSession, path)
                .read_exactly("parquet")
                .schema
            )
            validate_schema(
                file_schema, get_table_schema(sink.table, sink.columns), path
            )
        if file_stats and sink.table == _ORDERED_TABLE:
            self._check_order(file_stats, batch_id)

    def _check_order(self, file_stats: list, batch_id: int) -> None:
        if prior_batch_ids := self._reached.batch_ids(before=batch_id):
            (high_water_mark,) = self._reached.written_by(prior_batch_ids[-1]).first()
            path, _, first_id, _ = min(file_stats, key=lambda row: row.first)
            if first_id <= high_water_mark:
                raise OutOfOrder(
                    f"{path} starts at ingest_id {first_id}, but {high_water_mark} has landed"
                )
            self._reached.expire(before=prior_batch_ids[-1])
        max_id_rows = [(max(row.last for row in file_stats),)]
        self._reached.write(
            batch_id,
            create_local_dataframe(
                self._sink.folder.spark, max_id_rows, "ingest_id long"
            ),
        )


def start(sink: Sink, source: Feed) -> StreamingQuery:
    """Start a stream, or resume it from the sink's checkpoint.

    A file with a missing column or out-of-order telemetry fails the stream before its batch writes
    any output.
    """
    spark = sink.folder.spark
    if Folder(spark, source.source_dir).has_data():
        landed_df = spark.read.parquet(source.source_dir, recursiveFileLookup=True)
        validate_schema(
            landed_df.schema,
            get_table_schema(sink.table, sink.columns),
            source.source_dir,
        )
    return _start(sink, source, _InputValidator(sink))


def _start(
    sink: Sink, source: Feed, validate: Callable[[DataFrame, int], None] | None = None
) -> StreamingQuery:
    reader = sink.folder.spark.readStream.schema(
        get_table_schema(sink.table, sink.columns)
    )
    if source.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", source.max_files)
    landed_df = reader.parquet(source.source_dir, recursiveFileLookup=True)
    stream_df = landed_df.selectExpr("*", "_metadata.file_path AS _file")
    if state_df := sink.recall(stream_df):
        state_df = derive(state_df, is_new="false")
        stream_df = derive(stream_df, is_new="true").unionByName(
            state_df, allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Without caching, every action on the batch would rerun the stateful operator.
        with cached(batch_df) if state_df else nullcontext(), scratch_tables(
            sink.folder.spark
        ):
            if validate:
                validate(batch_df, batch_id)
            sink(batch_df.drop("_file"), batch_id)

    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(sink.output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", get_checkpoint_folder(sink.folder).path
    ).start()


def replay(sink: Sink, rows: DataFrame, n_instalments: int | None = None) -> DataFrame:
    """Replay a stored table through a sink in arrival order, and return the sink's result.

    The table lands in batches. The stream stops after each one and resumes from its checkpoint for
    the next. Rerunning on the same folder processes only the rows that have not landed yet.
    """
    landing_table = AppendTable(sink.folder / "landing", LANDED_FILE_ROWS)
    with scratch_tables(sink.folder.spark):
        if (landed_df := landing_table.read()) is not None:
            rows = _get_pending_rows(rows, landed_df, sink.table)
        batches = _split_replay_batches(
            rows, _TABLE_KEYS[sink.table][-1], n_instalments
        )
        for batch_id, batch_df in enumerate(
            batches, start=len(landing_table.batch_ids())
        ):
            landing_table.write(batch_id, batch_df)
            _start(sink, Feed(landing_table.folder.path)).awaitTermination()
    return sink.result()


def _get_pending_rows(rows: DataFrame, landed_df: DataFrame, table: str) -> DataFrame:
    pending_df = materialize(
        rows.join(landed_df, _TABLE_KEYS[table], "left_anti").select(*rows.columns)
    )
    if table == _ORDERED_TABLE:
        (high_water_mark,) = landed_df.selectExpr("max(ingest_id)").first()
        if high_water_mark is not None and (
            n_late := pending_df.where(pending_df.ingest_id < high_water_mark).count()
        ):
            raise OutOfOrder(
                f"{n_late} new rows belong before the landed ingest_id {high_water_mark}"
            )
    return pending_df


def _split_replay_batches(
    rows: DataFrame, order_col: str, n_instalments: int | None
) -> Iterator[DataFrame]:
    if n_instalments is None:
        n_instalments = max(
            MIN_REPLAY_BATCHES, math.ceil(rows.count() / REPLAY_BATCH_ROWS)
        )
    quantiles = ", ".join(
        double(i / n_instalments) for i in range(1, n_instalments + 1)
    )
    (upper_bounds,) = rows.selectExpr(
        f"percentile_approx({order_col}, array({quantiles}), 1000)"
    ).first()
    pending_df = rows
    for upper_bound in sorted(set(upper_bounds or ()))[:-1]:
        yield pending_df.where(rows[order_col] <= upper_bound)
        pending_df = rows.where(rows[order_col] > upper_bound)
    yield pending_df
