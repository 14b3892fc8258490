"""Streaming sink that upserts the latest upload of each CSV capture."""

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.schema import READING_COLUMNS, TABLE_SCHEMAS
from ripplewatch.sources.batch_tables import (
    MAX_BUCKETS,
    AppendTable,
    UpsertTable,
    hash_bucket_expr,
)
from ripplewatch.sources.captures import (
    parse_capture_samples,
    validate_uploads,
    valid_header_expr,
    get_rejected_lines,
)
from ripplewatch.sources.storage import Folder
from ripplewatch.streaming.runner import Sink

CAPTURE_KEYS = ("device_id", "file_name")


class CaptureSink(Sink):
    """Keeps the rows of each capture's latest valid upload, regardless of arrival order.

    The latest upload is tracked in Spark's state store. Rows are partitioned by the day their
    capture was first loaded, so new captures never cause older partitions to be rewritten.
    """

    table = "csv_files"
    columns = tuple(TABLE_SCHEMAS["csv_files"].names)
    output_mode = "update"

    def __init__(self, folder: Folder):
        self.folder = folder
        partition_expr = (
            f"first_day * {MAX_BUCKETS} + {hash_bucket_expr(folder, *CAPTURE_KEYS)}"
        )
        self.samples = UpsertTable(
            folder / "samples", [*CAPTURE_KEYS, "first_day"], partition_expr
        )
        self.quarantine = AppendTable(folder / "quarantine")

    def recall(self, stream_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        dated_df = derive(stream_df, day="unix_seconds(current_timestamp()) DIV 86400")
        agg_columns = aliased_columns(
            file_id="max_by(file_id, (uploaded_at, file_id))", first_day="min(day)"
        )
        return (
            dated_df.where(valid_header_expr("csv_text"))
            .groupBy(*CAPTURE_KEYS)
            .agg(*agg_columns)
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads_df = batch_df.where("is_new").select(*self.columns)
        keys = self.samples.keys
        self.quarantine.write(
            batch_id, get_rejected_lines(validate_uploads(uploads_df))
        )
        latest_df = uploads_df.join(
            batch_df.where("NOT is_new").select("file_id", "first_day"), "file_id"
        )
        samples_df = parse_capture_samples(validate_uploads(latest_df))
        samples_df = samples_df.select(
            *keys, "line_no", "file_id", *READING_COLUMNS, "fault_label"
        )
        # Add tombstones so that an upload with no valid lines still deletes the capture's old rows.
        changes_df = samples_df.unionByName(
            latest_df.select(*keys), allowMissingColumns=True
        )
        self.samples.write(batch_id, changes_df, deleted="line_no IS NULL")

    def result(self) -> DataFrame:
        return self.samples.read().drop("first_day")
