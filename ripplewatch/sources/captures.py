"""Ingestion of service captures: CSV files with a header, uploaded by technicians per measurement.

Spark's CSV reader reports neither line numbers nor rejection reasons, and it accepts numbers with
units or padding. A capture's line order is its time order, so each file is read whole and its
lines are split and validated in SQL.
"""

import hashlib
import uuid
from collections.abc import Collection, Iterator
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import split

from ripplewatch.functions.columns import derive
from ripplewatch.operators.deliveries import clean_readings
from ripplewatch.schema import READING_COLUMNS
from ripplewatch.session import get_shuffle_partitions, create_local_dataframe
from ripplewatch.sources.storage import (
    FILE_PATH_EXPR,
    Folder,
    OwnFolder,
    materialize,
    plain_path,
)
from ripplewatch.sources.tables import read_table

# Expected header line of a capture: the eight readings, in order, followed by the label.
CAPTURE_HEADER = (
    "timestamp,V_in,V_out,I_load,V_ripple_pkpk,Temp_heatsink,"
    "ESR_internal_truth,R_ds_internal_truth,fault_label"
)

SHARDS_PER_TASK = 8

_UPLOAD_FOLDER_PATTERN = "/upload=(-?[0-9]+)_(-?[0-9]+)/"
_NUMBER_PATTERN = "-?[0-9]+(?:[.][0-9]+)?(?:e[-+]?[0-9]+)?"
_READINGS_PATTERN = (
    f"(?i)^(?:(?:{_NUMBER_PATTERN}|nan|-?inf)?,){{{len(READING_COLUMNS)}}}"
)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``file_id``, ``device_id`` and ``csv_text`` from the ``csv_files`` table."""
    return read_table(
        spark, data_dir, "csv_files", ("file_id", "device_id", "csv_text")
    )


def write_landing_files(uploads_df: DataFrame, landing_folder: Folder) -> None:
    """Write each upload's ``csv_text`` as a file under ``shelf=<n>/upload=<file_id>_<device_id>``.

    Sharding by ``shelf`` keeps folders small, and lets Spark list files with one task per shard.
    """
    n_tasks = get_shuffle_partitions(landing_folder.spark)
    # The writer appends an LF, which must not turn a trailing CR in the data into a line ending.
    text_expr = (
        r"IF(endswith(csv_text, '\r'), concat(csv_text, '\r'), coalesce(csv_text, ''))"
    )
    files_df = uploads_df.selectExpr(
        f"pmod(xxhash64(file_id), {SHARDS_PER_TASK * n_tasks}) AS shelf",
        "concat(file_id, '_', device_id) AS upload",
        f"{text_expr} AS value",
    )
    files_df = files_df.repartition(n_tasks, "shelf")
    if landing_folder.uri().startswith("file:"):
        OwnFolder.create(landing_folder)
        binary_df = derive(files_df, value="binary(value)")
        binary_df.foreachPartition(
            partial(_write_to_mount, landing_folder.plain_path())
        )
    else:
        files_df.write.partitionBy("shelf", "upload").text(landing_folder.path)


def _write_to_mount(root: str, files: Iterator[Row]) -> None:
    """Write the same output as Spark's text writer directly to a folder mounted on all executors.

    This bypasses Hadoop, which on a local file system may spawn a process to set the permissions
    of each folder, file and checksum. Files are renamed atomically, so task retries are idempotent.
    """
    for shard, upload, content in files:
        folder = Path(root, f"shelf={shard}", f"upload={upload}")
        folder.mkdir(parents=True, exist_ok=True)
        temp_path = folder / f".{uuid.uuid4().hex}"
        temp_path.write_bytes(content + b"\n")
        temp_path.replace(folder / f"{hashlib.sha256(content).hexdigest()[:32]}.csv")


def reject_skipped_files(
    folder: Folder, source_df: DataFrame, copied_paths: Collection[str] = ()
) -> DataFrame:
    """Return a rejected first line for each file in ``folder`` that ``source_df`` skipped.

    Spark skips empty files and files whose names start with a dot or an underscore. Files in
    ``copied_paths`` were read under other names, so they do not count as skipped.
    """
    read_paths = {*map(plain_path, source_df.inputFiles()), *copied_paths}
    rejected_rows = (
        (path, 1, "", "bad_header" if size == 0 else "hidden_name")
        for path, size in folder.files()
        if (size == 0 or path not in read_paths) and not path.endswith("/_SUCCESS")
    )
    schema_ddl = "file string, line_no long, raw_line string, reason string"
    return create_local_dataframe(folder.spark, rejected_rows, schema_ddl)


def read_landing_lines(landing_folder: Folder, is_own: bool = False) -> DataFrame:
    """Read a landing folder through :func:`validate_uploads`, loading or rejecting every file.

    Each file must be under an ``upload=<file_id>_<device_id>`` folder, at any depth. Set ``is_own``
    if :func:`write_landing_files` wrote the folder, as it then has no files that Spark would skip.
    """
    files_df = landing_folder.read_exactly("text", "value string", wholetext=True)
    # Opening many small files is the bottleneck, so materialize them once for all downstream uses.
    contents_df = files_df.selectExpr(f"{FILE_PATH_EXPR} AS file", "value AS csv_text")
    lines_df = validate_uploads(
        materialize(_with_upload_ids(contents_df).hint("rebalance"))
    )
    if not is_own:
        lines_df = lines_df.unionByName(
            _with_upload_ids(reject_skipped_files(landing_folder, files_df))
        )
    missing_ids_expr = "file_id IS NULL OR device_id IS NULL"
    return derive(
        lines_df, reason=f"IF({missing_ids_expr}, 'no_upload_folder', reason)"
    )


def _with_upload_ids(files: DataFrame) -> DataFrame:
    return derive(
        files,
        file_id=f"try_cast(regexp_extract(file, '{_UPLOAD_FOLDER_PATTERN}', 1) AS bigint)",
        device_id=f"try_cast(regexp_extract(file, '{_UPLOAD_FOLDER_PATTERN}', 2) AS bigint)",
    )


def valid_header_expr(text_expr: str) -> str:
    """Return a null-safe SQL predicate testing that a capture's first line is exactly the header."""
    return rf"(({text_expr} RLIKE '^{CAPTURE_HEADER}(\\r?\\n|\\z)') <=> true)"


def validate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data line: ``line_no``, ``raw_line``, any rejection ``reason``.

    A file with an invalid header yields only its first line. Other upload columns are preserved.
    """
    return validate_lines(
        derive(uploads_df, has_header=valid_header_expr("csv_text")).selectExpr(
            "* EXCEPT (csv_text)",
            r"posexplode(split(coalesce(csv_text, ''), '\\r?\\n')) AS (line_index, raw_line)",
        )
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate lines that have a zero-based ``line_index`` and their file's ``has_header`` flag."""
    lines_df = lines_df.where(
        "IF(has_header, line_index > 0 AND raw_line != '', line_index = 0)"
    )
    reason_expr = f"""CASE
        WHEN NOT has_header THEN 'bad_header'
        WHEN size(split(raw_line, ',')) != {len(READING_COLUMNS) + 1} THEN 'field_count'
        WHEN raw_line NOT RLIKE '{_READINGS_PATTERN}' THEN 'bad_number' END"""
    return derive(lines_df, line_no="line_index + 1L", reason=reason_expr).drop(
        "line_index", "has_header"
    )


def parse_capture_samples(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into readings and a label. Missing and overflowing numbers become null."""
    fields_df = lines_df.where("reason IS NULL").withColumn(
        "fields", split("raw_line", ",")
    )
    return clean_readings(
        fields_df.selectExpr(
            "* EXCEPT (raw_line, reason, fields)",
            *(
                f"try_cast(fields[{i}] AS double) AS {name}"
                for i, name in enumerate(READING_COLUMNS)
            ),
            f"nullif(fields[{len(READING_COLUMNS)}], '') AS fault_label",
        )
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines, with the rejection reason and raw text."""
    rejected_df = lines_df.where("reason IS NOT NULL")
    path_columns = ["file"] if "file" in lines_df.columns else []
    return rejected_df.select(
        "file_id", "line_no", "device_id", "reason", "raw_line", *path_columns
    )
