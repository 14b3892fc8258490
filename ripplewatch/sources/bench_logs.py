"""Readers for bench logs: CSV with a header but no key columns, where line order is time order.

A log is a single file, or a folder of files ordered by name. Large files are read in parallel
splits, and the lines are numbered afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, substring

from ripplewatch.functions.columns import derive
from ripplewatch.operators.deliveries import clean_readings
from ripplewatch.operators.series import POSITION, SeriesAggregate, Series
from ripplewatch.schema import READING_COLUMNS, TABLE_SCHEMAS
from ripplewatch.sources.captures import CAPTURE_HEADER
from ripplewatch.sources.storage import FILE_PATH_EXPR, Folder, materialize

LINE_ORDER_COLUMNS = ("file", "piece", "line")
_LIFE_SCHEMA = "life_id bigint, cycle_id bigint, RUL bigint"


def _read_log_lines(log: Folder, trailing_ddl: str) -> DataFrame:
    """Read a log of readings followed by ``trailing_ddl`` columns, adding ``LINE_ORDER_COLUMNS``."""
    header_names = CAPTURE_HEADER.split(",")[: len(READING_COLUMNS)]
    schema = ", ".join([*(f"`{name}` double" for name in header_names), trailing_ddl])
    strict_options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    format_options = {"positiveInf": "inf", "negativeInf": "-inf", "escape": '"'}
    raw_df = log.read_exactly("csv", schema, **format_options, **strict_options)
    lines_df = raw_df.selectExpr(
        "*",
        f"{FILE_PATH_EXPR} AS file",
        "_metadata.file_block_start AS piece",
        "monotonically_increasing_id() AS line",
    )
    return clean_readings(
        lines_df.withColumnsRenamed(dict(zip(header_names, READING_COLUMNS), RUL="rul"))
    )


def read_run_log(log: Folder) -> DataFrame:
    """Read a log of concatenated labelled runs, numbering each run's rows by ``seq`` from 0.

    A new run starts when ``elapsed_s`` does not exceed its last non-null value, unless the line
    is a duplicate of the one with that value.
    """
    content_expr = f"struct({', '.join(READING_COLUMNS)}, fault_label)"
    timed_line_expr = f"IF(elapsed_s IS NULL, NULL, struct({', '.join(LINE_ORDER_COLUMNS)}, {content_expr} AS content))"
    line_series = Series.whole(
        _read_log_lines(log, "fault_label string"), LINE_ORDER_COLUMNS
    ).with_along(
        place=POSITION, last_clocked=SeriesAggregate("max", timed_line_expr, "earlier")
    )
    is_restart_expr = f"elapsed_s <= last_clocked.content.elapsed_s AND {content_expr} != last_clocked.content"
    flagged_df = line_series.to_df().selectExpr(
        "place",
        *READING_COLUMNS,
        "fault_label",
        f"place = 0 OR ({is_restart_expr}) <=> true AS starts_run",
    )
    run_series = Series.whole(flagged_df, ["place"]).with_along(
        run_id=SeriesAggregate("sum", "int(starts_run)", "earlier"),
        start=SeriesAggregate("max", "IF(starts_run, place, NULL)", "earlier"),
    )
    run_series = run_series.derive(
        run_id="run_id - int(NOT starts_run)", seq="IF(starts_run, 0, place - start)"
    )
    return run_series.rows.select(*TABLE_SCHEMAS["fault_runs"].names)


def read_life_log(log: Folder) -> DataFrame:
    """Read a log of concatenated life tests, numbering each test's rows by ``seq`` from 0.

    The log has no wall-clock time, so ``logged_at`` is synthetic: one microsecond per line from
    the Unix epoch. This preserves the order of the tests, which is all the training split needs.
    """
    line_series = Series.whole(
        _read_log_lines(log, _LIFE_SCHEMA), LINE_ORDER_COLUMNS
    ).with_along(place=POSITION)
    life_series = Series.split(materialize(line_series.to_df()), ["life_id"], ["place"])
    life_series = life_series.with_along(seq=POSITION)
    timestamped_series = life_series.derive(
        logged_at="TIMESTAMP_NTZ '1970-01-01' + place * INTERVAL 1 MICROSECOND"
    )
    return timestamped_series.rows.select(*TABLE_SCHEMAS["life_samples"].names)


def read_life_lines(logs_folder: Folder, log_name: str | None = None) -> DataFrame:
    """Read all life logs in a folder, or just one, with ``log_name`` and the stored ``rul``."""
    lines_df = _read_log_lines(
        logs_folder / log_name if log_name else logs_folder, _LIFE_SCHEMA
    )
    relative_path = substring("file", len(logs_folder.plain_path()) + 2, length("file"))
    return derive(
        lines_df.withColumn("log_name", relative_path),
        log_name="substring_index(log_name, '/', 1)",
    )
