"""Ingestion and export jobs: CSV captures, daily loads, training sets and data quality checks."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.functions.columns import aliased_columns
from ripplewatch.operators.episodes import runs, find_stuck_spans
from ripplewatch.operators.features import MODEL_WINDOW
from ripplewatch.operators.lifecycle import (
    aggregate_logged_cycles,
    count_target_mismatches,
    with_rul,
)
from ripplewatch.operators.ordering import TIE_BREAK, with_rank
from ripplewatch.operators.quality import compute_delivery_quality
from ripplewatch.plans.inputs import (
    OutputValidationError,
    load_fleet_series,
    load_life_series,
    register,
)
from ripplewatch.schema import READING_COLUMNS, SENSORS
from ripplewatch.session import run_concurrently
from ripplewatch.sources.bench_logs import (
    LINE_ORDER_COLUMNS,
    read_life_lines,
    read_life_log,
    read_run_log,
)
from ripplewatch.sources.captures import (
    parse_capture_samples,
    validate_uploads,
    write_landing_files,
    read_landing_lines,
    read_uploads,
    get_rejected_lines,
)
from ripplewatch.sources.csv_sets import read_csv_dataset, write_csv_dataset
from ripplewatch.sources.storage import Folder, publish_table, publish_report
from ripplewatch.sources.tables import read_table, read_telemetry
from ripplewatch.streaming.daily import SampleLoader

_BENCH_LOGS = {
    "healthy_runs": (read_run_log, "run_id"),
    "fault_runs": (read_run_log, "run_id"),
    "life_samples": (read_life_log, "life_id"),
}


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Load uploaded CSV captures into a typed sample table and quarantine malformed records.

    Files are read from ``source_dir``. If it is omitted, the uploads in ``csv_files`` are first
    written to a landing folder. Each sample keeps its line number, which defines its time order.
    """
    output = Folder.or_scratch(spark, output_dir)
    if source_dir is None:
        landing = Folder.scratch(spark, "landing") / "captures"
        write_landing_files(read_uploads(spark, data_dir), landing)
    else:
        landing = Folder(spark, source_dir)
    lines = read_landing_lines(landing, is_own=source_dir is None)
    samples = parse_capture_samples(lines)
    samples = samples.select(
        "file_id", "line_no", "device_id", *READING_COLUMNS, "fault_label"
    )
    published_samples, _ = run_concurrently(
        spark,
        lambda: publish_table(samples, output, "capture_samples"),
        lambda: _write_quarantine(lines, output),
    )
    return published_samples


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List rejected captures and lines with their reason and raw text, and count them by reason."""
    lines = validate_uploads(read_uploads(spark, data_dir))
    return _write_quarantine(lines, Folder.or_scratch(spark, output_dir))


def _write_quarantine(lines: DataFrame, output: Folder) -> DataFrame:
    rejected = publish_table(get_rejected_lines(lines), output, "capture_quarantine")
    publish_report(
        rejected.groupBy("reason").agg(*aliased_columns(n_rows="count(*)")),
        output,
        "quarantine_counts",
    )
    return rejected


def training_set_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the bench runs as healthy and faulty training sets, in CSV files with headers.

    ``row_no`` preserves run and sample order across files. Duplicate rows are kept. The result is
    read back from the exported files, whose row count is validated against the source.
    """
    output = Folder.or_scratch(spark, output_dir)

    def export_dataset(dataset: str, table: str) -> DataFrame:
        source_df = read_table(spark, data_dir, table)
        numbered = with_rank(source_df, "row_no", ["run_id", "seq", TIE_BREAK])
        numbered = numbered.selectExpr(
            f"'{dataset}' AS dataset", "row_no", *source_df.columns
        )
        folder = output / f"{dataset}_training_set"
        write_csv_dataset(numbered, folder)
        exported = read_csv_dataset(folder, numbered.schema)
        if (n_exported := exported.count()) != (n_rows := source_df.count()):
            raise OutputValidationError(
                f"{folder.path} holds {n_exported} rows instead of {n_rows}"
            )
        return exported

    healthy, faulty = run_concurrently(
        spark,
        partial(export_dataset, "healthy", "healthy_runs"),
        partial(export_dataset, "faulty", "fault_runs"),
    )
    return healthy.unionByName(faulty)


def rul_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label run-to-failure samples with remaining useful life (RUL) in cycles and export as CSV."""
    output = Folder.or_scratch(spark, output_dir)
    labelled = with_rul(load_life_series(spark, data_dir, *READING_COLUMNS)).to_df()
    write_csv_dataset(labelled, output / "life_training_set")
    exported = read_csv_dataset(output / "life_training_set", labelled.schema)
    counts = exported.agg(
        *aliased_columns(n_lives="count(DISTINCT life_id)", n_samples="count(*)")
    )
    publish_report(counts, output, "life_training_counts")
    return exported


def bench_log_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert plain CSV bench logs into training tables, using line order as time order.

    Reads whichever of ``healthy_runs.csv``, ``fault_runs.csv`` and ``life_samples.csv`` exist in
    the data folder, each a file or a folder of files, and writes Parquet tables of the same names.
    Returns the sample count of each run or life. Training derives RUL from the cycles, so
    ``target_mismatches`` reports where the RUL stored in the log differs.
    """
    output = Folder.or_scratch(spark, output_dir)
    log_folder = Folder(spark, data_dir)

    def import_log(table: str) -> DataFrame:
        read_log, id_column = _BENCH_LOGS[table]
        samples = publish_table(read_log(log_folder / f"{table}.csv"), output, table)
        grouped = samples.groupBy(
            *aliased_columns(table_name=f"'{table}'", unit_id=id_column)
        )
        return grouped.agg(
            *aliased_columns(
                n_samples="count(*)", first_seq="min(seq)", last_seq="max(seq)"
            )
        )

    available_tables = [
        table for table in _BENCH_LOGS if (log_folder / f"{table}.csv").exists()
    ]
    if not available_tables:
        raise FileNotFoundError(f"there is no bench log in {data_dir}")
    if "life_samples" in available_tables:
        cycles = aggregate_logged_cycles(
            read_life_lines(log_folder, "life_samples.csv"), LINE_ORDER_COLUMNS
        )
        publish_report(count_target_mismatches(cycles), output, "target_mismatches")
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(import_log, t) for t in available_tables)),
    )


def life_log_targets(
    spark: SparkSession, log_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build training cycles from CSV life logs with their stored targets, and report mismatches.

    Each file or subfolder of ``log_dir`` is one log. ``is_mismatch`` flags a cycle whose stored
    ``rul`` is missing or differs from the value derived from its log alone, for example when the
    log ends before the life test does.
    """
    output = Folder.or_scratch(spark, output_dir)
    cycles = aggregate_logged_cycles(
        read_life_lines(Folder(spark, log_dir)), LINE_ORDER_COLUMNS
    )
    cycles = publish_table(cycles, output, "logged_cycles")
    publish_report(count_target_mismatches(cycles), output, "target_mismatches")
    return cycles


def telemetry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Upsert daily telemetry into a deduplicated table with one row per sample.

    Values come from the first delivery. Duplicates are counted, and flagged if they conflict.
    Reruns on the same output folder are incremental: only unprocessed rows are loaded, up to and
    including ``last_day`` if it is given.
    """
    loader = SampleLoader(Folder.or_scratch(spark, output_dir) / "clean_telemetry")
    return loader.catch_up(read_table(spark, data_dir, "telemetry"), last_day)


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, missing and invalid samples per device, to vet its data before use."""
    telemetry = read_telemetry(spark, data_dir, "sampled_at", "received_at", *SENSORS)
    return compute_delivery_quality(telemetry, register(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each device's samples into runs at elapsed-time resets, and summarize each run."""
    return runs(
        load_fleet_series(
            spark, data_dir, "elapsed_s", "v_ripple_pkpk", "temp_heatsink"
        )
    )


def stuck_sensor_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at one value for a full feature window, which distorts model inputs."""
    return find_stuck_spans(
        load_fleet_series(spark, data_dir, *SENSORS), min_length=MODEL_WINDOW
    )
