"""Tests for input validation, job outputs, scratch directories and the CLI."""

from itertools import count, cycle, product
from pathlib import Path

import pandas as pd
import pytest

from ripplewatch.cli import build_parser, discover_jobs, main
from ripplewatch.operators.cuts import MIN_BLOCK_ROWS_SETTING
from ripplewatch.plans.features import feature_table
from ripplewatch.plans.ingest import (
    bench_log_import,
    csv_ingest,
    life_log_targets,
    rul_training_set,
    training_set_export,
)
from ripplewatch.plans.lives import life_split
from ripplewatch.plans.scoring import csv_log_replay, csv_replay_check
from ripplewatch.schema import SchemaError
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.bench_logs import read_run_log
from ripplewatch.sources.captures import CAPTURE_HEADER
from ripplewatch.sources.csv_logs import validate_log_lines, parse_log_samples
from ripplewatch.sources.csv_sets import read_csv_dataset, write_csv_dataset
from ripplewatch.sources.storage import Folder, OwnFolder, materialize, scratch_tables
from ripplewatch.sources.tables import read_table
from tests.helpers import SqlResults, assert_same_rows, collect_sorted


def test_schema_error_lists_all_missing_or_mistyped_required_columns(
    spark, rough_dir, tmp_path
):
    telemetry_df = spark.read.parquet(f"{rough_dir}/telemetry.parquet")
    invalid_df = telemetry_df.drop("i_load", "duty_cycle").withColumn(
        "v_out", telemetry_df.v_out.cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "telemetry.parquet"))
    with pytest.raises(SchemaError) as exc_info:
        feature_table(spark, str(tmp_path))
    assert str(exc_info.value) == (
        "telemetry: v_out must be double but is string; i_load must be double but is missing"
    )


@pytest.mark.parametrize("job", [feature_table, training_set_export, csv_ingest])
def test_rerun_overwrites_only_its_own_tables(
    spark, small_dir, rough_dir, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("kept")
    job(spark, small_dir, str(tmp_path))
    assert_same_rows(
        job(spark, rough_dir, str(tmp_path)), SqlResults(rough_dir)[job.__name__]
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_csv_ingest_reads_captures_from_landing_directory(spark, tmp_path):
    # Synthetic captures. The first has a malformed line and no trailing newline; the rest are rejected.
    files = {
        "upload=1_7/service check.csv": f"{CAPTURE_HEADER}\r\n\r\nbad\r\n1,2,3,4,5,6,,inf,Healthy",
        "2025/upload=2_7/service check.csv": "1,2",
        "upload=3_7/empty.csv": "",
        "upload=4_7/_hidden.csv": CAPTURE_HEADER,
        "stray.csv": f"{CAPTURE_HEADER}\n1,2,3,4,5,6,7,8,",
    }
    for name, text in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(text.encode())
    samples_df = csv_ingest(
        spark, "", str(tmp_path / "out"), source_dir=str(tmp_path / "landing")
    )
    assert collect_sorted(samples_df) == [
        (1, 4, 7, 1, 2, 3, 4, 5, 6, None, None, "Healthy")
    ]
    counts = pd.read_parquet(tmp_path / "out/quarantine_counts.parquet")
    expected_counts = {
        "field_count": 1,
        "bad_header": 2,
        "hidden_name": 1,
        "no_upload_folder": 1,
    }
    assert dict(counts.values) == expected_counts


def test_log_reader_accepts_arbitrary_file_names(spark, tmp_path):
    names = [".first.csv", "A [1].csv", "_a.csv", "b.csv", "log12:30.csv", "é 100%.csv"]
    for i, name in enumerate([*names, "_temporary/unfinished.csv"]):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{CAPTURE_HEADER}\n{i},24,11.8,3,0.03,30,,,\n")
    lines_df = validate_log_lines(Folder(spark, tmp_path))
    assert collect_sorted(parse_log_samples(lines_df), "seq", "elapsed_s") == [
        (i + 1, i) for i in range(6)
    ]
    assert collect_sorted(lines_df.where("reason IS NOT NULL"), "reason") == [
        ("hidden_name",)
    ]
    single_file_df = validate_log_lines(Folder(spark, tmp_path / "log12:30.csv"))
    assert collect_sorted(single_file_df, "file", "reason") == [
        (str(tmp_path / "log12:30.csv"), None)
    ]


def test_log_replay_is_independent_of_file_splits(spark, small_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    # Synthetic log whose elapsed time resets and whose ripple grows until it triggers a fault.
    lines = [f"{i % 25},24,11.8,3,{0.03 + (i > 40) * i / 200},30,,," for i in range(60)]
    files = {
        "_whole [1].log": "\r\n".join([CAPTURE_HEADER, *lines]),
        "parts/B b.csv": "\n".join(
            [CAPTURE_HEADER, *lines[:7], "", "junk", *lines[7:30], ""]
        ),
        "parts/B!.csv": "\n".join([CAPTURE_HEADER, *lines[30:]]),
        "parts/a.csv": "\n".join(lines),
        "parts/empty.csv": "",
    }
    (tmp_path / "parts").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    single_file_rows, multi_file_rows = (
        collect_sorted(
            csv_log_replay(
                session, str(tmp_path / log), small_dir, str(tmp_path / "out")
            )
        )
        for log in ("_whole [1].log", "parts")
    )
    assert single_file_rows == multi_file_rows
    assert [row[:2] for row in single_file_rows] == [(i + 1, i % 25) for i in range(60)]
    assert {row[2] for row in single_file_rows[:10]} == {
        "Buffering"
    } and single_file_rows[-1][2] == "Fault Detected"
    rejected = pd.read_parquet(tmp_path / "out/log_quarantine.parquet")
    assert {
        (Path(r.file).name, r.line_no, r.reason) for r in rejected.itertuples()
    } == {
        ("B b.csv", 10, "field_count"),
        ("a.csv", 1, "bad_header"),
        ("empty.csv", 1, "bad_header"),
    }


def test_run_boundaries_are_detected_with_null_and_duplicate_timestamps(
    spark, tmp_path
):
    runs = [["1,7", "2,7", "2,7", ",7"], ["1,8"], ["1,9", ",9", "3,9"]]
    lines = (f"{line},1,1,1,1,1,1,Healthy" for run in runs for line in run)
    (tmp_path / "log.csv").write_text("\n".join([CAPTURE_HEADER, *lines]))
    actual = collect_sorted(
        read_run_log(Folder(spark, tmp_path / "log.csv")), "run_id", "seq", "v_in"
    )
    assert actual == [
        (run_id, seq, 7 + run_id)
        for run_id, run in enumerate(runs)
        for seq in range(len(run))
    ]


def test_life_logs_preserve_stored_target_and_report_mismatches(spark, tmp_path):
    header = CAPTURE_HEADER.replace("fault_label", "life_id,cycle_id,RUL")
    logs = {
        "first.csv": ["1,0,", "1,0,5", "1,0,9", "2,0,0"],
        "second/a.csv": ["1,4,1", "1,5,"],
    }
    (tmp_path / "logs/second").mkdir(parents=True)
    for name, suffixes in logs.items():
        text = "\n".join(
            [header, *(f"1,1,1,1,1,1,1,1,{suffix}" for suffix in suffixes)]
        )
        (tmp_path / "logs" / name).write_text(text)
    cycles_df = life_log_targets(spark, str(tmp_path / "logs"), str(tmp_path))
    columns = ("log_name", "life_id", "cycle_id", "rul", "derived_rul", "is_mismatch")
    assert collect_sorted(cycles_df, *columns) == [
        ("first.csv", 1, 0, 5, 0, True),
        ("first.csv", 2, 0, 0, 0, False),
        ("second", 1, 4, 1, 1, False),
        ("second", 1, 5, None, 0, True),
    ]
    mismatches = pd.read_parquet(tmp_path / "target_mismatches.parquet")
    assert list(mismatches.n_mismatching_lives) == [1, 1]


def test_bench_logs_preserve_line_order_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set(MIN_BLOCK_ROWS_SETTING, "3")
    run_ids = [
        run_id for run_id, length in enumerate([40, 2, 25, 33]) for _ in range(length)
    ]
    lines = [
        f"{i - run_ids.index(run_id)},{i},inf,,1,1,1,1"
        for i, run_id in enumerate(run_ids)
    ]
    (tmp_path / "fault_runs.csv").mkdir()
    for name, part in (("b.csv", lines[50:]), ("a.csv", lines[:50])):
        text = "\n".join([CAPTURE_HEADER, *(f"{line},Overheat" for line in part)])
        (tmp_path / "fault_runs.csv" / name).write_text(text)
    life_lines = (f"{line},{9 - run_id},0,0" for line, run_id in zip(lines, run_ids))
    header = CAPTURE_HEADER.replace("fault_label", "life_id,cycle_id,RUL")
    (tmp_path / "life_samples.csv").write_text("\n".join([header, *life_lines]))

    output_dir = str(tmp_path / "out")
    assert bench_log_import(session, str(tmp_path), output_dir).count() == 8
    imported_df = read_table(spark, output_dir, "fault_runs")
    assert collect_sorted(imported_df, "v_in", "seq", "run_id", "v_out") == [
        (i, i - run_ids.index(run_id), run_id, None) for i, run_id in enumerate(run_ids)
    ]
    assert collect_sorted(life_split(spark, output_dir), "life_no", "life_id") == [
        (0, 9),
        (1, 8),
        (2, 7),
        (3, 6),
    ]


def test_csv_dataset_round_trips_special_characters_and_extreme_numbers(spark, folder):
    # Synthetic labels: all combinations of up to three characters, covering CSV special characters.
    chars = ["a", " ", "\t", ",", '"', "\\", "\r", "\n", "#", "\x00", "\ufeff", "é"]
    labels = [
        "".join(combo)
        for length in (1, 2, 3)
        for combo in product(chars, repeat=length)
    ]
    numbers = cycle([0.1 + 0.2, -5e-324, 1.7976931348623157e308, 2e-3, 1e23])
    df = create_local_dataframe(
        spark,
        zip(count(), numbers, [*labels, "null"]),
        "no int, x double, label string",
    )
    write_csv_dataset(df, folder / "set")
    assert collect_sorted(
        read_csv_dataset(folder / "set", df.schema)
    ) == collect_sorted(df)


def test_csv_dataset_rejects_mismatched_header(spark, folder):
    df = create_local_dataframe(spark, [(1.0, 2.0)], "v_out double, i_load double")
    write_csv_dataset(df, folder / "set")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv_dataset(folder / "set", df.select("i_load", "v_out").schema).collect()


def test_jobs_write_summary_and_auxiliary_tables(spark, rough_dir, tmp_path):
    def read_output(table: str) -> pd.DataFrame:
        return pd.read_parquet(tmp_path / f"{table}.parquet")

    n_samples = rul_training_set(spark, rough_dir, str(tmp_path)).count()
    assert read_output("life_training_counts").values.tolist() == [[7, n_samples]]

    lives = life_split(spark, rough_dir, str(tmp_path)).toPandas()
    assert set(read_output("holdout_cycles").life_id) == {5, 6}
    assert (
        len(read_output("train_cycles")) == lives.n_cycles[lives.split == "train"].sum()
    )

    csv_replay_check(spark, rough_dir, str(tmp_path))
    summary = read_output("replay_summary").iloc[0]
    assert summary.any_fault_seen and summary.samples_per_second > 0


def test_intermediate_tables_are_written_under_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(tmp_path)


def test_scratch_scope_deletes_intermediate_tables_and_keeps_result(spark):
    def files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    with scratch_tables(spark) as keep_outer:
        with scratch_tables(spark) as keep_inner:
            intermediate_df = materialize(spark.range(3))
            inner_result_df = keep_inner(intermediate_df)
        assert not files_exist(intermediate_df) and files_exist(inner_result_df)
        outer_result_df = keep_outer(inner_result_df)
    assert not files_exist(inner_result_df) and outer_result_df.count() == 3


def test_own_folder_rejects_existing_directory(folder):
    with pytest.raises(FileExistsError):
        OwnFolder.create(folder)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Folder.scratch(spark, "stage")


def test_cli_runs_job_with_options(spark, rough_dir, tmp_path):
    options = [
        "--data-dir",
        rough_dir,
        "--length",
        "2",
        "--save",
        str(tmp_path / "out"),
    ]
    main(["recent_history", *options])
    assert set(pd.read_parquet(tmp_path / "out").recency) == {1, 2}


def test_cli_help_lists_all_jobs():
    usage = build_parser().format_help()
    assert all(name in usage for name in discover_jobs())


@pytest.mark.parametrize("job", ["batch_monitor", "train_rul_model", "anomaly_scores"])
def test_cli_requires_output_path(job):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "--data-dir", "data"])
