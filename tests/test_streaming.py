"""Tests that streaming and daily load results are independent of batching, failures and restarts."""

import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ripplewatch.operators.features import extract_features, feature_names
from ripplewatch.schema import SchemaError
from ripplewatch.session import run_concurrently, create_local_dataframe
from ripplewatch.sources.batch_tables import AppendTable, UpsertTable
from ripplewatch.sources.storage import Folder
from ripplewatch.sources.tables import read_table
from ripplewatch.streaming.captures import CaptureSink
from ripplewatch.streaming.daily import FeatureLoader, SampleLoader
from ripplewatch.streaming.monitors import (
    AlertSink,
    DeadLetterSink,
    DeviceBaselineSink,
    FeatureSink,
    HistorySink,
    StatusBoardSink,
    VerdictSink,
)
from ripplewatch.streaming.retraining import RetrainingSink
from ripplewatch.streaming.rollups import LifeEstimateSink, SensorWindowSink
from ripplewatch.streaming.runner import Feed, OutOfOrder, replay, start
from ripplewatch.streaming.sessions import SessionSink
from tests.helpers import (
    SqlResults,
    assert_same_rows,
    count_operators,
    prefetch_results,
    stream_in_batches,
    collect_sorted,
    write_table,
)
from tests.rough_data import START

SINKS = {
    "stream_monitor": VerdictSink,
    "stream_alerts": AlertSink,
    "stream_status_board": StatusBoardSink,
    "stream_baseline": DeviceBaselineSink,
    "stream_features": lambda folder, _: FeatureSink(folder),
    "stream_history": lambda folder, _: HistorySink(folder),
    "stream_bad_records": lambda folder, _: DeadLetterSink(folder),
    "stream_sensor_windows": lambda folder, _: SensorWindowSink(folder),
    "stream_cycle_rul": lambda folder, models: LifeEstimateSink(
        folder, models.regressor
    ),
    "stream_reporting_sessions": lambda folder, _: SessionSink(folder),
    "stream_csv_merge": lambda folder, _: CaptureSink(folder),
}

# Telemetry arrives in order. The first batch ends during the warm-up period and the third is empty.
BATCH_ID_EXPRS = {
    "telemetry": "CASE WHEN ingest_id < 1e5 THEN 0 WHEN ingest_id < 1e13 THEN 1 ELSE 3 END",
    "life_samples": "pmod(xxhash64(monotonically_increasing_id()), 4)",
    "csv_files": "3 - pmod(file_id + 2, 4)",
}


@pytest.fixture(scope="module")
def expected(rough_dir):
    return SqlResults(rough_dir)


@pytest.fixture(scope="module")
def restarted(request, spark, rough_dir, models, tmp_path_factory):
    """Provide each sink's result when it is recreated for every batch and one batch is replayed."""
    root = Folder(spark, tmp_path_factory.mktemp("sinks"))

    def run_job(job: str):
        sink_factory = partial(SINKS[job], root / job, models)
        table = sink_factory().table
        source_df = read_table(spark, rough_dir, table)
        batches = [
            source_df.where(f"{BATCH_ID_EXPRS[table]} = {batch_id}")
            for batch_id in range(4)
        ]
        return stream_in_batches(sink_factory, batches, repeated=1).result().toArrow()

    yield from prefetch_results(request, "job", run_job)


def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, rough_dir, models, folder, expected
):
    class FailingSink(VerdictSink):
        def handle(self, batch_df, batch_id):
            super().handle(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after the verdicts and before the buffers")

    telemetry_df = read_table(spark, rough_dir, "telemetry")
    with pytest.raises(StreamingQueryException):
        replay(FailingSink(folder, models), telemetry_df)
    sink = VerdictSink(folder, models)
    assert_same_rows(
        replay(sink, telemetry_df, n_instalments=1), expected["stream_monitor"]
    )
    assert max(
        collect_sorted(
            sink.buffers.stored(folder).groupBy("device_id").count(), "count"
        )
    ) == (20,)


def test_running_stream_ingests_new_files_and_routes_every_row(
    spark, rough_dir, folder, expected
):
    telemetry_df = read_table(spark, rough_dir, "telemetry")
    landing = folder / "landing"
    landing.mark("_empty")
    sink = DeadLetterSink(folder / "out")
    query = start(sink, Feed(landing.path, interval="100 milliseconds", max_files=1))
    try:
        for batch_filter in ("ingest_id < 1e13", "ingest_id >= 1e13"):
            telemetry_df.where(batch_filter).write.mode("append").parquet(landing.path)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sink.dead_letters.batch_ids() == [0, 1]
    assert_same_rows(sink.result(), expected["stream_bad_records"])
    routed_ids = collect_sorted(sink.result(), "ingest_id") + collect_sorted(
        sink.clean.read(), "ingest_id"
    )
    assert sorted(routed_ids) == collect_sorted(telemetry_df, "ingest_id")


def test_stream_rejects_files_with_mismatched_schema(spark, rough_dir, folder):
    read_table(spark, rough_dir, "telemetry").drop("v_out").write.parquet(
        (folder / "landing").path
    )
    with pytest.raises(SchemaError, match="v_out"):
        start(HistorySink(folder / "out"), Feed((folder / "landing").path))


@pytest.mark.parametrize("column", ["seq", "v_out"])
def test_running_stream_fails_on_file_with_missing_column(
    spark, rough_dir, folder, column
):
    telemetry_df = read_table(spark, rough_dir, "telemetry")
    landing = folder / "landing"
    landing.mark("_empty")
    sink = DeadLetterSink(folder / "out")
    query = start(sink, Feed(landing.path, interval="100 milliseconds"))
    try:
        telemetry_df.drop(column).write.parquet((landing / "a file").path)
        with pytest.raises(
            StreamingQueryException, match=f"{column} must be .* but is missing"
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert sink.result() is None


def test_stream_fails_on_out_of_order_telemetry(spark, rough_dir, folder):
    telemetry_df = read_table(spark, rough_dir, "telemetry")
    landing = folder / "landing"
    for batch_filter in ("ingest_id >= 1e13", "ingest_id < 1e13"):
        telemetry_df.where(batch_filter).coalesce(1).write.parquet(
            landing.path, "append"
        )
    sink = HistorySink(folder / "out")
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        start(sink, Feed(landing.path, max_files=1)).awaitTermination()
    first_file_df = telemetry_df.where("ingest_id >= 1e13")
    assert_same_rows(
        sink.result(), replay(HistorySink(folder / "replayed"), first_file_df, 1)
    )
    with pytest.raises(OutOfOrder):
        replay(HistorySink(folder / "replayed"), telemetry_df)


@pytest.mark.parametrize(
    ("job", "first_run"),
    [
        ("stream_csv_merge", "file_id % 2 = 0"),
        ("stream_cycle_rul", "life_id % 2 = 0 AND seq > 4"),
    ],
)
def test_second_replay_ingests_lower_ids_and_new_lives(
    spark, rough_dir, models, folder, expected, job, first_run
):
    sink = SINKS[job](folder, models)
    source_df = read_table(spark, rough_dir, sink.table, sink.columns)
    replay(sink, source_df.where(first_run), n_instalments=1)
    assert_same_rows(
        replay(SINKS[job](folder, models), source_df, n_instalments=1), expected[job]
    )


def test_retraining_is_independent_of_batching_and_preserves_fault_recall(
    spark, medium_dir, models, folder
):
    telemetry_df = read_table(spark, medium_dir, "telemetry", RetrainingSink.columns)
    (split_id,) = telemetry_df.selectExpr("percentile_approx(ingest_id, 0.6)").first()

    class CleanupCheckingSink(RetrainingSink):
        def __call__(self, batch_df, batch_id):
            super().__call__(batch_df, batch_id)
            scratch_dir = Folder(
                spark, spark.sparkContext.getLocalProperty("ripplewatch.stepFolder")
            )
            assert scratch_dir.names() == []

    def run_stream(name: str, *batch_filters: str):
        sink_factory = partial(
            CleanupCheckingSink, folder / name, models, period_hours=24 * 7
        )
        sink = stream_in_batches(
            sink_factory, map(telemetry_df.where, batch_filters), repeated=1
        )
        return sink.result().toArrow(), collect_sorted(sink.decisions.read())

    early_filter = f"ingest_id < {split_id}"
    late_filter = f"ingest_id >= {split_id}"
    (verdicts, decisions), multi_batch_result = run_concurrently(
        spark,
        partial(run_stream, "whole", "true"),
        partial(run_stream, "parts", early_filter, late_filter),
    )
    assert_same_rows(verdicts, multi_batch_result[0])
    assert decisions == multi_batch_result[1]
    assert decisions[0][1:3] == (False, "too few recent healthy rows")

    reference = SqlResults(medium_dir)
    fixed_model_verdicts = (
        reference["stream_monitor"]
        .to_pandas()
        .merge(reference["rule_labels"].to_pandas())
    )
    merged = verdicts.to_pandas().merge(
        fixed_model_verdicts, on="ingest_id", suffixes=("", "_fixed")
    )
    assert len(merged) == len(verdicts) == len(fixed_model_verdicts)
    assert merged.sort_values("ingest_id").detector_version.is_monotonic_increasing
    assert merged.rul_prediction.equals(merged.rul_prediction_fixed)
    before = merged[merged.detector_version == 0]
    after = merged[merged.detector_version > 0]
    assert before.anomaly_score.equals(before.anomaly_score_fixed)
    assert (after.anomaly_score == after.anomaly_score_fixed).mean() < 0.2
    recall = (
        (after[["color", "color_fixed"]] == "red").groupby(after.fault_label).mean()
    )
    assert (recall.color > recall.color_fixed - 0.1).drop("Healthy").all()
    assert recall.color["Healthy"] < 0.15


@pytest.mark.parametrize(
    ("loader_type", "job"),
    [
        (SampleLoader, "telemetry_upsert"),
        (FeatureLoader, "incremental_feature_refresh"),
    ],
)
def test_daily_loads_are_order_independent_idempotent_and_atomic(
    spark, rough_dir, folder, expected, monkeypatch, loader_type, job
):
    telemetry_df = read_table(spark, rough_dir, "telemetry")

    def load(day: date) -> None:
        loader_type(folder).load_day(
            day, telemetry_df.where(f"to_date(received_at) = '{day}'")
        )

    def raise_interrupted(*_) -> None:
        raise InterruptedError

    load(date(2025, 3, 11))
    first_load_result = loader_type(folder).result().toArrow()
    load(date(2025, 3, 11))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "mark", raise_interrupted)
        load(date(2025, 3, 10))
    assert loader_type(folder).loaded_days == [date(2025, 3, 11)]
    assert_same_rows(loader_type(folder).result(), first_load_result)

    for _ in range(2):
        assert_same_rows(loader_type(folder).catch_up(telemetry_df), expected[job])


@pytest.mark.parametrize(
    ("loader_type", "job", "first_run"),
    [
        (SampleLoader, "telemetry_upsert", "ingest_id < 1e5"),
        (FeatureLoader, "incremental_feature_refresh", "xxhash64(ingest_id) % 2 = 0"),
    ],
)
def test_catch_up_backfills_partially_loaded_day(
    spark, rough_dir, folder, expected, loader_type, job, first_run
):
    telemetry_df = read_table(spark, rough_dir, "telemetry")
    loader_type(folder).catch_up(telemetry_df.where(first_run), last_day="2025-03-09")
    assert_same_rows(loader_type(folder).catch_up(telemetry_df), expected[job])
    assert len(loader_type(folder).loads) > len(loader_type(folder).loaded_days)


def test_catch_up_loads_new_ids_within_loaded_range_when_row_counts_match(
    spark, folder
):
    def make_deliveries(ids):
        rows = [
            {"ingest_id": i, "device_id": 1, "seq": i, "received_at": START}
            for i in ids
        ]
        (source_dir := Path(folder.path) / f"from_{ids[0]}").mkdir()
        write_table(source_dir, "telemetry", rows)
        return read_table(spark, str(source_dir), "telemetry")

    SampleLoader(folder / "out").catch_up(make_deliveries([*range(0, 198, 2), 500]))
    samples_df = SampleLoader(folder / "out").catch_up(
        make_deliveries(range(1, 201, 2))
    )
    assert samples_df.selectExpr("sum(n_deliveries)").first() == (200,)


def test_load_rewrites_only_affected_partitions_and_windows_span_partitions(
    spark, rough_dir, folder
):
    boundary, loader = 2**23, FeatureLoader(folder)
    samples_df = spark.range(boundary - 15, boundary + 15).selectExpr(
        "id AS ingest_id",
        "7L AS device_id",
        "id AS seq",
        f"timestamp_ntz '2025-03-09' + make_dt_interval(int(id >= {boundary})) AS received_at",
        *(f"double(id % 7 + 1) AS {name}" for name in loader.columns[4:]),
    )
    features_df = loader.catch_up(samples_df)
    columns = ("device_id", "seq", *feature_names())
    assert_same_rows(
        features_df.select(*columns), extract_features(samples_df, "device_id")[columns]
    )
    assert len({Path(file).parent for file in features_df.inputFiles()}) == 2
    assert len(list(Path(folder.path).glob("samples/batch-*/piece=*"))) == 2
    assert count_operators(features_df, "Exchange") == 0


def test_incremental_features_match_full_recompute_after_each_day(
    cramped, rough_dir, tmp_path
):
    telemetry_df = read_table(cramped, rough_dir, "telemetry")
    loader = FeatureLoader(Folder(cramped, tmp_path))
    columns = ("device_id", "seq", *feature_names())
    for day in ("2025-03-09", "2025-03-10"):
        expected_df = extract_features(
            telemetry_df.where(f"to_date(received_at) <= '{day}'"), "device_id"
        )
        assert_same_rows(
            loader.catch_up(telemetry_df, day).select(*columns),
            expected_df.select(*columns),
        )


def test_load_rejects_column_type_mismatch(spark, rough_dir, folder):
    telemetry_df = read_table(spark, rough_dir, "telemetry")
    with pytest.raises(SchemaError, match="seq must be bigint but is int"):
        SampleLoader(folder).load_day(
            date(2025, 3, 9),
            telemetry_df.withColumn("seq", telemetry_df.seq.cast("int")),
        )


def test_upsert_table_reads_are_consistent_across_compaction(spark, folder):
    batches = [
        [(1, 10), (1, 11), (2, 20)],
        [(1, 12), (3, 30)],
        [(2, None)],
        [],
        [(2, 21), (3, None)],
    ]
    expected_states = [
        [(1, 10), (1, 11), (2, 20)],
        [(1, 12), (2, 20), (3, 30)],
        [(1, 12), (3, 30)],
        [(1, 12), (3, 30)],
        [(1, 12), (2, 21)],
    ]
    table = UpsertTable(folder, ["key"], "key % 2", max_pieces=2)
    assert table.read() is None
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.write(
                batch_id,
                create_local_dataframe(spark, rows, "key int, value int"),
                deleted="value IS NULL",
            )
            assert collect_sorted(table.read()) == expected_states[batch_id]
            assert (
                batch_id == 0
                or collect_sorted(table.read(before=batch_id))
                == expected_states[batch_id - 1]
            )
    actual = collect_sorted(
        table.read(
            matching=create_local_dataframe(spark, [(2,), (2,), (3,)], "key int")
        )
    )
    assert actual == [(2, 21)]


def test_upsert_table_cleans_up_only_batches_written_by_same_instance(spark, folder):
    for batch_ids in (range(2), range(2, 8)):
        table = UpsertTable(folder, ["id"], max_pieces=2)
        for batch_id in batch_ids:
            table.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert AppendTable(folder).batch_ids() == [0, 1, 4, 5, 6, 7]
    assert table.read().count() == 8


def test_upsert_table_reads_and_compacts_only_affected_partitions(spark, folder):
    def get_scanned_partitions(df) -> set[str]:
        return {re.search(r"\d/piece=[^/]*", file)[0] for file in df.inputFiles()}

    table = UpsertTable(folder, ["id"], "id DIV 100", max_pieces=2)
    table.write(0, spark.range(300))
    for batch_id in (1, 2):
        table.write(batch_id, spark.range(250, 260))
    assert get_scanned_partitions(table.read(2, matching=spark.range(255, 256))) == {
        "0/piece=2",
        "1/piece=2",
    }
    assert get_scanned_partitions(table.read()) == {
        "0/piece=0",
        "0/piece=1",
        "2/piece=2-whole",
    }
    assert table.read().count() == 300


def test_append_table_ignores_uncommitted_batch(spark, folder):
    table = AppendTable(folder)
    table.write(0, spark.range(2))
    (folder / "batch-0000000001").mark("part-00000.parquet")
    assert collect_sorted(table.read()) == [(0,), (1,)]
