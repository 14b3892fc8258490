"""Scalability tests that bound how much data the jobs score, write and transfer."""

from collections import Counter
from contextlib import nullcontext
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import RDD

from ripplewatch.models import base, boosting, bundle, classifier, detector
from ripplewatch.operators.features import extract_features, feature_names
from ripplewatch.operators.ordering import exact_quantile
from ripplewatch.operators.series import Series
from ripplewatch.schema import TABLE_SCHEMAS
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.sources.captures import (
    CAPTURE_HEADER,
    write_landing_files,
    read_landing_lines,
)
from ripplewatch.sources.storage import Folder
from ripplewatch.sources.tables import read_table
from ripplewatch.streaming import incidents, monitors, retraining, runner
from ripplewatch.streaming.captures import CaptureSink
from ripplewatch.streaming.daily import FeatureLoader, SampleLoader
from tests.helpers import assert_same_rows, feed_and_run_stream


def test_retraining_scores_each_sample_once_per_model(
    spark, small_dir, folder, monkeypatch
):
    accumulators = []

    def counting_udf(name, predict, returns):
        n_rows = spark.sparkContext.accumulator(0)
        accumulators.append((name, n_rows))
        return base.scoring_udf(
            name, lambda x: n_rows.add(x.shape[1]) or predict(x), returns
        )

    for module in (bundle, classifier, detector, retraining):
        monkeypatch.setattr(module, "scoring_udf", counting_udf, raising=False)
    models = bundle.ModelBundle.load(Folder(spark, small_dir))
    sink = retraining.RetrainingSink(folder, models, period_hours=24 * 7, lookback=1)
    telemetry_df = read_table(spark, small_dir, "telemetry", sink.columns)
    feed_and_run_stream(sink, telemetry_df)
    rows_scored = sum(
        (Counter({name: n_rows.value}) for name, n_rows in accumulators), Counter()
    )
    assert rows_scored["isolate"] > 0
    assert max(rows_scored.values()) <= telemetry_df.count()


def _make_two_day_deliveries(spark, step: int = 1):
    """Build 2,000 deliveries on day one, then a late, a redelivered and a new sample on day two."""
    seq_expr = "CASE id WHEN 2000 THEN 1001 WHEN 2001 THEN 3000 ELSE id * 2 END"
    arrival_expr = "timestamp_ntz '2025-03-03' + make_dt_interval(int(id >= 2000))"
    column_exprs = {"ingest_id": "id", "device_id": "7L", "seq": f"{seq_expr} * {step}"}
    column_exprs |= {"sampled_at": arrival_expr, "received_at": arrival_expr}
    columns = TABLE_SCHEMAS["telemetry"].names
    return spark.range(2003).selectExpr(
        *(
            f"{column_exprs.get(name, 'double(id % 7 + 1)')} AS {name}"
            for name in columns
        )
    )


def _count_second_load_rows(folder: Folder) -> int:
    files = Path(folder.path).glob("*/batch-0000000001/**/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize("step", [1, 1000])
def test_incremental_feature_load_writes_only_changed_windows(spark, folder, step):
    deliveries_df = _make_two_day_deliveries(spark, step)
    columns = ("device_id", "seq", *feature_names())
    features_df = FeatureLoader(folder).catch_up(deliveries_df)
    assert_same_rows(
        features_df[columns], extract_features(deliveries_df, "device_id")[columns]
    )
    assert 0 < _count_second_load_rows(folder) < 30


def test_incremental_sample_load_writes_only_affected_samples(spark, folder):
    samples_df = SampleLoader(folder).catch_up(_make_two_day_deliveries(spark))
    totals_df = samples_df.selectExpr(
        "count(*)", "sum(n_deliveries)", "count_if(has_conflict)"
    )
    assert totals_df.first() == (2002, 2003, 1)
    assert 0 < _count_second_load_rows(folder) < 10


def _make_uploads(spark, n_files: int):
    """Build synthetic capture uploads with one data row each."""
    return spark.range(n_files).selectExpr(
        "id AS file_id",
        "id AS device_id",
        "'check.csv' AS file_name",
        "timestamp_ntz '2025-03-03' AS uploaded_at",
        f"'{CAPTURE_HEADER}\\n1,2,3,4,5,6,7,8,Healthy' AS csv_text",
    )


def test_capture_batch_avoids_writing_one_file_per_task_and_partition(spark, folder):
    feed_and_run_stream(sink := CaptureSink(folder), _make_uploads(spark, 300))
    assert sink.result().count() == 300
    assert len(sink.result().inputFiles()) < 2 * get_shuffle_partitions(spark)


@pytest.mark.parametrize("n_tasks", [12, 40])
def test_task_histograms_are_aggregated_before_collect(spark, monkeypatch, n_tasks):
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.extend(original_collect(rdd)) or collected
    )
    histograms_rdd = spark.sparkContext.parallelize(range(30), n_tasks).map(
        lambda i: np.array([1, i])
    )
    assert list(boosting._summed(histograms_rdd)) == [30, 435]
    assert len(collected) <= 2


ONE_PASS_SINKS = {
    "baseline": monitors.DeviceBaselineSink,
    "features": lambda folder, _: monitors.FeatureSink(folder),
    "incidents": incidents.IncidentSink,
    "alerts": monitors.AlertSink,
}


@pytest.mark.parametrize("kind", ONE_PASS_SINKS)
def test_single_pass_sink_does_not_cache_batch(
    spark, models, folder, monkeypatch, kind
):
    cached_dfs = []
    monkeypatch.setattr(
        monitors, "cached", lambda df: nullcontext(cached_dfs.append(df))
    )
    sink = ONE_PASS_SINKS[kind](folder, models)
    feed_and_run_stream(sink, _make_two_day_deliveries(spark).select(*sink.columns))
    assert sink.result() is not None and not cached_dfs


def test_replay_splits_landing_files_for_parallel_reads(spark, folder, monkeypatch):
    monkeypatch.setattr(runner, "LANDED_FILE_ROWS", 500, raising=False)
    rejected_df = runner.replay(
        monitors.DeadLetterSink(folder), _make_two_day_deliveries(spark).coalesce(1), 1
    )
    files = Path(folder.path).glob("landing/*/*.parquet")
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [
        3,
        500,
        500,
        500,
        500,
    ]
    assert rejected_df.count() == 2


def test_landing_writes_one_file_per_capture_on_local_filesystem(spark, tmp_path):
    landing_dir = Folder(spark, tmp_path / "é 100%")
    write_landing_files(_make_uploads(spark, 20), landing_dir)
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 20
    assert (
        read_landing_lines(landing_dir)
        .where("reason IS NULL AND file_id = device_id")
        .count()
        == 20
    )


@pytest.mark.parametrize("share", [0, 0.01, 0.5, 1])
def test_quantile_is_exact_without_sorting_larger_values(spark, monkeypatch, share):
    row_counts, original_split = [], Series.split
    monkeypatch.setattr(
        Series,
        "split",
        lambda df, *args: row_counts.append(df.count()) or original_split(df, *args),
    )
    values_df = spark.range(30_000).selectExpr("double(id * id % 20011) AS x")
    expected = np.quantile(np.arange(30_000) ** 2 % 20011, share)
    assert exact_quantile(values_df, [], "x", share).first() == (
        30_000,
        pytest.approx(expected),
    )
    assert row_counts[0] <= (share + 0.02) * 30_000
