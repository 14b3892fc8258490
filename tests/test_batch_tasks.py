"""Tests that a large micro-batch is split into partitions of bounded size."""

import pytest

from ripplewatch.schema import TABLE_SCHEMAS
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.streaming import buffers
from ripplewatch.streaming.monitors import DeadLetterSink
from tests.helpers import feed_and_run_stream, collect_sorted


@pytest.mark.parametrize("is_one_device", [True, False])
def test_large_batch_is_split_into_bounded_partitions(
    spark, folder, monkeypatch, is_one_device
):
    monkeypatch.setattr(buffers, "SLICE_ROWS", 10, raising=False)
    monkeypatch.setattr(buffers, "TASK_ROWS", 40, raising=False)
    n_rows = 200 * get_shuffle_partitions(spark)
    partition_sizes = []

    class PartitionSizeSink(DeadLetterSink):
        def handle(self, arrivals, batch_id):
            by_partition = arrivals.new_rows.selectExpr(
                "spark_partition_id() AS task"
            ).groupBy("task")
            partition_sizes.extend(size for _, size in by_partition.count().collect())
            super().handle(arrivals, batch_id)

    # Synthetic telemetry in which every seventh row duplicates the seq from three rows earlier.
    column_overrides = {
        "ingest_id": "id",
        "device_id": "7" if is_one_device else "id",
        "seq": "IF(id % 7 = 6, id - 3, id)",
        **dict.fromkeys(["sampled_at", "received_at"], "'2025-03-03'"),
    }
    columns = (
        f"CAST({column_overrides.get(field.name, 1)} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in TABLE_SCHEMAS["telemetry"]
    )
    feed_and_run_stream(
        sink := PartitionSizeSink(folder), spark.range(n_rows).selectExpr(*columns)
    )

    assert sum(partition_sizes) == n_rows and max(partition_sizes) <= 150
    expected_stale = [(i, i - 1) for i in range(6, n_rows, 7) if is_one_device]
    assert (
        collect_sorted(sink.result(), "ingest_id", "highest_seq_before")
        == expected_stale
    )
    assert sink.clean.read().count() == n_rows - len(expected_stale)
