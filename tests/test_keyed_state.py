"""Tests for keyed state in Spark's state store: per-device buffers and session expiry."""

import random
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from ripplewatch.operators.cuts import BLOCK_COLUMN
from ripplewatch.session import run_concurrently, create_local_dataframe
from ripplewatch.sources.storage import Folder
from ripplewatch.streaming.buffers import BufferState, SampleBuffers, SliceSummary
from ripplewatch.streaming.monitors import BufferedSink
from ripplewatch.streaming.runner import read_stream_state
from ripplewatch.streaming.sessions import SessionSink
from tests.helpers import feed_and_run_stream, stream_in_batches, collect_sorted
from tests.rough_data import START

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class RecordingSink(BufferedSink):
    """Sink that records the rows of its most recent micro-batch."""

    columns = ("ingest_id", "device_id", "seq", "v_out")
    buffers = SampleBuffers(["v_out"], size=3, counts_samples=True)

    def handle(self, arrivals, batch_id):
        self.rows = arrivals.marked.rows.toPandas()

    def result(self):
        return self.buffers.stored(self.folder)


def make_deliveries(spark, first_id: int, n_rows: int, device_expr: str, seq_expr: str):
    columns = (
        f"bigint({device_expr}) AS device_id",
        f"bigint({seq_expr}) AS seq",
        "double(id) AS v_out",
    )
    return spark.range(first_id, first_id + n_rows, 1, 2).selectExpr(
        "id AS ingest_id", *columns
    )


@pytest.mark.parametrize("seed", range(30))
def test_merging_slices_matches_row_by_row_processing(seed):
    rng = random.Random(seed)
    buffer_size = seed % 5 + 1
    offset = rng.choice([0, -(2**63) + 10, 2**63 - 70])
    rows = [
        {
            "device_id": rng.randint(1, 3),
            "ingest_id": i,
            "seq": offset + i + rng.randint(-9, 9),
        }
        | {"v_out": float(i), "i_load": -float(i)}
        for i in range(60)
    ]
    accepted = {}
    for row in rows:
        history = accepted.setdefault(row["device_id"], [])
        history += [row] * (not history or row["seq"] > history[-1]["seq"])

    rows.sort(key=lambda row: row["device_id"])
    boundaries = [0, *sorted(rng.sample(range(1, 60), seed % 8)), 60]
    buffers = SampleBuffers(["v_out", "i_load"], buffer_size, counts_samples=True)
    states = {}
    for start, stop in zip(boundaries, boundaries[1:]):
        chunk = pa.Table.from_pylist(rng.sample(rows[start:stop], stop - start))
        for summary in map(
            SliceSummary._make, buffers.slices(chunk).to_pandas().to_numpy()
        ):
            states[summary.device_id] = buffers.extended(
                states.get(summary.device_id, BufferState()), summary
            )
    for device_id, samples in accepted.items():
        n_samples, seqs, readings = states[device_id]
        assert (n_samples, list(seqs)) == (
            len(samples),
            [row["seq"] for row in samples[-buffer_size:]],
        )
        assert list(readings) == [
            row[name] for row in samples[-buffer_size:] for name in buffers.readings
        ]


def test_batch_updates_only_its_own_devices_regardless_of_state_size(spark, folder):
    def measure_cost(n_devices: int) -> tuple:
        sink = RecordingSink(folder / str(n_devices))
        feed_and_run_stream(
            sink, make_deliveries(spark, 0, 5 * n_devices, f"id % {n_devices}", "id")
        )
        query = feed_and_run_stream(
            sink, make_deliveries(spark, 10**6, 8, "id % 2", "id")
        )
        (state_metrics,) = query.lastProgress.stateOperators
        assert state_metrics.numRowsTotal == n_devices
        return state_metrics.numRowsUpdated, len(sink.rows)

    # Each of the eight rows forms its own slice, preceded by three buffered samples.
    assert (
        run_concurrently(spark, partial(measure_cost, 30), partial(measure_cost, 300))
        == [(2, 8 + 8 * 3)] * 2
    )


def test_hot_key_is_split_across_blocks_and_state_persists_in_rocksdb(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # One row's seq jumps ahead, making the next thousand rows stale across several slices.
    seq_expr = "IF(id = 3000, 4000, id - id % 7 DIV 6)"
    for first_id, n_rows in ((0, 100), (100, 6000)):
        sink = RecordingSink(Folder(session, tmp_path))
        feed_and_run_stream(
            sink, make_deliveries(session, first_id, n_rows, "1", seq_expr)
        )
    assert sink.rows.groupby(BLOCK_COLUMN).size().max() < 6000 / 4

    ids = np.arange(6100)
    seqs = np.where(ids == 3000, 4000, ids - ids % 7 // 6)
    is_fresh = np.diff(np.maximum.accumulate(seqs), prepend=-1) > 0
    new_rows = sink.rows[sink.rows.is_new].sort_values("ingest_id")
    assert list(~new_rows.is_stale) == list(is_fresh[100:])
    assert list(new_rows.sample_no[~new_rows.is_stale]) == list(
        np.cumsum(is_fresh)[100:][is_fresh[100:]]
    )
    assert collect_sorted(sink.result(), "seq") == [
        (value,) for value in seqs[is_fresh][-3:]
    ]


def test_session_boundary_conditions_and_state_eviction(spark, folder):
    microsecond = 1e-6
    # Each row is (device_id, sampled_at, received_at), with times in seconds since START.
    batches = [
        [
            (1, 0, 0),
            (1, 30, 30),
            (1, 60 + microsecond, 61),
            (2, 0, 62),
            (2, 60, 63),
            (3, None, 64),
        ],
        # The first row merges two stored sessions; the second has an event time in the future.
        [
            (2, 30, 100),
            (4, 90_000, 101),
            (5, 100, 3700),
            (5, 100 - microsecond, 200),
            (6, 6370, 6370),
        ],
        # The watermark is advanced by a quarantined row alone.
        [(3, None, 10_000)],
    ]

    def to_ts(seconds):
        return None if seconds is None else START + timedelta(seconds=seconds)

    def make_batch(batch_id: int):
        rows = [
            (10 * batch_id + i, d, to_ts(s), to_ts(r))
            for i, (d, s, r) in enumerate(batches[batch_id])
        ]
        time_fields = "sampled_at timestamp_ntz, received_at timestamp_ntz"
        return create_local_dataframe(
            spark, rows, f"ingest_id long, device_id long, {time_fields}"
        ).coalesce(1)

    sink = stream_in_batches(partial(SessionSink, folder), map(make_batch, range(3)))
    assert collect_sorted(sink.result()) == [
        (0, 1, "session", to_ts(0), to_ts(30), 2, False),
        (2, 1, "session", to_ts(60 + microsecond), to_ts(60 + microsecond), 1, False),
        (3, 2, "session", to_ts(0), to_ts(60), 3, False),
        (5, 3, "no_clock", None, None, 2, False),
        (11, 4, "session", to_ts(90_000), to_ts(90_000), 1, True),
        (12, 5, "session", to_ts(100), to_ts(100), 1, False),
        (13, 5, "late", to_ts(100 - microsecond), to_ts(100 - microsecond), 1, False),
        (14, 6, "session", to_ts(6370), to_ts(6370), 1, True),
    ]
    assert collect_sorted(sink.finished_sessions, "first_ingest_id") == [
        (0,),
        (2,),
        (3,),
        (12,),
    ]
    assert collect_sorted(read_stream_state(folder / "tracker"), "device_id") == [
        (4,),
        (6,),
    ]
    expected_reasons = [(5, "no_clock"), (13, "late"), (20, "no_clock")]
    assert (
        collect_sorted(sink.set_aside.read(), "ingest_id", "reason") == expected_reasons
    )
