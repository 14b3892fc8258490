"""Per-device buffers of recent samples, kept in Spark's state store across micro-batches.

A stateful operator sends all rows for a key to one task, and one device may account for a third of
a batch. To avoid this skew, rows are summarized before they reach the operator:

1. The batch is range-partitioned by device and arrival order. A *slice* is up to ``SLICE_ROWS`` of
   one device's rows in one partition, so a hot device has many slices. Each slice is reduced to the
   trailing samples that could end up in a buffer.
2. The stateful operator merges a device's slices into its stored buffer in order, and emits the
   buffer state preceding each slice. Only devices present in the batch are updated.
3. With its buffer prepended, each slice is a short series that the batch operators can process.

A row is *stale* if an earlier row from the same device had an equal or higher ``seq``. Stale rows
are duplicates or late arrivals, and are never added to a buffer.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ripplewatch.operators.cuts import OVERLAP_COLUMN, Cuts
from ripplewatch.operators.deliveries import clean_readings
from ripplewatch.operators.series import SeriesAggregate, Series
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.sources.storage import Folder
from ripplewatch.sources.tables import DELIVERY_KEYS
from ripplewatch.streaming.runner import read_stream_state

SLICE_ROWS = 250_000
# Target rows per task. Larger batches get more tasks, regardless of the shuffle partition setting.
TASK_ROWS = 500_000

_SLICE_KEYS = ("device_id", "ingest_id", "slice_no")
_STATE_SCHEMA = "n_samples long, seqs array<long>, readings array<double>"


class SliceSummary(NamedTuple):
    """The data needed to update a buffer from a slice, excluding rows stale within that slice."""

    device_id: int
    ingest_id: int
    """The ``ingest_id`` of the slice's first row."""
    seqs: np.ndarray
    readings: np.ndarray
    """The ``seq`` values and readings of the trailing rows, flattened in row-major order."""
    run_firsts: np.ndarray
    run_lasts: np.ndarray
    """Inclusive bounds of each run of consecutive ``seq`` values; empty unless counting samples."""


class BufferState(NamedTuple):
    """Per-device buffer state, empty until the device's first row arrives."""

    n_samples: int = 0
    seqs: Sequence[int] = ()
    readings: Sequence[float] = ()


_SLICE_SCHEMA = (
    "device_id long, ingest_id long, seqs array<long>, readings array<double>,"
    " run_firsts array<long>, run_lasts array<long>"
)


def _iter_arrow_tables(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Sort a partition by device and arrival order, and yield tables of up to ``n_rows`` rows."""
    if batch_list := list(batches):
        sort_keys = [("device_id", "ascending"), ("ingest_id", "ascending")]
        table = pa.Table.from_batches(batch_list).sort_by(sort_keys)
        yield from (
            table.slice(start, n_rows) for start in range(0, len(table), n_rows)
        )


@dataclass(frozen=True)
class SampleBuffers:
    """Buffers the latest ``size`` samples for each device.

    Each buffered row has the ``readings`` columns, ``seq`` and ``recency`` (1 for the latest).
    If ``counts_samples`` is set, it also has ``sample_no``, the device's running sample count.
    """

    readings: Sequence[str]
    size: int
    counts_samples: bool = False

    def advance(
        self, stream_df: DataFrame, gives: Literal["before", "after", "nothing"]
    ) -> DataFrame:
        """Update the buffers and return a stream of buffered rows.

        ``gives`` selects the output: the buffers before each slice, after the batch, or no rows.
        Each row includes its slice's first ``ingest_id`` and per-device ``slice_no``.
        """

        def update_state(_: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState):
            summaries = (
                SliceSummary(*row) for pdf in pdf_iter for row in pdf.to_numpy()
            )
            buffer = BufferState(*state.getOption or ())
            snapshots = []
            for slice_no, summary in enumerate(
                sorted(summaries, key=lambda s: s.ingest_id)
            ):
                snapshots.append(
                    (summary.device_id, summary.ingest_id, slice_no, *buffer)
                )
                buffer = self.extended(buffer, summary)
            state.update(tuple(buffer))
            if gives != "nothing":
                output_rows = (
                    snapshots
                    if gives == "before"
                    else [(*snapshots[0][: len(_SLICE_KEYS)], *buffer)]
                )
                yield pd.DataFrame(
                    output_rows, columns=[*_SLICE_KEYS, *BufferState._fields]
                )

        slice_rows = SLICE_ROWS

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self.slices, _iter_arrow_tables(batches, slice_rows))

        output_schema = ", ".join(
            [*(f"{name} long" for name in _SLICE_KEYS), _STATE_SCHEMA]
        )
        buffers_df = (
            stream_df.select(*DELIVERY_KEYS, *self.readings)
            .dropna(subset=list(DELIVERY_KEYS))
            .repartitionByRange("device_id", "ingest_id")
            .mapInArrow(summarize_partition, _SLICE_SCHEMA)
            .groupBy("device_id")
            .applyInPandasWithState(
                update_state,
                output_schema,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return self._rows(buffers_df, *_SLICE_KEYS)

    def stored(self, folder: Folder) -> DataFrame | None:
        """Return the buffered rows as of the last batch in ``folder``, or None if none has run."""
        state_df = read_stream_state(folder)
        return state_df and self._rows(state_df, "device_id")

    def _rows(self, buffers_df: DataFrame, *kept: str) -> DataFrame:
        width = len(self.readings)
        exploded_df = buffers_df.selectExpr(
            "*", "posexplode(seqs) AS (place, seq)"
        ).selectExpr(
            *kept,
            "seq",
            "size(seqs) - place AS recency",
            *(
                f"readings[place * {width} + {i}] AS {name}"
                for i, name in enumerate(self.readings)
            ),
            *["n_samples - size(seqs) + place + 1 AS sample_no"] * self.counts_samples,
        )
        return clean_readings(exploded_df)

    def slices(self, rows: pa.Table) -> pa.RecordBatch:
        """Build one :class:`SliceSummary` record for each device in ``rows``."""
        rows = rows.sort_by([("device_id", "ascending"), ("ingest_id", "ascending")])
        device_ids = rows["device_id"].to_numpy()
        seqs = rows["seq"].to_numpy()
        device_idx = np.cumsum(np.append(False, device_ids[1:] != device_ids[:-1]))
        # Offset each device's seq ranks past the previous device's so one running max covers all.
        offset_ranks = device_idx * len(seqs) + np.unique(seqs, return_inverse=True)[1]
        fresh_idx = np.flatnonzero(
            np.diff(np.maximum.accumulate(offset_ranks), prepend=-1)
        )
        device_idx, seqs = device_idx[fresh_idx], seqs[fresh_idx]

        def group_by_device(
            values: np.ndarray, mask: np.ndarray, width: int = 1
        ) -> pa.Array:
            offsets = np.searchsorted(device_idx[mask], np.arange(device_idx[-1] + 2))
            return pa.ListArray.from_arrays(
                pa.array(offsets * width, pa.int32()), values
            )

        is_first = np.diff(device_idx, prepend=-1) > 0
        recency = np.searchsorted(device_idx, device_idx, "right") - np.arange(
            len(seqs)
        )
        in_tail = recency <= self.size
        tail_rows = rows.take(fresh_idx[in_tail])
        readings = np.array(
            [tail_rows[name].to_numpy() for name in self.readings], float
        ).T.ravel()
        is_run_start = (
            is_first | (np.diff(seqs, prepend=seqs[0]) != 1)
        ) & self.counts_samples
        is_run_end = np.roll(is_run_start, -1)
        columns = [
            *(
                rows[name].to_numpy()[fresh_idx[is_first]]
                for name in ("device_id", "ingest_id")
            ),
            group_by_device(seqs[in_tail], in_tail),
            group_by_device(readings, in_tail, len(self.readings)),
            group_by_device(seqs[is_run_start], is_run_start),
            group_by_device(seqs[is_run_end], is_run_end),
        ]
        return pa.record_batch(columns, list(SliceSummary._fields))

    def extended(self, buffer: BufferState, summary: SliceSummary) -> BufferState:
        """Return ``buffer`` extended with the slice's samples above its highest ``seq``."""
        run_starts = summary.run_firsts
        run_ends = summary.run_lasts
        n_stale = 0
        if buffer.seqs:
            max_seq = buffer.seqs[-1]
            n_stale = np.searchsorted(summary.seqs, max_seq, "right")
            is_fresh = run_ends > max_seq
            if n_stale == len(summary.seqs):
                return buffer
            run_starts = np.maximum(run_starts[is_fresh], max_seq + 1)
            run_ends = run_ends[is_fresh]
        width = len(self.readings)
        return BufferState(
            buffer.n_samples + int((run_ends - run_starts + 1).sum()),
            [*buffer.seqs, *summary.seqs[n_stale:].tolist()][-self.size :],
            [*buffer.readings, *summary.readings[n_stale * width :].tolist()][
                -self.size * width :
            ],
        )


@dataclass(frozen=True)
class Arrivals:
    """A micro-batch split into blocks, each containing one slice preceded by its buffered rows.

    Every row has ``is_new`` (false for buffered rows), ``highest_seq_before`` and ``is_stale``.
    """

    marked: Series

    @classmethod
    def of(cls, batch_df: DataFrame, buffers: SampleBuffers) -> "Arrivals":
        """Build from a cached batch of raw rows and the buffered rows preceding each slice."""
        # Collects at most one block start per range partition, plus one per SLICE_ROWS rows.
        start_expr = "IF(slice_no > 0 AND recency = 1, to_json(struct(device_id, ingest_id)), NULL)"
        n_rows, block_starts = batch_df.selectExpr(
            "count(*)", f"collect_list({start_expr})"
        ).first()
        cuts = Cuts(("device_id",), ("ingest_id",), n_rows, tuple(block_starts))
        seq_cuts = replace(cuts, order=("seq",), starts=(), is_listed=False)
        series = Series(
            cuts.assign(clean_readings(batch_df)), seq_cuts, buffers.size - 1
        )
        if (n_tasks := math.ceil(n_rows / TASK_ROWS)) > get_shuffle_partitions(
            batch_df.sparkSession
        ):
            # Spark drops a constant block number from the window partitioning, so repartitioning
            # by it would cause a second shuffle.
            partition_keys = series.block_keys if block_starts else series.keys
            series = series.apply(lambda df: df.repartition(n_tasks, *partition_keys))
        else:
            series = series.spread()

        def aggregate_preceding(agg_func: str, expr: str) -> str:
            aggregate = SeriesAggregate(agg_func, expr, "earlier")
            return aggregate.over(expr, series.block_keys, ["is_new", "ingest_id"])

        series = series.derive(
            highest_seq_before=aggregate_preceding("max", "seq")
        ).derive(
            is_stale="is_new AND (seq <= highest_seq_before) <=> true",
            **{OVERLAP_COLUMN: "NOT is_new"},
        )
        if buffers.counts_samples:
            prior_count_expr = aggregate_preceding(
                "sum", "IF(recency = 1, sample_no, int(is_new AND NOT is_stale))"
            )
            series = series.derive(
                sample_no=f"coalesce(sample_no, {prior_count_expr} + 1, 1)"
            )
        return cls(series)

    @property
    def new_rows(self) -> DataFrame:
        return self.marked.where("is_new").to_df()

    @property
    def accepted(self) -> Series:
        """The non-stale rows as a series, with the buffered rows as each block's overlap."""
        return replace(self.marked, rows=self.marked.rows.where("NOT is_stale"))
