"""Sessionization of device activity, with state that expires by event time.

Spark's watermark advances once per batch and silently drops late rows, so relying on it alone would
make the result depend on batch boundaries. Two streams are therefore chained. The first checks each
row against the clock (the running maximum of ``received_at``) as of its arrival, quarantines the
invalid rows, and pre-aggregates the rest into time buckets one session gap wide, which reduces even
the busiest device to a few rows. The second merges those buckets into each device's open sessions.
Its watermark follows the same clock, so it drops nothing and only determines when a session can be
emitted and evicted from state.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from ripplewatch.operators.series import GLOBAL_KEY, SeriesAggregate, Series
from ripplewatch.sources.batch_tables import AppendTable
from ripplewatch.sources.storage import Folder, cached
from ripplewatch.streaming.relay import StatefulStage
from ripplewatch.streaming.runner import MIN_BLOCK_ROWS, Sink

SESSION_GAP_S = 30
ALLOWED_LATENESS_S = 3600

# A span is an activity bucket or a session. Its timestamps, like the clock, are in microseconds.
_SPAN_FIELDS = ("started", "ended", "n_rows", "first_ingest_id")
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in ("device_id", *_SPAN_FIELDS))
_SESSION_SCHEMA = (
    "first_ingest_id long, device_id long, started_at timestamp_ntz, ended_at timestamp_ntz,"
    " n_rows long"
)


class SessionSink(Sink):
    """Appends finished sessions to ``sessions``, and late or untimestamped rows to ``set_aside``.

    The *clock* is the latest ``received_at`` so far. A row is late if it was sampled more than
    ``lateness_s`` before the clock. A device's remaining rows share a session unless they are
    separated by more than ``gap_s``. A session is finished once only a late row could extend it.
    """

    table = "telemetry"
    columns = ("ingest_id", "device_id", "sampled_at", "received_at")

    def __init__(
        self,
        folder: Folder,
        gap_s: int = SESSION_GAP_S,
        lateness_s: int = ALLOWED_LATENESS_S,
    ):
        if gap_s < 1 or lateness_s < 0:
            raise ValueError("the gap must be positive, and the lateness not negative")
        self.folder = folder
        self.set_aside = AppendTable(folder / "set_aside")
        bucket_schema = f"{_SPAN_SCHEMA}, clock long"
        self._relay = StatefulStage(
            bucket_schema, folder / "activity", folder / "tracker", folder / "sessions"
        )
        self._activity = self._relay.inbox
        self._gap = gap_s * MICROS_PER_SECOND
        self._lateness = lateness_s * MICROS_PER_SECOND

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self._relay.advance(
            batch_id, partial(self._screen, batch_df, batch_id), self._tracked
        )

    def _clock(self, before: int | None = None) -> str:
        """Return a SQL literal for the latest clock, or its value prior to batch ``before``."""
        if batch_ids := self._activity.batch_ids(before=before):
            (clock,) = (
                self._activity.written_by(batch_ids[-1])
                .selectExpr("max(clock)")
                .first()
            )
            if clock is not None:
                return f"{clock}L"
        return "bigint(NULL)"

    def _screen(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_clock = self._clock(before=batch_id)
        time_exprs = {
            "sampled": to_micros("sampled_at"),
            "received": to_micros("received_at"),
        }
        df = derive(batch_df, **time_exprs, **{GLOBAL_KEY: "0"})
        arrivals = Series.split(df, [GLOBAL_KEY], ["ingest_id"], 0, MIN_BLOCK_ROWS)
        with_clock = arrivals.with_along(
            clock=SeriesAggregate("max", "received", "earlier")
        )
        with_clock = with_clock.derive(
            clock=f"greatest(clock, received, {prior_clock})"
        ).derive(
            reason=f"""CASE WHEN sampled IS NULL THEN 'no_clock'
                WHEN sampled < clock - {self._lateness} THEN 'late' END"""
        )
        aggs = aliased_columns(
            started="min(sampled)",
            ended="max(sampled)",
            n_rows="count(*)",
            first_ingest_id="min(ingest_id)",
            clock="max(clock)",
        )
        with cached(with_clock.to_df()) as flagged_df:
            invalid_df = flagged_df.where("reason IS NOT NULL").select(
                *self.columns, "reason"
            )
            self.set_aside.write(batch_id, invalid_df)
            bucket_start = f"sampled - pmod(sampled, {self._gap})"
            valid_df = derive(flagged_df.where("reason IS NULL"), cell=bucket_start)
            buckets_df = valid_df.groupBy("device_id", "cell").agg(*aggs).drop("cell")
            # An empty heartbeat bucket advances the clock even if every row was quarantined.
            heartbeat_df = flagged_df.selectExpr(
                *["0L"] * 5, f"greatest(max(clock), {prior_clock})"
            )
            self._activity.write(
                batch_id, buckets_df.union(heartbeat_df).where("clock IS NOT NULL")
            )

    def _tracked(self, activity_df: DataFrame) -> DataFrame:
        """Merge a stream of activity buckets into sessions and emit the finished ones."""
        gap = self._gap

        def update_sessions(
            key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ):
            stored_spans = [np.array(state.get, np.int64).T] if state.exists else []
            new_spans = [pdf[list(_SPAN_FIELDS)].to_numpy(np.int64) for pdf in pdfs]
            sessions = _merge_spans(np.concatenate([*stored_spans, *new_spans]), gap)
            watermark_ms = state.getCurrentWatermarkMs()
            expiry_ms = (sessions[:, 1] + gap) // 1000
            is_finished = (expiry_ms < watermark_ms) & (watermark_ms > 0)
            if is_finished.all():
                state.remove()
            else:
                state.update(tuple(sessions[~is_finished].T.tolist()))
                state.setTimeoutTimestamp(max(1, int(expiry_ms[~is_finished].min())))
            if is_finished.any():
                yield pd.DataFrame(sessions[is_finished], columns=_SPAN_FIELDS).assign(
                    device_id=key[0]
                )

        state_schema = ", ".join(f"{name} array<long>" for name in _SPAN_FIELDS)
        timeout = GroupStateTimeout.EventTimeTimeout
        finished_df = (
            activity_df
            # Clamp the clock: the watermark starts at the epoch and would drop rows at or before it.
            .selectExpr(
                "* EXCEPT (clock)", "timestamp_micros(greatest(clock, 1000)) AS clock"
            )
            .withWatermark("clock", f"{self._lateness} microseconds")
            .groupBy("device_id")
            .applyInPandasWithState(
                update_sessions, _SPAN_SCHEMA, state_schema, "append", timeout
            )
        )
        return _spans_to_sessions(finished_df)

    @property
    def finished_sessions(self) -> DataFrame:
        return self._relay.results(_SESSION_SCHEMA)

    @property
    def open_sessions(self) -> DataFrame:
        """The sessions that are still in the state store."""
        explode_expr = f"inline(arrays_zip({', '.join(_SPAN_FIELDS)}))"
        return _spans_to_sessions(
            self._relay.state().selectExpr("device_id", explode_expr)
        )

    def result(self) -> DataFrame:
        """Return all sessions, plus one summary row per device and quarantine reason."""
        sessions_df = derive(
            self.finished_sessions.union(self.open_sessions),
            row_type="'session'",
            is_open=f"{to_micros('ended_at')} >= {self._clock()} - {self._lateness + self._gap}",
        )
        aggs = aliased_columns(
            first_ingest_id="min(ingest_id)",
            started_at="min(sampled_at)",
            ended_at="max(sampled_at)",
            n_rows="count(*)",
            is_open="false",
        )
        invalid_df = self.set_aside.read().withColumnRenamed("reason", "row_type")
        combined_df = sessions_df.unionByName(
            invalid_df.groupBy("device_id", "row_type").agg(*aggs)
        )
        summary_cols = ("started_at", "ended_at", "n_rows", "is_open")
        return combined_df.select(
            "first_ingest_id", "device_id", "row_type", *summary_cols
        )


def _merge_spans(spans: np.ndarray, gap: int) -> np.ndarray:
    """Merge spans (rows of ``_SPAN_FIELDS`` values) that are at most ``gap`` apart."""
    spans = spans[spans[:, 2] > 0]
    if len(spans) < 2:
        return spans
    starts, ends, n_rows, first_ids = spans[spans[:, 0].argsort()].T
    offsets = np.flatnonzero(
        np.append(True, starts[1:] > np.maximum.accumulate(ends)[:-1] + gap)
    )
    reducers = (
        (np.minimum, starts),
        (np.maximum, ends),
        (np.add, n_rows),
        (np.minimum, first_ids),
    )
    return np.column_stack(
        [ufunc.reduceat(values, offsets) for ufunc, values in reducers]
    )


def _spans_to_sessions(spans_df: DataFrame) -> DataFrame:
    time_exprs = (f"{from_micros(name)} AS {name}_at" for name in ("started", "ended"))
    return spans_df.selectExpr("first_ingest_id", "device_id", *time_exprs, "n_rows")
