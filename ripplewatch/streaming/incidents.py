"""Streaming fault episodes: open episodes are kept in the state store and written once they end.

Each batch's verdicts are segmented like any stored series, which spreads a hot device across tasks.
Only a device's first segment can extend or close an episode from an earlier batch, and only its
last segment can remain open. At most two rows per device therefore reach the stateful operator,
however often the verdict changes, and devices without an open episode have no state.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ripplewatch.functions.columns import derive
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.operators.episodes import segments_to_incidents, find_verdict_segments
from ripplewatch.operators.monitor import VERDICT_COLUMNS
from ripplewatch.operators.series import POSITION, Series
from ripplewatch.sources.batch_tables import AppendTable
from ripplewatch.sources.storage import Folder, cached, materialize
from ripplewatch.streaming.buffers import Arrivals
from ripplewatch.streaming.monitors import ScoringSink
from ripplewatch.streaming.relay import StatefulStage
from ripplewatch.streaming.runner import MIN_BLOCK_ROWS

_STATE_SCHEMA = (
    "first_seq long, last_seq long, n_samples long, worst_score double, last_rul double,"
    " fault_types array<string>, tallies array<long>"
)
_FINISHED_SCHEMA = f"device_id long, {_STATE_SCHEMA}"
_BOUNDARY_SCHEMA = f"{_FINISHED_SCHEMA}, is_fault boolean, is_open boolean"


class Episode(NamedTuple):
    """A run of consecutive red verdicts.

    Counts are keyed by fault type name because the classifier may change after a restart.
    """

    first_seq: int
    last_seq: int
    n_samples: int
    worst_score: float
    last_rul: float
    fault_types: Sequence[str]
    tallies: Sequence[int]

    def followed_by(self, next_episode: "Episode") -> "Episode":
        counts = Counter()
        for episode in (self, next_episode):
            counts.update(dict(zip(episode.fault_types, episode.tallies)))
        return next_episode._replace(
            first_seq=self.first_seq,
            n_samples=self.n_samples + next_episode.n_samples,
            worst_score=min(self.worst_score, next_episode.worst_score),
            fault_types=sorted(counts),
            tallies=[counts[name] for name in sorted(counts)],
        )


class BoundarySegment(NamedTuple):
    """A device's first or last segment in a batch. ``is_open`` is true if no segment follows it."""

    stretch: Episode
    is_fault: bool
    is_open: bool


def merge_boundary_segments(
    open_episode: Episode | None, edges: Iterable[BoundarySegment]
) -> tuple[list[Episode], Episode | None]:
    """Merge a device's boundary segments, returning the finished episodes and any open episode."""
    finished = []
    for segment, is_fault, is_open in sorted(
        edges, key=lambda edge: edge.stretch.first_seq
    ):
        if is_fault:
            open_episode = (
                open_episode.followed_by(segment) if open_episode else segment
            )
        if open_episode and not (is_fault and is_open):
            finished.append(open_episode)
            open_episode = None
    return finished, open_episode


def _iter_boundary_segments(
    pdf_iter: Iterator[pd.DataFrame],
) -> Iterator[BoundarySegment]:
    for row in (row for pdf in pdf_iter for row in pdf.to_dict("records")):
        # Convert to lists because the state store does not accept NumPy arrays.
        row |= {name: row[name].tolist() for name in ("fault_types", "tallies")}
        yield BoundarySegment(
            Episode(*map(row.get, Episode._fields)), row["is_fault"], row["is_open"]
        )


def _tracked(edges: DataFrame) -> DataFrame:
    def update_state(key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState):
        finished, open_episode = merge_boundary_segments(
            Episode(*state.get) if state.exists else None,
            _iter_boundary_segments(pdf_iter),
        )
        if open_episode:
            state.update(tuple(open_episode))
        elif state.exists:
            state.remove()
        if finished:
            yield pd.DataFrame(finished).assign(device_id=key[0])

    return edges.groupBy("device_id").applyInPandasWithState(
        update_state,
        _FINISHED_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


class IncidentLog:
    """Tracks fault episodes across numbered batches of verdicts, in ``seq`` order per device.

    An episode ends at the device's next non-red verdict. It never times out from inactivity.
    """

    def __init__(self, folder: Folder):
        self._within_batches = AppendTable(folder / "inner_episodes")
        self.relay = StatefulStage(
            _BOUNDARY_SCHEMA,
            folder / "edges",
            folder / "tracker",
            folder / "edge_episodes",
        )

    def add(
        self, batch_id: int, verdicts_df: DataFrame, fault_types: Sequence[str]
    ) -> None:
        """Process a batch of verdicts. Replaying the most recent batch is idempotent."""
        self.relay.advance(
            batch_id, partial(self._cut, batch_id, verdicts_df, fault_types), _tracked
        )

    def _cut(
        self, batch_id: int, verdicts_df: DataFrame, fault_types: Sequence[str]
    ) -> None:
        materialized_df = materialize(
            verdicts_df.select("device_id", "seq", *VERDICT_COLUMNS)
        )
        series = Series.split(
            materialized_df, ["device_id"], min_block_rows=MIN_BLOCK_ROWS
        )
        segments_df = find_verdict_segments(
            series.with_along(place=POSITION),
            sorted(fault_types),
            keep="is_fault OR is_first",
            is_first=("max", "place = 0"),
        )
        episode_columns = ("device_id", *Episode._fields)
        is_boundary_expr = "(is_first OR is_open)"
        with cached(segments_df):
            self._within_batches.write(
                batch_id,
                segments_df.where(f"NOT {is_boundary_expr}").select(*episode_columns),
            )
            boundary_df = segments_df.where(is_boundary_expr).select(
                *episode_columns, "is_fault", "is_open"
            )
            self.relay.inbox.write(batch_id, boundary_df)

    @property
    def finished(self) -> DataFrame:
        episodes_df = self.relay.results(_FINISHED_SCHEMA).unionByName(
            self._within_batches.read()
        )
        return segments_to_incidents(
            derive(episodes_df, is_open="false"), ["device_id"]
        )

    @property
    def open(self) -> DataFrame:
        """The open episodes of devices whose latest verdict is red. Reads only the state store."""
        open_df = derive(
            self.relay.state(), last_rul="nanvl(last_rul, NULL)", is_open="true"
        )
        return segments_to_incidents(open_df, ["device_id"])


class IncidentSink(ScoringSink):
    """Maintains an :class:`IncidentLog` from streaming verdicts, excluding stale rows."""

    rereads_arrivals = False

    def __init__(self, folder: Folder, models: ModelBundle):
        super().__init__(folder, models)
        self.log = IncidentLog(folder)

    def handle(self, arrivals: Arrivals, batch_id: int) -> None:
        verdicts_df = self.verdicts(arrivals.accepted, "is_new")
        self.log.add(batch_id, verdicts_df, self.models.classifier.classes)

    def result(self) -> DataFrame:
        return self.log.finished.union(self.log.open)
