"""Ordered series, range-partitioned into blocks so that windows stay parallel on long series.

Three kinds of computation can cross a block boundary:

* trailing window frames, using overlap rows replicated from before the start of the block;
* running and whole-series aggregates, using one partial aggregate row per block;
* segments of consecutive rows, which :mod:`.stretches` merges afterwards.

All windows of a :class:`Series` share one partitioning, so the rows are shuffled once::

    series = Series.split(samples, ["device_id"], overlap=4)
    smoothed = series.derive(smooth=f"avg(v_out) {series.trailing(5)}")
    smoothed.with_along(sample_no=POSITION).to_df()
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.cuts import (
    BLOCK_COLUMN,
    OVERLAP_COLUMN,
    MIN_BLOCK_ROWS,
    Cuts,
)
from ripplewatch.operators.deliveries import clean_readings, deduplicate
from ripplewatch.session import repartition_for_parallelism
from ripplewatch.sources.storage import materialize

GLOBAL_KEY = "_whole_table"
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


class SeriesAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding, following or all rows of a series.

    Over an empty frame, a sum is 0 and a minimum or maximum is null.
    """

    function: Literal["sum", "min", "max"]
    value: str
    reach: Literal["earlier", "later", "all"]

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        window = f"PARTITION BY {', '.join(partition_by)}"
        if self.reach != "all":
            # UNBOUNDED FOLLOWING frames take quadratic time in Spark, so reverse the sort instead.
            direction = "ASC" if self.reach == "earlier" else "DESC"
            window += (
                f" ORDER BY {', '.join(f'{name} {direction}' for name in order_by)}"
            )
            window += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({value}) OVER ({window})"


POSITION = SeriesAggregate("sum", "1", "earlier")
LENGTH = SeriesAggregate("sum", "1", "all")


@dataclass(frozen=True)
class Series:
    """A DataFrame of ordered series, with each row assigned to a block."""

    rows: DataFrame
    cuts: Cuts
    overlap: int = 0
    """Number of preceding rows available to every row, including across block boundaries."""

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = ("seq",),
        overlap: int = 0,
        min_block_rows: int = MIN_BLOCK_ROWS,
    ) -> "Series":
        """Create one series per key from ``df``.

        This eagerly counts the rows and scans the key and order columns, so pass a stored or cached
        table rather than the result of an expensive transformation.
        """
        cuts = Cuts.choose(df, keys, order_by, overlap, min_block_rows)
        return cls(cuts.assign(df), cuts, overlap)

    @classmethod
    def short(cls, df: DataFrame, keys: Sequence[str]) -> "Series":
        """Create series known to fit in one block each, so window frames can be any length."""
        cuts = Cuts(tuple(keys), ("seq",))
        return cls(cuts.assign(df), cuts, overlap=sys.maxsize)

    @classmethod
    def whole(
        cls, df: DataFrame, order_by: Sequence[str], overlap: int = 0
    ) -> "Series":
        """Treat all of ``df`` as a single series, for global ranks and cumulative sums."""
        materialized_df = materialize(derive(df, **{GLOBAL_KEY: "0"}))
        series = cls.split(materialized_df, [GLOBAL_KEY], order_by, overlap)
        # Use one partition per block, in block order, so that output files are also ordered.
        n_blocks = len(series.cuts.starts) + 1
        return series.apply(
            lambda blocks_df: blocks_df.repartitionById(n_blocks, BLOCK_COLUMN)
        )

    @property
    def keys(self) -> tuple[str, ...]:
        return self.cuts.keys

    @property
    def block_keys(self) -> tuple[str, ...]:
        return (*self.cuts.keys, BLOCK_COLUMN)

    def over(self, frame: str = "", then_by: Sequence[str] = ()) -> str:
        """Return the ``OVER`` clause for an ordered window partitioned by block."""
        partition_by = ", ".join(self.block_keys)
        order_by = ", ".join((*self.cuts.order, *then_by))
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    def trailing(self, length: int, skip: int = 0) -> str:
        """Return the ``OVER`` clause for a frame of ``length`` rows ending ``skip`` rows back."""
        lookback = length + skip - 1
        self.require_overlap(lookback)
        return self.over(f"ROWS BETWEEN {lookback} PRECEDING AND {skip} PRECEDING")

    def require_overlap(self, lookback: int) -> None:
        if lookback > self.overlap:
            raise ValueError(
                f"this frame needs an overlap of {lookback} rows, not {self.overlap}"
            )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation that may change columns but preserves every row and its block."""
        return replace(self, rows=transform(self.rows))

    def with_rows(self, extra_df: DataFrame) -> "Series":
        """Append a few rows per key using the same block boundaries. Missing columns are null."""
        df = self.rows.unionByName(self.cuts.assign(extra_df), allowMissingColumns=True)
        return replace(self, rows=df)

    def derive(self, /, **expressions: str) -> "Series":
        """Add or replace one column for each ``name="SQL"`` argument."""
        return replace(self, rows=derive(self.rows, **expressions))

    def where(self, condition: str) -> "Series":
        """Filter rows. Also drops the overlap, which may be too short after filtering."""
        return Series(
            self.rows.where(f"NOT {OVERLAP_COLUMN} AND ({condition})"), self.cuts
        )

    def own(self) -> "Series":
        """Drop the overlap rows, leaving every row in exactly one block."""
        return self.where("true") if self.overlap else self

    def to_df(self) -> DataFrame:
        """Return the DataFrame without overlap rows or internal columns."""
        return self.own().rows.drop(BLOCK_COLUMN, OVERLAP_COLUMN, GLOBAL_KEY)

    def spread(self) -> "Series":
        """Repartition a small table so its blocks use all cores. Call before the first window."""
        df = repartition_for_parallelism(
            self.rows, self.cuts.n_rows, self.block_keys, MIN_BLOCK_ROWS
        )
        return replace(self, rows=df)

    def without_repeats(self, tiebreaker: str | None = None) -> "Series":
        """Deduplicate on the key and order columns, keeping the row with the lowest ``tiebreaker``.

        Without a ``tiebreaker``, duplicates must be exact copies and an arbitrary one is kept.
        This reuses the shuffle and sort that the windows already need. Only heavily duplicated
        rows, which cannot be split across blocks, justify a separate shuffle.
        """
        if self.cuts.has_flood:
            dedup_keys = (*self.block_keys, *self.cuts.order)
            return replace(self, rows=deduplicate(self.rows, dedup_keys, tiebreaker))
        window = self.over(then_by=[tiebreaker] if tiebreaker else [])
        is_duplicate = " AND ".join(
            f"lag({name}) {window} <=> {name}" for name in self.cuts.order
        )
        flagged_df = self.spread().rows.selectExpr("*", f"{is_duplicate} AS _is_repeat")
        return replace(self, rows=flagged_df.where("NOT _is_repeat").drop("_is_repeat"))

    def with_along(self, **aggregates: SeriesAggregate) -> "Series":
        """Add aggregates that span all blocks of a series, such as a row's position."""
        if not self.cuts.is_listed:
            raise ValueError(
                "series that were cut in another order serve for frames only"
            )
        series = self.own()
        df = series.rows
        if self.cuts.starts:
            df = series.with_block_values(series._other_blocks(aggregates))

        def build_merge_sql(name: str, agg: SeriesAggregate) -> str:
            within_block = agg.over(agg.value, self.block_keys, self.cuts.order)
            other_blocks = f"_outside_{name}" if self.cuts.starts else "NULL"
            template = (
                "coalesce({}, {})"
                if agg.reach == "all"
                else _MERGE_TEMPLATES[agg.function]
            )
            return f"{template.format(other_blocks, within_block)} AS {name}"

        passthrough_cols = [
            f"`{name}`" for name in series.rows.columns if name not in aggregates
        ]
        agg_cols = [build_merge_sql(name, agg) for name, agg in aggregates.items()]
        return replace(series, rows=df.selectExpr(*passthrough_cols, *agg_cols))

    def with_block_values(self, block_df: DataFrame) -> DataFrame:
        """Broadcast-join ``block_df``, which has one row per block of each multi-block series.

        That is at most two rows per block boundary. They are collected eagerly, once, which keeps
        their scan out of downstream query plans.
        """
        # The cast makes nested fields nullable; otherwise Arrow rejects a null struct.
        block_df = block_df.select(
            *(col(name).cast(dtype) for name, dtype in block_df.dtypes)
        )
        collected_df = self.rows.sparkSession.createDataFrame(
            block_df.toArrow(), block_df.schema
        )
        return self.rows.join(broadcast(collected_df), list(self.block_keys), "left")

    def _other_blocks(self, aggregates: Mapping[str, SeriesAggregate]) -> DataFrame:
        """For each block of a multi-block series, aggregate the earlier, later or all blocks."""
        partial_aggs = {
            name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()
        }
        return (
            self.rows.where(self.cuts.is_cut)
            .groupBy(*self.block_keys)
            .agg(*aliased_columns(**partial_aggs))
            .selectExpr(
                *self.block_keys,
                *(
                    f"{agg.over(name, self.keys, [BLOCK_COLUMN])} AS _outside_{name}"
                    for name, agg in aggregates.items()
                ),
            )
        )


def build_sample_series(
    df: DataFrame, key: str, overlap: int = 0, min_block_rows: int = MIN_BLOCK_ROWS
) -> Series:
    """Build cleaned, deduplicated series in ``seq`` order, one per device, run or life.

    The first delivery of a duplicate is kept. Without an ``ingest_id`` column, duplicates must be
    exact copies.
    """
    tiebreaker = "ingest_id" if "ingest_id" in df.columns else None
    series = Series.split(df, [key], overlap=overlap, min_block_rows=min_block_rows)
    return series.without_repeats(tiebreaker).apply(clean_readings)
