"""Overlap joins and coverage for closed integer intervals from ``start`` to ``end``.

Spark runs a range join as a nested loop over each key's rows. Two intervals overlap if and only if
one starts inside the other, so binning time turns the range join into an equi-join. No single bin
width suits both a millisecond and a week, so each interval uses the width of its own *level*, at
which it spans at most five bins, and each start is probed at every level in use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive
from ripplewatch.operators.joins import tiled_join
from ripplewatch.operators.series import SeriesAggregate, Series
from ripplewatch.session import run_concurrently

# Bins are 2 ** level wide. The level is the bit length of end - start, floored to a multiple of 3.
_LENGTH_LEVEL_SQL = "int(length(bin(end - start)) DIV 3 * 3)"


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row of ``left`` and ``right`` structs for each overlapping pair with equal keys.

    The cost scales with the number of such pairs regardless of interval lengths, and skewed bins are
    split across tasks. Rows with a null key, a null endpoint or ``end < start`` never match. Both
    inputs are scanned more than once, so they should be materialized.
    """
    left, right = (
        df.dropna(subset=list(keys)).where("start <= end") for df in (left, right)
    )
    right_in_left, left_in_right = run_concurrently(
        left.sparkSession,
        lambda: _join_on_contained_start(right, left, keys),
        lambda: _join_on_contained_start(left, right, keys),
    )
    # Deduplicate pairs with equal starts, which match in both directions.
    left_in_right = left_in_right.where("probe.start > cover.start").select(
        "probe", "cover"
    )
    return (
        right_in_left.select("cover", "probe")
        .union(left_in_right)
        .toDF("left", "right")
    )


def _join_on_contained_start(
    probe_df: DataFrame, cover_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    levels = [
        str(level)
        for (level,) in cover_df.selectExpr(_LENGTH_LEVEL_SQL).distinct().collect()
    ] or ["0"]
    probe_bins = probe_df.selectExpr(*keys, "struct(*) AS probe")
    probe_bins = probe_bins.selectExpr(
        "*", f"explode(array({', '.join(levels)})) AS _level"
    )
    probe_bins = probe_bins.selectExpr("*", "shiftright(probe.start, _level) AS _bin")
    bin_range = (
        "sequence(shiftright(cover.start, _level), shiftright(cover.end, _level))"
    )
    cover_bins = cover_df.selectExpr(
        *keys, "struct(*) AS cover", f"{_LENGTH_LEVEL_SQL} AS _level"
    )
    cover_bins = cover_bins.selectExpr("*", f"explode({bin_range}) AS _bin")
    candidates = tiled_join(probe_bins, cover_bins, [*keys, "_level", "_bin"])
    return candidates.where("probe.start BETWEEN cover.start AND cover.end")


def with_max_preceding_end(
    intervals: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the maximum ``end`` of the key's preceding intervals, if any. Pass a materialized input."""
    series = Series.split(intervals, keys, ["start", "end"])
    return series.with_along(
        **{output_col: SeriesAggregate("max", "end", "earlier")}
    ).to_df()


def with_uncovered_start(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``uncovered_start``: the start after trimming overlap with the key's preceding intervals.

    The trimmed intervals cover the same time without double counting, so their durations can be
    summed. For a fully covered interval it equals ``end``. The input should be materialized.
    """
    df = with_max_preceding_end(intervals, keys, "uncovered_start")
    return derive(df, uncovered_start="least(greatest(start, uncovered_start), end)")
