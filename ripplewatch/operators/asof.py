"""As-of join: match each row to the nearest earlier or later row with its key in another table.

Both tables are unioned into one series per key, and the best match is forward- or backward-filled
along it. Skewed keys are split into blocks like any other series, so the join costs one sort and
never generates candidate pairs.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from ripplewatch.operators.series import SeriesAggregate, Series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tie_break: str,
    direction: Literal["backward", "forward"] = "backward",
    allow_equal: bool = True,
    tolerance: str | None = None,
) -> DataFrame:
    """Return every ``left`` row with its ``right`` row in a ``match`` struct, null if unmatched.

    A backward join picks the latest row with the same key up to the left row's time, breaking ties
    by the highest ``tie_break``. A forward join picks the earliest row from that time on, breaking
    ties by the lowest. ``tolerance`` is a SQL expression for the maximum time difference, such as
    ``INTERVAL 1 HOUR``. Null keys and times never match.

    Both inputs are scanned more than once, so materialize them first. Map columns are unsupported.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(f"unknown direction {direction!r}")
    is_backward = direction == "backward"
    # At equal times, sort right rows before or after left rows to include or exclude exact matches.
    right_side = -1 if is_backward == allow_equal else 1

    def add_sort_keys(
        df: DataFrame, time_col: str, side: int, payload_expr: str
    ) -> DataFrame:
        sort_keys = (
            f"{time_col} AS _time",
            f"{side} AS _side",
            "xxhash64(*) AS _spread",
        )
        return df.selectExpr(*keys, *sort_keys, payload_expr)

    probe_df = add_sort_keys(left, left_time, 0, "struct(*) AS _left")
    valid_right_df = right.where(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, right_time))
    )
    candidate_expr = f"struct({right_time} AS time, {tie_break} AS tie, struct(*) AS found) AS _right"
    candidates_df = add_sort_keys(
        valid_right_df, right_time, right_side, candidate_expr
    )
    union_df = probe_df.unionByName(candidates_df, allowMissingColumns=True)

    # The hash acts as a salt, so rows with the same timestamp can be split across blocks.
    series = Series.split(union_df, keys, ["_time", "_side", "_spread"])
    best_match = (
        SeriesAggregate("max", "_right", "earlier")
        if is_backward
        else SeriesAggregate("min", "_right", "later")
    )
    within_tolerance = (
        f"abs(_time - _best.time) <= {tolerance}" if tolerance else "_time IS NOT NULL"
    )
    matched_df = series.with_along(_best=best_match).rows.where("_side = 0")
    return matched_df.selectExpr(
        "_left.*", f"IF({within_tolerance}, _best.found, NULL) AS match"
    )
