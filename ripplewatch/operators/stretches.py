"""Segment a series into groups of consecutive rows (gaps and islands): runs, episodes and spans."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.cuts import BLOCK_COLUMN
from ripplewatch.operators.series import Series

Measure = tuple[Literal["sum", "min", "max", "last"], str]

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def summarize_segments(
    series: Series,
    value: str,
    measures: Mapping[str, Measure],
    breaks: str = "{current} != {previous}",
    keep: str = "true",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Split each series into segments and aggregate each segment.

    A row starts a new segment when ``breaks`` is true for its ``value`` and the previous non-null
    value; a null value continues the current segment. ``extra_keys`` lists additional columns to
    partition each series by.

    The result has the keys, ``first_seq``, ``last_seq``, ``n_samples``, the ``measures`` and
    ``is_open``, which is true for the last segment of a series. Only segments that match the
    ``keep`` predicate are returned.

    Each block is aggregated independently. Only the partial segments at its boundaries, at most
    three, can belong to a longer segment, so only those are merged across blocks.
    """
    (order_col,) = series.cuts.order
    keys = [*series.keys, *extra_keys]
    measures = {**_extent_measures(order_col), **measures}
    partials_df = _pieces(
        derive(series.own().rows, _value=value), keys, order_col, breaks, measures
    )
    return _merge_boundary_segments(
        partials_df.where(f"_at_edge OR ({keep})"), keys, breaks, measures
    ).where(keep)


def find_constant_segments(
    series: Series, columns: Sequence[str], min_length: int
) -> DataFrame:
    """Find segments of at least ``min_length`` equal, non-null doubles in any of the ``columns``.

    The result is as for :func:`summarize_segments`, plus ``column_no`` and ``value``. All columns
    are processed together using the existing sort of the series. A row is unpivoted only if it ends
    a partial segment that is long enough or touches a block boundary.
    """
    series = series.own()
    (order_col,) = series.cuts.order
    window = series.over()
    running_window = series.over("ROWS UNBOUNDED PRECEDING")
    # A null must end a segment, so replace it with NaN as a sentinel value.
    values = {
        f"_value_{i}": f"coalesce({name}, double('nan'))"
        for i, name in enumerate(columns)
    }
    df = derive(
        derive(series.rows, **values),
        _row_no=f"row_number() {window}",
        _ends_block=f"lead({order_col}) {window} IS NULL",
        **{f"_opens{c}": f"NOT {c} <=> lag({c}) {window}" for c in values},
        **{f"_closes{c}": f"NOT {c} <=> lead({c}) {window}" for c in values},
    )
    df = derive(
        df,
        **{
            f"_from{c}": f"max(IF(_opens{c}, {order_col}, NULL)) {running_window}"
            for c in values
        },
        **{
            f"_n{c}": f"_row_no + 1L - max(IF(_opens{c}, _row_no, NULL)) {running_window}"
            for c in values
        },
    )
    at_boundary = {c: f"(_ends_block OR _n{c} = _row_no)" for c in values}
    is_candidate = {
        c: f"(_closes{c} AND ({at_boundary[c]} OR _n{c} >= {min_length}))"
        for c in values
    }
    stack_args = ", ".join(
        f"{i}, {is_candidate[c]}, {at_boundary[c]}, _from{c}, _n{c}, {c}"
        for i, c in enumerate(values)
    )
    stack_aliases = "column_no, _is_kept, _at_edge, first_seq, n_samples, value"
    partials_df = df.where(" OR ".join(is_candidate.values())).selectExpr(
        *series.block_keys,
        "_row_no",
        f"{order_col} AS last_seq",
        f"stack({len(values)}, {stack_args}) AS ({stack_aliases})",
    )
    partials_df = derive(
        partials_df.where("_is_kept"),
        _opens="n_samples < _row_no",
        _first="value",
        _last="value",
    )
    measures = {**_extent_measures(order_col), "value": ("min", "value")}
    merged_df = _merge_boundary_segments(
        partials_df, [*series.keys, "column_no"], "{current} != {previous}", measures
    )
    return merged_df.where(f"n_samples >= {min_length} AND NOT isnan(value)")


def _extent_measures(order_col: str) -> dict[str, Measure]:
    return {
        "first_seq": ("min", order_col),
        "last_seq": ("max", order_col),
        "n_samples": ("sum", "1"),
    }


def _aggregate_sql(function: str, value: str, order_col: str) -> str:
    return (
        f"max_by({value}, {order_col})"
        if function == "last"
        else f"{function}({value})"
    )


def _pieces(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    breaks: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate the partial segments within each block."""
    window = f"PARTITION BY {', '.join(keys)}, {BLOCK_COLUMN} ORDER BY {order_col}"
    df = derive(
        df,
        _previous=f"last(_value, true) OVER ({window} {_PRECEDING_ROWS_FRAME})",
        _ends_block=f"lead({order_col}) OVER ({window}) IS NULL",
    )
    starts_segment = breaks.format(current="_value", previous="_previous")
    # A block's first non-null value may or may not start a segment, so always start a partial one.
    starts_partial = f"({starts_segment}) OR (_previous IS NULL AND _value IS NOT NULL)"
    aggs = aliased_columns(
        _opens=f"bool_or(({starts_segment}) <=> true)",
        _at_edge="bool_or(_previous IS NULL OR _ends_block)",
        _first=f"min_by(_value, {order_col})",
        _last=f"max_by(_value, IF(_value IS NULL, NULL, {order_col}))",
        **{
            name: _aggregate_sql(function, sql, order_col)
            for name, (function, sql) in measures.items()
        },
    )
    numbered_df = derive(df, _piece=f"count_if({starts_partial}) OVER ({window})")
    return numbered_df.groupBy(*keys, BLOCK_COLUMN, "_piece").agg(*aggs)


def _merge_boundary_segments(
    partials_df: DataFrame,
    keys: Sequence[str],
    breaks: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Merge segments at block boundaries. The rest stay partitioned by block and pass through."""
    window = f"PARTITION BY {', '.join(keys)}, _lane ORDER BY first_seq"
    partials_df = derive(
        derive(partials_df, _lane=f"IF(_at_edge, -1, {BLOCK_COLUMN})"),
        _previous=f"last(_last, true) OVER ({window} {_PRECEDING_ROWS_FRAME})",
        is_open=f"_at_edge AND lead(first_seq) OVER ({window}) IS NULL",
    )
    starts_segment = (
        f"_opens OR ({breaks.format(current='_first', previous='_previous')})"
    )
    aggs = aliased_columns(
        **{
            name: _aggregate_sql(function, name, "last_seq")
            for name, (function, _) in measures.items()
        },
        is_open="bool_or(is_open)",
    )
    numbered_df = derive(
        partials_df, _stretch=f"count_if({starts_segment}) OVER ({window})"
    )
    return (
        numbered_df.groupBy(*keys, "_lane", "_stretch")
        .agg(*aggs)
        .drop("_lane", "_stretch")
    )
