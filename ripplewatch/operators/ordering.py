"""Ranking, latest-row and exact quantile operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.operators.series import LENGTH, POSITION, GLOBAL_KEY, Series
from ripplewatch.sources.storage import materialize

# Breaks ties so that a block boundary can fall between equal rows. Materialize it before use.
TIE_BREAK = "monotonically_increasing_id()"
# With at least this many values, a 1% margin covers the quantile sketch's error plus the next rank.
_HIGH_CARDINALITY_THRESHOLD = 10_000


def with_rank(
    df: DataFrame, rank_col: str, order_by: Sequence[str], start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, by ascending ``order_by`` expressions."""
    sort_keys = {f"_sort_{i}": sql for i, sql in enumerate(order_by)}
    series = Series.whole(derive(df, **sort_keys), list(sort_keys))
    ranked_df = series.with_along(**{rank_col: POSITION}).to_df().drop(*sort_keys)
    return derive(ranked_df, **{rank_col: f"{rank_col} + {start}"})


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark applies the window group limit both before and after the shuffle, so a hot key sends at
    most ``n`` rows per input partition. This optimization only applies up to a configured
    threshold, so a larger ``n`` raises ``ValueError``.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(
            f"raise {conf_key} to at least {n} to keep that many rows per key"
        )
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return derive(df, **{rank_col: rank_sql}).where(f"{rank_col} <= {n}")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_col: str = "seq", **extra_aggs: str
) -> DataFrame:
    """Return each key's row with the highest ``order_col`` (must be unique), plus ``extra_aggs``."""
    latest_aggs = {
        name: f"max_by({name}, {order_col})" for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(*aliased_columns(**latest_aggs, **extra_aggs))


def get_last_rows(series: Series) -> DataFrame:
    """Return the last row of each series. Only the last row of each block is reshuffled."""
    (order_col,) = series.cuts.order
    block_ends = (
        series.own()
        .derive(_is_last=f"lead({order_col}) {series.over()} IS NULL")
        .where("_is_last")
    )
    return get_latest_rows(block_ends.to_df().drop("_is_last"), series.keys, order_col)


def exact_quantile(
    df: DataFrame, keys: Sequence[str], column: str, probability: float
) -> DataFrame:
    """Return the linearly interpolated quantile per key: ``keys``, ``n_values`` and ``quantile``.

    Spark's ``percentile`` collects all of a group's values in one task. This instead ranks them as
    a sorted series and selects the two around the target rank, whichever blocks they are in.
    Without keys, values that an approximate quantile shows to be above those two are counted but
    not sorted.
    """
    values_df = df.where(f"{column} IS NOT NULL").selectExpr(
        *keys, column, f"0 AS {GLOBAL_KEY}", f"{TIE_BREAK} AS _tie_break"
    )
    values_df = materialize(values_df)
    n_values = 0 if keys else values_df.count()
    if n_values >= _HIGH_CARDINALITY_THRESHOLD:
        cutoff_sql = (
            f"percentile_approx({column}, {double(min(probability + 0.01, 1))}, 1000)"
        )
        values_df = values_df.where(
            values_df[column] <= values_df.selectExpr(cutoff_sql).first()[0]
        )
    series = Series.split(values_df, keys or [GLOBAL_KEY], [column, "_tie_break"])
    if keys:
        ranked_df = series.with_along(position=POSITION, n_values=LENGTH).rows
    else:
        ranked_df = (
            series.with_along(position=POSITION).derive(n_values=f"{n_values}L").rows
        )
    rank = f"({double(probability)} * (n_values - 1))"
    lower, upper = f"min({column})", f"max({column})"
    return (
        ranked_df.where(f"position BETWEEN floor({rank}) AND ceil({rank})")
        .groupBy(*keys, "n_values")
        .agg(
            *aliased_columns(
                quantile=f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"
            )
        )
    )
