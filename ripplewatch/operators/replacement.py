"""Backtest of replacing units at a predicted remaining useful life (RUL) threshold."""

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.series import SeriesAggregate
from ripplewatch.sources.storage import materialize

MAX_RUL_LIMIT = 100


def compute_replacement_outcomes(
    predictions_df: DataFrame,
    failed_lives_df: DataFrame,
    max_limit: int = MAX_RUL_LIMIT,
) -> DataFrame:
    """Compute replacements, failures and wasted cycles for each integer ``rul_limit``.

    Takes per-cycle predictions and a materialized table of failed lives. A unit is replaced after
    the first non-final cycle whose prediction is at or below the limit, wasting that cycle's
    ``rul``. Raising the limit can only make the replacement earlier, so each life is reduced to the
    limits at which its waste increases, and one scan of the cycles covers all limits.
    """
    n_lives, n_cycles = failed_lives_df.selectExpr(
        "count(*)", "coalesce(sum(lifetime), 0)"
    ).first()
    triggers_df = derive(
        predictions_df.where(f"rul > 0 AND rul_prediction <= {max_limit}"),
        rul_limit="int(greatest(ceil(rul_prediction), 0))",
    )
    earliest_df = triggers_df.groupBy("life_id", "rul_limit").agg(
        *aliased_columns(waste="max(rul)")
    )
    prior_waste = SeriesAggregate("max", "waste", "earlier").over(
        "waste", ["life_id"], ["rul_limit"]
    )
    waste_df = derive(
        earliest_df.join(failed_lives_df, "life_id", "left_semi"), before=prior_waste
    )
    delta_aggs = aliased_columns(
        n_replaced="count_if(before IS NULL)",
        wasted="sum(greatest(waste - coalesce(before, 0), 0))",
    )
    deltas_df = materialize(waste_df.groupBy("rul_limit").agg(*delta_aggs))

    limits_df = predictions_df.sparkSession.range(
        max_limit + 1 if n_lives else 0, numPartitions=1
    )
    running_sum = "coalesce(sum({}) OVER (ORDER BY rul_limit), 0)"
    totals_df = derive(
        limits_df.selectExpr("int(id) AS rul_limit").join(
            deltas_df, "rul_limit", "left"
        ),
        n_replaced=running_sum.format("n_replaced"),
        wasted=running_sum.format("wasted"),
    )
    return totals_df.selectExpr(
        "rul_limit",
        f"{n_lives}L AS n_lives",
        "n_replaced",
        f"{n_lives}L - n_replaced AS n_failed",
        "wasted AS wasted_cycles",
        f"{n_cycles}L - wasted AS served_cycles",
        "try_divide(1000 * n_failed, served_cycles) AS failures_per_1000",
    )
