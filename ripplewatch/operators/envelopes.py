"""Mergeable daily sensor summaries for estimating percentiles over any period.

Daily percentiles cannot be combined into weekly ones, so each summary stores a KLL sketch (Karnin,
Lang and Liberty, 2016), which keeps its accuracy across merges. Sketches are aggregated map-side,
so even a heavily skewed site shuffles only one sketch per sensor, task and day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.operators.electrical import with_device_attributes
from ripplewatch.operators.summaries import aggregate_rollup_levels
from ripplewatch.schema import SENSORS

SKETCH_SIZE = 800
"""KLL parameter k. A sketch retains about 3 * k values (20 KB); rank error rarely exceeds 0.3%."""

PERCENTILES = (1, 50, 99)


def build_site_day_envelopes(
    samples: DataFrame, sites: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Return one summary per ``site``, ``received_on`` and ``sensor`` with at least one reading."""

    def summary_sql(sensor: str) -> str:
        return f"""struct(
            '{sensor}' AS sensor, count({sensor}) AS n_values,
            min({sensor}) AS min_value, max({sensor}) AS max_value,
            kll_sketch_agg_double({sensor}, {SKETCH_SIZE}) AS sketch)"""

    dated_samples = derive(
        with_device_attributes(samples, sites), received_on="to_date(received_at)"
    )
    agg_exprs = aliased_columns(
        summaries=f"array({', '.join(map(summary_sql, sensors))})"
    )
    daily_summaries = dated_samples.groupBy("site", "received_on").agg(*agg_exprs)
    return daily_summaries.selectExpr("site", "received_on", "inline(summaries)").where(
        "n_values > 0"
    )


def roll_up_envelopes(
    summaries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Merge the summaries into one envelope per sensor at every rollup level.

    The input may have several summaries per site and day. The count, minimum and maximum are exact.
    A percentile, such as ``p01``, is always an observed value. Sketch compaction is randomized, so
    percentiles may differ between runs within the sketch's error bound.
    """
    if not all(0 < percentile < 100 for percentile in percentiles):
        raise ValueError("a percentile must lie between 0 and 100")
    merged = aggregate_rollup_levels(
        summaries,
        per=["sensor"],
        n_values="sum(n_values)",
        min_value="min(min_value)",
        max_value="max(max_value)",
        sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
    )
    percentile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {double(percentile / 100)}) AS p{percentile:02d}"
        for percentile in percentiles
    )
    return merged.selectExpr(
        "* EXCEPT (max_value, sketch)", *percentile_exprs, "max_value"
    )
