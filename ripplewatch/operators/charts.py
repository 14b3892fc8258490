"""Data preparation for the operator's charts."""

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double
from ripplewatch.operators.electrical import TEMP_LIMIT_C
from ripplewatch.operators.series import LENGTH, POSITION, Series

HISTORY_LENGTH = 200
_CHART_COLUMNS = {
    "v_out": "v_out",
    "i_load": "i_load",
    "ripple_mv": "ripple_mv",
    "temp": "temp_heatsink",
}


def with_chart_columns(samples_df: DataFrame) -> DataFrame:
    """Add the ripple in millivolts and a flag for heatsink temperatures above the warning limit."""
    return derive(
        samples_df,
        ripple_mv="v_ripple_pkpk * 1000",
        is_overtemp=f"temp_heatsink > {double(TEMP_LIMIT_C)}",
    )


def downsample_min_max(series: Series, n_buckets: int = HISTORY_LENGTH) -> DataFrame:
    """Downsample each series to equal-sized buckets, keeping the min and max to preserve spikes."""
    indexed_df = series.with_along(position=POSITION, length=LENGTH).rows
    bucketed_df = derive(
        with_chart_columns(indexed_df),
        bucket_no=f"int({n_buckets} * position DIV length)",
    )
    min_max_exprs = {
        f"{metric}_{agg_func}": f"{agg_func}({column})"
        for metric, column in _CHART_COLUMNS.items()
        for agg_func in ("min", "max")
    }
    agg_exprs = aliased_columns(
        first_seq="min(seq)", last_seq="max(seq)", n_samples="count(*)", **min_max_exprs
    )
    return bucketed_df.groupBy(*series.keys, "bucket_no").agg(*agg_exprs)
