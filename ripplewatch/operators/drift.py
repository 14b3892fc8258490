"""Measure the magnitude and onset of drift from the healthy baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ripplewatch.functions.columns import derive, name_at, aliased_columns
from ripplewatch.functions.numeric import double, population_std
from ripplewatch.models.baseline import Baseline
from ripplewatch.operators.cuts import BLOCK_COLUMN
from ripplewatch.operators.features import feature_names, unpivot_features
from ripplewatch.operators.ordering import get_latest_rows, with_rank
from ripplewatch.operators.series import SeriesAggregate, Series

OUTLIER_Z = 3.0
CUSUM_SLACK = 2.0
CUSUM_LIMIT = 50.0


def compute_drift_by_group(
    features_df: DataFrame, baseline: Baseline, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the z-score mean, standard deviation and outlier rate per group and feature."""
    agg_exprs = aliased_columns(
        feature_name=name_at(baseline.features, "feature_no"),
        n_rows="count(*)",
        mean_z="avg(value)",
        std_z=population_std("value"),
        outlier_share=f"count_if(abs(value) > {double(OUTLIER_Z)}) / count(*)",
    )
    z_scores_df = unpivot_features(
        features_df, group_cols, list(baseline.z_scores().values())
    )
    return (
        z_scores_df.groupBy(*group_cols, "feature_no")
        .agg(*agg_exprs)
        .drop("feature_no")
    )


def rank_devices_by_drift(features_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Rank devices by the largest absolute z-score in their latest feature row.

    ``stats_df`` holds the baseline statistics, with one row for each of the 18 features.
    """
    latest_df = get_latest_rows(features_df, ["device_id"])
    unpivoted_df = unpivot_features(latest_df, ["device_id", "seq"], feature_names())
    z_scores_df = derive(
        unpivoted_df.join(broadcast(stats_df), "feature_no"),
        abs_z="abs((value - feature_mean) / feature_scale)",
    )
    agg_exprs = aliased_columns(
        top_feature="max_by(feature_name, (abs_z, -feature_no))", max_abs_z="max(abs_z)"
    )
    devices_df = z_scores_df.groupBy("device_id", "seq").agg(*agg_exprs)
    return with_rank(
        devices_df, "drift_rank", ["-round(max_abs_z, 4)", "device_id"], start=1
    )


def detect_cusum_alarms(
    series: Series, z_score: str, slack: float = CUSUM_SLACK, limit: float = CUSUM_LIMIT
) -> DataFrame:
    """Run Page's one-sided CUSUM test on each series, returning the first alarm and its onset.

    The statistic follows ``s = max(0, s + z - slack)``. This recurrence equals the running total of
    the increments minus its running minimum, so it can be computed with window functions. The only
    state a block needs from earlier blocks is its initial CUSUM value.
    """
    increments = series.derive(step=f"{z_score} - {double(slack)}").where(
        "step IS NOT NULL"
    )
    # The CUSUM cannot exceed the sum of positive increments so far. Clamping a negative increment
    # well beyond that leaves the result unchanged, and stops an extreme outlier from destroying
    # the floating-point precision of the running totals.
    increments = increments.with_along(
        risen=SeriesAggregate("sum", "greatest(step, 0)", "earlier")
    )
    increments = increments.derive(step="greatest(step, -2 * risen - 1)")
    running_window = increments.over("ROWS UNBOUNDED PRECEDING")
    totals = increments.derive(total=f"sum(step) {running_window}")
    cusum_df = derive(
        _with_initial_cusum(totals),
        s=f"total - least(-opening, min(total) {running_window})",
    )
    is_onset = f"s > 0 AND coalesce(lag(s) {increments.over()}, opening) <= 0"
    cusum_df = derive(
        cusum_df, rose_at=f"max(IF({is_onset}, seq, NULL)) {running_window}"
    )

    alarm_seq = f"IF(s > {double(limit)}, seq, NULL)"
    block_stats_df = cusum_df.groupBy(*increments.block_keys).agg(
        *aliased_columns(
            n_samples="count(*)",
            alarm_seq=f"min({alarm_seq})",
            rose_at=f"IF(min({alarm_seq}) IS NULL, max(rose_at), min_by(rose_at, {alarm_seq}))",
            max_sum="max(s)",
            final_sum="max_by(s, seq)",
        )
    )
    first_alarm_seq = f"min(alarm_seq) OVER (PARTITION BY {', '.join(increments.keys)})"
    agg_exprs = aliased_columns(
        n_samples="sum(n_samples)",
        onset_seq="max(IF(rose_at <= alarm_seq, rose_at, NULL))",
        alarm_seq="min(alarm_seq)",
        max_sum="max(max_sum)",
        final_sum=f"max_by(final_sum, {BLOCK_COLUMN})",
    )
    return (
        derive(block_stats_df, alarm_seq=first_alarm_seq)
        .groupBy(*increments.keys)
        .agg(*agg_exprs)
    )


def _with_initial_cusum(totals: Series) -> DataFrame:
    """Add each block's initial CUSUM value by applying the same formula to per-block aggregates."""
    if not totals.cuts.starts:
        return derive(totals.rows, opening="0D")
    preceding_window = (
        f"OVER (PARTITION BY {', '.join(totals.keys)} ORDER BY {BLOCK_COLUMN}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    block_stats_df = (
        totals.rows.where(totals.cuts.is_cut)
        .groupBy(*totals.block_keys)
        .agg(*aliased_columns(change="max_by(total, seq)", dip="min(total)"))
    )
    initial_cusum_df = derive(
        block_stats_df, before=f"coalesce(sum(change) {preceding_window}, 0D)"
    ).selectExpr(
        *totals.block_keys,
        f"before - least(0D, min(before + dip) {preceding_window}) AS opening",
    )
    return derive(
        totals.with_block_values(initial_cusum_df), opening="coalesce(opening, 0D)"
    )
