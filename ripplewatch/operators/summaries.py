"""Daily per-site verdict summaries that can be rolled up to longer periods or larger groups.

Distinct device counts are not additive, since a device reports on many days. Each summary stores
HyperLogLog sketches instead, which can be merged without double counting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.electrical import with_device_attributes
from ripplewatch.operators.monitor import STATUS_COUNTS

SKETCH_BITS = 15
"""HLL precision. A sketch uses at most 2 ** SKETCH_BITS bytes and has a standard error of 0.6%."""

ROLLUP_LEVELS = {
    "site_week": ("site", "week"),
    "site_total": ("site",),
    "fleet_day": ("day",),
    "fleet_week": ("week",),
    "fleet_total": (),
}
_DIMENSIONS = ("site", "week", "day")


def build_site_day_summaries(verdicts: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate verdict counts, fault counts and device sketches per ``site``, ``received_on``."""
    device_aggs = aliased_columns(
        seq="min(seq)", n_verdicts="count(*)", n_fault=STATUS_COUNTS["n_fault"]
    )
    dated = derive(verdicts, received_on="to_date(received_at)")
    device_days = with_device_attributes(
        dated.groupBy("device_id", "received_on").agg(*device_aggs), sites
    )
    site_aggs = aliased_columns(
        n_verdicts="sum(n_verdicts)",
        n_fault="sum(n_fault)",
        devices=f"hll_sketch_agg(device_id, {SKETCH_BITS})",
        faulty_devices=f"hll_sketch_agg(IF(n_fault > 0, device_id, NULL), {SKETCH_BITS})",
    )
    return device_days.groupBy("site", "received_on").agg(*site_aggs)


def aggregate_rollup_levels(
    summaries: DataFrame, per: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Aggregate site-day summaries with ``agg_exprs`` at all ``ROLLUP_LEVELS`` in a single pass.

    Rows are keyed by ``rollup_level``, ``site``, ``period_start`` and the columns in ``per``.
    ``period_start`` is the Monday for weekly rows and the earliest day for totals. Fleet-level
    rows have an empty string as their ``site``.
    """

    def level_predicate(group_cols: tuple[str, ...]) -> str:
        return " AND ".join(
            f"grouping({d}) = {int(d not in group_cols)}" for d in _DIMENSIONS
        )

    when_clauses = " ".join(
        f"WHEN {level_predicate(group_cols)} THEN '{name}'"
        for name, group_cols in ROLLUP_LEVELS.items()
    )
    aggs = aliased_columns(
        rollup_level=f"CASE {when_clauses} END",
        first_day="min(received_on)",
        **agg_exprs,
    )
    dated = derive(summaries, day="received_on", week="trunc(received_on, 'week')")
    grouping_sets = [(*group_cols, *per) for group_cols in ROLLUP_LEVELS.values()]
    aggregated = dated.groupingSets(grouping_sets, *_DIMENSIONS, *per).agg(*aggs)
    return aggregated.where("first_day IS NOT NULL").selectExpr(
        "rollup_level",
        "coalesce(site, '') AS site",
        "coalesce(day, week, first_day) AS period_start",
        *per,
        *agg_exprs,
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Compute verdict counts and approximate distinct device counts at every rollup level.

    The input may contain several summaries for the same site and day.
    """

    def distinct_count_sql(sketch_col: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg({sketch_col}))"

    merged = aggregate_rollup_levels(
        summaries,
        n_verdicts="sum(n_verdicts)",
        n_fault="sum(n_fault)",
        devices_estimate=distinct_count_sql("devices"),
        faulty_estimate=distinct_count_sql("faulty_devices"),
    )
    return derive(merged, faulty_estimate="least(faulty_estimate, devices_estimate)")
