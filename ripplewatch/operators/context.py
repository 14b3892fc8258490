"""Temporal joins of uploads to verdicts, and of faults to overtemperature and service events."""

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.times import MICROS_PER_SECOND, seconds_between, to_micros
from ripplewatch.models.bundle import ModelBundle
from ripplewatch.operators.asof import asof_join
from ripplewatch.operators.intervals import (
    overlap_join,
    with_max_preceding_end,
    with_uncovered_start,
)
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.monitor import (
    VERDICT_COLUMNS,
    build_buffered_series,
    monitor_series,
)
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import materialize
from ripplewatch.sources.tables import DELIVERY_KEYS


def with_last_verdict(
    events_df: DataFrame, time_col: str, accepted_df: DataFrame, models: ModelBundle
) -> DataFrame:
    """Add the device's latest live verdict as of ``time_col``, and its ``age_s``, to each event.

    ``accepted_df`` holds the non-stale deliveries. Both inputs must be materialized. The as-of join
    runs before scoring, so the models score at most one sample per event.
    """
    arrivals_df = accepted_df.select(*DELIVERY_KEYS, "received_at")
    match_cols = ("match.ingest_id", "match.seq", "match.received_at")

    def join_arrivals() -> DataFrame:
        joined_df = asof_join(
            events_df, arrivals_df, ["device_id"], time_col, "received_at", "ingest_id"
        )
        return materialize(joined_df.select(*events_df.columns, *match_cols))

    matched_df, series = run_concurrently(
        events_df.sparkSession,
        join_arrivals,
        lambda: build_buffered_series(accepted_df),
    )
    ids_to_score_df = derive(
        matched_df.select("ingest_id").distinct(), is_wanted="true"
    )
    series = series.apply(lambda df: df.join(ids_to_score_df, "ingest_id", "left"))
    verdicts_df = monitor_series(series, models, wanted="is_wanted").rows
    verdicts_df = materialize(verdicts_df.select("ingest_id", *VERDICT_COLUMNS))
    enriched_df = lookup_join(
        matched_df, verdicts_df, ["ingest_id"], spread_by=events_df.columns, how="left"
    )
    return derive(enriched_df, age_s=seconds_between("received_at", time_col))


def with_next_upload(episodes_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Add the device's first upload at or after ``alerted_at``, and ``wait_s``, to each episode.

    Both inputs must be materialized.
    """
    joined_df = asof_join(
        episodes_df,
        uploads_df,
        ["device_id"],
        "alerted_at",
        "uploaded_at",
        "file_id",
        "forward",
    )
    wait_expr = f"{seconds_between('alerted_at', 'match.uploaded_at')} AS wait_s"
    return joined_df.selectExpr(
        *episodes_df.columns, "match.file_id", "match.uploaded_at", wait_expr
    )


def with_overlapping_overtemp(
    episodes_df: DataFrame, overtemp_df: DataFrame
) -> DataFrame:
    """Aggregate the overtemperature intervals that overlap each fault episode at the same site.

    Both inputs must be materialized and have ``site``, ``started_at`` and ``ended_at`` columns. A
    device without a site is matched only to its own intervals. Every metric is a sum or a maximum,
    so the joined pairs are aggregated map-side and never shuffled.
    """

    def to_intervals(df: DataFrame, *extra_cols: str) -> DataFrame:
        zone_expr = (
            "nvl2(site, concat('site ', site), concat('device ', device_id)) AS zone"
        )
        bound_exprs = (
            f"{to_micros('started_at')} AS start",
            f"{to_micros('ended_at')} AS end",
        )
        return df.where("started_at IS NOT NULL").selectExpr(
            zone_expr, "device_id", *bound_exprs, *extra_cols
        )

    intervals_df = materialize(
        with_max_preceding_end(
            to_intervals(overtemp_df, "peak_temp"), ["device_id"], "last_hot"
        )
    )
    intervals_df = materialize(with_uncovered_start(intervals_df, ["zone"]))
    pairs_df = overlap_join(
        to_intervals(episodes_df, "first_seq"), intervals_df, ["zone"]
    )
    overlap_micros = (
        "least(left.end, right.end) - greatest(left.start, right.uncovered_start)"
    )
    # Count each neighboring device once, on its first interval that overlaps the episode.
    is_first_overlap = "coalesce(right.last_hot < left.start, true)"
    fill_values = {
        "n_spells": 0,
        "n_own_spells": 0,
        "n_hot_neighbors": 0,
        "overlap_s": 0.0,
    }
    agg_exprs = aliased_columns(
        n_spells="count(*)",
        n_own_spells="count_if(right.device_id = left.device_id)",
        n_hot_neighbors=f"count_if(right.device_id != left.device_id AND {is_first_overlap})",
        peak_temp="max(right.peak_temp)",
        overlap_s=f"sum(greatest({overlap_micros}, 0)) / {MICROS_PER_SECOND}",
    )
    episode_stats_df = pairs_df.groupBy("left.device_id", "left.first_seq").agg(
        *agg_exprs
    )
    return episodes_df.join(
        episode_stats_df, ["device_id", "first_seq"], "left"
    ).fillna(fill_values)
