"""Data quality metrics for telemetry delivered from devices to the landing table."""

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import is_finite
from ripplewatch.operators.cuts import OVERLAP_COLUMN
from ripplewatch.operators.series import SeriesAggregate, Series
from ripplewatch.schema import SENSORS


def compute_delivery_quality(
    telemetry_df: DataFrame, devices_df: DataFrame
) -> DataFrame:
    """Count duplicate, late and invalid samples and sequence gaps per device in either table."""
    samples = _with_delivery_counts(
        Series.split(telemetry_df, ["device_id"])
    ).with_along(
        next_seq=SeriesAggregate("min", "seq", "later"),
        overtaken_at=SeriesAggregate("min", "ingest_id", "later"),
    )
    count_aggs = {
        "n_rows": "sum(n_deliveries)",
        "n_samples": "count(*)",
        "n_late": "count_if(overtaken_at < ingest_id)",
        "n_gaps": "count_if(next_seq - 1 > seq)",
        "n_missing": f"count_if({' OR '.join(f'{name} IS NULL' for name in SENSORS)})",
        "n_non_finite": f"count_if({' OR '.join(f'NOT {is_finite(name)}' for name in SENSORS)})",
        "n_no_clock": "count_if(sampled_at IS NULL)",
    }
    return (
        samples.rows.groupBy("device_id")
        .agg(*aliased_columns(**count_aggs, last_received_at="max(received_at)"))
        .join(
            derive(devices_df.select("device_id"), is_registered="true"),
            "device_id",
            "full",
        )
        .selectExpr(
            "device_id",
            "is_registered <=> true AS is_registered",
            *(f"coalesce({name}, 0) AS {name}" for name in count_aggs),
            "last_received_at",
        )
    )


def _with_delivery_counts(deliveries: Series) -> Series:
    """Keep each sample's first delivery, with ``n_deliveries`` and the latest ``received_at``."""
    first_aggs = {
        name: f"min_by({name}, ingest_id)"
        for name in ("ingest_id", "sampled_at", *SENSORS)
    }
    aggs = aliased_columns(
        **first_aggs, n_deliveries="count(*)", received_at="max(received_at)"
    )
    block_keys = deliveries.block_keys
    # Aggregating before the window shuffle only pays off when rows are heavily duplicated.
    if not deliveries.cuts.has_flood:
        deliveries = deliveries.apply(lambda df: df.repartition(*block_keys))
    return deliveries.apply(
        lambda df: df.groupBy(*block_keys, OVERLAP_COLUMN, "seq").agg(*aggs)
    )
