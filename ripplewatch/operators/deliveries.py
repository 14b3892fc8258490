"""Deduplicate raw deliveries to one row per sample, and replace invalid readings with null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ripplewatch.functions.columns import aliased_columns
from ripplewatch.functions.numeric import finite_or_null

SAMPLE_KEYS = ("device_id", "seq")


def clean_readings(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return rows.selectExpr(
        *(
            (
                f"{finite_or_null(f'`{name}`')} AS `{name}`"
                if data_type == "double"
                else f"`{name}`"
            )
            for name, data_type in rows.dtypes
        )
    )


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` for each key. It must be unique within a key.

    Without ``order_by``, duplicates must be identical rows. Duplicates are combined map-side, so a
    row is shuffled at most once per input partition, however many times it was resent.
    """
    if order_by is None:
        return rows.dropDuplicates(list(keys))
    agg_exprs = {
        name: f"min_by({name}, {order_by})" for name in rows.columns if name not in keys
    }
    return rows.groupBy(*keys).agg(*aliased_columns(**agg_exprs))


def deduplicate_telemetry(telemetry_df: DataFrame) -> DataFrame:
    """Keep the first delivery of each sample and clean its readings."""
    return clean_readings(deduplicate(telemetry_df, SAMPLE_KEYS, "ingest_id"))
