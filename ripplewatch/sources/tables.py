"""Readers for input tables, each stored as ``<name>.parquet`` under a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.schema import get_table_schema, validate_schema

DELIVERY_KEYS = ("ingest_id", "device_id", "seq")


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``columns`` from a table, failing fast if any is missing or has the wrong type."""
    expected_schema = get_table_schema(table_name, columns)
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    validate_schema(df.schema, expected_schema, table_name)
    return df.selectExpr(*expected_schema.names)


def read_telemetry(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the raw telemetry deliveries, selecting the key columns and ``columns``."""
    return read_table(spark, data_dir, "telemetry", (*DELIVERY_KEYS, *columns))
