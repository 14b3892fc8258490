"""SparkSession configuration for the CLI, and helpers that work with any session."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FEW_ROWS_PER_CORE = 250_000

# Performance tuning only; no job depends on these settings for correctness.
RECOMMENDED_SETTINGS = {
    # Tree scoring has a fixed overhead per node and Arrow batch, so larger batches are cheaper.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "32768",
    # Streaming queries and daily loads repeatedly run the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "ripplewatch") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if higher."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(
    df: DataFrame, n_rows: int, partition_by: Sequence[str], min_task_rows: int
) -> DataFrame:
    """Repartition a small table before costly work, as Spark sizes by bytes and would use one core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_rows > n_cores * FEW_ROWS_PER_CORE:
        return df
    return df.repartition(min(n_cores, 1 + n_rows // min_task_rows), *partition_by)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame held in the JVM, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
