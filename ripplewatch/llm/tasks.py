"""Helpers to run Arrow and NumPy code in Spark tasks with bounded memory and stage the results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from ripplewatch.llm.ragged import slices
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.sources.storage import materialize, scratch_tables

T = TypeVar("T")

# Intermediate arrays use tens of bytes per byte of text, so tasks process chunks of this size.
CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 8_000_000

_MAX_PARTITIONS_PER_TASK = 8
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    Several copies of each batch are held off-heap, and Spark's default is sized for numeric data.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def text_or_empty(column: Column | str) -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def iter_chunks(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, values)`` chunks of about ``chunk_bytes`` from a string or binary array."""
    is_string = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    for rows in slices(pc.binary_length(values).to_numpy(), chunk_bytes):
        yield rows, values[rows].cast(pa.string() if is_string else pa.binary())
    # Workers are reused across tasks, and both allocators would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null string or binary column, one chunk at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, chunk in iter_chunks(batch, chunk_bytes):
                yield func(chunk)

    return arrow_udf(process_batches, return_type)(column)


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame of narrow rows to one partition per core.

    The session's shuffle partition count is tuned for full texts. For IDs and counts, the overhead
    of that many tasks and files dominates. Each task still processes one shuffle partition at a
    time, and only a few in total, because a cluster that is still scaling up has very few cores.
    """
    spark = df.sparkSession
    min_partitions = get_shuffle_partitions(spark) // _MAX_PARTITIONS_PER_TASK
    return df.coalesce(max(min_partitions, spark.sparkContext.defaultParallelism))


def materialize_narrow(df: DataFrame) -> DataFrame:
    return materialize(coalesce_to_cores(df))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like :func:`scratch_tables`, but also delete each step's shuffle files once it is materialized.

    If left to garbage collection, a long job's shuffle files grow to several times the corpus size.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_tables(spark) as keep_result:
            yield keep_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
