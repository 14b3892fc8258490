"""Helpers for reading corpus tables and keying documents, regardless of ids or extra columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from ripplewatch.llm.tasks import text_or_empty, limit_arrow_batch_size
from ripplewatch.operators.joins import lookup_join

DOC_KEY = ("place", "text_hash")
_NULL_ID_SORT_KEY = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, first limiting the Arrow batch size for large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside its ``text`` (empty if null) and ``DOC_KEY``.

    ``place`` sorts documents by ``doc_id``, nulls last. Two rows share a key only if their id and
    text both match. Nesting prevents name collisions between input and intermediate columns.
    """
    return docs.select(
        struct("*").alias("doc"),
        text_or_empty("text").alias("text"),
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SORT_KEY)).alias("place"),
        xxhash64("text").alias("text_hash"),
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the output of :func:`with_doc_key` to a materialized table unique on ``DOC_KEY``."""
    return lookup_join(with_doc_key(docs), decisions, DOC_KEY, ["text_hash"], how)
