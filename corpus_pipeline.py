"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input schema: the ``documents`` columns plus any extra columns, regardless of
their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ripplewatch.llm.documents import read_corpus_table
from ripplewatch.llm.jobs import PACKING_END_ID, WORD_TOKENIZER
from ripplewatch.llm.language import fit_language_filters, filter_known_languages
from ripplewatch.llm.near_duplicates import drop_near_duplicates
from ripplewatch.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ripplewatch.llm.personal_data import mask_personal_data
from ripplewatch.llm.sentence_dedup import remove_repeated_spans
from ripplewatch.llm.tasks import staging, limit_arrow_batch_size
from ripplewatch.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path


def _with_recomputed_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages learned from the ``lang`` labels.

    Null texts and texts without letters are also dropped. If no row is labeled, only those are
    dropped.
    """
    limit_arrow_batch_size(spark)
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return filter_known_languages(docs, filters)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Null ids sort last, ties are broken by hash, and one of each set of duplicate rows is kept. Null
    texts and texts without words never count as duplicates, so all of them are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, then drop documents with no remaining text.

    Null and empty texts are therefore dropped. Rows with the same id, including duplicate rows, are
    not deduplicated against each other. Null ids sort last.
    """
    limit_arrow_batch_size(spark)
    return _with_recomputed_n_chars(remove_repeated_spans(docs).where("text != ''"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials with placeholders.

    Rows are processed independently and all are kept, including duplicates. Null texts stay null.
    """
    limit_arrow_batch_size(spark)
    return _with_recomputed_n_chars(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, with its token ids and documents.

    A null or empty text yields only the end token. Every row is packed regardless of its id,
    including duplicates. Long texts are split into pieces, and other columns are dropped.
    """
    limit_arrow_batch_size(spark)
    tokenizer = DocumentTokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    return assemble_sequences(pack_pieces(split_into_pieces(tokenizer.tokenize(docs))))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def _run_first_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages and materialize the result, freeing intermediate tables."""
    if n_stages == 0:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    with staging(spark) as materialize:
        return materialize(
            stage(spark, _run_first_stages(n_stages - 1, spark, sf_dir), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _run_first_stages(len(STAGES), spark, sf_dir)
