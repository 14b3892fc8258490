"""Corpus processing jobs. Each applies one operator to a full table in the data directory.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality``;
``pages`` has ``page_id``, ``url`` and ``html``; ``embeddings`` has ``vec_id``, ``embedding`` and
``label``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
``tokenizer_dir`` is the directory of the vocabulary files and defaults to ``$TOKENIZER_DIR``.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from ripplewatch.llm import near_duplicates
from ripplewatch.llm.byte_bpe import ByteBpe
from ripplewatch.llm.documents import read_corpus_table
from ripplewatch.llm.language import fit_language_filters, predict_language
from ripplewatch.llm.neighbors import SEARCH_BEAM_WIDTH, SHARD_ROWS, HnswIndex
from ripplewatch.llm.packing import SEQUENCE_LENGTH, split_into_pieces, pack_pieces
from ripplewatch.llm.personal_data import BASE_KINDS, detect_personal_data
from ripplewatch.llm.prefix_trie import PrefixTrie
from ripplewatch.llm.quality import (
    MAX_TRAINING_DOCUMENTS,
    fit_quality_model,
    score_quality,
)
from ripplewatch.llm.ragged import TOKEN_ID_DTYPE
from ripplewatch.llm.sentence_dedup import remove_repeated_spans
from ripplewatch.llm.site_templates import extract_main_text
from ripplewatch.llm.suffix_dedup import (
    MIN_REPEAT_BYTES,
    RepeatFinder,
    remove_repeated_bytes,
)
from ripplewatch.llm.token_files import read_token_files, write_token_files
from ripplewatch.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from ripplewatch.llm.vector_codes import ProductQuantizer
from ripplewatch.llm.voronoi_join import VoronoiJoin
from ripplewatch.operators.joins import lookup_join
from ripplewatch.sources.storage import Folder, materialize, publish_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def _n_tokens(ids: str) -> Column:
    return expr(f"octet_length({ids}) DIV {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens")


def nearest_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    shard_rows: int = SHARD_ROWS,
    beam: int = SEARCH_BEAM_WIDTH,
) -> DataFrame:
    """Index all embeddings and run a k-NN search for each id that is a multiple of ``query_every``.

    Every query searches every shard, so set ``shard_rows`` as high as task memory allows.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    return HnswIndex.build(vectors, shard_rows).search(queries, k, beam)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return hashes of both results."""
    bpe = ByteBpe(spark, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.round_trip("text").alias("trip")).select(
        "doc_id",
        _n_tokens("trip.ids"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> DataFrame:
    """Train a quality model on the labeled documents and classify every document as keep or drop."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels, max_training_documents)
    scored = docs.select("doc_id", score_quality("text", model).alias("quality"))
    return scored.select("doc_id", "quality.*")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters on 80% of the documents and predict the language of every document.

    A checksum of the id selects the 20% that is ``held_out``. Null ids are excluded from training.
    """
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 5 = 0 AS held_out"
    )
    filters = fit_language_filters(docs.where("NOT held_out"))
    predictions = docs.withColumn("language", predict_language(spark, "text", filters))
    return predictions.select("doc_id", "held_out", "language.*")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document text by removing spans that occur earlier in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs, count_as="n_removed_sentences")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = PACKING_END_ID,
) -> DataFrame:
    """Plan sequence packing for all documents, returning each piece's position and checksum."""
    tokenizer = DocumentTokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id
    )
    tokenized = tokenizer.tokenize(read_corpus_table(spark, data_dir, "documents"))
    pieces = split_into_pieces(tokenized, sequence_length).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, sequence_length)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts for the four most common kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", detect_personal_data("text").alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing the site template and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the corpus as Arrow files of token ids, then read them back to checksum each document."""
    tokenizer = DocumentTokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id
    )
    folder = Folder.or_scratch(spark, output_dir) / "tokens"
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, folder
    )
    return read_token_files(folder).select(
        "doc_id", "start", _n_tokens("ids"), crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = near_duplicates.SHINGLE_WORDS,
    percent: int = VoronoiJoin.percent,
) -> DataFrame:
    """Cluster near-duplicate documents by word shingle overlap and return each one's group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, shingle_words, VoronoiJoin(percent)
    )


def repeated_byte_removal(
    spark: SparkSession, data_dir: str, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove long duplicate byte strings and summarize each document's removed and retained bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed_expr = "aggregate(removed, 0L, (n, span) -> n + span.end - span.start)"
    return remove_repeated_bytes(docs, RepeatFinder(min_bytes)).selectExpr(
        "doc_id",
        f"octet_length(kept) + {n_removed_expr} AS n_bytes",
        f"{n_removed_expr} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    n_parts: int = ProductQuantizer.n_parts,
    n_rounds: int = ProductQuantizer.n_rounds,
    output_dir: str | None = None,
) -> DataFrame:
    """Quantize each embedding to one byte per subvector and report the error per row and label.

    If ``output_dir`` is set, write a ``codebooks`` table there for decoding or encoding new rows.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", array("label").alias("label")
    )
    encoded, codebooks = ProductQuantizer(n_parts, n_rounds=n_rounds).compress(vectors)
    if output_dir:
        publish_table(codebooks.to_table(spark), Folder(spark, output_dir), "codebooks")
    # Labels are wrapped in arrays to make the join null-safe.
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return lookup_join(encoded, label_errors, ["label"], ["vec_id"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with its members and the words saved by sharing it."""
    return PrefixTrie.build(read_corpus_table(spark, data_dir, "conversations")).nodes
