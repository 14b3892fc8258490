"""Word shingling of documents, with a lossless prefilter for sets that have no near-duplicate."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    struct,
)

from ripplewatch.llm.documents import DOC_KEY, with_doc_key, join_decisions
from ripplewatch.llm.ragged import to_list_array, lengths_to_bounds, concat_ranges
from ripplewatch.llm.tasks import (
    apply_in_chunks,
    coalesce_to_cores,
    staging,
    materialize_narrow,
    make_struct_array,
)
from ripplewatch.llm.words import Words, window_hashes
from ripplewatch.sources.storage import materialize

# Extra percentage of the hash space the prefilter samples, beyond the allowed unique-shingle share.
_SCREEN_MARGIN_PERCENT = 6


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array plus offsets.

    Only ASCII letters are lowercased. A non-empty text with fewer than ``width`` words produces
    a single shingle.
    """
    words = Words.split(pc.ascii_lower(texts))
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    counts = np.maximum(words.counts + pad_lengths - width + 1, 0)
    starts = concat_ranges(lengths_to_bounds(words.counts + pad_lengths)[:-1], counts)
    shingles = window_hashes(padded, width)[starts].view(np.int64)
    bounds = lengths_to_bounds(counts)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], lengths_to_bounds(is_first[:-1])[bounds]


def _compute_shingle_profiles(texts: pa.Array, width: int, sample_pct: int) -> pa.Array:
    shingles, bounds = shingle_sets(texts, width)
    sets = np.split(shingles, bounds[1:-1])
    is_sampled = shingles <= (2**64 - 1) * sample_pct // 100 - 2**63
    return make_struct_array(
        digest=pa.array(
            [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()
        ),
        n_shingles=np.diff(bounds),
        screened=to_list_array(
            shingles[is_sampled], lengths_to_bounds(is_sampled)[bounds]
        ),
    )


@dataclass(frozen=True)
class ShingledCorpus:
    """A shingled corpus, stored as three materialized tables.

    ``rows`` holds each input row's key, ``doc_id``, ``n_shingles`` and shingle set ``digest``
    (null for an empty set). ``classes`` holds one ``node`` id per digest, with ``n_rows`` and the
    key and id of its ``first`` row. ``sets`` holds the ``shingles`` of the candidate nodes.
    """

    rows: DataFrame
    classes: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, width: int, threshold_pct: int) -> "ShingledCorpus":
        """Shingle all texts, deduplicate identical sets, and prune sets that cannot match.

        A set cannot reach ``threshold_pct`` similarity with any other if more than
        ``100 - threshold_pct`` percent of its shingles are unique to it. For most texts, a fixed
        range of the hash space already contains that many, so only that range is counted. Sets
        that this sample cannot rule out remain candidates.
        """
        sample_pct = min(100, 100 - threshold_pct + _SCREEN_MARGIN_PERCENT)
        profile = apply_in_chunks(
            lambda texts: _compute_shingle_profiles(texts, width, sample_pct),
            "digest binary, n_shingles long, screened array<long>",
            col("text"),
        )
        with staging(docs.sparkSession) as persist:
            profiles = materialize(
                with_doc_key(docs)
                .select(*DOC_KEY, "doc.doc_id", profile.alias("profile"))
                .select(*DOC_KEY, "doc_id", "profile.*")
                .withColumn("row_no", monotonically_increasing_id())
            )
            rows = persist(profiles.drop("screened"))
            by_digest = profiles.where("digest IS NOT NULL").groupBy(
                "digest", "n_shingles"
            )
            node = F.min("row_no").alias("node")
            first_row = F.min(struct(*DOC_KEY, "doc_id")).alias("first")
            classes = persist(
                coalesce_to_cores(
                    by_digest.agg(node, first_row, count("*").alias("n_rows"))
                )
            )
            unique_shingle_counts = (
                by_digest.agg(node, first("screened").alias("screened"))
                .select("node", explode("screened").alias("shingle"))
                .groupBy("shingle")
                .agg(F.min("node").alias("node"), count("*").alias("n_sets"))
                .where("n_sets = 1")
                .groupBy("node")
                .count()
            )
            candidates = materialize_narrow(
                classes.join(unique_shingle_counts, "node", "left")
                .where(
                    f"100 * (n_shingles - coalesce(count, 0)) >= {threshold_pct} * n_shingles"
                )
                .select("node", *(f"first.{name}" for name in DOC_KEY))
            )
            shingles = apply_in_chunks(
                lambda texts: to_list_array(*shingle_sets(texts, width)),
                "array<long>",
                col("text"),
            )
            texts = join_decisions(docs, candidates, "inner").select("node", "text")
            sets = persist(
                texts.dropDuplicates(["node"]).select(
                    "node", shingles.alias("shingles")
                )
            )
        return cls(rows, classes, sets)
