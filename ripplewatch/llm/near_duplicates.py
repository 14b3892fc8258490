"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set
contains its distinct ``shingle_size``-word n-grams, or its whole word sequence if it is shorter.
Null texts and texts without words have an empty set and match nothing. Each row is a separate
document, even if its id is duplicated; null ids sort last. Empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ripplewatch.llm.components import connected_components
from ripplewatch.llm.documents import DOC_KEY, join_decisions
from ripplewatch.llm.shingles import ShingledCorpus
from ripplewatch.llm.tasks import coalesce_to_cores, staging, materialize_narrow
from ripplewatch.llm.voronoi_join import VoronoiJoin
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.ordering import get_top_n_per_key

SHINGLE_WORDS = 5


def _assign_components(
    docs: DataFrame, shingle_size: int, join: VoronoiJoin
) -> DataFrame:
    """Return each row's key, id, shingle count and group ``leader`` (null for singletons)."""
    corpus = ShingledCorpus.of(docs, shingle_size, join.percent)
    components = connected_components(join.links(corpus.sets))
    classes = materialize_narrow(
        corpus.classes.join(components, "node", "left").selectExpr(
            "digest", "first", "n_rows", "coalesce(root, node) AS root"
        )
    )
    groups = materialize_narrow(
        classes.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("n_rows").alias("group_size"))
        .where("group_size > 1")
    )
    leaders = materialize_narrow(
        lookup_join(classes.select("digest", "root"), groups, ["root"], ["digest"])
    )
    return lookup_join(corpus.rows, leaders, ["digest"], ["row_no"], "left")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    join: VoronoiJoin = VoronoiJoin(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    """
    with staging(docs.sparkSession) as persist:
        return persist(
            _assign_components(docs, shingle_size, join).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(leader.doc_id, doc_id) AS component_id",
                "coalesce(group_size, 1) AS group_size",
            )
        )


def near_duplicate_pairs(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    join: VoronoiJoin = VoronoiJoin(),
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as ``doc_id`` and ``other_id``.

    Each set is represented by its first document. A group of n near-duplicates can produce
    O(n^2) pairs; :func:`near_duplicate_groups` avoids enumerating them.
    """
    with staging(docs.sparkSession) as persist:
        corpus = ShingledCorpus.of(docs, shingle_size, join.percent)
        edges = replace(join, all_links=True).links(corpus.sets)
        for side, other_side in ("ab", "ba"):
            ids = corpus.classes.selectExpr(f"node AS {side}", f"first AS first_{side}")
            edges = lookup_join(edges, ids, [side], [other_side])
        return persist(
            edges.selectExpr(
                "least(first_a, first_b).doc_id AS doc_id",
                "greatest(first_a, first_b).doc_id AS other_id",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    join: VoronoiJoin = VoronoiJoin(),
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, preserving all columns.

    Ties are broken by text hash and then by full-row hash. Identical rows are reduced to one.
    """
    with staging(docs.sparkSession) as persist:
        is_leader = " AND ".join(f"{name} = leader.{name}" for name in DOC_KEY)
        grouped = _assign_components(docs, shingle_size, join).where(
            "leader IS NOT NULL"
        )
        key_counts = grouped.groupBy(
            *DOC_KEY, expr(is_leader).alias("is_leader")
        ).count()
        decisions = persist(
            coalesce_to_cores(
                key_counts.where("NOT is_leader OR count > 1").drop("count")
            )
        )
    flagged = join_decisions(docs, decisions)
    deduplicated = flagged.where("is_leader IS NULL").select("doc")
    if decisions.where("is_leader").count():
        leaders = get_top_n_per_key(
            flagged.where("is_leader"), DOC_KEY, "xxhash64(string(doc))", 1, "copy_no"
        )
        deduplicated = deduplicated.union(leaders.select("doc"))
    return deduplicated.select("doc.*")
