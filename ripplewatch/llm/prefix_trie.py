"""A prefix trie over conversation turns, measuring shared prefixes and deduplication savings.

Turns are reduced to digests and word counts map-side, so no text is shuffled. Conversations are
then range-partitioned by path into shards, and every task receives the shard boundaries as a
:class:`.trie_skeleton.Skeleton`. A single pass over the shards computes final metrics for all
non-skeleton nodes, and one small aggregation merges the partial metrics of the skeleton nodes.

Conversations are split into *segments* of a few thousand turns, so no task holds more than one
segment's worth of a conversation. Each later segment's path is prefixed with a digest of the
preceding ones, so it sorts into a separate subtree. These subtrees are built first, and their
totals are then propagated to the nodes they attach to.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    regexp_count,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.functions.numeric import double, unit_hash
from ripplewatch.llm.tasks import cache_per_worker, staging, text_or_empty
from ripplewatch.llm.trie_skeleton import TURN_BYTES, Segment, Skeleton
from ripplewatch.operators.ordering import TIE_BREAK
from ripplewatch.operators.series import LENGTH, POSITION, Series
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.sources.storage import materialize

SEGMENT_TURNS = 4096
SHARD_TURNS = 500_000
MAX_SHARDS = 2**16
MAX_SKELETON_NODES = 2**20
"""Splitters are truncated to fit this limit (about 20 MB); they remain valid range boundaries."""
SAMPLES_PER_SHARD = 16

_NODE_KEY = ["conv_id", "depth"]
_ROOT = f"unhex('{bytes(TURN_BYTES).hex()}')"
_METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("conv_id", "depth", "parent_conv_id", *_METRIC_COLUMNS, "n_words"),
            pa.int64(),
        ),
        "turn_key": pa.binary(),
        "node_no": pa.int32(),
        "parent_no": pa.int32(),
        "ends": pa.list_(pa.int64()),
    }
)
_NODES_PER_BATCH = 8192


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, keyed by ``conv_id`` and ``depth``.

    A node's *members* are the conversations with that prefix; ``conv_id`` is their smallest id.
    """

    shares: DataFrame
    """Materialized node metrics: one row per non-skeleton node and per (skeleton node, shard)."""

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        shard_turns: int = SHARD_TURNS,
        segment_turns: int = SEGMENT_TURNS,
    ) -> "PrefixTrie":
        """Build from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

        ``conv_ids`` may list additional conversations without turns, which end at the root. Rows
        with a null ``conv_id`` are dropped. A null role or text is treated as empty, and a null
        ``turn`` sorts first. Every row counts as a turn, including duplicates; ties on ``turn`` are
        broken by digest. Texts and conversations may have any length. With no conversations, the
        trie has no nodes, not even a root. ``shard_turns`` and ``segment_turns`` do not affect the
        result.
        """
        with staging(turns.sparkSession) as persist:
            segments = materialize(_segments(turns, conv_ids, segment_turns))
            if segments.where("below IS NOT NULL").count() == 0:
                return cls(
                    persist(
                        _compute_partial_nodes(
                            _prepend_origin(segments, _ROOT), shard_turns
                        )
                    )
                )
            segments = materialize(_with_start_nodes(segments))
            subtrees = cls(
                materialize(
                    _compute_partial_nodes(segments.where("depth > 0"), shard_turns)
                )
            )
            return cls(
                persist(
                    _compute_partial_nodes(
                        materialize(subtrees._carried_into(segments)), shard_turns
                    )
                )
            )

    def _carried_into(self, segments: DataFrame) -> DataFrame:
        """Populate each segment's ``below`` metrics from this forest of non-initial segments.

        Each subtree's totals are attributed to its member with the smallest id and propagated up
        through that conversation's earlier segments.
        """
        aggs = aliased_columns(
            conv_id="min(conv_id)", **{name: f"sum({name})" for name in _METRIC_COLUMNS}
        )
        roots = self.shares.where("turn_key IS NULL")
        roots = roots.groupBy(
            "depth", "node_no", expr("nvl2(node_no, NULL, conv_id)")
        ).agg(*aggs)
        chained = segments.where("depth > 0 OR below IS NOT NULL").select(*_NODE_KEY)
        bottom_up = "PARTITION BY conv_id ORDER BY depth DESC"
        over_deeper = (
            f"OVER ({bottom_up} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        totals_expr = f"""array(
            lag(n_children) OVER ({bottom_up}), sum(n_leaves) {over_deeper}, sum(saved_tokens) {over_deeper})"""
        chained = chained.join(roots, _NODE_KEY, "left").fillna(
            0, list(_METRIC_COLUMNS)
        )
        subtree_totals = chained.selectExpr(*_NODE_KEY, f"{totals_expr} AS carried")
        return derive(
            segments.join(subtree_totals, _NODE_KEY, "left"),
            below="nvl2(below, carried, NULL)",
        )

    @property
    def nodes(self) -> DataFrame:
        """One row per node, with its key, ``parent_conv_id`` and the following columns.

        ``n_convs``, ``n_children``
            The number of member conversations and child nodes.
        ``n_leaves``, ``saved_tokens``
            Subtree totals: the number of leaves, and the words of storage or computation saved
            by keeping each node's turn once for all of its members.
        ``ends_sha256``
            A fingerprint of the identical conversations that end at this node: the SHA-256 of
            their comma-separated ids in ascending order.
        ``n_words``, ``turn_key``
            The word count and digest of the node's last turn.
        """
        node_cols = ("depth", "n_words", "turn_key", "parent_no")
        aggs = aliased_columns(
            conv_id="min(conv_id)", **{name: f"sum({name})" for name in _METRIC_COLUMNS}
        )
        partial_nodes = self.shares.where("node_no IS NOT NULL")
        skeleton = partial_nodes.groupBy("node_no", *node_cols).agg(*aggs)
        parents = skeleton.selectExpr(
            "node_no AS parent_no", "conv_id AS skeleton_conv_id"
        )
        complete_nodes = self.shares.where("node_no IS NULL").withColumn(
            "ends_sha256", sha2(array_join(col("ends").cast("array<string>"), ","), 256)
        )
        return (
            skeleton.join(_compute_fingerprints(partial_nodes), "node_no", "left")
            .unionByName(complete_nodes, allowMissingColumns=True)
            # Drop the start nodes of later segments, which duplicate a node in the previous segment.
            .where("depth = 0 OR turn_key IS NOT NULL")
            .join(broadcast(parents), "parent_no", "left")
            .selectExpr(
                "conv_id",
                "depth",
                "coalesce(parent_conv_id, skeleton_conv_id) AS parent_conv_id",
                *_METRIC_COLUMNS,
                "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
                "n_words",
                "turn_key",
            )
        )

    @property
    def endings(self) -> DataFrame:
        """One row per conversation (``member_id``), with the key of its terminal node."""
        conv_id_expr = "IF(node_no IS NULL, conv_id, skeleton_conv_id) AS conv_id"
        partial_nodes = self.shares.where("node_no IS NOT NULL")
        skeleton_ids = partial_nodes.groupBy("node_no").agg(
            F.min("conv_id").alias("skeleton_conv_id")
        )
        joined = self.shares.join(broadcast(skeleton_ids), "node_no", "left")
        return joined.selectExpr("explode(ends) AS member_id", conv_id_expr, "depth")


def with_last_turn(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add each node's last ``role`` and ``text`` from the source turns (null for the root)."""
    texts = (
        _with_turn_key(turns).select("conv_id", "turn_key", "role", "text").distinct()
    )
    return nodes.join(texts, ["conv_id", "turn_key"], "left")


def _with_turn_key(turns: DataFrame) -> DataFrame:
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    normalized = turns.select(col("conv_id").cast("long"), "turn", role, text)
    digest = "unhex(sha2(concat(octet_length(role), ':', role, text), 256))"
    key = expr(f"substring({digest}, 1, {TURN_BYTES})")
    return normalized.where("conv_id IS NOT NULL").withColumn("turn_key", key)


def _segments(turns: DataFrame, conv_ids: DataFrame | None, size: int) -> DataFrame:
    """Return one row per :class:`Segment`, with a path of turn keys and no origin prefix yet."""
    n_words = regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).alias("n_words")
    steps = derive(
        _with_turn_key(turns).select("conv_id", "turn", "turn_key", n_words),
        tie=TIE_BREAK,
    )
    series = Series.split(materialize(steps), ["conv_id"], ["turn", "turn_key", "tie"])
    steps = series.with_along(place=POSITION, n_turns=LENGTH).rows.selectExpr(
        "conv_id",
        f"place - place % {size} AS depth",
        "n_turns",
        "(place, turn_key, n_words) step",
    )
    if conv_ids is not None:
        placeholders = conv_ids.selectExpr(
            "bigint(conv_id) AS conv_id", "0 AS depth", "0 AS n_turns"
        )
        steps = steps.unionByName(placeholders.dropna(), allowMissingColumns=True)
    aggs = aliased_columns(
        steps="sort_array(collect_list(step))", n_turns="max(n_turns)"
    )
    return (
        steps.groupBy(*_NODE_KEY)
        .agg(*aggs)
        .selectExpr(
            "unhex(array_join(transform(steps, step -> hex(step.turn_key)), '')) AS path",
            *_NODE_KEY,
            "steps.n_words AS n_words",
            "depth + size(steps) = n_turns AS is_last",
            f"IF(size(steps) = {size}, array(0L, 0L, 0L), NULL) AS below",
        )
    )


def _prepend_origin(segments: DataFrame, origin_expr: str) -> DataFrame:
    return derive(segments, path=f"concat({origin_expr}, path)")


def _with_start_nodes(segments: DataFrame) -> DataFrame:
    """Prefix each path with its start node, and add an empty segment after a full final one."""
    running_window = "OVER (PARTITION BY conv_id ORDER BY depth)"
    full_segments = segments.where("below IS NOT NULL").selectExpr(
        "conv_id",
        "depth + size(n_words) AS depth",
        "array(xxhash64(1, depth, path), xxhash64(2, depth, path)) AS hashes",
    )
    digest_halves = (
        f"lpad(hex(bit_xor(hashes[{i}]) {running_window}), 16, '0')" for i in (0, 1)
    )
    origins = full_segments.selectExpr(
        *_NODE_KEY, f"unhex(concat({', '.join(digest_halves)})) AS origin"
    )
    joined = derive(
        segments.join(origins, _NODE_KEY, "full"),
        path="coalesce(path, X'')",
        n_words="coalesce(n_words, array())",
        is_last="is_last <=> true",
    )
    return _prepend_origin(joined, f"coalesce(origin, {_ROOT})")


def _compute_partial_nodes(segments: DataFrame, shard_turns: int) -> DataFrame:
    """Range-partition and sort materialized segments, then traverse each shard to emit nodes."""
    splitters = _splitters(segments, shard_turns)
    get_skeleton = cache_per_worker(segments.sparkSession, Skeleton, splitters)

    def assign_shards(paths: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(
            map(get_skeleton().shard_of, paths.to_pylist(), ids.to_pylist()), pa.int32()
        )

    def traverse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_fields = attrgetter(*_PARTIAL_NODE_SCHEMA.names)
        for shard, rows in groupby(_rows(batches), itemgetter(0)):
            nodes = map(
                get_fields,
                get_skeleton().walk(shard, (Segment(*row[1:]) for row in rows)),
            )
            while node_batch := list(islice(nodes, _NODES_PER_BATCH)):
                yield pa.record_batch(list(zip(*node_batch)), _PARTIAL_NODE_SCHEMA)

    shard = arrow_udf(assign_shards, "int")("path", "conv_id").alias("shard")
    return (
        segments.select(shard, *Segment._fields)
        .repartitionById(len(splitters) + 1, "shard")
        .sortWithinPartitions("shard", "path", "conv_id")
        .mapInArrow(traverse_shards, from_arrow_schema(_PARTIAL_NODE_SCHEMA))
    )


def _splitters(segments: DataFrame, shard_turns: int) -> list[tuple[bytes, int]]:
    """Return range boundaries that split the segments into shards with similar turn counts.

    The boundaries come from a small sample, which affects only load balancing.
    """
    weight = "(size(n_words) + 1)"
    (total_weight,) = segments.selectExpr(f"coalesce(sum({weight}), 1)").first()
    target_shards = max(
        get_shuffle_partitions(segments.sparkSession),
        math.ceil(total_weight / shard_turns),
    )
    n_shards = min(target_shards, MAX_SHARDS)
    sample_rate = double(SAMPLES_PER_SHARD * n_shards / total_weight)
    path_prefix = (
        f"substring(path, 1, {MAX_SKELETON_NODES // n_shards * TURN_BYTES}) AS path"
    )
    tile = f"ntile({n_shards}) OVER (ORDER BY path, conv_id) AS tile"
    boundaries = (
        segments.where(f"{unit_hash('conv_id')} < {sample_rate} * {weight}")
        .selectExpr(path_prefix, "conv_id")
        .selectExpr("struct(path, conv_id) AS key", tile)
        .where("tile > 1")
        .groupBy("tile")
        .agg(F.min("key").alias("key"))
        .collect()
    )
    return sorted((bytes(key.path), key.conv_id) for _, key in boundaries)


def _compute_fingerprints(partial_nodes: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for skeleton nodes.

    Partial SHA-256 digests cannot be merged, so each shard emits its ids as one sorted run. The
    runs are streamed through the hash in order rather than collected in memory.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node_no, runs in groupby(_rows(batches), itemgetter(0)):
            hasher = hashlib.sha256(next(runs)[1].encode())
            for _, ids in runs:
                hasher.update(f",{ids}".encode())
            columns = [pa.array([node_no], pa.int32()), pa.array([hasher.hexdigest()])]
            yield pa.record_batch(columns, ["node_no", "ends_sha256"])

    return (
        partial_nodes.where("size(ends) > 0")
        .repartition("node_no")
        .sortWithinPartitions("node_no", col("ends")[0])
        .select(
            "node_no", array_join(col("ends").cast("array<string>"), ",").alias("ids")
        )
        .mapInArrow(hash_runs, "node_no int, ends_sha256 string")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
