"""Approximate nearest neighbour search by Euclidean distance, using a sharded HNSW index.

Vectors are hash-partitioned by id, so clusters and duplicates cannot skew shard sizes. The index
is a table with one row of flat arrays per shard. Queries are grouped into blocks, each block is
searched against every shard, and the results are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, pmod, size, xxhash64

from ripplewatch.llm.hnsw import NO_NODE, Graph
from ripplewatch.llm.ragged import to_list_array, lengths_to_bounds, concat_ranges
from ripplewatch.llm.tasks import staging
from ripplewatch.llm.words import mix64
from ripplewatch.operators.joins import lookup_join
from ripplewatch.operators.ordering import get_top_n_per_key
from ripplewatch.session import get_shuffle_partitions
from ripplewatch.sources.storage import materialize

SHARD_ROWS = 8192
SEARCH_BEAM_WIDTH = 160

_INDEX_SCHEMA = (
    "dimension int, shard long, degree int, vectors array<double>, neighbors array<int>, "
    "id_bounds array<long>, ids array<long>"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Drop invalid rows, keep one ``embedding`` per ``vec_id`` and add its ``dimension``."""
    return (
        df.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding")
        .where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .where("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimension", size("embedding"))
    )


def _assign_partitions(
    df: DataFrame, part_col: str, rows_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows with a partition id in ``part_col``, and ``n_parts`` per dimension."""
    df = materialize(_filter_valid_embeddings(df))
    n_parts = ceil(count("*") / rows_per_part).alias("n_parts")
    part_counts = materialize(df.groupBy("dimension").agg(n_parts))
    df = lookup_join(df, part_counts, ["dimension"], ["vec_id"])
    return (
        df.withColumn(part_col, pmod(xxhash64("vec_id"), "n_parts")).drop("n_parts"),
        part_counts,
    )


def _replicate_across_partitions(
    part_col: str, df: DataFrame, part_counts: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row once per partition of its dimension."""
    df = lookup_join(df, part_counts, ["dimension"], [salt_col])
    return df.withColumn(part_col, expr("explode(sequence(0L, n_parts - 1))")).drop(
        "n_parts"
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _build_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build one shard's graph. Duplicate vectors share a node, with their ids sorted ascending."""
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    unique_vectors, first_indices, inverse_indices = np.unique(
        _to_embedding_matrix(table), axis=0, return_index=True, return_inverse=True
    )
    insertion_order = np.argsort(mix64(ids[first_indices].view(np.uint64)))
    nodes = np.argsort(insertion_order)[inverse_indices.ravel()]
    graph = Graph.build(unique_vectors[insertion_order], degree, beam)
    arrays = {
        "vectors": graph.vectors.ravel(),
        "neighbors": graph.flat(),
        "id_bounds": lengths_to_bounds(np.bincount(nodes)),
        "ids": ids[np.argsort(nodes, kind="stable")],
    }
    return pa.table(
        {"dimension": table["dimension"][:1], "shard": table["shard"][:1]}
        | {"degree": pa.array([degree], pa.int32())}
        | {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int
) -> Iterator[pa.RecordBatch]:
    vectors, neighbors, id_bounds, ids = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbors", "id_bounds", "ids")
    )
    vectors = vectors.reshape(len(id_bounds) - 1, -1)
    graph = Graph.from_flat(vectors, shard["degree"][0].as_py(), neighbors)
    for start in range(0, len(block), graph.wave_size):
        batch = block.slice(start, graph.wave_size)
        nodes, distances = graph.search(_to_embedding_matrix(batch), max(beam, k + 1))
        # Keep k + 1 candidates because the query may match itself, plus any ties with the last one.
        query_idx, rank_idx = np.nonzero(
            (nodes != NO_NODE) & (distances <= distances[:, k, None])
        )
        nodes = nodes[query_idx, rank_idx]
        scores = np.sqrt(distances[query_idx, rank_idx])
        n_ids = np.minimum(np.diff(id_bounds)[nodes], k + 1)
        query_ids = np.repeat(batch["vec_id"].to_numpy()[query_idx], n_ids)
        neighbor_ids = ids[concat_ranges(id_bounds[nodes], n_ids)]
        matches = pa.record_batch(
            [query_ids, neighbor_ids, np.repeat(scores, n_ids)], _MATCH_SCHEMA
        )
        yield matches.filter(query_ids != neighbor_ids)


@dataclass(frozen=True)
class HnswIndex:
    """A sharded HNSW index over ``vec_id`` and ``embedding``; other columns are ignored.

    Both indexing and search skip rows whose id is null, or whose vector is null, empty, all zeros
    or has a null or non-finite component. Rows are deduplicated by id, keeping the smallest
    vector. Only vectors of the same dimension are compared.
    Empty input produces an empty index, which returns no matches.
    ``shards`` is a regular DataFrame: write it to save the index, and read it back to load it.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        shard_rows: int = SHARD_ROWS,
        degree: int = 16,
        beam: int = 64,
    ) -> "HnswIndex":
        """Build the index, linking each new node to ``degree`` of its ``beam`` nearest candidates."""
        if degree < 2:
            raise ValueError("degree must be at least 2")
        spark = df.sparkSession
        with staging(spark) as persist:
            partitioned, _ = _assign_partitions(df, "shard", shard_rows)
            shards = (
                partitioned.repartition(
                    get_shuffle_partitions(spark), "dimension", "shard"
                )
                .groupBy("dimension", "shard")
                .applyInArrow(
                    lambda shard: _build_shard(shard, degree, beam), _INDEX_SCHEMA
                )
            )
            return cls(persist(shards))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = SEARCH_BEAM_WIDTH,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact distance in double precision. Ties are broken by the smaller id, and
        matches with the query's own id are excluded. A larger ``beam`` trades speed for recall.
        """

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            matches = _search_shard(shard, block, k, beam) if len(shard) else []
            return pa.Table.from_batches(matches, _MATCH_SCHEMA)

        blocks, n_blocks = _assign_partitions(queries, "block", block_rows)
        n_shards = self.shards.groupBy("dimension").agg(
            (F.max("shard") + 1).alias("n_parts")
        )
        cogroup_keys = ("dimension", "shard", "block")
        n_partitions = get_shuffle_partitions(queries.sparkSession)
        shards, blocks = (
            side.repartition(n_partitions, *cogroup_keys).groupBy(*cogroup_keys)
            for side in (
                _replicate_across_partitions("block", self.shards, n_blocks, "shard"),
                _replicate_across_partitions("shard", blocks, n_shards, "vec_id"),
            )
        )
        matches = shards.cogroup(blocks).applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )
        nearest = get_top_n_per_key(matches, ["query_id"], "score, vec_id", k, "rank")
        return nearest.select("query_id", "rank", "vec_id", "score")
