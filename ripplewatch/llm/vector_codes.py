"""Product quantization in integer arithmetic, compressing vectors to one byte per subvector.

Each subspace has a codebook of centroids, trained by k-means over all rows. Distances from the
subvectors to fixed pivots are computed once and materialized. Each iteration then needs only the
few pivot-to-centroid distances for :mod:`.laesa` to prune its search. An iteration shuffles only
per-task partial sums. These are integers, so the totals do not depend on the partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    expr,
    lit,
    size,
    struct,
)

from ripplewatch.functions.columns import aliased_columns
from ripplewatch.llm.laesa import (
    NearestResult,
    nearest_entries,
    pivot_distances,
    select_farthest_pivots,
)
from ripplewatch.llm.ragged import to_list_array, pack, unpack
from ripplewatch.llm.tasks import cache_per_worker, staging, make_struct_array
from ripplewatch.session import create_local_dataframe
from ripplewatch.sources.storage import materialize

MAX_ENTRIES = 256
MAX_DIMENSION = 8192
"""Limits the codebooks, which are sent to every task, to 16 MB."""

_ENCODED_SCHEMA = "code binary, error long, n_evaluations long"
_CODEBOOK_SCHEMA = (
    "part_no int, scale long, entries array<array<long>>, pivots array<array<long>>"
)
_IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
_MAX_ABS_COMPONENT = "array_max(transform(embedding, x -> abs(double(x))))"


def _to_subvector_array(lists: pa.Array, n_parts: int, dtype=np.int64) -> np.ndarray:
    """Convert equal-length lists to an array of shape (subspaces, rows, values)."""
    values = lists.flatten().to_numpy().reshape(len(lists), n_parts, -1)
    return np.ascontiguousarray(values.swapaxes(0, 1), dtype)


def _lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _validate_range(max_abs: float, dimension: int, scale: int) -> None:
    """Raise ``ValueError`` if components are large enough to overflow a squared distance."""
    limit = (math.isqrt(2**62 // dimension) // 2 - 1) / scale
    if max_abs > limit:
        raise ValueError(f"components beyond {limit:.3g} need a smaller scale")


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.where(f"size(embedding) = {dimension} AND {_IS_FINITE}")


def _to_integer_subvectors(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """Scale valid vectors to integer ``parts``, nesting the other columns in a ``row`` struct."""
    return _filter_valid_vectors(vectors, dimension).select(
        struct("*").dropFields("embedding").alias("row"),
        expr(f"transform(embedding, x -> int(floor(double(x) * {scale}))) AS parts"),
    )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids (``entries``) and ``pivots``, shaped (subspaces, points, components)."""

    entries: np.ndarray
    pivots: np.ndarray
    scale: int

    def assign(
        self, subvectors: np.ndarray, pivot_dists: np.ndarray
    ) -> list[NearestResult]:
        """Find the nearest centroids in each subspace."""
        centroid_pivot_dists = map(pivot_distances, self.entries, self.pivots)
        return list(
            map(
                nearest_entries,
                subvectors,
                pivot_dists,
                self.entries,
                centroid_pivot_dists,
            )
        )

    def shipped(self, spark: SparkSession):
        return cache_per_worker(spark, Codebooks, self.entries, self.pivots, self.scale)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per subspace. Store it with the codes, as decoding them requires it."""
        codebooks = enumerate(zip(self.entries.tolist(), self.pivots.tolist()))
        return create_local_dataframe(
            spark,
            ((i, self.scale, *codebook) for i, codebook in codebooks),
            _CODEBOOK_SCHEMA,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        rows = table.orderBy("part_no").take(MAX_DIMENSION)
        if not rows or [row.part_no for row in rows] != list(range(len(rows))):
            raise ValueError("the table does not hold one codebook for each part")
        centroids, pivots = zip(*((row.entries, row.pivots) for row in rows))
        return cls(
            np.array(centroids, np.int64), np.array(pivots, np.int64), rows[0].scale
        )

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new rows with these codebooks, without shuffling the vectors.

        The output schema, filtering and validation match :meth:`ProductQuantizer.compress`.
        Only vectors of the codebooks' dimension are encoded; empty codebooks produce no rows.
        """
        spark = vectors.sparkSession
        dimension = self.entries[:, :1].size
        points = _to_integer_subvectors(vectors, dimension, self.scale)
        if not dimension:
            return _flatten_encoded_rows(
                points.limit(0), lit(None).cast(f"struct<{_ENCODED_SCHEMA}>")
            )
        (max_abs,) = (
            _filter_valid_vectors(vectors, dimension)
            .selectExpr(f"max({_MAX_ABS_COMPONENT})")
            .first()
        )
        _validate_range(max_abs or 0, dimension, self.scale)
        points = points.withColumn("to_pivots", _pivot_distances(spark, self))
        return _flatten_encoded_rows(points, _encode_subvectors(spark, self))

    def decode(self, spark: SparkSession, code: Column | str) -> Column:
        """Reconstruct vectors from codes, in the original units. Codes must not be null."""
        get_codebooks = self.shipped(spark)

        def decode(codes: pa.Array) -> pa.Array:
            centroids = get_codebooks().entries
            indexes = unpack(codes.cast(pa.binary()))[0].reshape(
                len(codes), len(centroids)
            )
            scaled_vectors = centroids[np.arange(len(centroids)), indexes].reshape(
                len(codes), -1
            )
            # Add back the half quantization step that flooring loses on average.
            return _lists((scaled_vectors + 0.5) / get_codebooks().scale)

        return arrow_udf(decode, "array<double>")(code)


@dataclass(frozen=True)
class ProductQuantizer:
    """Quantizes vectors as ``n_parts`` equal-length subvectors of ``floor(scale * x)`` values."""

    n_parts: int = 4
    n_entries: int = MAX_ENTRIES
    n_rounds: int = 4
    scale: int = 1024
    n_pivots: int = 32

    def __post_init__(self):
        if not 1 <= self.n_entries <= MAX_ENTRIES:
            raise ValueError(f"a codebook has 1 to {MAX_ENTRIES} entries")
        if min(self.n_parts, self.n_pivots, self.scale) < 1:
            raise ValueError("n_parts, n_pivots and scale must be positive")

    def compress(self, vectors: DataFrame) -> tuple[DataFrame, Codebooks]:
        """Train codebooks on all rows of ``vec_id`` and ``embedding``, and encode those rows.

        The materialized result replaces ``embedding`` with ``code``, ``error`` (the squared integer
        reconstruction error) and ``n_evaluations`` (the number of centroid distances computed).
        Other columns are preserved unless they have one of those names.

        Centroids are initialized from the rows with the smallest ids, with nulls last and ties
        broken by vector. Each iteration assigns subvectors to their nearest centroid (the lower
        index on ties) and updates each centroid to the floored mean of its cluster. Centroids of
        empty clusters are unchanged. Duplicate rows are counted every time they occur.

        Null vectors and vectors with a null or non-finite component are dropped, as are vectors
        whose length is not the most common positive multiple of ``n_parts``. If none remain, the
        result and codebooks are empty. Values whose distances would overflow raise ``ValueError``.
        """
        spark = vectors.sparkSession
        dimension = self._dimension(vectors.where(_IS_FINITE))
        if not dimension:
            empty = np.empty((self.n_parts, 0, 0), np.int64)
            codebooks = Codebooks(empty, empty, self.scale)
            return codebooks.encode(vectors), codebooks

        points = _to_integer_subvectors(vectors, dimension, self.scale)
        codebooks = self._first_codebooks(points)
        with staging(spark) as persist_output:
            points = materialize(
                points.withColumn("to_pivots", _pivot_distances(spark, codebooks))
            )
            for _ in range(self.n_rounds):
                codebooks = _run_kmeans_iteration(codebooks, points)
            return (
                persist_output(
                    _flatten_encoded_rows(points, _encode_subvectors(spark, codebooks))
                ),
                codebooks,
            )

    def _dimension(self, vectors: DataFrame) -> int:
        most_common = (
            vectors.groupBy(size("embedding").alias("dimension"))
            .agg(
                *aliased_columns(
                    n_rows="count(*)", largest=f"max({_MAX_ABS_COMPONENT})"
                )
            )
            .where(f"dimension > 0 AND dimension % {self.n_parts} = 0")
            .orderBy(desc("n_rows"), "dimension")
            .first()
        )
        if most_common is None:
            return 0
        if most_common.dimension > MAX_DIMENSION:
            raise ValueError(f"a vector may have {MAX_DIMENSION} components")
        _validate_range(most_common.largest, most_common.dimension, self.scale)
        return most_common.dimension

    def _first_codebooks(self, points: DataFrame) -> Codebooks:
        seed_points = points.orderBy(asc_nulls_last("row.vec_id"), "parts").limit(
            self.n_entries
        )
        centroids = _to_subvector_array(
            seed_points.select("parts").toArrow()["parts"].combine_chunks(),
            self.n_parts,
        )
        pivots = np.stack(
            [select_farthest_pivots(codebook, self.n_pivots) for codebook in centroids]
        )
        return Codebooks(centroids, pivots, self.scale)


def _pivot_distances(spark: SparkSession, codebooks: Codebooks) -> Column:
    get_codebooks = codebooks.shipped(spark)

    def compute_distances(vectors: pa.Array) -> pa.Array:
        pivots = get_codebooks().pivots
        return _lists(
            np.hstack(
                list(
                    map(
                        pivot_distances,
                        _to_subvector_array(vectors, len(pivots)),
                        pivots,
                    )
                )
            )
        )

    return arrow_udf(compute_distances, "array<float>")("parts")


def _run_kmeans_iteration(codebooks: Codebooks, points: DataFrame) -> Codebooks:
    """Run one k-means iteration and return the updated codebooks."""
    get_codebooks = codebooks.shipped(points.sparkSession)
    n_parts, n_centroids, subvector_dim = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Per centroid: the component sums of its assigned subvectors, followed by their count.
        totals = np.zeros((n_parts, n_centroids, subvector_dim + 1), np.int64)
        for batch in batches:
            subvectors = _to_subvector_array(batch["parts"], n_parts)
            assignments = get_codebooks().assign(
                subvectors, _to_subvector_array(batch["to_pivots"], n_parts, np.float32)
            )
            for sums, subspace_vectors, nearest in zip(totals, subvectors, assignments):
                np.add.at(sums[:, :-1], nearest.index, subspace_vectors)
                sums[:, -1] += np.bincount(nearest.index, minlength=n_centroids)
        flat_indexes = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indexes, "total": totals.ravel()[flat_indexes]}
        )

    partial_sums = points.select("parts", "to_pivots").mapInArrow(
        aggregate_partition, "cell long, total long"
    )
    flat_indexes, sums = partial_sums.groupBy("cell").sum("total").toArrow().columns
    totals = np.zeros((n_parts, n_centroids, subvector_dim + 1), np.int64)
    totals.flat[flat_indexes.to_numpy()] = sums.to_numpy()
    counts = totals[..., -1:]
    means = totals[..., :-1] // np.maximum(counts, 1)
    return replace(codebooks, entries=np.where(counts > 0, means, codebooks.entries))


def _encode_subvectors(spark: SparkSession, codebooks: Codebooks) -> Column:
    get_codebooks = codebooks.shipped(spark)
    n_parts = len(codebooks.entries)

    def encode(vectors: pa.Array, pivot_dists: pa.Array) -> pa.Array:
        assignments = get_codebooks().assign(
            _to_subvector_array(vectors, n_parts),
            _to_subvector_array(pivot_dists, n_parts, np.float32),
        )
        indexes, squared_dists, n_evaluations = map(np.column_stack, zip(*assignments))
        return make_struct_array(
            code=pack(
                indexes.astype(np.uint8).ravel(), np.arange(len(vectors) + 1) * n_parts
            ),
            error=squared_dists.sum(axis=1),
            n_evaluations=n_evaluations.sum(axis=1),
        )

    return arrow_udf(encode, _ENCODED_SCHEMA)("parts", "to_pivots")


def _flatten_encoded_rows(points: DataFrame, encoded_col: Column) -> DataFrame:
    encoded_df = points.select("row", encoded_col.alias("coded"))
    row_col = col("row")
    for name in encoded_df.schema["coded"].dataType.names:
        row_col = row_col.withField(name, col(f"coded.{name}"))
    return encoded_df.select(row_col.alias("row")).select("row.*")
