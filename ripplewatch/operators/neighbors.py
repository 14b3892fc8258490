"""Exact k-nearest-neighbor join for low-dimensional points.

Candidates are recursively partitioned into cells of equal row count, splitting each cell on its
highest-variance axis (a k-d tree: Friedman, Bentley and Finkel, 1977). The bounding boxes of each
level are stored as a table. A query first searches its nearest cell, which gives an upper bound on
the distance to its k-th neighbor, then only the other cells whose box is within that radius.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct
from pyspark.sql.types import DoubleType, StructType

from ripplewatch.functions.columns import derive, aliased_columns
from ripplewatch.operators.joins import SHARD_COLUMN, cogroup_in_shards, lookup_join
from ripplewatch.operators.ordering import get_top_n_per_key
from ripplewatch.operators.series import LENGTH, POSITION, Series
from ripplewatch.sources.storage import materialize

CELL_POINTS = 1024
MAX_FANOUT = 6
QUERIES_PER_TASK = 50_000
QUERIES_PER_STEP = 128


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    coordinate_cols: Sequence[str],
    k: int,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return the ``k`` candidates nearest to each query by Euclidean distance.

    ``coordinate_cols`` must be finite on both sides. The remaining columns must uniquely identify a
    row and are returned as the structs ``query`` and ``neighbor``, along with ``distance`` and a
    1-based ``neighbor_no``.
    """
    axes = list(coordinate_cols)

    def pack_ids(rows: DataFrame, name: str) -> DataFrame:
        id_cols = [column for column in rows.columns if column not in axes]
        return rows.select(struct(*id_cols).alias(name), *axes, expr("0L AS cell"))

    # Keep at most k duplicates of a point. More would only fill cells indistinguishable to a search.
    points = get_top_n_per_key(
        pack_ids(candidates, "neighbor"), axes, "neighbor", k, "copy_no"
    )
    index = _CellIndex.build(
        materialize(points.drop("copy_no")), axes, max(cell_points, 2 * k)
    )

    initial_matches = materialize(
        index.search(index.nearest_cell(pack_ids(queries, "query")), k)
    )
    search_radii = initial_matches.where("is_last").selectExpr(
        "query", *axes, "cell AS searched", "0L AS cell", "reach"
    )
    extra_matches = index.search(materialize(index.cells_within_reach(search_radii)), k)
    matches = initial_matches.unionByName(extra_matches).select(
        "query", "neighbor", "distance"
    )
    return get_top_n_per_key(matches, ["query"], "distance, neighbor", k, "neighbor_no")


@dataclass(frozen=True)
class _CellIndex:
    axes: list[str]
    points: DataFrame
    levels: list[DataFrame]
    """Tree levels, root first. Each maps a ``cell`` to the bounding boxes of its children."""

    @classmethod
    def build(
        cls, points: DataFrame, axes: list[str], cell_points: int
    ) -> "_CellIndex":
        n_cells = max(1, points.count() // cell_points)
        cells, levels = _cells(points, axes), []
        for levels_left in range(math.ceil(math.log(n_cells, MAX_FANOUT)), 0, -1):
            fanout = min(MAX_FANOUT, round(n_cells ** (1 / levels_left)))
            n_cells /= fanout
            points = _split_cells(points, cells, axes, fanout)
            cells = _cells(points, axes)
            children = cells.selectExpr(
                f"cell DIV {fanout} AS cell", "struct(*) AS box"
            )
            levels.append(
                children.groupBy("cell").agg(collect_list("box").alias("boxes"))
            )
        return cls(axes, points, levels)

    def _gap(self, box: str) -> str:
        """Return SQL for the minimum distance from a query to a bounding box."""
        gaps = (
            f"greatest({box}.low_{a} - {a}, {a} - {box}.high_{a}, 0D)"
            for a in self.axes
        )
        return f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)})"

    def _descend(self, queries: DataFrame, child_sql: str) -> DataFrame:
        for level in self.levels:
            with_boxes = lookup_join(queries, level, ["cell"], spread_by=["query"])
            queries = with_boxes.selectExpr(
                "* EXCEPT (cell, boxes)", f"{child_sql} AS cell"
            )
        return queries

    def nearest_cell(self, queries: DataFrame) -> DataFrame:
        distances = f"transform(boxes, box -> struct({self._gap('box')} AS gap, box.cell AS cell))"
        return self._descend(queries, f"array_min({distances}).cell")

    def cells_within_reach(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and unsearched cell within the search radius ``reach``."""
        in_radius = f"filter(boxes, box -> {self._gap('box')} < reach)"
        probes = self._descend(queries, f"explode({in_radius}.cell)").where(
            "cell != searched"
        )
        return probes.drop("searched", "reach")

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest points for each (query, cell) pair in ``probes``.

        ``is_last`` marks one row per pair. On that row, ``reach`` is an upper bound on the distance
        to the query's ``k`` nearest neighbors.
        """
        axes = self.axes

        def search_cell(queries: pa.Table, points: pa.Table) -> pa.Table:
            indices, distances = _find_k_nearest(
                _to_coordinate_matrix(queries, axes),
                _to_coordinate_matrix(points, axes),
                k,
            )
            n_found = indices.shape[1]
            matches = queries.drop_columns(SHARD_COLUMN).take(
                np.repeat(np.arange(len(queries)), n_found)
            )
            columns = {
                "neighbor": points["neighbor"].take(indices.ravel()),
                "distance": distances.ravel(),
                "is_last": np.tile(np.arange(n_found) == n_found - 1, len(queries)),
                "reach": (
                    distances.ravel()
                    if n_found == k
                    else np.full(distances.size, np.inf)
                ),
            }
            return pa.table(
                {**dict(zip(matches.column_names, matches.columns)), **columns}
            )

        schema = StructType([*probes.schema, self.points.schema["neighbor"]])
        schema.add("distance", DoubleType()).add("is_last", "boolean").add(
            "reach", DoubleType()
        )
        cogrouped = cogroup_in_shards(
            probes, self.points, ["cell"], ["query"], QUERIES_PER_TASK
        )
        return cogrouped.applyInArrow(search_cell, schema)


def _cells(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Compute each cell's bounding box and the index of its highest-variance axis."""
    bounds = {f"low_{a}": f"min({a})" for a in axes} | {
        f"high_{a}": f"max({a})" for a in axes
    }
    variances = f"array({', '.join(f'var_pop({axis})' for axis in axes)})"
    split_axis = f"array_position({variances}, array_max({variances})) - 1"
    return materialize(
        points.groupBy("cell").agg(*aliased_columns(**bounds, widest=split_axis))
    )


def _split_cells(
    points: DataFrame, cells: DataFrame, axes: Sequence[str], fanout: int
) -> DataFrame:
    """Split each cell on its highest-variance axis into ``fanout`` cells of equal row count."""
    joined = lookup_join(
        points, cells.select("cell", "widest"), ["cell"], spread_by=["neighbor"]
    )
    joined = derive(joined, along=f"array({', '.join(axes)})[widest]")
    series = Series.split(joined, ["cell"], ["along", *axes])
    ranked = series.with_along(position=POSITION, length=LENGTH).rows
    reassigned = derive(
        ranked, cell=f"cell * {fanout} + {fanout} * position DIV length"
    )
    return materialize(reassigned.select(*points.columns))


def _to_coordinate_matrix(rows: pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.array([rows[axis].to_numpy() for axis in axes])


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's nearest points, with the farthest last."""
    k = min(k, points.shape[1])
    indices = np.empty((queries.shape[1], k), np.intp)
    distances = np.empty(indices.shape)
    for start in range(0, len(indices) if k else 0, QUERIES_PER_STEP):
        batch = slice(start, start + QUERIES_PER_STEP)
        sq_distances = sum(
            np.square(q[batch, None] - p) for q, p in zip(queries, points)
        )
        indices[batch] = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        distances[batch] = np.sqrt(
            np.take_along_axis(sq_distances, indices[batch], axis=1)
        )
    return indices, distances
