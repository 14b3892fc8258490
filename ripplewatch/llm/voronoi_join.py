"""An exact set similarity self-join under the Jaccard distance metric.

Pivots partition the sets into Voronoi regions. Each set is assigned to one home region and is
replicated to others where the triangle inequality cannot rule out a match. Oversized regions are
split recursively with new pivots, then sets are compared exactly within each region. See Jacox and
Samet, "Metric Space Similarity Joins" (2008), and Das Sarma, He and Chaudhuri, "ClusterJoin"
(2014).

Unrelated texts are all at distance 1 from each other. A few random pivots would therefore be
equidistant from nearly every set, and their windows would cover the whole corpus. The first level
instead uses one pivot per cluster, and computes a set's distance only to pivots whose regions
share rare shingles with it, since no other region can contain a match.

Finding connected components does not require comparing all pairs in a dense region. Sets that
match the pivot are already connected through it and are marked *settled*. Only unsettled sets are
compared with the rest of the region.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    mode,
    size,
    sort_array,
    struct,
    when,
)

from ripplewatch.llm.set_tiles import find_links_in_tile
from ripplewatch.llm.tasks import staging, materialize_narrow
from ripplewatch.operators.joins import lookup_join, salted_join, tiled_join
from ripplewatch.operators.ordering import get_top_n_per_key
from ripplewatch.sources.storage import materialize

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Regions:
    """Materialized set-to-region assignments (``seats``) and ``sizes`` of regions left to join."""

    seats: DataFrame
    sizes: DataFrame


@dataclass(frozen=True)
class VoronoiJoin:
    """Links pairs of sets whose Jaccard similarity is at least ``percent`` percent.

    With ``all_links``, every link is returned once; otherwise the result only preserves the
    connected components. The other settings affect performance, not correctness. Each task compares
    two blocks of about ``tile_sets`` sets or ``tile_shingles`` shingles. A region with more than
    ``leaf_tiles`` blocks of unsettled sets is split using ``n_pivots`` pivots, provided that this
    at least halves its comparisons.
    """

    percent: int = 80
    all_links: bool = False
    n_pivots: int = 16
    tile_sets: int = 256
    tile_shingles: int = 500_000
    leaf_tiles: int = 4

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def _reach(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.percent / 100 + _ROUNDING_TOLERANCE

    def links(self, sets: DataFrame) -> DataFrame:
        """Return linked node pairs with ``a`` < ``b``.

        ``sets`` must be materialized, with a unique ``node`` and distinct ``shingles`` per row.
        """
        with staging(sets.sparkSession) as persist_output:
            pairs = reduce(DataFrame.union, self._join(self._first_regions(sets)))
            ordered_pairs = pairs.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).where("a < b")
            return persist_output(
                ordered_pairs.distinct() if self.all_links else ordered_pairs
            )

    def _homes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's home ``region`` and its ``probes`` for prefix filtering.

        Each shared shingle votes for the smallest node id containing it, and a set is assigned to
        the region with the most votes. Probes are the set's rarest shingles, excluding those unique
        to it, and there are enough that any match must share one. ``centrality`` is the number of
        its shingles that are widely shared minus the number that are not.
        """
        node_shingles = sets.selectExpr(
            "node", "size(shingles) AS n", "explode(shingles) AS shingle"
        )
        with staging(sets.sparkSession) as persist_output:
            shared_shingles = materialize(
                node_shingles.groupBy("shingle")
                .agg(count("*").alias("count"), F.min("node").alias("vote"))
                .where("count > 1")
            )
            n_probes = f"size(rarest) - int(({self.percent}L * n + 99) DIV 100) + 1"
            n_frequent = "size(filter(rarest, s -> 2 * s.count > rarest[size(rarest) DIV 2].count))"
            return persist_output(
                salted_join(
                    node_shingles,
                    shared_shingles,
                    ["shingle"],
                    ["node"],
                    loads=shared_shingles,
                )
                .repartition("node")
                .groupBy("node", "n")
                .agg(
                    mode("vote", deterministic=True).alias("region"),
                    sort_array(collect_list(struct("count", "shingle"))).alias(
                        "rarest"
                    ),
                )
                .where(f"{n_probes} > 0")
                .selectExpr(
                    "node",
                    "region",
                    f"2 * {n_frequent} - n AS centrality",
                    f"slice(rarest.shingle, 1, {n_probes}) AS probes",
                )
            )

    def _visits(self, home_assignments: DataFrame) -> DataFrame:
        """Replicate sets that share a probe across regions, from the region with fewer of them."""
        probes = home_assignments.select(
            "node", "region", explode("probes").alias("shingle")
        )
        probe_counts = materialize_narrow(probes.groupBy("shingle", "region").count())
        target_counts = probe_counts.selectExpr(
            "shingle", "region AS host", "count AS host_count"
        )
        region_pairs = materialize_narrow(
            tiled_join(probe_counts, target_counts, ["shingle"])
            .where("count < host_count OR (count = host_count AND region > host)")
            .select("shingle", "region", "host")
        )
        replicas = lookup_join(probes, region_pairs, ["shingle", "region"], ["node"])
        return replicas.selectExpr("node", "host AS region").distinct()

    def _measured(self, pivot: str, pivot_shingles: str) -> str:
        """Build SQL for a struct of the row's ``distance`` to a pivot and whether they link."""
        union_size = f"(size(shingles) + size({pivot_shingles}) - common)"
        return f"""transform(
            array(size(array_intersect(shingles, {pivot_shingles}))),
            common -> named_struct(
                'distance', 1 - common / {union_size},
                'pivot', {pivot},
                'is_linked', {not self.all_links} AND 100L * common >= {self.percent}L * {union_size}
            )
        )[0]"""

    def _first_regions(self, sets: DataFrame) -> _Regions:
        """Build the top-level regions. Each pivot is the most central set, so most sets link to it."""
        with staging(sets.sparkSession) as persist_output:
            home_assignments = self._homes(sets)
            replicas = self._visits(home_assignments).selectExpr(
                "*", "NULL AS centrality", "false AS is_home"
            )
            memberships = materialize_narrow(
                home_assignments.selectExpr(
                    "node", "region", "centrality", "true AS is_home"
                ).union(replicas)
            )
            pivot_col = expr(
                "max_by(node, IF(is_home, (centrality, -node), NULL)) AS pivot"
            )
            region_stats = materialize_narrow(
                memberships.groupBy("region").agg(pivot_col, count("*").alias("count"))
            )
            pivot_candidates = sets.selectExpr(
                "node AS pivot", "shingles AS pivot_shingles"
            )
            pivots = region_stats.drop("count").join(pivot_candidates, "pivot")
            assignments = persist_output(
                salted_join(
                    memberships.join(sets, "node"),
                    pivots,
                    ["region"],
                    ["node"],
                    loads=region_stats,
                )
                .withColumn("to", expr(self._measured("pivot", "pivot_shingles")))
                .selectExpr(
                    "'' AS parent",
                    "string(region) AS region",
                    "node",
                    "shingles",
                    "is_home",
                    "to.*",
                    "to.is_linked AS is_settled",
                )
            )
        return self._sized(assignments)

    def _within_reach(self, assignments: DataFrame, regions: DataFrame) -> DataFrame:
        """Drop replicas beyond the region's radius plus the distance threshold; they cannot match."""
        joined = lookup_join(assignments, regions, ["parent", "region"], ["node"])
        return joined.where(col("distance") <= col("radius") + self._reach)

    def _sized(self, assignments: DataFrame) -> _Regions:
        """Compute each region's radius, and its total and unsettled sizes in tiles."""
        home_groups = assignments.where("is_home").groupBy("parent", "region")
        radii = materialize_narrow(home_groups.agg(F.max("distance").alias("radius")))
        weight = greatest(
            lit(1 / self.tile_sets), size("shingles") / self.tile_shingles
        )
        sizes = (
            self._within_reach(assignments, radii)
            .groupBy("parent", "region", "radius")
            .agg(
                F.sum(weight).alias("size"),
                F.sum(when(~col("is_settled"), weight)).alias("open_size"),
                count("*").alias("n_sets"),
            )
            .where("open_size > 0 AND n_sets > 1")
        )
        return _Regions(assignments, materialize_narrow(sizes))

    def _join(self, regions: _Regions) -> list[DataFrame]:
        """Return links to pivots and links within regions, recursively splitting oversized ones."""
        pivot_links = regions.seats.where("is_linked").selectExpr(
            "node AS a", "pivot AS b"
        )
        oversized_regions = regions.sizes.where(col("open_size") > self.leaf_tiles)
        if oversized_regions.count() == 0:
            return [pivot_links, self._compare(regions)]

        subregions = self._divide(_Regions(regions.seats, oversized_regions))
        cost = F.sum(col("size") * col("open_size")).alias("work")
        split_costs = subregions.sizes.groupBy(col("parent").alias("region")).agg(cost)
        split_regions = materialize_narrow(
            oversized_regions.join(split_costs, "region", "left")
            .where("2 * coalesce(work, 0) <= size * open_size")
            .select("region")
        )
        leaf_sizes = materialize_narrow(
            regions.sizes.join(split_regions, "region", "left_anti")
        )
        child_sizes = materialize_narrow(
            subregions.sizes.join(split_regions.toDF("parent"), "parent")
        )
        return [
            pivot_links,
            self._compare(_Regions(regions.seats, leaf_sizes)),
            *self._join(_Regions(subregions.seats, child_sizes)),
        ]

    def _divide(self, regions: _Regions) -> _Regions:
        """Assign each set to its nearest new pivot, and replicate it to others in whose window it lies.

        If x is nearest to pivot p, and has a match y that is nearest to q, then
        d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r. When the parent is the home region
        of both sets, replicating in one direction is enough.
        """
        assignments = self._within_reach(regions.seats, regions.sizes)
        assignments = assignments.select(
            "region", "node", "shingles", "is_home", "is_settled"
        )
        order_by = "is_settled, xxhash64(region, node), node"
        sampled_pivots = get_top_n_per_key(
            assignments.where("is_home"), ["region"], order_by, self.n_pivots, "draw"
        )
        pivots = materialize_narrow(
            sampled_pivots.groupBy("region").agg(
                collect_list(struct("node", "shingles")).alias("pivots"),
                collect_list(when(col("is_settled"), col("node"))).alias(
                    "settled_pivots"
                ),
            )
        )
        distances_sql = (
            f"transform(pivots, p -> {self._measured('p.node', 'p.shingles')})"
        )
        return self._sized(
            materialize(
                lookup_join(assignments, pivots, ["region"], ["node"])
                .selectExpr(
                    "* EXCEPT (pivots)", f"sort_array({distances_sql}) AS measures"
                )
                .selectExpr("*", "measures[0] AS nearest", "explode(measures) AS to")
                .where(col("to.distance") <= col("nearest.distance") + 2 * self._reach)
                .where("NOT is_home OR to.pivot <= nearest.pivot")
                .selectExpr(
                    "region AS parent",
                    "concat(region, '/', to.pivot) AS region",
                    "node",
                    "shingles",
                    "is_home AND to.pivot = nearest.pivot AS is_home",
                    "to.*",
                    "to.is_linked OR (is_settled AND array_contains(settled_pivots, to.pivot))"
                    " AS is_settled",
                )
            )
        )

    def _compare(self, regions: _Regions) -> DataFrame:
        """Compare each region's unsettled sets with all of its sets, in tiles of bounded size."""
        percent, all_links = self.percent, self.all_links
        left_tiles = """transform(
            sequence(0L, n_columns - 1),
            no -> (pmod(xxhash64(node), n_rows) * n_columns + no AS tile, true AS is_left))"""
        right_tiles = """transform(
            sequence(0L, n_rows - 1),
            no -> (no * n_columns + pmod(xxhash64(node), n_columns) AS tile, false AS is_left))"""
        return (
            self._within_reach(regions.seats, regions.sizes)
            .withColumns({"n_rows": ceil("open_size"), "n_columns": ceil("size")})
            .selectExpr(
                "region",
                "node",
                "shingles",
                "is_home",
                "is_settled",
                f"inline(IF(is_settled, {right_tiles}, concat({left_tiles}, {right_tiles})))",
            )
            .groupBy("region", "tile")
            .applyInArrow(
                lambda tile: find_links_in_tile(tile, percent, all_links),
                "a long, b long",
            )
        )
