"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014).

The number of iterations is logarithmic in component size. Neighbor lists are never collected: each
node's minimum neighbor is aggregated and joined back with a skew-aware join that splits hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ripplewatch.llm.tasks import coalesce_to_cores, staging, materialize_narrow
from ripplewatch.operators.joins import lookup_join


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return materialize_narrow(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbors, ["root"], ["node"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = lookup_join(edges, _min_neighbors(edges), ["node"], ["root"])
    new_edges = joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array((node AS id, 1 AS up), (root AS id, 0 AS up)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("up").alias("n_up"), count("*").alias("n")
    )
    return coalesce_to_cores(degrees.where("n_up > 0 AND n > 1")).count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of edges (``a``, ``b``) to ``root``, its component's minimum id."""
    with staging(pairs.sparkSession) as materialize:
        oriented = pairs.where("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
        edges = materialize_narrow(oriented.distinct())
        while not _is_star_forest(edges):
            with staging(pairs.sparkSession) as materialize_edges:
                edges = materialize_edges(
                    coalesce_to_cores(_small_star(_large_star(edges)))
                )
        return materialize(edges)
