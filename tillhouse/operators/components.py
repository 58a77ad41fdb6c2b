"""Connected components using alternating large-star and small-star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of iterations grows logarithmically rather than
linearly with path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import materialize, materialize_and_clean_up


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in a two-column edge list.

    The root of a component is its smallest node.
    """
    endpoints = ", ".join(edges.columns)
    # From here on, every edge is directed from the larger node to the smaller.
    edges = edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS other"
    )
    edges = materialize(edges.filter("node != other").distinct())
    stars = (
        edges
        if _is_star_forest(edges)
        else materialize_and_clean_up(_contract_to_stars, edges)
    )
    return stars.withColumnRenamed("other", "root")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "target")
    joined = lookup_join(edges, min_neighbours, ["other"])
    return joined.selectExpr("node", "coalesce(target, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("target"))
    joined = lookup_join(edges, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "IF(other = target, node, other) AS node", "target AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
