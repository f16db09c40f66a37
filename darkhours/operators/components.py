"""Connected components by alternating star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A
chain of n nodes needs about log n iterations, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.operators.skew import join_lookup
from darkhours.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves get no row. Neighbours are aggregated and joined back rather than collected,
    so high-degree nodes are handled safely.
    """
    edges = edge_list.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        edges = materialize(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _smallest_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root, and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
