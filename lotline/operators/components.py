"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size, not with its diameter, and the number of edges never grows. Adjacency
lists are never collected: each step computes a minimum per node and joins it back to the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from lotline.operators.joins import join_lookup
from lotline.session import materialize


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component."""
    oriented = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = oriented.filter("high <> low")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_forest_of_stars(edges):
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    joined = join_lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to the node's minimum neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _get_min_neighbours(edges), "high")
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_high").alias("is_high")
    )
    return nodes.filter("is_high AND degree > 1").isEmpty()
