"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
never increases the edge count and shortens long paths geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from specworth.distributed.joins import null_safe_join
from specworth.distributed.workspace import scratch_table, temporary_tables


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` is an edge list with two columns of the same orderable type. Roots have no output
    row of their own.
    """
    non_loop_df = pairs_df.toDF("a", "b").filter("a <> b")
    oriented_df = non_loop_df.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    with temporary_tables(pairs_df.sparkSession) as write_temp_table:
        edges_df = write_temp_table(oriented_df.distinct())
        while not _is_star_forest(edges_df):
            edges_df = write_temp_table(_small_star(_large_star(edges_df)))
        return scratch_table(edges_df.withColumnRenamed("neighbour", "root"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return null_safe_join(
        edges_df,
        edges_df.groupBy("node").agg(F.min("neighbour").alias("lowest")),
        ["node"],
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "neighbour > node"
    )
    return larger_df.selectExpr("neighbour", "least(node, lowest)").toDF(
        "node", "neighbour"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired_df = _with_min_neighbour(edges_df).selectExpr(
        "IF(neighbour = lowest, node, neighbour)", "lowest"
    )
    return rewired_df.toDF("node", "neighbour").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return degrees_df.filter("lowest < node AND degree > 1").count() == 0
