"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and long paths shrink by a constant factor in each step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from dwellmap.operators.keyed import join_key_aggregates
from dwellmap.runtime import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as (node, root).

    ``raw_edges`` has two columns of non-null node IDs. Edge direction and duplicates are ignored.
    The root of a component gets no row of its own.
    """
    id_cols = raw_edges.columns
    oriented = raw_edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize(oriented.where("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_key_aggregates(
        edges, _min_neighbours(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_key_aggregates(edges, _min_neighbours(edges), "node")
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.where("has_root AND n > 1").count() == 0
