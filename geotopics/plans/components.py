"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, the edge list never
grows, and neighbourhoods are only aggregated to their minimum, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import IterationStore


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of an undirected edge list (`a`, `b`) with the minimum node in its component.

    Nodes may be of any orderable type. Returns (`node`, `root`) for every non-root node.
    """
    edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    store = IterationStore(input_edges.sparkSession)
    edges = store.hand_on(edges.distinct())
    while not _is_star_forest(edges):
        edges = store.hand_on(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = lookup_join(edges, min_neighbours, ["node"])
    return joined_df.select(
        new_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return node_stats.filter((col("is_leaf") == 1) & (col("edges") > 1)).isEmpty()
