"""Community detection on the full keyword graph using the Louvain method (Blondel et al., 2008).

Every keyword starts in its own community. Nodes move to the neighbouring community with the largest
modularity gain, communities are contracted into nodes, and this repeats until modularity stops improving.
A final refinement on the original graph reassigns keywords that an early merge put in the wrong community.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from geotopics.functions.kernels import best_communities, community_links
from geotopics.plans.joins import LookupTable, block_count, lookup_join, with_hash_block
from geotopics.plans.lineage import IterationStore, materialize_as_table
from geotopics.plans.ranking import rank_rows

# Minimum modularity gain needed to run another pass or another level. Modularity ranges from -0.5 to 1.
_MIN_PASS_GAIN = 0.005
_MIN_LEVEL_GAIN = 0.0005
_LINKS_PER_BLOCK = 1_000_000


class _Graph:
    """A graph stored as adjacency lists of integer node IDs, partitioned into blocks. Every node has a self-loop.

    Instead of one row per edge, a pass shuffles a few bytes per edge and each neighbour's label once per block.
    """

    def __init__(self, adjacency: DataFrame) -> None:
        """Materialize the output of `_build_adjacency_lists` and a routing table of the blocks that link to each node."""
        self._nodes = materialize_as_table(adjacency)
        block_neighbours = self._nodes.select(
            "block", explode("others").alias("node")
        ).distinct()
        self._readers = materialize_as_table(
            block_neighbours.groupBy("node").agg(collect_list("block").alias("blocks"))
        )

    def apply(self, kernel: Callable, labels: DataFrame, schema: str) -> DataFrame:
        """Run `kernel` on each block's nodes, cogrouped with the `labels` of every `node` they link to."""
        routed_labels = labels.join(self._readers, "node").select(
            explode("blocks").alias("block"), *labels.columns
        )
        return (
            self._nodes.groupBy("block")
            .cogroup(routed_labels.groupBy("block"))
            .applyInArrow(kernel, schema)
        )


def find_communities(links: DataFrame) -> DataFrame:
    """Return each linked `keyword` with its weighted degree (`strength`), `community` and `community_size`.

    `links` must contain both directions of every edge. A community is named after its highest-degree keyword.
    """
    edges = materialize_as_table(links.select("keyword", "other", "strength"))
    degrees = edges.groupBy("keyword").agg(F.sum("strength").alias("degree"))
    # Assign node IDs in keyword order so that ties are broken deterministically.
    indexed_keywords = rank_rows(degrees, [], ["keyword"], rank="node")
    iteration_store = IterationStore(links.sparkSession)
    keywords = iteration_store.hand_on(
        indexed_keywords.withColumn("community", col("node")), total=F.sum("degree")
    )
    total = iteration_store.measured["total"] or 1
    num_blocks = block_count(links.sparkSession, edges.count(), _LINKS_PER_BLOCK)
    node_ids = LookupTable(keywords.select("keyword", "node"))
    edges_with_loops = edges.union(keywords.select("keyword", "keyword", lit(0))).toDF(
        "keyword", "partner", "strength"
    )
    adjacency = _build_adjacency_lists(
        node_ids.join(edges_with_loops, ["partner"], names=["partner", "other"]),
        "keyword",
        num_blocks,
    )
    graph = _Graph(adjacency.join(node_ids.rows, "keyword").drop("keyword"))

    level_graph, nodes = graph, keywords
    while True:
        level_assignments, gain = _optimize_modularity(level_graph, nodes, total)
        community_lookup = LookupTable(level_assignments.select("node", "community"))
        reassigned = community_lookup.join(
            keywords.withColumnRenamed("community", "old"),
            ["old"],
            names=["old", "community"],
        )
        keywords = materialize_as_table(reassigned.drop("old"))
        if gain < _MIN_LEVEL_GAIN:
            break
        level_graph = _contract_graph(level_graph, community_lookup.rows, num_blocks)
        nodes = (
            level_assignments.groupBy("community")
            .agg(F.sum("degree").alias("degree"))
            .withColumn("node", col("community"))
        )
        nodes = materialize_as_table(nodes.join(node_ids.rows, "node"))

    assignments, _ = _optimize_modularity(graph, keywords, total)
    community_summaries = assignments.groupBy("community").agg(
        min_by("keyword", struct(-col("degree"), "node")).alias("head"),
        F.count("*").alias("size"),
    )
    result = lookup_join(assignments, community_summaries, ["community"]).select(
        "keyword", "degree", "head", "size"
    )
    return result.toDF("keyword", "strength", "community", "community_size")


def _optimize_modularity(
    graph: _Graph, assignments: DataFrame, total: int
) -> tuple[DataFrame, float]:
    """Move nodes between communities until convergence, and return the new assignments and the modularity gain.

    `assignments` has the columns `node`, `keyword`, `degree` and `community`. Nodes move simultaneously, so
    individually good moves can conflict. If modularity decreases, about half of the moves are rolled back.
    """
    initial_modularity = None
    best_modularity = -math.inf
    assignments = assignments.withColumn("before", col("community"))
    iteration_store = IterationStore(assignments.sparkSession)
    for iteration in count():
        assignments = iteration_store.hand_on(
            _propose_moves(graph, assignments, total, iteration),
            modularity=F.sum("surplus") / total,
            moves=count_if(col("proposal") != col("community")),
            on_trial=count_if(col("before") != col("community")),
        )
        modularity = iteration_store.measured["modularity"] or 0
        initial_modularity = (
            modularity if initial_modularity is None else initial_modularity
        )
        if modularity < best_modularity and iteration_store.measured["on_trial"]:
            should_revert = xxhash64("keyword", lit(iteration)) < 0
            assignments = assignments.withColumn(
                "community",
                when(should_revert, col("before")).otherwise(col("community")),
            )
        elif (
            modularity - best_modularity < _MIN_PASS_GAIN
            or not iteration_store.measured["moves"]
        ):
            return assignments, modularity - initial_modularity
        else:
            best_modularity = modularity
            assignments = assignments.withColumns(
                {"before": col("community"), "community": col("proposal")}
            )


def _propose_moves(
    graph: _Graph, assignments: DataFrame, total: int, seed: int
) -> DataFrame:
    """Add each node's `surplus` (actual minus expected edge weight in its community) and target community (`proposal`).

    Every node has a self-loop, so its current community is always a candidate. To make it unlikely that two
    nodes swap communities, a node moves to a smaller one with probability 0.5, and never if it is a singleton.
    """
    assignments = assignments.select("node", "keyword", "degree", "before", "community")
    with_volumes = lookup_join(
        assignments,
        assignments.groupBy("community").agg(F.sum("degree").alias("volume")),
        ["community"],
    )
    best_candidates = graph.apply(
        partial(best_communities, total=total),
        with_volumes.select("node", "community", "volume"),
        "node bigint, surplus double, volume bigint, option bigint, option_volume bigint",
    )
    is_larger = array("option_volume", "option") > array("volume", "community")
    can_move_to_smaller = (col("volume") > col("degree")) & (
        xxhash64(lit(seed), "keyword") < 0
    )
    proposal = when(is_larger | can_move_to_smaller, col("option")).otherwise(
        col("community")
    )
    return best_candidates.join(assignments, "node").select(
        *assignments.columns, "surplus", proposal.alias("proposal")
    )


def _contract_graph(graph: _Graph, communities: DataFrame, num_blocks: int) -> _Graph:
    """Contract each community into a single node. Intra-community edges become self-loops."""
    edges = graph.apply(
        community_links, communities, "node bigint, other bigint, strength bigint"
    )
    return _Graph(
        _build_adjacency_lists(
            edges.groupBy("node", "other").agg(F.sum("strength").alias("strength")),
            "node",
            num_blocks,
        )
    )


def _build_adjacency_lists(edges: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Return one row per `key` with its `block`, its neighbours (`others`) and the edge weights (`strengths`)."""
    grouped = (
        with_hash_block(edges, key, num_blocks)
        .repartition("block")
        .groupBy("block", key)
    )
    adjacency = grouped.agg(
        sort_array(collect_list(struct("other", "strength"))).alias("links")
    )
    return adjacency.select(
        "block",
        key,
        col("links.other").alias("others"),
        col("links.strength").alias("strengths"),
    )
