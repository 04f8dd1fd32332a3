"""Weighted PageRank on the keyword graph.

The graph is undirected, so Chebyshev acceleration applies and needs about a third as many iterations as
plain power iteration. Scores are scaled to a mean of 1 during the computation.
"""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from geotopics.plans.joins import lookup_join, spread
from geotopics.plans.lineage import (
    IterationStore,
    cached,
    materialize,
    materialize_with_metrics,
)

DAMPING = 0.85
# Error reduction factor per accelerated iteration.
_CONVERGENCE = DAMPING / (1 + math.sqrt(1 - DAMPING**2))
_MOST_STEPS_PER_PASS = 6
# A keyword with more neighbours than this is a hub, and its edges are split across tasks.
_NEIGHBOURS_PER_PART = 50_000


def page_rank(edges: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return the degree (`neighbours`) and PageRank `score` of each `keyword` that has an edge.

    Iteration stops once the residual guarantees that every score is within the relative `tolerance`.
    """
    edges = materialize(edges)
    nodes, metrics = materialize_with_metrics(
        edges.groupBy("keyword").agg(
            count("*").alias("neighbours"), F.sum("strength").alias("total")
        ),
        count=count("*"),
        mean=avg("total"),
        parts=F.max(_adjacency_chunk_count()),
    )
    if not metrics["count"]:
        return nodes.select("keyword", "neighbours", lit(0.0).alias("score"))

    # A random walk without teleportation visits keywords in proportion to their weighted degree, which gives the
    # initial score. A residual of at most r times that score bounds the error by r times `error_factor`.
    walk_term = DAMPING * col("total") / metrics["mean"]
    initial_score = 1 - DAMPING + walk_term
    error_factor = 1 + walk_term / (1 - DAMPING) / greatest(
        "previous", lit(1 - DAMPING)
    )
    error_bound = (
        F.max(col("residual") / initial_score) * F.max(error_factor) * (1 + tolerance)
    )

    join_keys = ["keyword", "part"] if metrics["parts"] > 1 else ["keyword"]
    state = nodes.withColumns({"score": initial_score, "previous": initial_score})
    error = 1.0
    store = IterationStore(edges.sparkSession)
    momentum_schedule = _momentum_schedule()
    with cached(_build_adjacency_lists(edges, nodes, join_keys)) as adjacency:
        while error > tolerance:
            num_iterations = min(
                math.ceil(math.log(tolerance / error, _CONVERGENCE)),
                _MOST_STEPS_PER_PASS,
            )
            for momentum in islice(momentum_schedule, num_iterations):
                state = _page_rank_iteration(state, adjacency, join_keys, momentum)
            state = store.hand_on(state, error=error_bound)
            error = store.measured["error"]
    return state.select(
        "keyword", "neighbours", (col("previous") / metrics["count"]).alias("score")
    )


def _momentum_schedule() -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - DAMPING**2 * momentum / 4)
        yield momentum


def _adjacency_chunk_count() -> Column:
    return ceil(col("neighbours") / _NEIGHBOURS_PER_PART)


def _build_adjacency_lists(
    edges: DataFrame, nodes: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Group each keyword's edges into `links` lists of bounded size, one of which includes a zero-weight self-loop."""
    all_edges = edges.union(nodes.select("keyword", "keyword", lit(0)))
    if "part" in join_keys:
        hubs = nodes.filter(_adjacency_chunk_count() > 1).select(
            "keyword", _adjacency_chunk_count().alias("parts")
        )
        salt = zeroifnull(pmod(xxhash64("other"), "parts"))
        all_edges = lookup_join(all_edges, hubs, ["keyword"], "left").withColumn(
            "part", salt
        )
    return (
        spread(all_edges, *join_keys)
        .groupBy(join_keys)
        .agg(collect_list(struct("other", "strength")).alias("links"))
    )


def _page_rank_iteration(
    state: DataFrame, adjacency: DataFrame, join_keys: list[str], momentum: float
) -> DataFrame:
    """Run one iteration and return the new `score`, along with the `previous` score and its `residual`.

    Each keyword's own state is passed through its self-loop, so `state` is read only once.
    """
    senders = (
        state.withColumn(
            "part", explode(sequence(lit(0), _adjacency_chunk_count() - 1))
        )
        if "part" in join_keys
        else state
    )
    messages = adjacency.join(senders.hint("shuffle_hash"), join_keys).select(
        *state.columns, inline("links")
    )
    is_self_loop = col("strength") == 0
    aggregated = messages.groupBy(col("other").alias("keyword")).agg(
        (
            1 - DAMPING + DAMPING * F.sum(col("score") * col("strength") / col("total"))
        ).alias("target"),
        *(
            F.max(when(is_self_loop, col(name))).alias(name)
            for name in ("neighbours", "total", "score", "previous")
        ),
    )
    target = col("target")
    score = col("score")
    previous = col("previous")
    return aggregated.select(
        "keyword",
        "neighbours",
        "total",
        (previous + momentum * (target - previous)).alias("score"),
        score.alias("previous"),
        F.abs(target - score).alias("residual"),
    )
