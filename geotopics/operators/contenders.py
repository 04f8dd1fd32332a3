"""Prune candidate keywords before the join with overlapping areas fans out their rows. Results are unaffected.

A keyword's weight in any area is bounded above by `ceiling`, the sum of all its positive weights. In an
area containing a given tile, it is bounded below by its weight in that tile plus `drag`, the sum of all
its negative weights. Each tile therefore gives a cutoff (`bar`) that the top keywords of every area
containing it must reach. Keywords whose upper bound is below the cutoff cannot rank among them, which
eliminates most of the long tail.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from geotopics.functions.numbers import to_hundredths
from geotopics.grid import TILE_COLUMNS
from geotopics.operators.weights import keyword_weights
from geotopics.plans.joins import lookup_join, spread
from geotopics.plans.ranking import top_n_per_group

# Pass as the threshold to keep only the top-ranked keywords when no list of relevant topics is needed.
MAIN_TOPIC_ONLY = math.inf


def keyword_bounds() -> dict[str, Column]:
    """Return aggregates for a keyword's total positive (`ceiling`) and negative (`drag`) weight, in hundredths."""
    weight, zero = to_hundredths("weight"), lit(0.0)
    return {
        "ceiling": F.sum(greatest(weight, zero)),
        "drag": F.sum(least(weight, zero)),
    }


def compute_tile_cutoffs(
    bounded_weights: DataFrame, keys: list[str], top_n: int = 1
) -> DataFrame:
    """Compute the cutoff (`bar`) for each tile with at least `top_n` keywords."""
    lower_bounds = bounded_weights.select(
        *keys, (to_hundredths("weight") + col("drag")).alias("bar")
    )
    if top_n == 1:
        return lower_bounds.groupBy(keys).agg(F.max("bar").alias("bar"))
    return (
        top_n_per_group(lower_bounds, keys, [desc("bar")], top_n)
        .filter(col("rank") == top_n)
        .drop("rank")
    )


def contends(upper_bound: Column, threshold: float) -> Column:
    """Return whether a keyword could rank at the top or exceed the threshold, given its `upper_bound` in hundredths."""
    return isnull("bar") | (upper_bound >= col("bar")) | (upper_bound / 100 > threshold)


def mark_candidates(
    weights: DataFrame, threshold: float, *group_cols: str, max_bars: int | None = None
) -> DataFrame:
    """Add each tile's cutoff (`bar`) and a `contends` flag marking candidates for an area's main or listed topics.

    Each group in `group_cols` is evaluated independently. The result is partitioned by those columns
    and the keyword, with at most one row per grid tile for each key. If `max_bars` gives a small upper
    bound on the number of cutoffs, they reuse that shuffle; otherwise `weights` is read twice.
    """
    keyword_keys = [*group_cols, "keyword"]
    tile_keys = [*group_cols, *TILE_COLUMNS]
    bounds = {
        name: total.over(Window.partitionBy(keyword_keys))
        for name, total in keyword_bounds().items()
    }
    bounded_weights = spread(weights, *keyword_keys).withColumns(bounds)
    with_cutoffs = lookup_join(
        bounded_weights,
        compute_tile_cutoffs(bounded_weights, tile_keys),
        tile_keys,
        max_rows=max_bars,
    )
    return with_cutoffs.select(
        *weights.columns, "bar", contends(col("ceiling"), threshold).alias("contends")
    )


def pool_non_candidates_for_areas(
    bounded_weights: DataFrame,
    area_tiles: DataFrame,
    threshold: float,
    max_bars: int | None = None,
) -> DataFrame:
    """Return the covered tiles' weights, summing non-candidates under a null keyword.

    A keyword is pooled if it is not a candidate in any area covering the tile; the rest keep their `ceiling`.
    `area_tiles` has one row per area and tile, with the area's cutoff (`bar`), if any.
    """
    min_cutoffs = area_tiles.groupBy(*TILE_COLUMNS).agg(
        F.min(coalesce("bar", lit(-math.inf))).alias("bar")
    )
    with_cutoffs = lookup_join(
        bounded_weights, min_cutoffs, TILE_COLUMNS, max_rows=max_bars
    )
    is_candidate = contends(col("ceiling"), threshold)
    pooled = with_cutoffs.withColumns(
        {name: when(is_candidate, col(name)) for name in ("keyword", "ceiling")}
    )
    return keyword_weights(pooled, [*TILE_COLUMNS, "ceiling"])
