"""Recommend the keywords most likely to appear next in each tile.

A keyword's score in a tile is the number of tiles that use it, plus a bonus for each of those that is a
neighbour. Without the bonus, scores follow a single global popularity ranking. A tile's top keywords are
therefore either used by a neighbour or among the most popular ones it has not used, so only those
(tile, keyword) candidates need to be scored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
)

from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.grids import explode_to_neighbours
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import materialize
from geotopics.plans.ranking import rank_rows, top_n_per_group

# Bonuses to tune over: use in a neighbouring tile counts as use in this many additional tiles.
_BONUS_CANDIDATES = [0, 1, 2, 4, 8, 16, 32]


def get_tile_keywords(posts: DataFrame) -> DataFrame:
    """Return the distinct (tile, `keyword`) pairs in `posts`."""
    return posts.select(*TILE_COLUMNS, explode("keywords").alias("keyword")).distinct()


def tune_bonus(train_df: DataFrame, val_df: DataFrame, grid: Grid, limit: int) -> int:
    """Return the smallest bonus that maximises hits on `val_df` for recommendations built from `train_df`."""
    hits_df = (
        with_hits(
            _recommend_per_bonus(train_df, grid, limit, _BONUS_CANDIDATES), val_df
        )
        .groupBy("bonus")
        .agg(count_if("hit"))
    )
    hits_by_bonus = dict(hits_df.collect())
    return max(_BONUS_CANDIDATES, key=lambda bonus: hits_by_bonus.get(bonus, 0))


def recommend_keywords(
    train_df: DataFrame, grid: Grid, limit: int, bonus: int
) -> DataFrame:
    """Return the top `limit` keywords that each tile has not used yet, with their `rank`."""
    return _recommend_per_bonus(train_df, grid, limit, [bonus]).drop("bonus")


def _recommend_per_bonus(
    train_df: DataFrame, grid: Grid, limit: int, bonuses: list[int]
) -> DataFrame:
    tile_keywords = materialize(get_tile_keywords(train_df))
    tile_counts = tile_keywords.groupBy("keyword").agg(count("*").alias("reach"))
    popularity_ranks = rank_rows(
        tile_counts, [], [desc("reach"), "keyword"], rank="place"
    )
    tile_keywords = materialize(
        lookup_join(tile_keywords, popularity_ranks, ["keyword"])
    )

    popular_candidates = lookup_join(
        _find_lowest_unused_ranks(tile_keywords.select(*TILE_COLUMNS, "place"), limit),
        popularity_ranks,
        ["place"],
    )
    neighbour_candidates = lookup_join(
        explode_to_neighbours(tile_keywords, grid),
        tile_keywords.select(*TILE_COLUMNS).distinct(),
        TILE_COLUMNS,
        "left_semi",
    )
    candidates = (
        neighbour_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .groupBy(*TILE_COLUMNS, "keyword")
        .agg(
            F.max("reach").alias("reach"),
            count("is_own").alias("nearby"),
            count_if("is_own").alias("uses"),
        )
        .filter(col("uses") == 0)
        .withColumn("bonus", explode(lit(bonuses)))
    )
    score = col("reach") + col("bonus") * col("nearby")
    top_keywords = top_n_per_group(
        candidates, ["bonus", *TILE_COLUMNS], [score.desc(), "keyword"], limit
    )
    return top_keywords.select("bonus", *TILE_COLUMNS, "rank", "keyword")


def with_hits(recommendations: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Add a `hit` column indicating whether the keyword appears in that tile's posts in `holdout_df`."""
    observed = get_tile_keywords(holdout_df).withColumn("hit", lit(True))
    return (
        recommendations.join(observed, [*TILE_COLUMNS, "keyword"], "left")
        .select(*recommendations.columns, "hit")
        .fillna(False)
    )


def _find_lowest_unused_ranks(used_ranks: DataFrame, limit: int) -> DataFrame:
    """Return each tile's lowest `limit` unused ranks (`place`), which must lie in the first `limit` gaps in its ranks."""
    join_keys = [*TILE_COLUMNS, "place"]
    rank = col("place")

    def select_lowest_unused(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(
            candidates.distinct().join(used_ranks, join_keys, "left_anti"),
            TILE_COLUMNS,
            [rank],
            limit,
        ).select(join_keys)

    gap_starts = select_lowest_unused(
        used_ranks.withColumn("place", explode(array(lit(1), rank + 1)))
    )
    return select_lowest_unused(
        gap_starts.withColumn("place", explode(sequence(rank, rank + limit - 1)))
    )
