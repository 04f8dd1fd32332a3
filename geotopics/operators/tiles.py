"""Aggregate points into keyword weights per tile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from geotopics.functions.numbers import to_hundredths
from geotopics.functions.topics import (
    RELEVANCE_THRESHOLD,
    topic_rank_order,
    plain_topic,
    topic_sort_key,
)
from geotopics.grid import BOUNDS_COLUMNS, TILE_COLUMNS, Grid, tile_bounds
from geotopics.operators.grids import assign_tiles
from geotopics.operators.weights import keyword_weights, usable_topics
from geotopics.plans.joins import spread


def tile_topic_weights(points: DataFrame, grid: Grid) -> DataFrame:
    """Sum `weight` per tile and `keyword`, using one scan and one pre-aggregated shuffle for any grid."""
    return keyword_weights(
        usable_topics(assign_tiles(points, grid), TILE_COLUMNS), TILE_COLUMNS
    )


def tile_point_counts(points: DataFrame, grid: Grid) -> DataFrame:
    """Return the `point_count` of each tile that has points, including points without topics."""
    return (
        assign_tiles(points, grid)
        .groupBy(*TILE_COLUMNS)
        .agg(count("*").alias("point_count"))
    )


def filter_relevant_keywords(
    weights: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Filter tile weights to the keywords whose grid-wide `keyword_total` exceeds the threshold.

    The result is partitioned by keyword. A keyword has at most one row per tile, which bounds the window size.
    """
    total = F.sum(to_hundredths("weight")).over(Window.partitionBy("keyword")) / 100
    return (
        spread(weights, "keyword")
        .withColumn("keyword_total", total)
        .filter(col("keyword_total") > threshold)
    )


def with_tile_bounds(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Add each tile's bounds."""
    return tiles.withColumns(tile_bounds(grid.x, grid.y))


def non_empty_tiles(weights: DataFrame, grid: Grid) -> DataFrame:
    """Return the tiles that have at least one topic, with their bounds."""
    return with_tile_bounds(weights.select(*TILE_COLUMNS).distinct(), grid)


def chunk_tile_topics(weights: DataFrame) -> DataFrame:
    """Collect each tile's `topics` into one or more consecutive chunks, sorted by descending weight.

    Range partitioning splits a hot tile so that multiple tasks can sort and serialize it.
    """
    partitioned = weights.repartitionByRange(
        *TILE_COLUMNS, *topic_rank_order()
    ).withColumn("piece", spark_partition_id())
    topics = transform(sort_array(collect_list(topic_sort_key())), plain_topic)
    return partitioned.groupBy(*TILE_COLUMNS, "piece").agg(topics.alias("topics"))


def collect_in_chunk_order(value: Column) -> Column:
    """Return an aggregate expression that collects one value per chunk of a tile, ordered by `piece`."""
    return sort_array(collect_list(struct("piece", value.alias("value"))))["value"]


def nest_tiles(weights: DataFrame, grid: Grid) -> DataFrame:
    """Build one record per non-empty tile with its bounds, all its `topics` by descending weight, and `main`.

    Each record holds its tile's entire vocabulary, so use this format only for serving tiles to a map.
    All other operations use the flat rows.
    """
    tiles = (
        chunk_tile_topics(weights)
        .groupBy(*TILE_COLUMNS)
        .agg(flatten(collect_in_chunk_order(col("topics"))).alias("topics"))
    )
    return with_tile_bounds(tiles, grid).select(
        *TILE_COLUMNS, *BOUNDS_COLUMNS, "topics", col("topics")[0].alias("main")
    )
