"""Jobs that analyze topic trends over time."""

from pyspark.sql import DataFrame, SparkSession

from geotopics.grid import Grid
from geotopics.operators import trends
from geotopics.operators.posts import (
    assign_posts_to_tiles,
    assign_unique_posts_to_tiles,
)
from geotopics.presets import ITALY, ITALY_HALF
from geotopics.sources.inputs import read_input


def rolling_week_tiles(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY
) -> DataFrame:
    """Return the main topic per tile and day over a rolling seven-day window, so that older posts age out."""
    return trends.compute_rolling_summaries(
        assign_posts_to_tiles(read_input(spark, data_dir, "posts"), grid)
    )


def trending_topics(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY
) -> DataFrame:
    """Detect keywords that spike in a tile relative to the previous seven days, using deduplicated posts."""
    return trends.find_rising_topics(
        assign_unique_posts_to_tiles(read_input(spark, data_dir, "posts"), grid)
    )


def main_topic_spells(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY
) -> DataFrame:
    """Return the history of each tile's daily main topic as date ranges of consecutive days."""
    return trends.main_topic_periods(
        assign_posts_to_tiles(read_input(spark, data_dir, "posts"), grid)
    )


def topic_spread(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_HALF
) -> DataFrame:
    """Report where each widespread keyword first appeared and how long it took to reach other tiles."""
    return trends.arrivals(
        assign_posts_to_tiles(read_input(spark, data_dir, "posts"), grid)
    )
