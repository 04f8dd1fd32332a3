"""Jobs that build topic maps and point density maps."""

from pyspark.sql import DataFrame, SparkSession

from geotopics.grid import Grid
from geotopics.operators import density, post_reports, topic_maps
from geotopics.operators.tiles import tile_topic_weights
from geotopics.presets import ITALY, ITALY_FINE, ITALY_HALF
from geotopics.sources.inputs import read_input


def neighbourhood_topics(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_FINE
) -> DataFrame:
    """Smooth the topic map by assigning each tile the main topic of its 3x3 neighbourhood."""
    return topic_maps.summarize_neighbourhoods(
        tile_topic_weights(read_input(spark, data_dir, "points"), grid), grid
    )


def tile_diversity(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_HALF
) -> DataFrame:
    """Compute topic diversity metrics for each tile."""
    return topic_maps.compute_topic_diversity(
        tile_topic_weights(read_input(spark, data_dir, "points"), grid)
    )


def similar_tiles(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_HALF, limit: int = 5
) -> DataFrame:
    """Find each tile's most similar tiles across the grid, by cosine similarity of keyword weights."""
    return topic_maps.find_similar_tiles(
        tile_topic_weights(read_input(spark, data_dir, "points"), grid), grid, limit
    )


def topic_regions(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_FINE
) -> DataFrame:
    """Group adjacent tiles with the same main topic into connected regions."""
    return topic_maps.find_topic_regions(
        tile_topic_weights(read_input(spark, data_dir, "points"), grid), grid
    )


def topic_breakdown(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY
) -> DataFrame:
    """Aggregate each tile's topics by entity kind and language, with `*` marking subtotals."""
    return post_reports.summarize_by_kind_and_language(
        read_input(spark, data_dir, "posts"), grid
    )


def hotspot_tiles(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_FINE
) -> DataFrame:
    """Count points for every tile in the grid and flag statistically significant hotspots (Getis-Ord Gi*)."""
    return density.compute_hotspot_scores(read_input(spark, data_dir, "points"), grid)


def stacked_locations(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY
) -> DataFrame:
    """Find exact positions, such as place centres, shared by enough points to skew their tile."""
    return density.find_frequent_positions(read_input(spark, data_dir, "points"), grid)


def adaptive_tiles(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY, max_depth: int = 10
) -> DataFrame:
    """Build a quadtree by recursively splitting dense tiles, leaving sparse areas at a coarse resolution."""
    return density.build_quadtree_cells(
        read_input(spark, data_dir, "points"), grid, max_depth
    )
