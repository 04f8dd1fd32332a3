"""Jobs that analyze the spatial distribution and co-occurrence of keywords."""

from pyspark.sql import DataFrame, SparkSession

from geotopics.grid import Box, Grid
from geotopics.operators import centrality, clusters, keyword_network, keyword_places
from geotopics.operators.tiles import tile_topic_weights
from geotopics.presets import ITALY, ITALY_FINE
from geotopics.sources.inputs import read_input

SPOTS = ITALY.resized(0.001)


def keyword_footprints(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_FINE
) -> DataFrame:
    """Return each relevant keyword's extent, highest-weight tile and number of tiles where it is the main topic."""
    return keyword_places.compute_keyword_footprints(
        tile_topic_weights(read_input(spark, data_dir, "points"), grid)
    )


def keyword_best_window(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_FINE, side: int = 5
) -> DataFrame:
    """Find the `side` by `side` tile window with the highest total weight for each relevant keyword."""
    return keyword_places.find_heaviest_windows(
        tile_topic_weights(read_input(spark, data_dir, "points"), grid), grid, side
    )


def keyword_centres(
    spark: SparkSession, data_dir: str, *, box: Box = ITALY
) -> DataFrame:
    """Compute the geometric median of each frequent keyword; a small mean distance indicates a local topic."""
    return keyword_places.compute_geometric_medians(
        read_input(spark, data_dir, "points"), box
    )


def keyword_density_clusters(
    spark: SparkSession, data_dir: str, *, grid: Grid = SPOTS, radius: int = 20
) -> DataFrame:
    """Find density-based spatial clusters of arbitrary shape for each keyword."""
    return clusters.find_density_clusters(
        read_input(spark, data_dir, "points"), grid, radius
    )


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring keyword pairs and their lift over chance co-occurrence."""
    return keyword_network.find_frequent_pairs(read_input(spark, data_dir, "points"))


def keyword_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring keywords into families that can be reported as one topic."""
    return keyword_network.find_keyword_families(read_input(spark, data_dir, "points"))


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by their PageRank in the keyword co-occurrence graph."""
    return centrality.page_rank(
        keyword_network.build_keyword_edges(read_input(spark, data_dir, "points"))
    )
