"""Approximate jobs that accept a small, known error in exchange for bounded-size sketches and samples."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from geotopics.grid import Box, Grid
from geotopics.operators import colocation, sketches
from geotopics.operators.posts import assign_posts_to_tiles
from geotopics.presets import ITALY, ITALY_HALF
from geotopics.sources.inputs import read_input
from geotopics.sources.outputs import Workspace


def approx_area_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY
) -> DataFrame:
    """Estimate each area's distinct author and keyword counts from per-tile sketches.

    Writes the sketches to `reach_summaries` and computes the estimates from that output alone.
    """
    sketches_df = sketches.reach_summaries(
        assign_posts_to_tiles(read_input(spark, data_dir, "posts"), grid)
    )
    output = (
        Workspace(spark, out_dir)
        .output("reach_summaries")
        .replace(sketches_df, grid=asdict(grid))
    )
    return sketches.estimate_area_reach(
        output.read(), read_input(spark, data_dir, "areas"), grid
    )


def approx_area_main_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    limit: int = 200
) -> DataFrame:
    """Estimate each area's main topic, with bounds on its count, from `limit` keywords per tile.

    Writes `compact_tiles` and computes the estimates from that output alone.
    """
    compact_df = sketches.compact_tiles(
        assign_posts_to_tiles(read_input(spark, data_dir, "posts"), grid), limit
    )
    output = (
        Workspace(spark, out_dir)
        .output("compact_tiles")
        .replace(compact_df, grid=asdict(grid))
    )
    return sketches.estimate_main_topics(
        output.read(), read_input(spark, data_dir, "areas"), grid
    )


def approx_heavy_topics(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY, share: float = 0.01
) -> DataFrame:
    """Find each tile's heavy-hitter keywords in bounded memory, regardless of vocabulary size."""
    return sketches.find_heavy_hitters(
        assign_posts_to_tiles(read_input(spark, data_dir, "posts"), grid), share
    )


def approx_colocated_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Grid = ITALY,
    min_similarity: float = 0.2
) -> DataFrame:
    """Find keyword pairs that occur in the same tiles during the same hours."""
    return colocation.find_colocated_keywords(
        read_input(spark, data_dir, "posts"), grid, min_similarity
    )


def approx_balanced_grid(
    spark: SparkSession, data_dir: str, *, box: Box = ITALY, parts: int = 32
) -> DataFrame:
    """Compute quantile-based grid boundaries so that each column and row has about the same number of points."""
    return sketches.compute_quantile_boundaries(
        read_input(spark, data_dir, "points"), box, parts
    )


def sample_map_points(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Grid = ITALY_HALF,
    size: int = 20,
    seed: int = 0
) -> DataFrame:
    """Downsample points for display by taking a uniform, reproducible sample from each tile."""
    return sketches.sample_per_tile(
        read_input(spark, data_dir, "points"), grid, size, seed
    )
