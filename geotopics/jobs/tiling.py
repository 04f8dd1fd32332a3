"""Jobs that generate grids and build, store and export their tiles."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from geotopics.functions.topics import (
    list_length,
    join_topic_keywords,
    total_topic_weight,
)
from geotopics.grid import BOUNDS_COLUMNS, TILE_COLUMNS, Box, Grid
from geotopics.operators import grid_tables, grids, points, tiles, topic_maps
from geotopics.operators.weights import summarize_topics
from geotopics.presets import EUROPE, ITALY, ITALY_FINE, ITALY_HALF, ITALY_UNEVEN
from geotopics.sources.inputs import read_input
from geotopics.sources.outputs import Workspace
from geotopics.sources.point_files import unpack_files
from geotopics.sources.tile_json import tiles_from_json, tiles_to_json
from geotopics.sources.tile_store import TileStore, build_store

NORTH_EAST = Box(10, 45, 17, 47)
MAP_VIEW = Box(10.12345, 45, 12, 47)
PYRAMID_BASE = ITALY.resized(0.125)


def grid_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List all tiles of every valid input grid, with their bounds and store keys.

    Writes invalid grids and their rejection reasons to `invalid_grids`.
    """
    input_grids = read_input(spark, data_dir, "grids")
    Workspace(spark, out_dir).output("invalid_grids").replace(
        grid_tables.invalid_grids(input_grids)
    )
    return grid_tables.list_tiles(input_grids)


def assign_tiles(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_FINE
) -> DataFrame:
    """Assign each point inside the grid to its tile."""
    return grids.assign_tiles(read_input(spark, data_dir, "points"), grid).select(
        "point_id", *TILE_COLUMNS
    )


def points_in_box(
    spark: SparkSession, data_dir: str, *, box: Box = NORTH_EAST, grid: Grid = ITALY
) -> DataFrame:
    """Return the points inside a bounding box, with their keywords as a string."""
    filtered_points = points.points_in_box(
        read_input(spark, data_dir, "points"), box, grid
    )
    return points.describe_points(filtered_points, "point_id").drop("topic_count")


def build_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
) -> DataFrame:
    """Sum keyword weights per tile.

    Writes the tile store `tiles`, which includes the grid definition.
    """
    return build_store(
        read_input(spark, data_dir, "points"), grid, Workspace(spark, out_dir)
    ).weights()


def rebuild_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first: Grid = ITALY,
    grid: Grid = ITALY_UNEVEN,
) -> DataFrame:
    """Rebuild the `tiles` store on a different grid, then reopen it from its path alone.

    If the store does not exist yet, it is initially built on the grid `first`.
    """
    workspace = Workspace(spark, out_dir)
    input_points = read_input(spark, data_dir, "points")
    if not TileStore.of(workspace).output.exists:
        build_store(input_points, first, workspace)
    build_store(input_points, grid, workspace)
    store = TileStore.of(workspace)
    return tiles.with_tile_bounds(store.weights(), store.grid).select(
        *TILE_COLUMNS, "keyword", *BOUNDS_COLUMNS, "weight"
    )


def read_area_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = MAP_VIEW,
    grid: Grid = ITALY_FINE,
) -> DataFrame:
    """Build the `tiles` store and read only the tiles that overlap a map viewport."""
    return build_store(
        read_input(spark, data_dir, "points"), grid, Workspace(spark, out_dir)
    ).view(box)


def tile_main_topics(
    spark: SparkSession, data_dir: str, *, grid: Grid = EUROPE
) -> DataFrame:
    """Return the main topic of each non-empty tile. Row size does not grow with the tile's keyword count."""
    main_topics = summarize_topics(
        tiles.tile_topic_weights(read_input(spark, data_dir, "points"), grid),
        TILE_COLUMNS,
        "listed",
    )
    return tiles.with_tile_bounds(main_topics, grid).select(
        *TILE_COLUMNS, *BOUNDS_COLUMNS, "main_keyword", "main_weight", "listed"
    )


def tile_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY_FINE,
) -> DataFrame:
    """Build the topic map: each non-empty tile with its bounds, main topic and all its keywords.

    Writes one nested record per tile to `topic_map`.
    """
    nested_tiles = tiles.nest_tiles(
        tiles.tile_topic_weights(read_input(spark, data_dir, "points"), grid), grid
    )
    topic_map = (
        Workspace(spark, out_dir).output("topic_map").replace(nested_tiles).read()
    )
    return topic_map.select(
        *TILE_COLUMNS,
        *BOUNDS_COLUMNS,
        *_tile_summary_columns(),
        join_topic_keywords().alias("keywords"),
    )


def export_tile_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY_HALF,
) -> DataFrame:
    """Export tiles as keys and JSON values for a key-value store.

    Writes `entries`.
    """
    entries = _build_tile_entries(read_input(spark, data_dir, "points"), grid)
    return (
        Workspace(spark, out_dir)
        .output("entries")
        .replace(entries, grid=asdict(grid))
        .read()
    )


def build_store_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = EUROPE,
) -> DataFrame:
    """Build a key-value tile store directly from saved JSON point files.

    Writes `entries` and `unreadable_lines`.
    """
    workspace = Workspace(spark, out_dir)
    entries = _build_tile_entries(
        unpack_files(read_input(spark, data_dir, "point_files"), workspace), grid
    )
    entries_output = workspace.output("entries").replace(
        entries.select("tile_key", "tile_json"), grid=asdict(grid)
    )
    return tiles_from_json(entries_output.read()).select(
        "tile_key", *BOUNDS_COLUMNS, *_tile_summary_columns()
    )


def build_all_grids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the tiles of every valid input grid in a single pass over the points.

    Writes `tiles`, `grids` and `invalid_grids`.
    """
    workspace = Workspace(spark, out_dir)
    input_grids = read_input(spark, data_dir, "grids")
    keys = ["grid_id", *TILE_COLUMNS]
    weights = grid_tables.all_grid_weights(
        read_input(spark, data_dir, "points"), input_grids
    )
    tiles_output = workspace.output("tiles").replace(weights.orderBy(*keys, "keyword"))
    workspace.output("grids").replace(grid_tables.filter_valid_grids(input_grids))
    workspace.output("invalid_grids").replace(grid_tables.invalid_grids(input_grids))
    return summarize_topics(tiles_output.read(), keys, "keyword_count", "total_weight")


def tile_pyramid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = PYRAMID_BASE,
    levels: int = 6,
    limit: int = 3,
) -> DataFrame:
    """Precompute each tile's top topics for a zoomable map whose finest level is `grid`.

    Writes `pyramid`, partitioned by level.
    """
    base_weights = tiles.tile_topic_weights(read_input(spark, data_dir, "points"), grid)
    pyramid_output = Workspace(spark, out_dir).output("pyramid", by="level")
    return pyramid_output.replace(
        topic_maps.build_zoom_levels(base_weights, levels, limit),
        finest=asdict(grid),
        levels=levels,
    ).read()


def _build_tile_entries(input_points: DataFrame, grid: Grid) -> DataFrame:
    return tiles_to_json(tiles.tile_topic_weights(input_points, grid), grid)


def _tile_summary_columns() -> list[Column]:
    return [
        col("main.keyword").alias("main_keyword"),
        col("main.weight").alias("main_weight"),
        list_length("topics").alias("keyword_count"),
        total_topic_weight().alias("total_weight"),
    ]
