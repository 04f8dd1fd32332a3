"""Spatial density analysis of points, regardless of topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from geotopics.grid import TILE_COLUMNS, Axis, Grid
from geotopics.operators.grids import all_tiles, assign_tiles, explode_to_neighbours
from geotopics.operators.points import explode_keywords
from geotopics.operators.tiles import tile_point_counts
from geotopics.operators.weights import keyword_weights, summarize_topics, usable_topics
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import materialize, materialize_with_metrics

# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def compute_hotspot_scores(points: DataFrame, grid: Grid) -> DataFrame:
    """Compute every tile's `point_count` and the Getis-Ord `z_score` of its 3x3 neighbourhood."""
    counts = (
        all_tiles(points.sparkSession, grid)
        .join(tile_point_counts(points, grid), TILE_COLUMNS, "left")
        .fillna(0)
    )
    counts, metrics = materialize_with_metrics(
        counts, mean=avg("point_count"), deviation=stddev_pop("point_count")
    )
    blocks = (
        explode_to_neighbours(counts, grid)
        .groupBy(*TILE_COLUMNS)
        .agg(
            F.max(when(col("is_own"), col("point_count"))).alias("point_count"),
            F.sum("point_count").alias("block_count"),
            count("*").alias("tiles"),
        )
    )
    block_size, n = col("tiles"), grid.tile_count
    standard_error = metrics["deviation"] * sqrt(
        try_divide(block_size * (n - block_size), lit(n - 1))
    )
    z_score = try_divide(
        col("block_count") - metrics["mean"] * block_size, standard_error
    )
    is_hot = coalesce(z_score > SIGNIFICANT_Z, lit(False))
    return blocks.select(
        *TILE_COLUMNS,
        "point_count",
        "block_count",
        z_score.alias("z_score"),
        is_hot.alias("is_hot")
    )


def find_frequent_positions(
    points: DataFrame, grid: Grid, min_points: int = 5, share_denominator: int = 20
) -> DataFrame:
    """Find positions with at least `min_points` points and at least `1 / share_denominator` of their tile's points.

    Keywords are counted in a second scan, restricted to those few positions.
    """
    position_cols = ["lng", "lat"]
    counts = (
        points.filter(grid.contains())
        .groupBy(position_cols)
        .agg(count("*").alias("point_count"))
    )
    counts = assign_tiles(counts, grid)
    totals = counts.groupBy(*TILE_COLUMNS).agg(
        F.sum("point_count").alias("tile_points")
    )
    frequent_positions = lookup_join(
        counts.filter(col("point_count") >= min_points), totals, TILE_COLUMNS
    )
    frequent_positions = materialize(
        frequent_positions.filter(
            col("point_count") * share_denominator >= col("tile_points")
        )
    )

    matched_points = lookup_join(
        points.select(*position_cols, "topics"),
        frequent_positions.select(position_cols),
        position_cols,
        "left_semi",
    )
    keyword_counts = (
        explode_keywords(matched_points, *position_cols)
        .groupBy(position_cols)
        .agg(count_distinct("keyword").alias("keyword_count"))
    )
    share = (col("point_count") / col("tile_points")).alias("share")
    return (
        frequent_positions.join(keyword_counts, position_cols, "left")
        .fillna(0)
        .select(*position_cols, *TILE_COLUMNS, "point_count", share, "keyword_count")
    )


def build_quadtree_cells(
    points: DataFrame,
    grid: Grid,
    max_depth: int = 10,
    min_points: int = 4,
    share_denominator: int = 1000,
) -> DataFrame:
    """Return the leaves of a quadtree over the grid's tiles, with their `point_count` and main topic.

    A cell splits if it contains more than `min_points` points and more than `1 / share_denominator` of all
    points. If a cell meets these conditions so does its parent, so all depths are evaluated without iterating.
    """
    indexed_points = assign_tiles(points, grid).withColumns(
        {
            "ix": _finest_index(grid, grid.x, "lng", "ix", max_depth),
            "iy": _finest_index(grid, grid.y, "lat", "iy", max_depth),
        }
    )
    counts, metrics = materialize_with_metrics(
        indexed_points.groupBy(*TILE_COLUMNS).count(), total=F.sum("count")
    )
    cell_keys = ["depth", *TILE_COLUMNS]
    cells = (
        _explode_to_ancestors(counts, max_depth)
        .groupBy(cell_keys)
        .agg(F.sum("count").alias("point_count"))
    )

    depth = col("depth")
    should_split = (depth < max_depth) & (
        col("point_count")
        > max(min_points, (metrics["total"] or 0) // share_denominator)
    )
    children = cells.filter(should_split).select(
        (depth + 1).alias("depth"), *TILE_COLUMNS, lit(True).alias("is_child")
    )
    for name in TILE_COLUMNS:
        children = children.withColumn(
            name, explode(array(col(name) * 2, col(name) * 2 + 1))
        )
    leaves = lookup_join(
        cells.filter(~should_split), children, cell_keys, "left"
    ).filter((depth == 0) | col("is_child"))
    leaves = materialize(leaves.drop("is_child"))

    leaf_points = lookup_join(
        _explode_to_ancestors(
            indexed_points.select(*TILE_COLUMNS, "topics"), max_depth
        ),
        leaves.select(cell_keys),
        cell_keys,
        "left_semi",
    )
    return leaves.join(
        summarize_topics(
            keyword_weights(usable_topics(leaf_points, cell_keys), cell_keys), cell_keys
        ),
        cell_keys,
        "left",
    )


def _finest_index(
    grid: Grid, axis: Axis, coordinate_col: str, index_col: str, max_depth: int
) -> Column:
    subdivisions = 2**max_depth
    offset = floor(
        (col(coordinate_col) - axis.lower_edge(col(index_col)))
        / grid.tile_size
        * subdivisions
    )
    return col(index_col) * subdivisions + least(offset, lit(subdivisions - 1))


def _explode_to_ancestors(df: DataFrame, max_depth: int) -> DataFrame:
    """Explode each row indexed at `max_depth` into one row per `depth`, indexed by its enclosing cell."""
    exploded = df.withColumn(
        "depth", explode(lit(list(range(max_depth + 1))).cast("array<bigint>"))
    )
    levels_up = (max_depth - col("depth")).cast("int")
    return exploded.withColumns(
        {
            name: call_function("shiftright", col(name), levels_up)
            for name in TILE_COLUMNS
        }
    )
