"""Generate grid tiles and map points and rectangles to them.

A rectangle is expanded to fully cover every tile it intersects. This block of tiles is its *span*,
encoded as a single integer. Many rectangles map to the same span and can therefore share a result.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, when

from geotopics.functions.numbers import is_finite
from geotopics.grid import BOUNDS_COLUMNS, Box, Grid
from geotopics.plans.lineage import prevent_filter_pushdown

# An encoded span is less than the tile count squared and must fit in 63 bits.
_MAX_TILES_FOR_SPANS = math.isqrt(2**63 - 1)


def all_tiles(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return the `ix` and `iy` of every tile."""
    return spark.range(grid.tile_count).select(*grid.tile_of(col("id")))


def assign_tiles(points: DataFrame, grid: Grid) -> DataFrame:
    """Filter to points inside the grid and add their tile's `ix` and `iy`, without a join or shuffle."""
    indexes = {"ix": grid.x.index(col("lng")), "iy": grid.y.index(col("lat"))}
    return points.filter(grid.contains()).withColumns(indexes)


def intersecting_tile_range(
    grid: Grid, x0: Column, y0: Column, x1: Column, y1: Column
) -> dict[str, Column]:
    """Return the first and last grid column (`ix0`, `ix1`) and row (`iy0`, `iy1`) intersecting finite bounds."""
    return {
        "ix0": grid.x.first_touched(x0),
        "iy0": grid.y.first_touched(y0),
        "ix1": grid.x.last_touched(x1),
        "iy1": grid.y.last_touched(y1),
    }


def filter_tiles_by_box(tiles: DataFrame, grid: Grid, box: Box) -> DataFrame:
    """Filter to tiles that intersect `box`. The range is constant-folded and pushed down to the scan."""
    return filter_tiles_by_range(
        tiles,
        intersecting_tile_range(
            grid, *(lit(float(getattr(box, name))) for name in BOUNDS_COLUMNS)
        ),
    )


def tile_bounds() -> dict[str, Column]:
    """Return aggregates for the first and last grid column (`ix0`, `ix1`) and row (`iy0`, `iy1`) of a set of tiles."""
    return {
        "ix0": F.min("ix"),
        "iy0": F.min("iy"),
        "ix1": F.max("ix"),
        "iy1": F.max("iy"),
    }


def filter_tiles_by_range(tiles: DataFrame, bounds: dict) -> DataFrame:
    """Filter to tiles in a range. Constant bounds are pushed down to the scan; null bounds match no rows."""
    in_x_range = col("ix").between(bounds["ix0"], bounds["ix1"])
    in_y_range = col("iy").between(bounds["iy0"], bounds["iy1"])
    return tiles.filter(in_x_range & in_y_range)


def with_span(areas: DataFrame, grid: Grid) -> DataFrame:
    """Add each rectangle's `span`, or null if it intersects no tile or has a null or non-finite bound."""
    tile_range = intersecting_tile_range(grid, *map(col, BOUNDS_COLUMNS))
    ix0, iy0, ix1, iy1 = map(col, tile_range)
    span = encode_span(grid, ix0, iy0, ix1, iy1)
    covers_tiles = is_finite(*BOUNDS_COLUMNS) & (ix0 <= ix1) & (iy0 <= iy1)
    areas_with_span = (
        areas.withColumns(tile_range)
        .withColumn("span", when(covers_tiles, span))
        .drop(*tile_range)
    )
    return prevent_filter_pushdown(areas_with_span, "span")


def encode_span(
    grid: Grid, ix0: Column, iy0: Column, ix1: Column, iy1: Column
) -> Column:
    """Encode the range between two corner tiles as a single `span` integer."""
    if grid.tile_count > _MAX_TILES_FOR_SPANS:
        raise ValueError(
            f"tables of rectangles need a grid of at most {_MAX_TILES_FOR_SPANS} tiles"
        )
    return grid.tile_number(ix0, iy0) * grid.tile_count + grid.tile_number(ix1, iy1)


def decode_span(grid: Grid) -> dict[str, Column]:
    """Decode the `span` column into `ix0`, `iy0`, `ix1` and `iy1`."""
    ix0, iy0 = grid.tile_of(expr(f"span div {grid.tile_count}"))
    ix1, iy1 = grid.tile_of(col("span") % grid.tile_count)
    return {"ix0": ix0, "iy0": iy0, "ix1": ix1, "iy1": iy1}


def explode_range(ranges: DataFrame) -> DataFrame:
    """Explode each non-empty range `ix0`..`ix1`, `iy0`..`iy1` into one row per tile (`ix`, `iy`)."""
    grid_columns = ranges.withColumn("ix", explode(sequence("ix0", "ix1")))
    return grid_columns.withColumn("iy", explode(sequence("iy0", "iy1")))


def explode_span_tiles(spans: DataFrame, grid: Grid) -> DataFrame:
    """Explode each `span` into one row per tile (`ix`, `iy`)."""
    tile_range = decode_span(grid)
    return explode_range(spans.withColumns(tile_range)).drop(*tile_range)


def cover_tiles(areas: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per rectangle and intersecting tile."""
    return explode_span_tiles(with_span(areas, grid), grid).drop("span")


def snap_to_grid(areas: DataFrame, grid: Grid) -> DataFrame:
    """Add the bounds (`west`, `south`, `east`, `north`) and `tile_count` of each rectangle's span."""
    ix0, iy0, ix1, iy1 = decode_span(grid).values()
    snapped_cols = {
        "west": grid.x.lower_edge(ix0),
        "south": grid.y.lower_edge(iy0),
        "east": when(col("span").isNotNull(), grid.x.upper_edge(ix1)),
        "north": when(col("span").isNotNull(), grid.y.upper_edge(iy1)),
        "tile_count": coalesce((ix1 - ix0 + 1) * (iy1 - iy0 + 1), lit(0)),
    }
    return with_span(areas, grid).withColumns(snapped_cols).drop("span")


def explode_to_neighbours(tiles: DataFrame, grid: Grid) -> DataFrame:
    """Replicate each row to every tile in its 3x3 neighbourhood; `is_own` marks the original tile."""
    with_offsets = tiles.withColumn("dx", explode(lit([-1, 0, 1]))).withColumn(
        "dy", explode(lit([-1, 0, 1]))
    )
    dx, dy = col("dx"), col("dy")
    neighbours = with_offsets.withColumns(
        {"ix": col("ix") + dx, "iy": col("iy") + dy, "is_own": (dx == 0) & (dy == 0)}
    )
    return neighbours.filter(grid.has_tile()).drop("dx", "dy")
