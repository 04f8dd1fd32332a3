"""Operations on multiple grids, defined by a table of user-supplied parameters."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from geotopics.functions.numbers import is_finite, tile_key
from geotopics.grid import (
    ALMOST_ONE,
    BOUNDS_COLUMNS,
    MAX_UNITS,
    TILE_COLUMNS,
    UNIT_SCALES,
    Axis,
    tile_bounds,
)
from geotopics.operators.shapes import join_boxes
from geotopics.operators.weights import keyword_weights, position_weights
from geotopics.plans.joins import spread

_AXIS_FIELDS = ("origin", "end", "step", "count", "scale")


def validate_grids(grids: DataFrame) -> DataFrame:
    """Add a `fault` column with each grid's validation error, or null if it is valid."""
    parameters = [col(name) for name in (*BOUNDS_COLUMNS, "tile_size")]
    exceeds_precision = reduce(
        operator.or_, (F.round(value, 5) != value for value in parameters)
    )
    error_reason = (
        when(~is_finite(*parameters), "missing or non-finite value")
        .when(exceeds_precision, "more than 5 decimals")
        .when(col("tile_size") <= 0, "tile size is not positive")
        .when((col("x1") <= col("x0")) | (col("y1") <= col("y0")), "empty box")
    )
    return grids.withColumn("fault", error_reason)


def filter_valid_grids(grids: DataFrame) -> DataFrame:
    """Return the grids that pass validation."""
    return validate_grids(grids).filter(col("fault").isNull()).drop("fault")


def invalid_grids(grids: DataFrame) -> DataFrame:
    """Return the grids that fail validation, with the reason in `fault`."""
    return validate_grids(grids).filter(col("fault").isNotNull())


def grid_axes(grids: DataFrame) -> DataFrame:
    """Return `grid_id` and the `x` and `y` axis structs of each valid grid, for use with `row_axes`."""

    def build_axis(lower_col: str, upper_col: str) -> Column:
        max_magnitude = greatest(-col(lower_col), col(upper_col))
        scale = coalesce(
            *(when(max_magnitude * scale <= MAX_UNITS, scale) for scale in UNIT_SCALES),
            lit(1)
        )

        def to_units(name: str) -> Column:
            return coalesce(
                (col(name).try_cast("decimal(25,5)") * scale).cast("double"),
                col(name) * scale,
            )

        origin = to_units(lower_col)
        end = to_units(upper_col)
        step = least(to_units("tile_size"), end - origin)
        fields = (
            origin,
            end,
            step,
            ceil(try_divide(end - origin, step) * ALMOST_ONE),
            scale,
        )
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, _AXIS_FIELDS, strict=True)
            )
        )

    return filter_valid_grids(grids).select(
        "grid_id", build_axis("x0", "x1").alias("x"), build_axis("y0", "y1").alias("y")
    )


def row_axes() -> tuple[Axis, Axis]:
    """Return axes backed by the `x` and `y` columns of each row's joined grid."""
    x, y = (Axis(*(col(name)[field] for field in _AXIS_FIELDS)) for name in "xy")
    return x, y


def list_tiles(grids: DataFrame) -> DataFrame:
    """Return every tile of every valid grid, with its bounds and `tile_key`."""
    x, y = row_axes()
    grid_columns = spread(
        grid_axes(grids).withColumn("ix", explode(sequence(lit(0), x.count - 1))),
        "grid_id",
        "ix",
    )
    tiles = grid_columns.withColumn(
        "iy", explode(sequence(lit(0), y.count - 1))
    ).withColumns(tile_bounds(x, y))
    return tiles.select(
        "grid_id",
        *TILE_COLUMNS,
        *BOUNDS_COLUMNS,
        tile_key(col("x0"), col("y0")).alias("tile_key")
    )


def join_points_to_grids(points: DataFrame, grids: DataFrame) -> DataFrame:
    """Join each point to the `grid_axes` of every valid grid that contains it."""
    x, y = row_axes()
    bounds = {
        "west": x.origin / x.scale,
        "south": y.origin / y.scale,
        "east": x.end / x.scale,
        "north": y.end / y.scale,
    }
    return join_boxes(points, grid_axes(grids).withColumns(bounds)).drop(*bounds)


def all_grid_weights(points: DataFrame, grids: DataFrame) -> DataFrame:
    """Compute the `weight` per `grid_id`, tile and `keyword` in a single scan of the points.

    Most points share a position, so they are pre-aggregated by position before the grid join fans them out.
    """
    x, y = row_axes()
    weights_by_position = spread(position_weights(points), "keyword", "lng")
    tiled = join_points_to_grids(weights_by_position, grids).withColumns(
        {"ix": x.index(col("lng")), "iy": y.index(col("lat"))}
    )
    return keyword_weights(tiled, ["grid_id", *TILE_COLUMNS])
