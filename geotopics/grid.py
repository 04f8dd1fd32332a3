"""Bounding boxes, grids and the arithmetic that maps coordinates to tiles.

x is longitude and y is latitude, in degrees on a flat plane. Floating-point division misplaces points on
tile edges ((9.1 - 9) / 0.1 is just under 1), so grids use fixed-point units of 0.00001 degree.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, least, lit, rint

UNITS_PER_DEGREE = 100_000
# Up to this limit, unit counts and their sums are integers that a double represents exactly. A larger grid
# uses the first scale in `UNIT_SCALES` that fits, so its edges keep 14 significant digits.
MAX_UNITS = 1e14
UNIT_SCALES = (UNITS_PER_DEGREE, 10_000, 1000, 100, 10, 1)
# The tolerance is smaller than any true remainder when dividing units, but absorbs rounding error beyond `MAX_UNITS`.
ALMOST_ONE = 1 - 2**-50

TILE_COLUMNS = ["ix", "iy"]
BOUNDS_COLUMNS = ["x0", "y0", "x1", "y1"]


@dataclass(frozen=True)
class Box:
    """A bounding box with finite bounds. It may be degenerate or inverted."""

    x0: float
    y0: float
    x1: float
    y1: float

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value is None or not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number, not {value}")

    def contains(self) -> Column:
        """Check whether a row's `lng` and `lat` lie in the box, inclusive of all four edges."""
        return col("lng").between(self.x0, self.x1) & col("lat").between(
            self.y0, self.y1
        )


@dataclass(frozen=True, eq=False)
class Axis:
    """One axis of a grid, in fixed-point units. The fields are scalars, or columns if each row has its own grid."""

    origin: float | Column
    end: float | Column
    step: float | Column
    count: int | Column
    scale: int | Column

    def index(self, degrees: Column) -> Column:
        """Return the tile index of a coordinate within the axis range. The last tile includes the end of the axis."""
        return least(self._steps_to(degrees, strictly_below=False), lit(self.count - 1))

    def first_touched(self, low: Column) -> Column:
        """Return the index of the first tile whose unclipped upper edge is above `low`, or `count` if there is none."""
        return greatest(self._steps_to(low, strictly_below=False), lit(0))

    def last_touched(self, high: Column) -> Column:
        """Return the index of the last tile whose lower edge is below `high`, or -1 if there is none."""
        return least(self._steps_to(high, strictly_below=True), lit(self.count - 1))

    def lower_edge(self, index: Column) -> Column:
        """Return the double nearest to the tile's exact decimal lower edge."""
        return (index * self.step + self.origin) / self.scale

    def upper_edge(self, index: Column) -> Column:
        """Return the tile's upper edge, clipped to the end of the axis."""
        return least((index + 1) * self.step + self.origin, lit(self.end)) / self.scale

    def _steps_to(self, degrees: Column, strictly_below: bool) -> Column:
        """Return the index of the last edge at or below (or strictly below) a coordinate, clamped to -1..count."""
        nearest_units = rint(degrees * self.scale)
        snapped = nearest_units / self.scale
        overshoots = degrees <= snapped if strictly_below else degrees < snapped
        steps = (nearest_units - overshoots.cast("int") - self.origin) / self.step
        return floor(least(greatest(steps, lit(-1)), lit(self.count)))


@dataclass(frozen=True)
class Grid(Box):
    """A bounding box divided into square tiles, indexed from 0 at the lower left.

    A tile includes its lower edges but not its upper ones, except along the top and right of the
    grid. The last column and row are clipped to the box.
    """

    tile_size: float

    def __post_init__(self) -> None:
        super().__post_init__()
        for name, value in vars(self).items():
            if round(value, 5) != value:
                raise ValueError(f"{name} has more than 5 decimals: {value}")
        if self.tile_size <= 0:
            raise ValueError(f"tile_size must be positive, not {self.tile_size}")
        if self.x1 <= self.x0 or self.y1 <= self.y0:
            raise ValueError(
                "the grid is empty: its upper right corner must lie beyond its lower left"
            )

    @property
    def x(self) -> Axis:
        """The longitude axis."""
        return self._axis(self.x0, self.x1)

    @property
    def y(self) -> Axis:
        """The latitude axis."""
        return self._axis(self.y0, self.y1)

    @property
    def tile_count(self) -> int:
        """The total number of tiles, including empty ones."""
        return self.x.count * self.y.count

    def resized(self, tile_size: float) -> Grid:
        """Return a grid with the same bounds and a different tile size."""
        return replace(self, tile_size=tile_size)

    def has_tile(self) -> Column:
        """Check whether a row's `ix` and `iy` are valid tile indices for this grid."""
        return col("ix").between(0, self.x.count - 1) & col("iy").between(
            0, self.y.count - 1
        )

    def tile_number(self, ix: Column, iy: Column) -> Column:
        """Encode a tile as a zero-based linear index that sorts like (ix, iy)."""
        return ix * self.y.count + iy

    def tile_of(self, linear_index: Column, prefix: str = "") -> tuple[Column, Column]:
        """Decode a linear index from `tile_number` into `ix` and `iy`."""
        return floor(linear_index / self.y.count).alias(f"{prefix}ix"), (
            linear_index % self.y.count
        ).alias(f"{prefix}iy")

    def _axis(self, low: float, high: float) -> Axis:
        scale = next(
            (scale for scale in UNIT_SCALES if max(-low, high) * scale <= MAX_UNITS), 1
        )
        origin, end, step = (
            _degrees_to_units(degrees, scale) for degrees in (low, high, self.tile_size)
        )
        return Axis(
            origin,
            end,
            step,
            max(math.ceil((end - origin) / step * ALMOST_ONE), 1),
            scale,
        )


def _degrees_to_units(degrees: float, scale: int) -> float:
    return min(float(Decimal(str(degrees)) * scale), sys.float_info.max)


def tile_bounds(x: Axis, y: Axis) -> dict[str, Column]:
    """Return the bounds of the tile identified by a row's `ix` and `iy`."""
    ix, iy = col("ix"), col("iy")
    return {
        "x0": x.lower_edge(ix),
        "y0": y.lower_edge(iy),
        "x1": x.upper_edge(ix),
        "y1": y.upper_edge(iy),
    }
