"""Column expressions for rounding and exact summation.

A weight is always the double nearest to a number with two decimals. `sum_weights` sums the high part (a multiple
of 2**20) and the remainder (in hundredths) separately, so sums are exact up to about 9e21 and independent of row
order and partitioning. Unlike wide decimals, this keeps the aggregation buffers primitive.
"""

import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    format_string,
    greatest,
    least,
    lit,
    regexp_replace,
    rint,
    signum,
    when,
)

from geotopics.grid import UNITS_PER_DEGREE

# At or above this magnitude, doubles lack the precision for a fifth decimal.
_MAX_ROUNDABLE_DEGREES = 1e11
_WEIGHT_SPLIT_UNIT = 2.0**20
# High parts are scaled down by this factor before summing, so the sum cannot overflow for any row count.
_OVERFLOW_SCALE = 2.0**64


def is_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite. The result is never null."""
    checks = (F.abs(value) < float("inf") for value in values)
    return coalesce(reduce(operator.and_, checks), lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def round_coordinate(degrees: Column) -> Column:
    """Round a coordinate to 5 decimals, with exact ties rounded away from zero.

    Floating-point error in scaling can produce a false tie. The high and low bits scale exactly when
    split, so the rounding direction is exact without allocating a BigDecimal per row.
    """
    magnitude = F.abs(degrees)
    floor_units = floor(magnitude * UNITS_PER_DEGREE)
    high_bits = magnitude.cast("float").cast("double")
    midpoint_offset = (high_bits * UNITS_PER_DEGREE - (floor_units + 0.5)) + (
        magnitude - high_bits
    ) * UNITS_PER_DEGREE
    units = signum(degrees).cast("bigint") * (
        floor_units + (midpoint_offset >= 0).cast("bigint")
    )
    return when(magnitude < _MAX_ROUNDABLE_DEGREES, units / UNITS_PER_DEGREE).otherwise(
        degrees
    )


def to_hundredths(weight: Column | str) -> Column:
    """Convert a weight to a whole number of hundredths."""
    return rint((col(weight) if isinstance(weight, str) else weight) * 100)


def round_weight(weight: Column) -> Column:
    """Round a weight to 2 decimals, ties away from zero. Most weights are already rounded and take a fast path."""
    return when(to_hundredths(weight) / 100 == weight, weight).otherwise(
        F.round(weight, 2)
    )


def sum_weights(weight: Column | str = "weight") -> Column:
    """Aggregate: return the exact sum of finite weights with 2 decimals, clamped to the finite range of a double."""
    weight = col(weight) if isinstance(weight, str) else weight
    remainder = when(F.abs(weight) < _WEIGHT_SPLIT_UNIT, weight).otherwise(
        weight % _WEIGHT_SPLIT_UNIT
    )
    high_sum = F.sum((weight - remainder) * (1 / _OVERFLOW_SCALE)) * _OVERFLOW_SCALE
    hundredths = F.sum(to_hundredths(remainder).cast("bigint"))
    approx_sum = greatest(
        least(high_sum + hundredths / 100, lit(sys.float_info.max)),
        lit(-sys.float_info.max),
    )
    return when(F.abs(high_sum) > 2**53 / 100, approx_sum).otherwise(
        (high_sum * 100 + hundredths) / 100
    )


def count_as_weight() -> Column:
    """Aggregate: return the row count as a weight, with each row contributing 1."""
    return count("*").cast("double")


def tile_key(x0: Column, y0: Column) -> Column:
    """Build a tile's key for a key-value store from its lower left corner, e.g. `9.0X36.125`."""
    return concat(_format_decimal(x0), lit("X"), _format_decimal(y0))


def _format_decimal(degrees: Column) -> Column:
    return regexp_replace(format_string("%.5f", degrees + 0.0), "0{1,4}$", "")
