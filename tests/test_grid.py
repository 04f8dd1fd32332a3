"""Tests for grid parameter validation and tile boundary handling."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from geotopics import Box, Grid
from geotopics.functions.numbers import tile_key
from geotopics.operators.grid_tables import all_grid_weights, invalid_grids, list_tiles
from geotopics.operators.grids import snap_to_grid
from geotopics.operators.tiles import tile_topic_weights
from geotopics.presets import ITALY_UNEVEN
from geotopics.sources.inputs import read_input
from tests.support import INF, NAN, make_df, point, rows

INVALID_GRIDS = {
    (9, 36, 17, 48, 0): "tile size is not positive",
    (9, 36, 17, 48, -1): "tile size is not positive",
    (9, 36, 17, 48, 1 / 3): "more than 5 decimals",
    (9.000001, 36, 17, 48, 1): "more than 5 decimals",
    (17, 48, 9, 36, 1): "empty box",
    (9, 36, 17, 36, 1): "empty box",
    (9, 36, None, 48, 1): "missing or non-finite value",
    (9, 36, 17, 48, NAN): "missing or non-finite value",
}


@pytest.mark.parametrize("parameters", INVALID_GRIDS)
def test_rejects_invalid_grids(parameters):
    with pytest.raises(ValueError):
        Grid(*parameters)


def test_reports_invalid_grid_rows_with_reason(spark):
    grids_df = make_df(
        spark,
        "grids",
        [
            (grid_id, None, *grid)
            for grid_id, grid in enumerate([*INVALID_GRIDS, (0.57, 0, 1, 1, 0.00001)])
        ],
    )
    assert rows(invalid_grids(grids_df), "grid_id", "fault") == list(
        enumerate(INVALID_GRIDS.values())
    )


@pytest.mark.parametrize("size", [1e9, 123456789012.5, 1e18, 1e300])
def test_grid_supports_very_large_extents(spark, size):
    parameters = (-size, 0.0, size, 2 * size, size)
    grids_df = make_df(spark, "grids", [(1, None, *parameters)])
    points_df = make_df(spark, "points", [point(-size / 2, size, "a")])
    tiles = rows(list_tiles(grids_df), "ix", "iy", "x1", "y1", "tile_key")
    assert [tile[:4] for tile in tiles] == [
        (ix, iy, ix * size, (iy + 1) * size) for ix in (0, 1) for iy in (0, 1)
    ]
    assert tiles[-1][-1] == f"0.0X{Decimal(str(size)):.1f}"
    assert rows(all_grid_weights(points_df, grids_df), "ix", "iy") == [(0, 1)]
    assert rows(tile_topic_weights(points_df, Grid(*parameters)), "ix", "iy") == [
        (0, 1)
    ]


@pytest.mark.parametrize("bound", [None, NAN, INF])
def test_box_requires_finite_bounds(bound):
    with pytest.raises(ValueError, match="y1"):
        Box(10, 45, 12, bound)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    origin=st.integers(-18_000_000, 18_000_000),
    step=st.integers(1, 300_000),
    tiles=st.floats(0.01, 60),
)
@example(origin=900_000, step=10_000, tiles=80)
@example(origin=-57_000, step=1_000, tiles=114)
def test_tile_indexes_match_binary_search_on_exact_edges(spark, origin, step, tiles):
    end = origin + math.ceil(step * tiles)
    *lower_edges, last_edge = (
        float(Fraction(units, 100_000)) for units in range(origin, end + step, step)
    )
    axis = Grid(lower_edges[0], 0, end / 100_000, 1, step / 100_000).x
    values = [
        math.nextafter(edge, direction)
        for edge in [*lower_edges, last_edge, end / 100_000]
        for direction in (-INF, edge, INF)
    ]
    x = col("x")
    indexes_df = make_df(spark, "x double", zip([*values, -1e308, 1e308])).select(
        x, axis.index(x), axis.first_touched(x), axis.last_touched(x)
    )
    assert axis.count == len(lower_edges)
    for value, index, first, last in rows(indexes_df):
        assert index == bisect_right(lower_edges, value) - 1
        assert first == bisect_right([*lower_edges[1:], last_edge], value)
        assert last == bisect_left(lower_edges, value) - 1


def test_snap_to_grid_is_idempotent(spark, sample_dir):
    columns = ["area_id", "west", "south", "east", "north"]
    snapped_df = snap_to_grid(read_input(spark, sample_dir, "areas"), ITALY_UNEVEN)
    resnapped_df = snap_to_grid(
        snapped_df.select(columns).toDF("area_id", "x0", "y0", "x1", "y1"), ITALY_UNEVEN
    )
    assert rows(resnapped_df, *columns, "tile_count") == rows(
        snapped_df, *columns, "tile_count"
    )


def test_tile_keys_use_plain_decimal_notation(spark):
    expected_keys = {
        (-10, 100): "-10.0X100.0",
        (-0.0, -0.00001): "0.0X-0.00001",
        (9, 36.125): "9.0X36.125",
    }
    corners_df = make_df(spark, "x double, y double", expected_keys)
    assert rows(corners_df.select(tile_key(col("x"), col("y")))) == list(
        zip(expected_keys.values())
    )
