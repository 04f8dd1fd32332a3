"""Tests for map jobs on inputs large enough to exercise code paths that small grids skip."""

from geotopics.jobs import maps, maps_sql
from geotopics.operators import topic_maps
from tests.support import assert_same_rows, connect_duckdb, point, rows, write_tables


def test_finds_similar_tiles_across_blocks(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(topic_maps, "_TILES_PER_BLOCK", 150)
    expected = connect_duckdb(sample_dir).execute(maps_sql.SIMILAR_TILES).fetchall()
    assert_same_rows(rows(maps.similar_tiles(spark, sample_dir)), expected)


def test_winding_region_is_one_component_and_excludes_diagonal_neighbours(
    spark, tmp_path
):
    winding_tiles = [
        (ix, iy)
        for ix in range(30)
        for iy in range(21)
        if iy % 2 == 0 or ix == (29 if iy % 4 == 1 else 0)
    ]
    points = [
        point(9.05 + ix / 10, 36.05 + iy / 10, "a")
        for ix, iy in [*winding_tiles, (30, 21)]
    ]
    regions_df = maps.topic_regions(spark, write_tables(tmp_path, points=points))
    assert set(rows(regions_df, "region_ix", "region_iy", "region_tiles")) == {
        (0, 0, len(winding_tiles)),
        (30, 21, 1),
    }
