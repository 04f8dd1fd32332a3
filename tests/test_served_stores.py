"""Test importing dumps as regular tile stores, and publishing the diff between a served store and a new build."""

import json

import pytest

from geotopics.grid import Box, Grid
from geotopics.jobs.answers import query_area
from geotopics.jobs.stores import publish_tile_changes, query_imported_stores
from geotopics.presets import ITALY
from geotopics.sources.tile_json import tiles_to_json
from geotopics.sources.tile_store import TileStore
from tests.support import NAN, make_area, at, post, rows, write_tables


def make_store_entry(store_id, grid_id, x0, y0, size, **topics):
    value = {
        "coords": [[x0, y0], [x0 + size, y0 + size]],
        "topics": list(topics.items()),
    }
    return store_id, grid_id, f"{x0}X{y0}", json.dumps(value)


def read_served_entries(spark, path):
    store = TileStore(spark, path)
    return dict(
        rows(tiles_to_json(store.weights(), store.grid), "tile_key", "tile_json")
    )


def test_imported_grids_are_queryable_independently_and_without_dump(
    spark, tmp_path, out
):
    grids = [
        (1, "wide", 0, 0, 4, 1, 1),
        (2, "same", 0, 0, 4, 1, 1),
        (3, "tall", 0, 0, 2, 6, 2),
        (4, "", 0, 0, 1, 1, 1),
    ]
    dump = [
        *[make_store_entry(1, 1, 0, 0, 1, a=2, b=4)] * 2,
        make_store_entry(2, 1, 1, 0, 1, a=3),
        make_store_entry(3, 2, 3, 0, 1, c=-1),
        make_store_entry(4, 3, 0, 4, 2, e=5, d=5),
        make_store_entry(5, 3, 0, 0, 1, misfit=9),
        make_store_entry(6, 4, 0, 0, 1),
    ]
    areas = [make_area(0.5, 0, 4, 4.5), make_area(0, 0, 1, 4), make_area(0, 0, NAN, 1)]
    data_dir = write_tables(
        tmp_path / "data", grids=grids, tile_store=dump, areas=areas
    )
    results = rows(query_imported_stores(spark, data_dir, out.root))
    assert [row for row in results if row[3]] == [
        (1, 1, 0, "a", 5),
        (1, 1, 1, "a", 5),
        (1, 2, 0, "b", 4),
        (2, 1, 0, "c", -1),
        (3, 1, 0, "d", 5),
        (3, 1, 1, "d", 5),
        (3, 1, 2, "e", 5),
    ]
    assert [row[:2] for row in results if not row[3]] == [
        (1, 3),
        (2, 2),
        (2, 3),
        (3, 2),
        (3, 3),
    ]
    assert rows(out.output("quarantine").read(), "store_id", "misfit") == [
        (5, "off_grid")
    ]

    no_dump_dir = write_tables(tmp_path / "later", areas=areas)
    assert (
        rows(query_imported_stores(spark, no_dump_dir, out.root, build=False))
        == results
    )
    assert TileStore(spark, out.path("imported/3/tiles")).grid == Grid(0, 0, 2, 6, 2)
    area_result = query_area(
        spark, no_dump_dir, out.path("imported/1"), box=Box(1, 0, 2, 1), build=False
    )
    assert rows(area_result) == [(0, "a", 3)]


def test_only_changed_tiles_are_published(spark, tmp_path, out):
    late = {"received_at": at(days=21)}
    posts = [
        post(1, (9.05, 36), "same"),
        post(2, (9.1, 36), "gone"),
        post(3, (9.2, 36), "new", **late),
        post(4, (9.3, 36), "b", "kept"),
        post(5, (9.3, 36), "a"),
        post(6, (9.3, 36), "B", "c", **late),
        post(7, (9.4, 36), "swapped"),
        post(8, (9.4, 36), "swapped", **late),
        post(9, (9.5, 36), "never", **late),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        posts=posts,
        post_deletions=[(n, at()) for n in (2, 5, 7, 7, 9)],
    )
    assert rows(publish_tile_changes(spark, data_dir, out.root)) == [
        ("9.1X36.0", "delete", 0, 1, 0, "gone", None),
        ("9.2X36.0", "add", 1, 0, 0, None, "new"),
        ("9.3X36.0", "replace", 1, 1, 1, "a", "b"),
    ]
    assert publish_tile_changes(
        spark, data_dir, out.root, served=out.path("tiles")
    ).isEmpty()
    with pytest.raises(ValueError, match="served store"):
        publish_tile_changes(
            spark, data_dir, out.root, served=out.path("tiles"), grid=ITALY
        )


def test_applying_changes_to_served_entries_reproduces_new_build(
    spark, sample_dir, out
):
    publish_tile_changes(spark, sample_dir, out.root)
    entries = read_served_entries(spark, out.path("served/tiles"))
    for key, action, value in rows(out.output("changes").read()):
        assert (key in entries, value is None) == (action != "add", action == "delete")
        assert entries.pop(key, None) != value
        if value:
            entries[key] = value
    assert entries == read_served_entries(spark, out.path("tiles"))
