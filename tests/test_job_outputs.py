"""Tests for the side outputs that jobs write in addition to their returned result."""

import json
from functools import partial
from pathlib import Path

import pytest

from geotopics import Box
from geotopics.jobs import answers, ingest, stores, tiling
from geotopics.presets import ITALY_UNEVEN
from geotopics.sources.inputs import read_input
from geotopics.sources.tile_json import tiles_from_json
from tests.support import NAN, point, post, rows, write_tables

# Synthetic examples of a truncated post line and a truncated point line.
CUT_POST = '{"id": 2, "us'
CUT_POINT = '[{"lat": 4'


def test_splits_feed_into_posts_and_malformed_lines(spark, tmp_path, out):
    lines = [
        {"payload": text}
        for text in ('{"id": 1, "place": {"name": "Trento"}}', CUT_POST, "", "{}")
    ]
    ingest.parse_feed(spark, write_tables(tmp_path, feed_lines=lines), out.root)
    assert rows(
        out.output("lines", by="kind").read(["post"]), "post_id", "place.name"
    ) == [(1, "Trento")]
    assert rows(
        out.output("lines", by="kind").read(["malformed"]), "line_id", "payload"
    ) == [(2, CUT_POST)]


def test_unreadable_lines_are_saved_with_source_file_metadata(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, point_files=[(5, "a.json", f"{{}}\n\n{CUT_POINT}")]
    )
    assert ingest.read_point_files(spark, data_dir, out.root).count() == 1
    assert rows(out.output("unreadable_lines").read()) == [(5, "a.json", CUT_POINT)]


def test_collection_without_history_or_points_writes_no_archive(spark, tmp_path, out):
    read_input(
        spark, write_tables(tmp_path, posts=[post(1, None, "a")]), "posts"
    ).write.parquet(f"{tmp_path}/new/posts.parquet")
    assert ingest.resume_collection(spark, f"{tmp_path}/new", out.root).count() == 0
    assert not Path(out.path("points")).exists()


def test_collection_resumes_from_its_own_archive(spark, tmp_path, out):
    files = [
        (
            1,
            "old.json",
            json.dumps(
                {"lat": 46, "lng": 11, "topics": [{"keyword": "old", "weight": 1}]}
            ),
        )
    ]
    first_post = post(1, (11, 46), "first")
    second_post = post(2, (11, 46), "second")
    for posts, earlier, new in (
        ([first_post], "old", "first"),
        ([second_post], "first old", "second"),
        ([second_post], "first old second", ""),
    ):
        archive_df = ingest.resume_collection(
            spark, write_tables(tmp_path, point_files=files, posts=posts), out.root
        )
        expected = [("earlier", keyword) for keyword in earlier.split()] + [
            ("new", keyword) for keyword in new.split()
        ]
        assert rows(archive_df, "origin", "keywords") == expected


def test_merged_store_supports_ad_hoc_area_queries(spark, tmp_path, out):
    def make_entry(store_id, grid_id, size, weight):
        value = {
            "coords": [[9, 36], [9 + size, 36 + size]],
            "topics": [["a", weight]],
            "main": ["a", weight],
        }
        return store_id, grid_id, "9.0X36.0", json.dumps(value)

    grids = [(1, "fine", 9, 36, 17, 48, 1), (2, "coarse", 9, 36, 17, 48, 2)]
    data_dir = write_tables(
        tmp_path,
        grids=grids,
        tile_store=[
            make_entry(1, 1, 1, 2),
            make_entry(2, 1, 1, 3),
            make_entry(3, 2, 2, 1),
        ],
    )
    stores.merge_tile_stores(spark, data_dir, out.root)
    run_query = partial(
        answers.query_area,
        spark,
        data_dir,
        out.root,
        box=Box(9, 36, 9.5, 36.5),
        build=False,
    )
    assert rows(run_query()) == [(0, "a", 5), (1, "a", 5)]
    assert rows(run_query(grid=ITALY_UNEVEN.resized(2))) == [(0, "a", 1)]
    with pytest.raises(ValueError, match="choose one of the grids"):
        run_query(grid=ITALY_UNEVEN)


def test_geofencing_preserves_all_post_columns(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        posts=[post(1, (9.529996, 36.14), "A", lang="it"), post(2, (9.52999, 40), "A")],
    )
    ingest.geofence_posts(spark, data_dir, out.root)
    assert (
        rows(out.output("posts").read())
        == rows(read_input(spark, data_dir, "posts"))[:1]
    )


def test_invalid_points_are_quarantined_unchanged(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        points=[point(11, 46, "a", ("b", NAN), None), point(200, 46, "a", None)],
    )
    ingest.validate_points(spark, data_dir, out.root)
    assert rows(out.output("points").read(), "point_id", "topics.keyword") == [
        (1, ["a"])
    ]
    assert rows(out.output("quarantine").read(), "status", "topics.keyword") == [
        ("off_earth", ["a", None])
    ]


def test_exported_entries_decode_to_tile_weights(spark, odd_dir):
    decoded = rows(
        tiles_from_json(tiling.export_tile_json(spark, odd_dir, grid=ITALY_UNEVEN)),
        "x0",
        "y0",
        "topics",
    )
    weights = [
        (x0, y0, topic["keyword"], topic["weight"])
        for x0, y0, topics in decoded
        for topic in topics
    ]
    expected = rows(
        tiling.rebuild_tiles(spark, odd_dir), "x0", "y0", "keyword", "weight"
    )
    assert weights == sorted(expected, key=lambda row: (*row[:2], -row[3], row[2]))


def test_exported_responses_match_ranked_results(spark, odd_dir, out):
    decoded = []
    for area_id, text in rows(answers.export_area_json(spark, odd_dir, out.root)):
        response = json.loads(text)
        assert (response["main"] is None) == (response["topics"] is None)
        pairs = [response["main"] or [None, None], *(response["topics"] or [])]
        decoded += [(area_id, rank, *pair) for rank, pair in enumerate(pairs)]
    assert decoded == rows(answers.query_areas(spark, odd_dir, out.root, build=False))


def test_pyramid_level_partition_can_be_read_independently(spark, odd_dir, out):
    pyramid = rows(tiling.tile_pyramid(spark, odd_dir, out.root))
    (partition_dir,) = out.output("pyramid", by="level").folders([3])
    assert rows(spark.read.parquet(partition_dir)) == [
        row[1:] for row in pyramid if row[0] == 3
    ]


def test_stored_tiles_can_be_queried_without_feed(spark, odd_dir, tmp_path, out):
    expected = rows(
        answers.feed_to_area_topics(spark, odd_dir, out.root, grid=ITALY_UNEVEN)
    )
    areas_only_dir = write_tables(
        tmp_path, areas=rows(read_input(spark, odd_dir, "areas"))
    )
    assert (
        rows(answers.feed_to_area_topics(spark, areas_only_dir, out.root, build=False))
        == expected
    )
    assert rows(
        out.output("answers").read(), "area_id", "main.keyword", "main.weight"
    ) == [row[:3] for row in expected]


def test_request_joins_to_its_full_ranking(spark, odd_dir, out):
    statuses = dict(
        rows(answers.answer_requests(spark, odd_dir, out.root), "request_id", "status")
    )
    ranking_df = (
        out.output("answers")
        .read()
        .filter("request_id = 0")
        .join(out.output("rankings").read(), "span")
    )
    assert rows(ranking_df, "rank", "keyword", "weight") == rows(
        answers.query_area(spark, odd_dir, out.root, build=False)
    )
    rejected = dict(rows(out.output("rejected").read(), "request_id", "fault"))
    assert rejected == {
        request_id: status
        for request_id, status in statuses.items()
        if status not in ("ok", "empty")
    }


def test_entries_matching_no_grid_are_quarantined(spark, odd_dir, out):
    stores.merge_tile_stores(spark, odd_dir, out.root)
    audit_rows = rows(
        stores.audit_tile_store(spark, odd_dir), "store_id", "tile_key", "status"
    )
    invalid_rows = [
        row
        for row in audit_rows
        if row[2] in ("unreadable", "unknown_grid", "off_grid")
    ]
    assert (
        rows(out.output("quarantine").read(), "store_id", "tile_key", "misfit")
        == invalid_rows
    )
