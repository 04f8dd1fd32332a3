"""Tests for parsing feeds and point files, and for writing outputs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from geotopics.presets import ITALY, ITALY_UNEVEN
from geotopics.sources import point_files
from geotopics.sources.feed import parse_lines, read_posts
from geotopics.sources.outputs import WriteStep
from geotopics.sources.point_files import read_points, write_points
from geotopics.sources.synthetic import DEMO_KEYWORDS, generate_synthetic_points
from geotopics.sources.tile_store import TileStore, build_store
from tests.support import INF, NAN, make_df, point, rows

# Synthetic feed lines, most of them intentionally malformed.
LINES_BY_KIND = {
    "post": [
        '{"id": 1}',
        ' {"id": 1, "text": 5, "more": {"a": 1, "a": 2}}\r',
        '{"\\u0069d": 1, "lang": null, "damaged": "x"}',
    ],
    "notice": ["{}", '{"id": null}', '{"ID": 1}', '{"limit": {"track": 1}}'],
    "blank": [None, "", " \t\r\n"],
    "malformed": [
        *[
            '{"id": 1}}',
            '{"id": 1}]',
            '{"id": 1},',
            '{"id": 1}, "a": 2',
            '{"id": 1}, {"id": 2}',
            '[{"id": 1}]',
            '{"id": 1',
        ],
        *[
            "{'id': 1}",
            '{"id": 1,}',
            '{"id": 01}',
            '{"id": 1, "x": NaN}',
            '{"id": 1.0}',
            '{"id": true}',
            "null",
            '"id"',
        ],
        *[
            '{"id": 1, "created_at": 5}',
            '{"id": 1, "user": []}',
            '{"id": 1, "place": {"name": {}}}',
            '{"lang": false}',
        ],
        *[
            '{"id": 1, "coordinates": {"coordinates": ["11", 46]}}',
            '{"id": 1, "entities": {"symbols": ["a"]}}',
        ],
    ],
}


def test_only_well_formed_objects_matching_schema_are_posts_or_notices(spark):
    expected = {line: kind for kind, lines in LINES_BY_KIND.items() for line in lines}
    parsed_df = parse_lines(
        make_df(
            spark, "given string, payload string", [(line, line) for line in expected]
        )
    )
    assert dict(rows(parsed_df, "given", "kind")) == expected


def test_reads_posts_from_feed_files(spark, tmp_path):
    (tmp_path / "feed").write_text(
        '{"id": 1, "user": {"id": 2}, "place": {"id": 3, "name": "Forl\\u00ec"}}\n\n{"id"'
    )
    posts_df = read_posts(spark, str(tmp_path))
    assert rows(posts_df, "post_id", "user_id", "place_id", "place.name") == [
        (1, 2, 3, "Forlì")
    ]


def test_reads_same_points_from_json_array_and_json_lines(spark, tmp_path):
    points = [
        {"lat": 43, "lng": 12.5, "topics": [{"keyword": "a", "weight": 1}]},
        {"lat": 46.1, "lng": None, "topics": None},
    ]
    (tmp_path / "array").write_text(json.dumps(points))
    (tmp_path / "lines").write_text("\r\n\r\n".join(map(json.dumps, points)))
    for file_name in ("array", "lines"):
        assert rows(read_points(spark, f"{tmp_path}/{file_name}")) == [
            tuple(record.values()) for record in points
        ]


def test_chunked_parsing_of_long_lines_preserves_points(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(point_files, "_PIECE_LENGTH", 90)
    points = [
        {"lat": n, "lng": 9, "topics": [{"keyword": '😀},{"lat"},{', "weight": 1}]}
        for n in range(40)
    ]
    nested_points = [{"lat": 50, "lng": 9, "topics": None, "route": points}]
    # Synthetic input: the third line is truncated, and the fourth has a type mismatch in the middle of the array.
    lines = [
        json.dumps(points),
        json.dumps(nested_points),
        json.dumps(points)[:-1],
        json.dumps([*points, {"lat": ""}, *points]),
    ]
    text = "\r\n".join([*lines, json.dumps(points[0]), ""])
    (tmp_path / "points").write_text(text)
    expected = [
        tuple(record.values())[:3] for record in [points[0], *points, *nested_points]
    ]
    assert rows(read_points(spark, f"{tmp_path}/points")) == expected
    assert (
        rows(
            point_files.unpack_files(make_df(spark, "file_text string", [(text,)]), out)
        )
        == expected
    )
    assert rows(out.output("unreadable_lines").read()) == sorted(
        (f"{line}\r",) for line in lines[2:]
    )
    assert (
        point_files._parse_in_chunks(
            make_df(spark, "line string", [(lines[0],)])
        ).count()
        == 20
    )


def test_export_writes_valid_json_lines_and_overwrites_previous_export(spark, out):
    def export_and_read_back(points):
        (folder,) = write_points(make_df(spark, "points", points), out.root).folders()
        lines = [
            line
            for part in Path(folder).glob("part-*")
            for line in part.read_text().splitlines()
        ]
        return [json.loads(line, parse_constant=pytest.fail) for line in lines]

    assert export_and_read_back([point(NAN, 0.1 + 0.2, ("a", INF), None)]) == [
        {
            "point_id": 1,
            "run_no": 1,
            "lat": 0.1 + 0.2,
            "topics": [{"keyword": "a"}, None],
        }
    ]
    assert export_and_read_back([]) == rows(read_points(spark, out.root)) == []


def test_synthetic_points_are_deterministic_per_seed(spark):
    points = rows(
        generate_synthetic_points(spark, 2000), "lng", "lat", "topics.keyword"
    )
    assert points == rows(
        generate_synthetic_points(spark, 2000), "lng", "lat", "topics.keyword"
    )
    assert points != rows(
        generate_synthetic_points(spark, 2000, seed=1), "lng", "lat", "topics.keyword"
    )
    assert (
        {lng for lng, _, _ in points}
        == {lat for _, lat, _ in points}
        == set(range(101))
    )
    assert {keyword for *_, (_, _, keyword) in points} == set(DEMO_KEYWORDS)


def test_failed_rebuild_preserves_previous_tiles_and_grid(spark, out):
    points_df = make_df(spark, "points", [point(11.5, 46.5, "a")])
    build_store(points_df, ITALY, out)
    failing_df = spark.range(1).select(
        raise_error(col("id").cast("string")).cast("bigint").alias("ix")
    )
    with pytest.raises(PySparkException):
        TileStore.of(out).output.replace(failing_df, grid=None)
    assert TileStore.of(out).grid == ITALY and rows(TileStore.of(out).weights()) == [
        (2, 10, "a", 1)
    ]

    build_store(points_df, ITALY_UNEVEN, out)
    assert TileStore.of(out).grid == ITALY_UNEVEN and rows(
        TileStore.of(out).weights()
    ) == [(3, 15, "a", 1)]


def test_increments_are_summed_and_compacted(spark, out):
    store = TileStore.of(out)
    increment_df = make_df(
        spark, "ix long, iy long, keyword string, weight double", [(1, 1, "a", 0.1)]
    )
    for batch_id in [*range(12), 11, 3]:
        store.add(increment_df, ITALY, WriteStep("feed", batch_id))
    assert (
        rows(TileStore.of(out).weights()) == [(1, 1, "a", 1.2)]
        and len(store.output.folders()) < 12
    )
    with pytest.raises(ValueError, match="holds tiles of"):
        store.add(increment_df, ITALY_UNEVEN)


def test_append_is_idempotent_per_writer_and_step(spark, out):
    for writer in ("first", "first", "second"):
        out.output("numbers").append(spark.range(1), WriteStep(writer, 0))
    assert out.output("numbers").read().count() == 2


def test_cleanup_removes_only_versions_from_same_writer(spark, out):
    out.output("numbers").replace(spark.range(1))
    Path(out.path("numbers"), "notes.txt").write_text("someone else's")
    output = out.output("numbers")
    for row_count in range(2, 6):
        output.replace(spark.range(row_count, numPartitions=1))
    assert sorted(path.name for path in Path(out.path("numbers")).iterdir()) == [
        "notes.txt",
        "version=1",
        "version=4",
        "version=5",
    ]
