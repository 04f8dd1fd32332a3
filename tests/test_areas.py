"""Tests for tiles and area queries against hand-computed results on a six-tile grid."""

import json

import json
import sys

import pytest
from pyspark.sql.functions import array, lit, struct

from geotopics import Box, Grid
from geotopics.operators.area_reports import rank_topics_by_lift
from geotopics.operators.areas import AreaQueryResults, query_area
from geotopics.operators.tiles import (
    nest_tiles,
    non_empty_tiles,
    chunk_tile_topics,
    tile_topic_weights,
)
from geotopics.sources.tile_json import tiles_from_json, tiles_to_json
from tests.support import make_area, make_df, point, rows

GRID = Grid(0, 0, 2.5, 2, tile_size=1)
POINTS = [
    point(0, 0, ("a", 3), "b"),
    point(0.5, 0.5, ("a", 2), "b", ("b", 2)),
    point(1, 0.5, "b", ("c", 4)),
    point(0.99999, 1, ("c", 0.1), ("c", 0.2)),
    point(2.5, 2, ("e", 2), ("d", 2)),
    point(2.50001, 1, ("z", 9)),
    point(-0.00001, 0, ("z", 9)),
    point(None, 1, ("z", 9)),
    point(1.5, 1.5),
]
A, B, C = ("a", 5), ("b", 5), ("c", 4.3)
EMPTY_RESULT = [(None, None)]
# Maps each bounding box to its main topic, followed by its listed topics.
EXPECTED_BY_AREA = {
    (0, 0, 1, 1): [A, A],
    (0, 0, 2, 1): [A, A, B],
    (0.9, 0.9, 1.1, 1.1): [A, A, B, C],
    (1, 0, 2, 1): [("c", 4)],
    (1, 1, 2, 2): EMPTY_RESULT,
    (0.5, 0.5, 0.5, 0.5): [A, A],
    (1, 0, 1, 1): EMPTY_RESULT,
    (0.7, 0.7, 0.2, 0.2): [A, A],
    (2, 2, 0, 0): EMPTY_RESULT,
    (2.7, 1, 3, 2): [("d", 2)],
    (-5, -5, 9, 9): [A, A, B, C],
    (0.12345, 0, 1, 1): [A, A],
}


@pytest.fixture(scope="module")
def weights(spark):
    return make_df(
        spark,
        "ix long, iy long, keyword string, weight double",
        rows(tile_topic_weights(make_df(spark, "points", POINTS), GRID)),
    )


def test_excludes_tiles_without_topics(weights):
    assert rows(non_empty_tiles(weights, GRID)) == [
        (0, 0, 0, 0, 1, 1),
        (0, 1, 0, 1, 1, 2),
        (1, 0, 1, 0, 2, 1),
        (2, 1, 2, 1, 2.5, 2),
    ]


def test_serializes_tiles_as_key_value_entries(weights):
    entries = rows(tiles_to_json(weights, GRID), "tile_key", "tile_json")
    assert {key: json.loads(value) for key, value in entries} == {
        "0.0X0.0": {
            "coords": [[0, 0], [1, 1]],
            "topics": [["a", 5], ["b", 4]],
            "main": ["a", 5],
        },
        "0.0X1.0": {
            "coords": [[0, 1], [1, 2]],
            "topics": [["c", 0.3]],
            "main": ["c", 0.3],
        },
        "1.0X0.0": {
            "coords": [[1, 0], [2, 1]],
            "topics": [["c", 4], ["b", 1]],
            "main": ["c", 4],
        },
        "2.0X1.0": {
            "coords": [[2, 1], [2.5, 2]],
            "topics": [["d", 2], ["e", 2]],
            "main": ["d", 2],
        },
    }


def test_multi_chunk_tile_round_trips_through_json(strained_spark):
    topics = [
        ("null", 1e15),
        ("5", 123456789.01),
        ("[]", 1),
        ('"\\\n', 0.07),
        ("😀", 0),
        ("", -1),
    ]
    weights_df = tile_topic_weights(
        make_df(strained_spark, "points", [point(2.5, 2, *topics)]), GRID
    )
    assert chunk_tile_topics(weights_df).count() > 1
    columns = ["x0", "y0", "x1", "y1", "topics", "main"]
    entries = [{"keyword": keyword, "weight": weight} for keyword, weight in topics]
    for tiles_df in (
        tiles_from_json(tiles_to_json(weights_df, GRID)),
        nest_tiles(weights_df, GRID),
    ):
        assert rows(tiles_df, *columns) == [(2, 1, 2.5, 2, entries, entries[0])]


@pytest.mark.parametrize("bounds", EXPECTED_BY_AREA)
def test_single_area_query(weights, bounds):
    assert rows(query_area(weights, GRID, Box(*bounds))) == [
        (rank, *topic) for rank, topic in enumerate(EXPECTED_BY_AREA[bounds])
    ]


def test_batch_area_query(spark, weights):
    ranked_df = AreaQueryResults(
        weights,
        GRID,
        make_df(spark, "areas", [make_area(*bounds) for bounds in EXPECTED_BY_AREA]),
    ).ranked()
    assert rows(ranked_df) == [
        (area_id, rank, *topic)
        for area_id, topics in enumerate(EXPECTED_BY_AREA.values(), 1)
        for rank, topic in enumerate(topics)
    ]


def test_threshold_is_configurable(weights):
    assert rows(query_area(weights, GRID, Box(1, 0, 2, 1), threshold=0)) == [
        (0, "c", 4),
        (1, "c", 4),
        (2, "b", 1),
    ]


def test_nested_results_distinguish_below_threshold_from_no_topics(spark, weights):
    areas_df = make_df(
        spark,
        "areas",
        [make_area(0, 0, 2, 2), make_area(1, 0, 2, 1), make_area(1, 1, 2, 2)],
    )
    nested = rows(
        AreaQueryResults(weights, GRID, areas_df).nested(),
        "area_id",
        "main.weight",
        "topics.keyword",
    )
    assert nested == [(1, 5, ["a", "b", "c"]), (2, 4, []), (3, None, None)]


def test_large_result_yields_single_record_and_response(spark):
    topic_count = 100_005
    weights_df = spark.range(topic_count).selectExpr(
        "0L AS ix", "id % 2 AS iy", "string(id) AS keyword", "id + 5D AS weight"
    )
    results = AreaQueryResults(
        weights_df, GRID, make_df(spark, "areas", [make_area(0, 0, 2, 2)])
    )
    pairs = [[str(i), i + 5] for i in reversed(range(topic_count))]
    assert rows(results.nested(), "topics.keyword") == [
        ([keyword for keyword, _ in pairs],)
    ]
    assert [json.loads(text) for _, text in rows(results.responses())] == [
        {"main": pairs[0], "topics": pairs}
    ]


def test_sums_of_extreme_weights_are_exact_and_finite(spark):
    cases = {
        "cancelled": ([1e15, 0.01, -1e15], 0.01),
        "far apart": ([1e20, 12345678.91, -1e20], 12345678.91),
        "alone": ([1e307], 1e307),
        "there and back": ([1.5e308, 1.5e308, 5, -1.5e308, -1.5e308], 5),
        "too much": ([-1.5e308] * 2, -sys.float_info.max),
    }
    points = [
        point(0, 0, *((name, weight) for weight in weights))
        for name, (weights, _) in cases.items()
    ]
    sums = rows(
        tile_topic_weights(make_df(spark, "points", points), GRID), "keyword", "weight"
    )
    assert dict(sums) == {name: total for name, (_, total) in cases.items()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_are_exact_regardless_of_partitioning(spark, partitions):
    topic = struct(lit("a").alias("keyword"), lit(0.07).alias("weight"))
    points_df = spark.range(1_000_001, numPartitions=partitions).withColumns(
        {"lng": lit(1.0), "lat": lit(1.0), "topics": array(topic)}
    )
    assert rows(tile_topic_weights(points_df, GRID)) == [(1, 1, "a", 70000.07)]


def test_lift_ranking_is_exact_beyond_double_precision(spark):
    large_weight = 10**10
    points = [
        point(0, 0, ("higher", large_weight + 0.01), ("lower", 2 * large_weight)),
        point(2, 2, ("higher", 0.01), ("lower", 0.02)),
    ]
    ranked_df = rank_topics_by_lift(
        make_df(spark, "points", points),
        make_df(spark, "areas", [make_area(0, 0, 1, 1)]),
        GRID,
        10,
    )
    assert rows(ranked_df, "rank", "keyword") == [(1, "higher"), (2, "lower")]
