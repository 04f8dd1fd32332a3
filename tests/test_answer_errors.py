"""Tests comparing tile-based and exact point-based answers with long-tail keywords. All rows are synthetic."""

import random

from geotopics.jobs.answers import area_answer_error
from geotopics.jobs.answers_sql import AREA_ANSWER_ERROR
from tests.support import (
    NAN,
    make_area,
    assert_same_rows,
    connect_duckdb,
    point,
    rows,
    write_tables,
)
from tests.test_shuffle_volume import MB, measure_shuffle_bytes


def test_long_tail_keywords_are_not_reshuffled_per_tile_size(spark, tmp_path):
    rng = random.Random(4)
    points = [
        point(
            rng.uniform(10, 12),
            rng.uniform(44, 46),
            f"common{n % 3}",
            (f"rare{n}", rng.choice([1, 0.25, -2])),
        )
        for n in range(30_000)
    ]
    squares = [
        (rng.uniform(9.5, 12), rng.uniform(43.5, 46), rng.choice([0.02, 0.3, 1.1]))
        for _ in range(40)
    ]
    data_dir = write_tables(
        tmp_path,
        points=points,
        areas=[make_area(x, y, x + side, y + side) for x, y, side in squares],
    )
    errors, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows(area_answer_error(spark, data_dir))
    )
    assert_same_rows(errors, connect_duckdb(data_dir).sql(AREA_ANSWER_ERROR).fetchall())
    assert shuffle_bytes < 6 * MB


def test_aggregation_preserves_edge_case_rows_and_main_topic_not_ranked_first_in_any_tile(
    strained_spark, tmp_path
):
    points = [
        point(10.15, 44.15, ("west", 3), ("both", 2), ("fickle", 9), "rare"),
        point(
            10.35,
            44.15,
            ("east", 3),
            ("both", 2),
            ("fickle", -9),
            (None, 5),
            ("broken", NAN),
            None,
        ),
        *[point(12.05, 40.05, ("sad", -1), ("sadder", -2))] * 2,
        point(None, 44.15, "nowhere"),
        point(10.15, 44.15),
    ]
    wide_area = make_area(10, 44, 10.5, 44.5) | {"area_id": 1}
    areas = [
        wide_area,
        make_area(10.14, 44.14, 10.16, 44.16),
        make_area(12, 40, 13, 41),
        make_area(None, 44, 11, 45),
    ]
    data_dir = write_tables(
        tmp_path, points=points, areas=areas + [wide_area | {"area_id": 5}] * 2
    )
    assert rows(
        area_answer_error(strained_spark, data_dir, tiles_per_degree=(1, 10))
    ) == [
        (1, 1, 11, 11, "both", "both", True),
        (1, 10, 11, 11, "both", "both", True),
        (2, 1, 11, 15, "both", "fickle", False),
        (2, 10, 15, 15, "fickle", "fickle", True),
        (3, 1, -6, -6, "sad", "sad", True),
        (3, 10, -6, -6, "sad", "sad", True),
        (4, 1, 0, 0, None, None, True),
        (4, 10, 0, 0, None, None, True),
        *[(5, 1, 11, 22, "both", "both", True)] * 2,
        *[(5, 10, 11, 22, "both", "both", True)] * 2,
    ]
