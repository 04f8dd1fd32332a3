"""Small test cases with hand-computed results, each covering a tie, a boundary or the exclusive threshold."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from geotopics.jobs.catalog import get_all_jobs
from tests.support import (
    NAN,
    make_area,
    assert_same_rows,
    at,
    place,
    point,
    post,
    rows,
    write_tables,
)


def day(offset):
    return at(days=offset).date()


def make_dump_row(store_id, x0, y0, size, *topics, grid_id=None):
    value = {
        "coords": [[x0, y0], [x0 + size, y0 + size]],
        "topics": topics,
        "main": topics[0],
    }
    return store_id, grid_id, f"{x0:.1f}X{y0:.1f}", json.dumps(value)


def saved(*points):
    return {"file_text": json.dumps(points)}


def make_square_ring(low, high):
    return [[low, low], [high, low], [high, high], [low, high]]


def expected_getis_ord(num_tiles):
    """Return the Getis-Ord Gi* score for a block of `num_tiles` tiles containing the only point in a 9600-tile grid."""
    mean = 1 / 9600
    return (1 - mean * num_tiles) / math.sqrt(
        (mean - mean**2) * (9600 * num_tiles - num_tiles**2) / 9599
    )


# Two keywords tied above the threshold, and one exactly at the threshold.
TIED_WEIGHTS = (("b", 5), ("a", 5), ("c", 4))
TIED_RANKS = [(0, "a", 5), (1, "a", 5), (2, "b", 5)]
CORNER_POSITION = (9.6, 36.5)

# Job name -> (input tables, expected rows, optional filter applied to the output before comparison).
CASES = {
    "ingest_report": (
        {
            "posts": [
                *[post(1, (9.53, 36.14), "a", "b")] * 2,
                post(2, None),
                post(3, None, "a"),
                post(4, None, "a", place=place("Italia", 6, 36, 18, 47)),
                post(5, (0.000004, 40), "a"),
                post(6, (9.52999, 40), "a"),
                post(7, (17.13, 40), "a", received_at=at(days=1)),
            ]
        },
        [
            (day(0), "tiled", 2, 1, 4),
            (day(0), "no_topics", 1, 1, 0),
            *(
                (day(0), outcome, 1, 1, 1)
                for outcome in ("no_location", "too_wide", "zero_lng", "outside_fence")
            ),
            (day(1), "outside_grid", 1, 1, 1),
        ],
    ),
    "points_in_box": (
        {
            "points": [
                point(10, 45, "b", None, "a", "b"),
                point(17, 46),
                point(12, 47, "a"),
                point(NAN, 46, "a"),
            ]
        },
        [(1, 10, 45, "b,a,b"), (2, 17, 46, "")],
    ),
    "tile_main_topics": (
        {"points": [point(18, 58, *TIED_WEIGHTS), point(0, 40)]},
        [(27, 21, 17, 57, 18, 58, "a", 5, 2)],
    ),
    "build_store_from_files": (
        {
            "point_files": [
                saved(
                    point(-4, 40, *TIED_WEIGHTS),
                    point(0, 58, "d"),
                    point(18.1, 40, "e"),
                )
            ]
            * 2
        },
        [
            ("-4.0X40.0", -4, 40, -3, 41, "a", 10, 3, 28),
            ("0.0X57.0", 0, 57, 1, 58, "d", 2, 1, 2),
        ],
    ),
    "build_all_grids": (
        {
            "grids": [
                (1, "tenths", 9, 36, 9.3, 36.3, 0.1),
                (2, "clipped", 9, 36, 9.1, 37, 0.7),
                (3, "flat", 9, 36, 9, 37, 1),
            ],
            "points": [point(9.1, 36.3, *TIED_WEIGHTS)],
        },
        [(1, 1, 2, "a", 5, 3, 14), (2, 0, 0, "a", 5, 3, 14)],
    ),
    "cover_tiles": (
        {
            "areas": [
                make_area(9.1, 36, 9.3, 36.1),
                make_area(9.18, 36.05, 9.12, 36.05),
                make_area(9.1, 36, 9.1, 37),
                make_area(16.9, 47.9, 1e300, 99),
            ],
        },
        [(1, 1, 0), (1, 2, 0), (2, 1, 0), (4, 79, 119)],
    ),
    "exact_area_topics": (
        {
            "areas": [make_area(16, 40, 17, 41), make_area(17, 41, 16, 40)],
            "points": [point(17, 40, *TIED_WEIGHTS), point(16, 41, ("c", 9))],
        },
        [*((1, *rank) for rank in TIED_RANKS), (2, 0, None, None)],
    ),
    "zone_topics": (
        {
            "zones": [
                (1, "ring", [make_square_ring(0, 10), make_square_ring(4, 6)]),
                (2, "line", [[[0, 0], [9, 9]]]),
            ],
            "points": [point(2, 4, *TIED_WEIGHTS), point(5, 5, ("c", 9))],
        },
        [*((1, *rank) for rank in TIED_RANKS), (2, 0, None, None)],
    ),
    # 50 km is 0.44966 degrees of longitude at the equator.
    "radius_topics": (
        {
            "areas": [make_area(179, -1, 181, 1)],
            "points": [point(-179.551, 0, *TIED_WEIGHTS), point(179.55, 0, ("c", 9))],
        },
        [(1, 1, "a", 5), (1, 2, "b", 5)],
    ),
    "place_topics": (
        {
            "posts": [
                post(1, None, *"FfFedcba", place_id=7),
                post(1, None, "z", place_id=8, received_at=at(hours=1)),
                post(2, None, "z"),
            ],
        },
        [
            (7, 1, "f", 3, 0.375),
            *((7, rank, keyword, 1, 0.125) for rank, keyword in enumerate("abcd", 2)),
        ],
    ),
    "area_daily_topics": (
        {
            "areas": [make_area(9.9, 36.9, 10, 37)],
            "posts": [
                *[post(1, CORNER_POSITION, "b", "A")] * 2,
                post(2, (10, 36.5), "c"),
                post(3, CORNER_POSITION, "c", created_at=at(days=1)),
            ],
        },
        [(1, day(0), "a", 2, 2, 4), (1, day(1), "c", 1, 1, 1)],
    ),
    "author_vote_topics": (
        {
            "areas": [make_area(9, 36, 11, 37)],
            "posts": [
                *(post(n, CORNER_POSITION, *"bac"[: 2 + (n < 4)]) for n in range(5)),
                post(9, (10, 36), *"bbc", user_id=0),
            ],
        },
        [(1, 1, "a", 5, 5), (1, 2, "b", 5, 7)],
    ),
    "area_answer_error": (
        {
            "areas": [make_area(9, 36, 9.15, 36.1)],
            "points": [point(9, 36, "b"), point(9.15, 36, "c"), point(9.5, 36, "a")],
        },
        [
            (1, 1, 3, 1, "a", "b", False),
            (1, 2, 2, 1, "b", "b", True),
            (1, 10, 2, 1, "b", "b", True),
        ],
    ),
    "tile_demand": (
        {
            "request_log": [
                (request_id, at(), client_id, f"{path}?x0=9&y0=36&x1=10&y1=36.5")
                for request_id, client_id, path in (
                    (1, 5, "/"),
                    (1, 5, "/"),
                    (2, 5, "/"),
                    (3, None, "/"),
                    (4, 6, "/other"),
                )
            ],
            "points": [point(9.5, 36), point(17, 48, "a")],
        },
        [(0, 0, 3, 1, 0), (1, 0, 3, 1, 1), (15, 23, 0, 0, 1)],
        "request_count + point_count > 0",
    ),
    "query_saved_stores": (
        {
            "tile_store": [
                *[make_dump_row(1, 9.5, 44.5, 1, *TIED_WEIGHTS)] * 2,
                make_dump_row(1, 12, 45, 1, ("c", 9)),
                make_dump_row(2, 9, 45, 1, ("c", 9)),
            ],
        },
        [*((1, *rank) for rank in TIED_RANKS), (2, 0, None, None)],
    ),
    "infer_store_grids": (
        {
            "grids": [
                (1, "whole", 9, 36, 17, 48, 1),
                (2, "half", 9, 36, 17, 48, 0.5),
                (3, "half again", 9, 36, 17, 48, 0.5),
            ],
            "tile_store": [
                make_dump_row(1, x0, 36, size, ("a", 1), grid_id=1)
                for x0, size in ((9, 1), (10, 0.5), (10.5, 0.5))
            ],
        },
        [(1, 3, 2, 2, False)],
    ),
    "query_area_period": (
        {
            "posts": [
                post(1, (10, 45), *"b" * 5, *"c" * 4, created_at=at(days=7)),
                post(2, (11, 46), *"a" * 5, created_at=at(days=14, seconds=-1)),
                post(3, (11, 46), "c", created_at=at(days=14)),
                post(4, (12, 46), "c", created_at=at(days=8)),
            ]
        },
        TIED_RANKS,
    ),
    "neighbourhood_topics": (
        {"points": [point(9, 36, "b"), point(9.1, 36, "a")]},
        [
            (0, 0, "a", 1, 2, "b"),
            (1, 0, "a", 1, 2, "a"),
            (0, 1, "a", 1, 2, None),
            (1, 1, "a", 1, 2, None),
        ]
        + [(2, iy, "a", 1, 1, None) for iy in (0, 1)],
    ),
    "tile_diversity": (
        {
            "points": [
                point(9, 36, "a", "b", ("c", 0)),
                point(9.5, 36, "a"),
                point(10, 36, ("a", -1)),
            ]
        },
        [(0, 0, 2, 0.5, 0.5, 2.0), (1, 0, 1, 1.0, None, 1.0)],
    ),
    "hotspot_tiles": (
        {"points": [point(17, 48)]},
        [
            (79, 119, 1, 1, expected_getis_ord(4), True),
            (78, 118, 0, 1, expected_getis_ord(9), True),
        ]
        + [
            (*tile, 0, 1, expected_getis_ord(6), True)
            for tile in ((78, 119), (79, 118))
        ],
        "is_hot OR block_count > 0",
    ),
    "stacked_locations": (
        {
            "points": [point(9, 36, "a", "A")] * 5
            + [point(9.5, 36)] * 91
            + [point(9.7, 36)] * 4
            + [point(10, 36)] * 5
            + [point(10.5, 36)] * 96
        },
        [
            (9, 36, 0, 0, 5, 0.05, 2),
            (9.5, 36, 0, 0, 91, 0.91, 0),
            (10.5, 36, 1, 0, 96, 96 / 101, 0),
        ],
    ),
    "adaptive_tiles": (
        {
            "points": [point(9, 36, "b", "a")] * 4
            + [point(9.5, 36)]
            + [point(10, 36, "c")] * 4
            + [point(17, 48)] * 5
        },
        [
            (1, 0, 0, 4, "a", 4),
            (1, 1, 0, 1, None, None),
            (0, 1, 0, 4, "c", 4),
            (10, 8191, 12287, 5, None, None),
        ],
    ),
    "rolling_week_tiles": (
        {
            "posts": [
                post(1, CORNER_POSITION, *"ba" * 5, *"c" * 4),
                post(2, (17, 48), "d", created_at=at(days=7)),
            ]
        },
        [
            *((day(n), 0, 0, "a", 5, 14, 2) for n in range(7)),
            (day(7), 7, 11, "d", 1, 1, 0),
        ],
    ),
    "topic_spread": (
        {
            "posts": [
                post(
                    n,
                    (9 + n / 2, 36),
                    *"ab"[: 1 + (n < 4)],
                    created_at=at(seconds=1.9 * (n != 3)),
                )
                for n in range(5)
            ],
        },
        [("a", 3, 0, at(), 1, 0, 0)]
        + [
            ("a", ix, 0, at(seconds=1.9), rank, 1, abs(ix - 3))
            for rank, ix in enumerate((0, 1, 2, 4), 2)
        ],
    ),
    "keyword_footprints": (
        {"points": [point(9.1, 36.3, ("b", 4), ("a", 4)), point(9.3, 36, ("b", 4))]},
        [("b", 8, 2, 1, 3, 0, 3, 1, 3, 4, 1)],
    ),
    "keyword_best_window": (
        {
            "points": [
                point(10, 37, ("a", 3), ("c", 4)),
                point(10.5, 37, ("a", 3)),
                point(17, 48, ("b", 5)),
            ]
        },
        [("a", 6, 6, 3, 0.5), ("b", 75, 115, 5, 1)],
    ),
    "keyword_density_clusters": (
        {
            "points": [
                *[point(9, 36, "a", "b")] * 4,
                point(9.012, 36.016, "a"),
                point(9.021, 36, "b"),
                point(9.032, 36.016, "a"),
            ],
        },
        [("a", 0, 0, 2, 5)],
    ),
    "keyword_families": (
        {
            "points": [
                point(None, None, *keywords)
                for keywords, count in (
                    ("ba", 5),
                    ("cd", 4),
                    ("ef", 5),
                    ("f", 95),
                    ("gh", 5),
                    ("h", 96),
                )
                for _ in range(count)
            ]
        },
        [("a", 5, "a", 2), ("b", 5, "a", 2), ("e", 5, "f", 2), ("f", 100, "f", 2)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future for each selected case's rows. Query planning dominates small jobs, so they run concurrently."""

    def run_job(name, data_dir):
        _, _, condition, *_ = (*CASES[name], "true")
        return rows(get_all_jobs()[name](spark, data_dir).filter(condition))

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in job_names
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name, data_dir)
        for name, data_dir in data_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(name, results):
    assert_same_rows(results[name].result(), CASES[name][1])
