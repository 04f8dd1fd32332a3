"""Tests comparing iterative keyword jobs with brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from geotopics.jobs import keywords
from geotopics.jobs.sql_parts import IN_ITALY, POINT_KEYWORDS
from geotopics.operators import centrality, keyword_network, keyword_places
from tests.support import connect_duckdb, make_df, point, rows, write_tables


def compute_min_mean_distance(positions):
    """Minimize mean distance with Weiszfeld's algorithm, also trying the most frequent positions, where it converges slowly."""
    unique_positions, counts = np.unique(positions, axis=0, return_counts=True)
    centre = positions.mean(axis=0)
    for _ in range(60):
        weights = counts / np.maximum(np.hypot(*(unique_positions - centre).T), 1e-12)
        centre = weights @ unique_positions / weights.sum()
    return min(
        np.hypot(*(positions - candidate).T).mean()
        for candidate in [centre, *unique_positions[np.argsort(-counts)[:10]]]
    )


def check_centres(spark, data_dir):
    positions_sql = f"SELECT keyword, list([lng, lat]) FROM {POINT_KEYWORDS} WHERE {IN_ITALY} GROUP BY ALL HAVING count(*) > 4"
    positions = {
        keyword: np.array(coords)
        for keyword, coords in connect_duckdb(data_dir)
        .execute(positions_sql)
        .fetchall()
    }
    centres = rows(keywords.keyword_centres(spark, data_dir))
    assert [row[:2] for row in centres] == [
        (keyword, len(positions[keyword])) for keyword in sorted(positions)
    ]
    for keyword, _, lng, lat, distance in centres:
        assert distance == pytest.approx(
            np.hypot(*(positions[keyword] - (lng, lat)).T).mean(), rel=1e-9, abs=0
        )
        assert distance <= 1.001 * compute_min_mean_distance(positions[keyword])


def test_centres_are_geometric_medians(spark, data_dir):
    check_centres(spark, data_dir)


def test_centres_of_degenerate_layouts(spark, tmp_path):
    rng = random.Random(3)
    layouts = {
        "one pile": [(11.1, 46.7)] * 7,
        "two even piles": [(10, 40)] * 50 + [(16, 47)] * 50,
        "two close piles": [(10, 40)] * 251 + [(16, 47)] * 249,
        "line": [(10 + n / 7, 40 + n / 7) for n in range(30)],
        "one step apart": [(11, 46)] * 3 + [(math.nextafter(11, 12), 46)] * 4,
        "outlier": [
            (12 + rng.gauss(0, 1e-5), 42 + rng.gauss(0, 1e-5)) for _ in range(400)
        ]
        + [(9, 48)],
    }
    points = [
        point(*position, keyword)
        for keyword, positions in layouts.items()
        for position in positions
    ]
    check_centres(spark, write_tables(tmp_path, points=points))


def test_centre_converges_at_double_precision_limit_and_non_convergence_raises(
    spark, tmp_path, monkeypatch
):
    corners = [
        (lng, lat)
        for lng in (16, math.nextafter(16, 17))
        for lat in (46, math.nextafter(46, 47))
    ]
    data_dir = write_tables(
        tmp_path, points=[point(*corner, "a") for corner in corners * 2]
    )
    assert rows(keywords.keyword_centres(spark, data_dir), "lng", "lat")[0] in corners
    monkeypatch.setattr(keyword_places, "_MOST_MEDIAN_PASSES", 1)
    with pytest.raises(ArithmeticError, match="could not be proven"):
        keywords.keyword_centres(spark, data_dir)


def check_centrality(spark, data_dir):
    edges = connect_duckdb(data_dir).execute(f"""
        SELECT a.keyword, b.keyword, count(*) FROM {POINT_KEYWORDS} a JOIN {POINT_KEYWORDS} b USING (point_id)
        WHERE a.keyword <> b.keyword GROUP BY ALL""").fetchall()
    node_ids = {
        keyword: node_id
        for node_id, keyword in enumerate(sorted({edge[0] for edge in edges}))
    }
    source, target, weights = np.array(
        [(node_ids[a], node_ids[b], count) for a, b, count in edges]
    ).T
    transition_probs = weights / np.bincount(source, weights)[source]
    scores = np.ones(len(node_ids)) / len(node_ids)
    for _ in range(200):
        scores = 0.15 / len(node_ids) + 0.85 * np.bincount(
            target, scores[source] * transition_probs
        )

    actual = rows(keywords.keyword_centrality(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        zip(node_ids, np.bincount(source), strict=True)
    )
    np.testing.assert_allclose([row[2] for row in actual], scores, rtol=0.001)
    assert sum(row[2] for row in actual) == pytest.approx(1)


def test_centrality_matches_pagerank(spark, sample_dir):
    check_centrality(spark, sample_dir)


def test_centrality_with_split_hubs_chains_and_disconnected_components(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(centrality, "_NEIGHBOURS_PER_PART", 16)
    star = [point(11, 46, "hub", f"leaf{n}", "hub", None) for n in range(200)]
    chain = [point(None, None, f"link{n}", (f"link{n + 1}", None)) for n in range(40)]
    check_centrality(
        spark,
        write_tables(
            tmp_path,
            points=star
            + chain
            + [point(11, 46, "", " ")] * 300
            + [point(1, 1, "alone")],
        ),
    )


def test_chunked_keyword_lists_produce_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(keyword_network, "_KEYWORDS_PER_PIECE", 4)
    keyword_lists = [
        [f"k{n:02}" for n in range(length)] for length in (0, 1, 2, 4, 5, 8, 9, 23, 23)
    ]
    expected_counts = Counter(
        pair for keyword_list in keyword_lists for pair in combinations(keyword_list, 2)
    )
    points_df = make_df(
        spark,
        "points",
        [
            point(11, 46, *reversed(keyword_list), *keyword_list, None)
            for keyword_list in keyword_lists
        ],
    )
    expected = sorted((*pair, count) for pair, count in expected_counts.items())
    assert (
        rows(
            keyword_network.count_co_occurrences(
                keyword_network.keyword_lists(points_df)
            )
        )
        == expected
    )
    assert [
        row[:3] for row in rows(keyword_network.find_frequent_pairs(points_df))
    ] == [row for row in expected if row[2] > 4]
