"""Tests that estimates stay within their documented error bounds of exact, brute-force counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from geotopics.jobs import estimates
from geotopics.jobs.sql_parts import (
    IN_ITALY,
    covering_tiles,
    occurrences,
    posts_to_points,
    tiled,
)
from geotopics.operators.sketches import sample_per_tile
from geotopics.presets import ITALY_HALF
from geotopics.sources.inputs import read_input
from tests.support import at, connect_duckdb, post, rows, write_tables


def group_records(records):
    groups = defaultdict(dict)
    for *key, member, value in records:
        groups[tuple(key)][member] = value
    return groups


def test_reach_is_within_eight_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).execute(f"""
        SELECT area_id, count(post_id), count(DISTINCT user_id),
            list_unique(flatten(list([t.keyword FOR t IN topics])))
        FROM areas LEFT JOIN {covering_tiles(1)} USING (area_id) LEFT JOIN {tiled(posts_to_points(), 1)} USING (ix, iy)
        GROUP BY ALL ORDER BY 1""")
    for actual, expected in zip(
        rows(estimates.approx_area_reach(spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.08)


def test_reports_all_heavy_hitters_and_no_rare_topics(spark, data_dir):
    exact = group_records(
        connect_duckdb(data_dir)
        .execute(f"SELECT ix, iy, keyword, count(*) FROM {occurrences(1)} GROUP BY ALL")
        .fetchall()
    )
    actual = rows(estimates.approx_heavy_topics(spark, data_dir))
    totals = {tile: sum(counts.values()) for tile, counts in exact.items()}
    for ix, iy, keyword, estimate, total in actual:
        assert total == totals[ix, iy]
        assert (
            abs(estimate - exact[ix, iy][keyword])
            <= total / 200
            <= exact[ix, iy][keyword]
        )
    heavy_hitters = {
        (*tile, keyword)
        for tile in exact
        for keyword, count in exact[tile].items()
        if count * 100 >= totals[tile]
    }
    assert heavy_hitters <= {row[:3] for row in actual}


@pytest.mark.parametrize("limit", [200, 3])
def test_main_topic_from_compact_tiles_is_within_error_bounds(
    spark, data_dir, out, limit
):
    counts_sql = f"SELECT area_id, keyword, count(*) FROM {covering_tiles(1)} JOIN {occurrences(1)} USING (ix, iy) GROUP BY ALL"
    exact = group_records(connect_duckdb(data_dir).execute(counts_sql).fetchall())
    actual = rows(
        estimates.approx_area_main_topics(spark, data_dir, out.root, limit=limit)
    )
    assert [row[:1] for row in actual] == sorted(exact)
    for area_id, total, keyword, lower_bound, upper_bound in actual:
        exact_counts = exact[(area_id,)]
        assert total == sum(exact_counts.values())
        assert (
            lower_bound
            <= exact_counts[keyword]
            <= upper_bound
            <= lower_bound + total / limit
        )
        assert max(exact_counts.values()) - exact_counts[keyword] <= total / limit
    assert (
        max(
            len(topics)
            for (topics,) in rows(out.output("compact_tiles").read(), "topics")
        )
        <= limit
    )


def test_colocated_pairs_have_exact_similarity_and_high_recall(spark, data_dir):
    exact = (
        connect_duckdb(data_dir)
        .execute(f"""
        WITH slots AS (
            SELECT *, count(*) OVER (PARTITION BY keyword) AS size
            FROM (SELECT DISTINCT keyword, ix, iy, date_trunc('hour', created_at) AS hour FROM {occurrences(1)})
            QUALIFY size > 4)
        SELECT a.keyword, b.keyword, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM slots a JOIN slots b USING (ix, iy, hour) WHERE a.keyword < b.keyword
        GROUP BY a.keyword, b.keyword, a.size, b.size HAVING similarity >= 0.2""")
        .fetchall()
    )
    actual = rows(estimates.approx_colocated_keywords(spark, data_dir))
    assert len(set(actual) & set(exact)) == len(actual) >= 0.95 * len(exact) > 0


def test_recall_is_high_at_similarity_threshold(spark, tmp_path):
    overlap_cases = [(2, 4, 4), (5, 0, 20), (8, 16, 16)] * 100
    posts = []
    for pair_index, sizes in enumerate(overlap_cases):
        a, b = f"a{pair_index}", f"b{pair_index}"
        for keywords, size in zip(([a, b], [a], [b]), sizes, strict=True):
            posts += [
                post(n, (11, 46), *keywords, created_at=at(hours=n))
                for n in range(len(posts), len(posts) + size)
            ]
    actual = rows(
        estimates.approx_colocated_keywords(spark, write_tables(tmp_path, posts=posts))
    )
    assert {similarity for _, _, similarity in actual} == {0.2} and len(
        actual
    ) >= 0.99 * len(overlap_cases)


def test_balanced_grid_lines_approximate_quantiles(spark, data_dir):
    cursor = connect_duckdb(data_dir).execute(
        f"SELECT list(lng ORDER BY lng), list(lat ORDER BY lat) FROM points WHERE {IN_ITALY}"
    )
    coords = dict(zip(("lng", "lat"), cursor.fetchall()[0], strict=True))
    grid_lines = rows(estimates.approx_balanced_grid(spark, data_dir))
    assert [line[:2] for line in grid_lines] == [
        (axis, line_no) for axis in ("lat", "lng") for line_no in range(1, 32)
    ]
    for axis, line_no, edge, count in grid_lines:
        assert count == len(coords[axis]) and edge in coords[axis]
        assert bisect_left(coords[axis], edge) <= (line_no / 32 + 0.001) * count + 1
        assert bisect_right(coords[axis], edge) >= (line_no / 32 - 0.001) * count - 1


def test_samples_up_to_twenty_distinct_points_per_tile(spark, data_dir):
    points = (
        connect_duckdb(data_dir)
        .execute(f"SELECT ix, iy, point_id, lng, lat FROM {tiled('points', 0.5)}")
        .fetchall()
    )
    counts_by_tile = Counter(row[:2] for row in points)
    sample = rows(estimates.sample_map_points(spark, data_dir))
    assert [row[:3] for row in sample] == [
        (*tile, n + 1)
        for tile in sorted(counts_by_tile)
        for n in range(min(counts_by_tile[tile], 20))
    ]
    assert len({(*row[:2], *row[3:6]) for row in sample} & set(points)) == len(sample)
    assert sum(row[-1] for row in sample) == pytest.approx(len(points))


def test_sample_is_unbiased_and_independent_of_row_order(spark, sample_dir):
    points_df = read_input(spark, sample_dir, "points")
    sample = rows(sample_per_tile(points_df, ITALY_HALF, 20))
    assert rows(sample_per_tile(points_df.repartition(5), ITALY_HALF, 20)) == sample
    cursor = connect_duckdb(sample_dir).execute(f"""
        SELECT point_id, percent_rank() OVER (PARTITION BY ix, iy ORDER BY point_id) < 0.5 FROM {tiled("points", 0.5)}
        QUALIFY count(*) OVER (PARTITION BY ix, iy) > 40""")
    in_first_half = dict(cursor.fetchall())
    sampled_flags = [in_first_half[row[3]] for row in sample if row[3] in in_first_half]
    assert (
        len(sampled_flags) >= 500
        and 0.4 <= sum(sampled_flags) / len(sampled_flags) <= 0.6
    )
