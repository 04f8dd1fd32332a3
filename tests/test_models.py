"""Test models against simple baselines on held-out data, and on synthetic data with known structure."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from geotopics.jobs import models
from geotopics.jobs.sql_parts import (
    DEDUPLICATED_POSTS,
    POINT_KEYWORDS,
    posts_to_points,
    tiled,
)
from geotopics.learning.holdout import hold_out_last_week
from geotopics.presets import ITALY
from tests.support import at, connect_duckdb, make_df, point, post, rows, write_tables

KEYWORDS_BY_THEME = {
    name: [f"{name}{n}" for n in range(12)] for name in ("food", "music", "sport")
}


def train_test_split_posts(data_dir, tile_size):
    """Return training and test posts as (post_id, day, tile, keywords), holding out the last week."""
    posts = connect_duckdb(data_dir).execute(f"""
        SELECT post_id, created_at::DATE, (ix, iy), list_distinct([t.keyword FOR t IN topics])
        FROM {tiled(posts_to_points(DEDUPLICATED_POSTS), tile_size)}""").fetchall()
    first_test_day = max(row[1] for row in posts) - timedelta(days=6)
    return [row for row in posts if row[1] < first_test_day], [
        row for row in posts if row[1] >= first_test_day
    ]


def best(scores):
    return min(scores, key=lambda candidate: (-scores[candidate], candidate))


@pytest.fixture(scope="module")
def themed_dir(spark, tmp_path_factory):
    """Write single-theme points with a few noise keywords. Each theme dominates every third tile."""
    rng = random.Random(1)
    points = [point(9.1, 40, "alone"), point(None, None, None), point(9.1, 40)]
    for i in range(1200):
        theme_keywords = list(KEYWORDS_BY_THEME.values())[i % 3]
        noise_keywords = rng.sample(
            rng.choice(list(KEYWORDS_BY_THEME.values())), rng.random() < 0.05
        )
        points.append(
            point(9.1 + i % 12 / 2, 40, *rng.sample(theme_keywords, 3), *noise_keywords)
        )
    return write_tables(tmp_path_factory.mktemp("themed"), points=points)


def theme_of(keyword):
    return keyword.rstrip("0123456789")


def test_tile_predictions_are_comparable_to_keyword_vote_baseline(spark, data_dir, out):
    train, test = train_test_split_posts(data_dir, 1)
    counts = defaultdict(Counter)
    for _, _, tile, keywords in train:
        for keyword in keywords:
            counts[keyword][tile] += 1
    posts_per_tile = Counter(row[2] for row in train)

    def predict_baseline(keywords):
        shares = [
            Counter(
                {
                    tile: n / counts[keyword].total()
                    for tile, n in counts[keyword].items()
                }
            )
            for keyword in keywords
        ]
        return best(sum(shares, Counter()) or posts_per_tile)

    predictions = rows(models.learn_post_tiles(spark, data_dir, out.root))
    assert [row[:3] for row in predictions] == sorted(
        (post_id, *tile) for post_id, _, tile, _ in test
    )
    assert {row[3:] for row in predictions} <= set(posts_per_tile)
    hits = sum(row[1:3] == row[3:] for row in predictions)
    baseline_hits = sum(
        predict_baseline(keywords) == tile for _, _, tile, keywords in test
    )
    assert hits >= 0.9 * baseline_hits
    placed_ids = {
        post_id for (post_id,) in rows(out.output("placed_posts").read(), "post_id")
    }
    assert placed_ids and not placed_ids & {row[0] for row in train + test}


def test_holdout_week_does_not_leak_into_training(spark, tmp_path):
    train = [post(n, (11.5, 46.5), "snow") for n in range(3)]
    test = [
        post(10 + n, (15.5, 37.5), "lava", created_at=at(days=10)) for n in range(30)
    ]
    data_dir = write_tables(tmp_path / "both", posts=train + test)
    assert {row[1:] for row in rows(models.learn_post_tiles(spark, data_dir))} == {
        (6, 1, 2, 10)
    }
    assert {row[:2] for row in rows(models.forecast_tile_volume(spark, data_dir))} == {
        (2, 10)
    }
    assert rows(models.recommend_tile_topics(spark, data_dir)) == []
    assert (
        rows(
            models.learn_post_tiles(spark, write_tables(tmp_path / "late", posts=test))
        )
        == []
    )


def test_forecast_is_comparable_to_weekday_mean_baseline(spark, data_dir):
    train, test = train_test_split_posts(data_dir, 1)
    counts = Counter((tile, day) for _, day, tile, _ in train + test)
    first_day = min(row[1] for row in train)
    last_day = max(row[1] for row in test)
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    forecast = rows(models.forecast_tile_volume(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        (*tile, day) for tile in sorted({row[2] for row in train}) for day in days[-7:]
    ]
    for ix, iy, day, actual, baseline, predicted in forecast:
        assert actual == counts[(ix, iy), day] and predicted >= 0
        assert baseline == pytest.approx(
            np.mean(
                [
                    counts[(ix, iy), train_day]
                    for train_day in days[:-7]
                    if (day - train_day).days % 7 == 0
                ]
            )
        )
    actual, baseline, predicted = np.array([row[3:] for row in forecast]).T
    assert np.abs(predicted - actual).mean() <= 1.1 * np.abs(baseline - actual).mean()


def test_recommendations_are_unseen_and_comparable_to_popularity_baseline(
    spark, data_dir
):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    for posts, keywords_by_tile in zip(
        train_test_split_posts(data_dir, 0.5), (seen, held_out), strict=True
    ):
        for _, _, tile, keywords in posts:
            keywords_by_tile[tile].update(keywords)
    tile_counts = Counter(keyword for keywords in seen.values() for keyword in keywords)
    popular = sorted(tile_counts, key=lambda keyword: (-tile_counts[keyword], keyword))
    baseline = {
        tile: [keyword for keyword in popular if keyword not in seen[tile]][:10]
        for tile in sorted(seen)
    }

    recommended = rows(models.recommend_tile_topics(spark, data_dir))
    assert [row[:3] for row in recommended] == [
        (*tile, n + 1) for tile in baseline for n in range(len(baseline[tile]))
    ]
    assert len({(ix, iy, keyword) for ix, iy, _, keyword, _ in recommended}) == len(
        recommended
    )
    for ix, iy, _, keyword, hit in recommended:
        assert (
            keyword in tile_counts
            and keyword not in seen[ix, iy]
            and hit == (keyword in held_out[ix, iy])
        )
    hits = sum(row[-1] for row in recommended)
    baseline_hits = sum(len(held_out[tile] & set(baseline[tile])) for tile in seen)
    assert hits >= 0.8 * baseline_hits


def test_category_predictions_are_comparable_to_cooccurrence_baseline(
    spark, sample_dir
):
    conn = connect_duckdb(sample_dir)
    conn.execute(f"""
        CREATE TABLE keywords AS SELECT keyword,
            CASE WHEN label IS NULL THEN 'unlabelled'
                WHEN count(label) OVER (ORDER BY keyword) % 5 = 0 THEN 'test' ELSE 'train' END AS role, label
        FROM (SELECT keyword FROM {POINT_KEYWORDS} GROUP BY ALL HAVING count(*) > 4) LEFT JOIN (
            SELECT keyword, min(category) AS label FROM keyword_labels GROUP BY ALL HAVING count(DISTINCT category) = 1
        ) USING (keyword)""")
    baseline_hits = conn.execute(f"""
        WITH uses AS (FROM {POINT_KEYWORDS} JOIN keywords USING (keyword))
        SELECT own = first(other ORDER BY n DESC, other) FROM (
            SELECT a.keyword, a.label AS own, b.label AS other, count(*) AS n FROM uses a JOIN uses b USING (point_id)
            WHERE a.role = 'test' AND b.role = 'train' GROUP BY ALL)
        GROUP BY keyword, own""").fetchall()
    predictions = rows(models.learn_keyword_categories(spark, sample_dir))
    assert [row[:3] for row in predictions] == sorted(
        conn.execute("FROM keywords").fetchall()
    )
    assert {row[3] for row in predictions} <= {
        row[2] for row in predictions if row[1] == "train"
    }
    hits = [
        label == predicted
        for _, role, label, predicted in predictions
        if role == "test"
    ]
    assert len(hits) >= 20 and sum(hits) >= 0.9 * sum(
        is_correct for (is_correct,) in baseline_hits
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    labels = [(keyword, "food") for keyword in "abcd"] + [
        ("e", "sport"),
        ("f", "food"),
        ("f", "sport"),
    ]
    points = [point(11, 46, *"abcde")] * 5 + [point(11, 46, *"ef")] * 50
    result = rows(
        models.learn_keyword_categories(
            spark, write_tables(tmp_path, points=points, keyword_labels=labels)
        )
    )
    assert result[-2:] == [
        ("e", "test", "sport", "food"),
        ("f", "unlabelled", None, "food"),
    ]


def test_activity_centres_converge_and_outperform_square_tiles(spark, data_dir, out):
    points_sql = (
        f"SELECT point_id, lng, lat, ix * 6 + iy FROM {tiled('points', 2)} ORDER BY 1"
    )
    points = np.array(connect_duckdb(data_dir).execute(points_sql).fetchall())
    assignments = np.array(
        rows(models.learn_activity_centres(spark, data_dir, out.root))
    )
    saved_centres = np.array(rows(out.output("centres").read()))
    positions = points[:, 1:3]
    centres = assignments[:, 2:]
    assert (assignments[:, 0] == points[:, 0]).all() and len(saved_centres) <= 24
    assert (np.unique(assignments[:, 1:], axis=0) == saved_centres).all()
    for cluster_id, *centre in saved_centres:
        assert (
            np.linalg.norm(
                positions[assignments[:, 1] == cluster_id].mean(axis=0) - centre
            )
            <= 0.01
        )
    distances = np.linalg.norm(positions - centres, axis=1)
    assert (
        distances
        <= np.linalg.norm(positions[:, None] - saved_centres[:, 1:], axis=2).min(axis=1)
        + 1e-9
    ).all()
    tiles = [positions[points[:, 3] == tile] for tile in set(points[:, 3])]
    assert (distances**2).sum() <= sum(
        ((tile - tile.mean(axis=0)) ** 2).sum() for tile in tiles
    )


@pytest.mark.parametrize("machines", [set(), {3, 50, 51}])
def test_only_repetitive_authors_are_flagged_as_automated(spark, tmp_path, machines):
    rng = random.Random(2)
    posts = [post(0, None, user_id=999)]
    for author in range(120):
        for _ in range(
            600 if author == 0 else 15 if author in machines else rng.randrange(1, 20)
        ):
            keywords = [
                f"k{int(rng.paretovariate(0.25))}",
                *["BUY", "now"] * (author in machines),
            ]
            posts.append(post(len(posts), (11, 46), *keywords, user_id=author))
    # Duplicate deliveries of one post must not count as repetition by its author.
    data_dir = write_tables(tmp_path, posts=posts + [posts[-1]] * 100)
    is_automated = dict(
        rows(
            models.detect_automated_authors(spark, data_dir), "user_id", "is_automated"
        )
    )
    assert (
        len(is_automated) == 121
        and {author for author in is_automated if is_automated[author]} == machines
    )
    human_weights = Counter(
        tag["text"]
        for row in posts
        if row["user_id"] not in machines
        for tag in row["entities"]["hashtags"]
    )
    assert (
        dict(
            rows(
                models.build_tiles_without_automated(spark, data_dir),
                "keyword",
                "weight",
            )
        )
        == human_weights
    )


def test_communities_match_ground_truth_themes(spark, themed_dir):
    members = defaultdict(list)
    for keyword, _, community, size in rows(
        models.keyword_communities(spark, themed_dir)
    ):
        members[theme_of(community), size].append(keyword)
    assert members == {
        (theme, 12): sorted(keywords) for theme, keywords in KEYWORDS_BY_THEME.items()
    }


def test_detects_both_sparse_and_dense_communities(spark, tmp_path):
    rng, points = random.Random(2), []
    dense = [[f"{name}{n}" for n in range(400)] for name in "abcd"]
    sparse = [[f"{name}{n}" for n in range(2000)] for name in "wxyz"]
    for dense_keywords, sparse_keywords in zip(dense, sparse, strict=True):
        points += [point(11, 46, *rng.sample(dense_keywords, 4)) for _ in range(2000)]
        points += [
            point(11, 46, keyword, *rng.sample(sparse_keywords, 2))
            for keyword in sparse_keywords * 2
        ]
        points += [
            point(11, 46, keyword, rng.choice(rng.choice(dense)))
            for keyword in sparse_keywords[::10]
        ]
    result = rows(
        models.keyword_communities(spark, write_tables(tmp_path, points=points)),
        "keyword",
        "community",
    )
    assert len(result) == 9600 and len({community for _, community in result}) == 8
    assert all(
        theme_of(keyword) == theme_of(community) for keyword, community in result
    )


def test_theme_model_finds_rare_theme_and_keeps_full_vocabulary(spark, tmp_path, out):
    vocabularies = {"common": (700, 50), "usual": (700, 40), "rare": (600, 1)}
    points = [
        point(
            9.1 + column / 2,
            40 + row / 2,
            *((f"{name}{n}", weight) for n in range(size)),
        )
        for row, (name, (size, weight)) in enumerate(vocabularies.items())
        for column in range(4)
    ]
    mixtures = models.learn_tile_themes(
        spark, write_tables(tmp_path, points=points), out.root, theme_count=3
    )
    dominant_themes = rows(mixtures.filter("share > 0.9"), "iy", "theme_keywords")
    theme_names = [theme_of(keywords.split(",")[0]) for _, keywords in dominant_themes]
    assert theme_names == [name for name in vocabularies for _ in range(4)]
    stats = (
        out.output("themes")
        .read()
        .groupBy("theme_no")
        .agg(count_distinct("keyword"), F.sum("probability"))
    )
    assert rows(stats) == [(theme_no, 2000, pytest.approx(1)) for theme_no in range(3)]


def test_validation_split_excludes_test_week(spark):
    posts = [post(day, (11, 46), "a", created_at=at(days=day)) for day in range(21)]
    train_df, val_df = hold_out_last_week(
        make_df(spark, "posts", posts), ITALY
    ).validation()
    assert (
        rows(train_df, "post_id") + rows(val_df, "post_id")
        == [(day,) for day in range(14)]
        and val_df.count() == 7
    )


def test_dominant_tile_theme_matches_ground_truth(spark, themed_dir):
    mixtures = defaultdict(dict)
    for ix, _, _, share, keywords in rows(
        models.learn_tile_themes(spark, themed_dir, theme_count=3)
    ):
        mixtures[ix][keywords] = share
    assert len(mixtures) == 12
    for ix, shares in mixtures.items():
        assert sum(shares.values()) == pytest.approx(1)
        assert set(map(theme_of, best(shares).split(","))) == {
            list(KEYWORDS_BY_THEME)[ix % 3]
        }


def test_related_keywords_share_their_theme(spark, themed_dir, out):
    norms = {
        row[0]: np.linalg.norm(row[2:])
        for row in rows(
            models.learn_keyword_vectors(spark, themed_dir, out.root, size=3)
        )
    }
    assert norms.pop("alone") == 0 and list(norms.values()) == pytest.approx([1] * 36)
    searches = ["food1", "sport2", "alone", "unknown"]
    related = rows(
        models.related_keywords(
            spark, themed_dir, out.root, searches=searches, limit=11
        )
    )
    assert len(related) == 22 and all(
        theme_of(search) == theme_of(keyword) for search, _, keyword, _ in related
    )
