"""Tests for burst detection on sparse, synthetic posts, most of which are not part of any burst."""

import random

import pytest

from geotopics.jobs.streams import stream_topic_bursts
from geotopics.jobs.streams_sql import STREAM_TOPIC_BURSTS
from geotopics.streaming import bursts
from tests.support import assert_same_rows, at, connect_duckdb, post, rows, write_tables
from tests.test_shuffle_volume import MB, measure_shuffle_bytes


def test_sparse_posts_are_shuffled_once(strained_spark, tmp_path):
    rng = random.Random(5)
    keywords = [f"word{rng.randrange(500)}" for _ in range(30_000)] + ["busy"] * 1500
    posts = [
        post(n, (11, 46), keyword, created_at=at(minutes=rng.randrange(40_000)))
        for n, keyword in enumerate(keywords)
    ]
    data_dir = write_tables(tmp_path, posts=posts)
    actual, shuffle_bytes = measure_shuffle_bytes(
        strained_spark, lambda: rows(stream_topic_bursts(strained_spark, data_dir))
    )
    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(STREAM_TOPIC_BURSTS).fetchall()
    )
    assert actual and shuffle_bytes < 1.5 * MB


@pytest.mark.parametrize("deliveries", [None, 2])
def test_detects_bursts_across_time_buckets_and_in_skewed_bucket(
    spark, tmp_path, out, monkeypatch, deliveries
):
    monkeypatch.setattr(bursts, "_SLOTS_PER_STRETCH", 16)
    monkeypatch.setattr(bursts, "_ROWS_PER_TASK", 20)

    def slot_start(index):
        return at(minutes=30 * index)

    sparse_posts = [
        post(n, (11, 46), f"thin{start:02}", created_at=slot_start(start + n))
        for start in range(16)
        for n in range(5)
    ]
    skewed_posts = [
        post(n, (11, 46), "crowd", created_at=slot_start(8), user_id=n % 3 or None)
        for n in range(100, 130)
    ]
    below_threshold_posts = [
        post(n, (11, 46), "short", None, created_at=slot_start(8))
        for n in range(200, 204)
    ]
    null_time_posts = [
        post(300, (11, 46), "short", created_at=None, received_at=slot_start(0))
    ] * 5
    duplicate_posts = [post(400, (11, 46), "repeated", created_at=slot_start(8))] * 5
    data_dir = write_tables(
        tmp_path / "data",
        posts=sparse_posts
        + skewed_posts
        + below_threshold_posts
        + null_time_posts
        + duplicate_posts,
    )
    assert rows(
        stream_topic_bursts(spark, data_dir, out.root, deliveries=deliveries).drop(
            "ix", "iy"
        )
    ) == [
        ("crowd", slot_start(8), slot_start(8), 30, 2),
        ("repeated", slot_start(8), slot_start(8), 5, 1),
        *[
            (f"thin{start:02}", slot_start(start), slot_start(start + 4), 5, 5)
            for start in range(16)
        ],
    ]
    activity_df = out.output("activity").read()
    assert activity_df.columns == [
        "ix",
        "iy",
        "keyword",
        "slot",
        "user_id",
        "started_at",
        "ended_at",
        "weight",
    ]
    assert activity_df.count() == len(sparse_posts) + 3 + len(below_threshold_posts) + 2
