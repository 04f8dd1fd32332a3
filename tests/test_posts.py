"""Test the normalization of posts to points against hand-computed results."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from geotopics.functions.numbers import round_coordinate
from geotopics.operators.posts import normalize_posts
from tests.support import make_df, place, post, rows

TRENTO = place("Trento", 11, 46, 11.2, 46.2)
ALL_ENTITY_TYPES = {
    "hashtags": [{"text": "Trento"}, None, {"text": "TRENTO"}, {"text": " ΟΔΟΣ İ"}],
    "user_mentions": [{"name": "Ada Example"}, {"name": None}],
    "symbols": [{"text": "ABC"}],
}
# Each input post with its expected (longitude, latitude, keywords), or None if the post is dropped.
CASES = [
    (
        post(1, (11.123456789, 46.071234), place=TRENTO, entities=ALL_ENTITY_TYPES),
        (11.12346, 46.07123, ["trento", "trento", " οδος i̇", "ada example", "abc"]),
    ),
    (post(2, None, "A", place=TRENTO), (11.1, 46.1, ["a"])),
    (post(3, None, "A", place=place("ITALIA", 6.6, 35.5, 18.5, 47.1)), None),
    (
        post(4, None, "A", place=place("Lombardia", 8.5, 44.7, 11.4, 46.6)),
        (9.95, 45.65, ["a"]),
    ),
    (post(5, None, "A", place=place("Italia", 12, 40, 13, 46)), (12.5, 43, ["a"])),
    (post(6, (11, 46)), None),
    (post(7, (0, 45), "A"), None),
    (post(8, (0.000004, 45), "A", place=TRENTO), None),
    (post(9, (12, 0), "A"), (12, 0, ["a"])),
    (post(10, None, "A"), None),
    (post(11, (11, 46), entities={"hashtags": [{"text": ""}]}), (11, 46, [""])),
    (post(12, (11,), "A", place=TRENTO), None),
    (post(13, None, "A", place=place(None, 8.5, 44.7, 11.4, 46.6)), None),
]


def test_normalize_posts_returns_expected_points(spark):
    points = normalize_posts(
        make_df(spark, "posts", [input_post for input_post, _ in CASES]), "post_id"
    )
    assert rows(points, "post_id", "lng", "lat", "topics.keyword") == [
        (input_post["post_id"], *expected) for input_post, expected in CASES if expected
    ]


def test_zero_longitude_is_kept_when_filter_is_disabled(spark):
    posts = make_df(spark, "posts", [post(1, (0, 51.5), "A"), post(2, None, "A")])
    assert rows(normalize_posts(posts, drop_zero_lng=False), "lng", "lat") == [
        (0, 51.5)
    ]


def test_coordinates_round_by_their_exact_binary_value(spark):
    rng = random.Random(4)
    near_ties = [
        (rng.randrange(-18_000_000, 18_000_000) + 0.5) / 100_000 for _ in range(3000)
    ]
    values = [
        *near_ties,
        12.000005,
        0.015625,
        -0.015625,
        -0.000001,
        0.0,
        5e-324,
        123456789.123455,
        1e15,
    ]
    for value, rounded in rows(
        make_df(spark, "x double", zip(values)).select("x", round_coordinate(col("x")))
    ):
        assert repr(rounded) == repr(
            float(Decimal(value).quantize(Decimal("0.00001"), ROUND_HALF_UP)) + 0.0
        )
