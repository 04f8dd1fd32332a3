"""Forecasting of daily post counts per tile.

Weekday means are noisy for low-volume tiles, so the model shrinks them towards the tile's overall mean
scaled by the weekday seasonality pooled across all tiles. The more the tiles differ in the training
data, the less shrinkage is applied (a Poisson-gamma model fitted by the method of moments).
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    weekday,
)

from geotopics.grid import TILE_COLUMNS
from geotopics.learning.holdout import TEST_DAYS, Holdout
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import materialize_with_metrics


def forecast_volume(holdout: Holdout) -> DataFrame:
    """Return the `actual`, `baseline` (weekday mean) and `predicted` post counts per training tile and test `day`."""
    num_train_days = max((holdout.first_test_day - holdout.first_day).days, 1)
    weekday_counts = Counter(
        (holdout.first_day + timedelta(days=n)).weekday() for n in range(num_train_days)
    )
    test_days = [holdout.first_test_day + timedelta(days=n) for n in range(TEST_DAYS)]

    def aggregate_weekday(day: date) -> Column:
        post_count = count_if(weekday("day") == day.weekday())
        return struct(
            lit(day).alias("day"),
            lit(weekday_counts[day.weekday()]).alias("dates"),
            post_count.alias("posts"),
        )

    tile_stats = holdout.train.groupBy(*TILE_COLUMNS).agg(
        (count("*") / num_train_days).alias("level"),
        array(*map(aggregate_weekday, test_days)).alias("week"),
    )
    weekday_stats = tile_stats.select(*TILE_COLUMNS, "level", inline("week"))
    post_count = col("posts")
    day_count = col("dates")
    daily_mean = col("level")
    seasonality = weekday_stats.groupBy("day").agg(
        coalesce(
            try_divide(F.sum(post_count), F.sum(daily_mean * day_count)), lit(1.0)
        ).alias("factor")
    )

    pooled_rate = daily_mean * col("factor")
    expected_count = pooled_rate * day_count
    fitted, metrics = materialize_with_metrics(
        lookup_join(weekday_stats, seasonality, ["day"]),
        variance=greatest(
            try_divide(
                F.sum((post_count - expected_count) ** 2 - expected_count),
                F.sum(expected_count**2),
            ),
            lit(0.0),
        ),
    )
    predicted = (
        pooled_rate
        * (1 + metrics["variance"] * post_count)
        / (1 + metrics["variance"] * expected_count)
    )
    actual_counts = holdout.test.groupBy(*TILE_COLUMNS, "day").agg(
        count("*").alias("actual")
    )
    return (
        fitted.join(actual_counts, [*TILE_COLUMNS, "day"], "left")
        .select(
            *TILE_COLUMNS,
            "day",
            "actual",
            try_divide(post_count, day_count).alias("baseline"),
            predicted.alias("predicted")
        )
        .fillna(0)
    )
