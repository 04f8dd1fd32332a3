"""Topic trends over time. Each function takes tiled posts; see `assign_posts_to_tiles`.

Window functions run on rows pre-aggregated per day or per tile, so window size is bounded by the number
of days or tiles, even for hot tiles and keywords.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    first,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
)

from geotopics.functions.times import to_day, seconds_between
from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import TILE_COLUMNS
from geotopics.operators.posts import count_keyword_occurrences, occurrences
from geotopics.operators.weights import (
    keyword_weights,
    filter_relevant_topics,
    summarize_topics,
)
from geotopics.plans.joins import spread
from geotopics.plans.lineage import materialize_with_metrics

_DAY_TILE_KEYS = ["day", *TILE_COLUMNS]


def daily_weights(tiled_posts: DataFrame) -> DataFrame:
    """Compute `weight` per creation `day`, tile and `keyword`."""
    return count_keyword_occurrences(
        tiled_posts.withColumn("day", to_day("created_at")), _DAY_TILE_KEYS
    )


def compute_rolling_summaries(
    tiled_posts: DataFrame, window_days: int = 7
) -> DataFrame:
    """Summarize each tile over a rolling window of `window_days` ending on each `day`, up to the last day with data."""
    daily, metrics = materialize_with_metrics(
        daily_weights(tiled_posts), last=F.max("day")
    )
    last_window_end = least(
        date_add("day", window_days - 1), lit(metrics["last"]).cast("date")
    )
    exploded = spread(daily, *TILE_COLUMNS, "keyword").withColumn(
        "day", explode(sequence("day", last_window_end))
    )
    return summarize_topics(
        keyword_weights(exploded, _DAY_TILE_KEYS),
        _DAY_TILE_KEYS,
        "total_weight",
        "listed",
    )


def find_rising_topics(
    tiled_posts: DataFrame, lookback_days: int = 7, min_growth: int = 3
) -> DataFrame:
    """Find relevant daily weights at least `min_growth` times the prior `lookback_days` mean, with add-one smoothing."""
    lookback_window = (
        Window.partitionBy(*TILE_COLUMNS, "keyword")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    with_prior_weight = daily_weights(tiled_posts).withColumn(
        "prior_weight", coalesce(F.sum("weight").over(lookback_window), lit(0.0))
    )
    current = (col("weight") + 1) * lookback_days
    baseline = col("prior_weight") + lookback_days
    return (
        filter_relevant_topics(with_prior_weight)
        .filter(current >= baseline * min_growth)
        .withColumn("growth", current / baseline)
    )


def main_topic_periods(tiled_posts: DataFrame) -> DataFrame:
    """Find each tile's periods of consecutive days with the same main keyword, and the previous period's keyword."""
    main_topics = summarize_topics(
        daily_weights(tiled_posts), _DAY_TILE_KEYS
    ).withColumnRenamed("main_keyword", "keyword")
    period_id = unix_date("day") - row_number().over(
        Window.partitionBy(*TILE_COLUMNS).orderBy("keyword", "day")
    )
    periods = (
        main_topics.withColumn("run", period_id)
        .groupBy(*TILE_COLUMNS, "keyword", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("main_weight").alias("weight"),
        )
    )
    previous_keyword = lag("keyword").over(
        Window.partitionBy(*TILE_COLUMNS).orderBy("first_day")
    )
    return periods.select(
        *TILE_COLUMNS,
        "first_day",
        "last_day",
        "keyword",
        "weight",
        previous_keyword.alias("previous_keyword")
    )


def arrivals(
    tiled_posts: DataFrame, tile_count_threshold: int = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Return each widespread keyword's first occurrence per tile, with the time lag and distance from its origin."""
    first_occurrences = (
        occurrences(tiled_posts)
        .groupBy("keyword", *TILE_COLUMNS)
        .agg(F.min("created_at").alias("first_at"))
    )
    arrival_window = Window.partitionBy("keyword").orderBy("first_at", *TILE_COLUMNS)
    ranked_arrivals = first_occurrences.withColumns(
        {
            "arrival_no": row_number().over(arrival_window).cast("bigint"),
            "lag_seconds": seconds_between(
                first("first_at").over(arrival_window), col("first_at")
            ),
            "tiles_away": greatest(
                *(
                    F.abs(col(name) - first(name).over(arrival_window))
                    for name in TILE_COLUMNS
                )
            ),
            "tiles": count("*").over(Window.partitionBy("keyword")),
        }
    )
    return ranked_arrivals.filter(col("tiles") > tile_count_threshold).drop("tiles")
