"""Aggregate, summarize and rank keyword weights per group.

`keys` lists the grouping columns, such as a tile, area, zone or tile and day. Empty `keys` aggregates globally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    floor,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from geotopics.functions.numbers import round_weight, sum_weights
from geotopics.functions.topics import (
    RELEVANCE_THRESHOLD,
    as_pair,
    topic_rank_order,
    is_usable,
    main_topic_columns,
    main_topic,
)
from geotopics.plans.ranking import rank_rows

# Long topic lists are split into chunks of this size so that tasks can sort them in parallel.
_TOPICS_PER_CHUNK = 50_000


def usable_topics(df: DataFrame, keys: list[str]) -> DataFrame:
    """Explode `topics` into one row (`keys`, `keyword`, `weight`) per usable entry, rounding the weight."""
    topic = col("topic")
    entries = df.select(*keys, explode_outer("topics").alias("topic")).filter(
        is_usable(topic)
    )
    return entries.select(
        *keys,
        topic["keyword"].alias("keyword"),
        round_weight(topic["weight"]).alias("weight"),
    )


def keyword_weights(topics: DataFrame, keys: list[str]) -> DataFrame:
    """Sum `weight` per group and keyword."""
    return topics.groupBy(*keys, "keyword").agg(sum_weights().alias("weight"))


def position_weights(points: DataFrame) -> DataFrame:
    """Sum `weight` per exact position (`lng`, `lat`) and keyword."""
    return keyword_weights(usable_topics(points, ["lng", "lat"]), ["lng", "lat"])


def filter_relevant_topics(
    weights: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Keep the rows whose total weight is strictly above the threshold."""
    return weights.filter(col("weight") > threshold)


def summarize_topics(
    weights: DataFrame,
    keys: list[str],
    *measures: str,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return each group's `main_keyword` and `main_weight`, followed by the requested measures.

    Supported measures are `keyword_count`, `total_weight` and `listed` (the number of keywords above the threshold).
    """
    aggregations = {
        "keyword_count": count("*"),
        "total_weight": sum_weights(),
        "listed": count_if(col("weight") > threshold),
    }
    return weights.groupBy(*keys).agg(
        *main_topic_columns(), *(aggregations[name].alias(name) for name in measures)
    )


def rank_topics(
    weights: DataFrame, keys: list[str], threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Rank each group's topics, returning rows of (`keys`, `rank`, `keyword`, `weight`).

    Rank 0 is the main topic, regardless of the threshold. Ranks from 1 list every keyword above the
    threshold by descending weight. Only the top keyword of the remaining long tail can affect the
    result, so the tail is pre-aggregated to that one row before the shuffle.
    """
    relevant_keyword = when(col("weight") > threshold, col("keyword"))
    shortlist = (
        weights.groupBy(*keys, relevant_keyword)
        .agg(main_topic().alias("best"))
        .select(*keys, "best.*")
    )
    return rank_shortlist(shortlist, keys, threshold)


def rank_shortlist(
    shortlist: DataFrame, keys: list[str], threshold: float, max_rows: int | None = None
) -> DataFrame:
    """Rank weights already pruned of their long tail, as in `rank_topics`. `max_rows` bounds the row count, if known."""
    ranks = array(
        when(col("rank") == 1, 0), when(col("weight") > threshold, col("rank"))
    )
    ranked = rank_rows(shortlist, keys, topic_rank_order(), max_rows=max_rows)
    return ranked.select(
        *keys, explode(ranks).alias("rank"), "keyword", "weight"
    ).filter(isnotnull("rank"))


def fill_empty_rankings(ranked: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a rank 0 row with null keyword and weight for each group in `groups` that has no topics."""
    keys = groups.columns
    main_topics = ranked.filter(col("rank") == 0).unionByName(
        groups, allowMissingColumns=True
    )
    main_topics = main_topics.groupBy(*keys).agg(main_topic().alias("main"))
    return main_topics.select(
        *keys, lit(0).cast("bigint").alias("rank"), "main.*"
    ).union(ranked.filter(col("rank") > 0))


def summarize_rankings(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Summarize `rank_topics` output as each group's `main_keyword`, `main_weight` and number of `listed` topics."""
    main = F.max(when(col("rank") == 0, struct("keyword", "weight")))
    listed_count = F.max(when(isnotnull("keyword"), col("rank"))).alias("listed")
    return ranked.groupBy(*keys).agg(
        main["keyword"].alias("main_keyword"),
        main["weight"].alias("main_weight"),
        listed_count,
    )


def nest_rankings(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Nest `rank_topics` output into one record (`keys`, `main`, `topics`) per group, without truncation.

    `topics` is empty if no keyword exceeds the threshold, and both fields are null if the rank 0 topic is
    null. Chunks are sorted in parallel; only their final concatenation runs in a single task per group.
    """
    rank = col("rank")
    topic = struct("keyword", "weight")
    entries = sort_array(
        collect_list(when(rank > 0, struct(rank, topic.alias("topic"))))
    )
    chunks = ranked.groupBy(*keys, floor(rank / _TOPICS_PER_CHUNK).alias("piece")).agg(
        F.max(when((rank == 0) & isnotnull("keyword"), topic)).alias("main"),
        entries["topic"].alias("topics"),
    )
    main = F.max("main")
    topics = flatten(sort_array(collect_list(struct("piece", "topics")))["topics"])
    return chunks.groupBy(*keys).agg(
        main.alias("main"), when(main.isNotNull(), topics).alias("topics")
    )


def to_response_json() -> Column:
    """Serialize a `nest_rankings` record to JSON, encoding each topic as `[keyword, weight]`."""
    main = when(isnotnull("main"), as_pair(col("main")))
    payload = struct(main.alias("main"), transform("topics", as_pair).alias("topics"))
    return to_json(payload, {"ignoreNullFields": "false"}).alias("response")
