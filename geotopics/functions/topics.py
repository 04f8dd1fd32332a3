"""Column expressions to extract keywords and topics from posts and points, and to rank them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_size,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    isnotnull,
    lit,
    lower,
    struct,
    transform,
    when,
)

from geotopics.functions.numbers import to_hundredths, is_finite, round_weight

# A keyword is relevant where its total weight is strictly above this threshold.
RELEVANCE_THRESHOLD = 4

# Maps each entity type, in topic order, to the post field that holds its text.
ENTITY_TEXT_PATHS = {
    "hashtag": "entities.hashtags.text",
    "mention": "entities.user_mentions.name",
    "symbol": "entities.symbols.text",
}


def normalize_keyword(text: Column) -> Column:
    """Lowercase text using Unicode's default rules, without trimming or folding accents."""
    return lower(text)


def extract_entity_texts(*kinds: str) -> Column:
    """Return a post's raw entity texts of the given kinds (all by default), with null for malformed entries."""
    return concat(
        *(
            coalesce(ENTITY_TEXT_PATHS[kind], array())
            for kind in kinds or ENTITY_TEXT_PATHS
        )
    )


def has_text(texts: Column | str) -> Column:
    """Check whether at least one entity text is non-null."""
    return array_max(texts).isNotNull()


def extract_keywords(texts: Column | str) -> Column:
    """Return the distinct normalized keywords in the entity texts."""
    return array_distinct(transform(array_compact(texts), normalize_keyword))


def extract_topics(texts: Column | str) -> Column:
    """Convert entity texts to (keyword, weight) topics with weight 1, preserving order."""
    return transform(
        array_compact(texts),
        lambda text: struct(
            normalize_keyword(text).alias("keyword"), lit(1.0).alias("weight")
        ),
    )


def is_usable(topic: Column) -> Column:
    """Check whether a topic has a non-null keyword and a finite weight."""
    return topic["keyword"].isNotNull() & is_finite(topic["weight"])


def list_length(items: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def join_topic_keywords(topics_col: str = "topics") -> Column:
    """Join the keywords of a topic array with commas, in order; empty if there are none."""
    return concat_ws(",", col(topics_col)["keyword"])


def total_topic_weight(topics_col: str = "topics") -> Column:
    """Sum the weights of a topic array, each rounded to 2 decimals; 0 if there are none."""
    weights = coalesce(array_compact(col(topics_col)["weight"]), array())
    return (
        aggregate(
            weights,
            lit(0.0),
            lambda acc, weight: acc + to_hundredths(round_weight(weight)),
        )
        / 100
    )


def distinct_keywords(topics_col: str = "topics") -> Column:
    """Return the distinct non-null keywords of a topic array, regardless of weight."""
    return array_except(col(topics_col)["keyword"], array(lit(None).cast("string")))


def as_pair(topic: Column) -> Column:
    """Convert a topic to an array that `to_json` serializes as `[keyword, weight]`. Mixing types requires variants."""
    return array(topic["keyword"].cast("variant"), topic["weight"].cast("variant"))


def topic_rank_order() -> list[Column]:
    """Return the sort order used by every ranking: weight descending, then keyword by code point."""
    return [desc("weight"), asc("keyword")]


def topic_sort_key(weight_col: str = "weight") -> Column:
    """Build a struct sort key that matches `topic_rank_order`; null if the weight or keyword is null."""
    has_topic = isnotnull(weight_col) & isnotnull("keyword")
    return when(has_topic, struct((-col(weight_col)).alias("negated"), "keyword"))


def plain_topic(sortable: Column) -> Column:
    """Convert a `topic_sort_key` back to a (keyword, weight) struct."""
    return struct(
        sortable["keyword"].alias("keyword"), (-sortable["negated"]).alias("weight")
    )


def main_topic(weight_col: str = "weight") -> Column:
    """Aggregate: return the (keyword, weight) with the highest weight. Both fields are null if no row has a topic."""
    return plain_topic(F.min(topic_sort_key(weight_col)))


def main_topic_columns() -> list[Column]:
    """Aggregate: return the main topic as `main_keyword` and `main_weight` columns."""
    topic = main_topic()
    return [
        topic["keyword"].alias("main_keyword"),
        topic["weight"].alias("main_weight"),
    ]
