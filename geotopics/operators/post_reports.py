"""Reports on ingested posts: outcomes, location conflicts, and topics by place, entity kind and language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from geotopics.functions.locations import (
    BBOX_SIDES,
    place_has_bbox,
    place_contains,
    place_bounds,
)
from geotopics.functions.times import to_day
from geotopics.functions.topics import (
    ENTITY_TEXT_PATHS,
    extract_entity_texts,
    topic_rank_order,
    list_length,
)
from geotopics.grid import TILE_COLUMNS, Box, Grid
from geotopics.operators.posts import (
    deduplicate_posts,
    has_location,
    with_location_and_texts,
    count_keyword_occurrences,
    resolve_locations,
    assign_posts_to_tiles,
)
from geotopics.operators.weights import summarize_topics
from geotopics.plans.lineage import prevent_filter_pushdown, materialize
from geotopics.plans.ranking import top_n_per_group

# Placeholders for a rolled-up dimension in subtotal rows and for an unknown language.
ALL = "*"
UNKNOWN_LANGUAGE = "und"


def summarize_ingest_outcomes(posts: DataFrame, fence: Box, grid: Grid) -> DataFrame:
    """Count rows, posts and topics by day received and `outcome` (`tiled`, or the first matching drop reason)."""
    outcome = (
        when(col("topics") == 0, "no_topics")
        .when(col("source") == "none", "no_location")
        .when(col("source") == "too_wide", "too_wide")
        .when(~has_location(), "zero_lng")
        .when(~fence.contains(), "outside_fence")
        .when(~grid.contains(), "outside_grid")
        .otherwise("tiled")
    )
    with_topic_counts = with_location_and_texts(posts).withColumn(
        "topics", list_length(array_compact("texts"))
    )
    return with_topic_counts.groupBy(
        to_day("received_at").alias("day"), outcome.alias("outcome")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("post_id").alias("post_count"),
        F.sum("topics").alias("topic_count"),
    )


def find_location_conflicts(posts: DataFrame, margin: float) -> DataFrame:
    """Find posts whose exact coordinates are more than `margin` outside their tagged place, with the likely `cause`.

    The cause is `no_fix` for (0, 0), `swapped` if swapping `lng` and `lat` resolves it, or `elsewhere` otherwise.
    """
    lng, lat = col("lng"), col("lat")
    exact_posts = (
        resolve_locations(posts)
        .withColumns(place_bounds())
        .filter(col("source") == "exact")
    )
    conflicts = prevent_filter_pushdown(exact_posts, *BBOX_SIDES).filter(
        place_has_bbox() & ~place_contains(lng, lat, margin)
    )
    cause = when((lng == 0) & (lat == 0), "no_fix").when(
        place_contains(lat, lng, margin), "swapped"
    )
    return conflicts.withColumn("cause", cause.otherwise("elsewhere"))


def top_place_topics(posts: DataFrame, limit: int) -> DataFrame:
    """Return each tagged place's top keywords by weight, with their `share` of the place's total weight."""
    tagged_posts = deduplicate_posts(
        posts.withColumn("texts", extract_entity_texts())
    ).filter(col("place_id").isNotNull())
    weights = materialize(count_keyword_occurrences(tagged_posts, ["place_id"]))
    totals = weights.groupBy("place_id").agg(F.sum("weight").alias("total"))
    top_keywords = top_n_per_group(
        weights, ["place_id"], topic_rank_order(), limit
    ).join(totals, "place_id")
    return top_keywords.select(
        "place_id",
        "rank",
        "keyword",
        "weight",
        (col("weight") / col("total")).alias("share"),
    )


def summarize_by_kind_and_language(posts: DataFrame, grid: Grid) -> DataFrame:
    """Summarize each tile by entity `kind` and `lang`, with subtotals for each dimension and a tile total."""
    texts_by_kind = array(
        *(
            struct(lit(kind).alias("kind"), extract_entity_texts(kind).alias("texts"))
            for kind in ENTITY_TEXT_PATHS
        )
    )
    lang = coalesce(nullif("lang", lit(ALL)), lit(UNKNOWN_LANGUAGE))
    keys = [*TILE_COLUMNS, "kind", "lang"]
    base_weights = count_keyword_occurrences(
        assign_posts_to_tiles(posts, grid).select(
            *TILE_COLUMNS, lang.alias("lang"), inline(texts_by_kind)
        ),
        keys,
    )
    grouping_sets = [
        [*TILE_COLUMNS, "keyword", *dimensions]
        for dimensions in (["kind", "lang"], ["kind"], ["lang"], [])
    ]
    weights = base_weights.groupingSets(grouping_sets, *keys, "keyword").agg(
        F.sum("weight").alias("weight")
    )
    summaries = summarize_topics(
        weights.fillna(ALL, ["kind", "lang"]), keys, "total_weight", "keyword_count"
    )
    return summaries.select(
        *keys, "total_weight", "keyword_count", "main_keyword", "main_weight"
    )
