"""Build and analyze the graph of keywords that co-occur within a point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from geotopics.functions.topics import RELEVANCE_THRESHOLD, distinct_keywords
from geotopics.operators.points import explode_keywords
from geotopics.plans.components import connected_components
from geotopics.plans.joins import LookupTable, lookup_join
from geotopics.plans.lineage import materialize, materialize_with_metrics

# Maximum chunk size when generating pairs from a point's keywords.
_KEYWORDS_PER_PIECE = 256


def keyword_lists(points: DataFrame) -> DataFrame:
    """Return each point's distinct keywords as a `keywords` array."""
    return points.select(distinct_keywords().alias("keywords"))


def count_co_occurrences(keyword_arrays: DataFrame) -> DataFrame:
    """Count the arrays containing each keyword pair, as (`keyword_a` < `keyword_b`, `together`).

    Pairs are generated within each point's array, avoiding a self-join. Identical arrays are aggregated
    before exploding, and very long arrays are split into chunks that are exploded in separate tasks.
    """
    keywords = col("keywords")

    def slice_chunk(start_col: str) -> Column:
        return F.slice(keywords, col(start_col), _KEYWORDS_PER_PIECE)

    def explode_chunk_starts(first_start: Column) -> Column:
        return explode(
            when(
                size(keywords) > 1,
                sequence(first_start, size(keywords), lit(_KEYWORDS_PER_PIECE)),
            )
        )

    chunk_pairs = (
        keyword_arrays.select(sort_array(keywords).alias("keywords"))
        .withColumn("start", explode_chunk_starts(lit(1)))
        .withColumn("later_start", explode_chunk_starts(col("start")))
        .groupBy(
            slice_chunk("start").alias("own"),
            when(col("later_start") > col("start"), slice_chunk("later_start")).alias(
                "later"
            ),
        )
        .count()
    )
    paired_keywords = coalesce(
        "later", F.slice("own", col("offset") + 2, _KEYWORDS_PER_PIECE)
    )
    return (
        chunk_pairs.select("*", posexplode("own").alias("offset", "keyword_a"))
        .select("keyword_a", explode(paired_keywords).alias("keyword_b"), "count")
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("count").alias("together"))
    )


def build_keyword_edges(points: DataFrame) -> DataFrame:
    """Return the `count_co_occurrences` pairs as edges (`keyword`, `other`, `strength`) in both directions."""
    symmetric_edges = stack(
        lit(2), "keyword_a", "keyword_b", "keyword_b", "keyword_a"
    ).alias("keyword", "other")
    return count_co_occurrences(keyword_lists(points)).select(
        symmetric_edges, col("together").alias("strength")
    )


def find_frequent_pairs(
    points: DataFrame, support_threshold: int = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Find pairs occurring in more than `support_threshold` points, with per-keyword counts and `lift`."""
    occurrences = keyword_lists(points).select(
        posexplode("keywords").alias("offset", "keyword")
    )
    counts = occurrences.groupBy("keyword").agg(
        count("*").alias("points"),
        count_if(col("offset") == 0).alias("times_first"),
        F.max("offset").alias("latest_offset"),
    )
    counts, metrics = materialize_with_metrics(
        counts,
        points=F.sum("times_first"),
        has_long_lists=F.max("latest_offset") >= _KEYWORDS_PER_PIECE,
    )
    frequent_keywords = LookupTable(
        counts.filter(col("points") > support_threshold).select("keyword", "points")
    )
    keyword_arrays = (
        _prune_keyword_lists(points, frequent_keywords)
        if metrics["has_long_lists"]
        else keyword_lists(points)
    )
    pairs = materialize(
        count_co_occurrences(keyword_arrays).filter(col("together") > support_threshold)
    )
    for side in "ab":
        pairs = frequent_keywords.join(
            pairs, [f"keyword_{side}"], names=[f"keyword_{side}", f"count_{side}"]
        )
    lift = col("together") / col("count_a") * lit(metrics["points"]) / col("count_b")
    return pairs.select(
        "keyword_a", "keyword_b", "together", "count_a", "count_b", lift.alias("lift")
    )


def _prune_keyword_lists(points: DataFrame, common: LookupTable) -> DataFrame:
    """Return `keyword_lists` with long lists pruned to `common` keywords, since only those can form frequent pairs."""
    is_long = size("topics") > _KEYWORDS_PER_PIECE
    matched_keywords = common.join(
        explode_keywords(points.filter(is_long), "point_id"), ["keyword"], "left_semi"
    )
    pruned_lists = (
        matched_keywords.groupBy("point_id")
        .agg(collect_list("keyword"))
        .drop("point_id")
    )
    return keyword_lists(points.filter(~is_long)).union(pruned_lists)


def find_keyword_families(
    points: DataFrame, jaccard_denominator: int = 20
) -> DataFrame:
    """Find connected components of frequent pairs with Jaccard similarity of at least `1 / jaccard_denominator`.

    Each component (`family`) is named after its most frequent keyword.
    """
    union_count = col("count_a") + col("count_b") - col("together")
    pairs = materialize(
        find_frequent_pairs(points).filter(
            col("together") * jaccard_denominator >= union_count
        )
    )
    roots = connected_components(
        pairs.select("keyword_a", "keyword_b").toDF("a", "b")
    ).toDF("keyword", "root")
    endpoints = stack(lit(2), "keyword_a", "count_a", "keyword_b", "count_b").alias(
        "keyword", "point_count"
    )
    members = (
        pairs.select(endpoints)
        .distinct()
        .join(roots, "keyword", "left")
        .withColumn("root", coalesce("root", "keyword"))
    )
    families = members.groupBy("root").agg(
        min_by("keyword", struct(-col("point_count"), "keyword")).alias("family"),
        count("*").alias("family_size"),
    )
    return lookup_join(members, families, ["root"]).drop("root")
