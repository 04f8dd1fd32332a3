"""Approximate queries over bounded-size sketches with known error bounds."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from geotopics.functions.topics import topic_rank_order
from geotopics.grid import TILE_COLUMNS, Box, Grid
from geotopics.operators.areas import expand_spans_to_areas, join_tiles_to_spans
from geotopics.operators.grids import assign_tiles, with_span
from geotopics.operators.posts import mark_first_occurrences, occurrences
from geotopics.operators.tiles import tile_point_counts
from geotopics.plans.joins import lookup_join, get_shuffle_partitions
from geotopics.plans.ranking import first_row_per_group, top_n_per_group

# 2^14 HyperLogLog registers take at most 16 KiB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# The error of a frequent-items sketch with n counters is less than this factor times total / n.
_FREQUENT_ITEMS_ERROR = 3.5


def reach_summaries(tiled_posts: DataFrame) -> DataFrame:
    """Compute each tile's exact `point_count` and HyperLogLog sketches of its `authors` and `keywords`."""
    # Hash the keywords first because the sketch ignores empty strings.
    return (
        mark_first_occurrences(tiled_posts)
        .groupBy(*TILE_COLUMNS)
        .agg(
            count_if("is_first").alias("point_count"),
            hll_sketch_agg(when(col("is_first"), col("user_id")), _REGISTER_BITS).alias(
                "authors"
            ),
            hll_sketch_agg(xxhash64("keyword"), _REGISTER_BITS).alias("keywords"),
        )
    )


def estimate_area_reach(
    summaries: DataFrame, areas: DataFrame, grid: Grid
) -> DataFrame:
    """Merge `reach_summaries` into each area's `point_count` and approximate distinct `authors` and `keywords`."""
    area_spans = with_span(areas, grid).select("area_id", "span")
    reach = (
        join_tiles_to_spans(summaries, area_spans, grid)
        .groupBy("span")
        .agg(
            F.sum("point_count").alias("point_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("authors", "keywords")
            ),
        )
    )
    return lookup_join(area_spans, reach, ["span"], "left").drop("span").fillna(0)


def find_heavy_hitters(tiled_posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every keyword with at least `min_share` of its tile's occurrences, and none with under half that share.

    Each task shuffles one frequent-items sketch per tile instead of its full vocabulary.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    frequent_items = call_function(
        "approx_top_k", col("keyword"), lit(math.ceil(2 / min_share)), lit(num_counters)
    )
    tiles = (
        occurrences(tiled_posts)
        .groupBy(*TILE_COLUMNS)
        .agg(frequent_items.alias("frequent"), count("*").alias("tile_total"))
    )
    estimates = tiles.select(
        *TILE_COLUMNS, inline("frequent").alias("keyword", "estimate"), "tile_total"
    )
    return estimates.filter(col("estimate") >= 0.75 * min_share * col("tile_total"))


def compact_tiles(tiled_posts: DataFrame, limit: int = 200) -> DataFrame:
    """Return each tile's `total` and most frequent `topics`; omitted keywords occur at most `cutoff` times."""
    counts = (
        occurrences(tiled_posts)
        .groupBy(*TILE_COLUMNS, "keyword")
        .agg(count("*").alias("weight"))
    )
    is_within_limit = col("rank") <= limit
    top_topics = (
        top_n_per_group(counts, TILE_COLUMNS, topic_rank_order(), limit + 1)
        .groupBy(*TILE_COLUMNS)
        .agg(
            collect_list(when(is_within_limit, struct("keyword", "weight"))).alias(
                "topics"
            ),
            F.max(when(is_within_limit, 0).otherwise(col("weight"))).alias("cutoff"),
        )
    )
    return top_topics.join(
        counts.groupBy(*TILE_COLUMNS).agg(F.sum("weight").alias("total")), TILE_COLUMNS
    )


def estimate_main_topics(
    compacted_tiles: DataFrame, areas: DataFrame, grid: Grid
) -> DataFrame:
    """Estimate each area's main `keyword` from `compact_tiles`; its true count is between `low` and `high`."""
    area_spans = with_span(areas, grid)
    span_tiles = join_tiles_to_spans(compacted_tiles, area_spans, grid)
    totals = span_tiles.groupBy("span").agg(
        F.sum("total").alias("total"), F.sum("cutoff").alias("slack")
    )
    lower_bounds = (
        span_tiles.select("span", "cutoff", inline("topics"))
        .groupBy("span", "keyword")
        .agg(F.sum("weight").alias("low"), F.sum("cutoff").alias("unused_slack"))
    )
    upper_bound = col("low") + col("slack") - col("unused_slack")
    main_topics = first_row_per_group(
        lower_bounds, ["span"], [desc("low"), "keyword"]
    ).join(totals, "span")
    return expand_spans_to_areas(
        main_topics.select(
            "span", "total", "keyword", "low", upper_bound.alias("high")
        ),
        area_spans,
    )


def compute_quantile_boundaries(
    points: DataFrame, box: Box, num_buckets: int = 32, accuracy: int = 10_000
) -> DataFrame:
    """Compute boundaries that split each axis into `num_buckets` equal-frequency buckets, with rank error 1 / `accuracy`.

    The input is coalesced to the shuffle partition count to limit the number of partial summaries to merge.
    """
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    points_in_box = points.filter(box.contains()).coalesce(
        get_shuffle_partitions(points.sparkSession)
    )
    summary = points_in_box.agg(
        count("*").alias("point_count"),
        *(
            percentile_approx(axis, quantiles, accuracy).alias(axis)
            for axis in ("lng", "lat")
        ),
    )
    boundaries = summary.unpivot("point_count", ["lng", "lat"], "axis", "edges").select(
        "*", posexplode("edges")
    )
    line_no = (col("pos") + 1).cast("bigint").alias("line_no")
    return boundaries.select("axis", line_no, col("col").alias("edge"), "point_count")


def sample_per_tile(
    points: DataFrame, grid: Grid, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample each tile's points uniformly, storing each point's sampling weight in `represents`.

    Points are selected by a hash of their ID, so the sample does not depend on row order or retries.
    """
    hash_order = [xxhash64("point_id", lit(seed)), "point_id"]
    sampled = top_n_per_group(
        assign_tiles(points, grid),
        TILE_COLUMNS,
        hash_order,
        sample_size,
        rank="draw_no",
    )
    sampling_weight = col("point_count") / least("point_count", lit(sample_size))
    return sampled.join(tile_point_counts(points, grid), TILE_COLUMNS).select(
        *TILE_COLUMNS,
        "draw_no",
        "point_id",
        "lng",
        "lat",
        sampling_weight.alias("represents"),
    )
