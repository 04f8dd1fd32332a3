"""Convert posts to points and keyword occurrences.

Apart from the count aggregations, only `deduplicate_posts` shuffles or requires batch input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count_if,
    explode_outer,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
)

from geotopics.functions.locations import (
    BBOX_SIDES,
    exact_location,
    place_centre,
    place_has_bbox,
    place_is_specific,
    place_bounds,
)
from geotopics.functions.numbers import count_as_weight, is_finite, round_coordinate
from geotopics.functions.topics import (
    ENTITY_TEXT_PATHS,
    extract_entity_texts,
    has_text,
    normalize_keyword,
    extract_topics,
)
from geotopics.grid import Box, Grid
from geotopics.operators.grids import assign_tiles
from geotopics.plans.lineage import prevent_filter_pushdown
from geotopics.plans.ranking import first_row_per_group

# Columns from `with_location_and_texts` that are required downstream.
LOCATED_COLUMNS = ["lng", "lat", "texts"]


def resolve_locations(posts: DataFrame) -> DataFrame:
    """Add each post's `lng` and `lat`, rounded to 5 decimal places, and their `source`.

    The source is `exact` for the post's own coordinates, `place` for the centre of a specific place,
    `too_wide` for a whole country and `none` otherwise. A post with invalid coordinates does
    not fall back to its place.
    """
    has_coordinates = isnotnull("coordinates")
    source = col("source")
    with_source = posts.withColumns(exact_location() | place_bounds()).withColumn(
        "source",
        when(has_coordinates, when(is_finite("lng", "lat"), "exact").otherwise("none"))
        .when(~place_has_bbox(), "none")
        .when(place_is_specific(), "place")
        .otherwise("too_wide"),
    )
    resolved_coords = {
        name: when(source == "exact", col(name)).when(source == "place", centre)
        for name, centre in place_centre().items()
    }
    rounded = with_source.withColumns(resolved_coords).withColumns(
        {name: round_coordinate(col(name)) for name in resolved_coords}
    )
    return prevent_filter_pushdown(rounded.drop(*BBOX_SIDES), "source", "lng", "lat")


def geofence_posts(posts: DataFrame, fence: Box) -> DataFrame:
    """Resolve locations and keep the posts inside `fence`, including its boundary."""
    return resolve_locations(posts).filter(fence.contains())


def has_location(drop_zero_lng: bool = True) -> Column:
    """Return whether a resolved location is usable. Devices report longitude 0 when they have no GPS fix."""
    return col("lng") != 0 if drop_zero_lng else col("lng").isNotNull()


def with_location_and_texts(posts: DataFrame) -> DataFrame:
    """Add each post's location and raw entity `texts`, the only inputs needed to build points and tiles."""
    return resolve_locations(posts).withColumn("texts", extract_entity_texts())


def to_points(
    located_posts: DataFrame, *keep_cols: str, drop_zero_lng: bool = True
) -> DataFrame:
    """Convert `with_location_and_texts` output to points (`keep_cols`, `lat`, `lng`, `topics`).

    Rows missing a topic or a location are dropped.
    """
    usable_posts = located_posts.filter(has_location(drop_zero_lng) & has_text("texts"))
    return usable_posts.select(
        *keep_cols, "lat", "lng", extract_topics("texts").alias("topics")
    )


def normalize_posts(
    posts: DataFrame, *keep_cols: str, drop_zero_lng: bool = True
) -> DataFrame:
    """Convert a batch or streaming DataFrame of posts to points; see `to_points`."""
    return to_points(
        with_location_and_texts(posts), *keep_cols, drop_zero_lng=drop_zero_lng
    )


def explode_post_topics(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each post into one row per topic (`keep_cols`, 1-based `position`, `kind`, `keyword`, `weight`)."""

    def extract_topics_with_kind(kind: str) -> Column:
        return transform(
            extract_topics(extract_entity_texts(kind)),
            lambda topic: topic.withField("kind", lit(kind)),
        )

    exploded = posts.select(
        *keep_cols,
        posexplode(concat(*map(extract_topics_with_kind, ENTITY_TEXT_PATHS))).alias(
            "offset", "topic"
        )
    )
    position = (col("offset") + 1).cast("bigint").alias("position")
    return exploded.select(
        *keep_cols, position, "topic.kind", "topic.keyword", "topic.weight"
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the earliest received row for each `post_id`. Only columns used downstream are shuffled."""
    return first_row_per_group(posts, ["post_id"], ["received_at"])


def assign_located_to_tiles(located_posts: DataFrame, grid: Grid) -> DataFrame:
    """Keep the `with_location_and_texts` rows that yield a point inside the grid, and add `ix` and `iy`."""
    return assign_tiles(located_posts.filter(has_location() & has_text("texts")), grid)


def assign_posts_to_tiles(posts: DataFrame, grid: Grid) -> DataFrame:
    """Return the posts that yield a point inside the grid, including duplicates, with `texts`, `ix` and `iy`."""
    return assign_located_to_tiles(with_location_and_texts(posts), grid)


def assign_unique_posts_to_tiles(posts: DataFrame, grid: Grid) -> DataFrame:
    """Like `assign_posts_to_tiles`, but deduplicate first, keeping each post's earliest received row."""
    return assign_located_to_tiles(
        deduplicate_posts(with_location_and_texts(posts)), grid
    )


def occurrences(posts: DataFrame) -> DataFrame:
    """Explode `texts` into one row per normalized `keyword`, preserving duplicates."""
    exploded = posts.withColumn("keyword", explode_outer("texts")).filter(
        col("keyword").isNotNull()
    )
    return exploded.withColumn("keyword", normalize_keyword(col("keyword"))).drop(
        "texts"
    )


def count_keyword_occurrences(posts: DataFrame, keys: list[str]) -> DataFrame:
    """Count the occurrences of each `keyword` in `texts` per group, as `weight`."""
    return (
        occurrences(posts)
        .groupBy(*keys, "keyword")
        .agg(count_as_weight().alias("weight"))
    )


def mark_first_occurrences(posts: DataFrame) -> DataFrame:
    """Like `occurrences`, but flag each post's first keyword with `is_first`.

    The flag lets a single aggregation count both occurrences and posts.
    """
    exploded = posts.select(
        "*", posexplode(array_compact("texts")).alias("offset", "text")
    )
    flagged = exploded.withColumns(
        {"keyword": normalize_keyword(col("text")), "is_first": col("offset") == 0}
    )
    return flagged.drop("texts", "offset", "text")


def count_occurrences_and_points(posts: DataFrame, keys: list[str]) -> DataFrame:
    """Like `count_keyword_occurrences`, but add a `points` column that sums to each group's post count."""
    aggregates = [
        count_as_weight().alias("weight"),
        count_if("is_first").alias("points"),
    ]
    return mark_first_occurrences(posts).groupBy(*keys, "keyword").agg(*aggregates)
