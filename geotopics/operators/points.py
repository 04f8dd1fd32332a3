"""Filter, validate and format points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode_outer,
    when,
)

from geotopics.functions.locations import is_valid_coordinate
from geotopics.functions.numbers import is_finite
from geotopics.functions.topics import (
    distinct_keywords,
    is_usable,
    list_length,
    join_topic_keywords,
)
from geotopics.grid import BOUNDS_COLUMNS, Box, Grid

POINT_COLUMNS = ["lat", "lng", "topics"]


def inside_bounds(grid: Grid, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Return whether a point is inside a rectangle. Upper bounds are exclusive unless they equal the grid's."""

    def in_range(value: Column, low: Column, high: Column, grid_end: float) -> Column:
        return value.between(low, high) & ((value < high) | (high == grid_end))

    return in_range(col("lng"), x0, x1, grid.x1) & in_range(col("lat"), y0, y1, grid.y1)


def points_in_box(points: DataFrame, box: Box, grid: Grid) -> DataFrame:
    """Filter to points inside `box`, using the same boundary rules as the grid's tiles."""
    return points.filter(
        inside_bounds(grid, *(lit(getattr(box, name)) for name in BOUNDS_COLUMNS))
    )


def append_points(existing_points: DataFrame, new_points: DataFrame) -> DataFrame:
    """Union existing and new points, tagging each with its `origin`. Duplicates are preserved."""
    existing_points = existing_points.select(
        lit("earlier").alias("origin"), *POINT_COLUMNS
    )
    return existing_points.union(
        new_points.select(lit("new").alias("origin"), *POINT_COLUMNS)
    )


def describe_points(points: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Format points for display as `keep_cols`, `lng`, `lat`, `topic_count` and comma-separated `keywords`."""
    return points.select(
        *keep_cols,
        "lng",
        "lat",
        list_length("topics").alias("topic_count"),
        join_topic_keywords().alias("keywords")
    )


def explode_topics(df: DataFrame) -> DataFrame:
    """Explode `topics` into one row per entry, with a 1-based `position` and the original `keyword` and `weight`.

    A null or empty array produces one row with position 0.
    """
    exploded = df.select("*", posexplode_outer("topics").alias("offset", "topic"))
    position = coalesce(col("offset") + 1, lit(0)).cast("bigint").alias("position")
    return exploded.select(
        *df.drop("topics").columns, position, "topic.keyword", "topic.weight"
    )


def explode_keywords(points: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row (`keep_cols`, `keyword`) per distinct keyword in each point, regardless of weight."""
    return points.select(*keep_cols, explode(distinct_keywords()).alias("keyword"))


def keyword_point_counts(points: DataFrame) -> DataFrame:
    """Count the points containing each `keyword`, as `point_count`."""
    return (
        explode_keywords(points).groupBy("keyword").agg(count("*").alias("point_count"))
    )


def check_points(points: DataFrame) -> DataFrame:
    """Validate points, adding `usable_topics` and `broken_topics` counts and a `status`.

    The status is the first match among `no_position`, `off_earth`, `no_topics`, `partial` and `ok`.
    """
    usable_count = list_length(F.filter("topics", is_usable))
    status = (
        when(~is_finite("lng", "lat"), "no_position")
        .when(~is_valid_coordinate(col("lng"), col("lat")), "off_earth")
        .when(col("usable_topics") == 0, "no_topics")
        .when(col("broken_topics") > 0, "partial")
        .otherwise("ok")
    )
    return (
        points.withColumn("usable_topics", usable_count)
        .withColumn("broken_topics", list_length("topics") - col("usable_topics"))
        .withColumn("status", status)
    )


def split_validated_points(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into accepted points, with unusable topics removed, and rejected points, with topics unchanged."""
    is_accepted = col("status").isin("ok", "partial")
    validated = validated.drop("usable_topics", "broken_topics")
    return validated.filter(is_accepted).withColumn(
        "topics", F.filter("topics", is_usable)
    ), validated.filter(~is_accepted)
