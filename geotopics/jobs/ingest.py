"""Jobs that convert the raw feed, posts and saved files into points, and report on dropped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from geotopics.functions.topics import (
    extract_entity_texts,
    list_length,
    total_topic_weight,
)
from geotopics.grid import Box, Grid
from geotopics.operators import points, post_reports, posts
from geotopics.plans.joins import repartition_if_small
from geotopics.presets import COLLECTION_GEOFENCE, ITALY
from geotopics.sources import feed, point_files
from geotopics.sources.arrivals import IncrementalFileSource
from geotopics.sources.inputs import read_input
from geotopics.sources.outputs import Workspace


def parse_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw feed into typed posts and classify each line.

    Writes every line once to `lines`, partitioned by `kind`. The `post` partition is a table of posts, and
    the `malformed` partition keeps the raw text of lines that could not be parsed.
    """
    lines_output = Workspace(spark, out_dir).output("lines", by="kind")
    parsed_df = lines_output.replace(
        feed.parse_lines(
            repartition_if_small(read_input(spark, data_dir, "feed_lines"))
        )
    ).read()
    is_post = col("kind") == "post"
    return parsed_df.select(
        "line_id",
        "kind",
        "post_id",
        "created_at",
        "user_id",
        col("place.name").alias("place_name"),
        when(is_post, list_length(extract_entity_texts())).alias("entity_count"),
        when(is_post, col("coordinates").isNotNull()).alias("has_coordinates"),
    )


def extract_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each post's hashtags, mentions and symbols into lowercase keywords."""
    return posts.explode_post_topics(read_input(spark, data_dir, "posts"), "post_id")


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's location from its coordinates or its place's centre, and report the source used."""
    return posts.resolve_locations(read_input(spark, data_dir, "posts")).select(
        "post_id", "source", "lng", "lat"
    )


def location_conflicts(
    spark: SparkSession, data_dir: str, *, margin: float = 0.5
) -> DataFrame:
    """Find posts with coordinates over `margin` degrees from their place, which would map to the wrong tile."""
    conflicts_df = post_reports.find_location_conflicts(
        read_input(spark, data_dir, "posts"), margin
    )
    return conflicts_df.select("post_id", "place_id", "lng", "lat", "cause")


def geofence_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fence: Box = COLLECTION_GEOFENCE,
) -> DataFrame:
    """Filter an archive of posts to those located inside the geofence.

    Writes the matching posts unchanged to `posts`.
    """
    posts_df = read_input(spark, data_dir, "posts")
    geofenced_output = (
        Workspace(spark, out_dir)
        .output("posts")
        .replace(posts.geofence_posts(posts_df, fence).select(posts_df.columns))
    )
    return posts.resolve_locations(geofenced_output.read()).select(
        "post_id", "received_at", "lng", "lat"
    )


def normalize_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert posts into points with weighted keywords.

    Writes `points`.
    """
    points_df = posts.normalize_posts(read_input(spark, data_dir, "posts"), "post_id")
    return points.describe_points(
        Workspace(spark, out_dir).output("points").replace(points_df).read(), "post_id"
    )


def ingest_report(
    spark: SparkSession,
    data_dir: str,
    *,
    fence: Box = COLLECTION_GEOFENCE,
    grid: Grid = ITALY,
) -> DataFrame:
    """Count all received posts by day and outcome: either tiled, or the reason they were dropped."""
    return post_reports.summarize_ingest_outcomes(
        read_input(spark, data_dir, "posts"), fence, grid
    )


def read_point_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read points from saved JSON files in which each line holds one point or an array of points.

    Writes lines that could not be parsed to `unreadable_lines`.
    """
    points_df = point_files.unpack_files(
        read_input(spark, data_dir, "point_files"), Workspace(spark, out_dir)
    )
    summary_df = points.describe_points(
        points_df, "file_id", total_topic_weight().alias("total_weight")
    )
    return summary_df.select(
        "file_id", "lng", "lat", "topic_count", "keywords", "total_weight"
    )


def resume_collection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fence: Box = COLLECTION_GEOFENCE,
) -> DataFrame:
    """Resume a collection by archiving the points from existing files together with those from new posts.

    Writes `points` as JSON unless the result is empty. Missing or unreadable history is treated as empty.
    Rerunning with the same `out_dir` extends that archive with the files and posts the previous run did not have.
    """
    out = Workspace(spark, out_dir)
    points_output = out.output("points", file_format="json")

    def open_source(
        name: str, *keys: str, optional: bool = False
    ) -> IncrementalFileSource:
        previous_receipts_df = (
            spark.read.parquet(*points_output.notes[name])
            if name in points_output.notes
            else None
        )
        return IncrementalFileSource(
            read_input(spark, data_dir, name, optional),
            list(keys),
            previous_receipts_df,
        )

    sources = {
        "point_files": open_source(
            "point_files", "file_id", "file_name", optional=True
        ),
        "posts": open_source("posts", "post_id", "received_at"),
    }
    file_points_df = point_files.unpack_files(
        sources["point_files"].new_rows, out
    ).select(points.POINT_COLUMNS)
    post_points_df = posts.normalize_posts(sources["posts"].new_rows).filter(
        fence.contains()
    )
    archive_df = points.append_points(
        points_output.with_stored(file_points_df), post_points_df
    )
    if not archive_df.isEmpty():
        receipt_outputs = {
            name: out.output(f"receipts/{name}").replace(source.all_receipts)
            for name, source in sources.items()
        }
        receipt_paths = {
            name: output.folders() for name, output in receipt_outputs.items()
        }
        archive_df = points_output.replace(
            point_files.nullify_non_finite(archive_df), **receipt_paths
        ).read()
    return points.describe_points(archive_df, "origin")


def export_points_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all points as JSON Lines, then read the export back and return one row per topic.

    Writes `points`.
    """
    points_df = read_input(spark, data_dir, "points").select(
        "point_id", *points.POINT_COLUMNS
    )
    export = point_files.write_points(
        points_df, Workspace(spark, out_dir).path("points")
    )
    return points.explode_topics(export.read()).select(
        "point_id", "position", "lng", "lat", "keyword", "weight"
    )


def validate_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every point before a tile build.

    Writes usable points to `points`, and invalid points with their status to `quarantine`.
    """
    out = Workspace(spark, out_dir)
    validated_df = points.check_points(read_input(spark, data_dir, "points"))
    valid_df, invalid_df = points.split_validated_points(validated_df)
    out.output("points").replace(valid_df)
    out.output("quarantine").replace(invalid_df)
    return validated_df.select("point_id", "status", "usable_topics", "broken_topics")
