"""Streaming queries that ingest points and monitor feed health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from geotopics.functions.times import to_day, hour_start, interval_seconds
from geotopics.grid import TILE_COLUMNS, Box, Grid
from geotopics.operators.posts import (
    LOCATED_COLUMNS,
    to_points,
    deduplicate_posts,
    with_location_and_texts,
    count_keyword_occurrences,
    assign_located_to_tiles,
)
from geotopics.plans.lineage import cached
from geotopics.sources.feed import parse_lines
from geotopics.sources.ledgers import filter_new_rows
from geotopics.sources.outputs import WriteStep, Workspace
from geotopics.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
    make_daily_upsert_handler,
)

_LINE_KINDS = ("post", "notice", "blank", "malformed")


def collect_feed(
    lines: DataFrame,
    fence: Box,
    out: Workspace,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append feed points inside the geofence to the JSON output `points`, and malformed lines to `malformed`."""
    points = out.output("points", file_format="json")
    malformed = out.output("malformed")
    extra_columns = [name for name in lines.columns if name == "line_id"]

    def write_batch(parsed: DataFrame, step: WriteStep) -> None:
        with cached(parsed):
            malformed.append(
                parsed.filter(col("kind") == "malformed").select(lines.columns), step
            )
            points.append(
                to_points(parsed, *extra_columns).filter(fence.contains()), step
            )

    return start_stream(
        with_location_and_texts(parse_lines(lines)).select(
            *lines.columns, "kind", *LOCATED_COLUMNS
        ),
        write_batch,
        out,
        trigger,
    )


def collect_unique_points(
    posts: DataFrame, out: Workspace, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Deduplicate posts and append the point from each post's first delivery to `points`.

    Streaming `dropDuplicates` would keep an arbitrary delivery within a batch rather than the earliest, so
    processed post IDs are tracked in the `seen` output instead.
    """
    points = out.output("points")
    seen = out.output("seen")
    extra_columns = ["post_id", "created_at", "received_at"]

    def write_batch(batch: DataFrame, step: WriteStep) -> None:
        new_posts = filter_new_rows(seen, deduplicate_posts(batch), ["post_id"])
        points.append(to_points(new_posts, *extra_columns), step)
        seen.append(new_posts.select("post_id"), step)

    return start_stream(
        with_location_and_texts(posts).select(*extra_columns, *LOCATED_COLUMNS),
        write_batch,
        out,
        trigger,
    )


def match_deletions(
    posts: DataFrame,
    deletions: DataFrame,
    grid: Grid,
    out: Workspace,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append negative tile weight deltas to `corrections` once both a post and its deletion notice have arrived.

    A stream-stream join would buffer and match every duplicate. Aggregating the union keeps one small state
    row per post: its earliest delivery and its earliest deletion notice.
    """
    corrections = out.output("corrections")
    deliveries = with_location_and_texts(posts).select(
        "post_id", struct("received_at", *LOCATED_COLUMNS).alias("delivery")
    )
    matched = (
        deliveries.unionByName(deletions, allowMissingColumns=True)
        .groupBy("post_id")
        .agg(
            F.min("delivery").alias("delivery"), F.min("deleted_at").alias("deleted_at")
        )
        .dropna()
        .select("post_id", "deleted_at", "delivery.*")
    )

    def write_batch(updates: DataFrame, step: WriteStep) -> None:
        deleted_weights = count_keyword_occurrences(
            filter_new_rows(corrections, updates, ["post_id"]),
            ["post_id", "deleted_at", *TILE_COLUMNS],
        )
        weight_change = (-col("weight")).alias("weight_change")
        corrections.append(
            deleted_weights.select(
                "post_id", "keyword", *TILE_COLUMNS, weight_change, "deleted_at"
            ),
            step,
        )

    return start_stream(
        assign_located_to_tiles(matched, grid), write_batch, out, trigger
    )


def watch_feed(
    lines: DataFrame,
    out: Workspace,
    late_after_seconds: int = 60,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain hourly counts of each line kind and of late posts in `feed_health`."""
    feed_health = out.output("feed_health", by="day")
    is_late = col("received_at") > col("created_at") + interval_seconds(
        late_after_seconds
    )
    hourly_counts = (
        parse_lines(lines)
        .groupBy(hour_start("received_at").alias("hour_start"))
        .agg(
            *(
                count_if(col("kind") == kind).alias(f"{kind}_lines")
                for kind in _LINE_KINDS
            ),
            count_if(is_late).alias("late_posts"),
        )
        .withColumn("day", to_day("hour_start"))
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        # Counts never decrease, so the max of the stored and updated values is the latest.
        keys = ["hour_start", "day"]
        max_counts = [
            F.max(name).alias(name) for name in df.columns if name not in keys
        ]
        return df.repartition("day").groupBy(keys).agg(*max_counts)

    return start_stream(
        hourly_counts,
        make_daily_upsert_handler(feed_health, get_latest_counts),
        out,
        trigger,
    )
