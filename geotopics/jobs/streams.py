"""Jobs that backfill a stream from an archived table and return the stream's output.

Each run processes the rows added to the table since the last run with the same `out_dir`. If `deliveries`
is set, the rows are replayed in order in that many micro-batches; otherwise the stream reads the table's files
directly. To consume a live source instead, pass it to the `geotopics.streaming` function that the job calls.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geotopics.functions.times import epoch_seconds
from geotopics.grid import Box, Grid
from geotopics.operators.points import describe_points, explode_topics
from geotopics.presets import COLLECTION_GEOFENCE, ITALY, ITALY_HALF, TRENTINO
from geotopics.sources.inputs import read_input
from geotopics.sources.outputs import Workspace
from geotopics.sources.tile_store import TileStore
from geotopics.streaming import alerts, bursts, collection, requests, tiles, windows
from geotopics.streaming.replay import DEFAULT_NUM_DELIVERIES, ReplaySource, replay

# Unique key of each table. The last column gives the arrival order; point IDs are assigned on arrival.
_KEYS = {
    "feed_lines": ["line_id", "received_at"],
    "posts": ["post_id", "received_at"],
    "post_deletions": ["post_id", "deleted_at"],
    "request_log": ["request_id", "requested_at"],
    "points": ["point_id"],
}
_NOT_FOR_TILES = ("lang", "place_id", "user_id")


def collect_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fence: Box = COLLECTION_GEOFENCE,
    deliveries: int | None = None,
) -> DataFrame:
    """Ingest the raw feed and write the weighted points inside a geofence to a JSON directory."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(collection.collect_feed, fence=fence, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "feed_lines"),
        deliveries=deliveries,
    )
    return explode_topics(workspace.output("points").read()).select(
        "line_id", "position", "lng", "lat", "keyword", "weight"
    )


def stream_unique_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Convert posts to points, deduplicating posts that the feed redelivers."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(collection.collect_unique_points, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "posts", *_NOT_FOR_TILES),
        deliveries=deliveries,
    )
    return describe_points(
        workspace.output("points").read(), "post_id", "created_at", "received_at"
    ).drop("topic_count")


def stream_match_deletions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Join deletion notices to posts, regardless of arrival order, and emit tile weight corrections."""
    workspace = Workspace(spark, out_dir)
    sources = [
        _open_archive(data_dir, name, *_NOT_FOR_TILES)
        for name in ("posts", "post_deletions")
    ]
    replay(
        workspace,
        partial(collection.match_deletions, grid=grid, out=workspace),
        *sources,
        deliveries=deliveries,
    )
    return workspace.output("corrections").read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int | None = None,
) -> DataFrame:
    """Monitor the feed with hourly counts of malformed lines, notices and late posts."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(collection.watch_feed, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "feed_lines"),
        deliveries=deliveries,
    )
    return workspace.output("feed_health").read().drop("day")


def stream_refresh_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Incrementally update the tile store as points arrive."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(tiles.refresh_tiles, grid=grid, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "points", "point_id", "run_no"),
        deliveries=deliveries,
    )
    return TileStore.of(workspace).weights()


def stream_watch_areas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY_HALF,
    deliveries: int | None = None,
) -> DataFrame:
    """Update the query results for all saved areas as points arrive."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(
        tiles.watch_areas,
        areas=read_input(spark, data_dir, "areas"),
        grid=grid,
        out=workspace,
    )
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "points", "point_id", "run_no"),
        deliveries=deliveries,
    )
    return workspace.output("answers").read()


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    deliveries: int | None = None,
) -> DataFrame:
    """Answer each incoming request from a snapshot of the posts received before the preceding midnight."""
    workspace = Workspace(spark, out_dir)
    requests.refresh_midnight_tiles(
        read_input(spark, data_dir, "posts"), grid, workspace
    )
    start_query = partial(requests.answer_request_stream, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "request_log"),
        deliveries=deliveries,
    )
    return workspace.output("answers").read()


def stream_hourly_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    deliveries: int | None = None,
) -> DataFrame:
    """Update each tile's hourly main topic as posts arrive, including late posts."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(windows.track_hourly_topics, grid=grid, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "posts", *_NOT_FOR_TILES),
        deliveries=deliveries,
    )
    return workspace.output("hourly_topics").read().drop("day")


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    final: bool = False,
) -> DataFrame:
    """Finalize each hour's tile weights after a fixed grace period, quarantining posts that arrive later.

    The result includes the hourly windows that are still open at the end of the input. They stay open for
    a later run, unless `final` signals that no more posts will arrive, in which case they are finalized.
    """
    workspace = Workspace(spark, out_dir)
    writer = windows.ClosedHoursWriter(grid, workspace)
    replay(
        workspace, writer.start, _open_archive(data_dir, "posts"), deliveries=deliveries
    )
    if final:
        writer.finish()
    return writer.closed.read().union(writer.open.read())


def stream_sliding_area(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = TRENTINO,
    grid: Grid = ITALY,
    deliveries: int | None = None,
) -> DataFrame:
    """Rank the topics in a bounding box over a one-day window that slides every six hours."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(windows.track_sliding_area, box=box, grid=grid, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "posts", *_NOT_FOR_TILES),
        deliveries=deliveries,
    )
    return workspace.output("window_rankings").read().drop("day")


def stream_relevance_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Emit a single alert when a keyword first exceeds the relevance threshold in a tile."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(alerts.raise_alerts, grid=grid, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "posts", *_NOT_FOR_TILES),
        deliveries=deliveries,
    )
    return workspace.output("alerts").read()


def stream_topic_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    deliveries: int | None = None,
) -> DataFrame:
    """Detect bursts of local activity by sessionizing posts per tile and keyword."""
    workspace = Workspace(spark, out_dir)
    start_query = partial(bursts.track_bursts, grid=grid, out=workspace)
    replay(
        workspace,
        start_query,
        _open_archive(data_dir, "posts", "lang", "place_id"),
        deliveries=deliveries,
    )
    return workspace.output("bursts").read().drop("first_slot", "last_slot", "day")


def _open_archive(data_dir: str, name: str, *unused_columns: str) -> ReplaySource:
    arrival_order = (
        col("point_id") if name == "points" else epoch_seconds(_KEYS[name][-1])
    )
    return ReplaySource(data_dir, name, _KEYS[name], arrival_order, unused_columns)
