"""Streaming aggregations over event-time windows, based on when posts were created."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from geotopics.functions.numbers import count_as_weight
from geotopics.functions.times import to_day, epoch_seconds, hour_start
from geotopics.functions.topics import main_topic_columns
from geotopics.grid import TILE_COLUMNS, Box, Grid
from geotopics.operators.points import points_in_box
from geotopics.operators.posts import (
    has_location,
    with_location_and_texts,
    mark_first_occurrences,
    count_keyword_occurrences,
    assign_posts_to_tiles,
)
from geotopics.operators.weights import keyword_weights, rank_topics
from geotopics.plans.lineage import cached
from geotopics.sources.outputs import WriteStep, Workspace
from geotopics.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
    make_daily_upsert_handler,
)

_HOUR_TILE_COLS = ["hour_start", *TILE_COLUMNS]
_MIN_TIMESTAMP = -(2**62)


def track_hourly_topics(
    posts: DataFrame,
    grid: Grid,
    out: Workspace,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert the main topic and volume per hour and tile into `hourly_topics`, however late posts arrive.

    Counts only increase, so the new main topic is either the stored one or a keyword that was just updated.
    A micro-batch never reads the hour's other keywords.
    """
    table = out.output("hourly_topics", by="day")
    counts = (
        mark_first_occurrences(
            assign_posts_to_tiles(posts, grid).withColumn(
                "hour_start", hour_start("created_at")
            )
        )
        .groupingSets(
            [[*_HOUR_TILE_COLS, "keyword"], _HOUR_TILE_COLS],
            *_HOUR_TILE_COLS,
            "keyword",
        )
        .agg(
            count_as_weight().alias("total_weight"),
            count_if("is_first").alias("point_count"),
        )
    )
    candidates = counts.select(
        *_HOUR_TILE_COLS,
        to_day("hour_start").alias("day"),
        col("keyword").alias("main_keyword"),
        col("total_weight").alias("main_weight"),
        "point_count",
        "total_weight",
    )

    def merge_hourly_topics(df: DataFrame) -> DataFrame:
        topics = df.withColumnsRenamed(
            {"main_keyword": "keyword", "main_weight": "weight"}
        )
        hourly_topics = topics.groupBy("day", *_HOUR_TILE_COLS).agg(
            *main_topic_columns(),
            F.max("point_count").alias("point_count"),
            F.max("total_weight").alias("total_weight"),
        )
        return hourly_topics.repartition("day")

    return start_stream(
        candidates, make_daily_upsert_handler(table, merge_hourly_topics), out, trigger
    )


def track_sliding_area(
    posts: DataFrame,
    box: Box,
    grid: Grid,
    out: Workspace,
    length: str = "24 hours",
    slide: str = "6 hours",
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert topic rankings per sliding window for the points inside a bounding box into `window_rankings`.

    Counts only increase, so a keyword that is neither stored nor updated cannot enter a ranking.
    """
    table = out.output("window_rankings", by="day")
    posts_in_box = points_in_box(
        with_location_and_texts(posts).filter(has_location()), box, grid
    )
    windowed_posts = posts_in_box.withColumn(
        "window_start", window("created_at", length, slide)["start"]
    )
    counts = count_keyword_occurrences(windowed_posts, ["window_start"]).withColumn(
        "day", to_day("window_start")
    )

    def rerank(df: DataFrame) -> DataFrame:
        group_keys = ["window_start", "day"]
        return rank_topics(
            df.groupBy(*group_keys, "keyword").agg(F.max("weight").alias("weight")),
            group_keys,
        )

    return start_stream(counts, make_daily_upsert_handler(table, rerank), out, trigger)


class ClosedHoursWriter:
    """Appends each hour's tile weights to `closed_hours` once, `wait_seconds` after the start of the hour.

    Rows received after that go to `late_posts`. A watermark would compare them with earlier batches and
    drop them silently; here lateness depends only on a row's own timestamps. Hours that are still open
    are the only state, stored in `open_hours`.
    """

    def __init__(self, grid: Grid, out: Workspace, wait_seconds: int = 7200) -> None:
        self._grid = grid
        self._out = out
        self._wait = wait_seconds
        self.closed, self.late, self.open = map(
            out.output, ("closed_hours", "late_posts", "open_hours")
        )

    def start(
        self, posts: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the streaming query. Posts are expected to arrive in `received_at` order."""
        return start_stream(
            posts.withColumn("hour_start", hour_start("created_at")),
            self._publish,
            self._out,
            trigger,
        )

    def finish(self) -> None:
        """Flush the hours that are still open at the end of the input."""
        open_weights = self.open.read()
        last_hour = open_weights.agg(F.max(epoch_seconds("hour_start"))).first()[0]
        if last_hour is not None:
            self._close(
                open_weights,
                last_hour,
                WriteStep("end of input", last_hour - _MIN_TIMESTAMP),
            )

    def _publish(self, posts: DataFrame, step: WriteStep) -> None:
        hour_epoch = epoch_seconds("hour_start")
        received_epoch = epoch_seconds("received_at")
        closed_through = self.open.notes.get("closed_through", _MIN_TIMESTAMP)
        # The second condition only matters if posts arrive out of order.
        is_on_time = (received_epoch < hour_epoch + self._wait) & (
            hour_epoch > closed_through
        )
        self.late.append(posts.filter(~is_on_time), step)

        new_weights = count_keyword_occurrences(
            assign_posts_to_tiles(posts.filter(is_on_time), self._grid), _HOUR_TILE_COLS
        )
        cutoff = posts.agg(
            greatest(F.max(received_epoch) - self._wait, lit(closed_through))
        ).first()[0]
        with cached(
            keyword_weights(self.open.with_stored(new_weights), _HOUR_TILE_COLS)
        ) as open_weights:
            self._close(open_weights, cutoff, step)

    def _close(self, open_weights: DataFrame, cutoff: int, step: WriteStep) -> None:
        is_due = epoch_seconds("hour_start") <= cutoff
        self.closed.append(open_weights.filter(is_due), step)
        self.open.replace(open_weights.filter(~is_due), step, closed_through=cutoff)
