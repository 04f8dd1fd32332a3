"""Answer a stream of rectangle requests from tile snapshots that are refreshed every midnight."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from geotopics.functions.times import to_day, timestamp_literal
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.areas import span_main_topics
from geotopics.operators.posts import count_keyword_occurrences, assign_posts_to_tiles
from geotopics.operators.requests import parse_requests, filter_rejected_requests
from geotopics.operators.weights import keyword_weights
from geotopics.plans.joins import lookup_join, spread
from geotopics.plans.lineage import cached, materialize, materialize_with_metrics
from geotopics.sources.arrivals import IncrementalFileSource
from geotopics.sources.ledgers import filter_new_rows
from geotopics.sources.outputs import Output, WriteStep, Workspace
from geotopics.sources.tile_store import validate_grid
from geotopics.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger, start_stream

_DAY_TILE_COLS = ["day", *TILE_COLUMNS]
_POST_KEYS = ["post_id", "received_at"]


def refresh_midnight_tiles(posts: DataFrame, grid: Grid, out: Workspace) -> None:
    """Write the cumulative tile weights of all posts received by the end of each `day` to `midnight_tiles`.

    Days before the last published one are final. Their totals are stored in `final_totals`, so a refresh never
    recounts their posts. Late-arriving posts for those days are added to the totals and count from the last
    published day on. `posts` must come directly from a file reader, as `IncrementalFileSource` requires. Only
    keywords that can be a rectangle's main topic are written, so a day partition is small enough to read per batch.
    """
    snapshots = _get_midnight_tiles_output(out)
    totals = out.output("final_totals")
    validate_grid(snapshots, grid)
    # Receipts are valid only once the totals list their load ID, so a failure between the two writes loses no posts.
    receipts = out.output("post_receipts")
    load_ids = totals.notes.get("loads", [])
    source = IncrementalFileSource(
        posts,
        _POST_KEYS,
        receipts.read().filter(col("load").isin(load_ids)) if load_ids else None,
    )

    def compute_weights(df: DataFrame, day: Column) -> DataFrame:
        return count_keyword_occurrences(
            assign_posts_to_tiles(df, grid).withColumn("day", day), _DAY_TILE_COLS
        )

    if cutoff_day := totals.notes.get("before"):
        is_open = col("received_at") >= timestamp_literal(cutoff_day)
        late_weights = compute_weights(
            _add_time_range_filter(source.new_rows.filter(~is_open)),
            lit(cutoff_day).cast("date"),
        )
        # Without receipts every post counts as new, so the finalized days have just been fully recomputed.
        final_weights = totals.with_stored(late_weights) if load_ids else late_weights
        increments = compute_weights(
            posts.filter(is_open), to_day("received_at")
        ).union(final_weights)
    else:
        increments = compute_weights(posts, to_day("received_at"))
    daily_weights, metrics = materialize_with_metrics(
        keyword_weights(increments, _DAY_TILE_COLS), days=collect_set("day")
    )
    refresh_days = sorted(metrics["days"])
    snapshots.replace_partitions(
        _compute_candidate_running_totals(daily_weights, refresh_days).hint(
            "rebalance", "day"
        ),
        refresh_days,
        grid=asdict(grid),
    )
    if len(refresh_days) > 1:
        final_weights = daily_weights.filter(col("day") < refresh_days[-1]).withColumn(
            "day", lit(refresh_days[-1])
        )
        cutoff_day = refresh_days[-1].isoformat()
    if cutoff_day:
        totals.replace(
            keyword_weights(final_weights, _DAY_TILE_COLS),
            before=cutoff_day,
            loads=_record(receipts, source, load_ids),
        )


def _add_time_range_filter(posts: DataFrame) -> DataFrame:
    """Add a min/max filter on `received_at` that keeps all of `posts` but enables data skipping in the scan."""
    received_at = col("received_at")
    min_time, max_time = posts.agg(
        F.min(received_at).cast("string"), F.max(received_at).cast("string")
    ).first()
    return posts.filter(
        received_at.between(timestamp_literal(min_time), timestamp_literal(max_time))
    )


def _record(
    receipts: Output, source: IncrementalFileSource, load_ids: list[int]
) -> list[int]:
    """Append the new receipts under the next load ID, and return the load IDs that together cover the table."""
    load_id = receipts.notes.get("load", 0) + 1
    new_receipts, retained_load_ids = (
        (source.all_receipts, [])
        if source.rewritten
        else (source.added_receipts, load_ids)
    )
    is_needed = col("load").isin(*load_ids, load_id)
    receipts.append(
        new_receipts.withColumn("load", lit(load_id)),
        condense=lambda df: df.filter(is_needed),
        load=load_id,
    )
    return [*retained_load_ids, load_id]


def _compute_candidate_running_totals(
    daily_weights: DataFrame, days: list[date]
) -> DataFrame:
    """Return, for each of the sorted `days`, the running totals of keywords that can be a rectangle's main topic.

    A keyword is pruned from a tile once the tile's top weight exceeds the keyword's overall total. Each running total
    is forward-filled only until it is pruned or next updated in the tile, so no rows are generated just to be dropped.
    """
    history_window = Window.partitionBy("keyword", *TILE_COLUMNS).orderBy("day")
    calendar = lit(days).cast("array<date>")
    day_index = array_position(calendar, col("day")).cast("int")
    running_totals = materialize(
        spread(daily_weights, "keyword").select(
            *TILE_COLUMNS,
            "keyword",
            day_index.alias("first"),
            lead(day_index, 1, len(days) + 1).over(history_window).alias("next"),
            F.sum("weight").over(history_window).alias("weight"),
            F.sum("weight").over(Window.partitionBy("keyword")).alias("ceiling"),
        )
    )
    daily_peaks = running_totals.groupBy(*TILE_COLUMNS, "first").agg(
        F.max("weight").alias("weight")
    )
    peaks_by_tile = daily_peaks.groupBy(*TILE_COLUMNS).agg(
        collect_list(struct("first", "weight")).alias("peaks")
    )
    prune_index = array_min(
        F.filter("peaks", lambda peak: peak["weight"] > col("ceiling"))["first"]
    )
    intervals = lookup_join(running_totals, peaks_by_tile, TILE_COLUMNS).withColumn(
        "days", least("next", prune_index) - col("first")
    )
    filled_day = explode(F.slice(calendar, col("first"), greatest("days", lit(0))))
    return intervals.select(filled_day.alias("day"), *TILE_COLUMNS, "keyword", "weight")


def answer_request_stream(
    log: DataFrame, out: Workspace, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append each request's main topic, as of the preceding midnight, to `answers`, and invalid requests to `rejected`.

    Each micro-batch reloads the midnight tiles, so they can be refreshed while the stream runs.
    """
    answers = out.output("answers")
    rejected = out.output("rejected")
    grid = Grid(**_get_midnight_tiles_output(out).notes["grid"])

    def process_batch(requests: DataFrame, step: WriteStep) -> None:
        snapshots = _get_midnight_tiles_output(out)
        prior_days = F.filter(
            lit(snapshots.partitions()).cast("array<date>"),
            lambda day: day < to_day("requested_at"),
        )
        with cached(requests):
            rejected.append(filter_rejected_requests(requests), step)
            valid_requests = requests.filter(isnull("fault")).select(
                "request_id", "span", array_max(prior_days).alias("day")
            )
            new_requests = filter_new_rows(
                answers, valid_requests.distinct(), ["request_id"]
            )

        join_keys = ["span", "day"]
        tiles = snapshots.read(new_requests.agg(collect_set("day")).first()[0])
        main_topics = span_main_topics(tiles, new_requests, grid, "day")
        answers.append(
            lookup_join(new_requests, main_topics, join_keys, "left").drop(*join_keys),
            step,
        )

    return start_stream(parse_requests(log, grid), process_batch, out, trigger)


def _get_midnight_tiles_output(out: Workspace) -> Output:
    return out.output("midnight_tiles", by="day")
