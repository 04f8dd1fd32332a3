"""Detect bursts: sessions of one keyword in one tile, separated by an inactivity gap.

Session windows cannot update results they have already emitted, and a late post may merge two bursts.
Instead, the `activity` output stores each author's occurrences per time slot, where a slot is one gap
long, and each batch recomputes only the bursts it can affect for its own tiles and keywords.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    floor,
    lag,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from geotopics.functions.numbers import count_as_weight
from geotopics.functions.times import to_day, epoch_seconds, interval_seconds
from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.posts import occurrences, assign_posts_to_tiles
from geotopics.plans.joins import LookupTable, block_count, lookup_join
from geotopics.plans.lineage import materialize, materialize_with_metrics
from geotopics.sources.outputs import WriteStep, Workspace
from geotopics.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger, start_stream

_TOPIC = [*TILE_COLUMNS, "keyword"]
# A topic's rows are partitioned into buckets (`stretch`) of this many slots, unless a bucket is too large for one task.
_SLOTS_PER_STRETCH = 256
_ROWS_PER_TASK = 100_000
_CROWDED_STRETCHES = 500
_SKETCH_COUNTERS = 1500


def track_bursts(
    posts: DataFrame,
    grid: Grid,
    out: Workspace,
    gap_seconds: int = 1800,
    threshold: int = RELEVANCE_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the bursts that exceed the threshold in `bursts`, partitioned by the `day` on which they end."""
    activity = out.output("activity")
    bursts = out.output("bursts", by="day")

    def write_batch(batch: DataFrame, step: WriteStep) -> None:
        slots, metrics = materialize_with_metrics(
            (
                _aggregate_author_slots(batch)
                if bursts.exists
                else _mark_candidates(batch, threshold, _aggregate_author_slots)
            ),
            first_day=(F.min("started_at") - interval_seconds(2 * gap_seconds))
            .cast("date")
            .cast("string"),
        )
        activity.append(slots.drop("is_candidate").sortWithinPartitions("slot"), step)
        affected_days = [
            day
            for day in bursts.partitions()
            if metrics["first_day"] and day >= metrics["first_day"]
        ]
        if bursts.exists:
            updated_bursts = _recompute_affected_bursts(
                bursts.read(affected_days),
                activity.read(),
                slots,
                gap_seconds,
                threshold,
            )
        else:
            updated_bursts = find_bursts(
                _filter_candidates(slots), gap_seconds, threshold
            )
        bursts.replace_partitions(
            updated_bursts.hint("rebalance", "day"), affected_days, step
        )

    slot = floor(epoch_seconds("created_at") / gap_seconds).alias("slot")
    keyword_occurrences = occurrences(assign_posts_to_tiles(posts, grid)).select(
        *_TOPIC, slot, "user_id", "created_at"
    )
    return start_stream(keyword_occurrences, write_batch, out, trigger)


def _aggregate_author_slots(rows: DataFrame) -> DataFrame:
    """Aggregate occurrences into activity rows, grouping by every column except `created_at`."""
    return rows.groupBy(rows.drop("created_at").columns).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        count_as_weight().alias("weight"),
    )


def _mark_candidates(
    rows: DataFrame,
    threshold: int,
    to_activity: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return all activity rows, flagging those that may belong to a burst with `is_candidate`.

    A burst covers consecutive slots, so it exceeds the threshold within `threshold` slots of each of its rows.
    Rows near a bucket boundary are always candidates, as are rows in skewed buckets, which are detected with
    an approximate top-k sketch. `to_activity` shares a single shuffle with the window.
    """
    bucket_columns = [*_TOPIC, "stretch"]
    window_radius = max(int(threshold), 0)
    bucket_hash = xxhash64(*bucket_columns)
    rows, metrics = materialize_with_metrics(
        rows.withColumn("stretch", floor(col("slot") / _SLOTS_PER_STRETCH)),
        count=F.count("*"),
        frequent=call_function(
            "approx_top_k", bucket_hash, lit(_CROWDED_STRETCHES), lit(_SKETCH_COUNTERS)
        ),
    )
    is_skewed = bucket_hash.isin(
        [item for item, count in metrics["frequent"] if count > _ROWS_PER_TASK]
    )
    skewed = to_activity(rows.filter(is_skewed)).withColumn("is_candidate", lit(True))

    num_partitions = block_count(rows.sparkSession, metrics["count"], _ROWS_PER_TASK)
    non_skewed = to_activity(
        rows.filter(~is_skewed).repartition(num_partitions, *bucket_columns)
    )
    rolling_weight = F.sum("weight").over(
        Window.partitionBy(bucket_columns)
        .orderBy("slot")
        .rangeBetween(-window_radius, window_radius)
    )
    is_near_boundary = ~pmod("slot", lit(_SLOTS_PER_STRETCH)).between(
        window_radius, _SLOTS_PER_STRETCH - 1 - window_radius
    )
    return (
        non_skewed.withColumn(
            "is_candidate", (rolling_weight > threshold) | is_near_boundary
        )
        .union(skewed)
        .drop("stretch")
    )


def _filter_candidates(flagged: DataFrame) -> DataFrame:
    return flagged.filter("is_candidate").drop("is_candidate")


def _recompute_affected_bursts(
    stored_bursts: DataFrame,
    activity: DataFrame,
    new_activity: DataFrame,
    gap_seconds: int,
    threshold: int,
) -> DataFrame:
    """Recompute the bursts that `new_activity` can affect and union them with the unaffected stored bursts."""
    min_affected_slots = new_activity.groupBy(_TOPIC).agg(
        (F.min("slot") - 1).alias("reach")
    )
    is_affected = coalesce(col("last_slot") >= col("reach"), lit(False))
    stored_bursts = stored_bursts.join(min_affected_slots, _TOPIC, "left")

    # A session too small to be stored started at most `threshold` slots before it ended.
    start_slots = min_affected_slots.withColumn("first_slot", col("reach") - threshold)
    start_slots = start_slots.union(
        stored_bursts.filter(is_affected).select(start_slots.columns)
    )
    lookback_bounds = LookupTable(
        start_slots.groupBy(*_TOPIC, "reach").agg(F.min("first_slot").alias("since")),
        slot=F.min("since"),
    )
    recent_activity = lookback_bounds.join(
        activity.filter(col("slot") >= lookback_bounds.measured["slot"]), _TOPIC
    )
    flagged = _mark_candidates(
        recent_activity.filter(col("slot") >= col("since")).drop("since"), threshold
    )
    recomputed = find_bursts(
        materialize(_filter_candidates(flagged)), gap_seconds, threshold, "reach"
    )
    return (
        stored_bursts.filter(~is_affected)
        .unionByName(recomputed.filter(is_affected))
        .drop("reach")
    )


def find_bursts(
    activity: DataFrame, gap_seconds: int, threshold: int, *extra_columns: str
) -> DataFrame:
    """Sessionize slots into bursts. A slot never spans a gap, so the windows process one row per slot, not per post."""
    group_columns = [*_TOPIC, *extra_columns]
    slots = activity.groupBy(*group_columns, "slot").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("weight").alias("weight"),
    )
    slot_window = Window.partitionBy(group_columns).orderBy("slot")
    is_same_session = col("started_at") <= lag("ended_at").over(
        slot_window
    ) + interval_seconds(gap_seconds)
    burst_slots = (
        slots.withColumn("opening", when(is_same_session, None).otherwise(col("slot")))
        .withColumn("first_slot", F.max("opening").over(slot_window))
        .withColumn(
            "total",
            F.sum("weight").over(Window.partitionBy(*group_columns, "first_slot")),
        )
        .filter(col("total") > threshold)
    )
    burst_activity = lookup_join(
        activity, burst_slots.select(*_TOPIC, "slot", "first_slot"), [*_TOPIC, "slot"]
    )
    return burst_activity.groupBy(*group_columns, "first_slot").agg(
        F.max("slot").alias("last_slot"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("weight").alias("weight"),
        count_distinct("user_id").alias("authors"),
        F.max(to_day("ended_at")).alias("day"),
    )
