"""Alerts for keywords that exceed the relevance threshold in a tile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.grids import tile_bounds, filter_tiles_by_range
from geotopics.operators.posts import occurrences, assign_posts_to_tiles
from geotopics.plans.joins import LookupTable
from geotopics.plans.lineage import cached
from geotopics.plans.ranking import top_n_per_group
from geotopics.sources.outputs import WriteStep, Workspace
from geotopics.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger, start_stream

_TILE_KEYWORD_COLS = [*TILE_COLUMNS, "keyword"]


def raise_alerts(
    posts: DataFrame,
    grid: Grid,
    out: Workspace,
    threshold: int = RELEVANCE_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append to `alerts` the time at which a keyword's count in a tile first exceeds the threshold.

    Running counts are appended to `counted`, which is compacted to one row per tile and keyword. Each batch
    reads only the counts within its own tile range. Counting stops once the alert fires, so a hot keyword
    needs no more state or shuffle data than any other.
    """
    alerts = out.output("alerts")
    count_state = out.output("counted")
    alert_at_count = threshold + 1

    def write_batch(batch: DataFrame, step: WriteStep) -> None:
        with cached(
            top_n_per_group(
                batch,
                _TILE_KEYWORD_COLS,
                ["received_at"],
                alert_at_count,
                rank="running_weight",
            )
        ) as earliest:
            running_counts = earliest.withColumn(
                "first_at",
                F.min("received_at").over(Window.partitionBy(_TILE_KEYWORD_COLS)),
            )
            if count_state.exists:
                running_counts = _add_previous_counts(
                    running_counts, count_state.read()
                )
            new_alerts = running_counts.filter(col("running_weight") == alert_at_count)
            alerts.append(
                new_alerts.select(
                    *_TILE_KEYWORD_COLS,
                    "first_at",
                    col("received_at").alias("alert_at")
                ),
                step,
            )
            count_state.append(
                _get_latest_counts(
                    running_counts.filter(col("running_weight") <= alert_at_count)
                ),
                step,
                _get_latest_counts,
            )

    return start_stream(
        occurrences(assign_posts_to_tiles(posts, grid)).select(
            *_TILE_KEYWORD_COLS, "received_at"
        ),
        write_batch,
        out,
        trigger,
    )


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    aggregations = F.max("running_weight").alias("running_weight"), F.min(
        "first_at"
    ).alias("first_at")
    return (
        counts.groupBy(_TILE_KEYWORD_COLS)
        .agg(*aggregations)
        .sortWithinPartitions(_TILE_KEYWORD_COLS)
    )


def _add_previous_counts(
    batch_counts: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    """Merge the state from earlier batches into this batch's `running_weight` and `first_at`."""
    batch_keys = LookupTable(
        batch_counts.filter(col("running_weight") == 1).select(_TILE_KEYWORD_COLS),
        **tile_bounds()
    )
    matched_counts = batch_keys.join(
        filter_tiles_by_range(stored_counts, batch_keys.measured),
        _TILE_KEYWORD_COLS,
        "left_semi",
    )
    previous_counts = _get_latest_counts(matched_counts).toDF(
        *_TILE_KEYWORD_COLS, "before", "since"
    )
    return batch_counts.join(previous_counts, _TILE_KEYWORD_COLS, "left").withColumns(
        {
            "running_weight": col("running_weight") + zeroifnull("before"),
            "first_at": least("since", "first_at"),
        }
    )
