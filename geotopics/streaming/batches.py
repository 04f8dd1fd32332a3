"""Start streaming queries that write each micro-batch to their outputs exactly once.

Spark replays a micro-batch if the query stopped before committing it. Each write carries the batch's
`WriteStep`, so outputs skip steps they have already committed. A handler that reads one of its outputs
as state writes that output last, so it sees the same state on every retry.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import StreamingQuery

from geotopics.plans.joins import get_shuffle_partitions
from geotopics.plans.lineage import cached
from geotopics.sources.outputs import Output, WriteStep, Workspace

# Keyword arguments of `DataStreamWriter.trigger`, such as {"processingTime": "5 minutes"}.
Trigger = dict[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Late data is never dropped, so state never expires. Use RocksDB to keep it on disk instead of the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, WriteStep], object],
    out: Workspace,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch's new rows, or updated rows for an aggregation."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch, WriteStep(query_id, batch_id))

    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", out.path("checkpoint")
    )
    settings = _STATE_STORE_CONF | {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(df.sparkSession))
    }
    with _STREAM_START_LOCK, _temporary_conf_defaults(df.sparkSession, settings):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def make_daily_upsert_handler(
    table: Output, merge: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, WriteStep], None]:
    """Return a batch handler that upserts into a table partitioned by `day`.

    `merge` receives the updated rows together with the existing rows of the affected partitions.
    """

    def upsert_batch(updates: DataFrame, step: WriteStep) -> None:
        with cached(updates):
            days = updates.agg(collect_set("day")).first()[0]
            table.replace_partitions(
                merge(table.with_stored(updates, days)), days, step
            )

    return upsert_batch


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
