"""Incremental backfill: run a stream over the rows added to archived tables since its last run.

A stream reads a table's files in place as long as the table is append-only and row order does not
matter. Otherwise the new rows are staged in chunks (deliveries), pruned to the columns that the
stream uses, and each delivery is deleted as soon as the stream has processed it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from geotopics.sources.arrivals import IncrementalFileSource
from geotopics.sources.folders import HadoopFolder
from geotopics.sources.inputs import read_input
from geotopics.sources.outputs import Workspace

# Default number of deliveries for jobs that require ordered input.
DEFAULT_NUM_DELIVERIES = 3
_BYTES_PER_CORE_AND_BATCH = 512 << 20


@dataclass(frozen=True)
class ReplaySource:
    """An input table with its row `keys`, a numeric arrival `order` expression, and `unused` columns to drop."""

    data_dir: str
    name: str
    keys: list[str]
    order: Column
    unused: tuple[str, ...] = ()


def replay(
    out: Workspace,
    start_query: Callable[..., StreamingQuery],
    *sources: ReplaySource,
    deliveries: int | None,
) -> None:
    """Call `start_query` with one stream per table and run the query until every row is processed once.

    If `deliveries` is set, rows arrive in order, split at the first table's quantiles, and the query restarts
    for each delivery. A replay into the same workspace resumes where the previous one stopped or failed.
    """
    feeders = [
        _StreamFeeder(out, source, ordered=deliveries is not None) for source in sources
    ]
    probabilities = [index / deliveries for index in range(1, deliveries or 1)]
    order_df = feeders[0].arrivals.new_rows.select(sources[0].order.alias("order"))
    boundaries = (
        order_df.approxQuantile("order", probabilities, 0.01) if probabilities else []
    )
    load_id = 1 + max(feeder.load for feeder in feeders)
    for feeder in feeders:
        feeder.take(load_id, boundaries)

    streams = [feeder.stream() for feeder in feeders]
    for delivery in sorted(
        {delivery for feeder in feeders for delivery in feeder.waiting()}
    ) or [None]:
        for feeder in feeders:
            feeder.land(delivery)
        start_query(*streams).awaitTermination()
        for feeder in feeders:
            feeder.settle(delivery)


class _StreamFeeder:
    """Feeds one table into a stream. Ingestion receipts are committed together with the pending delivery list."""

    def __init__(self, out: Workspace, source: ReplaySource, ordered: bool) -> None:
        self._archive = source
        self._home = Workspace(out.spark, out.path(f"intake/{source.name}"))
        self._files, self._receipts = HadoopFolder(
            out.spark, self._home.root
        ), self._home.output("receipts")
        previous_receipts = self._receipts.read() if self._receipts.exists else None
        metadata = self._receipts.notes
        self.arrivals = IncrementalFileSource(
            read_input(out.spark, source.data_dir, source.name),
            source.keys,
            previous_receipts,
        )
        self.load = metadata.get("load", 0)
        self._rows = self.arrivals.new_rows.drop(*source.unused)
        self._direct = metadata.get("direct", True) and not (
            ordered or self.arrivals.rewritten
        )
        self._was_direct = metadata.get("was_direct", self._direct)
        if (
            metadata.get("direct")
            and not self._direct
            and not self._files.exists(f"streamed/{self.load}")
        ):
            raise ValueError(
                f"an interrupted run was reading the files of {source.name}; finish it on those files"
            )

    def take(self, load_id: int, boundaries: list[float]) -> None:
        """Stage the new rows, unless they are read in place, and record them as ingested."""
        self.load, pending = load_id, self.waiting()
        if not self._receipts.exists:
            # Write an empty file so that even an empty table triggers one batch, which creates all outputs.
            self._rows.limit(0).write.parquet(self._home.path("inbox"), mode="append")
        if not self._direct:
            delivery_index = sum(
                (
                    (self._archive.order > boundary).eqNullSafe(True).cast("int")
                    for boundary in boundaries
                ),
                lit(0),
            )
            indexed_df = self.arrivals.new_rows.withColumn(
                "delivery", delivery_index
            ).drop(*self._archive.unused)
            staged = self._home.output("staged", by="delivery").replace(indexed_df)
            for delivery in staged.partitions():
                pending[load_id, int(delivery)] = staged.folders([delivery])[
                    0
                ].removeprefix(f"{self._home.root}/")

        pending_entries = [[*delivery, folder] for delivery, folder in pending.items()]
        metadata = {
            "load": load_id,
            "direct": self._direct,
            "was_direct": self._was_direct,
            "waiting": pending_entries,
        }
        if self.arrivals.rewritten:
            self._receipts.replace(self.arrivals.all_receipts, **metadata)
        else:
            self._receipts.append(self.arrivals.added_receipts, **metadata)

    def waiting(self) -> dict[tuple[int, int], str]:
        """Return the folder of each staged delivery not yet moved to the inbox, keyed by load ID and index."""
        pending_entries = self._receipts.notes.get("waiting", [])
        return {
            (load_id, index): folder
            for load_id, index, folder in pending_entries
            if self._files.exists(folder)
        }

    def stream(self) -> DataFrame:
        """Stream the inbox and the table's own files. Unused sources are retained for checkpoint compatibility."""
        spark = self._home.spark
        schema = self._rows.schema
        inbox_stream = spark.readStream.schema(schema).parquet(
            self._home.path("inbox"), recursiveFileLookup=True
        )
        if not self._was_direct:
            return inbox_stream
        max_bytes = _BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
        # Use a glob pattern so that the path can be either a single file or a directory.
        pattern = f"{self._archive.data_dir}/{{{self._archive.name}}}.parquet"
        direct_reader = (
            spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_bytes)
            .option("maxFileAge", "36500d")
        )
        return (
            direct_reader.parquet(pattern).filter(lit(self._direct)).union(inbox_stream)
        )

    def land(self, delivery: tuple[int, int] | None) -> None:
        """Move a staged delivery into the stream's inbox directory."""
        if folder := self.waiting().get(delivery):
            self._files.rename(folder, "inbox/{}-{}".format(*delivery))

    def settle(self, delivery: tuple[int, int] | None) -> None:
        """Record that the stream has caught up, and delete the delivery if this run staged it."""
        if self._direct and not self._files.exists(f"streamed/{self.load}"):
            self._files.write_text(f"streamed/{self.load}", "")
        if delivery and delivery[0] == self.load:
            self._files.remove("inbox/{}-{}".format(*delivery))
