"""Helpers that limit recomputation: reliable checkpoints, shared scratch directories and optimizer barriers."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, struct

from geotopics.sources.folders import HadoopFolder


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, from `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="geotopics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/geotopics-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate `metrics` in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(_observe_metrics(rows, observation, metrics))
    return checkpointed_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationStore:
    """Stores an iterative job's intermediate results as Parquet under the checkpoint directory.

    Unlike a checkpoint, a written table has accurate size statistics. Estimates compounded across the
    joins of many iterations would soon be meaningless and take longer to compute than the iteration itself.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = HadoopFolder(spark, new_scratch_path(spark))
        self._passes = 0
        self.measured: dict = {}

    def hand_on(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Write and reload `rows`, delete the previous iteration's files, and store `metrics` in `measured`."""
        self._passes += 1
        path = f"{self._folder.path}/{self._passes}"
        observation = Observation()
        (
            _observe_metrics(rows, observation, metrics) if metrics else rows
        ).write.parquet(path)
        self.measured = observation.get if metrics else {}
        if self._passes > 1:
            self._folder.remove(str(self._passes - 1))
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet under the checkpoint directory, so later reads can prune columns."""
    return IterationStore(rows.sparkSession).hand_on(rows)


def _observe_metrics(
    rows: DataFrame, observation: Observation, metrics: dict[str, Column]
) -> DataFrame:
    return rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )


def prevent_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on expensive columns from being pushed below this point.

    A pushed-down filter inlines a column's expression at every reference to it, which would
    parse the same JSON many times per row. Pushdown stops at a generator, so the columns pass
    through one that yields a single row.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, inline(array(struct(*columns))))
