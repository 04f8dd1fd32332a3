"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and sums over partitions."""

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from geotopics.llm.columns import text_or_empty, uniform
from geotopics.plans.lineage import materialize

_ROWS_PER_PARTITION = 2500
_MAX_PARTITIONS = 32


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_agg: Column,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the full `text` and `label` of at most `max_rows` documents, in at most 32 balanced partitions.

    `label_agg` aggregates the rows of `labels` per id. Null ids and labels are dropped, and documents with
    the same id are deduplicated by keeping the maximum text. A hash of the id determines which rows are
    sampled, their partition and their order, so a model does not depend on input partitioning or row order.
    """
    key_cols = col(id_col).cast("string").alias("id"), uniform(
        col(id_col).cast("string")
    ).alias("draw")
    labels_by_id = labels.groupBy(*key_cols).agg(label_agg.alias("label")).dropna()
    matched_labels = labels_by_id.join(
        docs.select(*key_cols).distinct(), ["id", "draw"], "left_semi"
    )
    sampled_labels, count = bottom_k_sample(matched_labels, max_rows, labels.count())
    num_partitions = min(
        _MAX_PARTITIONS, max(1, math.ceil(count / _ROWS_PER_PARTITION))
    )

    texts = docs.select(key_cols[0], text_or_empty(text_col).alias("text")).join(
        broadcast(sampled_labels), "id"
    )
    sample = texts.groupBy("id", "draw", "label").agg(F.max("text").alias("text"))
    repartitioned = sample.repartitionById(
        num_partitions, pmod(xxhash64("draw"), lit(num_partitions)).cast("int")
    )
    return repartitioned.sortWithinPartitions("draw").select("text", "label")


def bottom_k_sample(
    df: DataFrame, limit: int, expected_rows: int
) -> tuple[DataFrame, int]:
    """Materialize the `limit` rows with the smallest `draw` (uniform in [0, 1)) and return them with their count.

    Rows are pre-filtered by a threshold on `draw`, so the single merge task receives few rows regardless of the
    partition count. The threshold is raised if the sample falls short, as when `df` has fewer than `expected_rows`.
    """
    threshold = 2 * limit / max(expected_rows, 1)
    while True:
        sample = materialize(
            df.filter(col("draw") < threshold).orderBy("draw").limit(limit)
        )
        if (count := sample.count()) == limit or threshold >= 1:
            return sample, count
        threshold *= 8


def sum_over_partitions(
    examples: DataFrame, partition_func: Callable[[Iterator[pa.RecordBatch]], list]
) -> list:
    """Run `partition_func` on each partition of a labelled sample and sum the returned numbers or arrays element-wise."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [pickle.dumps(partition_func(batches))]})

    results = [
        pickle.loads(row.sums)
        for row in examples.mapInArrow(process_partition, "sums binary").collect()
    ]
    return [
        sum(partial_sums)
        for partial_sums in zip(*results or [partition_func(iter([]))], strict=True)
    ]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))
