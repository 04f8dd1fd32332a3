"""Ranking within groups without loading an entire large group into one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from geotopics.plans.joins import lookup_join, spread
from geotopics.plans.lineage import materialize

_ROWS_PER_RANGE = 2_000_000


def top_n_per_group(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    Spark also applies the limit in every task before the shuffle, so skewed groups are truncated map-side.
    """
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank) <= n).withColumn(rank, col(rank).cast("bigint"))


def first_row_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, rank="_first").drop("_first")


def rank_rows(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    rank: str = "rank",
    max_rows: int | None = None,
) -> DataFrame:
    """Rank all rows from 1 within their group. Keys must be non-null; empty `keys` gives a global ranking.

    A distributed sort range-partitions large groups. A row's rank is its position in its range plus the
    sizes of the group's preceding ranges, so only one count per group and partition is summed.
    The sorted rows are checkpointed because range boundaries can change on recomputation.
    A plain window is used instead if `keys` are given and the upper bound `max_rows` fits in one range.
    """
    if keys and max_rows is not None and max_rows <= _ROWS_PER_RANGE:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return spread(df, *keys).withColumn(rank, row_number.cast("bigint"))
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(position_columns))
    range_stats = sorted_df.groupBy(*keys, "_range").agg(
        F.max("_place").alias("_last"), count("*").alias("_size")
    )
    if keys:
        cumulative_count = F.sum("_size").over(
            Window.partitionBy(*keys).orderBy("_range")
        )
        offsets = range_stats.select(
            *keys, "_range", (cumulative_count - col("_last")).alias("_shift")
        )
        with_offset_df = lookup_join(sorted_df, offsets, [*keys, "_range"])
    else:
        with_offset_df = sorted_df.withColumn(
            "_shift", _single_group_rank_offset(range_stats)
        )
    return with_offset_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(rank)
    )


def _single_group_rank_offset(range_stats: DataFrame) -> Column:
    """Look up rank offsets in an array literal, since a single group has at most one range per partition."""
    offsets, cumulative_count = {}, 0
    for partition_id, last_row_id, row_count in sorted(range_stats.collect()):
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - last_row_id
    dense_offsets = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    return lit(dense_offsets).cast("array<bigint>")[col("_range")]
