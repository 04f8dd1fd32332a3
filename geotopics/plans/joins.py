"""Skew-tolerant joins and repartitioning helpers."""

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from geotopics.plans.lineage import is_local, materialize_with_metrics

_WORD_BYTES = 8
_SALT_BUCKETS_PER_PARTITION = 3
_MAX_HOT_KEYS = 100
_HOT_KEY_COUNTERS = 1500
_MIN_BYTES_PER_TASK = 256 << 10
_BYTES_PER_SPLIT = 16 << 20
_MAX_SPLITS_PER_BLOCK = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or, if unset, enough partitions to use every core."""
    if configured := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys`, or round-robin without any, before an expensive or fan-out step.

    The partition count is explicit so that adaptive execution does not coalesce the partitions while they
    are still small. Later grouping by any superset of `keys` then needs no shuffle of the larger result.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def block_count(spark: SparkSession, num_entries: int, block_size: int) -> int:
    """Return the block count for `num_entries` at `block_size` each, using smaller blocks if cores would be idle."""
    min_blocks = min(
        spark.sparkContext.defaultParallelism,
        num_entries * _MAX_SPLITS_PER_BLOCK // block_size,
    )
    return max(1, math.ceil(num_entries / block_size), min_blocks)


def with_hash_block(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Add a zero-based `block` column by hashing `key`."""
    return df.withColumn("block", pmod(xxhash64(key), lit(num_blocks)).cast("int"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to have one input split per core, before expensive per-row work.

    Larger tables are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if size_bytes < cores * _BYTES_PER_SPLIT and len(df.inputFiles()) < num_tasks
        else df
    )


class LookupTable:
    """A typically small table, materialized and sized once, for joins with skewed fact tables.

    It is broadcast if it fits within the session's `spark.sql.autoBroadcastJoinThreshold`. Otherwise
    both sides are shuffled, with hot keys salted.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        """Materialize `df` and store the values of any aggregate `metrics` in `measured`."""
        row_bytes = _estimate_bytes(
            {field.name: field.dataType for field in df.schema}, col
        )
        self.rows, self.measured = materialize_with_metrics(
            df, _size=F.sum(row_bytes), **metrics
        )
        size_bytes = self.measured.pop("_size") or 0
        self.is_empty = size_bytes == 0
        self._fits = size_bytes <= _get_broadcast_threshold(df.sparkSession)

    def join(
        self,
        facts: DataFrame,
        keys: list[str],
        how: str = "inner",
        names: list[str] | None = None,
    ) -> DataFrame:
        """Join as `inner`, `left`, `left_semi` or `left_anti`. `names` renames the lookup columns first."""
        lookup = self.rows.toDF(*names) if names else self.rows
        return (
            facts.join(broadcast(lookup), keys, how)
            if self._fits
            else _salted_join(facts, lookup, keys, how)
        )

    def multiply(self, facts: DataFrame, keys: list[str]) -> DataFrame:
        """Run a fan-out inner join. Any shuffle uses a fixed partition count; see `spread`."""
        return (
            self.join(facts, keys)
            if self._fits
            else _salted_join(facts, self.rows, keys, "inner", wide=True)
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join with a single-use `LookupTable`.

    An all-numeric lookup is broadcast without being sized if its upper bound, `max_rows`, fits the threshold.
    """
    is_bounded = max_rows is not None and all(
        isinstance(field.dataType, NumericType) for field in lookup.schema
    )
    if is_bounded and max_rows * len(
        lookup.columns
    ) * _WORD_BYTES <= _get_broadcast_threshold(facts.sparkSession):
        return facts.join(broadcast(lookup), keys, how)
    return LookupTable(lookup).join(facts, keys, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, wide: bool = False
) -> DataFrame:
    """Run a shuffle join that splits each hot key into salt buckets, each a fraction of a partition.

    A fixed-size sketch detects the hot keys, and only their lookup rows are replicated. The salt is a hash
    of a row's content and its input partition ID. This also distributes exact duplicates, and unlike a
    random salt it sends every row to the same partition when a task is retried.
    """
    key_hash = xxhash64(*keys)
    sketch = call_function(
        "approx_top_k", key_hash, lit(_MAX_HOT_KEYS), lit(_HOT_KEY_COUNTERS)
    )
    top_keys, row_count = facts.agg(sketch, count("*")).first()
    bucket_size = row_count / (
        get_shuffle_partitions(facts.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    )
    hot_key_entries = [
        lit(x)
        for key, n in top_keys
        if n > bucket_size
        for x in (key, math.ceil(n / bucket_size))
    ]
    if not hot_key_entries:
        return (spread(facts, *keys) if wide else facts).join(
            lookup.hint("merge"), keys, how
        )

    num_salts = coalesce(try_element_at(create_map(hot_key_entries), key_hash), lit(1))
    salted_df = facts.withColumn(
        "_salt",
        pmod(xxhash64(*_hashable_columns(facts), spark_partition_id()), num_salts),
    )
    if wide:
        salted_df = spread(salted_df, *keys, "_salt")
    cast_lookup = lookup.withColumns(
        {name: col(name).cast(facts.schema[name].dataType) for name in keys}
    )
    replicated_lookup = cast_lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns that Spark can hash, escaping their names and skipping ambiguous ones."""
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in names
        if df.columns.count(name) == 1
    ]


def _estimate_bytes(
    field_types: dict[str, DataType], get_field: Callable[[str], Column]
) -> Column:
    """Estimate the size in bytes of a row, a struct or an array element."""
    total = lit(_WORD_BYTES * len(field_types)).cast("bigint")
    for name, dtype in field_types.items():
        if isinstance(dtype, StringType | BinaryType):
            total += zeroifnull(octet_length(get_field(name)))
        elif isinstance(dtype, StructType):
            total += _estimate_bytes(
                {field.name: field.dataType for field in dtype},
                get_field(name).getField,
            )
        elif isinstance(dtype, ArrayType):
            total += zeroifnull(
                _estimate_array_bytes(get_field(name), dtype.elementType)
            )
    return total


def _estimate_array_bytes(array: Column, dtype: DataType) -> Column:
    return aggregate(
        array,
        lit(0).cast("bigint"),
        lambda acc, x: acc + _estimate_bytes({"item": dtype}, lambda _: x),
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
