"""Size-balanced sharding using sample-based range partitioning.

Records are ordered by a hashed key. Quantiles of a size-weighted key sample split the key space into many
small ranges. Range sizes are computed exactly, oversized ranges are resampled and split again, and whole
ranges are then bin-packed into shards. No task ever holds more than one range.
"""

import heapq
import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    when,
    xxhash64,
)

from geotopics.llm.columns import bind_once, text_or_empty, uniform, unique_column_name
from geotopics.plans.lineage import materialize, materialize_as_table

_RANGES_PER_SHARD = 64
_TARGET_RANGE_BYTES = 256 << 20
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 16
_MAX_RANGE_SIZE_FACTOR = 2
_TOLERANCE = 0.01
# A key concatenates up to three hex hashes of this length: the group, the id, and a salt for duplicate rows.
_HASH_HEX_DIGITS = 16
_MAX_KEY_SUFFIX = "~"


def text_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for a separator."""
    return octet_length(text_or_empty(text_col)).cast("long") + 1


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run `assign_shards` weighted by `text_size`, grouping identical texts. Null texts are treated as empty."""
    return assign_shards(
        docs,
        num_shards,
        text_size(text_col),
        text_or_empty(text_col),
        seed=seed,
        id_col=id_col,
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, replacing any such input columns.

    Per-shard totals of `size`, which must be positive, are as balanced as individual row sizes allow. Rows with
    the same `group` get consecutive slots in one shard, unless that would put it more than 1% over its target size.
    Rows with null or duplicate ids each get their own slot. Some shards stay empty if there are too few rows.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    key_col, size_col, range_col = (
        unique_column_name(df, prefix) for prefix in ("key", "size", "range")
    )
    keyed = df.withColumns(
        {
            key_col: concat(_hex_hash(lit(seed), group), _hex_hash(col(id_col))),
            size_col: size,
        }
    )
    keys = materialize_as_table(keyed.select(key_col, size_col).toDF("key", "size"))
    key_stats = keys.groupBy("key").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    total, max_duplicate_key_size = key_stats.agg(
        F.sum("size"), F.max(when(col("rows") > 1, col("size")))
    ).first()
    target_size = _target_range_size(total or 1, num_shards)

    if (max_duplicate_key_size or 0) > _MAX_RANGE_SIZE_FACTOR * target_size:
        # Salt the keys: duplicate rows differ only by input position, which is stable only once materialized.
        keyed = materialize(
            keyed.withColumn(
                key_col, concat(key_col, _hex_hash(monotonically_increasing_id()))
            )
        )
        keys = materialize_as_table(keyed.select(key_col, size_col).toDF("key", "size"))

    boundaries, ranges = _compute_range_boundaries(keys, target_size)
    shard_by_range, slot_offsets = _assign_ranges_to_shards(
        ranges, len(boundaries) + 1, num_shards
    )
    position_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    shard_columns = {
        "shard": _array_literal(shard_by_range, "int")[col(range_col)],
        "slot": _array_literal(slot_offsets, "long")[col(range_col)]
        + position_in_range,
    }
    return (
        keyed.withColumn(range_col, _range_index(col(key_col), boundaries))
        .withColumns(shard_columns)
        .drop(key_col, size_col, range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory with one `shard=N` partition per shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _target_range_size(total: int, num_shards: int) -> float:
    desired_ranges = max(
        num_shards * _RANGES_PER_SHARD, math.ceil(total / _TARGET_RANGE_BYTES)
    )
    return total / min(
        desired_ranges, max(_MAX_RANGES, 2 * _MAX_RANGE_SIZE_FACTOR * num_shards)
    )


def _compute_range_boundaries(
    keys: DataFrame, target_size: float
) -> tuple[list[str], list[Row]]:
    """Return range boundaries and per-range statistics, splitting until only single-key ranges can be oversized."""
    boundaries: list[str] = []
    while True:
        with_range = keys.withColumn("number", _range_index(col("key"), boundaries))
        aggregations = (
            F.sum("size").alias("size"),
            count("*").alias("rows"),
            F.min("key"),
            F.max("key"),
        )
        ranges = sorted(
            with_range.groupBy("number")
            .agg(*aggregations)
            .toDF("number", "size", "rows", "low", "high")
            .collect()
        )
        oversized = [
            r
            for r in ranges
            if r.size > _MAX_RANGE_SIZE_FACTOR * target_size and r.low != r.high
        ]
        if not oversized:
            return boundaries, ranges

        # Sample each record with probability size / step and weight it by max(size, step).
        step, oversized_ids = target_size / _SAMPLES_PER_RANGE, {
            r.number for r in oversized
        }
        is_oversized = _array_literal(
            [range_id in oversized_ids for range_id in range(len(boundaries) + 1)],
            "boolean",
        )[col("number")]
        sampled = with_range.filter(
            uniform(lit(len(boundaries)), "key") * step < col("size")
        ).filter(is_oversized)
        weighted = sampled.groupBy("number", "key").agg(
            F.sum(greatest("size", lit(step)))
        )
        samples = defaultdict(list)
        for range_id, key, weight in sorted(weighted.collect()):
            samples[range_id].append((key, weight))
        split_points = (
            _quantile_split_points(
                r, samples[r.number], math.ceil(r.size / target_size)
            )
            for r in oversized
        )
        boundaries = sorted(set(boundaries).union(*split_points))


def _quantile_split_points(
    key_range: Row, samples: list, num_subranges: int
) -> set[str]:
    """Return at least one split point in a range. Splits fall between groups, unless one group fills whole ranges."""
    split_points = set()
    if samples:
        cumulative_weights = np.cumsum([weight for _, weight in samples])
        quantiles = [
            samples[i][0]
            for i in np.searchsorted(
                cumulative_weights,
                cumulative_weights[-1] * np.arange(1, num_subranges) / num_subranges,
            )
        ]
        quantiles_per_group = Counter(key[:_HASH_HEX_DIGITS] for key in quantiles)
        for key in quantiles:
            group = key[:_HASH_HEX_DIGITS]
            split_points |= (
                {group, key, group + _MAX_KEY_SUFFIX}
                if quantiles_per_group[group] > 1
                else {group}
            )
    fallback = (
        key_range.high
        if _get_single_group(key_range)
        else key_range.high[:_HASH_HEX_DIGITS]
    )
    return {
        point for point in split_points if key_range.low < point <= key_range.high
    } or {fallback}


def _get_single_group(key_range: Row) -> str | None:
    return (
        key_range.low[:_HASH_HEX_DIGITS]
        if key_range.low[:_HASH_HEX_DIGITS] == key_range.high[:_HASH_HEX_DIGITS]
        else None
    )


def _assign_ranges_to_shards(
    ranges: list[Row], num_ranges: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard and slot offset.

    Ranges are assigned largest first to the least-loaded shard, keeping a group's ranges together where they fit.
    """
    capacity = (1 + _TOLERANCE) * sum(r.size for r in ranges) / num_shards
    range_groups = [
        list(group)
        for _, group in groupby(ranges, lambda r: _get_single_group(r) or r.number)
    ]
    shard_by_range = [0] * num_ranges
    slot_offsets = [0] * num_ranges
    shard_heap = [(0, shard, 0) for shard in range(num_shards)]
    for range_group in sorted(
        range_groups, key=lambda group: -sum(r.size for r in group)
    ):
        load, shard, next_slot = heapq.heappop(shard_heap)
        for key_range in range_group:
            if load + key_range.size > capacity:
                load, shard, next_slot = heapq.heappushpop(
                    shard_heap, (load, shard, next_slot)
                )
            shard_by_range[key_range.number], slot_offsets[key_range.number] = (
                shard,
                next_slot,
            )
            load = load + key_range.size
            next_slot = next_slot + key_range.rows
        heapq.heappush(shard_heap, (load, shard, next_slot))
    return shard_by_range, slot_offsets


def _range_index(key: Column, boundaries: list[str]) -> Column:
    """Return the number of sorted boundaries less than or equal to the key, using binary search."""
    bounds = _array_literal(["", *boundaries], "string")
    strides = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search(search_key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds, index + stride) <= search_key, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return bind_once(key, binary_search)


def _hex_hash(*values: Column) -> Column:
    return lpad(F.hex(xxhash64(*values)), _HASH_HEX_DIGITS, "0")


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that appears in the query plan as one string instead of one expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
