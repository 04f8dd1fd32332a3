"""Similarity join that finds keywords used in the same tiles during the same hours.

A keyword's footprint is its set of (tile, hour) slots, so its size is bounded by the grid and the time range.
In a busy city, all footprints overlap slightly, which yields far too many candidate pairs to shuffle.
Instead, footprints are partitioned into blocks by size. Each pair of blocks whose sizes could meet the
similarity threshold is compared in one task, which counts shared slots and emits only the qualifying pairs.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    log,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    xxhash64,
)

from geotopics.functions.kernels import find_similar_footprints
from geotopics.functions.times import epoch_seconds
from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import Grid
from geotopics.operators.posts import occurrences, assign_posts_to_tiles
from geotopics.plans.joins import spread
from geotopics.plans.lineage import materialize, materialize_as_table

_SLOTS_PER_BLOCK = 4_000_000
# Footprints in the same size bucket (`grade`) differ in size by at most this factor.
_GRADE_RATIO = 2.25


def find_colocated_keywords(
    posts: DataFrame,
    grid: Grid,
    min_similarity: float = 0.2,
    slot_threshold: int = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return all keyword pairs whose footprints have an exact Jaccard `similarity` of at least `min_similarity`.

    `min_similarity` must be greater than 0.
    """
    hour = floor(epoch_seconds("created_at") / 3600)
    slot = hour * grid.tile_count + grid.tile_number(col("ix"), col("iy"))
    slots = (
        occurrences(assign_posts_to_tiles(posts, grid).withColumn("slot", slot))
        .select("keyword", "slot")
        .distinct()
    )
    footprints = (
        spread(slots, "keyword")
        .groupBy("keyword")
        .agg(sort_array(collect_list("slot")).alias("slots"))
    )
    footprints = materialize_as_table(
        footprints.withColumn("size", size("slots")).filter(
            col("size") > slot_threshold
        )
    )

    def compare_footprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from find_similar_footprints(
            pa.Table.from_batches(batches), min_similarity
        )

    block_pairs = spread(
        _replicate_to_block_pairs(footprints, min_similarity), "lower", "upper"
    ).groupBy("lower", "upper")
    similar_pairs = block_pairs.applyInArrow(
        compare_footprints, "one string, other string, similarity double"
    )
    return similar_pairs.select(
        least("one", "other").alias("keyword_a"),
        greatest("one", "other").alias("keyword_b"),
        "similarity",
    )


def _replicate_to_block_pairs(
    footprints: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign each footprint a `block` and replicate it to every block pair (`lower` <= `upper`) with that block.

    Jaccard similarity is at most the smaller size divided by the larger, so pairs of distant size buckets are pruned.
    """
    bucketed = footprints.withColumn("grade", floor(log(_GRADE_RATIO, "size")))
    num_blocks = ceil(F.sum("size") / _SLOTS_PER_BLOCK).alias("pieces")
    size_bounds = [F.min("size").alias("smallest"), F.max("size").alias("largest")]
    size_buckets = materialize(bucketed.groupBy("grade").agg(num_blocks, *size_bounds))

    first_block = shiftleft("grade", 32)
    blocks = explode(sequence(first_block, first_block + col("pieces") - 1))
    lower = size_buckets.select(blocks.alias("lower"), "largest")
    upper = size_buckets.select(blocks.alias("upper"), "smallest")
    can_match = (col("lower") <= col("upper")) & (
        col("largest") / col("smallest") >= min_similarity
    )
    member_block = explode(array_distinct(array("lower", "upper"))).alias("block")
    block_pairs = lower.join(broadcast(upper), can_match).select(
        "lower", "upper", member_block
    )

    block = (first_block + pmod(xxhash64("keyword"), col("pieces"))).alias("block")
    return (
        bucketed.join(broadcast(size_buckets), "grade")
        .select("keyword", "slots", block)
        .join(broadcast(block_pairs), "block")
    )
