"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

Based on Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). When split into bit blocks,
fingerprints within Hamming distance d differ in at most d blocks. Fingerprints are therefore only
compared within a bucket, where they have identical bits in a given subset of blocks.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from geotopics.llm.columns import (
    from_list_array,
    row_key,
    apply_text_kernel,
    unique_column_name,
)
from geotopics.plans.components import connected_components
from geotopics.plans.joins import LookupTable, lookup_join
from geotopics.plans.lineage import materialize_as_table
from geotopics.plans.ranking import first_row_per_group

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_SEED = 42
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
_BUCKET_KEYS = ["mask", "masked"]
_MAX_BUCKET_SIZE = 2048
_MAX_RANDOM_COLLISIONS = 16
_MAX_SHARED_BLOCKS = 4


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def kernel(texts: pa.LargeBinaryArray) -> dict:
        return {"bits": [_simhash(text, shingle_words) for text in texts.to_pylist()]}

    return apply_text_kernel(text_col, kernel, "bits long")["bits"]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of each input row.

    `component_id` is the smallest id in the row's connected component, where edges join fingerprints within
    Hamming distance `max_distance`. Texts without words are duplicates of each other. Rows with null or
    duplicate ids are matched by text as usual, and a group with only null ids has a null `component_id`.
    Other columns are ignored.
    """
    fingerprints = materialize_as_table(
        docs.select(
            col(id_col).alias("id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    grouped = _with_group_representative(fingerprints, "id", max_distance)
    return grouped.select(
        col("id").alias(id_col), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a row hash.
    """
    key_col = unique_column_name(docs, "key")
    tie_break_col = unique_column_name(docs, "tie")
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    sort_key = struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        col(key_col).alias("key"),
    )
    fingerprints = materialize_as_table(
        keyed.select(
            sort_key.alias("row"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    grouped = _with_group_representative(fingerprints, "row", max_distance)
    keys_to_drop = (
        grouped.filter(col("row.key") != col("first.key"))
        .select(col("row.key").alias(key_col))
        .distinct()
    )

    # Deduplicate rows before the only shuffle of the texts; the join then reuses that shuffle.
    tie_break = xxhash64(struct("*").dropFields(text_col).cast("string"))
    deduplicated = first_row_per_group(
        keyed.withColumn(tie_break_col, tie_break), [key_col], [tie_break_col]
    )
    return deduplicated.join(keys_to_drop, key_col, "left_anti").drop(
        key_col, tie_break_col
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    max_bucket_size: int = _MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` holds `num_fingerprints` distinct `fingerprint` values. No task compares more than
    `max_bucket_size` of them pairwise: larger buckets are split by reapplying the pigeonhole principle to
    their unmasked bits. This misses no matching pair, and terminates because the unmasked bits run out.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            f"max_distance must be between 0 and {max_bucket_size.bit_length() - 1}"
        )
    entries = _assign_buckets(
        fingerprints,
        lit(_initial_masks(num_fingerprints, max_distance)).cast("array<long>"),
    )
    refine_masks_udf = arrow_udf(
        lambda masks: _refine_masks(masks, max_distance), "array<long>"
    )
    buckets = []
    while True:
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS).count()
        oversized = LookupTable(
            bucket_sizes.filter(col("count") > max_bucket_size).select(*_BUCKET_KEYS)
        )
        small_bucket_entries = (
            entries
            if oversized.is_empty
            else oversized.join(entries, _BUCKET_KEYS, "left_anti")
        )
        buckets.append(
            small_bucket_entries.groupBy(*_BUCKET_KEYS).agg(
                collect_list("fingerprint").alias("members")
            )
        )
        if oversized.is_empty:
            break
        entries = materialize_as_table(
            _assign_buckets(
                oversized.join(entries, _BUCKET_KEYS, "left_semi"),
                refine_masks_udf("mask"),
            ).distinct()
        )
    candidate_buckets = (
        reduce(DataFrame.union, buckets).filter(size("members") > 1).select("members")
    )
    return candidate_buckets.mapInArrow(
        partial(_spanning_forest_edges, max_distance), "a long, b long"
    )


def _with_group_representative(
    fingerprints: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Add `first`, the minimum of `order_col` in the row's group. Fingerprints are deduplicated before the search."""
    distinct = materialize_as_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(order_col).alias("first"), count("*").alias("copies")
        )
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), distinct.count(), max_distance
    )
    components = connected_components(edges)
    members = components.select(
        explode(array("node", "root")).alias("fingerprint"), "root"
    ).distinct()

    with_root = distinct.join(members, "fingerprint", "left").filter(
        col("root").isNotNull() | (col("copies") > 1)
    )
    duplicates = materialize_as_table(
        with_root.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = lookup_join(
        duplicates.drop("first"),
        duplicates.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    labelled = lookup_join(
        fingerprints,
        representatives.select("fingerprint", "first"),
        ["fingerprint"],
        "left",
    )
    return labelled.withColumn("first", coalesce("first", order_col))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2), "little", signed=True
    )


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text in chunks ending on word boundaries, so memory does not grow with text length."""
    words, num_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words, num_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + chunk_words, num_words + len(chunk_words)
        yield map(
            b" ".join,
            zip(
                *(islice(words, offset, None) for offset in range(shingle_words)),
                strict=False,
            ),
        )
    if 0 < num_words < shingle_words:
        yield [b" ".join(words)]


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints.withColumn("masks", masks).select(
        "fingerprint", explode("masks").alias("mask")
    )
    return entries.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _split_bit_blocks(mask: int, num_blocks: int) -> list[int]:
    """Distribute the bits outside `mask` round-robin into `num_blocks` blocks, each a signed 64-bit mask."""
    unmasked_bits = [
        1 << bit if bit < _BITS - 1 else -1 << bit
        for bit in range(_BITS)
        if not mask >> bit & 1
    ]
    return [sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]


def _initial_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the fewest bucket masks that keep random collisions low among `num_fingerprints` unrelated fingerprints."""
    for shared_blocks in range(1, _MAX_SHARED_BLOCKS + 1):
        if num_fingerprints <= _MAX_RANDOM_COLLISIONS * 2 ** (
            _BITS * shared_blocks / (shared_blocks + max_distance)
        ):
            break
    return [
        sum(blocks)
        for blocks in combinations(
            _split_bit_blocks(0, shared_blocks + max_distance), shared_blocks
        )
    ]


def _refine_masks(masks: pa.Array, max_distance: int) -> pa.Array:
    encoded = masks.dictionary_encode()
    refined = [
        [mask | block for block in _split_bit_blocks(mask, max_distance + 1)]
        for mask in encoded.dictionary.to_pylist()
    ]
    return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)


def _spanning_forest_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify Hamming distances within each bucket, and yield one edge per non-root fingerprint instead of all pairs."""
    for batch in batches:
        members, sizes = from_list_array(batch["members"])
        fingerprints, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(fingerprints))
        bits = members.view(np.uint64)
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
            ]
            roots = _union_sets(roots, nodes[matches], nodes[matches + offset])
        is_non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each node pair (union-find). `roots` maps each node to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
