"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
import tracemalloc
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from geotopics.llm import jobs
from geotopics.llm.simhash import (
    _simhash,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows

UINT64_MASK = (1 << 64) - 1
NEAR_DUPLICATES = [(20 + n, generate_text(20, 900) + f" end{n}") for n in range(4)]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * hash_bits[bit::64].count("1") > len(shingles)))
            for bit in range(64)
        ),
        2,
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    return groups(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
        ),
    )


def brute_force_near_duplicates(records):
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text in records]
    components = cluster_by_hamming_distance(
        {fingerprint for _, fingerprint in hashed_docs}
    )
    docs_with_ids = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in hashed_docs
        if doc_id is not None
    ]
    return [
        (
            n,
            fingerprint,
            min(
                (m for m, other in docs_with_ids if other in components[fingerprint]),
                default=None,
            ),
        )
        for n, fingerprint in hashed_docs
    ]


@pytest.mark.parametrize("filler", [" ", "x", "\n\x1c", "é "])
@pytest.mark.parametrize("length", [65_535, 65_536, 140_000])
def test_shingles_span_chunk_boundaries_in_long_text(filler, length):
    padding = (filler * length)[:length]
    for text in (padding, f"A{padding}b", f"a{padding}B\t{padding}c d"):
        assert _simhash(text.encode(), 3) & UINT64_MASK == reference_simhash(text)


def test_simhash_peak_memory_is_below_size_of_long_text():
    text = generate_text(1, 1000).encode() * 600
    tracemalloc.start()
    _simhash(text, 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text)


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    )
    assert sum(doc_id != group_id for doc_id, _, group_id in expected) > 50
    assert_same_rows(
        rows(jobs.simhash_groups(spark, sample_dir)),
        [(n, f"{fingerprint:016x}", group_id) for n, fingerprint, group_id in expected],
    )


def test_groups_edge_case_rows_and_many_exact_duplicates(strained_spark):
    records = (
        EDGE_CASE_ROWS
        + NEAR_DUPLICATES
        + [(n, generate_text(99)) for n in range(100, 400)]
    )
    groups_df = find_near_duplicate_groups(
        add_conflicting_columns(
            documents(strained_spark, records), "fingerprint", "component_id", "id"
        )
    )
    assert_same_rows(
        [
            (n, fingerprint & UINT64_MASK, group_id)
            for n, fingerprint, group_id in rows(groups_df)
        ],
        brute_force_near_duplicates(records),
    )


@pytest.mark.parametrize(
    ("count", "distance", "bucket_limit"),
    [(400, 3, 2048), (10**10, 3, 2048), (400, 3, 16), (400, 2, 8)],
)
def test_blocking_and_oversized_buckets_preserve_connected_components(
    spark, count, distance, bucket_limit
):
    rng = Random(count)
    variable_bits = rng.sample(range(64), 22)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(variable_bits, 6)) - (1 << 63)
        for _ in range(400)
    }
    edges = rows(
        find_near_duplicate_edges(
            make_df(spark, "fingerprint bigint", zip(fingerprints)),
            count,
            distance,
            bucket_limit,
        )
    )
    expected = cluster_by_hamming_distance(fingerprints, distance)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert groups(fingerprints, edges) == expected


def test_deduplication_keeps_one_unmodified_row_per_group(strained_spark):
    docs_df = add_conflicting_columns(
        documents(strained_spark, EDGE_CASE_ROWS + NEAR_DUPLICATES),
        "fingerprint",
        "first",
        "row",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert rows(deduplicated_df, "doc_id", "fingerprint") == [
        (n, "mine") for n in (None, -5, 1, 4, 5, 6, 7, 8, 9, 9, 20)
    ]


def test_empty_input_produces_no_groups(spark):
    assert (
        rows(find_near_duplicate_groups(documents(spark, [])))
        == rows(drop_near_duplicates(documents(spark, [])))
        == []
    )
