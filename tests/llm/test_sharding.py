"""Tests that sharding balances shard sizes, assigns contiguous slots and preserves all input rows."""

import zlib
from collections import Counter, defaultdict

import pytest

from geotopics.llm import jobs
from geotopics.llm.sharding import shard_documents, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

VARIABLE_LENGTH_DOCS = [(n, str(n) * (1 + n % 7) ** 2) for n in range(4000)]


def loads(sharded_rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for _, text, shard, slot in sharded_rows:
        slots_by_shard[shard].append(slot)
        sizes[shard] += len((text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.mark.parametrize(
    "flood",
    [[], [(n, "copy " * 20) for n in range(5000, 7000)], [(None, "same " * 20)] * 2000],
)
def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(strained_spark, flood):
    sharded_rows = rows(
        shard_documents(documents(strained_spark, VARIABLE_LENGTH_DOCS + flood), 8)
    )
    sizes = loads(sharded_rows)
    assert_same_rows([row[:2] for row in sharded_rows], VARIABLE_LENGTH_DOCS + flood)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.04 * min(
        sizes.values()
    )


def test_duplicates_that_fit_in_one_shard_are_colocated_regardless_of_partitioning(
    spark,
):
    records = VARIABLE_LENGTH_DOCS + [
        (5000 + n, f"group {n % 3} " * 10) for n in range(900)
    ]
    sharded_rows = rows(shard_documents(documents(spark, records), 8))
    for group in range(3):
        assignments = sorted(
            (shard, slot)
            for _, text, shard, slot in sharded_rows
            if text.startswith(f"group {group}")
        )
        assert assignments == [
            (assignments[0][0], assignments[0][1] + offset) for offset in range(300)
        ]
    assert (
        rows(shard_documents(documents(spark, records[::-1]).repartition(7), 8))
        == sharded_rows
    )


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    sharded_df = shard_documents(
        add_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "shard", "Slot", "size", "_range"
        ),
        16,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    reloaded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        rows(reloaded_df, "doc_id", "text", "size"),
        [(*row, "mine") for row in EDGE_CASE_ROWS],
    )
    assert set(loads(rows(reloaded_df, "doc_id", "text", "shard", "slot"))) < set(
        range(16)
    )


def test_empty_input_produces_no_shards(spark):
    assert rows(shard_documents(documents(spark, []), 4)) == []
    with pytest.raises(ValueError):
        shard_documents(documents(spark, []), 0)


def test_sample_shard_plan_is_balanced_by_bytes(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }
    plan_rows = rows(jobs.shard_plan(spark, sample_dir))
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for n, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in plan_rows], expected)
    sizes = loads((row[0], texts[row[0]], *row[4:6]) for row in plan_rows)
    assert len(sizes) == 16 and max(sizes.values()) < 1.02 * min(sizes.values())
