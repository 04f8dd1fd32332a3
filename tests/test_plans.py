"""Test plan helpers against brute-force results, and check the query plan properties needed to scale."""

import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    col,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from geotopics.jobs import answers, history, ingest, maps, tiling
from geotopics.operators.areas import span_topic_weights
from geotopics.operators.grids import with_span
from geotopics.operators.tiles import tile_topic_weights
from geotopics.plans.components import connected_components
from geotopics.plans.joins import LookupTable, lookup_join, repartition_if_small
from geotopics.plans.lineage import new_scratch_path, get_checkpoint_dir
from geotopics.plans.ranking import rank_rows
from geotopics.presets import EUROPE, ITALY
from geotopics.sources.feed import parse_lines, post_lines
from geotopics.sources.inputs import read_input
from tests.support import make_df, rows


def get_query_plan(df, mode="formatted"):
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, mode)


def steps(df, node_name):
    return len(
        re.findall(rf"^\(\d+\) \w*{node_name}", get_query_plan(df), re.MULTILINE)
    )


def make_skewed_df(spark):
    """Return a DataFrame where two thirds of the rows have key 0 and some have a null key."""
    key = when(col("id") % 3 > 0, 0).when(col("id") % 50 > 0, col("id") % 50)
    return spark.range(3000, numPartitions=30).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted(strained_spark, how):
    facts = make_skewed_df(strained_spark)
    lookup = strained_spark.range(60).select(
        (col("id") % 30).alias("key"), col("id").alias("value")
    )
    joined = lookup_join(facts, lookup, ["key"], how)
    assert steps(joined, "SortMergeJoin") == 1
    assert rows(joined) == rows(facts.join(lookup, "key", how))


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "equal rows"]
)
def test_salting_splits_the_hot_key(strained_spark, columns):
    session = strained_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    lookup = session.range(1).select(
        col("id").alias("key"), array(repeat(lit("x"), 2000)).alias("bulk")
    )
    facts = make_skewed_df(session).select(columns)
    partition_sizes = Counter(
        rows(lookup_join(facts, lookup, ["key"]).select(spark_partition_id()))
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 700


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ranks_continue_across_partitions(strained_spark, keys):
    facts = make_skewed_df(strained_spark).dropna()
    order = [xxhash64("id").desc()]
    ranked = rank_rows(facts, keys, order)
    assert rows(ranked) == rows(
        facts.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(order))
        )
    )


def test_connected_components_handles_long_chain_star_and_self_loops(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(500, 700)),
        (900, 500),
        (7, 7),
        (950, 950),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 500) for node in [*range(501, 700), 900]
    ]
    assert (
        rows(connected_components(make_df(spark, "a long, b long", edges))) == expected
    )


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_tile_build_uses_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    weights = tile_topic_weights(read_input(spark, sample_dir, "points"), EUROPE)
    assert [
        steps(weights, name) for name in ("Scan", "Exchange", "Join", "Python")
    ] == [1, 1, 0, 0]
    assert "GreaterThanOrEqual(lng,-10.0)" in get_query_plan(
        weights
    ) and "point_id" not in get_query_plan(weights)


def test_viewport_filters_are_pushed_down_to_scan(spark, odd_dir):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", get_query_plan(tiling.read_area_tiles(spark, odd_dir))
    )[1]
    assert all(
        bound in pushed_filters
        for bound in ("(ix,11)", "(ix,29)", "(iy,90)", "(iy,109)")
    )


def test_overlapping_areas_need_no_shuffle_after_join(spark, sample_dir):
    weights = tile_topic_weights(read_input(spark, sample_dir, "points"), ITALY)
    plan = get_query_plan(
        span_topic_weights(
            weights, with_span(read_input(spark, sample_dir, "areas"), ITALY), ITALY
        )
    )
    assert "Exchange" not in plan[: plan.index("BroadcastHashJoin")]


def test_each_feed_line_is_parsed_once(spark, sample_dir):
    posts = post_lines(parse_lines(read_input(spark, sample_dir, "feed_lines")))
    assert (
        get_query_plan(posts.filter(col("place.name") != col("lang"))).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [ingest.location_conflicts, history.main_topic_spells, maps.topic_breakdown]
)
def test_codegen_method_size_stays_below_jit_limit(spark, sample_dir, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(job(session, sample_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_posts_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    assert "row_number(), 1, Partial" in get_query_plan(
        history.trending_topics(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.extract_post_topics,
        ingest.resolve_locations,
        tiling.assign_tiles,
        answers.snap_areas,
    ],
)
def test_row_wise_jobs_have_no_shuffles_or_python_udfs(spark, sample_dir, job):
    assert [steps(job(spark, sample_dir), name) for name in ("Exchange", "Python")] == [
        0,
        0,
    ]


def test_only_tables_with_too_few_files_are_repartitioned(spark, tmp_path):
    for files, expected in (
        (1, spark.sparkContext.defaultParallelism > 1),
        (64, False),
    ):
        spark.range(100_000, numPartitions=files).selectExpr(
            "xxhash64(id) AS n"
        ).write.parquet(f"{tmp_path}/{files}")
        df = spark.read.parquet(f"{tmp_path}/{files}")
        assert (repartition_if_small(df) is not df) == expected


@pytest.mark.parametrize("key_count", [2, 1000])
def test_fan_out_join_partitions_are_not_coalesced(spark, key_count):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = session.range(1000).select("id", (col("id") % key_count).alias("key"))
    lookup = session.range(3 * key_count).select((col("id") % key_count).alias("key"))
    joined = LookupTable(lookup).multiply(facts, ["key"])
    assert joined.count() == 3000
    assert joined.rdd.getNumPartitions() == int(
        session.conf.get("spark.sql.shuffle.partitions")
    )
