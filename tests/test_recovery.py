"""Test that streams and incremental updates give the same result regardless of failures, reruns or batching."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from geotopics.jobs import stores, stores_sql, streams, streams_sql
from geotopics.operators import upkeep
from geotopics.presets import ITALY
from geotopics.schemas import INPUT_SCHEMAS
from geotopics.sources.folders import HadoopFolder
from geotopics.sources.tile_store import TileStore, build_store
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    connect_duckdb,
    make_df,
    place,
    point,
    post,
    rows,
    write_tables,
)

# The output each job writes last. A failure while publishing its second version is the worst case.
LAST_OUTPUT_BY_JOB = {
    "merge_runs_into_tiles": "tiles",
    "retract_deleted_posts": "tiles",
    "daily_tiles": "days",
    "place_catalog": "places",
    "collect_points": "points",
    "stream_unique_points": "seen",
    "stream_match_deletions": "corrections",
    "stream_feed_health": "feed_health",
    "stream_refresh_tiles": "tiles",
    "stream_watch_areas": "answers",
    "stream_answer_requests": "answers",
    "stream_hourly_topics": "hourly_topics",
    "stream_closed_hours": "open_hours",
    "stream_sliding_area": "window_rankings",
    "stream_relevance_alerts": "counted",
    "stream_topic_bursts": "bursts",
}
ARRIVAL_COL_BY_TABLE = {
    "posts": "received_at",
    "feed_lines": "line_id",
    "post_deletions": "deleted_at",
    "points": "point_id",
}


@pytest.fixture(scope="module")
def recovered(request, spark, odd_dir, tmp_path_factory):
    """Return a future per job, retried after failures just before and after publishing its last output's version 2."""
    write_text = HadoopFolder.write_text
    marker_counts = Counter()

    def failing_write(folder, name, text):
        *_, job, output = folder.path.split("/")
        marker_counts[folder.path] += LAST_OUTPUT_BY_JOB.get(job) == output
        if marker_counts[folder.path] != 2:
            write_text(folder, name, text)
        if marker_counts[folder.path] in (2, 3):
            raise OSError("failure staged by the test")

    def run_with_retries(name, out_dir):
        job = getattr(stores, name, None) or partial(
            getattr(streams, name), deliveries=3
        )
        for _ in range(2):
            with pytest.raises(
                (OSError, StreamingQueryException), match="staged by the test"
            ):
                job(spark, odd_dir, out_dir)
        return rows(job(spark, odd_dir, out_dir))

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "recovered" in item.fixturenames
    ]
    root = tmp_path_factory.mktemp("recovery")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(HadoopFolder, "write_text", failing_write)
        return {
            name: pool.submit(run_with_retries, name, str(root / name))
            for name in job_names
        }


@pytest.mark.parametrize("name", LAST_OUTPUT_BY_JOB)
def test_rows_are_processed_exactly_once_after_failures(name, recovered, odd_dir):
    reference_sql = getattr(stores_sql, name.upper(), None) or getattr(
        streams_sql, name.upper()
    )
    assert_same_rows(
        recovered[name].result(),
        connect_duckdb(odd_dir).execute(reference_sql).fetchall(),
    )


def split_by_arrival(odd_dir):
    """Split each table into (earlier, later) rows by arrival order. Static tables have no later rows."""
    tables = {
        name: pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    splits = {name: (records, []) for name, records in tables.items()}
    for name, arrival_col in ARRIVAL_COL_BY_TABLE.items():
        ordered = sorted(tables[name], key=lambda record: record[arrival_col])
        splits[name] = ordered[: len(ordered) // 2], ordered[len(ordered) // 2 :]
    # Requests are answered on arrival, so a request must not arrive before the posts its answer should include.
    cutoff = splits["posts"][0][-1]["received_at"]
    early_requests = [
        row for row in tables["request_log"] if row["requested_at"] <= cutoff
    ]
    splits["request_log"] = early_requests, [
        row for row in tables["request_log"] if row not in early_requests
    ]
    return splits


@pytest.fixture(scope="module")
def regrown(request, spark, odd_dir, tmp_path_factory):
    """Return a future per stream and growth mode, run on half of the rows and again after appending the rest."""
    splits = split_by_arrival(odd_dir)
    root = tmp_path_factory.mktemp("growth")

    def run_incrementally(name, growth):
        data_dir = root / name / growth
        for step in range(2):
            for table, batches in splits.items():
                path = (
                    data_dir
                    / f"{table}.parquet"
                    / (f"{step}.parquet" if growth == "new files" else "")
                )
                path.parent.mkdir(parents=True, exist_ok=True)
                records = (
                    batches[step]
                    if growth == "new files"
                    else sum(batches[: step + 1], [])
                )
                pq.write_table(make_arrow_table(table, records), path)
            result = rows(
                getattr(streams, name)(spark, str(data_dir), str(data_dir / "out"))
            )
        return result

    cases = [
        item.callspec.params
        for item in request.session.items
        if "regrown" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["growth"]): pool.submit(run_incrementally, **case)
            for case in cases
        }


@pytest.mark.parametrize(
    ("name", "growth"),
    [(name, "rewritten") for name in LAST_OUTPUT_BY_JOB if hasattr(streams, name)]
    + [
        (name, "new files")
        for name in ("collect_points", "stream_hourly_topics", "stream_refresh_tiles")
    ],
)
def test_second_run_processes_appended_rows(name, growth, regrown, odd_dir):
    expected = (
        connect_duckdb(odd_dir).execute(getattr(streams_sql, name.upper())).fetchall()
    )
    assert_same_rows(regrown[name, growth].result(), expected)


def test_streams_leave_no_staged_input(spark, odd_dir, tmp_path):
    streams.collect_points(spark, odd_dir, f"{tmp_path}/direct")
    streams.stream_refresh_tiles(spark, odd_dir, f"{tmp_path}/staged")
    assert not list(tmp_path.glob("direct/intake/*/staged"))
    remaining_files = [
        path
        for path in tmp_path.glob("*/intake/**/*.parquet")
        if "receipts" not in path.parts
    ]
    assert sum(pq.read_metadata(path).num_rows for path in remaining_files) == 0


def test_duplicate_rows_added_to_rewritten_table_are_processed(spark, tmp_path, out):
    for copies in (2, 5):
        data_dir = write_tables(tmp_path, posts=[post(1, (11, 46), "a")] * copies)
        assert rows(
            streams.stream_hourly_topics(spark, data_dir, out.root), "main_weight"
        ) == [(copies,)]


def test_only_stored_posts_are_retracted(spark, tmp_path, out):
    posts = [
        post(1, (11, 46), "a"),
        post(2, (11, 46), "a", "b"),
        post(2, (11, 46), "a", "b"),
        post(3, (11, 46), "a"),
    ]
    for count, deletions, expected in (
        (1, [], (1, 0)),
        (2, [(2, at())], (1, 1)),
        (4, [], (2, 2)),
    ):
        data_dir = write_tables(tmp_path, posts=posts[:count], post_deletions=deletions)
        assert rows(stores.retract_deleted_posts(spark, data_dir, out.root)) == [
            (2, 10, "a", *expected)
        ]


def test_merge_runs_rejects_rebuilt_store(spark, out):
    points = make_df(
        spark, "points", [point(11, 46, "a", run_no=run_no) for run_no in (1, 2)]
    )
    upkeep.merge_runs(TileStore.of(out), points.filter("run_no = 1"), ITALY)
    with pytest.raises(ValueError, match="count a run twice"):
        upkeep.merge_runs(build_store(points, ITALY, out), points, ITALY)


@pytest.mark.parametrize("deliveries", [1, 11])
def test_result_is_independent_of_batch_count(spark, odd_dir, deliveries):
    actual = rows(streams.stream_refresh_tiles(spark, odd_dir, deliveries=deliveries))
    assert_same_rows(
        actual,
        connect_duckdb(odd_dir).execute(streams_sql.STREAM_REFRESH_TILES).fetchall(),
    )


def test_upsert_rewrites_only_affected_daily_partitions(spark, out):
    daily_output = out.output("days", by="day")
    loaded_output = out.output("loaded")
    first_batch = [post(n, (11, 46), "a", created_at=at(days=n)) for n in range(2)]
    second_batch = [
        first_batch[0] | {"received_at": at(days=5)},
        post(9, (11, 46), "a", created_at=at(days=1), received_at=at(days=5)),
    ]
    upkeep.upsert_daily_partitions(
        daily_output, loaded_output, make_df(spark, "posts", first_batch), ITALY
    )
    unaffected_dirs = daily_output.folders([at().date()])

    upkeep.upsert_daily_partitions(
        daily_output, loaded_output, make_df(spark, "posts", second_batch), ITALY
    )
    partition_dirs = daily_output.folders()
    assert daily_output.folders([at().date()]) == unaffected_dirs
    assert rows(daily_output.read([at(days=1).date()]), "weight", "late_weight") == [
        (2, 1)
    ]

    upkeep.upsert_daily_partitions(
        daily_output, loaded_output, make_df(spark, "posts", second_batch), ITALY
    )
    assert daily_output.folders() == partition_dirs


def test_late_arriving_older_post_does_not_overwrite_place_name(spark, out):
    for post_id, name, day in ((1, "New", 5), (2, "Old", 1), (1, "New", 5)):
        tagged_post = post(
            post_id,
            None,
            created_at=at(days=day),
            place_id=7,
            place=place(name, 11, 46, 11.2, 46.2),
        )
        upkeep.upsert_places(
            out.output("places"),
            out.output("counted"),
            make_df(spark, "posts", [tagged_post]),
        )
    assert rows(
        out.output("places").read(), "place_name", "post_count", "first_seen"
    ) == [("New", 2, at(days=1))]
