"""Tests for streaming output after each micro-batch."""

from functools import partial
from pathlib import Path

import pytest

from geotopics import Box
from geotopics.jobs.streams import stream_answer_requests
from geotopics.presets import ITALY
from geotopics.schemas import INPUT_SCHEMAS
from geotopics.sources.folders import HadoopFolder
from geotopics.sources.inputs import read_input
from geotopics.sources.tile_store import TileStore
from geotopics.streaming import alerts, bursts, requests, tiles, windows
from tests.support import make_area, at, make_df, point, post, rows, write_tables


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one input batch and runs a streaming query over all available data."""

    def process_batch(start_query, table, records):
        make_df(spark, table, records).write.parquet(f"{tmp_path}/inbox", mode="append")
        start_query(
            spark.readStream.schema(INPUT_SCHEMAS[table]).parquet(f"{tmp_path}/inbox")
        ).awaitTermination()

    return process_batch


def make_timed_posts(*minutes, received=None):
    return [
        post(
            minute,
            (11, 46),
            "a",
            created_at=at(minutes=minute),
            received_at=at(minutes=received or minute),
            user_id=minute % 7,
        )
        for minute in minutes
    ]


def test_alert_is_emitted_once_in_triggering_batch(deliver, out):
    alert_rows = [(at(minutes=1), at(minutes=5))]
    for minutes, expected in (
        ((1, 2, 3, 4), []),
        ((6, 5), alert_rows),
        (range(7, 20), alert_rows),
    ):
        deliver(
            partial(alerts.raise_alerts, grid=ITALY, out=out),
            "posts",
            make_timed_posts(*minutes),
        )
        assert rows(out.output("alerts").read(), "first_at", "alert_at") == expected


def test_late_posts_extend_and_merge_bursts(deliver, out):
    for minutes, expected in (
        ((29, 59, 89, 119, *range(209, 480, 30)), [(209, 479, 10, 7)]),
        ((149,), [(29, 149, 5, 5), (209, 479, 10, 7)]),
        ((179, 510), [(29, 479, 16, 7)]),
        ((480,), [(29, 510, 18, 7)]),
    ):
        deliver(
            partial(bursts.track_bursts, grid=ITALY, out=out),
            "posts",
            make_timed_posts(*minutes),
        )
        actual = rows(
            out.output("bursts").read(), "started_at", "ended_at", "weight", "authors"
        )
        assert actual == [
            (at(minutes=start), at(minutes=end), *counts)
            for start, end, *counts in expected
        ]


def test_hourly_windows_are_published_and_evicted_after_allowed_lateness(deliver, out):
    writer = windows.ClosedHoursWriter(ITALY, out)

    def read_closed_and_open_hours():
        return [
            rows(output.read(), "hour_start", "weight")
            for output in (writer.closed, writer.open)
        ]

    deliver(
        writer.start,
        "posts",
        make_timed_posts(0, 70) + make_timed_posts(59, received=119),
    )
    assert read_closed_and_open_hours() == [[], [(at(), 2), (at(hours=1), 1)]]
    deliver(writer.start, "posts", make_timed_posts(10, 80, received=120))
    assert read_closed_and_open_hours() == [[(at(), 2)], [(at(hours=1), 2)]]
    writer.finish()
    writer.finish()
    assert read_closed_and_open_hours() == [[(at(), 2), (at(hours=1), 2)], []]
    assert rows(writer.late.read(), "post_id") == [(10,)]


def test_watched_areas_update_when_totals_increase_or_decrease(spark, deliver, out):
    areas_df = make_df(
        spark,
        "areas",
        [make_area(11, 46, 12, 47), make_area(15, 37, 16, 38), make_area(1, 1, 2, 2)],
    )
    for points, expected in (
        ([point(11, 46, ("a", 9), ("b", 3)), point(15, 37, "c")], ("a", 9, 1)),
        ([point(11, 46, ("a", -8), ("b", 3))], ("b", 6, 1)),
    ):
        deliver(
            partial(tiles.watch_areas, areas=areas_df, grid=ITALY, out=out),
            "points",
            points,
        )
        assert rows(out.output("answers").read()) == [
            (1, *expected),
            (2, "c", 1, 0),
            (3, None, None, None),
        ]


def test_requests_use_matching_midnight_snapshot_across_refreshes(spark, deliver, out):
    posts = [
        post(n, (11, 46), *"abbccc"[n : 2 * n + 1], created_at=at(days=n))
        for n in range(3)
    ]
    url = "/?x0=10&y0=45&x1=12&y1=47"
    for received_posts, request_days in ((posts[:2], (0, 2)), (posts, (1, 2, 9))):
        requests.refresh_midnight_tiles(
            make_df(spark, "posts", received_posts), ITALY, out
        )
        request_log = [(day, at(days=day), None, url) for day in request_days]
        deliver(
            partial(requests.answer_request_stream, out=out), "request_log", request_log
        )
    assert rows(out.output("answers").read()) == [
        (0, None, None),
        (1, "a", 1),
        (2, "b", 2),
        (9, "b", 3),
    ]


def test_midnight_refresh_does_not_require_posts_from_finalized_days(spark, out):
    posts = [post(n, (11, 46), "a", created_at=at(days=n)) for n in range(4)]
    for received_posts in (posts[:3], posts[2:]):
        requests.refresh_midnight_tiles(
            make_df(spark, "posts", received_posts), ITALY, out
        )
    snapshots = rows(out.output("midnight_tiles", by="day").read(), "day", "weight")
    assert snapshots == [(at(days=n).date(), n + 1) for n in range(4)]


def test_later_requests_include_backdated_posts_after_table_overwrite(
    spark, tmp_path, out
):
    posts = [post(n, (11, 46), "a", created_at=at(days=n)) for n in range(3)]
    updated_posts = posts + [post(9, (11, 46), "b", "b")] * 2
    request_log = [(n, at(days=3), None, "/?x0=10&y0=45&x1=12&y1=47") for n in range(3)]
    for request_count, received_posts in enumerate(
        [posts, updated_posts, updated_posts], 1
    ):
        data_dir = write_tables(
            tmp_path, posts=received_posts, request_log=request_log[:request_count]
        )
        answers_df = stream_answer_requests(spark, data_dir, out.root)
    assert rows(answers_df) == [(0, "a", 3), (1, "b", 4), (2, "b", 4)]


def test_backdated_file_is_counted_once_in_later_snapshots_after_failure(
    spark, tmp_path, out, monkeypatch
):
    original_write_text = HadoopFolder.write_text

    def failing_write(folder, name, text):
        if folder.path.endswith("final_totals"):
            raise OSError("failure staged by the test")
        original_write_text(folder, name, text)

    def append_and_refresh(*days):
        new_posts = [post(day, (11, 46), "a", created_at=at(days=day)) for day in days]
        make_df(spark, "posts", new_posts).write.parquet(
            f"{tmp_path}/posts.parquet", mode="append"
        )
        requests.refresh_midnight_tiles(
            read_input(spark, str(tmp_path), "posts"), ITALY, out
        )
        return [
            weight
            for _, weight in rows(
                out.output("midnight_tiles", by="day").read(), "day", "weight"
            )
        ]

    assert append_and_refresh(0, 1, 2) == [1, 2, 3]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="staged by the test"
    ):
        patch.setattr(HadoopFolder, "write_text", failing_write)
        append_and_refresh(-1, 3)
    assert append_and_refresh() == [1, 2, 4, 5]
    assert append_and_refresh(1) == [1, 2, 4, 6]
    assert append_and_refresh(4) == [1, 2, 4, 6, 7]


def test_totals_without_input_metadata_are_recomputed(spark, out):
    posts = [post(n, (11, 46), "a", created_at=at(days=n)) for n in range(3)]
    requests.refresh_midnight_tiles(make_df(spark, "posts", posts[1:]), ITALY, out)
    totals = out.output("final_totals")
    totals.replace(totals.read(), before=totals.notes["before"])
    requests.refresh_midnight_tiles(make_df(spark, "posts", posts), ITALY, out)
    assert rows(out.output("midnight_tiles", by="day").read(), "weight") == [(1,), (3,)]


def test_sliding_window_supports_area_outside_grid(deliver, out):
    start_query = partial(
        windows.track_sliding_area, box=Box(2, 48, 3, 49), grid=ITALY, out=out
    )
    deliver(
        start_query,
        "posts",
        [post(1, (2.35, 48.85), "a"), post(2, (3, 48.85), "b", "b")],
    )
    assert (
        rows(out.output("window_rankings", by="day").read(), "rank", "keyword")
        == [(0, "a")] * 4
    )


def test_compaction_limits_folder_count_across_batches(spark, tmp_path, out):
    make_df(spark, "points", [point(11, 46, "a")] * 26).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{tmp_path}/inbox")
    stream_reader = spark.readStream.schema(INPUT_SCHEMAS["points"]).option(
        "maxFilesPerTrigger", 1
    )
    tiles.refresh_tiles(
        stream_reader.parquet(f"{tmp_path}/inbox"), ITALY, out
    ).awaitTermination()
    store = TileStore.of(out)
    assert rows(store.weights(), "weight") == [(26,)]
    assert (
        len(store.output.folders()) == len(list(Path(out.path("tiles")).iterdir())) == 5
    )
