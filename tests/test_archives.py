"""Tests for incremental point archives and recovery of truncated files."""

import json

import pytest

from geotopics.grid import Grid
from geotopics.jobs.archives import collect_and_rebuild, repair_point_archive
from geotopics.sources import point_files, point_repair
from geotopics.sources.point_archive import PointArchive
from geotopics.sources.point_files import read_points
from geotopics.sources.point_repair import repair_files
from geotopics.sources.tile_store import TileStore
from tests.support import at, make_df, post, rows, write_tables

ROME, MILAN = (12.5, 41.9), (9.2, 45.5)


def make_point_json(lng, lat, keyword=None, weight=1):
    topics = [{"keyword": keyword, "weight": weight}] if keyword else []
    return json.dumps({"lat": lat, "lng": lng, "topics": topics}, ensure_ascii=False)


def make_file_records(*texts):
    return [
        {"file_name": f"{i}.json", "file_text": text} for i, text in enumerate(texts, 1)
    ]


def test_each_run_resumes_from_saved_archive(spark, tmp_path, out):
    archive_text = "\n".join(
        [
            make_point_json(*ROME, "b", 1.5),
            make_point_json(-9.5, 36.5),
            make_point_json(100, 0, "far"),
        ]
    )
    restart_post = post(2, ROME, "A", created_at=at(days=7))
    posts = [post(1, ROME, "c"), restart_post, restart_post, post(3, MILAN, "unfenced")]
    data_dir = write_tables(
        tmp_path / "data", point_files=make_file_records(archive_text), posts=posts
    )
    assert rows(collect_and_rebuild(spark, data_dir, out.root)) == [
        (1, 0, 0, 1, 0, None, None, None),
        (1, 22, 5, 2, 1, 2.5, "b", 1.5),
        (2, 0, 0, 1, 0, None, None, None),
        (2, 22, 5, 4, 2, 4.5, "a", 2.0),
        (3, 0, 0, 1, 0, None, None, None),
        (3, 22, 5, 4, 0, 4.5, "a", 2.0),
    ]
    assert PointArchive(out).read().count() == 6
    assert len(out.output("points").folders()) == 3
    assert TileStore.of(out).grid == Grid(-10, 36, 18, 58, 1)
    assert rows(TileStore.of(out).weights(), "keyword", "weight") == [
        ("a", 2),
        ("b", 1.5),
        ("c", 1),
    ]


def test_incremental_collection_ingests_only_new_posts(spark, tmp_path, out):
    posts = [post(1, ROME, "a"), post(2, ROME, "a")]
    collect_and_rebuild(
        spark, write_tables(tmp_path / "data", posts=posts[:1]), out.root, restarts=[]
    )
    updated_dir = write_tables(tmp_path / "data", posts=posts)
    report_df = collect_and_rebuild(spark, updated_dir, out.root, restarts=[])
    assert rows(report_df, "run_no", "point_count", "added_count") == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    with pytest.raises(ValueError, match="restarts"):
        collect_and_rebuild(spark, updated_dir, out.root)


def test_later_runs_read_archive_once_and_count_edge_case_rows(
    spark, tmp_path, out, monkeypatch
):
    read_calls, original_read = [], PointArchive.read
    monkeypatch.setattr(
        PointArchive,
        "read",
        lambda archive: read_calls.append(archive) or original_read(archive),
    )
    late_post = post(2, ROME, "b", None, created_at=at(days=30))
    posts = [
        post(1, ROME, "a"),
        late_post,
        late_post,
        post(3, None, "nowhere"),
        post(4, ROME, "never") | {"received_at": None},
    ]
    data_dir = write_tables(
        tmp_path / "data",
        point_files=make_file_records(make_point_json(*ROME), None),
        posts=posts,
    )
    report_df = collect_and_rebuild(spark, data_dir, out.root)
    assert rows(report_df, "run_no", "point_count", "added_count") == [
        (1, 2, 1),
        (2, 2, 0),
        (3, 4, 2),
    ]
    assert len(read_calls) == 4


def test_receipts_written_in_one_pass_are_partitioned_by_period(spark, tmp_path, out):
    posts = [post(1, ROME, "a"), post(2, ROME, "a", created_at=at(days=7))]
    restarts = [str(at(days=7))]
    collect_and_rebuild(
        spark, write_tables(tmp_path / "data", posts=posts), out.root, restarts=restarts
    )
    assert out.output("receipts/posts", by="period").partitions() == ["1", "2"]
    updated_dir = write_tables(
        tmp_path / "data",
        point_files=make_file_records(make_point_json(*ROME)),
        posts=[*posts, posts[1]],
    )
    report_df = collect_and_rebuild(spark, updated_dir, out.root, restarts=restarts)
    assert rows(report_df, "run_no", "point_count", "added_count") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 0),
        (4, 4, 1),
    ]


def test_recovers_complete_points_from_array_truncated_at_any_offset(
    spark, tmp_path, out
):
    # The files are deliberately truncated, and the synthetic keywords mimic JSON syntax.
    points = [
        make_point_json(*ROME, keyword, 0.125)
        for keyword in ('},{"lat":', "]\\", "😀{[")
    ]
    full_text = f" [{points[0]},{points[1]} , {points[2]}]"
    end_offsets = [full_text.index(point) + len(point) for point in points]
    data_dir = write_tables(
        tmp_path / "data",
        point_files=make_file_records(
            *(full_text[:offset] for offset in range(2, len(full_text)))
        ),
    )
    ends_by_offset = {
        offset: [end for end in end_offsets if end <= offset]
        for offset in range(2, len(full_text))
    }

    report = rows(repair_point_archive(spark, data_dir, out.root))
    assert report == [
        (offset - 1, 1, 0, len(ends), 13 * len(ends) / 100)
        for offset, ends in ends_by_offset.items()
    ]
    lost_rows = rows(out.output("lost_text").read(), "file_id", "lost_text")
    assert lost_rows == [
        (offset - 1, full_text[max(ends, default=0) : offset])
        for offset, ends in ends_by_offset.items()
    ]


def test_recovery_stops_at_first_invalid_element(strained_spark, tmp_path, out):
    # The corruption is synthetic.
    valid_json = make_point_json(*ROME, "a", 2)
    expected = {
        f'[{valid_json},{{"lat":"north"}},{valid_json}]': (1, 0, 1, 2),
        f'[{valid_json},{{"topics":[{{"keyword":7}}]}},{valid_json}': (1, 0, 1, 2),
        f'[{valid_json},{{"lat":NaN}},{valid_json}': (1, 0, 1, 2),
        f"[{valid_json},null,{valid_json}": (1, 0, 1, 2),
        f"[{valid_json} {valid_json}]": (1, 0, 1, 2),
        f"[{valid_json}],{valid_json}": (1, 0, 1, 2),
        f"[{{}},{valid_json},]": (1, 0, 2, 2),
        f"[[{valid_json}]": (1, 0, 0, 0),
        f"{valid_json},{valid_json}": (1, 0, 0, 0),
        f"[{valid_json}\r\n\n[{valid_json}\r\n{valid_json}\n[{valid_json},{valid_json}]": (
            2,
            3,
            2,
            4,
        ),
        "[]": (0, 0, 0, 0),
        "": (0, 0, 0, 0),
        None: (0, 0, 0, 0),
    }
    data_dir = write_tables(tmp_path / "data", point_files=make_file_records(*expected))
    assert [
        row[1:]
        for row in rows(repair_point_archive(strained_spark, data_dir, out.root))
    ] == list(expected.values())

    (points_dir,), unreadable_output = out.output("points").folders(), out.output(
        "unreadable"
    )
    assert read_points(out.spark, points_dir, unreadable_output).count() == 13
    assert unreadable_output.read().isEmpty()


def test_single_task_scans_only_tail_of_long_truncated_array(spark, monkeypatch):
    # The file is deliberately truncated.
    text = (
        "[" + ",".join(make_point_json(i, 0, "a") for i in range(20_000)) + ',{"lat": 4'
    )
    original_elements = point_repair._elements
    scanned_dfs = []
    monkeypatch.setattr(
        point_repair,
        "_elements",
        lambda lines: scanned_dfs.append(lines) or original_elements(lines),
    )
    points_df, lost_df = repair_files(
        make_df(spark, "point_files", make_file_records(text))
    )
    assert rows(points_df, "lng", "recovered") == [(i, True) for i in range(20_000)]
    assert rows(lost_df, "lost_text") == [(',{"lat": 4',)]
    assert sum(len(line) for (line,) in rows(scanned_dfs[0], "line")) < len(text) / 4


def test_chunked_repair_matches_whole_line_repair(strained_spark, monkeypatch):
    # The corruption is synthetic, as is the route, whose nested objects look like valid chunk boundaries.
    points_json = ", ".join(make_point_json(i, 0, "😀},{") for i in range(5))
    route_json = f'{{"lat": 50, "lng": 9, "route": [{points_json}]}}'
    full_text = f" [{points_json},{route_json},{points_json}]"
    texts = [full_text[:offset] for offset in range(2, len(full_text) + 1)] + [
        f"{full_text[:-9]}\r\n\n" * 2 + full_text,
        full_text,
        points_json,
    ]
    texts += [
        f"[{points_json}{corruption},{points_json}]"
        for corruption in (',{"lat":"north"}', ",null", "]", ",", ',{"lat":NaN}', "\f")
    ]
    files_df = make_df(strained_spark, "point_files", make_file_records(*texts))
    expected = list(map(rows, repair_files(files_df)))
    monkeypatch.setattr(point_files, "_PIECE_LENGTH", 90)
    assert list(map(rows, repair_files(files_df))) == expected


def test_recovers_long_array_truncated_inside_multibyte_character(spark):
    # The file is deliberately truncated.
    text = "[" + ",".join(make_point_json(i, 0, "è") for i in range(10_000))
    truncated_bytes = text.encode()[: text.encode().rindex("è".encode()) + 1]
    files_df = spark.createDataFrame(
        [(1, truncated_bytes)], "file_id bigint, file_text binary"
    )
    points_df, lost_df = repair_files(
        files_df.withColumn("file_text", files_df.file_text.cast("string"))
    )
    assert rows(points_df, "lng") == [(i,) for i in range(9999)]
    assert lost_df.first().lost_text.endswith('"keyword": "�')
