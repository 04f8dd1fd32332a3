"""End-to-end CLI tests, from landed files to ranked query results."""

import json

import pytest

from geotopics.cli import main
from geotopics.sources.outputs import Output
from geotopics.sources.tile_store import TileStore
from tests.support import rows


def land(path, count, hashtag):
    # Write `count` copies of a synthetic post, followed by a truncated line.
    line = json.dumps(
        {
            "id": 1,
            "entities": {"hashtags": [{"text": hashtag}]},
            "coordinates": {"coordinates": [11, 46]},
        }
    )
    path.write_text("\n".join([line] * count + [line[:20]]))


def test_collect_resume_build_and_query(spark, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    for hashtag, count in (("Snow", 6), ("Wine", 5), ("Lakes", 4)):
        land(tmp_path / "feed" / hashtag, count, hashtag)
        main(f"collect --feed {tmp_path}/feed --out {tmp_path}".split())
    main(
        f"build -10 36 18 58 1 --points {tmp_path}/points --store {tmp_path}/tiles".split()
    )
    main(f"query 10 45 12 47 --store {tmp_path}/tiles --out {tmp_path}".split())
    assert rows(spark.read.parquet(capsys.readouterr().out.strip())) == [
        (0, "snow", 6),
        (1, "snow", 6),
        (2, "wine", 5),
    ]
    for args, main_topic, topics in (
        ("10 45 12 47", ["snow", 6], [["snow", 6], ["wine", 5]]),
        ("10 45 12 47 --threshold 6", ["snow", 6], []),
        ("0 40 1 41", None, None),
    ):
        main(f"query {args} --store {tmp_path}/tiles --json".split())
        assert json.loads(capsys.readouterr().out) == {
            "main": main_topic,
            "topics": topics,
        }


def test_unreadable_points_are_quarantined_and_store_is_unchanged(
    spark, tmp_path, capsys
):
    line = json.dumps(
        [{"lat": 46, "lng": 11, "topics": [{"keyword": "a", "weight": 1}]}]
    )
    command = f"build 9 36 17 48 1 --points {tmp_path}/points.json --store {tmp_path}/tiles".split()
    (tmp_path / "points.json").write_text(line)
    main(command)
    # Deliberately truncate the file.
    (tmp_path / "points.json").write_text(line[:-9])
    with pytest.raises(SystemExit):
        main(command)
    assert "readable" in capsys.readouterr().err
    assert rows(TileStore(spark, f"{tmp_path}/tiles").weights()) == [(2, 10, "a", 1)]
    assert rows(Output(spark, f"{tmp_path}/tiles/unreadable_lines").read(), "line") == [
        (line[:-9],)
    ]


def test_builds_tiles_from_generated_points(spark, tmp_path):
    main(f"generate --count 500 --points {tmp_path}/points".split())
    main(
        f"build 0 0 100 100 25 --points {tmp_path}/points --store {tmp_path}/tiles".split()
    )
    assert (
        sum(row[-1] for row in rows(TileStore(spark, f"{tmp_path}/tiles").weights()))
        == 1500
    )


def test_jobs_are_listed_and_run_by_name(spark, odd_dir, capsys):
    main(["jobs"])
    assert "snap_areas" in capsys.readouterr().out
    main(["run", "snap_areas", "--data", odd_dir])
    assert "tile_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("build 9 36 17 48 0 --points none", "positive"),
        ("query 9 nan 17 48", "finite"),
        ("query 9 36 17 48", "not been built"),
    ],
)
def test_invalid_commands_write_nothing(spark, tmp_path, capsys, command, complaint):
    with pytest.raises(SystemExit):
        main([*command.split(), "--store", f"{tmp_path}/tiles"])
    assert complaint in capsys.readouterr().err and not list(tmp_path.iterdir())
