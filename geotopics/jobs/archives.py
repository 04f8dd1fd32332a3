"""Jobs that incrementally load a point archive across runs and repair it after an interrupted write."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from geotopics.functions.times import timestamp_literal
from geotopics.grid import Box, Grid
from geotopics.operators.archive_reports import (
    summarize_repairs_by_file,
    summarize_tiles_after_run,
)
from geotopics.operators.posts import normalize_posts
from geotopics.presets import COLLECTION_GEOFENCE, EUROPE
from geotopics.sources.arrivals import IncrementalFileSource
from geotopics.sources.inputs import read_input
from geotopics.sources.outputs import Output, Workspace
from geotopics.sources.point_archive import PointArchive
from geotopics.sources.point_files import unpack_files, write_points
from geotopics.sources.point_repair import repair_files
from geotopics.sources.tile_store import build_store

RESTARTS = ("2025-03-10 00:00:00", "2025-03-24 00:00:00")
_POST_KEYS = ["post_id", "received_at"]


def collect_and_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    restarts: Sequence[str] = RESTARTS,
    fence: Box = COLLECTION_GEOFENCE,
    grid: Grid = EUROPE,
) -> DataFrame:
    """Append posts to the archive in incremental runs, rebuilding and summarizing the tiles after each run.

    The `points` JSON archive is seeded from the saved point files as run 0, and each timestamp in `restarts`
    starts a new run. Every run overwrites the `tiles` store and appends its summary to `runs`. Rerunning with
    the same `out_dir` and `restarts` continues the run numbering and ingests only new files and posts.
    """
    out = Workspace(spark, out_dir)
    posts_df = read_input(spark, data_dir, "posts")
    runs_output = out.output("runs")
    files_df = read_input(spark, data_dir, "point_files", optional=True)
    restarts = sorted(restarts)
    if runs_output.notes.get("restarts", restarts) != restarts:
        raise ValueError(
            f"the archive was collected with the restarts {runs_output.notes['restarts']}"
        )

    def to_geofenced_points(new_posts_df: DataFrame) -> DataFrame:
        return normalize_posts(new_posts_df).filter(fence.contains())

    @cache
    def write_receipts() -> Output:
        return out.output("receipts/posts", by="period").replace(
            _assign_receipt_periods(posts_df, restarts)
        )

    def get_receipt_paths(period: int) -> list[str]:
        return write_receipts().folders([period])

    PointArchive(out).add(
        0,
        "point_files",
        files_df,
        ["file_id", "file_name"],
        lambda df: unpack_files(df, out),
    )
    for period, in_period in enumerate(_period_conditions(restarts), 1):
        run_no = runs_output.notes.get("last_run", 0) + 1
        archive = PointArchive(out)
        added_df = archive.add(
            run_no,
            f"posts_{period}",
            posts_df.filter(in_period),
            _POST_KEYS,
            to_geofenced_points,
            partial(get_receipt_paths, period),
        )
        store = build_store(archive.read(), grid, out)
        # Recompute in full first: a previous call's summary may use another grid, or miss new files and failed runs' points.
        if period == 1:
            points_df = archive.read()
            previous_summary_df = None
        else:
            points_df = added_df
            previous_summary_df = runs_output.read().filter(col("run_no") == run_no - 1)
        runs_output.append(
            summarize_tiles_after_run(
                points_df, store.weights(), grid, run_no, previous_summary_df
            ),
            last_run=run_no,
            restarts=restarts,
        )
    return runs_output.read()


def repair_point_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover the complete points from truncated files and return a repair summary for every file.

    Writes intact and recovered points as JSON Lines to `points`, and the rest of each corrupt line to `lost_text`.
    """
    out = Workspace(spark, out_dir)
    files_df = read_input(spark, data_dir, "point_files")
    points_df, unrecoverable_df = repair_files(files_df)
    quarantine_output = out.output("lost_text").replace(unrecoverable_df)
    write_points(points_df, out.path("points"))
    return summarize_repairs_by_file(files_df, points_df, quarantine_output.read())


def _assign_receipt_periods(posts: DataFrame, restarts: list[str]) -> DataFrame:
    """Return the posts' ingestion receipts with the number of the `period` in which each post was received."""
    period = coalesce(
        *(
            when(in_period, period_no)
            for period_no, in_period in enumerate(_period_conditions(restarts), 1)
        )
    )
    receipts_df = IncrementalFileSource(posts, _POST_KEYS, None).all_receipts.select(
        "*", "key.received_at"
    )
    return (
        receipts_df.withColumn("period", period)
        .filter(isnotnull("period"))
        .drop("received_at")
    )


def _period_conditions(restarts: list[str]) -> list[Column]:
    """Return one `received_at` predicate for each period before, between and after the restarts."""
    after_restart = [
        col("received_at") >= timestamp_literal(restart) for restart in restarts
    ]
    return [
        started & ~ended
        for started, ended in zip(
            [lit(True), *after_restart], [*after_restart, lit(False)], strict=True
        )
    ]
