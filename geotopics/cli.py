"""Command-line interface to ingest a feed, build and query tiles, or run any job by name."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from geotopics import __version__
from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import BOUNDS_COLUMNS, Box, Grid
from geotopics.jobs.catalog import get_all_jobs
from geotopics.operators.areas import query_area
from geotopics.operators.tiles import tile_topic_weights
from geotopics.operators.weights import to_response_json, nest_rankings
from geotopics.presets import COLLECTION_GEOFENCE
from geotopics.session import build_session
from geotopics.sources.feed import read_feed
from geotopics.sources.outputs import Workspace
from geotopics.sources.point_files import read_points, write_points
from geotopics.sources.synthetic import generate_synthetic_points
from geotopics.sources.tile_store import TileStore
from geotopics.streaming.batches import AVAILABLE_NOW_TRIGGER
from geotopics.streaming.collection import collect_feed


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments are reported before anything is read or written."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def collect(options: argparse.Namespace) -> None:
    """Ingest new feed files as points, resuming from the last checkpoint."""
    geofence = Box(*options.fence) if options.fence else COLLECTION_GEOFENCE
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    spark = build_session()
    lines = read_feed(spark, options.feed, streaming=True)
    collect_feed(
        lines, geofence, Workspace(spark, options.out), trigger
    ).awaitTermination()


def generate(options: argparse.Namespace) -> None:
    """Write random points with integer coordinates from 0 to 100, for a demo or a load test."""
    write_points(
        generate_synthetic_points(build_session(), options.count, seed=options.seed),
        options.points,
    )


def build(options: argparse.Namespace) -> None:
    """Aggregate the keyword weights of points by grid tile and overwrite a tile store with the result.

    Malformed lines are written to `unreadable_lines` in the store. If no line is readable, existing tiles are kept.
    """
    grid = Grid(*_get_bounds(options), options.tile_size)
    spark = build_session()
    points = read_points(
        spark,
        options.points,
        Workspace(spark, options.store).output("unreadable_lines"),
    )
    TileStore(spark, options.store).save(tile_topic_weights(points, grid), grid)


def query(options: argparse.Namespace) -> None:
    """Rank the topics in a bounding box from a tile store; rank 0 is the main topic."""
    box = Box(*_get_bounds(options))
    store = TileStore(
        build_session(), options.store, options.grid and Grid(*options.grid)
    )
    ranked = query_area(store.weights(), store.grid, box, options.threshold)
    if not options.json:
        _output_result(ranked.orderBy("rank"), options)
    elif options.out:
        _output_result(nest_rankings(ranked, []).select(to_response_json()), options)
    else:
        print(nest_rankings(ranked, []).select(to_response_json()).first().response)


def run(options: argparse.Namespace) -> None:
    """Run a job on a directory of input tables."""
    job = get_all_jobs()[options.job]
    job_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    _output_result(job(build_session(), options.data, **job_kwargs), options)


def jobs(options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")


def _get_bounds(options: argparse.Namespace) -> list[float]:
    return [getattr(options, name) for name in BOUNDS_COLUMNS]


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        print(
            *Workspace(result.sparkSession, options.out)
            .output("result")
            .replace(result)
            .folders()
        )
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geotopics", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (collect, generate, build, query, run, jobs):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    parsers[collect].add_argument(
        "--feed", required=True, help="folder in which feed files land"
    )
    parsers[collect].add_argument(
        "--out",
        required=True,
        help="folder for points, malformed lines and the checkpoint",
    )
    parsers[collect].add_argument(
        "--fence",
        type=float,
        nargs=4,
        metavar=tuple(BOUNDS_COLUMNS),
        help="box to keep points from",
    )
    parsers[collect].add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )

    parsers[generate].add_argument("--count", type=int, default=100_000)
    parsers[generate].add_argument("--seed", type=int, default=0)
    for command in (generate, build):
        parsers[command].add_argument(
            "--points", required=True, help="location of the points"
        )

    for command in (build, query):
        for name in BOUNDS_COLUMNS:
            parsers[command].add_argument(name, type=float)
        parsers[command].add_argument(
            "--store", required=True, help="location of the tile store"
        )
    parsers[build].add_argument("tile_size", type=float)
    parsers[query].add_argument("--threshold", type=float, default=RELEVANCE_THRESHOLD)
    parsers[query].add_argument(
        "--json", action="store_true", help="give the whole answer as one JSON object"
    )
    parsers[query].add_argument(
        "--grid",
        type=float,
        nargs=5,
        metavar=(*BOUNDS_COLUMNS, "size"),
        help="grid of a merged store",
    )

    parsers[run].add_argument("job", choices=get_all_jobs(), metavar="job")
    parsers[run].add_argument("--data", required=True, help="folder of input tables")
    for command in (query, run):
        parsers[command].add_argument(
            "--out", help="folder for the whole result and any other outputs"
        )
        parsers[command].add_argument(
            "--show", type=int, default=50, help="rows to print when there is no --out"
        )
    return parser
