"""Tile store maintenance jobs: key-value store dumps, incremental runs, late-arriving posts and deletions."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from geotopics.functions.times import timestamp_literal
from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import BOUNDS_COLUMNS, TILE_COLUMNS, Box, Grid
from geotopics.operators import saved_stores, upkeep
from geotopics.operators.areas import query_area, query_grids
from geotopics.operators.grid_tables import filter_valid_grids
from geotopics.operators.points import explode_topics
from geotopics.operators.posts import normalize_posts
from geotopics.operators.tile_changes import build_change_entries, changed_tiles
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import materialize
from geotopics.presets import ITALY, ITALY_FINE, TRENTINO
from geotopics.sources.inputs import empty_dataframe, read_input
from geotopics.sources.outputs import Workspace
from geotopics.sources.tile_json import tiles_from_json, unreadable_entries
from geotopics.sources.tile_store import TileStore, build_store

SECOND_DELIVERY_FROM = "2025-03-24 00:00:00"
SECOND_WEEK = (date(2025, 3, 10), date(2025, 3, 16))

_GRID_ANSWER = (
    "grid_id bigint, area_id bigint, rank bigint, keyword string, weight double"
)


def import_tile_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse dumped key-value tiles into one typed row per stored topic.

    Writes `topics` and `unreadable_entries`.
    """
    workspace = Workspace(spark, out_dir)
    tiles = materialize(_read_dumped_tiles(spark, data_dir))
    workspace.output("unreadable_entries").replace(unreadable_entries(tiles))
    topics = explode_topics(tiles.filter("readable")).filter(col("position") > 0)
    columns = ["store_id", "tile_key", "position", *BOUNDS_COLUMNS, "keyword", "weight"]
    return workspace.output("topics").replace(topics.select(columns)).read()


def query_saved_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = TRENTINO,
) -> DataFrame:
    """Rank the topics in a bounding box for each dumped store, without rebuilding the store.

    Writes `unreadable_entries`.
    """
    tiles = materialize(_read_dumped_tiles(spark, data_dir))
    Workspace(spark, out_dir).output("unreadable_entries").replace(
        unreadable_entries(tiles)
    )
    return saved_stores.query_stores(tiles, box)


def audit_tile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every dumped tile for corrupt data, a grid mismatch, an incorrect key or an incorrect main topic."""
    aligned_tiles = saved_stores.align_to_grids(
        _read_dumped_tiles(spark, data_dir), read_input(spark, data_dir, "grids")
    )
    return saved_stores.audit_entries(aligned_tiles).select(
        "store_id", "tile_key", "copies", "status"
    )


def infer_store_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dumped store's grid by matching its tiles to `grids`, since its recorded `grid_id` may be wrong."""
    tiles = _read_dumped_tiles(spark, data_dir).select(
        "store_id", "grid_id", "readable", *BOUNDS_COLUMNS
    )
    return saved_stores.likeliest_grids(
        materialize(tiles), read_input(spark, data_dir, "grids")
    )


def merge_tile_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the dumped stores from separate collections into one set of tiles per grid.

    Writes `tiles`, `grids` and `quarantine`, which holds entries that are unreadable or do not match their grid.
    The area jobs can query the `tiles` store with `build=False`, using `grid` to select one of its grids.
    """
    workspace = Workspace(spark, out_dir)
    grids_df = read_input(spark, data_dir, "grids")
    aligned_tiles = materialize(
        saved_stores.align_to_grids(_read_dumped_tiles(spark, data_dir), grids_df)
    )
    invalid_tiles = aligned_tiles.filter(col("misfit").isNotNull())
    workspace.output("quarantine").replace(
        invalid_tiles.select("store_id", "grid_id", "tile_key", "tile_json", "misfit")
    )
    workspace.output("grids").replace(filter_valid_grids(grids_df))
    used_grids = grids_df.join(
        aligned_tiles.filter(col("misfit").isNull()).select("grid_id").distinct(),
        "grid_id",
    )
    grids = {
        grid_id: Grid(*grid_args)
        for grid_id, *grid_args in used_grids.select(
            "grid_id", *BOUNDS_COLUMNS, "tile_size"
        ).collect()
    }
    return (
        TileStore.of(workspace)
        .save_merged(saved_stores.merge_entries(aligned_tiles), grids)
        .output.read()
    )


def query_imported_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = RELEVANCE_THRESHOLD,
    build: bool = True,
) -> DataFrame:
    """Import the dumps as one standard tile store per grid, and rank every saved area's topics in each store.

    Writes the outputs of `merge_tile_stores`, then `imported/<grid_id>/tiles` for each grid that has a keyword.
    The area jobs can query any `imported/<grid_id>`. With `build=False`, the dumps are not read.
    """
    workspace = Workspace(spark, out_dir)
    imported_grids = workspace.output("imported_grids")

    def get_store(grid_id: int) -> TileStore:
        return TileStore.of(Workspace(spark, workspace.path(f"imported/{grid_id}")))

    if build:
        merged_tiles = merge_tile_stores(spark, data_dir, workspace.root)
        grids = TileStore.of(workspace).merged_grids()
        non_empty_grid_ids = merged_tiles.select("grid_id").distinct()
        for (grid_id,) in non_empty_grid_ids.collect():
            weights = merged_tiles.filter(col("grid_id") == grid_id).select(
                *TILE_COLUMNS, "keyword", "weight"
            )
            get_store(grid_id).save_sorted(weights, grids[grid_id])
        imported_grids.replace(non_empty_grid_ids)

    stores = {
        grid_id: get_store(grid_id) for (grid_id,) in imported_grids.read().collect()
    }
    if not stores:
        return empty_dataframe(spark, StructType.fromDDL(_GRID_ANSWER))
    tile_dfs = (
        store.weights().withColumn("grid_id", lit(grid_id).cast("bigint"))
        for grid_id, store in stores.items()
    )
    grids = {grid_id: store.grid for grid_id, store in stores.items()}
    return query_grids(
        reduce(DataFrame.union, tile_dfs),
        grids,
        read_input(spark, data_dir, "areas"),
        threshold,
    )


def publish_tile_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY_FINE,
    cut: str = SECOND_DELIVERY_FROM,
    served: str | None = None,
) -> DataFrame:
    """List the keys to set or delete so that a key-value store can serve a new build without a full reload.

    The new build, `tiles`, covers all non-deleted posts. It is diffed against the store at `served` if given,
    or else against `served/tiles`, which is built from the posts received before `cut`. Writes `changed_tiles`
    and `changes`, which holds each key with its new value, or null if the key is to be deleted.
    """
    workspace = Workspace(spark, out_dir)
    points = normalize_posts(
        read_input(spark, data_dir, "posts"), "post_id", "received_at"
    )
    if served:
        old_store = TileStore(spark, served, grid)
    else:
        old_store = build_store(
            points.filter(col("received_at") < timestamp_literal(cut)),
            grid,
            Workspace(spark, workspace.path("served")),
        )
    if old_store.grid != grid:
        raise ValueError(
            f"the served store holds tiles of {old_store.grid}, not of {grid}"
        )
    deleted_ids = (
        read_input(spark, data_dir, "post_deletions").select("post_id").distinct()
    )
    new_store = build_store(
        lookup_join(points, deleted_ids, ["post_id"], "left_anti"), grid, workspace
    )

    changed_df = (
        workspace.output("changed_tiles")
        .replace(changed_tiles(old_store.weights(), new_store.weights(), grid))
        .read()
    )
    workspace.output("changes").replace(
        build_change_entries(changed_df, new_store.weights(), grid)
    )
    return changed_df.drop(*TILE_COLUMNS)


def merge_runs_into_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
) -> DataFrame:
    """Upsert the latest collection run into the store `tiles`, after backfilling any missing earlier runs.

    The store tracks merged runs, so the merge is idempotent: resubmitting the latest run, as a retry would, is a no-op.
    """
    store = TileStore.of(Workspace(spark, out_dir))
    points = read_input(spark, data_dir, "points")
    is_latest = col("run_no") == points.agg(F.max("run_no")).first()[0]
    for run_filter in (~is_latest, is_latest, is_latest):
        upkeep.merge_runs(store, points.filter(run_filter), grid)
    return store.output.read()


def retract_deleted_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
) -> DataFrame:
    """Retract deleted posts from the store `tiles`, after adding any post deliveries not yet loaded.

    The ledgers `held` and `retracted` prevent a delivery from being added or retracted twice.
    """
    workspace = Workspace(spark, out_dir)
    store = TileStore.of(workspace)
    added_ledger = workspace.output("held")
    upkeep.add_posts(store, added_ledger, read_input(spark, data_dir, "posts"), grid)
    upkeep.retract_posts(
        store,
        added_ledger,
        workspace.output("retracted"),
        read_input(spark, data_dir, "post_deletions"),
    )
    return store.output.read()


def daily_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    cut: str = SECOND_DELIVERY_FROM,
) -> DataFrame:
    """Maintain daily tile weights in `days`, updating earlier partitions with late-arriving posts.

    Posts are loaded in two batches, split by `received_at` at `cut`. The ledger `loaded` prevents double counting.
    """
    workspace = Workspace(spark, out_dir)
    daily_table = workspace.output("days", by="day")
    ledger = workspace.output("loaded")
    for batch in _split_posts_at_cutoff(spark, data_dir, cut):
        upkeep.upsert_daily_partitions(daily_table, ledger, batch, grid)
    return daily_table.read()


def query_area_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = TRENTINO,
    period: tuple[date, date] = SECOND_WEEK,
    grid: Grid = ITALY,
    build: bool = True,
) -> DataFrame:
    """Rank the topics in a bounding box over an inclusive date range, reading only the matching partitions of `days`.

    Unless `build=False`, any posts missing from the table are loaded first, as in `daily_tiles`.
    """
    workspace = Workspace(spark, out_dir)
    daily_table = workspace.output("days", by="day")
    if build:
        upkeep.upsert_daily_partitions(
            daily_table,
            workspace.output("loaded"),
            read_input(spark, data_dir, "posts"),
            grid,
        )
    return query_area(
        daily_table.read().filter(col("day").between(*period)),
        Grid(**daily_table.notes["grid"]),
        box,
    )


def place_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cut: str = SECOND_DELIVERY_FROM,
) -> DataFrame:
    """Maintain `places`: each place's latest name and centre, and whether it is specific enough to geolocate a post.

    Posts are upserted in two batches, split by `received_at` at `cut`. The ledger `counted` prevents double counting.
    """
    workspace = Workspace(spark, out_dir)
    places_table = workspace.output("places")
    ledger = workspace.output("counted")
    for batch in _split_posts_at_cutoff(spark, data_dir, cut):
        upkeep.upsert_places(places_table, ledger, batch)
    return places_table.read().drop("as_of")


def _read_dumped_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles_from_json(
        saved_stores.deduplicate_entries(read_input(spark, data_dir, "tile_store"))
    )


def _split_posts_at_cutoff(
    spark: SparkSession, data_dir: str, cut: str
) -> list[DataFrame]:
    posts = read_input(spark, data_dir, "posts")
    is_before_cutoff = col("received_at") < timestamp_literal(cut)
    return [posts.filter(is_before_cutoff), posts.filter(~is_before_cutoff)]
