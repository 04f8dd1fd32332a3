"""Streaming queries that incrementally update all-time tiles and the area summaries derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.areas import join_tiles_to_spans, summarize_areas
from geotopics.operators.grids import (
    explode_span_tiles,
    tile_bounds,
    with_span,
    filter_tiles_by_range,
)
from geotopics.operators.tiles import tile_point_counts, tile_topic_weights
from geotopics.plans.joins import LookupTable, lookup_join
from geotopics.plans.lineage import materialize
from geotopics.sources.outputs import WriteStep, Workspace
from geotopics.sources.tile_store import TileStore
from geotopics.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger, start_stream


def refresh_tiles(
    points: DataFrame,
    grid: Grid,
    out: Workspace,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Add incoming points to the tile store `tiles`. The store is the query's only state."""
    store = TileStore.of(out)

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        store.add(tile_topic_weights(batch_df, grid), grid, step)

    return start_stream(points, process_batch, out, trigger)


def watch_areas(
    points: DataFrame,
    areas: DataFrame,
    grid: Grid,
    out: Workspace,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Add incoming points to `tiles`, and upsert summaries of the areas that overlap changed tiles into `answers`.

    Each micro-batch reads and aggregates only the stored tiles that those areas cover.
    """
    store = TileStore.of(out)
    answers = out.output("answers")
    area_spans = with_span(areas, grid)

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        store.add(tile_topic_weights(batch_df, grid), grid, step)
        affected_areas = area_spans
        if answers.exists:
            changed_spans = (
                join_tiles_to_spans(tile_point_counts(batch_df, grid), area_spans, grid)
                .select("span")
                .distinct()
            )
            affected_areas = lookup_join(
                area_spans, changed_spans, ["span"], "left_semi"
            )
        covered_tiles = LookupTable(
            explode_span_tiles(affected_areas.select("span").distinct(), grid)
            .select(TILE_COLUMNS)
            .distinct(),
            **tile_bounds()
        )
        weights = covered_tiles.join(
            filter_tiles_by_range(store.weights(), covered_tiles.measured),
            TILE_COLUMNS,
            "left_semi",
        )
        summaries = summarize_areas(materialize(weights), grid, affected_areas)
        if answers.exists:
            summaries = summaries.union(
                answers.read().join(affected_areas, "area_id", "left_anti")
            )
        answers.replace(summaries, step)

    return start_stream(points, process_batch, out, trigger)
