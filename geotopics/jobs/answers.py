"""Jobs that query topics by rectangle, radius, polygon zone or place.

In ranked results, rank 0 is the main topic and ranks from 1 list every keyword above the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geotopics.functions.topics import RELEVANCE_THRESHOLD, topic_rank_order
from geotopics.grid import TILE_COLUMNS, Box, Grid
from geotopics.operators import (
    area_reports,
    areas,
    grids,
    post_reports,
    requests,
    shapes,
)
from geotopics.operators.posts import (
    LOCATED_COLUMNS,
    to_points,
    with_location_and_texts,
)
from geotopics.operators.weights import (
    rank_topics,
    filter_relevant_topics,
    fill_empty_rankings,
)
from geotopics.plans.joins import repartition_if_small
from geotopics.plans.lineage import materialize
from geotopics.plans.ranking import top_n_per_group
from geotopics.presets import (
    COLLECTION_GEOFENCE,
    ITALY,
    ITALY_FINE,
    ITALY_HALF,
    ITALY_UNEVEN,
    TRENTINO,
)
from geotopics.sources import feed
from geotopics.sources.inputs import read_input
from geotopics.sources.outputs import Workspace
from geotopics.sources.tile_store import TileStore, build_store


def query_area(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    box: Box = TRENTINO,
    grid: Grid = ITALY,
    threshold: float = RELEVANCE_THRESHOLD,
    build: bool = True,
) -> DataFrame:
    """Rank the topics of one rectangle from the `tiles` store, building the store first if `build` is true."""
    store = _build_or_open_store(Workspace(spark, out_dir), data_dir, grid, build)
    return areas.query_area(store.weights(), store.grid, box, threshold)


def query_areas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    threshold: float = RELEVANCE_THRESHOLD,
    build: bool = True,
) -> DataFrame:
    """Rank the topics of every saved area from the `tiles` store.

    Writes one nested result per area to `answers`. Join on `span` to get the same topics as rows from `rankings`.
    """
    out = Workspace(spark, out_dir)
    results = _build_area_answers(
        out, _build_or_open_store(out, data_dir, grid, build), data_dir, threshold
    )
    out.output("answers").replace(results.nested())
    return results.ranked()


def export_area_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    build: bool = True,
) -> DataFrame:
    """Export each saved area's result as a JSON response that a web service can serve directly.

    Writes `responses` and `rankings`.
    """
    out = Workspace(spark, out_dir)
    results = _build_area_answers(
        out, _build_or_open_store(out, data_dir, grid, build), data_dir
    )
    return out.output("responses").replace(results.responses()).read()


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    build: bool = True,
) -> DataFrame:
    """Validate every logged request and answer it from the `tiles` store.

    Writes `rejected`, `answers` and `rankings`. Requests for the same tiles share one ranking;
    `span` is the join key between `answers` and `rankings`.
    """
    out = Workspace(spark, out_dir)
    store = _build_or_open_store(out, data_dir, grid, build)
    requests_df = materialize(
        requests.parse_distinct_requests(
            read_input(spark, data_dir, "request_log"), store.grid
        )
    )
    out.output("rejected").replace(requests.filter_rejected_requests(requests_df))
    rankings_output = out.output("rankings").replace(
        areas.rank_span_topics(store.weights(), requests_df, store.grid)
    )
    answers_df = requests.answer_requests(requests_df, rankings_output.read()).select(
        "request_id", "span", "status", "main_keyword", "main_weight", "listed"
    )
    return out.output("answers").replace(answers_df).read().drop("span")


def feed_to_area_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
    fence: Box = COLLECTION_GEOFENCE,
    build: bool = True,
) -> DataFrame:
    """Run the end-to-end pipeline: parse the raw feed into points, aggregate into tiles and query the saved areas.

    Writes `malformed`, `points`, `tiles`, `rankings` and `answers`. If `build` is false, only queries existing tiles.
    """
    out = Workspace(spark, out_dir)
    if build:
        lines_df = read_input(spark, data_dir, "feed_lines")
        is_malformed = col("kind") == "malformed"
        located_df = with_location_and_texts(
            feed.parse_lines(repartition_if_small(lines_df))
        ).select(*lines_df.columns, "kind", *LOCATED_COLUMNS)
        filtered_df = materialize(located_df.filter(is_malformed | fence.contains()))
        out.output("malformed").replace(
            filtered_df.filter(is_malformed).select(lines_df.columns)
        )
        build_store(
            out.output("points").replace(to_points(filtered_df, "line_id")).read(),
            grid,
            out,
        )
    results = _build_area_answers(out, TileStore.of(out), data_dir)
    out.output("answers").replace(results.nested())
    return results.summaries()


def snap_areas(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_UNEVEN
) -> DataFrame:
    """Return the tile-aligned bounding box that is actually queried for each saved area."""
    snapped_df = grids.snap_to_grid(read_input(spark, data_dir, "areas"), grid)
    return snapped_df.select("area_id", "west", "south", "east", "north", "tile_count")


def cover_tiles(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_FINE
) -> DataFrame:
    """List the tiles that intersect each saved area."""
    return grids.cover_tiles(read_input(spark, data_dir, "areas"), grid).select(
        "area_id", *TILE_COLUMNS
    )


def exact_area_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Grid = ITALY,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Rank each area's topics from the points within its exact bounds, without snapping to tiles."""
    areas_df = read_input(spark, data_dir, "areas")
    weights_df = shapes.rectangle_topic_weights(
        read_input(spark, data_dir, "points"), areas_df, grid, threshold
    ).dropna()
    return fill_empty_rankings(
        rank_topics(weights_df, ["area_id"], threshold), areas_df.select("area_id")
    )


def zone_topics(
    spark: SparkSession, data_dir: str, *, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Rank the topics inside each user-defined polygon zone."""
    zones_df = read_input(spark, data_dir, "zones")
    weights_df = shapes.zone_topic_weights(
        read_input(spark, data_dir, "points"), zones_df
    )
    return fill_empty_rankings(
        rank_topics(weights_df, ["zone_id"], threshold), zones_df.select("zone_id")
    )


def radius_topics(
    spark: SparkSession, data_dir: str, *, radius_km: float = 50, limit: int = 10
) -> DataFrame:
    """Return the top relevant topics within `radius_km` of each saved area's centre."""
    points_df = read_input(spark, data_dir, "points")
    areas_df = read_input(spark, data_dir, "areas")
    weights_df = shapes.circle_topic_weights(
        points_df, areas_df, radius_km, limit
    ).dropna()
    top_topics_df = top_n_per_group(
        filter_relevant_topics(weights_df), ["area_id"], topic_rank_order(), limit
    )
    return top_topics_df.select("area_id", "rank", "keyword", "weight")


def place_topics(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the top topics of each tagged place, computed from deduplicated posts."""
    return post_reports.top_place_topics(read_input(spark, data_dir, "posts"), limit)


def area_daily_topics(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY
) -> DataFrame:
    """Return the main topic and volume per saved area and day."""
    return area_reports.summarize_daily_topics(
        read_input(spark, data_dir, "posts"), read_input(spark, data_dir, "areas"), grid
    )


def area_distinctive_topics(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_HALF, limit: int = 10
) -> DataFrame:
    """Rank each area's topics by lift, favouring locally distinctive topics over globally popular ones."""
    points_df = read_input(spark, data_dir, "points")
    areas_df = read_input(spark, data_dir, "areas")
    return area_reports.rank_topics_by_lift(points_df, areas_df, grid, limit)


def author_vote_topics(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY, limit: int = 10
) -> DataFrame:
    """Rank each area's top topics by distinct author count, so that automated accounts cannot dominate."""
    posts_df = read_input(spark, data_dir, "posts")
    areas_df = read_input(spark, data_dir, "areas")
    return area_reports.rank_topics_by_authors(posts_df, areas_df, grid, limit)


def area_answer_error(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Grid = ITALY,
    tiles_per_degree: Sequence[int] = (1, 2, 10),
) -> DataFrame:
    """Measure the error of tile-based results against exact point-based results, to help choose a tile size."""
    points_df = read_input(spark, data_dir, "points")
    areas_df = read_input(spark, data_dir, "areas")
    return area_reports.compare_tiled_to_exact(
        points_df, areas_df, grid, tiles_per_degree
    )


def tile_demand(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_HALF
) -> DataFrame:
    """Compare each tile's request count with its point count."""
    requests_df = requests.parse_distinct_requests(
        read_input(spark, data_dir, "request_log"), grid
    )
    return requests.tile_demand(
        requests_df, read_input(spark, data_dir, "points"), grid
    )


def _build_or_open_store(
    out: Workspace, data_dir: str, grid: Grid, build: bool
) -> TileStore:
    return (
        build_store(read_input(out.spark, data_dir, "points"), grid, out)
        if build
        else TileStore.of(out, grid)
    )


def _build_area_answers(
    out: Workspace,
    store: TileStore,
    data_dir: str,
    threshold: float = RELEVANCE_THRESHOLD,
) -> areas.AreaQueryResults:
    areas_df = read_input(out.spark, data_dir, "areas")
    return areas.AreaQueryResults(
        store.weights(), store.grid, areas_df, threshold, out.output("rankings")
    )
