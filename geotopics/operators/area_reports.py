"""Reports on saved areas: daily topics, topic lift, distinct authors and tiling accuracy."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    desc,
    exists,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from geotopics.functions.numbers import to_hundredths, sum_weights
from geotopics.functions.times import to_day
from geotopics.functions.topics import (
    RELEVANCE_THRESHOLD,
    topic_rank_order,
    main_topic_columns,
)
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.areas import (
    expand_spans_to_areas,
    in_span,
    join_tiles_to_spans,
    span_totals,
)
from geotopics.operators.contenders import (
    MAIN_TOPIC_ONLY,
    compute_tile_cutoffs,
    keyword_bounds,
    mark_candidates,
    pool_non_candidates_for_areas,
)
from geotopics.operators.grids import assign_tiles, with_span
from geotopics.operators.posts import (
    count_occurrences_and_points,
    count_keyword_occurrences,
    assign_posts_to_tiles,
)
from geotopics.operators.shapes import rectangle_topic_weights
from geotopics.operators.tiles import filter_relevant_keywords, tile_topic_weights
from geotopics.operators.weights import (
    keyword_weights,
    filter_relevant_topics,
    summarize_topics,
    usable_topics,
)
from geotopics.plans.joins import lookup_join, spread
from geotopics.plans.lineage import materialize, materialize_with_metrics
from geotopics.plans.ranking import top_n_per_group


def summarize_daily_topics(posts: DataFrame, areas: DataFrame, grid: Grid) -> DataFrame:
    """Return each area's main topic, `point_count` and `total_weight` for every `day` on which it has points."""
    area_spans = with_span(areas, grid)
    tile_counts = count_occurrences_and_points(
        assign_posts_to_tiles(posts, grid).withColumn("day", to_day("created_at")),
        ["day", *TILE_COLUMNS],
    )
    weights = (
        join_tiles_to_spans(_pool_non_candidates(tile_counts, "day"), area_spans, grid)
        .groupBy("span", "day", "keyword")
        .agg(F.sum("weight").alias("weight"), F.sum("points").alias("points"))
    )
    daily_summaries = weights.groupBy("span", "day").agg(
        *main_topic_columns(),
        F.sum("points").alias("point_count"),
        F.sum("weight").alias("total_weight")
    )
    return expand_spans_to_areas(daily_summaries, area_spans)


def _pool_non_candidates(
    weights: DataFrame, *by: str, max_bars: int | None = None
) -> DataFrame:
    """Null out keywords that cannot be an area's main topic. They still count towards totals, as a single group."""
    marked = mark_candidates(
        materialize(weights), MAIN_TOPIC_ONLY, *by, max_bars=max_bars
    )
    return marked.withColumn("keyword", when(col("contends"), col("keyword")))


def rank_topics_by_lift(
    points: DataFrame, areas: DataFrame, grid: Grid, limit: int
) -> DataFrame:
    """Return each area's top relevant keywords by `lift`: their share in the area divided by their global share.

    Only positive weights are included. Within an area, ranking by lift is equivalent to ranking by the
    fraction of a keyword's total that falls in the area, so area totals are needed only for the top rows.
    """
    area_spans = with_span(areas, grid)
    positive_topics = usable_topics(assign_tiles(points, grid), TILE_COLUMNS).filter(
        col("weight") > 0
    )
    tiles, metrics = materialize_with_metrics(
        keyword_weights(positive_topics, TILE_COLUMNS), total=sum_weights()
    )

    weights = keyword_weights(
        join_tiles_to_spans(filter_relevant_keywords(tiles), area_spans, grid),
        ["span", "keyword_total"],
    )
    lift_order = [
        digits.desc()
        for digits in _fraction_digits(
            to_hundredths("weight"), to_hundredths("keyword_total")
        )
    ]
    top_topics = top_n_per_group(
        filter_relevant_topics(weights),
        ["span"],
        [*lift_order, *topic_rank_order()],
        limit,
    )

    totals = span_totals(tiles, area_spans, grid)
    lift = (col("weight") / col("total_weight")) / (
        col("keyword_total") / lit(metrics["total"])
    )
    with_lift = top_topics.join(totals, "span").select(
        "span", "rank", "keyword", "weight", lift.alias("lift")
    )
    return expand_spans_to_areas(with_lift, area_spans)


def _fraction_digits(numerator: Column, denominator: Column) -> list[Column]:
    """Return a fraction's first 36 decimal places as two sort keys, enough to order distinct fractions exactly."""
    scale = lit(10**18).cast("decimal(19,0)")
    scaled = numerator.cast("decimal(18,0)") * scale
    denominator = denominator.cast("decimal(18,0)")
    return [
        call_function("div", scaled, denominator),
        call_function("div", scaled % denominator * scale, denominator),
    ]


def rank_topics_by_authors(
    posts: DataFrame, areas: DataFrame, grid: Grid, limit: int
) -> DataFrame:
    """Return each area's top keywords by distinct `authors`, where that count exceeds the relevance threshold.

    An author is counted only at the first of their tiles in the area. This turns a distinct count into
    a sum, so authors with the same tiles can be pre-aggregated before the join fans out to the areas.
    """
    area_spans = with_span(areas, grid)
    preceding_window = (
        Window.partitionBy("keyword", "user_id")
        .orderBy(*TILE_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cohorts = (
        count_keyword_occurrences(
            assign_posts_to_tiles(posts, grid), [*TILE_COLUMNS, "user_id"]
        )
        .withColumn(
            "earlier_tiles", collect_list(struct(*TILE_COLUMNS)).over(preceding_window)
        )
        .groupBy("keyword", *TILE_COLUMNS, "earlier_tiles")
        .agg(count("*").alias("authors"), F.sum("weight").alias("weight"))
    )
    already_counted = exists(
        "earlier_tiles", lambda tile: in_span(tile["ix"], tile["iy"])
    )
    author_counts = (
        join_tiles_to_spans(
            spread(cohorts, "keyword", "earlier_tiles"), area_spans, grid
        )
        .groupBy("span", "keyword")
        .agg(
            F.sum(when(~already_counted, col("authors"))).alias("authors"),
            F.sum("weight").alias("weight"),
        )
        .filter(col("authors") > RELEVANCE_THRESHOLD)
    )
    top_topics = top_n_per_group(
        author_counts, ["span"], [desc("authors"), "keyword"], limit
    )
    return expand_spans_to_areas(
        top_topics.select("span", "rank", "keyword", "authors", "weight"), area_spans
    )


def compare_tiled_to_exact(
    points: DataFrame, areas: DataFrame, grid: Grid, tiles_per_degree: Sequence[int]
) -> DataFrame:
    """Compare each area's whole-tile total weight and main keyword at each resolution to the exact point-level values.

    Every tile is a union of tiles of the finest grid, so long-tail keywords are pooled once, on that grid.
    """
    finest_resolution = math.lcm(*tiles_per_degree)
    finest_grid = grid.resized(1 / finest_resolution)
    pooled = _pool_non_candidates(
        tile_topic_weights(points, finest_grid), max_bars=finest_grid.tile_count
    )
    finest_weights = materialize(keyword_weights(pooled, TILE_COLUMNS))

    def summarize_at_resolution(resolution: int) -> DataFrame:
        resized_grid = grid.resized(1 / resolution)
        coarsened = finest_weights.withColumns(
            {
                name: floor(col(name) / (finest_resolution // resolution))
                for name in TILE_COLUMNS
            }
        )
        area_spans = with_span(areas, resized_grid)
        tiles = _pool_for_spans(
            keyword_weights(spread(coarsened, "keyword"), TILE_COLUMNS),
            area_spans,
            resized_grid,
        )
        summaries = summarize_topics(
            keyword_weights(
                join_tiles_to_spans(tiles, area_spans, resized_grid), ["span"]
            ),
            ["span"],
            "total_weight",
        )
        return lookup_join(area_spans, summaries, ["span"], "left").select(
            "area_id",
            lit(resolution).cast("bigint").alias("tiles_per_degree"),
            col("total_weight").alias("tile_weight"),
            col("main_keyword").alias("tile_main"),
        )

    exact = summarize_topics(
        rectangle_topic_weights(points, areas, grid, MAIN_TOPIC_ONLY),
        ["area_id"],
        "total_weight",
    ).select(
        "area_id",
        col("total_weight").alias("exact_weight"),
        col("main_keyword").alias("exact_main"),
    )
    comparison = reduce(
        DataFrame.union, map(summarize_at_resolution, tiles_per_degree)
    ).join(exact, "area_id", "left")
    return comparison.fillna(0, ["tile_weight", "exact_weight"]).select(
        "area_id",
        "tiles_per_degree",
        "tile_weight",
        "exact_weight",
        "tile_main",
        "exact_main",
        col("tile_main").eqNullSafe(col("exact_main")).alias("same_main"),
    )


def _pool_for_spans(weights: DataFrame, areas: DataFrame, grid: Grid) -> DataFrame:
    """Apply `pool_non_candidates_for_areas` using the highest cutoff (`bar`) in each span.

    Rows that are already pooled have null bounds and do not contribute to the cutoff.
    """
    keyword_window = Window.partitionBy("keyword")
    has_keyword = isnotnull("keyword")
    bounds = {
        name: when(has_keyword, total.over(keyword_window))
        for name, total in keyword_bounds().items()
    }
    with_bounds = materialize(weights.withColumns(bounds))
    span_cutoffs = join_tiles_to_spans(
        compute_tile_cutoffs(with_bounds, TILE_COLUMNS), areas, grid
    )
    span_cutoffs = span_cutoffs.withColumn(
        "bar", F.max("bar").over(Window.partitionBy("span"))
    )
    return materialize(
        spread(
            pool_non_candidates_for_areas(
                with_bounds, span_cutoffs, MAIN_TOPIC_ONLY, grid.tile_count
            ),
            "keyword",
        )
    )
