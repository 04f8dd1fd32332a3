"""Rectangular area queries over tile weights."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    nullif,
    sequence,
)

from geotopics.functions.kernels import span_leaders
from geotopics.functions.numbers import to_hundredths, sum_weights
from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import TILE_COLUMNS, Box, Grid
from geotopics.operators.contenders import contends, mark_candidates
from geotopics.operators.grids import (
    encode_span,
    decode_span,
    filter_tiles_by_box,
    with_span,
)
from geotopics.operators.weights import (
    to_response_json,
    keyword_weights,
    nest_rankings,
    rank_shortlist,
    rank_topics,
    summarize_topics,
    summarize_rankings,
    fill_empty_rankings,
)
from geotopics.plans.joins import block_count, lookup_join, spread, with_hash_block
from geotopics.plans.lineage import materialize_with_metrics, materialize_as_table
from geotopics.sources.outputs import Output

# Spans are joined to tiles on blocks of tiles. A span has at most this many blocks per axis at any grid resolution.
_BLOCKS_PER_AXIS = 32
# Sentinel span that `AreaQueryResults` assigns to rectangles that intersect no tile.
_NOWHERE = -1
_COUNTS_PER_BLOCK = 500_000


def in_span(ix: Column, iy: Column) -> Column:
    """Check whether a tile lies within the span bounds that `join_tiles_to_spans` adds to a row."""
    return ix.between(col("ix0"), col("ix1")) & iy.between(col("iy0"), col("iy1"))


def join_tiles_to_spans(
    tiles: DataFrame, areas: DataFrame, grid: Grid, *by: str
) -> DataFrame:
    """Join tile rows to each distinct `span` in `areas` that covers them, with `by` as additional join keys."""
    block_size = math.ceil(max(grid.x.count, grid.y.count) / _BLOCKS_PER_AXIS)

    def to_block_index(index_col: str) -> Column:
        return floor(col(index_col) / block_size)

    span_blocks = (
        areas.select("span", *by)
        .distinct()
        .withColumn("span", nullif("span", lit(_NOWHERE)))
        .withColumns(decode_span(grid))
        .withColumn(
            "block_x", explode(sequence(to_block_index("ix0"), to_block_index("ix1")))
        )
        .withColumn(
            "block_y", explode(sequence(to_block_index("iy0"), to_block_index("iy1")))
        )
        .withColumn("block", col("block_x") * _BLOCKS_PER_AXIS + col("block_y"))
        .drop("block_x", "block_y")
    )
    tiles_with_block = tiles.withColumn(
        "block", to_block_index("ix") * _BLOCKS_PER_AXIS + to_block_index("iy")
    )
    # On an axis of n tiles, the lengths of all possible spans sum to C(n + 2, 3).
    max_rows = (
        None if by else math.comb(grid.x.count + 2, 3) * math.comb(grid.y.count + 2, 3)
    )
    joined = lookup_join(
        tiles_with_block, span_blocks, ["block", *by], max_rows=max_rows
    )
    return joined.filter(in_span(col("ix"), col("iy"))).drop("block")


def span_topic_weights(
    weights: DataFrame,
    areas: DataFrame,
    grid: Grid,
    *by: str,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Sum `weight` per `span` and `keyword`. Sums are exact for the main topic and all topics above the threshold.

    Other keywords may be omitted. Rows are partitioned by keyword before the join to spans, which
    distributes hot tiles and keeps overlapping rectangles from increasing the number of shuffled rows.
    """
    candidates = mark_candidates(
        weights, threshold, *by, max_bars=None if by else grid.tile_count
    ).filter("contends")
    span_weights = (
        join_tiles_to_spans(candidates, areas, grid, *by)
        .groupBy("span", *by, "keyword")
        .agg(sum_weights().alias("weight"), F.max("bar").alias("bar"))
    )
    return span_weights.filter(contends(to_hundredths("weight"), threshold)).drop("bar")


def span_main_topics(
    counts: DataFrame, areas: DataFrame, grid: Grid, *by: str
) -> DataFrame:
    """Return `main_keyword` and `main_weight` per `span` and `by` group. The tile weights must be counts.

    Keywords are hashed into blocks and the spans are replicated to every block. Each block sums its keywords
    per span and emits only the top one, which avoids a row per span and keyword however many spans there are.
    """
    max_group_size = counts.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    num_blocks = block_count(counts.sparkSession, max_group_size, _COUNTS_PER_BLOCK)
    tiles = with_hash_block(
        counts.select(*by, *TILE_COLUMNS, "keyword", "weight"), "keyword", num_blocks
    )
    spans = areas.select("span", *by).dropna().distinct().withColumns(decode_span(grid))
    spans = spans.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    schema = ", ".join(
        [*map(" ".join, spans.dtypes), "keyword string", "weight double"]
    )
    top_per_block = (
        spans.groupBy(*by, "block")
        .cogroup(tiles.groupBy(*by, "block"))
        .applyInArrow(span_leaders, schema)
    )
    return summarize_topics(top_per_block, ["span", *by])


def rank_span_topics(
    weights: DataFrame,
    areas: DataFrame,
    grid: Grid,
    threshold: float = RELEVANCE_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank topics per `span` and `by` group; see `rank_topics`. A group without topics has a null topic at rank 0."""
    spans = areas.select("span", *by).dropna().distinct()
    candidates = span_topic_weights(weights, spans, grid, *by, threshold=threshold)
    shortlist, metrics = materialize_with_metrics(
        candidates.unionByName(spans, allowMissingColumns=True), count=count("*")
    )
    return rank_shortlist(shortlist, ["span", *by], threshold, metrics["count"])


def expand_spans_to_areas(span_results: DataFrame, areas: DataFrame) -> DataFrame:
    """Replicate the result rows of each `span` for every `area_id` with that span."""
    area_spans = areas.filter(col("span").isNotNull()).select("span", "area_id")
    area_results = lookup_join(
        spread(span_results, *span_results.columns), area_spans, ["span"]
    )
    return area_results.select("area_id", *span_results.drop("span").columns)


def query_area(
    weights: DataFrame, grid: Grid, box: Box, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Return the ranked topics of one rectangle as (`rank`, `keyword`, `weight`) rows; see `rank_topics`."""
    ranked = rank_topics(
        keyword_weights(filter_tiles_by_box(weights, grid, box), []), [], threshold
    )
    return fill_empty_rankings(ranked, weights.sparkSession.range(1).select())


def query_grids(
    weights: DataFrame,
    grids: Mapping[int, Grid],
    areas: DataFrame,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Rank the topics of every rectangle on one or more grids, identified in `weights` by `grid_id`.

    Spans are encoded on a common grid with the maximum column and row counts of all grids. A single plan
    then covers every grid, so the number of shuffles does not grow with the number of grids.
    """
    common_grid = Grid(
        0,
        0,
        max(grid.x.count for grid in grids.values()),
        max(grid.y.count for grid in grids.values()),
        1,
    )

    def compute_spans(grid_id: int, grid: Grid) -> DataFrame:
        span = coalesce(
            encode_span(common_grid, **decode_span(grid)), lit(_NOWHERE)
        ).alias("span")
        return with_span(areas, grid).select(
            lit(grid_id).cast("bigint").alias("grid_id"), "area_id", span
        )

    area_spans = materialize_as_table(
        reduce(DataFrame.union, map(compute_spans, grids, grids.values()))
    )
    rankings = materialize_as_table(
        rank_span_topics(weights, area_spans, common_grid, threshold, by=["grid_id"])
    )
    return area_spans.join(rankings, ["grid_id", "span"]).drop("span")


class AreaQueryResults:
    """Query results for a table of rectangles. Each span is ranked once, and its areas share the ranking."""

    def __init__(
        self,
        weights: DataFrame,
        grid: Grid,
        areas: DataFrame,
        threshold: float = RELEVANCE_THRESHOLD,
        rankings_output: Output | None = None,
    ) -> None:
        """Rank each span's topics. Write the rows to `rankings_output`, if given, so readers can avoid large records."""
        self._weights, self._grid = weights, grid
        self._areas = (
            with_span(areas, grid).select("area_id", "span").fillna(_NOWHERE, ["span"])
        )
        ranked = rank_span_topics(weights, self._areas, grid, threshold)
        self._rankings = (
            rankings_output.replace(ranked).read()
            if rankings_output
            else materialize_as_table(ranked)
        )

    def ranked(self) -> DataFrame:
        """Return (`area_id`, `rank`, `keyword`, `weight`) rows; see `rank_topics`. Every area has a rank 0 row."""
        return self._for_all_areas(self._rankings).drop("span")

    def nested(self) -> DataFrame:
        """Return one record per area with its `span`, `main` and `topics`; see `nest_rankings`."""
        return self._for_all_areas(nest_rankings(self._rankings, ["span"]))

    def responses(self) -> DataFrame:
        """Return one JSON `response` per `area_id`; see `to_response_json`."""
        return self._for_all_areas(
            nest_rankings(self._rankings, ["span"]).select("span", to_response_json())
        ).drop("span")

    def summaries(self) -> DataFrame:
        """Return each area's main topic, `listed` topic count and `total_weight` (null if it has no topics)."""
        totals = span_totals(self._weights, self._areas, self._grid)
        main_topics = summarize_rankings(self._rankings, ["span"])
        return self._for_all_areas(main_topics.join(totals, "span", "left")).drop(
            "span"
        )

    def _for_all_areas(self, span_results: DataFrame) -> DataFrame:
        """Join per-span results to their areas.

        Spark broadcasts whichever side is small. Otherwise, adaptive execution splits skewed spans on both sides.
        """
        return self._areas.join(span_results, "span").select(
            "area_id", *span_results.columns
        )


def summarize_areas(weights: DataFrame, grid: Grid, areas: DataFrame) -> DataFrame:
    """Return each rectangle's main topic and `listed` topic count without ranking (null if it has no topics)."""
    area_spans = with_span(areas, grid).select("area_id", "span")
    summaries = summarize_topics(
        span_topic_weights(weights, area_spans, grid), ["span"], "listed"
    )
    return lookup_join(area_spans, summaries, ["span"], "left").drop("span")


def span_totals(weights: DataFrame, areas: DataFrame, grid: Grid) -> DataFrame:
    """Return the `total_weight` of each `span` that has at least one topic."""
    tile_totals = weights.groupBy(*TILE_COLUMNS).agg(sum_weights().alias("weight"))
    return (
        join_tiles_to_spans(tile_totals, areas, grid)
        .groupBy("span")
        .agg(sum_weights().alias("total_weight"))
    )
