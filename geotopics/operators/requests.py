"""Logged requests for rectangles, of the form `/?x0=10&y0=45&x1=12&y1=47`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from geotopics.functions.numbers import is_finite
from geotopics.functions.urls import parse_decimal_parameter, extract_url_path
from geotopics.grid import BOUNDS_COLUMNS, TILE_COLUMNS, Grid
from geotopics.operators.grids import all_tiles, explode_span_tiles, with_span
from geotopics.operators.tiles import tile_point_counts
from geotopics.operators.weights import summarize_rankings
from geotopics.plans.joins import lookup_join, spread
from geotopics.plans.lineage import prevent_filter_pushdown


def parse_requests(request_log: DataFrame, grid: Grid) -> DataFrame:
    """Parse each `url` into bounds, a `span` and a `fault` (`not_found`, `bad_request` or null)."""
    url = col("url")
    is_root_path = extract_url_path(url).eqNullSafe("/")
    bounds = {
        name: when(is_root_path, parse_decimal_parameter(url, name))
        for name in BOUNDS_COLUMNS
    }
    error_reason = when(~is_root_path, "not_found").when(
        ~is_finite(*BOUNDS_COLUMNS), "bad_request"
    )
    return with_span(
        prevent_filter_pushdown(
            request_log.withColumns(bounds), *BOUNDS_COLUMNS
        ).withColumn("fault", error_reason),
        grid,
    )


def parse_distinct_requests(request_log: DataFrame, grid: Grid) -> DataFrame:
    """Deduplicate the request log, then apply `parse_requests`."""
    return parse_requests(request_log.distinct(), grid)


def filter_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid parsed requests, with their original log columns and `fault`."""
    return requests.filter(col("fault").isNotNull()).drop("span", *BOUNDS_COLUMNS)


def answer_requests(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add `status`, `main_keyword`, `main_weight` and `listed` from the ranked topics of each `span`."""
    status = coalesce("fault", when(col("listed").isNull(), "empty").otherwise("ok"))
    return lookup_join(
        requests, summarize_rankings(rankings, ["span"]), ["span"], "left"
    ).withColumn("status", status)


def tile_demand(requests: DataFrame, points: DataFrame, grid: Grid) -> DataFrame:
    """Compute every tile's `request_count`, `caller_count` and `point_count`.

    Requests are pre-aggregated by caller and span before being exploded to tiles, and the
    exploded rows remain partitioned by caller.
    """
    request_counts = requests.groupBy("span", "caller_id").agg(
        count("*").alias("requests")
    )
    demand = (
        explode_span_tiles(spread(request_counts, "caller_id"), grid)
        .groupBy(*TILE_COLUMNS)
        .agg(
            F.sum("requests").alias("request_count"),
            count_distinct("caller_id").alias("caller_count"),
        )
    )
    tiles = all_tiles(points.sparkSession, grid)
    return (
        tiles.join(demand, TILE_COLUMNS, "left")
        .join(tile_point_counts(points, grid), TILE_COLUMNS, "left")
        .fillna(0)
    )
