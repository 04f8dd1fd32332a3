"""Spatial distribution of keywords."""

import math
import sys
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    hypot,
    ln,
    pandas_udf,
    sequence,
    sort_array,
    struct,
)

from geotopics.functions.kernels import geometric_medians
from geotopics.functions.numbers import to_hundredths, sum_weights
from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import TILE_COLUMNS, Box, Grid
from geotopics.operators.contenders import keyword_bounds
from geotopics.operators.points import explode_keywords
from geotopics.operators.tiles import filter_relevant_keywords
from geotopics.operators.weights import keyword_weights, summarize_topics
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import materialize, materialize_with_metrics

# Width in radians of the log-polar bins used to aggregate positions. Binning underestimates the distance
# to the centre by at most 0.03%, which leaves enough margin to verify a centre within the tolerance.
_SECTOR = 2 * math.pi / 128
_MEDIAN_TOLERANCE = 0.0008
# Convergence usually takes two or three iterations. Failing to converge within this limit is an error.
_MOST_MEDIAN_PASSES = 40


def compute_keyword_footprints(weights: DataFrame) -> DataFrame:
    """Compute each relevant keyword's tile extent, its peak tile and the number of tiles where it ranks first."""
    peak_ix, peak_iy, peak_weight = _heaviest_tile()
    extents = weights.groupBy("keyword").agg(
        sum_weights().alias("total_weight"),
        count("*").alias("tile_count"),
        F.min("ix").alias("min_ix"),
        F.max("ix").alias("max_ix"),
        F.min("iy").alias("min_iy"),
        F.max("iy").alias("max_iy"),
        peak_ix.alias("peak_ix"),
        peak_iy.alias("peak_iy"),
        peak_weight.alias("peak_weight"),
    )
    main_topic_counts = (
        summarize_topics(weights, TILE_COLUMNS)
        .groupBy(col("main_keyword").alias("keyword"))
        .agg(count("*").alias("tiles_led"))
    )
    relevant_extents = extents.where(col("total_weight") > RELEVANCE_THRESHOLD)
    return relevant_extents.join(main_topic_counts, "keyword", "left").fillna(
        0, ["tiles_led"]
    )


def find_heaviest_windows(weights: DataFrame, grid: Grid, side: int) -> DataFrame:
    """Find each relevant keyword's highest-weight window of `side` by `side` tiles, identified by its lower-left tile.

    Sliding sums are computed one axis at a time on data partitioned by keyword. Windows are only compared
    if they reach the lower bound on the weight of a window containing the peak tile.
    """
    keyword_window = Window.partitionBy("keyword")
    cutoff = F.max(to_hundredths("weight")).over(keyword_window) + keyword_bounds()[
        "drag"
    ].over(keyword_window)
    windows = filter_relevant_keywords(weights).withColumn("bar", cutoff)
    for name, axis in (("ix", grid.x), ("iy", grid.y)):
        exploded = windows.withColumn(
            name, explode(sequence(col(name) - side + 1, col(name)))
        )
        windows = keyword_weights(
            exploded.where(col(name).between(0, axis.count - side)),
            ["keyword_total", "bar", *TILE_COLUMNS],
        )
    ix, iy, weight = _heaviest_tile()
    return (
        windows.where(to_hundredths("weight") >= col("bar"))
        .groupBy("keyword")
        .agg(
            ix.alias("ix"),
            iy.alias("iy"),
            weight.alias("weight"),
            (weight / F.max("keyword_total")).alias("share"),
        )
    )


def _heaviest_tile() -> tuple[Column, Column, Column]:
    """Return aggregates for `ix`, `iy` and `weight` of the highest-weight row, breaking ties by lowest tile index."""
    peak = F.min(struct((-col("weight")).alias("negated"), *TILE_COLUMNS))
    return peak["ix"], peak["iy"], -peak["negated"]


def compute_geometric_medians(
    points: DataFrame, box: Box, support_threshold: int = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Compute each frequent keyword's geometric median, with `mean_distance` guaranteed within 0.1% of the minimum.

    Each iteration bins a keyword's positions into a bounded number of cells, finer near the current centre,
    and computes the median of the cells. Binning can only reduce distances, so this also gives a lower bound.
    A keyword converges when its mean distance is within tolerance of that bound, or when an updated centre
    is within floating-point precision of its median, since no closer centre is representable.
    """
    positions = materialize(
        explode_keywords(points.where(box.contains()), "lng", "lat")
        .groupBy("keyword", col("lng").alias("x"), col("lat").alias("y"))
        .agg(count("*").alias("mass"))
    )
    centres = (
        positions.groupBy("keyword")
        .agg(
            F.sum("mass").alias("points"),
            _weighted_mean("x").alias("lng"),
            _weighted_mean("y").alias("lat"),
        )
        .where(col("points") > support_threshold)
        .drop("points")
    )
    converged_dfs = []
    within_tolerance = col("mean_distance") <= col("median.distance") * (
        1 + _MEDIAN_TOLERANCE
    )
    next_lng = col("lng") + col("median.x")
    next_lat = col("lat") + col("median.y")
    at_precision_limit = hypot(
        "median.x", "median.y"
    ) <= sys.float_info.epsilon * hypot("lng", "lat")
    for _ in range(_MOST_MEDIAN_PASSES):
        has_converged = (
            within_tolerance | at_precision_limit if converged_dfs else within_tolerance
        )
        estimates, metrics = materialize_with_metrics(
            _median_of_cells(positions, centres), open=count_if(~has_converged)
        )
        converged_dfs.append(
            estimates.where(has_converged).select(
                "keyword", "point_count", "lng", "lat", "mean_distance"
            )
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, converged_dfs)
        centres = estimates.where(~has_converged).select(
            "keyword", next_lng.alias("lng"), next_lat.alias("lat")
        )
    raise ArithmeticError(
        f"the centres of {metrics['open']} keywords could not be proven"
    )


def _median_of_cells(positions: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute each centre's exact `mean_distance` and the `median` of its binned positions, relative to the centre."""
    offsets = (
        lookup_join(positions, centres, ["keyword"])
        .withColumns({"x": col("x") - col("lng"), "y": col("y") - col("lat")})
        .withColumn("distance", hypot("x", "y"))
    )
    radial_bin = floor(ln("distance") / _SECTOR)
    angular_bin = floor(atan2("y", "x") / _SECTOR)
    cells = offsets.groupBy("keyword", "lng", "lat", radial_bin, angular_bin).agg(
        *(_weighted_mean(name).alias(name) for name in ("x", "y", "distance")),
        F.sum("mass").alias("mass"),
    )
    cells_by_keyword = cells.groupBy("keyword", "lng", "lat").agg(
        F.sum("mass").alias("point_count"),
        _weighted_mean("distance").alias("mean_distance"),
        sort_array(collect_list(struct("x", "y", "mass"))).alias("cells"),
    )
    median_udf = pandas_udf(geometric_medians, "x double, y double, distance double")
    return cells_by_keyword.withColumn(
        "median", median_udf("cells.x", "cells.y", "cells.mass")
    ).drop("cells")


def _weighted_mean(value_col: str) -> Column:
    return F.sum(col(value_col) * col("mass")) / F.sum("mass")
