"""Reports on how a collection run or a repair changed a point archive."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, zeroifnull

from geotopics.functions.numbers import is_finite, round_weight, sum_weights
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.grids import assign_tiles
from geotopics.operators.weights import summarize_topics


def summarize_tiles_after_run(
    points: DataFrame,
    weights: DataFrame,
    grid: Grid,
    run_no: int,
    previous_report: DataFrame | None = None,
) -> DataFrame:
    """Return each non-empty tile's `point_count`, `added_count` for this run, total weight and main topic.

    If `previous_report` is given, `points` must contain only the points added since that report.
    """
    counts = (
        assign_tiles(points, grid)
        .groupBy(*TILE_COLUMNS)
        .agg(
            count("*").alias("point_count"),
            count_if(col("run_no") == run_no).alias("added_count"),
        )
    )
    if previous_report is not None:
        counts = (
            counts.union(previous_report.select(*TILE_COLUMNS, "point_count", lit(0)))
            .groupBy(*TILE_COLUMNS)
            .agg(
                F.sum("point_count").alias("point_count"),
                F.sum("added_count").alias("added_count"),
            )
        )
    return counts.join(
        summarize_topics(weights, TILE_COLUMNS, "total_weight"), TILE_COLUMNS, "left"
    ).select(
        lit(run_no).cast("bigint").alias("run_no"),
        *counts.columns,
        "total_weight",
        "main_keyword",
        "main_weight"
    )


def summarize_repairs_by_file(
    files: DataFrame, points: DataFrame, damaged_lines: DataFrame
) -> DataFrame:
    """Return each file's `damaged_lines`, `intact_points`, `recovered_points` and `recovered_weight` (0 if none)."""
    recovered_weights = points.filter("recovered").select(
        "file_id", explode("topics.weight").alias("weight")
    )
    metric_inputs = (
        files.select("file_id"),
        damaged_lines.select("file_id", "line_no"),
        points.select("file_id", "recovered"),
        recovered_weights.filter(is_finite("weight")).withColumn(
            "weight", round_weight(col("weight"))
        ),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_inputs)
        .groupBy("file_id")
        .agg(
            count("line_no").alias("damaged_lines"),
            count_if(~col("recovered")).alias("intact_points"),
            count_if("recovered").alias("recovered_points"),
            zeroifnull(sum_weights()).alias("recovered_weight"),
        )
    )
