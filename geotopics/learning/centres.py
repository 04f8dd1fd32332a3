"""K-means clustering of points into centres of activity.

Most iterations run on points pre-aggregated into small cells, whose count is limited by the bounding
box. Only the last one or two iterations, which refine the centres, scan the raw points.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
)

from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.grids import assign_tiles
from geotopics.plans.lineage import materialize_with_metrics

Centres = list[tuple[float, float]]

_CELL_DEGREES = 0.01
# The fit has converged when every centre is within this distance of the mean of its points.
_TOLERANCE_DEGREES = 0.005


def fit_centres(points: DataFrame, grid: Grid, seed: int = 0) -> Centres:
    """Fit at most `grid.tile_count` centres to the points in `grid`, with an error no worse than that of the tiles."""
    cells, metrics = materialize_with_metrics(
        assign_tiles(points, grid.resized(_CELL_DEGREES))
        .groupBy(*TILE_COLUMNS)
        .agg(
            avg("lng").alias("lng"), avg("lat").alias("lat"), count("*").alias("mass")
        ),
        count=count("*"),
    )
    if not metrics["count"]:
        return []
    candidates = [_compute_centroids(assign_tiles(cells, grid), TILE_COLUMNS)]
    if grid.tile_count > 1:
        kmeans = KMeans(
            k=grid.tile_count,
            weightCol="mass",
            maxIter=50,
            tol=_TOLERANCE_DEGREES / 2,
            seed=seed,
        )
        model = kmeans.fit(
            cells.select(array_to_vector(array("lng", "lat")).alias("features"), "mass")
        )
        candidates.append(
            sorted(tuple(centre.tolist()) for centre in model.clusterCenters())
        )
    centres = min(
        candidates, key=lambda candidate: _sum_squared_error(cells, candidate)
    )

    points_in_grid = points.filter(grid.contains()).withColumn("mass", lit(1))
    while True:
        new_centres = _compute_centroids(
            assign_centres(points_in_grid, centres), ["cluster_no"]
        )
        if (
            len(new_centres) == len(centres)
            and max(map(math.dist, new_centres, centres)) <= _TOLERANCE_DEGREES
        ):
            return centres
        centres = new_centres


def assign_centres(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the `cluster_no`, `centre_lng` and `centre_lat` of each point's nearest centre."""
    squared_distance_exprs = (
        f"(lng - {x!r}D) * (lng - {x!r}D) + (lat - {y!r}D) * (lat - {y!r}D)"
        for x, y in centres
    )
    with_distances = points.withColumn(
        "squares", array(*map(expr, squared_distance_exprs)).cast("array<double>")
    )
    assigned = with_distances.withColumn(
        "cluster_no", array_position("squares", array_min("squares")) - 1
    ).drop("squares")
    return assigned.withColumns(_centre_columns(centres))


def centres_to_dataframe(spark: SparkSession, centres: Centres) -> DataFrame:
    """Return a DataFrame with one row per centre."""
    return (
        spark.range(len(centres), numPartitions=1)
        .toDF("cluster_no")
        .withColumns(_centre_columns(centres))
    )


def _centre_columns(centres: Centres) -> dict[str, Column]:
    return {
        name: lit([centre[axis] for centre in centres]).cast("array<double>")[
            col("cluster_no")
        ]
        for axis, name in enumerate(("centre_lng", "centre_lat"))
    }


def _compute_centroids(points: DataFrame, keys: list[str]) -> Centres:
    """Collect the weighted centroid of each group, sorted by `keys`. There is at most one group per centre."""
    centroids = points.groupBy(keys).agg(
        *(F.sum(col(axis) * col("mass")) / F.sum("mass") for axis in ("lng", "lat"))
    )
    return [(lng, lat) for *_, lng, lat in sorted(centroids.collect())]


def _sum_squared_error(cells: DataFrame, centres: Centres) -> float:
    squared_distance = (col("lng") - col("centre_lng")) ** 2 + (
        col("lat") - col("centre_lat")
    ) ** 2
    return (
        assign_centres(cells, centres)
        .agg(F.sum(squared_distance * col("mass")))
        .first()[0]
    )
