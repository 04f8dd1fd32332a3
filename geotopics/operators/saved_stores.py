"""Query, audit and merge decoded entries from key-value tile store dumps."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    least,
    some,
    when,
)

from geotopics.functions.numbers import sum_weights, tile_key
from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import BOUNDS_COLUMNS, TILE_COLUMNS, Box, tile_bounds
from geotopics.operators.grid_tables import grid_axes, join_points_to_grids, row_axes
from geotopics.operators.weights import (
    keyword_weights,
    rank_topics,
    usable_topics,
    fill_empty_rankings,
)
from geotopics.plans.joins import lookup_join
from geotopics.plans.ranking import first_row_per_group


def deduplicate_entries(dump: DataFrame) -> DataFrame:
    """Deduplicate the entries of a dump, recording each entry's occurrence count in `copies`."""
    return dump.groupBy(*dump.columns).agg(count("*").alias("copies"))


def query_stores(
    tiles: DataFrame, box: Box, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Rank each store's topics for a bounding box. Tiles are filtered by their stored bounds, so no grid is needed."""
    intersects_box = (
        (col("x0") < box.x1)
        & (col("x1") > box.x0)
        & (col("y0") < box.y1)
        & (col("y1") > box.y0)
    )
    keys = ["store_id"]
    weights = keyword_weights(
        usable_topics(tiles.filter(col("readable") & intersects_box), keys), keys
    )
    return fill_empty_rankings(
        rank_topics(weights, keys, threshold), tiles.select(keys)
    )


def align_to_grids(tiles: DataFrame, grids: DataFrame) -> DataFrame:
    """Add each entry's grid indices `ix` and `iy`, which are valid only where `misfit` is null.

    Otherwise `misfit` is `unreadable`, `unknown_grid`, or `off_grid` if the bounds match no tile.
    """
    misfit_reason = (
        when(~col("readable"), "unreadable")
        .when(col("x").isNull(), "unknown_grid")
        .when(~col("fits"), "off_grid")
    )
    aligned = _with_grid_alignment(
        lookup_join(tiles, grid_axes(grids), ["grid_id"], "left")
    )
    return aligned.withColumn("misfit", misfit_reason).drop("x", "y", "fits")


def likeliest_grids(tiles: DataFrame, grids: DataFrame) -> DataFrame:
    """Count each store's `readable_tiles` and find the `grid_id` that matches the most (`fitting_tiles`).

    `was_noted` indicates whether the store declares that grid, and is also used as a tie-breaker.
    """
    corners = tiles.filter("readable").select(
        "store_id",
        col("grid_id").alias("noted"),
        *BOUNDS_COLUMNS,
        col("x0").alias("lng"),
        col("y0").alias("lat")
    )
    match_counts = (
        _with_grid_alignment(join_points_to_grids(corners, grids))
        .filter("fits")
        .groupBy("store_id", "grid_id")
        .agg(
            count("*").alias("fitting_tiles"),
            some(equal_null("noted", "grid_id")).alias("was_noted"),
        )
    )
    best_grids = first_row_per_group(
        match_counts,
        ["store_id"],
        [desc("fitting_tiles"), desc("was_noted"), "grid_id"],
    )
    return (
        tiles.groupBy("store_id")
        .agg(count_if("readable").alias("readable_tiles"))
        .join(best_grids, "store_id", "left")
    )


def _with_grid_alignment(tiles: DataFrame) -> DataFrame:
    """Add the indices of the joined grid's tile at each entry's corner, and whether their bounds match (`fits`)."""
    x, y = row_axes()
    bounds_match = reduce(
        operator.and_, (col(name) == edge for name, edge in tile_bounds(x, y).items())
    )
    indexed = tiles.withColumns({"ix": x.index(col("x0")), "iy": y.index(col("y0"))})
    return indexed.withColumn("fits", (least(*TILE_COLUMNS) >= 0) & bounds_match)


def audit_entries(aligned_entries: DataFrame) -> DataFrame:
    """Add a `status` column: the entry's `misfit` reason if set, otherwise `wrong_key`, `wrong_main` or `ok`."""
    main = col("main")
    is_main_valid = array_contains("topics", main) & (
        main["weight"] == array_max("topics.weight")
    )
    status = (
        when(col("misfit").isNotNull(), col("misfit"))
        .when(col("tile_key") != tile_key(col("x0"), col("y0")), "wrong_key")
        .when(is_main_valid, "ok")
        .otherwise("wrong_main")
    )
    return aligned_entries.withColumn("status", status)


def merge_entries(aligned_entries: DataFrame) -> DataFrame:
    """Sum `weight` per grid, tile and keyword across stores, counting the contributing stores in `store_count`."""
    topics = usable_topics(
        aligned_entries.filter(col("misfit").isNull()),
        ["grid_id", *TILE_COLUMNS, "store_id"],
    )
    return topics.groupBy("grid_id", *TILE_COLUMNS, "keyword").agg(
        sum_weights().alias("weight"), count_distinct("store_id").alias("store_count")
    )
