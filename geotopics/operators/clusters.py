"""Density-based clustering (DBSCAN) per keyword over the tiles of a fine grid ("spots" in column names).

Following Gan and Tao, "DBSCAN Revisited" (2015), tiles are grouped into blocks small enough that all tiles
in a block are neighbours. The tiles of a dense block are then core and connected without any distance
checks, so the cost scales with the number of tiles rather than the number of neighbouring pairs.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    inline,
    sequence,
    size,
    struct,
)

from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.grids import assign_tiles
from geotopics.operators.points import explode_keywords
from geotopics.plans.components import connected_components
from geotopics.plans.lineage import materialize

_BLOCK_KEYS = ["keyword", "bx", "by"]


def find_density_clusters(
    points: DataFrame,
    grid: Grid,
    radius: int,
    density_threshold: int = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return one row per keyword and cluster, identified by its lowest tile, with `spot_count` and `point_count`.

    A tile is core if more than `density_threshold` points within `radius` tiles of it contain the keyword.
    A cluster is a connected component of neighbouring core tiles.
    """
    block_size = math.isqrt(radius**2 // 2) + 1
    tiles = materialize(
        explode_keywords(assign_tiles(points, grid), *TILE_COLUMNS)
        .groupBy("keyword", *TILE_COLUMNS)
        .agg(count("*").alias("points"))
        .withColumns(
            {"bx": floor(col("ix") / block_size), "by": floor(col("iy") / block_size)}
        )
        .withColumn(
            "crowded",
            F.sum("points").over(Window.partitionBy(_BLOCK_KEYS)) > density_threshold,
        )
    )
    sparse_core_tiles = _with_neighbour_counts(
        tiles.filter(~col("crowded")), tiles, radius
    ).filter(col("near") > density_threshold)
    blocks = materialize(
        tiles.filter("crowded")
        .union(sparse_core_tiles.drop("near"))
        .groupBy(_BLOCK_KEYS)
        .agg(
            collect_list(struct(*TILE_COLUMNS)).alias("spots"),
            F.sum("points").alias("points"),
        )
        .withColumn("node", struct(*_BLOCK_KEYS))
    )
    components = connected_components(_find_block_edges(blocks, block_size, radius))
    clusters = (
        blocks.join(components, "node", "left")
        .groupBy("keyword", coalesce("root", "node"))
        .agg(
            F.min(array_min("spots")).alias("lowest"),
            F.sum(size("spots")).alias("spot_count"),
            F.sum("points").alias("point_count"),
        )
    )
    return clusters.select("keyword", "lowest.*", "spot_count", "point_count")


def _is_within_radius(tile: Column, other: Column, radius: int) -> Column:
    dx = tile["ix"] - other["ix"]
    dy = tile["iy"] - other["iy"]
    return dx * dx + dy * dy <= radius**2


def _with_neighbour_counts(
    sparse_tiles: DataFrame, tiles: DataFrame, radius: int
) -> DataFrame:
    """Add `near`, the number of points within `radius` of each sparse tile.

    Each sparse tile probes at most four cells, and each cell has few sparse tiles, which limits join fan-out.
    """

    def to_cell_index(index_col: str, offset: int = 0) -> Column:
        return floor((col(index_col) + offset) / (2 * radius + 1))

    probes = sparse_tiles.withColumn(
        "cx",
        explode(sequence(to_cell_index("ix", -radius), to_cell_index("ix", radius))),
    )
    probes = probes.withColumn(
        "cy",
        explode(sequence(to_cell_index("iy", -radius), to_cell_index("iy", radius))),
    )
    candidates = tiles.select(
        "keyword",
        to_cell_index("ix").alias("cx"),
        to_cell_index("iy").alias("cy"),
        struct(*TILE_COLUMNS, "points").alias("other"),
    )
    neighbours = probes.join(candidates, ["keyword", "cx", "cy"]).filter(
        _is_within_radius(struct(*TILE_COLUMNS), col("other"), radius)
    )
    return neighbours.groupBy(*sparse_tiles.columns).agg(
        F.sum("other.points").alias("near")
    )


def _find_block_edges(blocks: DataFrame, block_size: int, radius: int) -> DataFrame:
    """Return edges between blocks that have a pair of core tiles within `radius` of each other."""

    def min_distance(block_offset: int) -> int:
        return max(0, (abs(block_offset) - 1) * block_size + 1)

    offsets = range(-math.ceil(radius / block_size), math.ceil(radius / block_size) + 1)
    forward_offsets = [
        (dx, dy)
        for dx in offsets
        for dy in offsets
        if (dx, dy) > (0, 0)
        and math.hypot(min_distance(dx), min_distance(dy)) <= radius
    ]
    target_blocks = array(
        *(
            struct((col("bx") + dx).alias("bx"), (col("by") + dy).alias("by"))
            for dx, dy in forward_offsets
        )
    )
    probes = blocks.select(
        "keyword",
        inline(target_blocks),
        col("node").alias("a"),
        col("spots").alias("own"),
    )
    is_connected = exists(
        "own",
        lambda tile: exists(
            "spots", lambda other: _is_within_radius(tile, other, radius)
        ),
    )
    return (
        probes.join(blocks, _BLOCK_KEYS)
        .filter(is_connected)
        .select("a", col("node").alias("b"))
    )
