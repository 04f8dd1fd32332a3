"""Map layers derived from tile weights: zoom levels, smoothing, diversity, regions and tile similarity."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    pmod,
    sequence,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from geotopics.functions.kernels import compute_column_dot_products
from geotopics.functions.numbers import to_hundredths, sum_weights
from geotopics.functions.topics import topic_rank_order, main_topic_columns, main_topic
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.grids import explode_to_neighbours
from geotopics.operators.weights import keyword_weights, summarize_topics
from geotopics.plans.components import connected_components
from geotopics.plans.joins import LookupTable, lookup_join, spread
from geotopics.plans.lineage import materialize, materialize_with_metrics
from geotopics.plans.ranking import top_n_per_group

# Each matrix product handles at most two blocks of this many tiles, and about this many weights.
_TILES_PER_BLOCK = 1024
_WEIGHTS_PER_PRODUCT = 1_000_000


def build_zoom_levels(finest: DataFrame, levels: int, limit: int) -> DataFrame:
    """Compute the top keywords and `tile_weight` of every tile at each zoom `level`; the last level is `finest`."""
    keys = ["level", *TILE_COLUMNS]

    def explode_to_levels(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "level", explode(lit(list(range(levels))).cast("array<bigint>"))
        )
        scale_factor = F.pow(2, levels - 1 - col("level"))
        return exploded.withColumns(
            {name: floor(col(name) / scale_factor) for name in TILE_COLUMNS}
        )

    weights = keyword_weights(explode_to_levels(spread(finest, "keyword")), keys)
    finest_totals = finest.groupBy(*TILE_COLUMNS).agg(sum_weights().alias("weight"))
    totals = (
        explode_to_levels(finest_totals)
        .groupBy(keys)
        .agg(sum_weights().alias("tile_weight"))
    )
    top_topics = top_n_per_group(weights, keys, topic_rank_order(), limit).join(
        totals, keys
    )
    return top_topics.select(*keys, "rank", "keyword", "weight", "tile_weight")


def summarize_neighbourhoods(weights: DataFrame, grid: Grid) -> DataFrame:
    """Return the main topic and `total_weight` of each tile's 3x3 neighbourhood, with the tile's `own_keyword`."""
    neighbourhood_weights = (
        explode_to_neighbours(spread(weights, "keyword"), grid)
        .groupBy(*TILE_COLUMNS, "keyword")
        .agg(
            sum_weights().alias("weight"),
            F.max(when(col("is_own"), col("weight"))).alias("own_weight"),
        )
    )
    return neighbourhood_weights.groupBy(*TILE_COLUMNS).agg(
        *main_topic_columns(),
        sum_weights().alias("total_weight"),
        main_topic("own_weight")["keyword"].alias("own_keyword"),
    )


def compute_topic_diversity(weights: DataFrame) -> DataFrame:
    """Compute the two largest shares of each tile's positive weights, and the effective keyword count, exp(entropy)."""
    weight, total = col("weight"), col("total")
    positive_weights = weights.where(weight > 0)
    tile_stats = positive_weights.groupBy(*TILE_COLUMNS).agg(
        F.count("*").alias("keyword_count"),
        sum_weights().alias("total"),
        F.sum(weight * ln(weight)).alias("spread"),
    )
    top_two_weights = (
        top_n_per_group(positive_weights, TILE_COLUMNS, topic_rank_order(), 2)
        .groupBy(*TILE_COLUMNS)
        .agg(
            F.max(weight).alias("main"),
            F.max(when(col("rank") == 2, weight)).alias("runner_up"),
        )
    )
    effective_keywords = exp(ln(total) - col("spread") / total)
    return tile_stats.join(top_two_weights, TILE_COLUMNS).select(
        *TILE_COLUMNS,
        "keyword_count",
        (col("main") / total).alias("main_share"),
        (col("runner_up") / total).alias("runner_up_share"),
        least(greatest(effective_keywords, lit(1.0)), "keyword_count").alias(
            "effective_keywords"
        ),
    )


def find_topic_regions(weights: DataFrame, grid: Grid) -> DataFrame:
    """Assign each tile to a region: a connected component of edge-adjacent tiles with the same main keyword."""
    ix, iy = col("ix"), col("iy")
    tiles = materialize(
        summarize_topics(weights, TILE_COLUMNS).withColumn(
            "node", grid.tile_number(ix, iy)
        )
    )
    east_and_north = array(
        struct((ix + 1).alias("ix"), iy), struct(ix, (iy + 1).alias("iy"))
    )
    neighbours = tiles.select(
        col("node").alias("a"), "main_keyword", inline(east_and_north)
    )
    edges = neighbours.join(
        tiles.withColumnRenamed("node", "b"), [*TILE_COLUMNS, "main_keyword"]
    )

    members = tiles.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    region_stats = members.groupBy("root").agg(
        F.count("*").alias("region_tiles"),
        sum_weights("main_weight").alias("region_weight"),
    )
    region_columns = grid.tile_of(col("root"), prefix="region_")
    return lookup_join(members, region_stats, ["root"]).select(
        *TILE_COLUMNS, "main_keyword", *region_columns, "region_tiles", "region_weight"
    )


def find_similar_tiles(weights: DataFrame, grid: Grid, limit: int) -> DataFrame:
    """Find each tile's top matches by the exact cosine `similarity` of their positive keyword weights."""
    entries = weights.where(col("weight") > 0).select(
        col("keyword").cast("binary").alias("row"),
        grid.tile_number(col("ix"), col("iy")).alias("column"),
        to_hundredths("weight").alias("value"),
    )
    # A keyword that occurs in only one tile contributes to that tile's norm, but not to any dot product.
    is_shared = F.count("*").over(Window.partitionBy("row")) > 1
    entries, metrics = materialize_with_metrics(
        entries.withColumn("shared", is_shared), count=count_if("shared")
    )
    norms = LookupTable(
        entries.groupBy("column").agg(sqrt(F.sum(col("value") ** 2)).alias("norm"))
    )

    dot_products = _dot_products(
        entries.where("shared").drop("shared"), metrics["count"], grid
    )
    similarities = norms.join(dot_products, ["a"], names=["a", "norm_a"])
    similarities = norms.join(similarities, ["b"], names=["b", "norm_b"]).select(
        stack(lit(2), "a", "b", "b", "a").alias("tile", "other"),
        (col("dot") / (col("norm_a") * col("norm_b"))).alias("similarity"),
    )
    top_matches = top_n_per_group(
        similarities, ["tile"], [F.round("similarity", 6).desc(), "other"], limit
    )
    other_tile_columns = grid.tile_of(col("other"), prefix="other_")
    return top_matches.select(
        *grid.tile_of(col("tile")), "rank", *other_tile_columns, "similarity"
    )


def _dot_products(entries: DataFrame, count: int, grid: Grid) -> DataFrame:
    """Compute the `dot` product of tile pairs `a` < `b`, summed over shards of the vocabulary.

    A self-join on keyword would emit every tile pair for each keyword. Instead, each shard multiplies its
    own keyword-by-tile matrix, one pair of tile blocks at a time, and emits each tile pair only once.
    """

    def block_index(tile_column: str) -> Column:
        return floor(col(tile_column) / _TILES_PER_BLOCK)

    num_blocks = math.ceil(grid.tile_count / _TILES_PER_BLOCK)
    num_shards = max(1, math.ceil(count / _WEIGHTS_PER_PRODUCT))
    partition_keys = {
        "low": least(block_index("column"), "partner"),
        "high": greatest(block_index("column"), "partner"),
        "shard": pmod(xxhash64("row"), lit(num_shards)),
    }
    return (
        entries.withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(partition_keys)
        .repartitionByRange(num_shards * num_blocks, *partition_keys)
        .groupBy(*partition_keys)
        .applyInPandas(
            lambda key, matrix: compute_column_dot_products(matrix).assign(
                low=key[0], high=key[1]
            ),
            "a bigint, b bigint, dot double, low bigint, high bigint",
        )
        .where((block_index("a") == col("low")) & (block_index("b") == col("high")))
        .groupBy("a", "b")
        .agg(F.sum("dot").alias("dot"))
    )
