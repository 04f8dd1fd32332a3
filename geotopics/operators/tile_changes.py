"""Diff two builds of a grid to produce upserts and deletes for a key-value store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, isnull, when

from geotopics.functions.numbers import tile_key
from geotopics.functions.topics import main_topic
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.tiles import with_tile_bounds
from geotopics.plans.joins import lookup_join
from geotopics.sources.tile_json import tiles_to_json


def changed_tiles(
    old_weights: DataFrame, new_weights: DataFrame, grid: Grid
) -> DataFrame:
    """Return the tiles whose keywords or weights differ between two builds, with their `tile_key` and `action`.

    The action is `add`, `delete` or `replace`. Each row also has the counts of added, removed and
    changed keywords, and the main keyword of each build. The builds are joined on tile and keyword,
    so the comparison of a hot tile is distributed across tasks.
    """
    before, after = col("before"), col("after")
    joined = old_weights.withColumnRenamed("weight", "before").join(
        new_weights.withColumnRenamed("weight", "after"),
        [*TILE_COLUMNS, "keyword"],
        "full",
    )
    measures = {
        "keywords_added": count_if(before.isNull()),
        "keywords_removed": count_if(after.isNull()),
        "keywords_changed": count_if(before != after),
        "old_main": main_topic("before")["keyword"],
        "new_main": main_topic("after")["keyword"],
    }
    tile_diffs = joined.groupBy(*TILE_COLUMNS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    changes = tile_diffs.filter(
        greatest("keywords_added", "keywords_removed", "keywords_changed") > 0
    )
    action = (
        when(isnull("old_main"), "add")
        .when(isnull("new_main"), "delete")
        .otherwise("replace")
    )
    key = tile_key(col("x0"), col("y0"))
    return with_tile_bounds(changes, grid).select(
        *TILE_COLUMNS, key.alias("tile_key"), action.alias("action"), *measures
    )


def build_change_entries(
    changes: DataFrame, new_weights: DataFrame, grid: Grid
) -> DataFrame:
    """Return each changed `tile_key` with its `action` and full new `tile_json`, which is null for a deletion.

    Unchanged tiles are filtered out before sorting and serialization.
    """
    changed_weights = lookup_join(
        new_weights,
        changes.select(*TILE_COLUMNS),
        TILE_COLUMNS,
        "left_semi",
        max_rows=grid.tile_count,
    )
    return changes.join(
        tiles_to_json(changed_weights, grid), "tile_key", "left"
    ).select("tile_key", "action", "tile_json")
