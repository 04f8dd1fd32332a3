"""Serialize and deserialize tiles as key-value store entries.

The key is the lower left corner, as in `9.0X36.0`, and the value is
`{"coords": [[x0, y0], [x1, y1]], "topics": [[keyword, weight], ...], "main": [keyword, weight]}`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    forall,
    format_string,
    get,
    isnotnull,
    lit,
    min_by,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from geotopics.functions.numbers import tile_key
from geotopics.functions.topics import as_pair
from geotopics.grid import BOUNDS_COLUMNS, TILE_COLUMNS, Grid
from geotopics.operators.tiles import (
    collect_in_chunk_order,
    chunk_tile_topics,
    with_tile_bounds,
)
from geotopics.plans.lineage import prevent_filter_pushdown
from geotopics.sources.strict_json import is_number, is_string, with_parsed_json

_TILE_VALUE_SCHEMA = (
    "coords array<array<double>>, topics array<array<variant>>, main variant"
)
_DECODED_COLUMNS = ["readable", *BOUNDS_COLUMNS, "topics", "main"]


def tiles_to_json(weights: DataFrame, grid: Grid) -> DataFrame:
    """Serialize each non-empty tile to one entry (`tile_key`, `tile_json`, `keyword_count`).

    Each chunk of a tile is serialized separately, and only the resulting strings are concatenated.
    """
    pairs_json = regexp_replace(to_json(transform("topics", as_pair)), r"^\[|\]\z", "")
    tiles = (
        chunk_tile_topics(weights)
        .groupBy(*TILE_COLUMNS)
        .agg(
            concat_ws(",", collect_in_chunk_order(pairs_json)).alias("pairs"),
            min_by(col("topics")[0], "piece").alias("main"),
            F.sum(size("topics")).alias("keyword_count"),
        )
    )
    coords = array(array("x0", "y0"), array("x1", "y1"))
    main_topic = as_pair(col("main"))
    tile_json = format_string(
        '{"coords":%s,"topics":[%s],"main":%s}',
        to_json(coords),
        "pairs",
        to_json(main_topic),
    )
    return with_tile_bounds(tiles, grid).select(
        tile_key(col("x0"), col("y0")).alias("tile_key"),
        tile_json.alias("tile_json"),
        "keyword_count",
    )


def tiles_from_json(entries: DataFrame) -> DataFrame:
    """Parse `tile_json` into the bounds, `topics` and `main` columns, and add a `readable` flag.

    An entry is readable if its coords and topics are well formed. `main` is null if it is not a pair.
    """
    coords = col("tile.coords")
    bounds = [get(get(coords, corner), axis) for corner in (0, 1) for axis in (0, 1)]
    decoded = with_parsed_json(
        entries, "tile", col("tile_json"), _TILE_VALUE_SCHEMA
    ).withColumns(
        {
            **dict(zip(BOUNDS_COLUMNS, bounds, strict=True)),
            "topics": transform("tile.topics", _parse_topic),
            "main": _parse_topic(try_variant_get("tile.main", "$", "array<variant>")),
        }
    )
    has_valid_coords = (size(coords) == 2) & forall(
        coords, lambda xy: (size(xy) == 2) & forall(xy, isnotnull)
    )
    is_readable = coalesce(has_valid_coords & forall("topics", isnotnull), lit(False))
    return prevent_filter_pushdown(
        decoded.withColumn("readable", is_readable).drop("tile"), *_DECODED_COLUMNS
    )


def unreadable_entries(tiles: DataFrame) -> DataFrame:
    """Return the entries that failed to parse, with only their original columns."""
    return tiles.filter(~col("readable")).drop(*_DECODED_COLUMNS)


def _parse_topic(pair: Column) -> Column:
    keyword, weight = get(pair, 0), get(pair, 1)
    topic = struct(
        keyword.cast("string").alias("keyword"),
        weight.try_cast("double").alias("weight"),
    )
    return when((size(pair) == 2) & is_string(keyword) & is_number(weight), topic)
