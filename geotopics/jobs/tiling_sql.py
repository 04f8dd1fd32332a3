"""DuckDB reference queries for the tiling jobs."""

from geotopics.jobs.ingest_sql import FILE_POINTS
from geotopics.jobs.sql_parts import (
    KEYWORDS_COLUMN,
    LISTED_COUNT_COLUMN,
    MAIN_TOPIC_COLUMNS,
    TOTAL_WEIGHT_COLUMN,
    to_nearest_double,
    sum_keyword_weights,
    tile_weights,
    tiled,
    explode_valid_topics,
)

_DECIMAL_CAST_TEMPLATE = "try_cast({0}::VARCHAR AS DECIMAL(18, 5))"
_GRID_PARAMETERS = ("x0", "y0", "x1", "y1", "tile_size")

VALID_GRIDS = f"""(
    SELECT grid_id, {", ".join(f"{_DECIMAL_CAST_TEMPLATE.format(name)} AS {name}" for name in _GRID_PARAMETERS)} FROM grids g
    WHERE g.tile_size > 0 AND g.x1 > g.x0 AND g.y1 > g.y0
        AND {" AND ".join(f"{to_nearest_double(_DECIMAL_CAST_TEMPLATE.format('g.' + name))} = g.{name}" for name in _GRID_PARAMETERS)})"""


def grid_axis_tiles(low: str, high: str) -> str:
    """Return a subquery listing the tiles along one axis of each valid grid.

    Each row has the tile index `i`, its bounds `lo` and `hi`, and its unclipped upper bound `reach`.
    """
    return f"""(
        SELECT grid_id, i, {to_nearest_double(f"{low} + i * tile_size")} AS lo,
            {to_nearest_double(f"least({low} + (i + 1) * tile_size, {high})")} AS hi,
            {to_nearest_double(f"{low} + (i + 1) * tile_size")} AS reach,
            {low} + (i + 1) * tile_size >= {high} AS is_last,
            regexp_replace(({low} + i * tile_size)::VARCHAR, '0{{1,4}}$', '') AS name
        FROM (SELECT *, unnest(range((({high} - {low}) / tile_size + 2)::BIGINT)) AS i FROM {VALID_GRIDS})
        WHERE {low} + i * tile_size < {high})"""


_SUMMARY_COLUMNS = (
    f"{MAIN_TOPIC_COLUMNS}, count(*) AS keyword_count, {TOTAL_WEIGHT_COLUMN}"
)
_EUROPE_BOUNDS = (-10, 36, 18, 58)
_TILE_AND_BOUNDS = "ix, iy, x0, y0, x1, y1"

GRID_TILES = f"""
    SELECT grid_id, x.i AS ix, y.i AS iy, x.lo AS x0, y.lo AS y0, x.hi AS x1, y.hi AS y1,
        x.name || 'X' || y.name AS tile_key
    FROM {grid_axis_tiles("x0", "x1")} x JOIN {grid_axis_tiles("y0", "y1")} y USING (grid_id)"""

ASSIGN_TILES = f"SELECT point_id, ix, iy FROM {tiled('points', 0.1)}"

POINTS_IN_BOX = f"""
    SELECT point_id, lng, lat, {KEYWORDS_COLUMN} FROM points WHERE lng BETWEEN 10 AND 17 AND lat >= 45 AND lat < 47"""

BUILD_TILES = f"SELECT ix, iy, keyword, weight::DOUBLE AS weight FROM {tile_weights(1)}"

REBUILD_TILES = f"""
    SELECT ix, iy, keyword, x0, y0, x1, y1, sum(weight)::DOUBLE AS weight
    FROM {explode_valid_topics(tiled("points", 0.7))} GROUP BY ALL"""

READ_AREA_TILES = f"""
    SELECT ix, iy, keyword, sum(weight)::DOUBLE AS weight FROM {explode_valid_topics(tiled("points", 0.1))}
    WHERE x1 > 10.12345 AND x0 < 12 AND y1 > 45 AND y0 < 47 GROUP BY ALL"""

TILE_MAIN_TOPICS = f"""
    SELECT {_TILE_AND_BOUNDS}, {MAIN_TOPIC_COLUMNS}, {LISTED_COUNT_COLUMN}
    FROM {sum_keyword_weights(explode_valid_topics(tiled("points", 1, _EUROPE_BOUNDS)), _TILE_AND_BOUNDS)} GROUP BY ALL"""

TILE_SUMMARIES = f"""
    SELECT {_TILE_AND_BOUNDS}, {_SUMMARY_COLUMNS}, string_agg(keyword, ',' ORDER BY weight DESC, keyword) AS keywords
    FROM {sum_keyword_weights(explode_valid_topics(tiled("points", 0.1)), _TILE_AND_BOUNDS)} GROUP BY ALL"""

BUILD_STORE_FROM_FILES = f"""
    SELECT printf('%.1fX%.1f', x0, y0) AS tile_key, x0, y0, x1, y1, {_SUMMARY_COLUMNS}
    FROM {sum_keyword_weights(explode_valid_topics(tiled(FILE_POINTS, 1, _EUROPE_BOUNDS)), _TILE_AND_BOUNDS)} GROUP BY ALL"""

BUILD_ALL_GRIDS = f"""
    WITH placed AS (
        SELECT x.grid_id, x.i AS ix, y.i AS iy, topics FROM points
        JOIN {grid_axis_tiles("x0", "x1")} x ON lng BETWEEN x.lo AND x.hi
        JOIN {grid_axis_tiles("y0", "y1")} y ON y.grid_id = x.grid_id AND lat BETWEEN y.lo AND y.hi
        WHERE (lng < x.hi OR x.is_last) AND (lat < y.hi OR y.is_last))
    SELECT grid_id, ix, iy, {_SUMMARY_COLUMNS} FROM {sum_keyword_weights(explode_valid_topics("placed"), "grid_id, ix, iy")} GROUP BY ALL"""

_PYRAMID_LEVELS = " UNION ALL ".join(
    f"SELECT {level}::BIGINT AS level, * FROM {tile_weights(4 / 2**level)}"
    for level in range(6)
)

TILE_PYRAMID = f"""
    SELECT level, ix, iy, row_number() OVER (PARTITION BY level, ix, iy ORDER BY w.weight DESC, keyword) AS rank,
        keyword, w.weight::DOUBLE AS weight, (sum(w.weight) OVER (PARTITION BY level, ix, iy))::DOUBLE AS tile_weight
    FROM ({_PYRAMID_LEVELS}) w QUALIFY rank <= 3"""
