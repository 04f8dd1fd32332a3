"""DuckDB reference queries for the tile store maintenance jobs."""

from geotopics.jobs.sql_parts import (
    DEDUPLICATED_POSTS,
    finite,
    round_to_five_decimals,
    occurrences,
    ranked,
    sum_keyword_weights,
    tiled,
    trentino_ranking,
    explode_valid_topics,
    with_place_bbox,
)
from geotopics.jobs.tiling_sql import GRID_TILES, VALID_GRIDS, grid_axis_tiles

_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _is_pair(value: str, first: str) -> str:
    return f"""coalesce(json_array_length({value}) = 2 AND json_type({value}, '$[0]') IN {first}
        AND json_type({value}, '$[1]') IN {_NUMBER}, false)"""


def _parse_topic_sql(value: str) -> str:
    return f"""CASE WHEN {_is_pair(value, "('VARCHAR')")}
        THEN {{'keyword': {value} ->> 0, 'weight': try_cast({value} ->> 1 AS DOUBLE)}} END"""


_ENTRIES = f"""(
    SELECT store_id, grid_id, tile_key, copies,
        try_cast(j ->> '$.coords[0][0]' AS DOUBLE) AS x0, try_cast(j ->> '$.coords[0][1]' AS DOUBLE) AS y0,
        try_cast(j ->> '$.coords[1][0]' AS DOUBLE) AS x1, try_cast(j ->> '$.coords[1][1]' AS DOUBLE) AS y1,
        [{_parse_topic_sql("p")} FOR p IN json_extract(j, '$.topics[*]')] AS topics,
        {_parse_topic_sql("json_extract(j, '$.main')")} AS main,
        coalesce([{_is_pair("c", _NUMBER)} FOR c IN json_extract(j, '$.coords[*]')] = [true, true]
            AND json_type(j, '$.topics') = 'ARRAY' AND list_count(topics) = len(topics), false) AS readable
    FROM (SELECT *, try_cast(tile_json AS JSON) AS j
    FROM (SELECT *, count(*) AS copies FROM tile_store GROUP BY ALL)))"""
_READABLE = f"(FROM {_ENTRIES} WHERE readable)"

IMPORT_TILE_STORE = f"""
    SELECT store_id, tile_key, generate_subscripts(topics, 1) AS position, x0, y0, x1, y1,
        unnest(topics, recursive := true)
    FROM {_READABLE}"""

QUERY_SAVED_STORES = ranked(
    sum_keyword_weights(
        explode_valid_topics(
            f"(FROM {_READABLE} WHERE x0 < 12 AND x1 > 10 AND y0 < 47 AND y1 > 45)"
        ),
        "store_id",
    ),
    "store_id",
    "tile_store",
)

AUDIT_TILE_STORE = f"""
    SELECT store_id, e.tile_key, copies,
        CASE WHEN NOT readable THEN 'unreadable'
            WHEN grid_id IS NULL OR grid_id NOT IN (SELECT grid_id FROM {VALID_GRIDS}) THEN 'unknown_grid'
            WHEN t.tile_key IS NULL THEN 'off_grid' WHEN t.tile_key <> e.tile_key THEN 'wrong_key'
            WHEN list_contains(topics, main) AND main.weight = list_max([p.weight FOR p IN topics]) THEN 'ok'
            ELSE 'wrong_main' END AS status
    FROM {_ENTRIES} e LEFT JOIN ({GRID_TILES}) t USING (grid_id, x0, y0, x1, y1)"""

INFER_STORE_GRIDS = f"""
    FROM (SELECT store_id, count(*) FILTER (readable) AS readable_tiles FROM {_ENTRIES} GROUP BY ALL)
    LEFT JOIN (
        SELECT store_id, t.grid_id, count(*) AS fitting_tiles,
            bool_or(e.grid_id IS NOT DISTINCT FROM t.grid_id) AS was_noted
        FROM {_READABLE} e JOIN ({GRID_TILES}) t USING (x0, y0, x1, y1) GROUP BY store_id, t.grid_id
        QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY fitting_tiles DESC, was_noted DESC, t.grid_id) = 1
    ) USING (store_id)"""

_FITTING_TOPICS = f"{explode_valid_topics(_READABLE)} JOIN ({GRID_TILES}) USING (grid_id, x0, y0, x1, y1)"

MERGE_TILE_STORES = f"""
    SELECT grid_id, ix, iy, keyword, sum(weight)::DOUBLE AS weight, count(DISTINCT store_id) AS store_count
    FROM {_FITTING_TOPICS} GROUP BY ALL"""

_GRID_COVER = f"""(
    SELECT x.grid_id, area_id, x.i AS ix, y.i AS iy FROM areas a
    JOIN {grid_axis_tiles("x0", "x1")} x ON x.lo < a.x1 AND x.reach > a.x0
    JOIN {grid_axis_tiles("y0", "y1")} y ON y.lo < a.y1 AND y.reach > a.y0 AND x.grid_id = y.grid_id
    WHERE {finite("a.x0", "a.y0", "a.x1", "a.y1")})"""
_IMPORTED_RANKS = ranked(
    sum_keyword_weights(
        f"imported JOIN {_GRID_COVER} USING (grid_id, ix, iy)", "grid_id, area_id"
    ),
    "grid_id, area_id",
    "(SELECT DISTINCT grid_id FROM imported), areas",
)

QUERY_IMPORTED_STORES = f"""
    WITH imported AS MATERIALIZED {sum_keyword_weights(_FITTING_TOPICS, "grid_id, ix, iy")} FROM ({_IMPORTED_RANKS})"""

PUBLISH_TILE_CHANGES = f"""
    SELECT printf('%.1fX%.1f', x0, y0) AS tile_key,
        CASE WHEN max(was) = 0 THEN 'add' WHEN max(now) = 0 THEN 'delete' ELSE 'replace' END AS action,
        count(*) FILTER (was = 0 AND now > 0) AS keywords_added,
        count(*) FILTER (was > 0 AND now = 0) AS keywords_removed,
        count(*) FILTER (was > 0 AND now > 0 AND was <> now) AS keywords_changed,
        first(keyword ORDER BY was DESC, keyword) FILTER (was > 0) AS old_main,
        first(keyword ORDER BY now DESC, keyword) FILTER (now > 0) AS new_main
    FROM (
        SELECT x0, y0, keyword, count(*) FILTER (received_at < '2025-03-24') AS was,
            count(*) FILTER (post_id NOT IN (SELECT post_id FROM post_deletions)) AS now
        FROM {occurrences(0.1)} GROUP BY x0, y0, keyword)
    GROUP BY x0, y0 HAVING bool_or(was <> now)"""

MERGE_RUNS_INTO_TILES = f"""
    SELECT ix, iy, keyword, sum(weight)::DOUBLE AS weight, (sum(weight) FILTER (NOT is_new))::DOUBLE AS previous_weight,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
    FROM (SELECT *, run_no = (SELECT max(run_no) FROM points) AS is_new FROM {explode_valid_topics(tiled("points", 1))})
    GROUP BY ALL"""

RETRACT_DELETED_POSTS = f"""
    SELECT ix, iy, keyword, count_if(NOT deleted)::DOUBLE AS weight, count_if(deleted)::DOUBLE AS removed_weight
    FROM (SELECT *, post_id IN (SELECT post_id FROM post_deletions) AS deleted FROM {occurrences(1)})
    GROUP BY ALL HAVING NOT bool_and(deleted)"""

DAILY_TILES = f"""
    SELECT day, ix, iy, keyword, count(*)::DOUBLE AS weight, count_if(received_at::DATE > day)::DOUBLE AS late_weight
    FROM {occurrences(1, DEDUPLICATED_POSTS)} GROUP BY ALL"""

QUERY_AREA_PERIOD = trentino_ranking(
    f"(FROM {occurrences(1, DEDUPLICATED_POSTS)} WHERE day BETWEEN '2025-03-10' AND '2025-03-16')"
)

PLACE_CATALOG = f"""
    SELECT place_id, place.name AS place_name, place.country AS country,
        CASE WHEN has_box THEN {round_to_five_decimals("(west + east) / 2")} END AS lng,
        CASE WHEN has_box THEN {round_to_five_decimals("(south + north) / 2")} END AS lat,
        is_specific, count(DISTINCT post_id) OVER same AS post_count,
        min(created_at) OVER same AS first_seen, max(created_at) OVER same AS last_seen
    FROM {with_place_bbox("posts")} WHERE place_id IS NOT NULL WINDOW same AS (PARTITION BY place_id)
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY created_at DESC, post_id DESC, received_at DESC) = 1"""
