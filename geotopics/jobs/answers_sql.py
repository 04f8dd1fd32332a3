"""DuckDB SQL reference queries for the area query jobs."""

from geotopics.jobs.ingest_sql import FEED_POINTS
from geotopics.jobs.sql_parts import (
    DEDUPLICATED_POSTS,
    IN_ITALY,
    LISTED_COUNT_COLUMN,
    MAIN_TOPIC_COLUMNS,
    TOTAL_WEIGHT_COLUMN,
    area_weights,
    covering_tiles,
    finite,
    with_location,
    occurrences,
    posts_to_points,
    ranked,
    sum_keyword_weights,
    tile_weights,
    tiled,
    tiles,
    trentino_ranking,
    explode_valid_topics,
)

_BOUNDS_COLUMNS = ("x0", "y0", "x1", "y1")


def _parse_parameter_sql(name: str) -> str:
    value_sql = f"[p[4:] FOR p IN parameters IF split_part(p, '=', 1) = '{name}'][1]"
    number_regex = r"'^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$'"
    return f"try_cast(regexp_extract(try(url_decode(replace({value_sql}, '+', ' '))), {number_regex}, 1) AS DOUBLE) AS {name}"


REQUESTS = f"""(
    SELECT request_id, requested_at, caller_id, coalesce(path = '/', false) AS found,
        {", ".join(map(_parse_parameter_sql, _BOUNDS_COLUMNS))}, found AND {finite(*_BOUNDS_COLUMNS)} AS accepted
    FROM (
        SELECT DISTINCT *, split_part(url, '?', 1) AS path, string_split(substr(url, len(path) + 2), '&') AS parameters
        FROM request_log))"""
ACCEPTED_REQUESTS = f"(FROM {REQUESTS} WHERE accepted)"

QUERY_AREA = trentino_ranking(tile_weights(1))

QUERY_AREAS = ranked(area_weights(1), "area_id", "areas")

ANSWER_REQUESTS = f"""
    WITH answers AS (
        SELECT request_id, {MAIN_TOPIC_COLUMNS}, {LISTED_COUNT_COLUMN}
        FROM {sum_keyword_weights(f"{covering_tiles(1, ACCEPTED_REQUESTS)} JOIN {tile_weights(1)} USING (ix, iy)", "request_id")}
        GROUP BY ALL)
    SELECT request_id,
        CASE WHEN NOT found THEN 'not_found' WHEN NOT accepted THEN 'bad_request'
            WHEN listed IS NULL THEN 'empty' ELSE 'ok' END AS status,
        main_keyword, main_weight, listed
    FROM {REQUESTS} LEFT JOIN answers USING (request_id)"""

FEED_TO_AREA_TOPICS = f"""
    FROM (SELECT area_id FROM areas)
    LEFT JOIN (SELECT area_id, {MAIN_TOPIC_COLUMNS}, {LISTED_COUNT_COLUMN}, {TOTAL_WEIGHT_COLUMN} FROM {area_weights(1, FEED_POINTS)} GROUP BY ALL)
        USING (area_id)"""

SNAP_AREAS = f"""
    SELECT area_id, min(x0) AS west, min(y0) AS south, max(x1) AS east, max(y1) AS north, count(ix) AS tile_count
    FROM (SELECT area_id FROM areas) LEFT JOIN {covering_tiles(0.7)} USING (area_id) LEFT JOIN {tiles(0.7)} USING (ix, iy)
    GROUP BY ALL"""

COVER_TILES = f"FROM {covering_tiles(0.1)}"

_EXACT_WEIGHTS = sum_keyword_weights(
    f"""(FROM areas JOIN {explode_valid_topics("points")} ON lng BETWEEN x0 AND x1 AND lat BETWEEN y0 AND y1
        WHERE (lng < x1 OR x1 = 17) AND (lat < y1 OR y1 = 48) AND {IN_ITALY} AND {finite(*_BOUNDS_COLUMNS)})""",
    "area_id",
)
EXACT_AREA_TOPICS = ranked(_EXACT_WEIGHTS, "area_id", "areas")

_ZONE_POINTS = f"""(
    WITH rings AS (
        FROM (SELECT zone_id, unnest(rings) AS ring FROM zones)
        WHERE len(ring) >= 3 AND list_bool_and([{finite("v[1]", "v[2]")} FOR v IN ring])),
    edges AS (
        SELECT zone_id, a[1] AS xa, a[2] AS ya, b[1] AS xb, b[2] AS yb
        FROM (SELECT zone_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings))
    SELECT zone_id, topics FROM points JOIN (
        SELECT zone_id, point_id FROM points JOIN edges ON lat >= least(ya, yb) AND lat < greatest(ya, yb)
        WHERE isfinite(lng) AND lng < xa + (lat - ya) / (yb - ya) * (xb - xa)
        GROUP BY ALL HAVING count(*) % 2 = 1) USING (point_id))"""
ZONE_TOPICS = ranked(
    sum_keyword_weights(explode_valid_topics(_ZONE_POINTS), "zone_id"),
    "zone_id",
    "zones",
)

RADIUS_TOPICS = f"""
    WITH centres AS (
        SELECT area_id, (x0 + x1) / 2 AS x, (y0 + y1) / 2 AS y FROM areas WHERE abs(x) <= 180 AND abs(y) <= 90),
    near AS (
        FROM centres JOIN {explode_valid_topics("points")} ON lat BETWEEN y - 0.5 AND y + 0.5
        WHERE CASE WHEN abs(lng) <= 180 AND abs(lat) <= 90 THEN 2 * 6371 * asin(sqrt(least(1,
            sin(radians(lat - y) / 2) ** 2 + cos(radians(y)) * cos(radians(lat)) * sin(radians(lng - x) / 2) ** 2)))
            END <= 50)
    SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY w.weight DESC, keyword) AS rank,
        keyword, w.weight::DOUBLE AS weight
    FROM {sum_keyword_weights("near", "area_id")} w WHERE w.weight > 4 QUALIFY rank <= 10"""

PLACE_TOPICS = f"""
    SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY w.weight DESC, keyword) AS rank,
        keyword, w.weight::DOUBLE AS weight, w.weight / sum(w.weight) OVER (PARTITION BY place_id) AS share
    FROM {sum_keyword_weights(explode_valid_topics(with_location(DEDUPLICATED_POSTS)), "place_id")} w WHERE place_id IS NOT NULL QUALIFY rank <= 5"""

AREA_DAILY_TOPICS = f"""
    WITH covered AS (
        SELECT area_id, created_at::DATE AS day, topics FROM {covering_tiles(1)} JOIN {tiled(posts_to_points(), 1)} USING (ix, iy))
    SELECT area_id, day, {MAIN_TOPIC_COLUMNS}, point_count, {TOTAL_WEIGHT_COLUMN}
    FROM {sum_keyword_weights(explode_valid_topics("covered"), "area_id, day")}
    JOIN (SELECT area_id, day, count(*) AS point_count FROM covered GROUP BY ALL) USING (area_id, day) GROUP BY ALL"""

AREA_DISTINCTIVE_TOPICS = f"""
    WITH positive AS (
        SELECT ix, iy, keyword, (weight * 100)::HUGEINT AS weight FROM {explode_valid_topics(tiled("points", 0.5))} WHERE weight > 0),
    everywhere AS (SELECT keyword, sum(weight) AS overall FROM positive GROUP BY ALL),
    within AS (
        SELECT *, sum(weight) OVER (PARTITION BY area_id) AS total
        FROM {sum_keyword_weights(f"{covering_tiles(0.5)} JOIN positive USING (ix, iy)", "area_id")})
    SELECT area_id,
        row_number() OVER (
            PARTITION BY area_id ORDER BY w.weight * 1{"0" * 24} // overall DESC, w.weight DESC, keyword) AS rank,
        keyword, w.weight / 100 AS weight, w.weight * (SELECT sum(weight) FROM positive) / (total * overall) AS lift
    FROM within w JOIN everywhere USING (keyword) WHERE w.weight > 400 QUALIFY rank <= 10"""

AUTHOR_VOTE_TOPICS = f"""
    SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY authors DESC, keyword) AS rank,
        keyword, authors, weight
    FROM (
        SELECT area_id, keyword, count(DISTINCT user_id) AS authors, count(*)::DOUBLE AS weight
        FROM {covering_tiles(1)} JOIN {occurrences(1)} USING (ix, iy) GROUP BY ALL)
    WHERE authors > 4 QUALIFY rank <= 10"""

_TILE_ANSWERS = " UNION ALL ".join(
    f"""SELECT area_id, {tiles_per_degree}::BIGINT AS tiles_per_degree, main_keyword, total_weight FROM areas
        LEFT JOIN (SELECT area_id, {MAIN_TOPIC_COLUMNS}, {TOTAL_WEIGHT_COLUMN} FROM {area_weights(1 / tiles_per_degree)} GROUP BY ALL) USING (area_id)"""
    for tiles_per_degree in (1, 2, 10)
)
AREA_ANSWER_ERROR = f"""
    SELECT area_id, tiles_per_degree, coalesce(t.total_weight, 0) AS tile_weight,
        coalesce(e.total_weight, 0) AS exact_weight, t.main_keyword AS tile_main, e.main_keyword AS exact_main,
        tile_main IS NOT DISTINCT FROM exact_main AS same_main
    FROM ({_TILE_ANSWERS}) t
    LEFT JOIN (SELECT area_id, {MAIN_TOPIC_COLUMNS}, {TOTAL_WEIGHT_COLUMN} FROM {_EXACT_WEIGHTS} GROUP BY ALL) e USING (area_id)"""

TILE_DEMAND = f"""
    SELECT ix, iy, count(request_id) AS request_count, count(DISTINCT caller_id) AS caller_count,
        coalesce(any_value(points), 0) AS point_count
    FROM {tiles(0.5)} LEFT JOIN {covering_tiles(0.5, ACCEPTED_REQUESTS)} USING (ix, iy)
    LEFT JOIN (SELECT ix, iy, count(*) AS points FROM {tiled("points", 0.5)}
    GROUP BY ALL) USING (ix, iy) GROUP BY ALL"""
