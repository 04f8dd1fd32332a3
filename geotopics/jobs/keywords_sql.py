"""DuckDB reference queries for the keyword jobs that have exact results."""

from geotopics.jobs.sql_parts import (
    MAIN_TOPIC_COLUMNS,
    POINT_KEYWORDS,
    TOTAL_WEIGHT_COLUMN,
    tile_weights,
    tiled,
)

KEYWORD_FOOTPRINTS = f"""
    WITH weights AS {tile_weights(0.1)}
    SELECT keyword, {TOTAL_WEIGHT_COLUMN}, count(*) AS tile_count,
        min(ix) AS min_ix, max(ix) AS max_ix, min(iy) AS min_iy, max(iy) AS max_iy,
        first(ix ORDER BY weight DESC, ix, iy) AS peak_ix, first(iy ORDER BY weight DESC, ix, iy) AS peak_iy,
        max(weight)::DOUBLE AS peak_weight, count(*) FILTER (keyword = main_keyword) AS tiles_led
    FROM weights JOIN (SELECT ix, iy, {MAIN_TOPIC_COLUMNS} FROM weights GROUP BY ALL) USING (ix, iy)
    GROUP BY ALL HAVING sum(weight) > 4"""

KEYWORD_BEST_WINDOW = f"""
    WITH weights AS (SELECT *, sum(weight) OVER (PARTITION BY keyword) AS total FROM {tile_weights(0.1)}),
    windows AS (
        SELECT keyword, total, ix - dx AS ix, iy - dy AS iy, sum(weight) AS weight
        FROM weights, range(5) a(dx), range(5) b(dy) WHERE total > 4 GROUP BY ALL)
    SELECT keyword, ix, iy, w.weight::DOUBLE AS weight, w.weight / total AS share FROM windows w
    WHERE ix BETWEEN 0 AND 75 AND iy BETWEEN 0 AND 115
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY w.weight DESC, ix, iy) = 1"""

KEYWORD_DENSITY_CLUSTERS = f"""
    WITH RECURSIVE spots AS (
        SELECT keyword, [ix, iy] AS spot, count(*) AS n FROM {tiled(POINT_KEYWORDS, 0.001)} GROUP BY ALL),
    near AS (
        SELECT keyword, a.spot, b.spot AS other, b.n FROM spots a JOIN spots b USING (keyword)
        WHERE (a.spot[1] - b.spot[1]) ** 2 + (a.spot[2] - b.spot[2]) ** 2 <= 400),
    cores AS (SELECT keyword, spot FROM near GROUP BY ALL HAVING sum(n) > 4),
    links AS (FROM near JOIN cores USING (keyword, spot)),
    reached AS (
        SELECT keyword, spot, spot AS origin FROM cores
        UNION SELECT l.keyword, l.spot, origin FROM reached r JOIN links l ON l.keyword = r.keyword AND l.other = r.spot
        WHERE origin < l.spot)
    SELECT keyword, lowest[1] AS ix, lowest[2] AS iy, count(*) AS spot_count, sum(n)::BIGINT AS point_count
    FROM spots JOIN (SELECT keyword, spot, min(origin) AS lowest FROM reached GROUP BY ALL) USING (keyword, spot)
    GROUP BY ALL"""

KEYWORD_PAIRS = f"""
    WITH uses AS (SELECT point_id, keyword, count(*) OVER (PARTITION BY keyword) AS n FROM {POINT_KEYWORDS})
    SELECT *, together * (SELECT count(DISTINCT point_id) FROM uses) / (count_a * count_b) AS lift
    FROM (
        SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together, a.n AS count_a, b.n AS count_b
        FROM uses a JOIN uses b ON a.point_id = b.point_id AND a.keyword < b.keyword GROUP BY ALL)
    WHERE together > 4"""

KEYWORD_FAMILIES = f"""
    WITH RECURSIVE pairs AS (FROM ({KEYWORD_PAIRS}) WHERE together * 20 >= count_a + count_b - together),
    links AS (
        SELECT keyword_a AS keyword, count_a AS point_count, keyword_b AS other FROM pairs
        UNION ALL SELECT keyword_b, count_b, keyword_a FROM pairs),
    kin AS (
        SELECT keyword, point_count, keyword AS member, point_count AS member_count FROM links
        UNION SELECT l.keyword, l.point_count, member, member_count FROM kin k JOIN links l ON l.other = k.keyword)
    SELECT keyword, point_count, first(member ORDER BY member_count DESC, member) AS family, count(*) AS family_size
    FROM kin GROUP BY ALL"""
