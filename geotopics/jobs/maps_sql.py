"""DuckDB reference queries for the map jobs."""

from geotopics.jobs.sql_parts import (
    IN_ITALY,
    MAIN_TOPIC_COLUMNS,
    POINT_KEYWORDS,
    TOTAL_WEIGHT_COLUMN,
    occurrences,
    sum_keyword_weights,
    tile_weights,
    tiled,
    tiles,
    explode_valid_topics,
)

_NEIGHBOURHOODS = f"""(
    SELECT t.ix AS centre_ix, t.iy AS centre_iy, t.ix + dx AS ix, t.iy + dy AS iy
    FROM {tiles(0.1)} t, range(-1, 2) a(dx), range(-1, 2) b(dy))"""

NEIGHBOURHOOD_TOPICS = f"""
    WITH weights AS {tile_weights(0.1)},
    blocks AS (
        SELECT centre_ix AS ix, centre_iy AS iy, {MAIN_TOPIC_COLUMNS}, {TOTAL_WEIGHT_COLUMN}
        FROM {sum_keyword_weights(f"{_NEIGHBOURHOODS} JOIN weights USING (ix, iy)", "centre_ix, centre_iy")} GROUP BY ALL)
    SELECT blocks.*, own.main_keyword AS own_keyword
    FROM blocks LEFT JOIN (SELECT ix, iy, {MAIN_TOPIC_COLUMNS} FROM weights GROUP BY ALL) own USING (ix, iy)"""

TILE_DIVERSITY = f"""
    SELECT ix, iy, count(*) AS keyword_count, max(p) AS main_share, list(p ORDER BY p DESC)[2] AS runner_up_share,
        exp(-sum(p * ln(p))) AS effective_keywords
    FROM (SELECT ix, iy, weight / sum(weight) OVER (PARTITION BY ix, iy) AS p FROM {tile_weights(0.5)} WHERE weight > 0)
    GROUP BY ALL"""

SIMILAR_TILES = f"""
    WITH units AS (
        SELECT ix, iy, keyword, weight / sqrt(sum(weight::DOUBLE ** 2) OVER (PARTITION BY ix, iy)) AS part
        FROM {tile_weights(0.5)} WHERE weight > 0),
    pairs AS (
        SELECT a.ix, a.iy, b.ix AS other_ix, b.iy AS other_iy, sum(a.part * b.part) AS similarity
        FROM units a JOIN units b USING (keyword) WHERE (a.ix, a.iy) <> (b.ix, b.iy) GROUP BY ALL)
    SELECT ix, iy,
        row_number() OVER (PARTITION BY ix, iy ORDER BY round(similarity, 6) DESC, other_ix, other_iy) AS rank,
        other_ix, other_iy, similarity
    FROM pairs QUALIFY rank <= 5"""

TOPIC_REGIONS = f"""
    WITH RECURSIVE mains AS (SELECT ix, iy, {MAIN_TOPIC_COLUMNS} FROM {tile_weights(0.1)} GROUP BY ALL),
    reached AS (
        SELECT ix, iy, main_keyword, [ix, iy] AS origin FROM mains
        UNION SELECT m.ix, m.iy, main_keyword, origin FROM reached r JOIN mains m USING (main_keyword)
        WHERE abs(m.ix - r.ix) + abs(m.iy - r.iy) = 1)
    SELECT ix, iy, main_keyword, region[1] AS region_ix, region[2] AS region_iy,
        count(*) OVER same AS region_tiles, (sum(main_weight::DECIMAL(18, 2)) OVER same)::DOUBLE AS region_weight
    FROM mains JOIN (SELECT ix, iy, min(origin) AS region FROM reached GROUP BY ALL) USING (ix, iy)
    WINDOW same AS (PARTITION BY region)"""

TOPIC_BREAKDOWN = f"""
    WITH weights AS (
        SELECT ix, iy, keyword, kind, language, count(*) AS weight
        FROM (SELECT *, coalesce(nullif(lang, '*'), 'und') AS language FROM {occurrences(1)})
        GROUP BY ix, iy, keyword, CUBE (kind, language))
    SELECT ix, iy, coalesce(kind, '*') AS kind, coalesce(language, '*') AS lang,
        {TOTAL_WEIGHT_COLUMN}, count(*) AS keyword_count, {MAIN_TOPIC_COLUMNS}
    FROM weights GROUP BY ALL"""

HOTSPOT_TILES = f"""
    WITH counts AS (
        SELECT ix, iy, count(point_id) AS n FROM {tiles(0.1)} LEFT JOIN {tiled("points", 0.1)} USING (ix, iy)
        GROUP BY ALL),
    blocks AS (
        SELECT centre_ix AS ix, centre_iy AS iy, sum(n)::BIGINT AS block_count, count(*) AS w
        FROM {_NEIGHBOURHOODS} JOIN counts USING (ix, iy) GROUP BY centre_ix, centre_iy)
    SELECT ix, iy, n AS point_count, block_count,
        (block_count - m * w) / (nullif(s, 0) * sqrt((9600 * w - w * w) / 9599)) AS z_score,
        coalesce(z_score > 1.96, false) AS is_hot
    FROM counts JOIN blocks USING (ix, iy), (SELECT avg(n) AS m, stddev_pop(n) AS s FROM counts)"""

STACKED_LOCATIONS = f"""
    WITH positions AS (SELECT lng, lat, ix, iy, count(*) AS point_count FROM {tiled("points", 1)} GROUP BY ALL)
    SELECT positions.*, point_count / sum(point_count) OVER tile AS share, coalesce(keywords, 0) AS keyword_count
    FROM positions
    LEFT JOIN (SELECT lng, lat, count(DISTINCT keyword) AS keywords FROM {POINT_KEYWORDS} GROUP BY ALL) USING (lng, lat)
    WINDOW tile AS (PARTITION BY ix, iy) QUALIFY point_count >= 5 AND point_count * 20 >= sum(point_count) OVER tile"""

ADAPTIVE_TILES = f"""
    WITH cells AS (
        SELECT point_id, topics, depth, floor((lng - 9) * 2 ** depth)::BIGINT AS raw_ix,
            floor((lat - 36) * 2 ** depth)::BIGINT AS raw_iy,
            raw_ix - (lng = 17)::INT AS ix, raw_iy - (lat = 48)::INT AS iy
        FROM points, range(11) r(depth) WHERE {IN_ITALY}),
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY depth, ix, iy) AS point_count, count(*) OVER (PARTITION BY depth) AS total
        FROM cells),
    housed AS (
        FROM counted WHERE depth = 10 OR point_count <= 4 OR point_count * 1000 <= total
        QUALIFY depth = min(depth) OVER (PARTITION BY point_id))
    FROM (SELECT DISTINCT depth, ix, iy, point_count FROM housed)
    LEFT JOIN (SELECT depth, ix, iy, {MAIN_TOPIC_COLUMNS} FROM {sum_keyword_weights(explode_valid_topics("housed"), "depth, ix, iy")} GROUP BY ALL)
        USING (depth, ix, iy)"""
