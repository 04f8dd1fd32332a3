"""DuckDB SQL reference queries for the topic trend jobs."""

from geotopics.jobs.sql_parts import (
    DEDUPLICATED_POSTS,
    LISTED_COUNT_COLUMN,
    MAIN_TOPIC_COLUMNS,
    TOTAL_WEIGHT_COLUMN,
    occurrences,
    sum_keyword_weights,
)

ROLLING_WEEK_TILES = f"""
    WITH daily AS {sum_keyword_weights(occurrences(1), "day, ix, iy")},
    weekly AS (
        SELECT day + ago::INT AS day, ix, iy, keyword, sum(weight) AS weight FROM daily, range(7) r(ago) GROUP BY ALL)
    SELECT day, ix, iy, {MAIN_TOPIC_COLUMNS}, {TOTAL_WEIGHT_COLUMN}, {LISTED_COUNT_COLUMN} FROM weekly WHERE day <= (SELECT max(day) FROM daily) GROUP BY ALL"""

TRENDING_TOPICS = f"""
    WITH daily AS {sum_keyword_weights(occurrences(1, DEDUPLICATED_POSTS), "day, ix, iy")},
    compared AS (
        SELECT d.day, d.ix, d.iy, d.keyword, d.weight::DOUBLE AS weight,
            coalesce(sum(p.weight), 0)::DOUBLE AS prior_weight
        FROM daily d LEFT JOIN daily p
            ON p.ix = d.ix AND p.iy = d.iy AND p.keyword = d.keyword AND p.day BETWEEN d.day - 7 AND d.day - 1
        GROUP BY ALL)
    SELECT *, 7 * (weight + 1) / (prior_weight + 7) AS growth FROM compared
    WHERE weight > 4 AND 7 * (weight + 1) >= 3 * (prior_weight + 7)"""

MAIN_TOPIC_SPELLS = f"""
    WITH mains AS (SELECT day, ix, iy, {MAIN_TOPIC_COLUMNS} FROM {sum_keyword_weights(occurrences(1), "day, ix, iy")} GROUP BY ALL),
    marked AS (
        SELECT *, (day - 1, main_keyword) IS DISTINCT FROM lag((day, main_keyword))
            OVER (PARTITION BY ix, iy ORDER BY day) AS opens
        FROM mains),
    spells AS (
        SELECT ix, iy, first_day, max(day) AS last_day, main_keyword AS keyword, sum(main_weight) AS weight
        FROM (SELECT *, max(day) FILTER (opens) OVER (PARTITION BY ix, iy ORDER BY day) AS first_day FROM marked)
        GROUP BY ALL)
    SELECT *, lag(keyword) OVER (PARTITION BY ix, iy ORDER BY first_day) AS previous_keyword FROM spells"""

TOPIC_SPREAD = f"""
    WITH arrivals AS (
        SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY first_at, ix, iy) AS arrival_no
        FROM (SELECT keyword, ix, iy, min(created_at) AS first_at FROM {occurrences(0.5)} GROUP BY ALL))
    SELECT a.*, (epoch_us(a.first_at) - epoch_us(o.first_at)) // 1000000 AS lag_seconds,
        greatest(abs(a.ix - o.ix), abs(a.iy - o.iy)) AS tiles_away
    FROM arrivals a JOIN arrivals o ON o.keyword = a.keyword AND o.arrival_no = 1
    WHERE a.keyword IN (SELECT keyword FROM arrivals WHERE arrival_no > 4)"""
