"""DuckDB reference queries for the output of the streaming jobs once all input has been processed."""

from geotopics.jobs.answers_sql import ACCEPTED_REQUESTS
from geotopics.jobs.ingest_sql import FEED_LINES, FEED_POINTS
from geotopics.jobs.sql_parts import (
    DEDUPLICATED_POSTS,
    KEYWORDS_COLUMN,
    LISTED_COUNT_COLUMN,
    MAIN_TOPIC_COLUMNS,
    TOTAL_WEIGHT_COLUMN,
    area_weights,
    covering_tiles,
    occurrences,
    posts_to_points,
    ranked,
    sum_keyword_weights,
    tiled,
    explode_valid_topics,
)
from geotopics.jobs.tiling_sql import BUILD_TILES

COLLECT_POINTS = f"""
    SELECT line_id, generate_subscripts(topics, 1) AS position, lng, lat,
        unnest(topics).keyword AS keyword, unnest(topics).weight AS weight
    FROM {FEED_POINTS}"""

STREAM_UNIQUE_POINTS = f"""
    SELECT post_id, created_at, received_at, lng, lat, {KEYWORDS_COLUMN} FROM {posts_to_points(DEDUPLICATED_POSTS)}"""

STREAM_MATCH_DELETIONS = f"""
    SELECT post_id, keyword, ix, iy, -count(*)::DOUBLE AS weight_change, deleted_at
    FROM {occurrences(1, DEDUPLICATED_POSTS)}
    JOIN (SELECT post_id, min(deleted_at) AS deleted_at FROM post_deletions
    GROUP BY ALL) USING (post_id) GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""
    SELECT date_trunc('hour', received_at) AS hour_start,
        count(*) FILTER (kind = 'post') AS post_lines, count(*) FILTER (kind = 'notice') AS notice_lines,
        count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'malformed') AS malformed_lines,
        count(*) FILTER (received_at > created_at + INTERVAL 60 SECOND) AS late_posts
    FROM {FEED_LINES} GROUP BY ALL"""

STREAM_REFRESH_TILES = BUILD_TILES

STREAM_WATCH_AREAS = f"""
    FROM (SELECT area_id FROM areas)
    LEFT JOIN (SELECT area_id, {MAIN_TOPIC_COLUMNS}, {LISTED_COUNT_COLUMN} FROM {area_weights(0.5)} GROUP BY ALL) USING (area_id)"""

STREAM_ANSWER_REQUESTS = f"""
    WITH visible AS (
        SELECT request_id, keyword, weight FROM {covering_tiles(1, ACCEPTED_REQUESTS)} JOIN {occurrences(1)} USING (ix, iy)
        WHERE received_at < requested_at::DATE)
    FROM (SELECT request_id FROM {ACCEPTED_REQUESTS})
    LEFT JOIN (SELECT request_id, {MAIN_TOPIC_COLUMNS} FROM {sum_keyword_weights("visible", "request_id")} GROUP BY ALL) USING (request_id)"""

STREAM_HOURLY_TOPICS = f"""
    WITH hourly AS (SELECT date_trunc('hour', created_at) AS hour_start, ix, iy, topics FROM {tiled(posts_to_points(), 1)})
    SELECT hour_start, ix, iy, {MAIN_TOPIC_COLUMNS}, point_count, {TOTAL_WEIGHT_COLUMN} FROM {sum_keyword_weights(explode_valid_topics("hourly"), "hour_start, ix, iy")}
    JOIN (SELECT hour_start, ix, iy, count(*) AS point_count FROM hourly GROUP BY ALL) USING (hour_start, ix, iy)
    GROUP BY ALL"""

STREAM_CLOSED_HOURS = f"""
    SELECT date_trunc('hour', created_at) AS hour_start, ix, iy, keyword, count(*)::DOUBLE AS weight
    FROM {occurrences(1)} WHERE received_at < hour_start + INTERVAL 2 HOUR GROUP BY ALL"""

_WINDOW_WEIGHTS = f"""(
    SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(6 * back) AS window_start, keyword, count(*) AS weight
    FROM {explode_valid_topics(posts_to_points())}, range(4) r(back)
    WHERE lng >= 10 AND lng < 12 AND lat >= 45 AND lat < 47 GROUP BY ALL)"""
STREAM_SLIDING_AREA = ranked(_WINDOW_WEIGHTS, "window_start", "numbered")

STREAM_RELEVANCE_ALERTS = f"""
    SELECT ix, iy, keyword, min(received_at) AS first_at, list(received_at ORDER BY received_at)[5] AS alert_at
    FROM {occurrences(1)} GROUP BY ALL HAVING count(*) > 4"""

STREAM_TOPIC_BURSTS = f"""
    WITH marked AS (
        SELECT ix, iy, keyword, created_at, user_id,
            coalesce(created_at > lag(created_at) OVER (PARTITION BY ix, iy, keyword ORDER BY created_at)
                + INTERVAL 30 MINUTE, true) AS opens
        FROM {occurrences(1)})
    SELECT ix, iy, keyword, started_at, max(created_at) AS ended_at, count(*)::DOUBLE AS weight,
        count(DISTINCT user_id) AS authors
    FROM (
        SELECT *, max(created_at) FILTER (opens) OVER (PARTITION BY ix, iy, keyword ORDER BY created_at) AS started_at
        FROM marked)
    GROUP BY ALL HAVING count(*) > 4"""
