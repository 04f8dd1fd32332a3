"""DuckDB SQL reference queries for the incremental archive jobs."""

from geotopics.jobs.ingest_sql import FILE_POINTS
from geotopics.jobs.sql_parts import (
    IN_GEOFENCE,
    MAIN_TOPIC_COLUMNS,
    TOTAL_WEIGHT_COLUMN,
    posts_to_points,
    sum_keyword_weights,
    tiled,
    explode_valid_topics,
)

_ARCHIVE = f"""(
    SELECT 0 AS added_in, lng, lat, topics FROM {FILE_POINTS}
    UNION ALL
    SELECT 1 + (received_at >= '2025-03-10')::INT + (received_at >= '2025-03-24')::INT, lng, lat,
        [{{'keyword': t.keyword, 'weight': t.weight}} FOR t IN topics]
    FROM {posts_to_points()} WHERE {IN_GEOFENCE})"""

COLLECT_AND_REBUILD = f"""
    WITH saved AS MATERIALIZED (
        FROM {tiled(_ARCHIVE, 1, (-10, 36, 18, 58))} JOIN range(1, 4) runs(run_no) ON added_in <= run_no)
    FROM (
        SELECT run_no, ix, iy, count(*) AS point_count, count(*) FILTER (added_in = run_no) AS added_count
        FROM saved GROUP BY run_no, ix, iy)
    LEFT JOIN (
        SELECT run_no, ix, iy, {TOTAL_WEIGHT_COLUMN}, {MAIN_TOPIC_COLUMNS} FROM {sum_keyword_weights(explode_valid_topics("saved"), "run_no, ix, iy")} GROUP BY ALL
    ) USING (run_no, ix, iy)"""
