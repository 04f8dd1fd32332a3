"""DuckDB SQL reference queries for the ingest jobs."""

from geotopics.jobs.sql_parts import (
    IN_GEOFENCE,
    IN_ITALY,
    KEYWORDS_COLUMN,
    finite,
    with_location,
    posts_to_points,
    matches_json_types,
)

_POST_JSON_TYPES = {
    "integer": "$.id $.user.id $.place.id",
    "number": "$.coordinates.coordinates[*] $.place.bounding_box.coordinates[*][*][*]",
    "string": """$.created_at $.lang $.coordinates.type $.place.place_type $.place.name $.place.country
        $.entities.hashtags[*].text $.entities.user_mentions[*].name $.entities.symbols[*].text""",
    "object": """$.user $.entities $.coordinates $.place $.place.bounding_box
        $.entities.hashtags[*] $.entities.user_mentions[*] $.entities.symbols[*]""",
    "array": """$.entities.hashtags $.entities.user_mentions $.entities.symbols $.coordinates.coordinates
        $.place.bounding_box.coordinates $.place.bounding_box.coordinates[*] $.place.bounding_box.coordinates[*][*]""",
}
_POST_SCHEMA = """{
    "id": "BIGINT", "created_at": "VARCHAR", "user": {"id": "BIGINT"}, "coordinates": {"coordinates": ["DOUBLE"]},
    "entities": {
        "hashtags": [{"text": "VARCHAR"}], "user_mentions": [{"name": "VARCHAR"}], "symbols": [{"text": "VARCHAR"}]},
    "place": {"name": "VARCHAR", "country": "VARCHAR", "bounding_box": {"coordinates": [[["DOUBLE"]]]}}}"""

FEED_LINES = rf"""(
    SELECT line_id, received_at, kind, post.id AS post_id, post.user.id AS user_id,
        try_strptime(regexp_extract(post.created_at, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ$'), '%Y-%m-%dT%H:%M:%SZ')
            AS created_at,
        post.entities, post.coordinates, post.place
    FROM (
        SELECT *,
            CASE WHEN payload IS NULL OR regexp_full_match(payload, '[\s\v\pZ]*') THEN 'blank'
                WHEN NOT coalesce(json_type(j) = 'OBJECT' AND {matches_json_types("j", _POST_JSON_TYPES)}, false) THEN 'malformed'
                WHEN (j ->> '$.id') IS NOT NULL THEN 'post' ELSE 'notice' END AS kind,
            from_json(CASE WHEN kind = 'post' THEN j END, '{_POST_SCHEMA}') AS post
        FROM (SELECT *, try_cast(payload AS JSON) AS j FROM feed_lines)))"""

FEED_POINTS = f"(FROM {posts_to_points(FEED_LINES)} WHERE {IN_GEOFENCE})"

_POINT_JSON_TYPES = {
    "number": "$[*].lat $[*].lng $[*].topics[*].weight",
    "string": "$[*].topics[*].keyword",
    "object": "$[*].topics[*]",
    "array": "$[*].topics",
}
_POINT_SCHEMA = '[{"lat": "DOUBLE", "lng": "DOUBLE", "topics": [{"keyword": "VARCHAR", "weight": "DOUBLE"}]}]'

FILE_POINTS = f"""(
    SELECT file_id, p.lng, p.lat, p.topics FROM (
        SELECT file_id, unnest(from_json(j, '{_POINT_SCHEMA}')) AS p FROM (
            SELECT file_id, try_cast(line AS JSON) AS given,
                CASE WHEN json_type(given) = 'ARRAY' THEN given ELSE json_array(given) END AS j
            FROM (SELECT file_id, unnest(string_split(file_text, chr(10))) AS line FROM point_files))
        WHERE list_has_all(['OBJECT'], json_type(j, '$[*]')) AND {matches_json_types("j", _POINT_JSON_TYPES)}))"""

PARSE_FEED = f"""
    SELECT line_id, kind, post_id, created_at, user_id, place.name AS place_name,
        CASE WHEN kind = 'post' THEN coalesce(len(entities.hashtags), 0) + coalesce(len(entities.user_mentions), 0)
            + coalesce(len(entities.symbols), 0) END AS entity_count,
        CASE WHEN kind = 'post' THEN coordinates IS NOT NULL END AS has_coordinates
    FROM {FEED_LINES}"""

EXTRACT_POST_TOPICS = f"""
    SELECT post_id, generate_subscripts(topics, 1) AS position, unnest(topics, recursive := true) FROM {with_location()}"""

RESOLVE_LOCATIONS = f"SELECT post_id, source, lng, lat FROM {with_location()}"

_NEAR_PLACE_TEMPLATE = """({1} BETWEEN south - 0.5 AND north + 0.5
    AND ({0} >= west - 0.5)::INT + ({0} <= east + 0.5)::INT + (west > east)::INT >= 2)"""
LOCATION_CONFLICTS = f"""
    SELECT post_id, place_id, lng, lat,
        CASE WHEN lng = 0 AND lat = 0 THEN 'no_fix' WHEN {_NEAR_PLACE_TEMPLATE.format("lat", "lng")} THEN 'swapped'
            ELSE 'elsewhere' END AS cause
    FROM {with_location()} WHERE source = 'exact' AND has_box AND NOT {_NEAR_PLACE_TEMPLATE.format("lng", "lat")}"""

GEOFENCE_POSTS = (
    f"SELECT post_id, received_at, lng, lat FROM {with_location()} WHERE {IN_GEOFENCE}"
)

NORMALIZE_POSTS = f"SELECT post_id, lng, lat, len(topics) AS topic_count, {KEYWORDS_COLUMN} FROM {posts_to_points()}"

INGEST_REPORT = f"""
    SELECT received_at::DATE AS day,
        CASE WHEN len(topics) = 0 THEN 'no_topics' WHEN source = 'none' THEN 'no_location'
            WHEN source = 'too_wide' THEN 'too_wide' WHEN lng = 0 THEN 'zero_lng'
            WHEN NOT ({IN_GEOFENCE}) THEN 'outside_fence' WHEN NOT ({IN_ITALY}) THEN 'outside_grid'
            ELSE 'tiled' END AS outcome,
        count(*) AS row_count, count(DISTINCT post_id) AS post_count, sum(len(topics))::BIGINT AS topic_count
    FROM {with_location()} GROUP BY ALL"""

READ_POINT_FILES = f"""
    SELECT file_id, lng, lat, coalesce(len(topics), 0) AS topic_count, {KEYWORDS_COLUMN},
        coalesce(list_sum([t.weight::VARCHAR::DECIMAL(18, 2) FOR t IN topics]), 0)::DOUBLE AS total_weight
    FROM {FILE_POINTS}"""

RESUME_COLLECTION = f"""
    SELECT 'earlier' AS origin, lng, lat, coalesce(len(topics), 0) AS topic_count, {KEYWORDS_COLUMN} FROM {FILE_POINTS}
    UNION ALL SELECT 'new', lng, lat, len(topics), {KEYWORDS_COLUMN} FROM {posts_to_points()} WHERE {IN_GEOFENCE}"""

EXPORT_POINTS_JSON = """
    SELECT point_id, position, CASE WHEN isfinite(lng) THEN lng END AS lng, CASE WHEN isfinite(lat) THEN lat END AS lat,
        topics[position].keyword AS keyword,
        CASE WHEN isfinite(topics[position].weight) THEN topics[position].weight END AS weight
    FROM (
        SELECT *, unnest(CASE WHEN len(topics) > 0 THEN generate_series(1, len(topics)) ELSE [0] END) AS position
        FROM points)"""

VALIDATE_POINTS = f"""
    SELECT point_id,
        CASE WHEN NOT {finite("lng", "lat")} THEN 'no_position' WHEN abs(lng) > 180 OR abs(lat) > 90 THEN 'off_earth'
            WHEN usable_topics = 0 THEN 'no_topics' WHEN broken_topics > 0 THEN 'partial' ELSE 'ok' END AS status,
        usable_topics, broken_topics
    FROM (
        SELECT *,
            coalesce(len([t FOR t IN topics IF t.keyword IS NOT NULL AND isfinite(t.weight)]), 0) AS usable_topics,
            coalesce(len(topics), 0) - usable_topics AS broken_topics
        FROM points)"""
