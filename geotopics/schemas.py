"""Explicit schemas. Schema inference is not used, so types never depend on the input data."""

TOPICS_SCHEMA = "array<struct<keyword: string, weight: double>>"
POINT_SCHEMA = f"lat double, lng double, topics {TOPICS_SCHEMA}"
RINGS_SCHEMA = "array<array<array<double>>>"
BOUNDS_SCHEMA = "x0 double, y0 double, x1 double, y1 double"

ENTITIES_SCHEMA = """struct<
    hashtags: array<struct<text: string>>,
    user_mentions: array<struct<name: string>>,
    symbols: array<struct<text: string>>>"""
_PLACE_FIELDS = f"place_type: string, name: string, country: string, bounding_box: struct<coordinates: {RINGS_SCHEMA}>"

# JSON schema of a post in the raw feed.
FEED_POST_SCHEMA = f"""
    id bigint, created_at string, user struct<id: bigint>, lang string, entities {ENTITIES_SCHEMA},
    coordinates struct<type: string, coordinates: array<double>>,
    place struct<id: bigint, {_PLACE_FIELDS}>"""

INPUT_SCHEMAS = {
    "posts": f"""
        post_id bigint, created_at timestamp_ntz, received_at timestamp_ntz, user_id bigint, lang string,
        entities {ENTITIES_SCHEMA}, coordinates struct<coordinates: array<double>>,
        place_id bigint, place struct<{_PLACE_FIELDS}>""",
    "post_deletions": "post_id bigint, deleted_at timestamp_ntz",
    "feed_lines": "line_id bigint, received_at timestamp_ntz, payload string",
    "points": f"point_id bigint, run_no int, {POINT_SCHEMA}",
    "point_files": "file_id bigint, file_name string, file_text string",
    "tile_store": "store_id bigint, grid_id bigint, tile_key string, tile_json string",
    "request_log": "request_id bigint, requested_at timestamp_ntz, caller_id bigint, url string",
    "areas": f"area_id bigint, {BOUNDS_SCHEMA}",
    "grids": f"grid_id bigint, grid_name string, {BOUNDS_SCHEMA}, tile_size double",
    "zones": f"zone_id bigint, zone_name string, rings {RINGS_SCHEMA}",
    "keyword_labels": "keyword string, category string",
}
