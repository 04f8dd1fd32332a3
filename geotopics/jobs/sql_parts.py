"""DuckDB SQL fragments shared by the jobs' reference queries.

The queries specify the expected results and favour clarity over speed. They compare coordinates with
enumerated tile edges and sum decimals, so their arithmetic is independent of the Spark jobs under test.
"""

MAIN_TOPIC_COLUMNS = "first(keyword ORDER BY weight DESC, keyword) AS main_keyword, max(weight)::DOUBLE AS main_weight"
TOTAL_WEIGHT_COLUMN = "sum(weight)::DOUBLE AS total_weight"
LISTED_COUNT_COLUMN = "count(*) FILTER (weight > 4) AS listed"
IN_GEOFENCE = "lng BETWEEN 9.53 AND 17.13 AND lat BETWEEN 36.14 AND 48.19"
IN_ITALY = "lng BETWEEN 9 AND 17 AND lat BETWEEN 36 AND 48"
KEYWORDS_COLUMN = "coalesce(array_to_string([t.keyword FOR t IN topics IF t.keyword IS NOT NULL], ','), '') AS keywords"
DEDUPLICATED_POSTS = "(SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)"
POINT_KEYWORDS = """(
    SELECT DISTINCT point_id, lng, lat, t.keyword FROM (SELECT *, unnest(topics) AS t FROM points)
    WHERE t.keyword IS NOT NULL)"""


def finite(*values: str) -> str:
    """Build a predicate that is true if all values are non-null and finite."""
    return f"coalesce({' AND '.join(f'isfinite({value})' for value in values)}, false)"


def to_nearest_double(decimal: str) -> str:
    """Cast a decimal expression to the nearest double."""
    return f"({decimal})::VARCHAR::DOUBLE"


def lower(text: str) -> str:
    """Apply Unicode default lowercasing. DuckDB's `lower` does not handle the dotted capital I or the final sigma."""
    sigma_args = r"'([\p{Lu}\p{Ll}\p{Lt}]\p{Mn}*)Σ(\p{Mn}*(?:[^\p{Lu}\p{Ll}\p{Lt}\p{Mn}]|$))', '\1ς\2', 'g'"
    return f"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), {sigma_args}))"


def round_to_five_decimals(value: str) -> str:
    """Round to 5 decimal places. Only multiples of 1/64 can be exact ties."""
    return f"""(CASE WHEN ({value}) * 64 = floor(({value}) * 64) THEN round({value}, 5)
        ELSE printf('%.5f', {value})::DOUBLE END + 0)"""


def axis(low: float, high: float, tile_size: float) -> str:
    """Select each tile index `i` along an axis, with its edges `lo` and `hi` and its unclipped upper edge `reach`."""
    return f"""(
        SELECT i, {to_nearest_double(f"{low} + i * {tile_size}")} AS lo, {to_nearest_double(f"{low} + (i + 1) * {tile_size}")} AS reach,
            least(reach, {high}) AS hi, CASE WHEN hi = {high} THEN nextafter(hi, 'inf'::DOUBLE) ELSE hi END AS beyond
        FROM range((({high} - ({low})) / {tile_size} + 2)::BIGINT) r(i) WHERE {low} + i * {tile_size} < {high})"""


def tiles(tile_size: float) -> str:
    """Select every tile in the Italy grid with its bounds."""
    return f"""(SELECT x.i AS ix, y.i AS iy, x.lo AS x0, y.lo AS y0, x.hi AS x1, y.hi AS y1
        FROM {axis(9, 17, tile_size)} x, {axis(36, 48, tile_size)} y)"""


def tiled(
    points: str, tile_size: float, box: tuple[float, ...] = (9, 36, 17, 48)
) -> str:
    """Select the points inside a grid, adding their tile indices and tile bounds."""
    return f"""(
        SELECT p.*, x.i AS ix, y.i AS iy, x.lo AS x0, y.lo AS y0, x.hi AS x1, y.hi AS y1 FROM {points} p
        JOIN {axis(box[0], box[2], tile_size)} x ON p.lng >= x.lo AND p.lng < x.beyond
        JOIN {axis(box[1], box[3], tile_size)} y ON p.lat >= y.lo AND p.lat < y.beyond)"""


def explode_valid_topics(points: str) -> str:
    """Explode `topics` into one row per valid topic, with its `keyword` and decimal `weight`."""
    return f"""(
        SELECT * EXCLUDE (t, topics), t.keyword, try_cast(t.weight::VARCHAR AS DECIMAL(18, 2)) AS weight
        FROM (SELECT *, unnest(topics) AS t FROM {points}) WHERE t.keyword IS NOT NULL AND isfinite(t.weight))"""


def sum_keyword_weights(topics: str, group_keys: str) -> str:
    """Sum weights by `group_keys` and keyword."""
    return f"(SELECT {group_keys}, keyword, sum(weight) AS weight FROM {topics} GROUP BY ALL)"


def tile_weights(tile_size: float, points: str = "points") -> str:
    """Sum weights by tile and keyword over the Italy grid."""
    return sum_keyword_weights(explode_valid_topics(tiled(points, tile_size)), "ix, iy")


def covering_tiles(tile_size: float, areas: str = "areas") -> str:
    """Join each area to the tiles it overlaps in the Italy grid."""
    return f"""(
        SELECT a.* EXCLUDE (x0, y0, x1, y1), x.i AS ix, y.i AS iy FROM {areas} a
        JOIN {axis(9, 17, tile_size)} x ON x.lo < a.x1 AND x.reach > a.x0
        JOIN {axis(36, 48, tile_size)} y ON y.lo < a.y1 AND y.reach > a.y0
        WHERE {finite("a.x0", "a.y0", "a.x1", "a.y1")})"""


def area_weights(tile_size: float, points: str = "points") -> str:
    """Sum weights by saved area and keyword, counting each overlapping tile in full."""
    return sum_keyword_weights(
        f"{covering_tiles(tile_size)} JOIN {tile_weights(tile_size, points)} USING (ix, iy)",
        "area_id",
    )


def ranked(weights: str, group_keys: str, groups: str) -> str:
    """Rank keywords above the threshold from 1, and add a rank 0 row with the main topic for each of `groups`."""
    return f"""
        WITH numbered AS (
            SELECT {group_keys}, row_number() OVER (PARTITION BY {group_keys} ORDER BY weight DESC, keyword) AS rank,
                keyword, weight::DOUBLE AS weight
            FROM {weights})
        SELECT {group_keys}, 0::BIGINT AS rank, keyword, weight
        FROM (SELECT DISTINCT {group_keys} FROM {groups}) LEFT JOIN (FROM numbered WHERE rank = 1) USING ({group_keys})
        UNION ALL FROM numbered WHERE weight > 4"""


def trentino_ranking(weights: str) -> str:
    """Rank keywords across the four 1-degree tiles that cover Trentino."""
    totals = sum_keyword_weights(
        f"(FROM {weights} WHERE ix IN (1, 2) AND iy IN (9, 10))", "1 AS area_id"
    )
    return f"SELECT rank, keyword, weight FROM ({ranked(totals, 'area_id', '(SELECT 1 AS area_id)')})"


def with_place_bbox(posts: str) -> str:
    """Add each post's place bounding box and the `has_box` and `is_specific` flags."""
    ring = "place.bounding_box.coordinates[1]"
    return f"""(
        SELECT *, {ring}[1][1] AS west, {ring}[1][2] AS south, {ring}[3][1] AS east, {ring}[3][2] AS north,
            {finite("west", "south", "east", "north")} AS has_box,
            has_box AND coalesce(east - west <= 1 OR {lower("place.name")} <> {lower("place.country")}, false)
                AS is_specific
        FROM {posts})"""


def with_location(posts: str = "posts") -> str:
    """Add each post's `topics`, coordinates and location `source`."""
    entity_fields = {
        "hashtag": ("hashtags", "text"),
        "mention": ("user_mentions", "name"),
        "symbol": ("symbols", "text"),
    }
    topics = " || ".join(
        f"""[{{'kind': '{kind}', 'keyword': {lower(f"e.{text_field}")}, 'weight': 1::DOUBLE}}
            FOR e IN coalesce(entities.{array_field}, []) IF e.{text_field} IS NOT NULL]"""
        for kind, (array_field, text_field) in entity_fields.items()
    )
    return f"""(
        SELECT *, {round_to_five_decimals("raw_lng")} AS lng, {round_to_five_decimals("raw_lat")} AS lat, {topics} AS topics
        FROM (
            SELECT *,
                CASE WHEN p.coordinates IS NOT NULL THEN
                    CASE WHEN {finite("p.coordinates.coordinates[1]", "p.coordinates.coordinates[2]")}
                        THEN 'exact' ELSE 'none' END
                    WHEN NOT has_box THEN 'none' WHEN is_specific THEN 'place' ELSE 'too_wide' END AS source,
                CASE source WHEN 'exact' THEN p.coordinates.coordinates[1]
                    WHEN 'place' THEN (west + east) / 2 END AS raw_lng,
                CASE source WHEN 'exact' THEN p.coordinates.coordinates[2]
                    WHEN 'place' THEN (south + north) / 2 END AS raw_lat
            FROM {with_place_bbox(posts)} p))"""


def posts_to_points(posts: str = "posts") -> str:
    """Convert posts to points, keeping those with at least one topic and a non-zero longitude."""
    return f"(FROM {with_location(posts)} WHERE len(topics) > 0 AND lng <> 0)"


def occurrences(tile_size: float, posts: str = "posts") -> str:
    """Select one row per keyword occurrence in the Italy grid, with the post's columns, tile and `day`."""
    return f"""(
        SELECT * EXCLUDE (t), t.kind, t.keyword, 1 AS weight, created_at::DATE AS day
        FROM (SELECT *, unnest(topics) AS t FROM {tiled(posts_to_points(posts), tile_size)}))"""


def matches_json_types(document: str, paths_by_type: dict[str, str]) -> str:
    """Build a predicate that is true if the JSON value at each path is missing, null or of the expected type."""
    duckdb_types = {
        "integer": "'BIGINT', 'UBIGINT'",
        "number": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "string": "'VARCHAR'",
    }
    checks = []
    for expected_type, paths in paths_by_type.items():
        for path in paths.split():
            actual_types = (
                f"json_type({document}, '{path}')"
                if "*" in path
                else f"[json_type({document}, '{path}')]"
            )
            checks.append(
                f"list_has_all(['NULL', {duckdb_types.get(expected_type, repr(expected_type.upper()))}], {actual_types})"
            )
    return " AND ".join(checks)
