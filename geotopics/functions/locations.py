"""Column expressions for post locations and distances between coordinates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    get,
    least,
    lit,
    lower,
    radians,
    sin,
    sqrt,
    when,
)

from geotopics.functions.numbers import finite_or_null, is_finite

BBOX_SIDES = ["west", "south", "east", "north"]
# A place up to this many degrees of longitude wide is specific enough to locate a post, regardless of its name.
NARROW_PLACE_DEGREES = 1
EARTH_RADIUS_KM = 6371


def exact_location() -> dict[str, Column]:
    """Return a post's exact `lng` and `lat`, unrounded; null where missing or not finite."""
    position = col("coordinates.coordinates")
    return {
        "lng": finite_or_null(get(position, 0)),
        "lat": finite_or_null(get(position, 1)),
    }


def place_bounds() -> dict[str, Column]:
    """Return the bounds of a post's place from vertices 0 and 2 of its first ring; null where missing or not finite.

    The functions below read these bounds as columns. Inlining the expressions in each function would make
    the generated code too large for the JVM to compile.
    """
    outer_ring = get("place.bounding_box.coordinates", 0)
    bounds = (
        get(get(outer_ring, vertex), axis) for vertex in (0, 2) for axis in (0, 1)
    )
    return dict(zip(BBOX_SIDES, map(finite_or_null, bounds), strict=True))


def place_has_bbox() -> Column:
    """Check whether all four sides of the place's bounding box are present and finite."""
    return is_finite(*BBOX_SIDES)


def place_centre() -> dict[str, Column]:
    """Return the `lng` and `lat` of the centre of the place's bounding box, unrounded."""
    west, south, east, north = map(col, BBOX_SIDES)
    return {"lng": west / 2 + east / 2, "lat": south / 2 + north / 2}


def place_is_specific(max_width: float = NARROW_PLACE_DEGREES) -> Column:
    """Check whether the place is at most `max_width` degrees wide or has a different name from its country."""
    differs_from_country = lower("place.name") != lower("place.country")
    return coalesce(
        (col("east") - col("west") <= max_width) | differs_from_country, lit(False)
    )


def place_contains(lng: Column, lat: Column, margin: float) -> Column:
    """Check whether a position is within `margin` degrees of the place's bounding box, which may cross the antimeridian."""
    west, south, east, north = map(col, BBOX_SIDES)
    within_west = lng >= west - margin
    within_east = lng <= east + margin
    lng_in_range = when(west <= east, within_west & within_east).otherwise(
        within_west | within_east
    )
    return lng_in_range & lat.between(south - margin, north + margin)


def is_valid_coordinate(lng: Column, lat: Column) -> Column:
    """Check whether the longitude and latitude are within their valid ranges."""
    return lng.between(-180, 180) & lat.between(-90, 90)


def haversine_km(
    lng: Column, lat: Column, other_lng: Column, other_lat: Column
) -> Column:
    """Return the haversine distance between two positions, in kilometres."""
    lng_term = sin(radians(other_lng - lng) / 2) ** 2
    lat_term = sin(radians(other_lat - lat) / 2) ** 2
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lng_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
