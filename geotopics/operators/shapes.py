"""Aggregate keyword weights over rectangles, circles and polygon zones using exact point containment.

Spatial joins are implemented as equi-joins on grid cells to avoid nested loop joins over the shapes.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asin,
    ceil,
    col,
    collect_list,
    concat,
    cos,
    count,
    degrees,
    explode,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    radians,
    sequence,
    size,
    struct,
    when,
)

from geotopics.functions.locations import (
    EARTH_RADIUS_KM,
    BBOX_SIDES,
    haversine_km,
    is_valid_coordinate,
)
from geotopics.functions.numbers import is_finite
from geotopics.grid import BOUNDS_COLUMNS, TILE_COLUMNS, Grid, tile_bounds
from geotopics.operators.contenders import (
    MAIN_TOPIC_ONLY,
    compute_tile_cutoffs,
    contends,
    keyword_bounds,
    pool_non_candidates_for_areas,
)
from geotopics.operators.grids import assign_tiles, explode_range
from geotopics.operators.points import inside_bounds
from geotopics.operators.weights import keyword_weights, position_weights, usable_topics
from geotopics.plans.joins import LookupTable, lookup_join, spread
from geotopics.plans.lineage import materialize

_CELL_DEGREES = 0.1
_GLOBAL_GRID = Grid(-180, -90, 180, 90, _CELL_DEGREES)
_EDGES_PER_BAND = 4


def join_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points to the bounding boxes (`west`, `south`, `east`, `north`) that contain them, edges included.

    The join key is a one-degree cell. Out-of-range coordinates are clamped to the outermost cells.
    """

    def cell_index(column_name: str, max_degrees: int) -> Column:
        return floor(least(greatest(column_name, lit(-max_degrees)), lit(max_degrees)))

    box_cells = boxes.withColumn(
        "cell_x", explode(sequence(cell_index("west", 180), cell_index("east", 180)))
    )
    box_cells = box_cells.withColumn(
        "cell_y", explode(sequence(cell_index("south", 90), cell_index("north", 90)))
    )
    indexed_points = points.filter(is_finite("lng", "lat")).withColumns(
        {"cell_x": cell_index("lng", 180), "cell_y": cell_index("lat", 90)}
    )
    west, south, east, north = map(col, BBOX_SIDES)
    is_inside = col("lng").between(west, east) & col("lat").between(south, north)
    return (
        lookup_join(indexed_points, box_cells, ["cell_x", "cell_y"])
        .filter(is_inside)
        .drop("cell_x", "cell_y")
    )


def rectangle_topic_weights(
    points: DataFrame, areas: DataFrame, grid: Grid, threshold: float
) -> DataFrame:
    """Sum `weight` per `area_id` and `keyword` over the points inside both the grid and the rectangle.

    Keywords that can neither be the main topic nor exceed the threshold may be pooled under a null keyword.
    """
    cell_grid = grid.resized(_CELL_DEGREES)
    x0, y0, x1, y1 = map(col, BOUNDS_COLUMNS)
    overlaps_grid = (
        (x0 <= x1)
        & (y0 <= y1)
        & (x0 <= grid.x1)
        & (y0 <= grid.y1)
        & (x1 >= grid.x0)
        & (y1 >= grid.y0)
    )
    cell_ranges = areas.filter(is_finite(*BOUNDS_COLUMNS) & overlaps_grid).withColumns(
        {
            "ix0": cell_grid.x.index(x0),
            "iy0": cell_grid.y.index(y0),
            "ix1": cell_grid.x.index(x1),
            "iy1": cell_grid.y.index(y1),
        }
    )
    left, bottom, right, top = tile_bounds(cell_grid.x, cell_grid.y).values()
    is_interior = (x0 <= left) & (right < x1) & (y0 <= bottom) & (top < y1)
    covering = explode_range(cell_ranges).select(
        "area_id", *TILE_COLUMNS, *BOUNDS_COLUMNS, is_interior.alias("whole")
    )
    return _sum_covered_weights(
        assign_tiles(points, cell_grid),
        covering,
        inside_bounds(grid, x0, y0, x1, y1),
        1,
        threshold,
    )


def circle_topic_weights(
    points: DataFrame, areas: DataFrame, radius_km: float, top_n: int
) -> DataFrame:
    """Sum `weight` per `area_id` and `keyword` within a great-circle distance of the area's centre.

    Keywords that cannot rank in an area's `top_n` by weight may be pooled under a null keyword.
    """
    lng = col("centre_lng")
    lat = col("centre_lat")
    centres = areas.select(
        "area_id",
        ((col("x0") + col("x1")) / 2).alias("centre_lng"),
        ((col("y0") + col("y1")) / 2).alias("centre_lat"),
    ).filter(is_valid_coordinate(lng, lat))

    cells = explode_range(
        centres.withColumns(_circle_cell_range(lng, lat, radius_km / EARTH_RADIUS_KM))
    )
    cells = cells.withColumn("ix", pmod("ix", lit(_GLOBAL_GRID.x.count)))
    left, bottom, right, top = tile_bounds(_GLOBAL_GRID.x, _GLOBAL_GRID.y).values()
    cell_distance_km = haversine_km(lng, lat, (left + right) / 2, (bottom + top) / 2)
    half_diagonal_km = math.radians(_CELL_DEGREES) * EARTH_RADIUS_KM / math.sqrt(2)
    covering = cells.filter(cell_distance_km <= radius_km + half_diagonal_km).select(
        "area_id",
        *TILE_COLUMNS,
        lng,
        lat,
        (cell_distance_km < radius_km - half_diagonal_km).alias("whole")
    )
    is_within_radius = haversine_km(lng, lat, col("lng"), col("lat")) <= radius_km
    return _sum_covered_weights(
        assign_tiles(points, _GLOBAL_GRID),
        covering,
        is_within_radius,
        top_n,
        MAIN_TOPIC_ONLY,
    )


def _circle_cell_range(
    lng: Column, lat: Column, angular_radius: float
) -> dict[str, Column]:
    """Return a circle's bounding cell range, which may cross the antimeridian and spans all longitudes near a pole."""
    lat_delta = math.degrees(angular_radius)
    lng_delta = when(
        F.abs(lat) + lat_delta < 90,
        degrees(asin(math.sin(angular_radius) / cos(radians(lat)))),
    ).otherwise(180)
    first_ix = floor((lng - lng_delta - _GLOBAL_GRID.x0) / _CELL_DEGREES) - 1
    last_ix = floor((lng + lng_delta - _GLOBAL_GRID.x0) / _CELL_DEGREES) + 1
    return {
        "ix0": first_ix,
        "ix1": least(last_ix, first_ix + _GLOBAL_GRID.x.count - 1),
        "iy0": _GLOBAL_GRID.y.index(lat - lat_delta),
        "iy1": _GLOBAL_GRID.y.index(lat + lat_delta),
    }


def _sum_covered_weights(
    points: DataFrame,
    covering: DataFrame,
    contains_point: Column,
    top_n: int,
    threshold: float,
) -> DataFrame:
    """Sum weights per `area_id`. Interior (`whole`) cells are pre-aggregated; only points in boundary cells are tested."""
    point_weights = materialize(
        keyword_weights(
            usable_topics(points, [*TILE_COLUMNS, "lng", "lat"]),
            [*TILE_COLUMNS, "lng", "lat"],
        )
    )
    weight_bounds = LookupTable(
        point_weights.groupBy("keyword").agg(
            *(total.alias(name) for name, total in keyword_bounds().items())
        )
    )
    point_weights = materialize(weight_bounds.join(point_weights, ["keyword"]))
    cell_weights = materialize(
        keyword_weights(point_weights, [*TILE_COLUMNS, "ceiling", "drag"])
    )

    interior_cutoffs = lookup_join(
        covering.filter("whole"),
        compute_tile_cutoffs(cell_weights, TILE_COLUMNS, top_n),
        TILE_COLUMNS,
    )
    covering = materialize(
        covering.join(
            interior_cutoffs.groupBy("area_id").agg(F.max("bar").alias("bar")),
            "area_id",
            "left",
        )
    )
    interior_cells = covering.filter("whole").select("area_id", *TILE_COLUMNS, "bar")
    boundary_cells = covering.filter(~col("whole")).drop("whole")
    pooled_weights = materialize(
        spread(
            pool_non_candidates_for_areas(cell_weights, interior_cells, threshold),
            "keyword",
        )
    )
    interior_weights = LookupTable(interior_cells).multiply(
        pooled_weights, TILE_COLUMNS
    )
    boundary_weights = (
        LookupTable(boundary_cells)
        .multiply(point_weights.drop("drag"), TILE_COLUMNS)
        .filter(contains_point)
    )
    topic_columns = [
        "area_id",
        when(contends(col("ceiling"), threshold), col("keyword")).alias("keyword"),
        "weight",
    ]
    return keyword_weights(
        interior_weights.select(topic_columns).union(
            boundary_weights.select(topic_columns)
        ),
        ["area_id"],
    )


def zone_topic_weights(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum `weight` per `zone_id` and `keyword` over the points inside each zone, using the even-odd rule.

    Each zone is split into horizontal bands, so a point is only tested against the few edges at its latitude.
    """
    edges = materialize(_zone_edges(zones))

    def band_index(lat: Column) -> Column:
        return floor(
            (lat - col("south")) / (col("north") - col("south")) * col("bands")
        )

    edges_by_band = (
        edges.withColumn(
            "band",
            explode(
                sequence(
                    band_index(least("ay", "by")), band_index(greatest("ay", "by"))
                )
            ),
        )
        .groupBy("zone_id", "band")
        .agg(collect_list(struct("ax", "ay", "bx", "by")).alias("edges"))
    )
    candidates = join_boxes(
        position_weights(points),
        edges.select("zone_id", *BBOX_SIDES, "bands").distinct(),
    )
    candidates = lookup_join(
        candidates.withColumn("band", band_index(col("lat"))),
        edges_by_band,
        ["zone_id", "band"],
    )
    contained_points = candidates.filter(
        aggregate(
            "edges",
            lit(False),
            lambda is_odd, edge: is_odd != _crosses_eastward_ray(edge),
        )
    )
    return keyword_weights(contained_points, ["zone_id"])


def _zone_edges(zones: DataFrame) -> DataFrame:
    """Return the non-horizontal edges (`ax`, `ay`, `bx`, `by`) of valid rings, with their zone's bounds and band count."""
    ring = col("ring")
    is_valid_ring = (size(ring) >= 3) & forall(
        ring, lambda vertex: is_finite(get(vertex, 0), get(vertex, 1))
    )
    rings = zones.select("zone_id", explode("rings").alias("ring")).filter(
        is_valid_ring
    )
    next_vertices = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    endpoints = rings.select(
        "zone_id", inline(arrays_zip(ring, next_vertices)).alias("a", "b")
    )
    edges = endpoints.select(
        "zone_id",
        *(
            get(endpoint, i).alias(endpoint + axis)
            for endpoint in "ab"
            for i, axis in enumerate("xy")
        )
    )
    zone_window = Window.partitionBy("zone_id")
    return edges.filter(col("ay") != col("by")).withColumns(
        {
            "west": F.min(least("ax", "bx")).over(zone_window),
            "south": F.min(least("ay", "by")).over(zone_window),
            "east": F.max(greatest("ax", "bx")).over(zone_window),
            "north": F.max(greatest("ay", "by")).over(zone_window),
            "bands": ceil(count("*").over(zone_window) / _EDGES_PER_BAND),
        }
    )


def _crosses_eastward_ray(edge: Column) -> Column:
    ax, ay, bx, by = (edge[name] for name in ("ax", "ay", "bx", "by"))
    lng, lat = col("lng"), col("lat")
    return ((ay > lat) != (by > lat)) & (lng < ax + (lat - ay) / (by - ay) * (bx - ax))
