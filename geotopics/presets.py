"""Default grids and bounding boxes for jobs."""

from geotopics.grid import Box, Grid

ITALY = Grid(9, 36, 17, 48, tile_size=1)
ITALY_HALF = ITALY.resized(0.5)
ITALY_FINE = ITALY.resized(0.1)
ITALY_UNEVEN = ITALY.resized(0.7)
EUROPE = Grid(-10, 36, 18, 58, tile_size=1)

COLLECTION_GEOFENCE = Box(9.53, 36.14, 17.13, 48.19)
TRENTINO = Box(10, 45, 12, 47)
