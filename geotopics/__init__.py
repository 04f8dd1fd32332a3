"""Build topic maps from geotagged posts with Spark."""

from geotopics.grid import Box, Grid

__all__ = ["Box", "Grid"]
__version__ = "0.1.0"
