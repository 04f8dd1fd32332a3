"""Persist tile weights together with the grid that defines their tile indexes."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geotopics.grid import TILE_COLUMNS, Box, Grid
from geotopics.operators.grids import filter_tiles_by_box
from geotopics.operators.tiles import tile_topic_weights
from geotopics.operators.weights import keyword_weights
from geotopics.sources.outputs import Output, WriteStep, Workspace


class TileStore:
    """A table with one row per tile and keyword (`ix`, `iy`, `keyword`, `weight`); empty tiles are not stored.

    Files are sorted by tile and keyword, so a map view skips the files and row groups of other tiles,
    and a hot tile can span several files.
    """

    def __init__(
        self, spark: SparkSession, path: str, selected_grid: Grid | None = None
    ) -> None:
        """Open a store. If it holds tiles for multiple grids, `selected_grid` specifies which to read."""
        self.output = Output(spark, path)
        self._path, self._choice = path, selected_grid

    @classmethod
    def of(cls, out: Workspace, selected_grid: Grid | None = None) -> TileStore:
        """Open the `tiles` store in a job's workspace."""
        return cls(out.spark, out.path("tiles"), selected_grid)

    @property
    def grid(self) -> Grid:
        """The grid that the stored tiles were built on."""
        if "grid" in self._built().notes:
            return Grid(**self.output.notes["grid"])
        stored_grids = set(self.merged_grids().values())
        if len(stored_grids) != 1 and self._choice not in stored_grids:
            raise ValueError(
                f"choose one of the grids that {self._path} holds: {', '.join(sorted(map(str, stored_grids)))}"
            )
        return stored_grids.pop() if len(stored_grids) == 1 else self._choice

    def weights(self) -> DataFrame:
        """Return the weight of every tile and keyword."""
        df = self._built().read()
        num_parts = len(self.output.folders())
        if "grids" in self.output.notes:
            grid_ids = [
                grid_id
                for grid_id, grid in self.merged_grids().items()
                if grid == self.grid
            ]
            df = df.filter(col("grid_id").isin(grid_ids))
            num_parts = len(grid_ids)
        df = df.select(*TILE_COLUMNS, "keyword", "weight")
        return keyword_weights(df, TILE_COLUMNS) if num_parts > 1 else df

    def view(self, box: Box) -> DataFrame:
        """Return the weights of the tiles that intersect a bounding box."""
        return filter_tiles_by_box(self.weights(), self.grid, box)

    def save(self, weights: DataFrame, grid: Grid) -> TileStore:
        """Overwrite the tiles and the grid together, discarding any previous metadata."""
        return self.save_sorted(weights.orderBy(*TILE_COLUMNS, "keyword"), grid)

    def save_sorted(self, weights: DataFrame, grid: Grid) -> TileStore:
        """Like `save`, but skip the shuffle for weights already sorted by tile, such as those from another store."""
        self.output.replace(weights, grid=asdict(grid))
        return self

    def save_merged(self, weights: DataFrame, grids: dict[int, Grid]) -> TileStore:
        """Overwrite the store with tiles from multiple grids, keyed by `grid_id`. Equal grids are summed on read."""
        grid_metadata = {str(grid_id): asdict(grid) for grid_id, grid in grids.items()}
        self.output.replace(
            weights.orderBy("grid_id", *TILE_COLUMNS, "keyword"), grids=grid_metadata
        )
        return self

    def update(
        self,
        weights: DataFrame,
        grid: Grid,
        step: WriteStep | None = None,
        **metadata: Any,
    ) -> TileStore:
        """Overwrite the store with weights derived from it, preserving its metadata. Extra columns are stored too."""
        validate_grid(self.output, grid)
        metadata = self.output.notes | metadata | {"grid": asdict(grid)}
        self.output.replace(weights.orderBy(*TILE_COLUMNS, "keyword"), step, **metadata)
        return self

    def add(
        self, weights: DataFrame, grid: Grid, step: WriteStep | None = None
    ) -> TileStore:
        """Increment the stored weights, usually without rewriting existing data."""
        validate_grid(self.output, grid)
        self.output.append(
            weights.sortWithinPartitions(*TILE_COLUMNS),
            step,
            _aggregate_and_sort_weights,
            grid=asdict(grid),
        )
        return self

    def merged_grids(self) -> dict[int, Grid]:
        """Return the grids that were passed to `save_merged`."""
        return {
            int(grid_id): Grid(**grid)
            for grid_id, grid in self.output.notes["grids"].items()
        }

    def _built(self) -> Output:
        if not self.output.exists:
            raise FileNotFoundError(
                f"the tile store {self._path} has not been built yet"
            )
        return self.output


def _aggregate_and_sort_weights(increments: DataFrame) -> DataFrame:
    return keyword_weights(increments, TILE_COLUMNS).orderBy(*TILE_COLUMNS, "keyword")


def validate_grid(tiles: Output, grid: Grid) -> None:
    """Raise `ValueError` if the store uses a different grid or was written by `save_merged`."""
    if "grids" in tiles.notes:
        raise ValueError(
            "the store was merged from dumps, and can only be read or replaced"
        )
    if tiles.exists and (stored_grid := Grid(**tiles.notes["grid"])) != grid:
        raise ValueError(f"the store holds tiles of {stored_grid}, not of {grid}")


def build_store(points: DataFrame, grid: Grid, out: Workspace) -> TileStore:
    """Aggregate `points` into tiles and overwrite the workspace's tile store."""
    return TileStore.of(out).save(tile_topic_weights(points, grid), grid)
