"""Append-only JSON archive of the points from successive collection runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from geotopics.operators.points import POINT_COLUMNS
from geotopics.plans.lineage import materialize_with_metrics
from geotopics.schemas import POINT_SCHEMA
from geotopics.sources.arrivals import IncrementalFileSource
from geotopics.sources.inputs import empty_dataframe
from geotopics.sources.outputs import Workspace
from geotopics.sources.point_files import nullify_non_finite


class PointArchive:
    """An archive of points, each tagged with the `run_no` that added it. Runs append to the existing points."""

    def __init__(self, out: Workspace) -> None:
        """Open the latest committed version of the workspace's `points` output."""
        self._out = out
        self._saved = out.output("points", file_format="json")

    def read(self) -> DataFrame:
        """Read all archived points, or return an empty DataFrame if the archive does not exist."""
        if self._saved.exists:
            return self._saved.read()
        return empty_dataframe(
            self._out.spark, StructType.fromDDL(f"run_no bigint, {POINT_SCHEMA}")
        )

    def add(
        self,
        run_no: int,
        source: str,
        source_df: DataFrame,
        keys: list[str],
        to_points: Callable[[DataFrame], DataFrame],
        save_receipts: Callable[[], list[str]] | None = None,
    ) -> DataFrame:
        """Append and return the points for rows not yet ingested from `source`; see `IncrementalFileSource`.

        Points and receipts are committed atomically, so a failed run can be retried. Nothing is saved if there
        are no new points. Sources that are subsets of one table can write their receipts in a single pass:
        `save_receipts` then returns the directories that hold this source's receipts.
        """
        receipts = self._saved.notes.get("receipts", {})
        processed = (
            self._out.spark.read.parquet(*receipts[source])
            if source in receipts
            else None
        )
        file_source = IncrementalFileSource(source_df, keys, processed)
        new_points = to_points(file_source.new_rows).select(
            lit(run_no).cast("bigint").alias("run_no"), *POINT_COLUMNS
        )
        new_points, metrics = materialize_with_metrics(
            nullify_non_finite(new_points), count=count("*")
        )
        if metrics["count"]:
            if save_receipts:
                receipt_dirs = save_receipts()
            else:
                receipt_dirs = (
                    self._out.output(f"receipts/{source}")
                    .replace(file_source.all_receipts)
                    .folders()
                )
            self._saved.append(new_points, receipts=receipts | {source: receipt_dirs})
        return new_points
