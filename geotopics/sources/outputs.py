"""Versioned output directories that are never overwritten in place.

Every write goes to a new subdirectory, `version=N`, using Spark's standard writer. A small commit marker
is written last and lists the directories that now make up the output. A failed write therefore leaves the
previous version usable, and a job can read an output while writing its next version.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geotopics.plans.lineage import new_scratch_path
from geotopics.sources.folders import HadoopFolder
from geotopics.sources.inputs import empty_dataframe

_COMMIT_MARKER = "_PUBLISHED"
# Number of appended directories in one tier that are compacted into a single directory of the next tier.
_COMPACTION_FACTOR = 8


class WriteStep(NamedTuple):
    """Idempotency key of a numbered write, such as a streaming micro-batch. An output commits each only once."""

    writer: str
    number: int


class Output:
    """A versioned Parquet or JSON output that supports one writer at a time.

    Writes accept `notes`, JSON metadata that is committed together with the rows, and
    a `step`, which makes the write idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        by: str | None = None,
    ) -> None:
        """Open the latest committed version, if any. `by` is the partition column."""
        self.spark = spark
        self._root = HadoopFolder(spark, path)
        self._format = file_format
        self._by = by
        self._own_versions: set[str] = set()
        version_dirs = [
            name for name in self._root.children() if name.startswith("version=")
        ]
        versions = sorted(
            (int(name.removeprefix("version=")) for name in version_dirs), reverse=True
        )
        self._last_number = versions[0] if versions else 0
        marker = next(
            filter(
                self._root.exists,
                (f"version={version}/{_COMMIT_MARKER}" for version in versions),
            ),
            None,
        )
        self._marker = (
            json.loads(self._root.read_text(marker))
            if marker
            else {"folders": [], "notes": {}, "steps": {}}
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return "schema" in self._marker

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata of the current version."""
        return self._marker["notes"]

    def has_taken(self, step: WriteStep | None) -> bool:
        """Return whether this step, or a later one from the same writer, has been committed."""
        return (
            step is not None
            and self._marker["steps"].get(step.writer, -1) >= step.number
        )

    def folders(self, partitions: list | None = None) -> list[str]:
        """Return the current version's data directories, optionally limited to `partitions`."""
        return [f"{self._root.path}/{name}" for name in self._folders_of(partitions)]

    def partitions(self) -> list[str]:
        """Return the values of all non-empty partitions as strings."""
        return sorted(
            {name.partition(f"/{self._by}=")[2] for name in self._marker["folders"]}
        )

    def read(self, partitions: list | None = None) -> DataFrame:
        """Read the current version, optionally limited to `partitions`."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been published in {self._root.path}")
        return self._load(self._folders_of(partitions))

    def with_stored(self, df: DataFrame, partitions: list | None = None) -> DataFrame:
        """Union `df` with the matching columns of the current version, if one exists."""
        return (
            df.union(self.read(partitions).select(*df.columns)) if self.exists else df
        )

    def replace(
        self, df: DataFrame, step: WriteStep | None = None, **notes: Any
    ) -> Output:
        """Replace the current data and metadata with `df` and `notes`."""
        return self._publish(df, [], step, notes)

    def append(
        self,
        df: DataFrame,
        step: WriteStep | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
        **notes: Any,
    ) -> Output:
        """Append `df` to the current data.

        Directories are compacted in tiers, so both the directory count and the write amplification
        grow logarithmically with the number of appends. `condense` is applied to the rows being compacted.
        """
        num_appends = self._marker.get("appends", 0) + 1
        retained_dirs = list(self._marker["folders"])
        dirs_to_compact = []
        tier_appends = num_appends
        while tier_appends % _COMPACTION_FACTOR == 0:
            dirs_to_compact += [
                retained_dirs.pop() for _ in range(_COMPACTION_FACTOR - 1)
            ]
            tier_appends //= _COMPACTION_FACTOR
        if dirs_to_compact:
            df = condense(df.union(self._load(dirs_to_compact).select(*df.columns)))
        return self._publish(df, retained_dirs, step, self.notes | notes, num_appends)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: list,
        step: WriteStep | None = None,
        **notes: Any,
    ) -> Output:
        """Replace `partitions` with `df`, leaving the files of other partitions untouched."""
        replaced_dirs = set(self._folders_of(partitions))
        retained_dirs = [
            name for name in self._marker["folders"] if name not in replaced_dirs
        ]
        return self._publish(df, retained_dirs, step, self.notes | notes)

    def _load(self, dirs: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._marker["schema"])
        if not dirs:
            return empty_dataframe(self.spark, schema)
        reader = (
            self.spark.read.format(self._marker["format"])
            .schema(schema)
            .option("basePath", self._root.path)
        )
        return reader.load([f"{self._root.path}/{name}" for name in dirs]).select(
            *schema.names
        )

    def _folders_of(self, partitions: list | None) -> list[str]:
        if partitions is None:
            return self._marker["folders"]
        partition_dirs = {f"{self._by}={value}" for value in partitions}
        return [
            name
            for name in self._marker["folders"]
            if name.partition("/")[2] in partition_dirs
        ]

    def _publish(
        self,
        df: DataFrame,
        retained_dirs: list[str],
        step: WriteStep | None,
        notes: dict,
        num_appends: int = 0,
    ) -> Output:
        if self.has_taken(step):
            return self
        self._last_number += 1
        version_dir = f"version={self._last_number}"
        marker = {
            "format": self._format,
            "schema": df.schema.jsonValue(),
            "folders": retained_dirs + self._write(df, version_dir),
            "appends": num_appends,
            "notes": notes,
            "steps": self._marker["steps"]
            | ({step.writer: step.number} if step else {}),
        }
        self._root.write_text(f"{version_dir}/{_COMMIT_MARKER}", json.dumps(marker))
        previous_marker, self._marker = self._marker, marker
        self._drop_own_versions(needed=previous_marker["folders"] + marker["folders"])
        self._own_versions.add(version_dir)
        return self

    def _write(self, df: DataFrame, version_dir: str) -> list[str]:
        df.write.save(
            f"{self._root.path}/{version_dir}",
            self._format,
            "errorifexists",
            partitionBy=self._by,
        )
        if self._by is None:
            return [version_dir]
        return [
            f"{version_dir}/{name}"
            for name in self._root.children(version_dir)
            if name.startswith(f"{self._by}=")
        ]

    def _drop_own_versions(self, needed: list[str]) -> None:
        """Delete versions that the last two commits no longer reference, but only those written by this instance."""
        expired_dirs = self._own_versions - {name.partition("/")[0] for name in needed}
        for version_dir in expired_dirs:
            self._root.remove(version_dir)
        self._own_versions -= expired_dirs


class Workspace:
    """The root directory for a job's outputs. Defaults to a new path in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = str(path).rstrip("/") if path else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def output(
        self, name: str, *, file_format: str = "parquet", by: str | None = None
    ) -> Output:
        """Open the named output."""
        return Output(self.spark, self.path(name), file_format=file_format, by=by)
