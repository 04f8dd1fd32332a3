"""Incremental ingestion: detect the rows added to an input table since it was last processed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from geotopics.plans.joins import LookupTable
from geotopics.plans.ranking import first_row_per_group


class IncrementalFileSource:
    """Finds new rows in a file-based table by comparing it with the receipts saved by the previous read.

    A receipt is a tracking record of a row's `key` and its `file` fingerprint. Unchanged files are skipped.
    The remaining rows are compared by key, including duplicate counts, only if some files were rewritten.
    """

    def __init__(
        self, source_df: DataFrame, keys: list[str], processed: DataFrame | None
    ) -> None:
        """`source_df` must come directly from a file reader. Rows with equal `keys` are treated as duplicates."""
        metadata_columns = [
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        ]
        fingerprint = xxhash64(*metadata_columns if source_df.inputFiles() else keys)
        df = source_df.select(
            "*", struct(*keys).alias("key"), fingerprint.alias("file")
        )
        self.rewritten = False
        self.all_receipts = self.added_receipts = df.select("key", "file")
        if processed is not None:
            removed = LookupTable(
                processed.select("file")
                .distinct()
                .join(df.select("file").distinct(), "file", "left_anti")
            )
            df = LookupTable(processed.select("file").distinct()).join(
                df, ["file"], "left_anti"
            )
            self.rewritten = not removed.is_empty
            self.added_receipts = df.select("key", "file")
            if self.rewritten:
                df = _subtract_known_rows(
                    df, removed.join(processed, ["file"], "left_semi").select("key")
                )
        self.new_rows = df.select(source_df.columns)


def _subtract_known_rows(df: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return rows whose `key` is not in `known_keys`, plus one row per additional occurrence of a known key."""
    duplicate_keys = (
        df.select("key").exceptAll(known_keys).join(known_keys, "key", "left_semi")
    )
    first_rows = first_row_per_group(
        df.join(duplicate_keys, "key", "left_semi"), ["key"], ["file"]
    )
    return df.join(known_keys, "key", "left_anti").unionByName(
        duplicate_keys.join(first_rows, "key")
    )
