"""Append-only logs of processed rows, used to prevent double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from geotopics.plans.lineage import materialize_with_metrics
from geotopics.sources.outputs import Output


def filter_new_rows(history: Output, df: DataFrame, keys: list[str]) -> DataFrame:
    """Materialize `df`, which must be unique on `keys`, and drop rows already in the append-only `history`.

    The last key is an ID. IDs increase over time, so filtering on the ID range of `df` lets the scan skip
    most of the history.
    """
    df, id_range = materialize_with_metrics(
        df, low=F.min(keys[-1]), high=F.max(keys[-1])
    )
    if not history.exists:
        return df
    return df.join(
        history.read().filter(col(keys[-1]).between(id_range["low"], id_range["high"])),
        keys,
        "left_anti",
    )


class Ledger:
    """A write-ahead log of the rows applied, or about to be applied, to a target table, in numbered loads.

    Rows are logged first, and the target then stores its last applied load in its metadata. After a failure
    between the two writes, the next update finds the load still pending and applies it exactly once.
    """

    def __init__(self, output: Output, keys: list[str], note: str = "loads") -> None:
        """`note` is the metadata key under which the target stores its last applied load number."""
        self._output = output
        self._keys = keys
        self._note = note

    @property
    def loads(self) -> int:
        """The latest load number."""
        return self._output.notes.get("loads", 0)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys have not been logged. Keys must be unique in `df`."""
        return filter_new_rows(self._output, df, self._keys)

    def beyond(self, df: DataFrame) -> DataFrame:
        """Subtract the logged rows from `df`, counting duplicates individually (`EXCEPT ALL`)."""
        return (
            df.exceptAll(self._output.read().select(df.columns))
            if self._output.exists
            else df
        )

    def record(self, df: DataFrame, target: Output) -> DataFrame:
        """Log `df` as a new load, and return all logged rows not yet applied to `target`."""
        self._output.append(
            df.withColumn("load_no", lit(self.loads + 1)), loads=self.loads + 1
        )
        return self._output.read().filter(
            col("load_no") > target.notes.get(self._note, 0)
        )
