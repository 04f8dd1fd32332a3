"""Synthetic documents and helpers for testing the corpus operators."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi ren tu sa vé dor pi ñe an ost".split()


def generate_text(
    seed: int, num_words: int = 80, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


# Null, empty, blank, short, special-character and very long texts; a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "two  WORDS"),
    (6, "ÉTÉ été İ ß \u00a0 \u2028 😀𐍈 \x00\x1c\x85 <s> </s> ▁x"),
    (7, generate_text(7, 200_000)),
    (8, "x" * 50_000),
    (9, generate_text(9)),
    (9, generate_text(9)),
    (9, generate_text(10)),
    (None, generate_text(11)),
    (None, generate_text(9)),
    (-5, generate_text(12)),
]


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a DataFrame with several partitions from (doc_id, text) records."""
    return make_df(spark, DOCUMENTS_SCHEMA, records).repartition(3)


def add_conflicting_columns(docs: DataFrame, *col_names: str) -> DataFrame:
    """Add the given columns and others that may collide with internal ones, all set to `mine`, plus a map column."""
    extra_cols = {
        name: lit("mine")
        for name in (*col_names, "key", "_key", "_record", "count", "a.b")
    }
    return docs.withColumns(extra_cols | {"tags": create_map(lit("k"), lit(1))})


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
