"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from geotopics.schemas import INPUT_SCHEMAS

START_TIME = datetime(2025, 3, 3)
NAN, INF = math.nan, math.inf


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(**offset)


def point(lng, lat, *topics, run_no=1) -> dict:
    """Build a point record. Each topic is a keyword (with weight 1), a (keyword, weight) pair or None."""
    pairs = [(topic, 1) if isinstance(topic, str) else topic for topic in topics]
    entries = [pair and {"keyword": pair[0], "weight": pair[1]} for pair in pairs]
    return {"run_no": run_no, "lng": lng, "lat": lat, "topics": entries}


def place(name, west, south, east, north, country="Italia") -> dict:
    """Build a tagged place with a rectangular bounding box."""
    ring = [[west, south], [west, north], [east, north], [east, south]]
    return {
        "place_type": "city",
        "name": name,
        "country": country,
        "bounding_box": {"coordinates": [ring]},
    }


def post(
    post_id, position, *hashtags, created_at=START_TIME, received_at=None, **overrides
) -> dict:
    """Build a post record, with exact coordinates unless `position` is None. `overrides` add or replace columns."""
    return {
        "post_id": post_id,
        "created_at": created_at,
        "received_at": received_at or created_at,
        "user_id": post_id,
        "entities": {
            "hashtags": [{"text": text} for text in hashtags],
            "user_mentions": [],
            "symbols": [],
        },
        "coordinates": None if position is None else {"coordinates": list(position)},
    } | overrides


def make_area(x0, y0, x1, y1) -> dict:
    """Build a saved area record from its bounding box."""
    return {"x0": x0, "y0": y0, "x1": x1, "y1": y1}


def make_arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from records. `schema` is a DDL string or the name of an input table.

    If a dict record omits the first column, it defaults to the 1-based row number.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(INPUT_SCHEMAS.get(schema, schema)))
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(arrow_schema.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(
        [{arrow_schema.names[0]: n} | record for n, record in enumerate(row_dicts, 1)],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from records. See `make_arrow_table` for the accepted inputs."""
    return spark.createDataFrame(
        make_arrow_table(schema, records), INPUT_SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def arrow_table_to_rows(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(
        arrow_table_to_rows(result.select(*columns or ["*"]).toArrow()), key=_sort_key
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, tolerating small floating-point rounding errors."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, repr(value) if isinstance(value, list | dict) else value)
        )
        for value in row
    ]
