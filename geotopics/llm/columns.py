"""Helpers for adding computed columns to document DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

TextKernel = Callable[[pa.LargeBinaryArray], dict]

_CHUNK_BYTES = 1 << 20


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names.

    The struct is expanded through a generator expression so that downstream filters do not each recompute it.
    """
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", inline(array(temp_col)))
        .drop(temp_col)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it inside a higher-order function."""
    return transform(array(value), lambda bound: func(bound))[0]


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Return a short, non-null key shared by rows with the same id and text."""
    return concat_ws(":", xxhash64(text_or_empty(text_col)), col(id_col))


def uniform(*seeds: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def apply_text_kernel(text_col: str, kernel: TextKernel, schema: str) -> Column:
    """Apply `kernel` to the UTF-8 bytes of whole texts in an Arrow UDF, returning a struct that matches `schema`.

    Only the text column is serialised to Python. The kernel receives about 1 MB of texts per call, or a single
    longer text, and returns one sequence of values per field.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute(texts: pa.Array) -> pa.Array:
        results = map(kernel, _iter_chunks(texts.cast(pa.large_binary())))
        columns = (
            [pa.array(result[field.name], field.type) for field in fields]
            for result in results
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(arrays, fields=fields) for arrays in columns]
        )

    return arrow_udf(compute, struct_type)(text_or_empty(text_col).cast("binary"))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list lengths of a numeric list array."""
    return list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()


def _iter_chunks(texts: pa.LargeBinaryArray) -> Iterator[pa.LargeBinaryArray]:
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES, side="right") - 1,
        )
        yield texts[start:stop]
        start = stop
