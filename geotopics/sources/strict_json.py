"""Strict JSON parsing on top of `from_json`.

By default, `from_json` ignores trailing content after the first value, accepts single quotes and NaN,
and coerces any value to a string where the schema declares one. Malformed records would pass as valid.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    substring_index,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from geotopics.plans.lineage import prevent_filter_pushdown

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a variant holds a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless the text is exactly one JSON value matching `schema`.

    Fields may be missing or null, and unknown fields are ignored.
    """
    target_type = DataType.fromDDL(schema)
    wrapper_schema = StructType(
        [
            StructField("value", _strings_as_variants(target_type)),
            StructField("damaged", StringType()),
        ]
    )
    parsed = from_json(
        concat(lit('{"value":'), text, lit("}")), wrapper_schema, _OPTIONS
    )
    df = prevent_filter_pushdown(df.withColumn(output_col, parsed), output_col)

    # Reject trailing content: it may parse inside the object wrapper above or this array wrapper, but never both.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    value = col(output_col)["value"]
    has_type_mismatch = coalesce(
        reduce(operator.or_, _string_type_violations(value, target_type), lit(False)),
        lit(False),
    )
    is_valid = (
        col(output_col)["damaged"].isNull() & is_single_value & ~has_type_mismatch
    )
    return prevent_filter_pushdown(
        df.withColumn(output_col, when(is_valid, value.cast(target_type))), output_col
    )


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_as_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _string_type_violations(value: Column, data_type: DataType) -> list[Column]:
    """Return conditions that detect non-string values wherever the schema declares a string."""
    if isinstance(data_type, StringType):
        return [~schema_of_variant(value).isin("STRING", "VOID")]
    if isinstance(data_type, StructType):
        return [
            check
            for field in data_type
            for check in _string_type_violations(value[field.name], field.dataType)
        ]
    if (
        isinstance(data_type, ArrayType)
        and _strings_as_variants(data_type) != data_type
    ):
        return [
            exists(
                value,
                lambda item: reduce(
                    operator.or_, _string_type_violations(item, data_type.elementType)
                ),
            )
        ]
    return []
