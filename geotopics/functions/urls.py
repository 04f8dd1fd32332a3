"""Column expressions for parsing logged request URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    regexp_extract,
    substr,
    substring_index,
    translate,
    try_url_decode,
)

_PADDED_DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)


def extract_url_path(url: Column) -> Column:
    """Return the part of the URL before the query string."""
    return substring_index(url, "?", 1)


def parse_decimal_parameter(url: Column, name: str) -> Column:
    """Parse the first value of a query parameter, decoded and trimmed, as a double; null unless it is a decimal number."""
    query = substr(url, length(extract_url_path(url)) + 2)
    encoded = regexp_extract(query, rf"(?:^|&){name}(?:=([^&]*))?(?:&|\z)", 1)
    decoded = try_url_decode(translate(encoded, "+", " "))
    return regexp_extract(decoded, _PADDED_DECIMAL_PATTERN, 1).try_cast("double")
