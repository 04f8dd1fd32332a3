"""Recover the valid leading points of a malformed JSON array."""

import json
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull, lit, make_valid_utf8, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geotopics.plans.joins import lookup_join, spread
from geotopics.plans.lineage import materialize_as_table
from geotopics.schemas import POINT_SCHEMA
from geotopics.sources.point_files import parse_files_with_recovery
from geotopics.sources.strict_json import with_parsed_json

_LINE = ["file_id", "line_no"]
_ELEMENT = "file_id bigint, line_no int, start int, element string"
_ELEMENTS_PER_BATCH = 4096


def repair_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the points in `files`, each with its `file_id` and a `recovered` flag, and the unrecoverable text.

    A malformed array is recovered up to the first element that is not a complete, correctly typed point.
    Other malformed lines yield no points. The second DataFrame has one row per malformed line, with
    everything after the last recovered point in `lost_text`. A truncated character appears there as U+FFFD.
    """
    lines = parse_files_with_recovery(files)
    malformed = (
        lines.where(isnull("points"))
        .drop("points")
        .withColumn("line", make_valid_utf8("line"))
    )
    decoded = with_parsed_json(
        spread(_elements(malformed), *_LINE, "start"),
        "point",
        col("element"),
        POINT_SCHEMA,
    )
    elements = materialize_as_table(decoded.drop("element"))
    first_failures = (
        elements.where(isnull("point"))
        .groupBy(*_LINE)
        .agg(F.min("start").alias("stop"))
    )

    recovered = lookup_join(elements, first_failures, _LINE).where(
        col("start") < col("stop")
    )
    parsed = lines.select(
        "file_id", col("partial").alias("recovered"), inline("points")
    )
    unrecoverable = malformed.join(first_failures, _LINE).withColumn(
        "lost_text", substr("line", col("stop") + 1)
    )
    return parsed.union(
        recovered.select("file_id", lit(True), "point.*")
    ), unrecoverable.drop("line", "partial", "stop")


def _elements(lines: DataFrame) -> DataFrame:
    """Emit the text of each complete leading array `element` of a line, then a null element for the remainder.

    `start` is the end offset of the previous element. The boundary scan is sequential, but covers only the
    remainder of a `partial` line. Elements are emitted in small batches so that any task can decode them.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_ELEMENT))
    array_start_pattern = re.compile(r"\s*\[[ \t\r]*(?=\{)")
    separator_pattern = re.compile(r"[ \t\r]*,[ \t\r]*(?=\{)")

    def split_line(
        file_id: int, line_no: int, line: str, partial: bool
    ) -> Iterator[tuple]:
        decoder = json.JSONDecoder(parse_int=str)
        start = 0
        delimiter_match = (separator_pattern if partial else array_start_pattern).match(
            line
        )
        while delimiter_match:
            try:
                _, end = decoder.raw_decode(line, delimiter_match.end())
            except (json.JSONDecodeError, RecursionError):
                break
            yield file_id, line_no, start, line[delimiter_match.end() : end]
            start = end
            delimiter_match = separator_pattern.match(line, end)
        yield file_id, line_no, start, None

    def extract_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elements = (
            element
            for batch in batches
            for row in batch.to_pylist()
            for element in split_line(**row)
        )
        for element_batch in batched(elements, _ELEMENTS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*element_batch, strict=True))), schema=arrow_schema
            )

    return lines.select(
        col("file_id").cast("bigint"), "line_no", "line", "partial"
    ).mapInArrow(extract_elements, _ELEMENT)
