"""Read and write points as JSON. Each line of a file holds an array of points or a single point."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    forall,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    overlay,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from geotopics.functions.numbers import finite_or_null
from geotopics.plans.joins import LookupTable, repartition_if_small, spread
from geotopics.plans.lineage import materialize, materialize_with_metrics
from geotopics.schemas import POINT_SCHEMA
from geotopics.sources.outputs import Output, Workspace
from geotopics.sources.strict_json import is_blank, with_parsed_json

# Text longer than this is split into chunks and parsed in parallel.
_PIECE_LENGTH = 262_144


def unpack_files(files: DataFrame, out: Workspace) -> DataFrame:
    """Extract points from a DataFrame of whole files, quarantining malformed lines in `unreadable_lines`."""
    parsed = parse_files(files).drop("line_no")
    out.output("unreadable_lines").replace(
        parsed.filter(isnull("points")).drop("points")
    )
    return _explode_points(parsed)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each non-blank line into a zero-based `line_no` and either `points` or the malformed `line`.

    The points of a very long line are split across multiple rows.
    """
    small_file_lines, large_file_lines = _split_lines_by_file_size(files)
    return materialize(_parse_lines(small_file_lines)).unionByName(
        _parse_in_chunks(large_file_lines)
    )


def parse_files_with_recovery(files: DataFrame) -> DataFrame:
    """Parse like `parse_files`, but recover the valid leading chunks of a long malformed array as `partial` rows.

    The malformed `line` is also flagged `partial` and holds only the remainder, starting at the comma
    after the recovered points.
    """
    small_file_lines, large_file_lines = _split_lines_by_file_size(files)
    return (
        materialize(_parse_lines(small_file_lines))
        .withColumn("partial", lit(False))
        .unionByName(_parse_leading_chunks(large_file_lines))
    )


def read_points(
    spark: SparkSession, path: str, quarantine: Output | None = None
) -> DataFrame:
    """Read points from a job's output or from the valid lines of the JSON files at `path`.

    Malformed lines are written to `quarantine` with their `file_name`. Raises `ValueError` if all are malformed.
    """
    if (output := Output(spark, path)).exists:
        return output.read()
    lines = (
        spark.read.text(path, lineSep="\n")
        .select("_metadata.file_path", "value")
        .toDF("file_name", "line")
    )
    is_long = octet_length("line") > _PIECE_LENGTH
    parsed = materialize(_parse_lines(lines.filter(~is_long))).unionByName(
        _parse_in_chunks(lines.filter(is_long))
    )
    if quarantine:
        quarantine.replace(parsed.filter(isnull("points")).drop("points"))
    if parsed.filter(isnotnull("points")).isEmpty() and not parsed.isEmpty():
        raise ValueError(f"no line of {path} is readable")
    return _explode_points(parsed.drop("file_name"))


def nullify_non_finite(points: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    topics = transform(
        "topics",
        lambda topic: topic.withField("weight", finite_or_null(topic["weight"])),
    )
    return points.withColumns(
        {
            "lat": finite_or_null(col("lat")),
            "lng": finite_or_null(col("lng")),
            "topics": topics,
        }
    )


def write_points(points: DataFrame, path: str) -> Output:
    """Overwrite the output at `path` with points in JSON Lines format, which can be read in parallel."""
    return Output(points.sparkSession, path, file_format="json").replace(
        nullify_non_finite(points)
    )


def _split_lines_by_file_size(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of small files and the lines of files large enough to parse in chunks."""

    def explode_lines(df: DataFrame) -> DataFrame:
        return df.select(
            "*", posexplode(split("file_text", "\n")).alias("line_no", "line")
        ).drop("file_text")

    is_large = octet_length("file_text") > _PIECE_LENGTH
    small_files = repartition_if_small(files.filter(~is_large))
    large_files = files.filter(is_large)
    return explode_lines(small_files), explode_lines(large_files)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest into `points`. The raw `line` is kept only if parsing fails."""
    line = col("line")
    point_array = col("many")
    single_point = col("one")
    parsed = with_parsed_json(
        lines.filter(~is_blank(line)),
        "many",
        when(_is_json_array(), line),
        f"array<struct<{POINT_SCHEMA}>>",
    )
    parsed = with_parsed_json(
        parsed, "one", when(~_is_json_array(), line), POINT_SCHEMA
    )
    points = when(single_point.isNotNull(), array(single_point)).when(
        forall(point_array, isnotnull), point_array
    )
    return parsed.select(*lines.columns, points.alias("points")).withColumn(
        "line", when(isnull("points"), line)
    )


def _parse_in_chunks(lines: DataFrame) -> DataFrame:
    """Run `_parse_lines` in parallel on chunks of long arrays, since one array may hold an entire dataset.

    Lines are split at likely point boundaries. If every chunk is a valid array, the boundaries were
    correct and the line is valid too. Otherwise the whole line is reparsed.
    """
    hashed = lines.withColumn("line_hash", xxhash64("line"))
    chunks = spread(_split_into_chunks(hashed).select(hashed.columns))
    parsed, metrics = materialize_with_metrics(
        _parse_lines(chunks), failures=count_if(isnull("points"))
    )
    if metrics["failures"]:
        failed_hashes = LookupTable(
            parsed.filter(isnull("points")).select("line_hash").distinct()
        )
        reparsed = _parse_lines(failed_hashes.join(hashed, ["line_hash"], "left_semi"))
        parsed = failed_hashes.join(parsed, ["line_hash"], "left_anti").unionByName(
            reparsed
        )
    return parsed.drop("line_hash")


def _parse_leading_chunks(lines: DataFrame) -> DataFrame:
    """Parse like `_parse_in_chunks`, but reparse a line only from its first failed chunk onward.

    The boundaries before that chunk were correct, so the line is valid if and only if the remainder is.
    """
    # Replace invalid UTF-8 so that character offsets are consistent between a line and its chunks.
    sanitized_line = when(_is_json_array(), make_valid_utf8("line")).otherwise(
        col("line")
    )
    hashed = lines.withColumn("line", sanitized_line).withColumn(
        "line_hash", xxhash64("line")
    )
    join_keys = ["line_hash"]
    chunks = spread(
        _split_into_chunks(hashed).select(
            *hashed.columns, "offset", length("piece").alias("length")
        )
    )
    parsed, metrics = materialize_with_metrics(
        _parse_lines(chunks), failures=count_if(isnull("points"))
    )
    output_columns = [*lines.columns, "points", "partial"]
    if not metrics["failures"]:
        return parsed.withColumn("partial", lit(False)).select(output_columns)

    first_failures = LookupTable(
        parsed.filter(isnull("points"))
        .groupBy(join_keys)
        .agg(F.min("offset").alias("stop"))
    )
    annotated = first_failures.join(parsed, join_keys, "left")
    is_before_failure = col("offset") < col("stop")
    chunk_lengths = (
        annotated.filter(isnotnull("stop"))
        .select(*join_keys, "offset", "length", "stop")
        .distinct()
    )
    remainder_offsets = LookupTable(
        chunk_lengths.groupBy(join_keys).agg(
            F.sum(when(is_before_failure, col("length")).otherwise(0)).alias("start")
        )
    )

    def replace_leading_char(char: str) -> Column:
        return when(col("start") > 0, overlay("line", lit(char), 1)).otherwise(
            col("line")
        )

    remainders = remainder_offsets.join(hashed, join_keys).withColumn(
        "line", substr("line", col("start") + 1)
    )
    remainders = materialize(
        _parse_lines(
            remainders.withColumn("line", replace_leading_char("["))
        ).withColumn("line", replace_leading_char(","))
    )
    remainders = remainders.withColumn("partial", isnull("points") & (col("start") > 0))
    partial_lines = LookupTable(
        remainders.filter("partial").select(*join_keys, "partial").distinct()
    )
    valid_chunks = partial_lines.join(
        annotated.filter(isnull("stop") | is_before_failure), join_keys, "left"
    ).fillna({"partial": False})
    return valid_chunks.select(output_columns).union(remainders.select(output_columns))


def _split_into_chunks(lines: DataFrame) -> DataFrame:
    """Return one row per chunk: its raw text (`piece`), index (`offset`) and text as a standalone array (`line`)."""
    chunk_pattern = rf'(?s).{{{_PIECE_LENGTH}}}.*?\}}(?=,\s*\{{"l(?:at|ng)")|.+'
    chunks = when(
        _is_json_array(), regexp_extract_all("line", lit(chunk_pattern), 0)
    ).otherwise(array("line"))
    exploded = lines.withColumn("pieces", chunks).select(
        "*", posexplode_outer("pieces").alias("offset", "piece")
    )
    with_open_bracket = when(
        col("offset") > 0, overlay("piece", lit("["), 1)
    ).otherwise(col("piece"))
    chunk_json = concat(
        with_open_bracket, when(col("offset") < size("pieces") - 1, "]").otherwise("")
    )
    return exploded.withColumn("line", chunk_json)


def _is_json_array() -> Column:
    return col("line").rlike(r"^\s*\[")


def _explode_points(parsed: DataFrame) -> DataFrame:
    return parsed.select("*", inline("points")).drop("line", "points")
