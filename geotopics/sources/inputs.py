"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from geotopics.schemas import INPUT_SCHEMAS
from geotopics.sources.folders import HadoopFolder


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, optional: bool = False
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or a directory, with its declared schema.

    Returns an empty DataFrame if an `optional` table is missing.
    """
    if optional and not HadoopFolder(spark, data_dir).exists(f"{table_name}.parquet"):
        return empty_dataframe(spark, StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )
