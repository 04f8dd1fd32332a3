"""Parsing of the raw feed: one line per post, mixed with notices, blank keep-alive lines and malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from geotopics.functions.times import parse_feed_time
from geotopics.schemas import FEED_POST_SCHEMA
from geotopics.sources.strict_json import is_blank, with_parsed_json

POST_COLUMNS = [
    "post_id",
    "created_at",
    "user_id",
    "lang",
    "entities",
    "coordinates",
    "place_id",
    "place",
]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each `payload`'s `kind` and the typed `POST_COLUMNS`, which are null unless it is a post.

    A line is `blank`, `malformed` (not exactly one JSON object matching the schema), a `post` (an object
    with an ID) or a `notice` (any other object). A post's raw payload is no longer needed and is set to null.
    """
    payload = col("payload")
    record = col("record")
    kind = (
        when(record["id"].isNotNull(), "post")
        .when(record.isNotNull(), "notice")
        .when(is_blank(payload), "blank")
        .otherwise("malformed")
    )
    post = when(record["id"].isNotNull(), record)
    return with_parsed_json(lines, "record", payload, FEED_POST_SCHEMA).select(
        *lines.drop("payload").columns,
        when(post.isNull(), payload).alias("payload"),
        kind.alias("kind"),
        post["id"].alias("post_id"),
        parse_feed_time(post["created_at"]).alias("created_at"),
        post["user"]["id"].alias("user_id"),
        post["lang"].alias("lang"),
        post["entities"].alias("entities"),
        post["coordinates"].dropFields("type").alias("coordinates"),
        post["place"]["id"].alias("place_id"),
        post["place"].dropFields("id").alias("place"),
    )


def post_lines(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed lines to posts, in the layout of the posts table."""
    return parsed_df.filter(col("kind") == "post").drop("kind", "payload")


def read_feed(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read the lines of landed feed files as `payload`, in one batch or as a stream of new files."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path, lineSep="\n").toDF("payload")


def read_posts(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read and parse the posts in landed feed files."""
    return post_lines(parse_lines(read_feed(spark, path, streaming)))
