"""Random points for demos and load tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, pmod, struct, xxhash64

DEMO_KEYWORDS = (
    "art",
    "cinema",
    "cycling",
    "elections",
    "food",
    "football",
    "games",
    "music",
    "travel",
    "weather",
)
_MAX_COORDINATE = 100
_TOPICS_PER_POINT = 3


def generate_synthetic_points(
    spark: SparkSession,
    count: int = 100_000,
    keywords: Sequence[str] = DEMO_KEYWORDS,
    seed: int = 0,
) -> DataFrame:
    """Generate points with integer coordinates from 0 to 100 and three keywords of weight 1, sampled with replacement.

    Random values are hashes of the point ID, so the rows depend on the seed but not on partitioning.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(salt)), lit(upper_bound)).cast("int")

    topics = [
        struct(
            lit(list(keywords))[random_int(f"topic {n}", len(keywords))].alias(
                "keyword"
            ),
            lit(1.0).alias("weight"),
        )
        for n in range(_TOPICS_PER_POINT)
    ]
    return spark.range(count).select(
        col("id").alias("point_id"),
        random_int("lat", _MAX_COORDINATE + 1).cast("double").alias("lat"),
        random_int("lng", _MAX_COORDINATE + 1).cast("double").alias("lng"),
        array(*topics).alias("topics"),
    )
