"""Train keyword embeddings by factorizing the co-occurrence matrix.

Alternating least squares (ALS) keeps its factors partitioned, whereas Word2Vec would replicate the whole
vocabulary and its vectors on every machine.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    log1p,
    sqrt,
    struct,
    transform,
    when,
)

from geotopics.operators.keyword_network import build_keyword_edges
from geotopics.operators.points import keyword_point_counts
from geotopics.plans.joins import LookupTable, get_shuffle_partitions
from geotopics.plans.lineage import materialize, materialize_with_metrics
from geotopics.plans.ranking import rank_rows, top_n_per_group

_ITERATIONS = 6
_LINKS_PER_BLOCK = 5_000_000


def train_keyword_vectors(
    points: DataFrame, vector_size: int, seed: int = 0
) -> DataFrame:
    """Return each `keyword`'s `point_count` and unit-norm `vector`, or a zero vector if it never co-occurs."""
    spark = points.sparkSession
    edges, metrics = materialize_with_metrics(
        build_keyword_edges(points), total=F.sum("strength")
    )
    degrees = edges.groupBy("keyword").agg(F.sum("strength").alias("degree"))
    keywords = rank_rows(
        keyword_point_counts(points).join(degrees, "keyword", "left"),
        [],
        ["keyword"],
        rank="id",
    )
    id_lookup = LookupTable(keywords.select("keyword", "id", "degree"))
    for endpoint_col, als_col in (("keyword", "user"), ("other", "item")):
        edges = id_lookup.join(
            edges, [endpoint_col], names=[endpoint_col, als_col, f"{als_col}_degree"]
        )

    # With enough data all popular keywords co-occur, so only co-occurrence above chance indicates similarity.
    excess_strength = col("strength") - col("user_degree") / lit(
        metrics["total"]
    ) * col("item_degree")
    ratings = edges.filter(excess_strength > 0).select(
        "user", "item", log1p(excess_strength).alias("rating")
    )
    ratings, metrics = materialize_with_metrics(ratings, count=count("*"))

    zero_vector = array_repeat(lit(0.0), vector_size)
    if not metrics["count"]:
        return keywords.select("keyword", "point_count", zero_vector.alias("vector"))
    num_blocks = max(
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
        metrics["count"] // _LINKS_PER_BLOCK,
    )
    als = ALS(
        rank=vector_size,
        maxIter=_ITERATIONS,
        implicitPrefs=True,
        alpha=40.0,
        regParam=0.1,
        seed=seed,
    )
    factors = materialize(als.setNumBlocks(num_blocks).fit(ratings).userFactors)
    factors = factors.withColumn(
        "length", sqrt(_dot_product("features", "features", vector_size))
    )
    unit_vector = when(
        col("length") > 0, transform("features", lambda value: value / col("length"))
    )
    return keywords.join(factors, "id", "left").select(
        "keyword", "point_count", coalesce(unit_vector, zero_vector).alias("vector")
    )


def find_related_keywords(
    vectors: DataFrame, search_terms: list[str], limit: int
) -> DataFrame:
    """Return the top keywords by cosine `similarity` for each of a few `search` terms, scoring them all in one scan."""
    query_rows = (
        vectors.filter(col("keyword").isin(search_terms))
        .select("keyword", "vector")
        .collect()
    )
    query_structs = [
        struct(lit(keyword), lit(vector)) for keyword, vector in query_rows
    ]
    pairs = vectors.select(
        "*",
        inline(
            array(query_structs).cast(
                "array<struct<search string, sought array<double>>>"
            )
        ),
    )
    vector_size = len(query_rows[0].vector) if query_rows else 0
    scored = pairs.select(
        "search",
        "keyword",
        _dot_product("vector", "sought", vector_size).alias("similarity"),
    )
    top_matches = top_n_per_group(
        scored.filter(col("keyword") != col("search")),
        ["search"],
        [desc("similarity"), "keyword"],
        limit,
    )
    return top_matches.filter(col("similarity") > 0).select(
        "search", "rank", "keyword", "similarity"
    )


def _dot_product(left_col: str, right_col: str, vector_size: int) -> Column:
    return sum(
        (
            col(left_col)[i].cast("double") * col(right_col)[i]
            for i in range(vector_size)
        ),
        lit(0.0),
    )
