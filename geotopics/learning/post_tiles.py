"""Predict a post's tile from its keywords with naive Bayes.

Each keyword's tile distribution is smoothed towards the distribution of all posts. A tile where the keyword
was never seen then contributes nothing to a score, so the model is as sparse as the data. The model is kept
as a table because no single machine could hold a weight for every keyword and tile.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    min_by,
    size,
    struct,
)

from geotopics.functions.kernels import likeliest_tiles
from geotopics.grid import TILE_COLUMNS
from geotopics.plans.joins import block_count, lookup_join, with_hash_block
from geotopics.plans.lineage import materialize_with_metrics
from geotopics.sources.outputs import Output

# Pseudo-counts to tune over: how many posts from the overall distribution are added to a keyword's own posts.
_SMOOTHING_CANDIDATES = [1, 3, 10, 30, 100]
_KEYWORDS_PER_BLOCK = 250_000


def tune_smoothing(train_df: DataFrame, val_df: DataFrame) -> int:
    """Return the smallest smoothing that maximises accuracy on `val_df` for a model trained on `train_df`."""
    predictions = _predict_per_smoothing(
        val_df.select("post_id", "keywords", *TILE_COLUMNS),
        *_compute_evidence(train_df),
        _SMOOTHING_CANDIDATES,
    )
    correct_exprs = (
        count_if(col(f"guess{i}") == struct(*TILE_COLUMNS))
        for i in range(len(_SMOOTHING_CANDIDATES))
    )
    correct_counts = list(predictions.agg(*correct_exprs).first())
    return _SMOOTHING_CANDIDATES[correct_counts.index(max(correct_counts))]


def train_tile_model(train_df: DataFrame, smoothing: float, model: Output) -> Output:
    """Write each `keyword`'s per-tile `evidence`, recording the tile with the most posts as the fallback prediction."""
    evidence, fallback_tile = _compute_evidence(train_df)
    return model.replace(evidence, busiest=fallback_tile, smoothing=smoothing)


def predict_tiles(posts: DataFrame, model: Output) -> DataFrame:
    """Predict the most likely tile (`predicted_ix`, `predicted_iy`) per `post_id`. An empty model yields no rows."""
    posts = posts.select("post_id", "keywords")
    predictions = _predict_per_smoothing(
        posts, model.read(), model.notes["busiest"], [model.notes["smoothing"]]
    )
    predicted_cols = (
        col(f"guess0.{name}").alias(f"predicted_{name}") for name in TILE_COLUMNS
    )
    return predictions.select("post_id", *predicted_cols)


def _compute_evidence(train_df: DataFrame) -> tuple[DataFrame, dict]:
    """Return each keyword's tiles with their lift, and the tile with the most posts.

    Lift is the keyword's post count in a tile divided by that tile's share of all posts.
    """
    tile_counts, metrics = materialize_with_metrics(
        train_df.groupBy(*TILE_COLUMNS).agg(count("*").alias("tile_posts")),
        posts=F.sum("tile_posts"),
        **{
            name: min_by(name, struct(-col("tile_posts"), *TILE_COLUMNS))
            for name in (*TILE_COLUMNS, "tile_posts")
        },
    )
    keyword_counts = (
        train_df.select(*TILE_COLUMNS, explode("keywords").alias("keyword"))
        .groupBy("keyword", *TILE_COLUMNS)
        .count()
    )
    lift = col("count") / col("tile_posts") * lit(metrics.pop("posts"))
    entries = collect_list(struct(*TILE_COLUMNS, "tile_posts", lift.alias("lift")))
    return (
        lookup_join(keyword_counts, tile_counts, TILE_COLUMNS)
        .groupBy("keyword")
        .agg(entries.alias("evidence")),
        metrics,
    )


def _predict_per_smoothing(
    posts: DataFrame, evidence: DataFrame, fallback_tile: dict, smoothings: list[float]
) -> DataFrame:
    """Replace each post's `keywords` with one predicted tile per smoothing value (`guess0`, `guess1`, ...).

    Posts are scored in blocks of bounded size. Each block receives a keyword's evidence once, however many of
    its posts use the keyword, and the per-tile scores are never shuffled.
    """
    total_keywords = posts.agg(F.sum(size("keywords"))).first()[0] or 0
    scorable_posts = posts.filter(
        (size("keywords") > 0) & lit(fallback_tile["tile_posts"] is not None)
    )
    blocked_posts = with_hash_block(
        scorable_posts,
        "post_id",
        block_count(posts.sparkSession, total_keywords, _KEYWORDS_PER_BLOCK),
    )
    block_keywords = (
        blocked_posts.select("block", explode("keywords"))
        .toDF("block", "keyword")
        .distinct()
    )

    fallback_cols = [
        lit(fallback_tile[name]).cast("bigint").alias(name)
        for name in (*TILE_COLUMNS, "tile_posts")
    ]
    candidate_tiles = array_append(
        coalesce("evidence", array()), struct(*fallback_cols, lit(0.0).alias("lift"))
    )
    # Force a sort-merge join: a saved model is far smaller on disk than in memory, so Spark would wrongly broadcast it.
    block_evidence = block_keywords.join(
        evidence.hint("merge"), "keyword", "left"
    ).withColumn("evidence", candidate_tiles)

    prediction_fields = [
        f"guess{i} struct<ix: bigint, iy: bigint>" for i in range(len(smoothings))
    ]
    schema = ", ".join(
        [*map(" ".join, blocked_posts.drop("keywords").dtypes), *prediction_fields]
    )
    cogrouped = blocked_posts.groupBy("block").cogroup(block_evidence.groupBy("block"))
    return cogrouped.applyInArrow(
        partial(likeliest_tiles, smoothings=smoothings), schema
    ).drop("block")
