"""Keyword classification by propagating manual labels between keywords that co-occur in a point."""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    min_by,
    mode,
    size,
    struct,
    transform,
    when,
)

from geotopics.functions.topics import RELEVANCE_THRESHOLD
from geotopics.operators.points import keyword_point_counts, explode_keywords
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import materialize_with_metrics
from geotopics.plans.ranking import rank_rows

# Vote weight of a manual label, relative to a predicted category.
_LABEL_VOTE_WEIGHT = 10


def split_keywords(
    points: DataFrame, labels: DataFrame, test_every: int = 5
) -> DataFrame:
    """Return each frequent `keyword` with its unanimous `label` and its `role`: `train`, `test` or `unlabelled`."""
    consensus_labels = labels.groupBy("keyword").agg(
        when(F.min("category") == F.max("category"), F.min("category")).alias("label")
    )
    frequent_keywords = keyword_point_counts(points).filter(
        col("point_count") > RELEVANCE_THRESHOLD
    )
    keywords = frequent_keywords.join(consensus_labels, "keyword", "left").withColumn(
        "labelled", isnotnull("label")
    )
    role = (
        when(~col("labelled"), "unlabelled")
        .when(col("rank") % test_every == 0, "test")
        .otherwise("train")
    )
    return rank_rows(keywords, ["labelled"], ["keyword"]).select(
        "keyword", role.alias("role"), "label"
    )


def predict_categories(points: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add a `predicted` category to the output of `split_keywords`, using only the training labels.

    In the first round, labelled keywords vote on the keywords they co-occur with. In the second, those
    predictions also vote, with a lower weight, to cover keywords that never co-occur with a labelled one.
    Any remaining keywords fall back to the most frequent training category.
    """
    train_label = when(col("role") == "train", col("label"))
    keywords, metrics = materialize_with_metrics(
        keywords, commonest=mode(train_label, deterministic=True)
    )
    point_keywords = explode_keywords(points.filter(size("topics") > 1), "point_id")
    predictions = keywords.withColumn("predicted", train_label)
    for _ in range(2):
        vote_weight = (
            when(train_label.isNotNull(), _LABEL_VOTE_WEIGHT)
            .otherwise(1)
            .alias("votes")
        )
        voters = predictions.dropna(subset="predicted").select(
            "keyword", col("predicted").alias("own"), vote_weight
        )
        propagated_labels = _predict_by_vote(
            lookup_join(point_keywords, voters, ["keyword"], "left")
        )
        predictions = keywords.join(propagated_labels, "keyword", "left").withColumn(
            "predicted", coalesce(train_label, "predicted")
        )
    return predictions.withColumn(
        "predicted", coalesce("predicted", lit(metrics["commonest"]))
    )


def _predict_by_vote(point_keywords: DataFrame) -> DataFrame:
    """Return, for each keyword, the category with the most votes from co-occurring keywords.

    Votes are summed once per point and each keyword's own vote is subtracted, which avoids generating keyword pairs.
    """

    def sum_category_votes(category: Column) -> Column:
        category_votes = F.filter("members", lambda member: member["own"] == category)[
            "votes"
        ]
        return struct(
            category.alias("predicted"),
            aggregate(category_votes, lit(0), operator.add).alias("cast"),
        )

    neighbour_votes = col("cast") - when(
        col("own") == col("predicted"), col("votes")
    ).otherwise(0)
    vote_totals = (
        point_keywords.groupBy("point_id")
        .agg(collect_list(struct("keyword", "own", "votes")).alias("members"))
        .select(
            "members",
            inline(
                transform(
                    array_distinct(array_compact("members.own")), sum_category_votes
                )
            ),
        )
        .select("predicted", "cast", inline("members"))
        .groupBy("keyword", "predicted")
        .agg(F.sum(neighbour_votes).alias("votes"))
    )
    top_category = min_by("predicted", struct(-col("votes"), "predicted"))
    return (
        vote_totals.filter(col("votes") > 0)
        .groupBy("keyword")
        .agg(top_category.alias("predicted"))
    )
