"""Unsupervised detection of automated authors (bots).

Bots tend to repeat keywords. Each of an author's posts after the first is a Bernoulli trial that succeeds
if it repeats their most frequent keyword, and authors are modelled as a three-component binomial mixture
with different repeat rates, fitted by expectation maximization (EM). For an author with few posts the
prior dominates, so they are assigned to the common components regardless of what they posted.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    transform,
)

from geotopics.functions.topics import (
    extract_entity_texts,
    main_topic,
    extract_keywords,
)
from geotopics.operators.posts import deduplicate_posts
from geotopics.plans.lineage import materialize


class MixtureComponent(NamedTuple):
    """A component's mixing weight (`share`) and the `rate` at which its authors repeat their top keyword."""

    share: float
    rate: float


# Initial components for EM: varied, focused and automated authors. They also act as a prior: rates are
# shrunk towards them with a pseudo-count of `_PRIOR_POST_COUNT`, so an empty component keeps its meaning.
_INITIAL_COMPONENTS = (
    MixtureComponent(0.8, 0.05),
    MixtureComponent(0.19, 0.3),
    MixtureComponent(0.01, 0.95),
)
_PRIOR_POST_COUNT = 50
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.002


def build_author_profiles(posts: DataFrame) -> DataFrame:
    """Aggregate posts into one profile per `user_id`.

    `post_count` counts the posts that have keywords, `favourite_keyword` is the most frequent keyword,
    and `favourite_posts` counts the posts that contain it.
    """
    user_keywords = deduplicate_posts(
        posts.withColumn("texts", extract_entity_texts())
    ).select(
        "user_id",
        posexplode_outer(extract_keywords("texts")).alias("offset", "keyword"),
    )
    keyword_counts = user_keywords.groupBy("user_id", "keyword").agg(
        count("keyword").alias("weight"), count_if(col("offset") == 0).alias("posts")
    )
    top_topic = main_topic()
    return keyword_counts.groupBy("user_id").agg(
        F.sum("posts").alias("post_count"),
        top_topic["keyword"].alias("favourite_keyword"),
        top_topic["weight"].alias("favourite_posts"),
    )


def fit_author_mixture(profiles: DataFrame) -> list[MixtureComponent]:
    """Fit the mixture with EM. The last component represents automated authors.

    Authors with identical counts are aggregated into one weighted row before fitting.
    """
    histogram = materialize(profiles.groupBy("post_count", "favourite_posts").count())
    components = list(_INITIAL_COMPONENTS)
    for _ in range(_MAX_ITERATIONS):
        previous, components = components, _run_em_step(histogram, components)
        if (
            max(
                abs(new.rate - old.rate)
                for new, old in zip(components, previous, strict=True)
            )
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return components


def _run_em_step(
    histogram: DataFrame, components: list[MixtureComponent]
) -> list[MixtureComponent]:
    """Run one EM iteration: compute the posteriors (E-step), then re-estimate each component (M-step)."""
    trials, successes = _trials_and_successes()
    expected_authors = col("belief") * col("count")
    component_totals = (
        _with_posteriors(histogram, components)
        .select(*histogram.columns, posexplode("belief").alias("habit", "belief"))
        .groupBy("habit")
        .agg(
            F.sum(expected_authors).alias("authors"),
            F.sum(expected_authors * trials),
            F.sum(expected_authors * successes),
        )
        .collect()
    )
    total_authors = sum(row.authors for row in component_totals)
    updated_components = list(components)
    for index, author_count, trial_count, success_count in component_totals:
        prior = _INITIAL_COMPONENTS[index]
        rate = (success_count + prior.rate * _PRIOR_POST_COUNT) / (
            trial_count + _PRIOR_POST_COUNT
        )
        updated_components[index] = MixtureComponent(
            (author_count + prior.share) / (total_authors + 1), rate
        )
    return updated_components


def score_authors(profiles: DataFrame, components: list[MixtureComponent]) -> DataFrame:
    """Add the posterior `probability` that an author is automated, and `is_automated` (probability above 0.5)."""
    probability = col("belief")[len(components) - 1]
    scored = _with_posteriors(profiles, components).withColumns(
        {"probability": probability, "is_automated": probability > 0.5}
    )
    return scored.drop("belief")


def _trials_and_successes() -> tuple[Column, Column]:
    return greatest(col("post_count") - 1, lit(0)), greatest(
        col("favourite_posts") - 1, lit(0)
    )


def _with_posteriors(
    profiles: DataFrame, components: list[MixtureComponent]
) -> DataFrame:
    """Add `belief`, an array with the posterior probability of each component given an author's counts."""
    trials, successes = _trials_and_successes()
    log_joint_probs = (
        math.log(share)
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
        for share, rate in components
    )
    unnormalized_probs = transform(
        "logs", lambda log_prob: exp(log_prob - array_max("logs"))
    )
    posteriors = transform(
        "odds", lambda prob: prob / aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    )
    return (
        profiles.withColumn("logs", array(*log_joint_probs))
        .withColumn("odds", unnormalized_probs)
        .withColumn("belief", posteriors)
        .drop("logs", "odds")
    )
