"""Fit latent themes with probabilistic latent semantic analysis (Hofmann, 1999), treating tiles as documents.

The model is a table with one row of theme weights per keyword and per tile. Each expectation-maximisation
(EM) iteration joins it to the tile weights and re-aggregates, so the vocabulary size is unbounded.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from geotopics.grid import TILE_COLUMNS
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import IterationStore, materialize_as_table
from geotopics.plans.ranking import rank_rows

# Convergence tolerance: stop when the mean log-likelihood per unit of weight improves by less than this.
_MIN_GAIN = 0.002
# A theme is initialised from one tile's keywords plus this fraction of every tile's, so no keyword starts at zero.
_BACKGROUND_WEIGHT = 0.05
# Lower bound on weights, to prevent underflow in long runs.
_EPSILON = 1e-100


def fit_themes(
    weights: DataFrame, num_themes: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fit themes to the positive tile weights, using their square roots so that one city cannot dominate every theme.

    Returns each theme's distribution over all keywords (`theme_no`, `rank`, `keyword`, `probability`), and
    each tile's distribution over themes (`ix`, `iy`, `theme_no`, `share`).
    """
    entries = materialize_as_table(
        weights.filter(col("weight") > 0).select(
            *TILE_COLUMNS, "keyword", sqrt("weight").alias("value")
        )
    )
    theme_cols = [f"theme{i}" for i in range(num_themes)]
    value = col("value")
    initial_weights = [
        value * (is_seed_tile.cast("int") + _BACKGROUND_WEIGHT)
        for is_seed_tile in _select_seed_tiles(entries, num_themes, seed)
    ]

    store = IterationStore(weights.sparkSession)
    log_likelihood = -math.inf
    gain = math.inf
    expected_counts = entries.withColumns(
        {
            "fit": lit(None).cast("double"),
            **dict(zip(theme_cols, initial_weights, strict=True)),
        }
    )
    while gain >= _MIN_GAIN:
        grouped = expected_counts.groupingSets(
            [["keyword"], TILE_COLUMNS], "keyword", *TILE_COLUMNS
        )
        model = store.hand_on(
            grouped.agg(
                *(F.sum(name).alias(name) for name in (*theme_cols, "value", "fit"))
            ),
            fit=F.sum("fit") / F.sum("value"),
            **{
                name: F.sum(when(isnotnull("keyword"), col(name)))
                for name in theme_cols
            },
        )
        keyword_probs = (col(name) / lit(store.measured[name]) for name in theme_cols)
        theme_shares = (
            col(name) / reduce(operator.add, map(col, theme_cols))
            for name in theme_cols
        )
        keywords = model.filter(isnotnull("keyword")).select(
            "keyword", array(*keyword_probs).alias("probabilities")
        )
        tiles = model.filter(isnull("keyword")).select(
            *TILE_COLUMNS, array(*theme_shares).alias("shares")
        )
        if store.measured[theme_cols[0]] is None:
            break
        if store.measured["fit"] is not None:
            log_likelihood, gain = (
                store.measured["fit"],
                store.measured["fit"] - log_likelihood,
            )
        expected_counts = _run_e_step(
            lookup_join(entries.join(keywords, "keyword"), tiles, TILE_COLUMNS),
            theme_cols,
        )

    def explode_by_theme(df: DataFrame, array_col: str, value_col: str) -> DataFrame:
        exploded = df.select(
            "*", posexplode(array_col).alias("theme_no", value_col)
        ).drop(array_col)
        return exploded.withColumn("theme_no", col("theme_no").cast("bigint"))

    theme_keywords = explode_by_theme(keywords, "probabilities", "probability")
    ranked = rank_rows(theme_keywords, ["theme_no"], [desc("probability"), "keyword"])
    return ranked.select(
        "theme_no", "rank", "keyword", "probability"
    ), explode_by_theme(tiles, "shares", "share")


def _select_seed_tiles(entries: DataFrame, num_themes: int, seed: int) -> list[Column]:
    """Return a predicate per theme that matches its seed tile: a high-weight tile dissimilar to the earlier seeds."""
    seed_predicates, is_selected = [], lit(False)
    for _ in range(num_themes):
        covered_keywords = (
            entries.filter(is_selected)
            .select("keyword", lit(True).alias("known"))
            .distinct()
        )
        uncovered_weight = F.sum(when(isnull("known"), col("value")))
        seed_score = (
            (uncovered_weight * (uncovered_weight / F.sum("value")) ** 2)
            .cast("float")
            .alias("promise")
        )
        tile_scores = (
            entries.join(covered_keywords, "keyword", "left")
            .groupBy(*TILE_COLUMNS)
            .agg(seed_score)
        )
        ix, iy, _ = tile_scores.orderBy(
            desc("promise"), xxhash64(lit(seed), *TILE_COLUMNS)
        ).first() or (0, 0, None)
        seed_predicates.append((col("ix") == ix) & (col("iy") == iy))
        is_selected |= seed_predicates[-1]
    return seed_predicates


def _run_e_step(entries: DataFrame, theme_cols: list[str]) -> DataFrame:
    """Split each entry's `value` across themes by posterior probability, and add its log-likelihood as `fit`."""
    joint_exprs = [f"probabilities[{i}] * shares[{i}]" for i in range(len(theme_cols))]
    count_exprs = (
        f"value * {joint} / chance + {_EPSILON} AS {name}"
        for joint, name in zip(joint_exprs, theme_cols, strict=True)
    )
    with_marginal = entries.selectExpr("*", f"{' + '.join(joint_exprs)} AS chance")
    return with_marginal.selectExpr("*", "value * ln(chance) AS fit", *count_exprs)
