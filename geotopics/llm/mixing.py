"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document a posterior p over the domains. At sampling rate r, a document of t tokens
adds r * t * p to the domains' expected token totals. Accelerated projected gradient descent finds the rates
that minimise the squared errors of those totals, each normalised by the domain's available tokens.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    avg,
    col,
    count_if,
    element_at,
    explode,
    floor,
    lit,
    zeroifnull,
)

from geotopics.llm.columns import (
    to_list_array,
    from_list_array,
    row_key,
    apply_text_kernel,
    uniform,
    unique_column_name,
    with_struct_fields,
)
from geotopics.llm.ftrl import (
    FtrlParams,
    HashingVectorizer,
    TextClassifier,
    train_classifier,
)
from geotopics.llm.training import sample_labelled_documents
from geotopics.llm.words import ALPHANUMERIC, split_words
from geotopics.plans.lineage import materialize_as_table


@dataclass(frozen=True)
class DomainModel:
    """A domain classifier and its domain names, in class index order."""

    domains: tuple[str, ...]
    classifier: TextClassifier

    def memberships(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count and domain posteriors. A token is a run of alphanumeric characters."""
        return split_words(texts, ALPHANUMERIC).counts, self.classifier.probabilities(
            texts
        )


@dataclass(frozen=True)
class DescentHistory:
    """The gradient descent steps that turn a uniform initial rate into per-document sampling rates.

    Each step stores a momentum and a per-domain residual, and its update depends only on a document's posteriors.
    Any task can therefore recompute the rates of its rows, which avoids rewriting or joining a rate table.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay all steps and return the sampling rate for each row of posteriors."""
        rates = prev_rates = np.full(len(posteriors), float(self.start))
        for momentum, residuals in self.steps:
            unclipped_rates = (
                rates
                + momentum * (rates - prev_rates)
                - (posteriors * residuals).sum(axis=1)
            )
            rates, prev_rates = np.clip(unclipped_rates, 0, self.max_rate), rates
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target (`wanted`) and expected token counts per domain."""

    model: DomainModel
    descent: DescentHistory
    available: dict[str, float]
    wanted: dict[str, float]
    expected: dict[str, float]

    def missed(self, tolerance: float) -> list[str]:
        """Return the domains whose expected tokens are off target by more than `tolerance` times the total target."""
        abs_tolerance = tolerance * sum(self.wanted.values())
        return [
            domain
            for domain, target in self.wanted.items()
            if abs(self.expected[domain] - target) > abs_tolerance
        ]


def train_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: list[str],
    *,
    label_col: str = "domain",
    max_rows: int = 10_000,
    hash_bits: int = 15,
    ftrl_params: FtrlParams = FtrlParams(epochs=2),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DomainModel:
    """Train a bag-of-words classifier for two or more `domains` on at most `max_rows` labelled documents.

    Null and unknown labels are ignored, and a document with several labels gets a soft label split across them.
    With no labels, the model predicts a uniform distribution over the domains.
    """
    if len(set(domains)) != len(domains) or len(domains) < 2:
        raise ValueError("name at least two domains, each once")
    label = col(label_col).cast("string")
    soft_labels = array(*(avg((label == domain).cast("double")) for domain in domains))
    sample = sample_labelled_documents(
        docs,
        labels.filter(label.isin(domains)),
        soft_labels,
        max_rows,
        id_col,
        text_col,
    )
    return DomainModel(
        tuple(domains),
        train_classifier(
            sample,
            HashingVectorizer(_extract_word_features, hash_bits),
            len(domains),
            ftrl_params,
        ),
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    *,
    size: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 5e-4,
    text_col: str = "text",
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] that yield `size` times the corpus's tokens in the proportions `targets`.

    A domain without a target gets weight 0. Infeasible targets are approached as closely as the bounds
    allow; compare `expected` with `wanted`. Each iteration is one pass over all documents' posteriors.
    The fit converges when a step changes no total by more than `tolerance` times the total target tokens.

    With `size=None` the mixture is as large as its scarcest domain allows at `max_rate`. A domain that is never
    a document's top prediction misses its target at any size, so it does not limit the size.
    """
    weights = np.array([targets.get(domain, 0) for domain in model.domains], float)
    if (
        set(targets) - set(model.domains)
        or not np.isfinite(weights).all()
        or weights.min() < 0
        or not weights.any()
    ):
        raise ValueError(
            "targets must give the model's domains weights that are not negative and not all zero"
        )
    if min(max_rate, tolerance) <= 0 or (size is not None and size <= 0):
        raise ValueError("size, max_rate and tolerance must be positive")

    scored = with_struct_fields(
        docs.select(text_col),
        _compute_rates(model, DescentHistory(1, max_rate), text_col),
    )
    memberships = materialize_as_table(scored.drop(text_col, "rate"))
    if size is None:
        size = max_rate * _min_supply_ratio(memberships, weights / weights.sum())
    history = DescentHistory(min(size, max_rate), max_rate)
    totals = prev_totals = _compute_expected_tokens(memberships, history, len(weights))
    available = totals / history.start
    target_totals = size * available.sum() * weights / weights.sum()
    abs_tolerance = tolerance * target_totals.sum()
    max_delta = np.inf
    while min(max_delta, np.abs(totals - target_totals).max()) > abs_tolerance:
        momentum = len(history.steps) / (len(history.steps) + 3)
        residuals = (
            totals + momentum * (totals - prev_totals) - target_totals
        ) / np.maximum(available, target_totals).clip(min=1)
        history = replace(history, steps=(*history.steps, (momentum, residuals)))
        totals, prev_totals = (
            _compute_expected_tokens(memberships, history, len(weights)),
            totals,
        )
        max_delta = np.abs(totals - prev_totals).max()
    tokens_by_domain = (
        dict(zip(model.domains, tokens.tolist(), strict=True))
        for tokens in (available, target_totals, totals)
    )
    return Mixture(model, history, *tokens_by_domain)


def assign_rates(
    docs: DataFrame,
    mixture: Mixture,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens`, `posteriors`, the predicted `domain`, the sampling `rate` and `copies`, without a shuffle.

    `copies` is the rate stochastically rounded using a hash of the seed, id and text, so its expected value is
    the rate and duplicate rows get the same count. A null or empty text has no tokens and gets the classifier's
    intercept-only posteriors. Ties resolve to the first domain. Existing columns with these names are overwritten.
    """
    draw_col = unique_column_name(docs, "draw")
    docs_with_draw = docs.withColumn(draw_col, _draw(seed, id_col, text_col))
    scored = with_struct_fields(
        docs_with_draw, _compute_rates(mixture.model, mixture.descent, text_col)
    )
    argmax_position = array_position("posteriors", array_max("posteriors")).cast("int")
    domain = element_at(lit(list(mixture.model.domains)), argmax_position)
    return scored.withColumns(
        {"domain": domain, "copies": _stochastic_round(col("rate"), col(draw_col))}
    ).drop(draw_col)


def resample(
    docs: DataFrame,
    mixture: Mixture,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Repeat each row `copies` times, as computed by `assign_rates`, leaving the schema unchanged."""
    copies_col = unique_column_name(docs, "copy")
    rate = _compute_rates(mixture.model, mixture.descent, text_col)["rate"]
    docs_with_copies = docs.withColumn(
        copies_col, _stochastic_round(rate, _draw(seed, id_col, text_col))
    )
    return docs_with_copies.withColumn(
        copies_col, explode(array_repeat(lit(True), col(copies_col)))
    ).drop(copies_col)


def _extract_word_features(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, ALPHANUMERIC)
    return words.owners, words.hashes


def _compute_rates(
    model: DomainModel, history: DescentHistory, text_col: str
) -> Column:
    def kernel(texts: pa.LargeBinaryArray) -> dict:
        token_counts, posteriors = model.memberships(texts)
        posterior_lists = to_list_array(
            posteriors.ravel(), np.full(len(texts), len(model.domains))
        )
        return {
            "n_tokens": token_counts,
            "posteriors": posterior_lists,
            "rate": history.rates(posteriors),
        }

    return apply_text_kernel(
        text_col, kernel, "n_tokens long, posteriors array<double>, rate double"
    )


def _min_supply_ratio(memberships: DataFrame, target_shares: np.ndarray) -> float:
    """Return the minimum ratio of token share to target share over targeted domains with documents, or 1 if none."""
    n_tokens = col("n_tokens")
    posteriors = [col("posteriors")[i] for i in range(len(target_shares))]
    totals = array(
        *(zeroifnull(F.sum(n_tokens * posterior)) for posterior in posteriors)
    )
    argmax_counts = array(
        *(count_if(posterior == array_max("posteriors")) for posterior in posteriors)
    )
    available, doc_counts = map(
        np.array, memberships.filter(n_tokens > 0).agg(totals, argmax_counts).first()
    )
    eligible = (target_shares > 0) & (doc_counts > 0)
    return (
        float((available[eligible] / target_shares[eligible]).min() / available.sum())
        if eligible.any()
        else 1.0
    )


def _compute_expected_tokens(
    memberships: DataFrame, history: DescentHistory, num_domains: int
) -> np.ndarray:
    def compute_batch_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(
            history.rates(from_list_array(posteriors)[0].reshape(-1, num_domains))
        )

    weighted = memberships.withColumn(
        "used", col("n_tokens") * arrow_udf(compute_batch_rates, "double")("posteriors")
    )
    totals = (
        zeroifnull(F.sum(col("used") * col("posteriors")[i]))
        for i in range(num_domains)
    )
    return np.array(weighted.agg(*totals).first())


def _draw(seed: int, id_col: str, text_col: str) -> Column:
    return uniform(lit(seed), row_key(id_col, text_col))


def _stochastic_round(rate: Column, uniform_draw: Column) -> Column:
    return floor(rate + uniform_draw).cast("int")
