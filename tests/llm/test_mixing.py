"""Tests for data mixing with soft domain assignments."""

from collections import Counter

import numpy as np
import pytest

from geotopics.llm import jobs
from geotopics.llm.mixing import assign_rates, fit_mixture, resample, train_domain_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, domain string"
SYLLABLES_BY_DOMAIN = {
    "news": "ba be bi bo".split(),
    "code": "xu xy zu zy".split(),
    "law": "qa qe qi qo".split(),
}
DOMAIN_BY_DOC_ID = {
    n: "law" if n % 10 == 0 else "code" if n % 10 < 3 else "news"
    for n in range(100, 500)
}
SINGLE_DOMAIN_DOCS = [
    (n, generate_text(n, 30 + n % 50, SYLLABLES_BY_DOMAIN[domain]))
    for n, domain in DOMAIN_BY_DOC_ID.items()
]
MIXED_DOMAIN_DOCS = [
    (
        n,
        generate_text(n, 30, SYLLABLES_BY_DOMAIN["news"])
        + " "
        + generate_text(n, 30, SYLLABLES_BY_DOMAIN["code"]),
    )
    for n in range(500, 600)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *DOMAIN_BY_DOC_ID.items(),
            (None, "law"),
            (1, None),
            (2, "other"),
            (9, "law"),
            (9, "code"),
        ],
    )
    return train_domain_model(
        documents(spark, SINGLE_DOMAIN_DOCS + EDGE_CASE_ROWS),
        labels,
        list(SYLLABLES_BY_DOMAIN),
    )


def collect_as_arrays(rates_df):
    return map(
        np.array, zip(*rows(rates_df, "n_tokens", "rate", "posteriors"), strict=True)
    )


def test_expected_tokens_match_targets_with_mixed_domain_documents(spark, model):
    docs = documents(spark, SINGLE_DOMAIN_DOCS + MIXED_DOMAIN_DOCS)
    targets = {"news": 2, "code": 2, "law": 1}
    mixture = fit_mixture(docs, model, targets)
    tokens, rates, posteriors = collect_as_arrays(assign_rates(docs, mixture))
    assert (posteriors.max(axis=1) < 0.9).sum() > 50 and rates.min() >= 0
    assert (tokens * rates) @ posteriors / tokens.sum() == pytest.approx(
        [0.4, 0.4, 0.2], abs=0.003
    )
    assert (tokens * rates) @ posteriors == pytest.approx(
        list(mixture.expected.values())
    )


def test_infeasible_targets_converge_to_constrained_optimum(spark, model):
    docs = documents(spark, SINGLE_DOMAIN_DOCS + MIXED_DOMAIN_DOCS)
    mixture = fit_mixture(docs, model, {"code": 1, "law": 3}, max_rate=2)
    tokens, rates, posteriors = collect_as_arrays(assign_rates(docs, mixture))
    target_tokens = np.array(list(mixture.wanted.values()))
    available_tokens = tokens @ posteriors
    optimal_rates = np.ones(len(rates))
    for _ in range(5000):
        relative_error = (
            (tokens * optimal_rates) @ posteriors - target_tokens
        ) / np.maximum(available_tokens, target_tokens)
        optimal_rates = np.clip(optimal_rates - posteriors @ relative_error, 0, 2)
    assert 0 <= rates.min() and rates.max() == 2
    assert (tokens * rates) @ posteriors == pytest.approx(
        (tokens * optimal_rates) @ posteriors, abs=0.01 * tokens.sum()
    )


def test_resample_replicates_rows_by_copy_count_and_preserves_columns(spark, model):
    mixture = fit_mixture(
        documents(spark, SINGLE_DOMAIN_DOCS), model, {"news": 1, "code": 1, "law": 1}
    )
    docs = add_conflicting_columns(
        documents(spark, SINGLE_DOMAIN_DOCS + EDGE_CASE_ROWS),
        "rate",
        "copies",
        "n_tokens",
        "_draw",
    )
    rate_rows = rows(assign_rates(docs, mixture), "doc_id", "copies", "rate")
    resampled_df = resample(docs, mixture)
    assert len(rate_rows) == len(SINGLE_DOMAIN_DOCS + EDGE_CASE_ROWS) and all(
        abs(copies - rate) < 1 for _, copies, rate in rate_rows
    )
    assert resampled_df.schema == docs.schema
    assert rows(resampled_df, "doc_id", "rate") == [
        (doc_id, "mine") for doc_id, copies, _ in rate_rows for _ in range(copies)
    ]
    domain_counts = Counter(
        DOMAIN_BY_DOC_ID[doc_id]
        for doc_id, copies, _ in rate_rows
        for _ in range(copies)
        if doc_id in DOMAIN_BY_DOC_ID
    )
    assert all(
        abs(count / domain_counts.total() - 1 / 3) < 0.06
        for count in domain_counts.values()
    )


def test_sample_language_shares_match_target_weights(spark, sample_dir):
    rates_pdf = jobs.mixing_rates(spark, sample_dir).toPandas()
    for language, weight in jobs.LANGUAGE_WEIGHTS.items():
        expected_tokens = (
            rates_pdf.n_tokens * rates_pdf.rate * rates_pdf[f"p_{language}"]
        ).sum()
        assert expected_tokens / rates_pdf.n_tokens.sum() == pytest.approx(
            weight, abs=0.002
        )


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_is_unchanged(spark, records):
    docs = documents(spark, records)
    mixture = fit_mixture(
        docs,
        train_domain_model(docs, make_df(spark, LABELS_SCHEMA, []), ["a", "b"]),
        {"a": 1},
    )
    assert rows(resample(docs, mixture)) == records


@pytest.mark.parametrize("targets", [{}, {"news": -1, "law": 2}, {"poetry": 1}])
def test_rejects_invalid_targets(spark, model, targets):
    with pytest.raises(ValueError):
        fit_mixture(documents(spark, []), model, targets)
