"""Tests for text statistics against a pure Python reference, and for robust fitting with injected outliers."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from geotopics.llm import jobs
from geotopics.llm.robust import RobustGaussian, chi_square_quantile
from geotopics.llm.rules import apply_quality_rules, add_text_statistics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
COUNT_COLS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, fragments = Random(0), ["a ", "#b\n", "\n", "a\r\n"]
    repetitive_docs = [
        (n, "".join(rng.choices(fragments, [9, 3, 1, 1], k=n - 100)))
        for n in range(100, 200)
    ]
    stats_df = add_text_statistics(
        add_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS + repetitive_docs), "n_words"
        )
    )
    assert_same_rows(
        rows(stats_df, "doc_id", *COUNT_COLS),
        [
            (n, *brute_force_counts(text))
            for n, text in EDGE_CASE_ROWS + repetitive_docs
        ],
    )
    assert "Python" not in get_physical_plan(stats_df)


def test_cohort_fit_is_robust_to_outliers(strained_spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4000)
    # These outliers look normal in each dimension alone, and are numerous enough to cause masking in a non-robust fit.
    outliers = rng.normal([2, -2], 0.1, (800, 2))
    records = [(1, *x) for x in inliers.tolist()] + [
        (2, *x) for x in (np.vstack([inliers, outliers]) + 50).tolist()
    ]
    estimator = RobustGaussian([0.01, 0.01], support=0.75)
    fits_df = estimator.fit(
        make_df(strained_spark, "cohort bigint, x0 double, x1 double", records)
    )
    clean_fit, contaminated_fit = rows(fits_df, "m0", "m1", "p0_0", "p0_1", "p1_1")
    assert clean_fit[:2] == pytest.approx((0, 0), abs=0.1) and contaminated_fit[
        :2
    ] == pytest.approx((50, 50), abs=0.1)
    assert clean_fit[2:] == pytest.approx(
        np.linalg.inv(covariance)[np.triu_indices(2)], rel=0.15
    )
    assert contaminated_fit[2:] == pytest.approx(clean_fit[2:], rel=0.4)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)


def test_detects_outliers_per_language_and_source_regardless_of_duplicates(
    strained_spark,
):
    def generate_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    inliers = [(n, generate_text(n), "en", "books") for n in range(100, 300)]
    inliers += [(n, generate_tabular_text(n), "en", None) for n in range(300, 340)]
    outliers = [
        (1, generate_tabular_text(1), "en", "books"),
        (2, generate_text(2), "en", None),
        (3, generate_text(3).upper(), "en", "rare"),
    ]
    outliers += [(n, generate_tabular_text(1), "en", "books") for n in range(400, 550)]
    small_cohort_docs = [
        (4, generate_text(4), "en", "rare"),
        (None, generate_text(5), None, None),
        (None, generate_text(5), None, None),
    ]
    base_rule_failures = [
        (6, None, "en", "books"),
        (7, generate_text(7, 19), "en", "books"),
        (8, generate_text(8, 20) * 3, "en", "books"),
    ]
    docs_df = add_conflicting_columns(
        make_df(
            strained_spark,
            SOURCE_DOCUMENTS_SCHEMA,
            inliers + outliers + small_cohort_docs + base_rule_failures,
        ),
        "kept",
        "cohort",
        "x0",
    )
    actual = rows(
        apply_quality_rules(docs_df, min_cohort=30), "doc_id", "base_failed", "kept"
    )
    expected = [(n, False, True) for n, *_ in inliers + small_cohort_docs] + [
        (n, False, False) for n, *_ in outliers
    ]
    assert_same_rows(
        actual, expected + [(n, True, False) for n, *_ in base_rule_failures]
    )


def test_applies_only_base_rules_when_too_few_rows_to_fit(spark):
    repeated_phrase = " ".join([*map(str, range(15)), "and", *map(str, range(15))])
    texts = [
        f"{repeated_phrase} {generate_text(1, 69)}",
        f"{repeated_phrase} {generate_text(1, 68)}",
        generate_text(3, 20),
    ]
    records = [(n, text, "en", "books") for n, text in enumerate(texts, 1)]
    actual = rows(
        apply_quality_rules(make_df(spark, SOURCE_DOCUMENTS_SCHEMA, records)),
        "doc_id",
        "n_repeat_words",
        "distance",
        "kept",
    )
    assert actual == [(1, 30, None, True), (2, 30, None, False), (3, 0, None, True)]
    assert rows(apply_quality_rules(make_df(spark, SOURCE_DOCUMENTS_SCHEMA, []))) == []


def test_drops_low_quality_sample_documents_and_keeps_clean_ones(spark, sample_dir):
    actual = rows(
        jobs.quality_rules(spark, sample_dir),
        "doc_id",
        *COUNT_COLS,
        "base_failed",
        "kept",
    )
    expected_counts = [
        (row["doc_id"], *brute_force_counts(row["text"]))
        for row in read_sample_table(sample_dir, "documents")
    ]
    expected = [
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected_counts
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(sample_dir, "labels")
    }
    assert (
        np.mean(
            [
                kept
                for n, *_, base_failed, kept in actual
                if labels.get(n) == 1 and not base_failed
            ]
        )
        > 0.98
    )
    assert np.mean([kept for n, *_, kept in actual if labels.get(n) == 0]) < 0.1
