"""Tests for URL rules and the fallback language models used when no rule matches. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from geotopics.llm import jobs
from geotopics.llm.urls import classify_urls, compute_log_likelihood_ratios, match_rules
from tests.llm.support import (
    get_physical_plan,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows

PAGES_SCHEMA = "page_id bigint, url string"
CASES = {
    "https://A.Example.NET/en/X?q=/de/": ("a.example.net", "/en/X", "example.net/en/"),
    "http://example.net/en": ("example.net", "/en", "net/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?to=http://a.net/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "http://planet/": ("planet", "/", None),
    "ftp://É.example.com/de/a\nb#c": ("É.example.com", "/de/a\nb", "example.com/de/"),
    "x://a.org/fr/" + "long/" * 20_000: ("a.org", "/fr/" + "long/" * 20_000, "org/fr/"),
    "file:///etc": ("", "/etc", None),
    "example.net/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def fit_witten_bell(texts, order):
    counts_by_context = defaultdict(Counter)
    for padded in (f"{'^' * order}{text}$" for text in texts):
        for i in range(order, len(padded)):
            for size in range(order + 1):
                counts_by_context[padded[i - size : i]][padded[i]] += 1

    def mean_log_likelihood(text):
        padded, total = f"{'^' * order}{text}$", 0
        for i in range(order, len(padded)):
            probability = 1 / 128
            for char_counts in filter(
                None,
                (counts_by_context[padded[i - size : i]] for size in range(order + 1)),
            ):
                probability = (
                    char_counts[padded[i]] + len(char_counts) * probability
                ) / (char_counts.total() + len(char_counts))
            total += math.log(probability)
        return total / (len(text) + 1)

    return mean_log_likelihood


def test_applies_longest_matching_rule_and_classifies_all_edge_case_urls(
    strained_spark,
):
    records = [*enumerate(CASES), (0, next(iter(CASES))), (None, None)]
    pages_df = add_conflicting_columns(
        make_df(strained_spark, PAGES_SCHEMA, records),
        "host",
        "Verdict",
        "log_ratio",
        "spelling",
        "digest",
    )
    classified_df = classify_urls(pages_df, jobs.URL_RULES)
    actual = rows(
        classified_df, "page_id", "host", "path", "rule", "verdict", "log_ratio"
    )
    assert_same_rows(
        [row[:4] for row in actual],
        [(page_id, *CASES[url]) for page_id, url in records],
    )
    for _, host, _, rule, verdict, ratio in actual:
        assert verdict == jobs.URL_RULES.get(rule, verdict if host else "allow") and (
            ratio is None
        ) == (not host)
    assert "Python" not in get_physical_plan(classified_df)


def test_log_likelihood_ratios_match_reference_markov_models(spark):
    labeled_urls = [
        ("ab.org/a", 1, 0),
        ("abc.org/é", 1, 0),
        ("win.biz/ab", 0, 1),
        ("ab.biz", 1, 1),
        ("new😀.org/win", 0, 0),
    ]
    urls_df = make_df(
        spark,
        "name string, spelling string, allow bigint, block bigint",
        [(row[0], *row) for row in labeled_urls],
    )
    allow_model, block_model = (
        fit_witten_bell([row[0] for row in labeled_urls if row[label_index]], 3)
        for label_index in (1, 2)
    )
    expected = [
        (name, block_model(name) - allow_model(name)) for name, *_ in labeled_urls
    ]
    assert_same_rows(
        rows(compute_log_likelihood_ratios(urls_df, urls_df, 3), "name", "log_ratio"),
        expected,
    )


def test_unmatched_urls_are_classified_like_similar_matched_urls(spark):
    def make_url(n, domain):
        site, section = ("casino-win", "bonus") if n % 2 else ("library", "books")
        return f"http://{site}-{generate_text(n, 1).strip('.')}.{domain}/{section}"

    matched_urls = [(n, make_url(n, "biz" if n % 2 else "edu")) for n in range(400)]
    unmatched_urls = [(n, make_url(n, "info")) for n in range(400, 440)]
    classified_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, matched_urls + unmatched_urls),
        {"biz/": "block", "edu/": "allow"},
    ).filter("rule IS NULL")
    for page_id, verdict, probability in rows(
        classified_df, "page_id", "verdict", "block_probability"
    ):
        assert (
            verdict == ("block" if page_id % 2 else "allow")
            and abs(probability - page_id % 2) < 0.1
        )


def test_classifies_every_sample_page(spark, sample_dir):
    actual = rows(jobs.url_verdicts(spark, sample_dir), "page_id", "rule", "verdict")
    assert [row[0] for row in actual] == sorted(
        row["page_id"] for row in read_sample_table(sample_dir, "pages")
    )
    assert {verdict for _, rule, verdict in actual if rule is None} == {
        "allow",
        "block",
    }


def test_only_rules_block_when_training_data_lacks_a_class(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, "http://a.net/"), (2, "http://a.net.org/")]
    )
    classified_df = classify_urls(pages_df, {"net/": "block"})
    assert rows(classified_df, "page_id", "verdict", "log_ratio") == [
        (1, "block", None),
        (2, "allow", None),
    ]
    assert rows(classify_urls(make_df(spark, PAGES_SCHEMA, []), {})) == []
    with pytest.raises(ValueError):
        match_rules(pages_df, {"net/": "maybe"})
