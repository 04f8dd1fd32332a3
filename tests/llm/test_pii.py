"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import re
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from geotopics.llm import jobs, pii_spans
from geotopics.llm.pii import SpanModel, find_personal_data, redact, train_span_model
from geotopics.llm.pii_examples import generate_synthetic_examples
from geotopics.llm.pii_spans import (
    candidate_spans,
    extract_span_features,
    find_strict_spans,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@. -+():1😀٣",
    "b.c",
    "a@b.c",
    "0255",
    "256",
    "1.2.3",
    "4111",
    "4111111111111111",
    "DE89 ",
]
EXPECTED_REDACTIONS = {
    "😀 write to ann.lee@post.example.org now": "😀 write to [EMAIL] now",
    "or annlee [at] example [dot] org today": "or [EMAIL] today",
    "ring (415) 555-0132 after six": "ring [PHONE] after six",
    "both +1 (415) 555-0132 4111111111111111 run together": "both [PHONE] [CARD] run together",
    "paid with 3782 822463 10005 there": "paid with [CARD] there",
    "from 2001:db8:85a3::8a2e:73 and 192.0.2.17": "from [IP] and [IP]",
    "her ssn is 123-45-6789.": "her ssn is [NATIONAL_ID].",
    "pay DE89 3704 0044 0532 0130 00 soon": "pay [IBAN] soon",
    "set password=9f2c41d07be35a6c81 first": "set password=[SECRET] first",
}
NON_PII_TEXTS = [
    "see commit 9f2c41d07be35a6c81d07be35a6c819f2c41d07b for more",
    "order 4155550132 left on 2024-03-15 at 12:30:05",
    "a code 4111111111111112 and version 999.1.2.3 in 1914-2014",
]


def passes(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def brute_force_pii_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [(kind, *match.span()) for kind, match in matches if passes(kind, match[0])]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(
        generate_synthetic_examples(
            documents(
                spark, EDGE_CASE_ROWS + [(n, generate_text(n)) for n in range(100, 200)]
            )
        )
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_brute_force_and_features_have_equal_length(text):
    assert find_strict_spans(text) == brute_force_pii_spans(text)
    assert (
        len({len(extract_span_features(text, span)) for span in candidate_spans(text)})
        <= 1
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "1.", "+1", ":", "=", "a dot ", "a at a.", "AB12 "]
)
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    text = unit * (60_000 // len(unit)) + " @"
    start_time = time.process_time()
    find_strict_spans(text), candidate_spans(text)
    assert time.process_time() - start_time < 5


def test_email_prefilter_drops_no_candidates(monkeypatch):
    at_variants = ["@", " @ ", " at ", " At ", " AT ", "[at]", " (At) ", "{AT}"]
    dot_variants = [".", " dot ", " Dot ", " DOT ", " [dot] ", "(dot)", "{Dot}"]
    texts = [
        f"jane{at}example{dot}com" for at, dot in product(at_variants, dot_variants)
    ]
    candidates = list(map(candidate_spans, texts))
    assert all(
        ("email", 0, len(text)) in spans
        for text, spans in zip(texts, candidates, strict=True)
    )
    monkeypatch.setattr(pii_spans, "_MAIL_HINT", re.compile(""))
    assert candidates == list(map(candidate_spans, texts))


def test_model_redacts_non_strict_formats_and_ignores_non_pii(spark, model):
    records = list(enumerate([*EXPECTED_REDACTIONS, *NON_PII_TEXTS, None]))
    assert rows(redact(documents(spark, records), model)) == [
        (doc_id, EXPECTED_REDACTIONS.get(text, text)) for doc_id, text in records
    ]


def test_redacts_obfuscated_emails_but_not_website_mentions(spark, model):
    obfuscated_emails = [
        "jane at example [dot] com",
        "jane at example(dot)com",
        "Jane At Example Dot Com",
    ]
    expected = {
        f"ask {address} today": "ask [EMAIL] today" for address in obfuscated_emails
    }
    expected["write to jane at example.com today"] = "write to [EMAIL] today"
    mentions = [
        "now available at example.com",
        "look at www.example.org",
        "look at setup.py",
    ]
    expected |= {text: text for text in mentions}
    assert rows(redact(documents(spark, list(enumerate(expected))), model)) == list(
        enumerate(expected.values())
    )


def test_detects_pii_in_held_out_examples(spark, model):
    holdout_df = generate_synthetic_examples(
        documents(spark, [(n, generate_text(n)) for n in range(50)]), count=9000
    ).offset(8000)
    result_df = find_personal_data(
        holdout_df.select("text", col("spans").alias("truth")), model
    )
    expected, predicted = set(), set()
    for text, expected_spans, predicted_spans in rows(
        result_df, "text", "truth", "spans"
    ):
        expected |= {(text, span["start"], span["end"]) for span in expected_spans}
        predicted |= {(text, span["start"], span["end"]) for span in predicted_spans}
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


def test_finds_pii_at_end_of_long_text_and_none_in_edge_case_rows(spark, model):
    long_text = EDGE_CASE_ROWS[6][1]
    result_df = find_personal_data(
        add_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, (99, f"{long_text} a@b.example")]),
            "spans",
        ),
        model,
    )
    expected_span = {
        "kind": "email",
        "start": len(long_text) + 1,
        "end": len(long_text) + 12,
        "strict": True,
        "probability": 1.0,
    }
    assert_same_rows(
        rows(result_df, "doc_id", "spans"),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [(99, [expected_span])],
    )


def test_finds_only_strict_spans_without_training_examples(spark):
    model = train_span_model(generate_synthetic_examples(documents(spark, []), count=0))
    assert (
        model == SpanModel()
        and rows(find_personal_data(documents(spark, []), model)) == []
    )
    assert rows(
        redact(documents(spark, [(1, "a@b.example (415) 555-0132")]), model)
    ) == [(1, "[EMAIL] (415) 555-0132")]


def test_sample_counts_and_digests_match_strict_spans(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }
    actual = rows(jobs.personal_data(spark, sample_dir))
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, spans in actual:
        strict_spans = [
            ":".join(map(str, span)) for span in brute_force_pii_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in strict_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        assert set(strict_spans) <= set(spans.split(",")) and (
            not spans or re.search("[0-9@]", texts[doc_id])
        )
