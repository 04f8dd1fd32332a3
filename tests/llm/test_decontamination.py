"""Tests that compare winnowing-based decontamination with a brute-force n-gram search."""

import re
from random import Random

import duckdb
import pytest

from geotopics.llm import jobs
from geotopics.llm.decontamination import drop_contaminated, find_overlaps
from geotopics.llm.jobs_sql import BENCHMARK_OVERLAP
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(f"q{n}" for n in range(13))


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(records, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        width = min(window, len(words := tokenize_words(text)))
        for start in range(len(words) - width + 1 if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + width], set()).add(
                item_id
            )
    for doc_id, text in records:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + width]]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), sorted(matched_positions), is_contaminated


def assert_matches_brute_force(spark, records, items, window=13):
    docs = add_conflicting_columns(documents(spark, records), "n_hit", "items", "id")
    overlaps = rows(
        find_overlaps(
            docs,
            add_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items), "n_words"),
            window=window,
        )
    )
    actual = [
        (
            *row[:4],
            [pos for span in row[4] for pos in range(span["start"], span["end"])],
            row[5],
        )
        for row in overlaps
    ]
    assert_same_rows(actual, brute_force_contamination(records, items, window))


@pytest.mark.parametrize("window", [13, 4])
def test_repetitive_texts_match_brute_force_for_all_item_lengths(
    strained_spark, window
):
    rng = Random(window)
    items = [
        (n, " ".join(rng.choices("ab", k=n) if n > 3 else "xyz"[:n])) for n in range(40)
    ]
    records = [
        (n, ", ".join(rng.choices(["a", "B", "x y z", "x"], [30, 30, 1, 1], k=n)))
        for n in range(150)
    ]
    assert_matches_brute_force(strained_spark, records, items, window)


def test_edge_case_documents_and_items_match_brute_force(spark):
    tail = " ".join(EDGE_CASE_ROWS[6][1].split()[-20:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (3, "Two-Words"),
        (10, tail),
        (10, tail),
        (None, generate_text(9)),
        (5, "été İ"),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, items)


def test_common_phrase_requires_full_window_match(strained_spark):
    phrase = QUESTION[3:]
    records = [(n, f"{phrase} answer{3 * n}") for n in range(300)] + [(300, QUESTION)]
    assert_matches_brute_force(
        strained_spark,
        records,
        [(n, f"{'q0' if n % 2 else ''} {phrase} answer{n}") for n in range(300)],
    )


@pytest.mark.parametrize(
    ("records", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_input_has_no_overlaps(spark, records, items):
    assert_matches_brute_force(spark, records, items)


def test_drop_contaminated_requires_five_percent_overlap_and_full_window(
    strained_spark,
):
    records = [
        (1, QUESTION + " w" * 247),
        (2, QUESTION + " w" * 248),
        (3, QUESTION[3:]),
        (None, QUESTION),
        (1, None),
    ]
    docs = add_conflicting_columns(
        documents(strained_spark, records * 2), "contaminated"
    )
    clean_df = drop_contaminated(
        docs, make_df(strained_spark, ITEMS_SCHEMA, [(1, QUESTION)])
    )
    assert clean_df.schema == docs.schema
    assert_same_rows(
        rows(clean_df, "doc_id", "text"), [records[1], records[2], records[4]] * 2
    )


def test_sample_overlap_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.execute(BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(rows(jobs.benchmark_overlap(spark, sample_dir)), expected)
