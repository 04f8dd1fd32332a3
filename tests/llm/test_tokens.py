"""Tests for token counts against the reference tokenizer library."""

import os
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geotopics.llm import jobs
from geotopics.llm.tokens import TokenCounter, count_tokens, load_vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

FRAGMENTS = [*" ▁\n\r\ta=-.1é梦𐍈", "  ", "the", "in", "aa", ");", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_bpe_counts_match_reference_tokenizer(vocabulary, texts):
    counts = TokenCounter(vocabulary).count([text.encode() for text in texts])
    assert counts.tolist() == [
        len(vocabulary.normalizer.encode(text)) for text in texts
    ]


def test_tied_pairs_merge_left_to_right(vocabulary):
    texts = [
        char * count + suffix
        for char in " =a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    counts = TokenCounter(vocabulary).count([text.encode() for text in texts])
    assert counts.tolist() == [
        len(vocabulary.normalizer.encode(text)) for text in texts
    ]


def test_merging_long_segment_stays_within_memory_limit(vocabulary):
    segment = "a" * 30_000
    tracemalloc.start()
    count = vocabulary.count_segment(segment)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(segment) // 8 and peak < 100 * len(segment)


def test_counts_tokens_for_edge_case_rows_and_empty_input(spark, vocabulary):
    counts_df = count_tokens(
        add_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "n_tokens", "N_BYTES"
        ),
        vocabulary,
    )
    expected = [
        (n, len((text or "").encode()), len(vocabulary.normalizer.encode(text or "")))
        for n, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(rows(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)
    assert rows(count_tokens(documents(spark, []), vocabulary)) == []


def test_counts_sample_document_tokens_without_truncation(
    spark, sample_dir, vocabulary
):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]
    counts = [
        (n, len(text.encode()), len(vocabulary.normalizer.encode(text)))
        for n, text in texts
    ]
    assert_same_rows(
        rows(jobs.token_counts(spark, sample_dir)),
        [(*row, row[2] > 4096) for row in counts],
    )
