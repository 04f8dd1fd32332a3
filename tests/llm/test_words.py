"""Tests for vectorized word splitting and hashing against a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from geotopics.llm.decontamination import winnow
from geotopics.llm.words import ALPHANUMERIC, NON_SPACE, split_words


def to_sliced_arrow_array(texts):
    return pa.array(
        [b"skipped", *(text.encode() for text in texts)], pa.large_binary()
    )[1:]


@settings(deadline=None)
@example([f"{'a' * size}{suffix}" for size in (127, 128, 500) for suffix in "aab"])
@given(st.lists(st.text("aAb9é😀 \n\x00-", max_size=40), min_size=1, max_size=6))
def test_split_words_matches_regex_without_hash_collisions(texts):
    for char_class, pattern in (
        (NON_SPACE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        expected = [re.findall(pattern, text.encode().lower()) for text in texts]
        words = split_words(to_sliced_arrow_array(texts), char_class)
        tokens = words.spelled(np.arange(len(words.hashes))).to_pylist()
        assert tokens == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))
        assert (
            len(set(zip(tokens, words.hashes, strict=True)))
            == len(set(tokens))
            == len(set(words.hashes))
        )


@settings(deadline=None)
@given(
    *[
        st.lists(st.sampled_from("abc"), min_size=size, max_size=15)
        for size in (0, 1, 0)
    ]
)
def test_winnowing_selects_an_ngram_from_every_shared_span(prefix, shared, suffix):
    _, (position,), _ = winnow(
        split_words(to_sliced_arrow_array([" ".join(shared)]), ALPHANUMERIC),
        len(shared),
    )
    _, positions, _ = winnow(
        split_words(
            to_sliced_arrow_array([" ".join(prefix + shared + suffix)]), ALPHANUMERIC
        ),
        len(shared),
    )
    assert len(prefix) + position in positions
