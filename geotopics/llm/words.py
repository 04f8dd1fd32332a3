"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8
_MAX_VECTORIZED_BYTES = 128
_LANE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_LANE_BYTES + 1)], np.uint64
)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps the bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# The bytes of non-ASCII characters are treated as letters.
NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
PUNCTUATION = build_byte_class_table(rb"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]")


@dataclass
class TokenizedTexts:
    """The words of a batch of texts, in order. Word i is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of `length` words. N-grams at positions not in `whole_runs` cross a text boundary."""
        ngram_count = max(len(self.hashes) - length + 1, 0)
        combined = self.hashes[:ngram_count].copy()
        for offset in range(1, length):
            combined *= _GOLDEN_RATIO_64
            combined += self.hashes[offset : offset + ngram_count]
        return _mix(combined)

    def whole_runs(self, length: int) -> np.ndarray:
        """Return the start positions of the n-grams of `length` words that lie within a single text."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given positions."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return slice_bytes(self.data, offsets).take(2 * positions).cast(pa.binary())


def split_words(texts: pa.LargeBinaryArray, byte_class: bytes) -> TokenizedTexts:
    """Lower-case A-Z and tokenize each text into maximal runs of the bytes in `byte_class`."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes().lower()
    offsets = offsets - offsets[0]

    in_word = np.frombuffer(b"\0" + data.translate(byte_class) + b"\0", np.bool_)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    text_ids = np.repeat(np.arange(len(texts)), word_counts)
    return TokenizedTexts(
        data, starts, ends, _hash_slices(data, starts, ends), text_ids, word_counts
    )


def slice_bytes(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all slices in vectorized steps of eight bytes. The rare very long slices are hashed individually."""
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(_LANE_BYTES), strides=1)
    lengths = ends - starts
    hashes = _mix(
        lengths.astype(np.uint64) * _GOLDEN_RATIO_64
        ^ lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
    )
    pending = np.flatnonzero(
        (lengths > _LANE_BYTES) & (lengths <= _MAX_VECTORIZED_BYTES)
    )
    offset = _LANE_BYTES
    while len(pending):
        remaining = lengths[pending] - offset
        hashes[pending] = _mix(
            hashes[pending]
            ^ lanes[starts[pending] + offset]
            & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)]
        )
        pending = pending[remaining > _LANE_BYTES]
        offset = offset + _LANE_BYTES
    for index in np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES):
        hashes[index] = xxh64_intdigest(data[starts[index] : ends[index]])
    return hashes


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_A
    values = (values ^ values >> 27) * _MIX_B
    return values ^ values >> 31
