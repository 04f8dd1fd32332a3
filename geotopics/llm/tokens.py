"""Byte-pair encoding (BPE) token counting using a heap and a linked list, without producing token ids."""

import heapq
from array import array
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from geotopics.llm.columns import apply_text_kernel, with_struct_fields
from geotopics.llm.words import slice_bytes

_SPACE_MARK = "▁"
_MAX_CACHED_SEGMENTS = 1 << 19
_MAX_CACHED_SEGMENT_BYTES = 64
_LONG_RUN = 256
_PROBE_STEP = 16


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: its text normalizer, the rank of each piece, and the byte pairs that are safe to split."""

    normalizer: SentencePieceProcessor
    ranks: dict[str, int]
    breaks: np.ndarray

    def count_segment(self, segment: str) -> int:
        """Count tokens as initial symbols minus merges. Unmerged out-of-vocabulary characters count one per byte."""
        get_rank, size = self.ranks.get, len(segment)
        if size == 1:
            return 1 if segment in self.ranks else len(segment.encode())
        # A list is faster for word-sized segments, but uses ten times the memory of an array for long ones.
        positions = (
            array("i", range(-1, size + 2))
            if size > _LONG_RUN
            else list(range(-1, size + 2))
        )
        # Symbols are indexed by start offset. `next_start` holds a symbol's end offset, or 0 once it is merged away.
        next_start, prev_start = positions[2:], positions
        # Encode each pair as rank * size + start, so the heap orders by lowest rank, then leftmost position.
        heap = [
            rank * size + i
            for i in range(size - 1)
            if (rank := get_rank(segment[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        merges = 0
        while heap:
            pair = heapq.heappop(heap)
            right = next_start[left := pair % size]
            if (
                not 0 < right < size
                or get_rank(segment[left : (end := next_start[right])]) != pair // size
            ):
                continue
            next_start[left], next_start[right], prev_start[end] = end, 0, left
            merges += 1
            if left and (rank := get_rank(segment[prev_start[left] : end])) is not None:
                heapq.heappush(heap, rank * size + prev_start[left])
            if (
                end < size
                and (rank := get_rank(segment[left : next_start[end]])) is not None
            ):
                heapq.heappush(heap, rank * size + left)
        oov_chars = [
            char
            for i, char in enumerate(segment)
            if char not in self.ranks and next_start[i] == i + 1
        ]
        return size - merges + len("".join(oov_chars).encode()) - len(oov_chars)


class TokenCounter:
    """Counts tokens in texts, with a bounded cache of per-segment counts.

    A merge cannot join two characters that are never adjacent in a vocabulary piece. Texts are split at all
    such positions, which preserves the count and produces short, frequently repeated segments.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        normalize = self._vocabulary.normalizer.normalize
        space_mark = _SPACE_MARK.encode()
        normalized = [
            normalize(text).replace(space_mark, b" ") if text else b"" for text in texts
        ]
        data = b"".join(normalized)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._vocabulary.breaks[byte_values[:-1], byte_values[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = slice_bytes(data, segment_offsets).dictionary_encode()
        get_cached = self._known.get
        counts = np.array(
            [
                get_cached(segment) or self._merge(segment)
                for segment in segments.dictionary.to_pylist()
            ],
            np.int64,
        )
        cumulative_counts = np.append(0, np.cumsum(counts[segments.indices.to_numpy()]))
        return np.diff(
            cumulative_counts[np.searchsorted(segment_offsets, text_offsets)]
        )

    def _merge(self, segment: bytes) -> int:
        count = self._vocabulary.count_segment(segment.decode())
        if len(self._known) >= _MAX_CACHED_SEGMENTS:
            self._known.clear()
        if len(segment) <= _MAX_CACHED_SEGMENT_BYTES:
            self._known[segment] = count
        return count


def load_vocabulary(path: str) -> Vocabulary:
    """Load a local SentencePiece model file. Its contents ship with the tasks, so executors do not need the file.

    Raises `ValueError` if the token count differs from the model's on a sample of its own pieces: it must
    be a BPE model with byte fallback.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    pieces = (
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        for piece_id in regular_ids
    )
    _, score_ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in regular_ids], return_inverse=True
    )
    ranks = dict(zip(pieces, score_ranks.tolist(), strict=True))

    breaks = np.ones((256, 256), bool)
    breaks[:, 0x80:0xC0] = False  # Never split before a UTF-8 continuation byte.
    for first, second in {pair for piece in ranks for pair in pairwise(piece.encode())}:
        breaks[first, second] = False

    vocabulary = Vocabulary(model, ranks, breaks)
    probe = "".join(list(ranks)[::_PROBE_STEP]) + "\U0010fffd\U0010fffd"
    if TokenCounter(vocabulary).count([probe.encode()])[0] != len(model.encode(probe)):
        raise ValueError(f"{path} is not a byte-pair model with byte fallback")
    return vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, replacing input columns of the same names.

    BOS and EOS tokens are not counted, and special token names are treated as plain text. Null and empty
    texts have zero bytes and zero tokens. Rows are processed independently, with no shuffle.
    """
    counter = TokenCounter(vocabulary)

    def kernel(texts: pa.LargeBinaryArray) -> dict:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": counter.count(texts.to_pylist()),
        }

    return with_struct_fields(
        docs, apply_text_kernel(text_col, kernel, "n_bytes long, n_tokens long")
    )
