"""Detect benchmark contamination in training documents by winnowing.

Based on Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Every run of
`window` words is fingerprinted by its minimum-hash k-gram, so two texts that share such a run also share its
fingerprint. Documents are joined to benchmark items on these fingerprints. Each candidate match is extended to
the item windows around it and verified word for word, so the result is exact. The benchmark side of both joins
has one row per join key, which avoids fan-out when many items share a phrase.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from geotopics.llm.columns import (
    to_list_array,
    bind_once,
    row_key,
    apply_text_kernel,
    unique_column_name,
    with_struct_fields,
)
from geotopics.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import materialize_as_table

WINDOW_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# A fingerprint consists of a k-gram hash and the run length that was used for winnowing.
_FINGERPRINT_JOIN_KEYS = ["hash", "run"]
# `words` is the k-gram with its context, `lead` is the k-gram's offset in `words`, and `position` its offset in the text.
_FINGERPRINTS_SCHEMA = "n_words long, prints array<struct<hash long, run int, position long, lead int, words array<binary>>>"
_MIN_BLOOM_CELLS = 1 << 16
_MAX_BLOOM_CELLS = 1 << 22


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter of at most 32 MB that drops nearly all non-benchmark k-grams before the join, with no false negatives."""

    cells: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bits = np.uint64(1) << (hashes & 63) | np.uint64(1) << (hashes >> 6 & 63)
        return self.cells[hashes >> 12 & len(self.cells) - 1] & bits == bits


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row, describing its overlap with the benchmark items (`item_id`, `text`).

    Words are runs of letters and digits, with A-Z lower-cased. A word matches if it lies within `window`
    consecutive words that also occur in an item, or within a full occurrence of a shorter item. The output has
    the id, `n_words`, `n_hit` (matched words), the sorted matching `items`, the matched `spans` (zero-based word
    offsets, end exclusive) and `contaminated`, which is true if at least one word and `percent`% of words match.

    A null text has no words, and an item without words matches nothing. An item with a null id can match but is
    not listed. Rows with null or duplicate ids are evaluated on their own text. Other columns are ignored.
    """
    fingerprinted, hits = _scan_documents(docs, benchmark, window, id_col, text_col)
    overlaps = lookup_join(
        fingerprinted.drop("prints"), hits.drop("n_words"), ["key"], "left"
    )
    overlaps = overlaps.withColumn("n_hit", zeroifnull("n_hit"))
    array_cols = (coalesce(name, array()).alias(name) for name in ("items", "spans"))
    is_contaminated = _is_contaminated(percent).alias("contaminated")
    return overlaps.select(
        col("id").alias(id_col), "n_words", "n_hit", *array_cols, is_contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `find_overlaps` flags as contaminated, leaving the columns unchanged."""
    _, hits = _scan_documents(docs, benchmark, window, id_col, text_col)
    key_col = unique_column_name(docs, "key")
    contaminated_keys = hits.filter(_is_contaminated(percent)).select(
        col("key").alias(key_col)
    )
    return lookup_join(
        docs.withColumn(key_col, row_key(id_col, text_col)),
        contaminated_keys,
        [key_col],
        "left_anti",
    ).drop(key_col)


def winnow(
    words: TokenizedTexts, run_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start and the position and hash of its minimum-hash k-gram. The rightmost k-gram wins ties."""
    k = _kgram_length(run_length)
    hashes = words.gram_hashes(k)
    starts = words.whole_runs(run_length)
    num_runs = max(len(words.hashes) - run_length + 1, 0)
    min_hashes = hashes[:num_runs]
    offsets = np.zeros(num_runs, np.int16)
    for shift in range(1, run_length - k + 1):
        shifted_hashes = hashes[shift : shift + num_runs]
        offsets = np.maximum(offsets, (shifted_hashes <= min_hashes) * np.int16(shift))
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    return starts, starts + offsets[starts], min_hashes[starts]


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return every row's `key`, `id`, `n_words` and Bloom-filtered `prints`, and the matches for each key that has any."""
    if window < 1:
        raise ValueError("window must be at least 1")
    item_windows = materialize_as_table(_build_item_windows(benchmark, window))
    num_windows, runs = item_windows.agg(count("*"), collect_set("run")).first()
    kernel = partial(
        _fingerprint_documents,
        window=window,
        runs=runs or [window],
        sieve=_build_bloom_filter(item_windows, num_windows),
    )
    keyed_docs = docs.select(row_key(id_col, text_col), id_col, text_col).toDF(
        "key", "id", "text"
    )
    fingerprinted = materialize_as_table(
        with_struct_fields(
            keyed_docs, apply_text_kernel("text", kernel, _FINGERPRINTS_SCHEMA)
        ).drop("text")
    )

    window_shape = struct(col("lead").alias("before"), "width")
    item_fingerprints = item_windows.groupBy(*_FINGERPRINT_JOIN_KEYS).agg(
        collect_set(window_shape).alias("shapes")
    )
    candidates = lookup_join(
        fingerprinted.select("key", "n_words", inline("prints")),
        item_fingerprints,
        _FINGERPRINT_JOIN_KEYS,
    )
    slice_offset = col("lead") - col("before")
    candidate_passages = (
        candidates.select("*", inline("shapes"))
        .filter(slice_offset >= 0)
        .select(
            "key",
            "n_words",
            (col("position") - col("before")).alias("start"),
            _join_passage(
                F.slice("words", greatest(slice_offset, lit(0)) + 1, col("width"))
            ),
        )
    )
    matches = lookup_join(
        candidate_passages,
        item_windows.select("passage", "width", "item_ids"),
        ["passage"],
    )

    doc_matches = (
        matches.withColumn("item_id", explode_outer("item_ids"))
        .groupBy("key", "n_words")
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            collect_set(struct("start", "width")).alias("found"),
        )
    )
    matched_positions = flatten(
        transform(
            "found",
            lambda span: sequence(span["start"], span["start"] + span["width"] - 1),
        )
    )
    return fingerprinted, with_struct_fields(
        doc_matches,
        bind_once(sort_array(array_distinct(matched_positions)), _compute_coverage),
    ).drop("found")


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark window with its `passage`, `width`, fingerprint, k-gram offset (`lead`) and `item_ids`."""
    fingerprints = apply_text_kernel(
        "text", partial(_fingerprint_items, window=window), _FINGERPRINTS_SCHEMA
    )
    item_windows = with_struct_fields(
        benchmark.select("item_id", "text"), fingerprints
    ).select("item_id", inline("prints"))
    grouped = item_windows.groupBy(
        _join_passage(col("words")),
        size("words").alias("width"),
        *_FINGERPRINT_JOIN_KEYS,
        "lead",
    )
    return grouped.agg(collect_set("item_id").alias("item_ids"))


def _build_bloom_filter(item_windows: DataFrame, num_windows: int) -> _BloomFilter:
    num_cells = min(
        max(1 << num_windows.bit_length(), _MIN_BLOOM_CELLS), _MAX_BLOOM_CELLS
    )
    cell = expr(f"hash >> 12 & {num_cells - 1}").alias("cell")
    bits = expr("shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(hash >> 6 & 63))")
    nonzero_cells = item_windows.groupBy(cell).agg(bit_or(bits).alias("bits")).toArrow()
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return _BloomFilter(cells.view(np.uint64))


def _fingerprint_items(texts: pa.LargeBinaryArray, window: int) -> dict:
    """Return one fingerprint per window of each item, along with the window's words.

    An item shorter than `window` is winnowed with the largest power-of-two run length that fits, so
    documents need only a few winnowing passes regardless of how many item lengths there are.
    """
    words = split_words(texts, ALPHANUMERIC)
    fingerprints = []
    runs = np.unique([window, *(1 << power for power in range(window.bit_length()))])
    widths = np.minimum(words.counts, window)
    text_ends = np.cumsum(words.counts)
    item_run_lengths = runs[np.searchsorted(runs, widths, side="right") - 1]
    for run_length in runs.tolist():
        starts, positions, hashes = winnow(words, run_length)
        text_indices = words.owners[starts]
        stops = starts + widths[text_indices]
        mask = (item_run_lengths[text_indices] == run_length) & (
            stops <= text_ends[text_indices]
        )
        fingerprints.append(
            (
                np.full(mask.sum(), run_length),
                hashes[mask],
                positions[mask],
                starts[mask],
                stops[mask],
            )
        )
    return _group_fingerprints_by_text(words, fingerprints)


def _fingerprint_documents(
    texts: pa.LargeBinaryArray, window: int, runs: Sequence[int], sieve: _BloomFilter
) -> dict:
    """Return the fingerprints that pass the Bloom filter, each with enough context for any window of its run length."""
    words = split_words(texts, ALPHANUMERIC)
    fingerprints = []
    text_ends = np.cumsum(words.counts)
    for run_length in runs:
        _, positions, hashes = winnow(words, run_length)
        selected = np.flatnonzero(np.diff(positions, prepend=-1))
        selected = selected[sieve.passes(hashes[selected])]
        positions = positions[selected]
        max_width = min(2 * run_length - 1, window)
        text_indices = words.owners[positions]
        starts = np.maximum(
            positions + _kgram_length(run_length) - max_width,
            (text_ends - words.counts)[text_indices],
        )
        stops = np.minimum(positions + max_width, text_ends[text_indices])
        fingerprints.append(
            (
                np.full(len(selected), run_length),
                hashes[selected],
                positions,
                starts,
                stops,
            )
        )
    return _group_fingerprints_by_text(words, fingerprints)


def _group_fingerprints_by_text(
    words: TokenizedTexts, fingerprints: list[tuple[np.ndarray, ...]]
) -> dict:
    """Group fingerprints by text, attaching to each the words in its [start, stop) range."""
    fields = [np.concatenate(field) for field in zip(*fingerprints, strict=True)]
    order = np.argsort(fields[2], kind="stable")
    runs, hashes, positions, starts, stops = (field[order] for field in fields)
    text_indices = words.owners[positions]
    context_sizes = stops - starts
    context_indices = np.arange(context_sizes.sum()) + np.repeat(
        stops - np.cumsum(context_sizes), context_sizes
    )
    columns = {
        "hash": hashes.view(np.int64),
        "run": runs.astype(np.int32),
        "position": positions - (np.cumsum(words.counts) - words.counts)[text_indices],
        "lead": (positions - starts).astype(np.int32),
        "words": to_list_array(words.spelled(context_indices), context_sizes),
    }
    counts_per_text = np.bincount(text_indices, minlength=len(words.counts))
    return {
        "n_words": words.counts,
        "prints": to_list_array(
            pa.record_batch(columns).to_struct_array(), counts_per_text
        ),
    }


def _kgram_length(run_length: int) -> int:
    return run_length // 2 + 1


def _join_passage(words: Column) -> Column:
    return array_join(words.cast("array<string>"), " ").alias("passage")


def _compute_coverage(hit: Column) -> Column:
    """Count the sorted, distinct word positions in `hit` and merge them into contiguous spans."""
    first_positions = F.filter(
        hit, lambda position, i: ~get(hit, i - 1).eqNullSafe(position - 1)
    )
    last_positions = F.filter(
        hit, lambda position, i: ~get(hit, i + 1).eqNullSafe(position + 1)
    )
    spans = zip_with(
        first_positions,
        last_positions,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return struct(size(hit).cast("long").alias("n_hit"), spans.alias("spans"))


def _is_contaminated(percent: float) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words"))
