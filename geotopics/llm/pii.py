"""Detect and redact personally identifiable information (PII).

Strict patterns match PII by format alone. High-recall patterns generate many more candidate spans, which gradient-
boosted trees score on format and context features. Candidates with a high calibrated probability are added.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from geotopics.llm.columns import apply_text_kernel, with_struct_fields
from geotopics.llm.pii_spans import (
    KINDS,
    Span,
    candidate_spans,
    extract_span_features,
    find_strict_spans,
)
from geotopics.plans.lineage import materialize

# Minimum calibrated probability for redacting a span. It is lower where a false negative does more harm.
THRESHOLDS = {
    "email": 0.7,
    "ip": 0.8,
    "card": 0.5,
    "phone": 0.7,
    "national_id": 0.5,
    "iban": 0.5,
    "secret": 0.6,
}

_CANDIDATES_SCHEMA = "candidates array<struct<span struct<kind string, start long, end long>, features array<double>>>"
_SPANS_SCHEMA = "spans array<struct<kind string, start long, end long, strict boolean, probability double>>"
_NUM_FOLDS = 4
_SCORING_BATCH_SIZE = 20_000

# Either a leaf value or a (feature index, threshold, left, right) split. Values <= threshold go left.
Tree = float | tuple


@dataclass(frozen=True)
class SpanModel:
    """A weighted tree ensemble and its margin-to-probability calibration curve. The default model always predicts 0."""

    trees: tuple[tuple[float, Tree], ...] = ()
    margins: tuple[float, ...] = (0.0,)
    calibrated: tuple[float, ...] = (0.0,)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of span features."""
        margins = sum(
            (weight * _predict_tree(tree, features) for weight, tree in self.trees),
            np.zeros(len(features)),
        )
        return np.interp(margins, self.margins, self.calibrated)


def train_span_model(
    annotated: DataFrame,
    *,
    max_rows: int = 100_000,
    num_trees: int = 20,
    max_depth: int = 7,
    text_col: str = "text",
) -> SpanModel:
    """Train on at most `max_rows` candidates from texts annotated with ground-truth `spans` (kind, start, end).

    A candidate is positive if it exactly matches an annotated span; null `spans` count as empty. A quarter of the
    texts are held out for isotonic calibration. If either split has no candidates, the model always predicts 0.
    """
    with_candidates = with_struct_fields(
        annotated.select(text_col, "spans"),
        apply_text_kernel(text_col, _extract_candidates, _CANDIDATES_SCHEMA),
    )
    candidates = with_candidates.select(
        xxhash64(text_col).alias("draw"), "spans", inline("candidates")
    )
    is_positive = array_contains(
        col("spans").cast("array<struct<kind string, start long, end long>>"),
        col("span"),
    )
    labelled = candidates.select(
        "draw",
        "span",
        "features",
        zeroifnull(is_positive.cast("double")).alias("label"),
    )
    sample = labelled.orderBy(xxhash64("draw", "span")).limit(max_rows)
    is_held_out = (pmod("draw", lit(_NUM_FOLDS)) == 0).alias("held_out")
    examples = materialize(
        sample.select(
            array_to_vector("features").alias("features"), "label", is_held_out
        )
    )
    if not all(examples.agg(bool_or("held_out"), bool_or(~col("held_out"))).first()):
        return SpanModel()

    gbt = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=0,
    )
    gbt_model = gbt.fit(examples.filter("NOT held_out"))
    margins = gbt_model.transform(examples.filter("held_out")).select(
        "rawPrediction", "label"
    )
    calibrator = IsotonicRegression(featuresCol="rawPrediction", featureIndex=1).fit(
        margins
    )
    parsed_trees = (
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]))
        for tree in gbt_model.trees
    )
    weighted_trees = tuple(zip(gbt_model.treeWeights, parsed_trees, strict=True))
    return SpanModel(
        weighted_trees, tuple(calibrator.boundaries), tuple(calibrator.predictions)
    )


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    *,
    thresholds: Mapping[str, float] = THRESHOLDS,
    text_col: str = "text",
) -> DataFrame:
    """Add or overwrite a `spans` column with the PII found in each full text, sorted by kind and then start.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, and a `probability`. `strict`
    matches are always included. Candidates that meet their kind's threshold are added by descending probability,
    then length, unless strict spans fully cover them or they overlap a selected candidate. Candidates of a kind
    with no threshold are skipped. A null or empty text has no spans. No shuffle is required.
    """

    def kernel(texts: pa.LargeBinaryArray) -> dict:
        return {"spans": _detect_spans(_decode_texts(texts), model, thresholds)}

    return with_struct_fields(docs, apply_text_kernel(text_col, kernel, _SPANS_SCHEMA))


def redact(
    docs: DataFrame,
    model: SpanModel,
    *,
    thresholds: Mapping[str, float] = THRESHOLDS,
    text_col: str = "text",
) -> DataFrame:
    """Replace each PII span, or group of overlapping spans, with a tag such as `[EMAIL]`. Nulls are preserved."""

    def kernel(texts: pa.LargeBinaryArray) -> dict:
        decoded = _decode_texts(texts)
        return {
            "text": list(
                map(
                    _replace_spans_with_tags,
                    decoded,
                    _detect_spans(decoded, model, thresholds),
                )
            )
        }

    redacted = apply_text_kernel(text_col, kernel, "text string")["text"]
    return docs.withColumn(text_col, when(col(text_col).isNotNull(), redacted))


def _decode_texts(texts: pa.LargeBinaryArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _extract_candidates(texts: pa.LargeBinaryArray) -> dict:
    candidates = [
        [(span, extract_span_features(text, span)) for span in candidate_spans(text)]
        for text in _decode_texts(texts)
    ]
    return {"candidates": candidates}


def _detect_spans(
    texts: list[str], model: SpanModel, thresholds: Mapping[str, float]
) -> list[list[tuple]]:
    accepted: list[dict[Span, float]] = [{} for _ in texts]
    candidates = (
        (row_idx, span)
        for row_idx, text in enumerate(texts)
        for span in candidate_spans(text)
    )
    for batch in batched(candidates, _SCORING_BATCH_SIZE):
        features = np.array(
            [extract_span_features(texts[row_idx], span) for row_idx, span in batch],
            order="F",
        )
        for (row_idx, span), probability in zip(
            batch, model.probabilities(features), strict=True
        ):
            if probability >= thresholds.get(span[0], np.inf):
                accepted[row_idx][span] = probability
    return list(map(_select_spans, texts, accepted))


def _select_spans(text: str, accepted: dict[Span, float]) -> list[tuple]:
    spans = [(*span, True, 1.0) for span in find_strict_spans(text)]
    strict_mask = bytearray(len(text))
    selected_mask = bytearray(len(text))
    for _, start, end, *_ in spans:
        strict_mask[start:end] = b"\1" * (end - start)
    for span in sorted(
        accepted, key=lambda span: (-accepted[span], span[1] - span[2], span)
    ):
        _, start, end = span
        if not all(strict_mask[start:end]) and not any(selected_mask[start:end]):
            selected_mask[start:end] = b"\1" * (end - start)
            spans.append((*span, False, accepted[span]))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:3]))


def _replace_spans_with_tags(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _parse_tree(lines: Iterator[str]) -> Tree:
    """Parse a tree from Spark's `toDebugString` output, so spans can be scored in the task that holds their text."""
    line = next(lines)
    if leaf_match := re.search(r"Predict: (\S+)", line):
        return float(leaf_match[1])
    feature_idx, threshold = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _parse_tree(lines)
    next(lines)
    return int(feature_idx), float(threshold), left, _parse_tree(lines)


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    feature_idx, threshold, left, right = tree
    return np.where(
        features[:, feature_idx] <= threshold,
        _predict_tree(left, features),
        _predict_tree(right, features),
    )
