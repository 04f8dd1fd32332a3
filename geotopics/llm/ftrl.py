"""Logistic regression on hashed features, trained with follow-the-regularised-leader (FTRL) updates.

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013). It is sequential, so every
partition runs it on its own examples, and their states are averaged after each epoch (McDonald et al.,
"Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geotopics.llm.columns import (
    to_list_array,
    from_list_array,
    apply_text_kernel,
    with_struct_fields,
)
from geotopics.llm.training import sigmoid, sum_over_partitions
from geotopics.plans.lineage import cached

# Returns the text index and 64-bit hash of every feature occurrence in a batch of texts.
FeatureExtractor = Callable[[pa.LargeBinaryArray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class HashingVectorizer:
    """Converts texts to sparse vectors of 2 ** `bits` hashed features and an intercept."""

    occurrences: FeatureExtractor
    bits: int

    @property
    def width(self) -> int:
        """The number of columns, including the intercept as the last one."""
        return (1 << self.bits) + 1

    def vectors(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the column indices and values of all non-zero entries, and the number of entries per text.

        Each value is the square root of the feature's relative frequency, so texts of any length have unit L2 norm.
        """
        text_indices, hashes = self.occurrences(texts)
        flat_indices = text_indices * self.width + (hashes >> 64 - self.bits).astype(
            np.int64
        )
        intercept_indices = np.arange(1, len(texts) + 1) * self.width - 1
        flat_indices, counts = np.unique(
            np.concatenate([flat_indices, intercept_indices]), return_counts=True
        )
        rows, columns = np.divmod(flat_indices, self.width)
        totals = np.where(
            columns == self.width - 1,
            1,
            np.bincount(text_indices, minlength=len(texts))[rows],
        )
        return (
            columns.astype(np.int32),
            np.sqrt(counts / totals).astype(np.float32),
            np.bincount(rows),
        )


@dataclass(frozen=True)
class TextClassifier:
    """Linear classifier with one weight per feature and class. A single class means binary classification."""

    features: HashingVectorizer
    weights: np.ndarray

    def probabilities(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return one row of class probabilities per text, computed with sparse dot products."""
        columns, values, lengths = self.features.vectors(texts)
        return _margins_to_probabilities(
            np.add.reduceat(
                self.weights[columns] * values[:, None], np.cumsum(lengths) - lengths
            )
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters and update rule.

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. `l1` keeps the weights
    of rare features at zero.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 4

    def leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the regularisation terms.

        As in McMahan et al., `z` is the sum of adjusted gradients and `n` is the sum of squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def epoch(self, state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> list:
        """Apply one update per example, returning the new state and this partition's weight in the average."""
        state = state.copy()
        z, n = state
        for columns, values, label in _iter_examples(batches):
            z_active, n_active = z[columns], n[columns]
            weights = self.leader(z_active, n_active)
            gradient = np.outer(
                values, _margins_to_probabilities(values @ weights) - label
            )
            n_updated = n_active + gradient**2
            z[columns] = (
                z_active
                + gradient
                - (np.sqrt(n_updated) - np.sqrt(n_active)) / self.alpha * weights
            )
            n[columns] = n_updated
        return [state, 1]


def train_classifier(
    train_df: DataFrame,
    vectorizer: HashingVectorizer,
    num_classes: int,
    params: FtrlParams,
) -> TextClassifier:
    """Train a classifier on a labelled sample whose `label` column is an array of per-class probabilities."""

    def vectorize(texts: pa.LargeBinaryArray) -> dict:
        columns, values, lengths = vectorizer.vectors(texts)
        return {
            "columns": to_list_array(columns, lengths),
            "values": to_list_array(values, lengths),
        }

    state = np.zeros((2, vectorizer.width, num_classes), np.float32)
    vectorized = with_struct_fields(
        train_df,
        apply_text_kernel("text", vectorize, "columns array<int>, values array<float>"),
    )
    with cached(vectorized.drop("text")) as examples:
        for _ in range(params.epochs):
            state_sum, num_partitions = sum_over_partitions(
                examples, partial(params.epoch, state)
            )
            state = state_sum / num_partitions
    return TextClassifier(vectorizer, params.leader(*state).astype(float))


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        flattened = (
            from_list_array(batch[name]) for name in ("columns", "values", "label")
        )
        yield from zip(
            *(
                np.split(values, np.cumsum(lengths))[:-1]
                for values, lengths in flattened
            ),
            strict=True
        )


def _margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    if margins.shape[-1] == 1:
        return sigmoid(margins)
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)
