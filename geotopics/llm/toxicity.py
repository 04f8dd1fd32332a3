"""Toxicity severity grading using ordinal (cumulative-link) regression on bag-of-words features.

The model is McCullagh's proportional odds: P(grade > k) = sigmoid(w . x - threshold k). All grades share
one weight per word, so a rare severe grade borrows strength from the milder ones. Each feature is the square
root of a length-normalized term frequency, so incidental words alone do not make a long text score as toxic.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from geotopics.llm.columns import (
    to_list_array,
    from_list_array,
    text_or_empty,
    apply_text_kernel,
    with_struct_fields,
)
from geotopics.llm.training import (
    sample_labelled_documents,
    sigmoid,
    sum_over_partitions,
)
from geotopics.llm.words import ALPHANUMERIC, split_words
from geotopics.plans.lineage import cached, materialize

_WORD_BITS = 40
# Term frequencies are per `_RATE_WORDS` words. Text lengths are padded to smooth the frequencies of very short texts.
_RATE_WORDS, _PADDING_WORDS = 200, 20
_G_TEST_CRITICAL_VALUE = 10.83  # Significance level of 0.001.
_ABUSIVE_SHARE = 0.9
_LBFGS_HISTORY_SIZE = 20
_MAX_STEP_SIZE = 4
_LOSS_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SeverityModel:
    """Sorted word hashes with their weights, and ascending grades with the ascending thresholds between them."""

    words: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        text_indices, words, values = _extract_word_features(texts)
        in_vocabulary, feature_indices = _lookup_in_vocabulary(words, self.words)
        margins = np.bincount(
            text_indices[in_vocabulary],
            self.weights[feature_indices] * values[in_vocabulary],
            minlength=len(texts),
        )
        return np.diff(sigmoid(self.thresholds - margins[:, None]), prepend=0, append=1)


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "severity",
    escalate_at: Sequence[int] = (),
    max_rows: int = 40_000,
    l2: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SeverityModel:
    """Train on at most `max_rows` distinct texts, graded in `labels` with integers from 0 (non-toxic) upwards.

    The features are all words whose presence is significantly associated with the label. A label applies to
    every text with its id, and identical texts are deduplicated. Null and negative labels are ignored, and
    a text with multiple labels takes the highest. If the data has a single grade the model always predicts
    it, and if it has none the model predicts 0.

    For binary annotations, `escalate_at` derives grades from the flags: a flagged text goes up one grade
    for each of these thresholds that its count of distinct abusive words reaches. A word is abusive
    if at least 90% of the labelled texts containing it are flagged.
    """
    sample = _sample_distinct_texts(
        docs, labels, col(label_col).cast("int"), max_rows, id_col, text_col
    )
    vectors = apply_text_kernel(
        "text", _word_vectors, "words array<long>, values array<double>"
    )
    with cached(with_struct_fields(sample, vectors).drop("text")) as vectorized:
        words, scales, abusive = _select_significant_words(vectorized)
        encode = partial(_encode, words, abusive, np.sort(escalate_at))
        with cached(
            vectorized.mapInArrow(
                encode, "grade long, columns array<long>, values array<double>"
            )
        ) as examples:
            counts = dict(sorted(examples.groupBy("grade").count().collect())) or {0: 1}
            grades = np.array(list(counts))
            cumulative_counts = np.cumsum(list(counts.values()))
            initial_params = np.append(
                np.zeros(len(words)),
                np.log(
                    cumulative_counts[:-1]
                    / (cumulative_counts[-1] - cumulative_counts[:-1])
                ),
            )
            penalties = np.append(l2 / scales**2, np.zeros(len(grades) - 1))
            fitted_params = _minimise_lbfgs(
                partial(_objective, examples, grades, penalties), initial_params
            )
    return SeverityModel(
        words, fitted_params[: len(words)], grades, fitted_params[len(words) :]
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add toxicity predictions for each full text, replacing input columns of the same names.

    `severity` is the expected grade, `grade` the median grade, `toxic_probability` the probability of a grade
    above 0, and `toxic` whether that exceeds `threshold`. Rows are scored independently, with no
    shuffle. Null and empty texts score the same as any text with no in-vocabulary words.
    """

    def kernel(texts: pa.LargeBinaryArray) -> dict:
        probabilities = model.grade_probabilities(texts)
        toxic_probability = probabilities[:, model.grades > 0].sum(axis=1)
        return {
            "severity": probabilities @ model.grades,
            "grade": model.grades[(probabilities.cumsum(axis=1) >= 0.5).argmax(axis=1)],
            "toxic_probability": toxic_probability,
            "toxic": toxic_probability > threshold,
        }

    schema = "severity double, grade int, toxic_probability double, toxic boolean"
    return with_struct_fields(docs, apply_text_kernel(text_col, kernel, schema))


def _sample_distinct_texts(
    docs: DataFrame,
    labels: DataFrame,
    grade: Column,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample labelled texts by text hash, so duplicates neither fill the sample nor get extra weight."""
    doc_id = col(id_col).cast("string").alias("id")
    text = text_or_empty(text_col)
    texts = docs.select(doc_id, xxhash64(text).alias("digest"), text.alias("text"))
    grades = labels.filter(grade >= 0).groupBy(doc_id).agg(F.max(grade).alias("grade"))
    digest_grades = materialize(
        texts.select("id", "digest").distinct().join(grades, "id").drop("id")
    )
    return sample_labelled_documents(
        texts.drop("id"), digest_grades, F.max("grade"), max_rows, "digest", "text"
    )


def _extract_word_features(
    texts: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word hash and feature value for each distinct word in each text."""
    words = split_words(texts, ALPHANUMERIC)
    packed_keys = words.owners << _WORD_BITS | (words.hashes >> 64 - _WORD_BITS).astype(
        np.int64
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    text_indices, hashes = np.divmod(packed_keys, 1 << _WORD_BITS)
    return (
        text_indices,
        hashes,
        np.sqrt(counts * _RATE_WORDS / (words.counts[text_indices] + _PADDING_WORDS)),
    )


def _word_vectors(texts: pa.LargeBinaryArray) -> dict:
    text_indices, words, values = _extract_word_features(texts)
    sizes = np.bincount(text_indices, minlength=len(texts))
    return {
        "words": to_list_array(words, sizes),
        "values": to_list_array(values, sizes),
    }


def _lookup_in_vocabulary(
    words: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the words found in a sorted vocabulary, and their vocabulary indices."""
    feature_indices = np.searchsorted(vocabulary, words)
    in_vocabulary = np.append(vocabulary, -1)[feature_indices] == words
    return in_vocabulary, feature_indices[in_vocabulary]


def _select_significant_words(
    vectorized: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the words associated with toxic or non-toxic labels, using a G-test.

    Returns the words, the prior scale of their weights, and a mask of the abusive ones.
    The scale is the log odds ratio, as in Wang and Manning, "Baselines and Bigrams" (2012).
    """
    is_toxic = (col("label") > 0).cast("double")
    base_rate = vectorized.agg(avg(is_toxic)).first()[0] or 0.0
    occurrences = vectorized.select(
        explode("words").alias("word"), is_toxic.alias("harmful")
    )
    word_stats = occurrences.groupBy("word").agg(
        count("*").alias("texts"), avg("harmful").alias("share")
    )

    def relative_entropy(observed: Column, expected: float) -> Column:
        return zeroifnull(observed * log(try_divide(observed, lit(expected))))

    toxic_rate = col("share")
    scored = word_stats.withColumn(
        "g",
        2
        * col("texts")
        * (
            relative_entropy(toxic_rate, base_rate)
            + relative_entropy(1 - toxic_rate, 1 - base_rate)
        ),
    )
    significant = (
        scored.filter(col("g") >= _G_TEST_CRITICAL_VALUE)
        .drop("g")
        .toArrow()
        .sort_by("word")
    )
    words, doc_freqs, toxic_rates = (
        significant[name].to_numpy() for name in ("word", "texts", "share")
    )
    odds_ratios = (
        (doc_freqs * toxic_rates + base_rate)
        * (1 - base_rate)
        / ((doc_freqs * (1 - toxic_rates) + 1 - base_rate) * base_rate)
    )
    return words, np.abs(np.log(odds_ratios)), toxic_rates >= _ABUSIVE_SHARE


def _encode(
    vocabulary: np.ndarray,
    abusive: np.ndarray,
    escalate_at: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, lengths = from_list_array(batch["words"])
        in_vocabulary, feature_indices = _lookup_in_vocabulary(words, vocabulary)
        text_indices = np.repeat(np.arange(len(batch)), lengths)[in_vocabulary]
        labels = batch["label"].to_numpy()
        abusive_counts = np.bincount(
            text_indices[abusive[feature_indices]], minlength=len(batch)
        )
        grades = labels + (labels > 0) * np.searchsorted(
            escalate_at, abusive_counts, side="right"
        )
        sizes = np.bincount(text_indices, minlength=len(batch))
        values = from_list_array(batch["values"])[0][in_vocabulary]
        yield pa.record_batch(
            {
                "grade": grades,
                "columns": to_list_array(feature_indices, sizes),
                "values": to_list_array(values, sizes),
            }
        )


def _objective(
    examples: DataFrame,
    grades: np.ndarray,
    penalties: np.ndarray,
    parameters: np.ndarray,
) -> tuple:
    """Return the regularized loss, gradient and Hessian diagonal. The loss is infinite if thresholds are out of order."""
    if (np.diff(parameters[len(parameters) - len(grades) + 1 :]) <= 0).any():
        return np.inf, None, None
    loss, gradient, hessian_diag = sum_over_partitions(
        examples, partial(_negative_log_likelihood, grades, parameters)
    )
    return (
        loss + penalties @ parameters**2 / 2,
        gradient + penalties * parameters,
        hessian_diag + penalties,
    )


def _negative_log_likelihood(
    grades: np.ndarray, parameters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> list:
    """Return the negative log-likelihood of the batches, with its gradient and Hessian diagonal.

    The probability of falling between two thresholds, sigmoid(a) - sigmoid(b), is computed as the product of
    sigmoid(a), sigmoid(-b) and 1 - exp(b - a), which is numerically stable far from the thresholds.
    """
    num_features = len(parameters) - len(grades) + 1
    weights = parameters[:num_features]
    thresholds = np.concatenate([[-np.inf], parameters[num_features:], [np.inf]])
    loss = 0.0
    derivatives = np.zeros((2, len(parameters)))
    for batch in batches:
        (feature_indices, lengths), (values, _) = from_list_array(
            batch["columns"]
        ), from_list_array(batch["values"])
        text_indices = np.repeat(np.arange(len(batch)), lengths)
        grade_indices = np.searchsorted(grades, batch["grade"].to_numpy())
        margins = np.bincount(
            text_indices, weights[feature_indices] * values, len(batch)
        )
        upper = thresholds[grade_indices + 1] - margins
        lower = thresholds[grade_indices] - margins
        p_above = sigmoid(-upper)
        p_below = sigmoid(lower)
        gap_term = 1 / np.expm1(upper - lower)
        loss += (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) + np.log1p(gap_term)
        ).sum()

        hess_above = p_above * (1 - p_above)
        hess_below = p_below * (1 - p_below)
        hess_gap = gap_term * (1 + gap_term)
        gradient_terms = p_above - p_below, -p_above - gap_term, p_below + gap_term
        hessian_terms = (
            hess_above + hess_below,
            hess_above + hess_gap,
            hess_below + hess_gap,
        )
        for order, (d_margin, d_upper, d_lower) in enumerate(
            [gradient_terms, hessian_terms]
        ):
            derivatives[order, :num_features] += np.bincount(
                feature_indices,
                d_margin[text_indices] * values ** (order + 1),
                num_features,
            )
            derivatives[order, num_features:] += np.bincount(
                grade_indices, d_upper, len(grades)
            )[:-1]
            derivatives[order, num_features:] += np.bincount(
                grade_indices, d_lower, len(grades)
            )[1:]
    return [loss, *derivatives]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple], parameters: np.ndarray
) -> np.ndarray:
    """Minimise a convex function with L-BFGS.

    Steps that do not reduce the loss are halved. Stops when the predicted decrease is within tolerance.
    """
    loss, gradient, hessian_diag = objective(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = _lbfgs_step(gradient, hessian_diag, history)
    while gradient @ step > _LOSS_TOLERANCE * max(loss, 1):
        trial = objective(parameters - step)
        if trial[0] < loss:
            history.append((step, gradient - trial[1]))
            parameters, (loss, gradient, hessian_diag) = parameters - step, trial
            step = _lbfgs_step(gradient, hessian_diag, history)
        else:
            step = step / 2
    return parameters


def _lbfgs_step(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Compute a step with the L-BFGS two-loop recursion, preconditioned by the Hessian diagonal."""
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ gradient / (param_delta @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step = gradient / hessian_diag
    if history:
        param_delta, grad_delta = history[-1]
        step *= param_delta @ grad_delta / (grad_delta @ (grad_delta / hessian_diag))
    for param_delta, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        ) * param_delta
    return step / max(1, np.abs(step).max(initial=0) / _MAX_STEP_SIZE)
