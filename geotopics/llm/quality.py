"""A quality classifier: logistic regression on hashed word n-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col

from geotopics.llm.columns import apply_text_kernel, with_struct_fields
from geotopics.llm.ftrl import (
    FtrlParams,
    HashingVectorizer,
    TextClassifier,
    train_classifier,
)
from geotopics.llm.training import sample_labelled_documents
from geotopics.llm.words import NON_SPACE, PUNCTUATION, split_words

THRESHOLD = 0.7


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    max_rows: int = 20_000,
    hash_bits: int = 18,
    ftrl_params: FtrlParams = FtrlParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextClassifier:
    """Train a classifier on at most `max_rows` documents labelled 1 (high quality) or 0 (low quality).

    Null and other labels are ignored, and a document with several labels uses their mean as its target.
    With no labels, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1))
    sample = sample_labelled_documents(
        docs,
        valid_labels,
        array(avg(col(label_col).cast("double"))),
        max_rows,
        id_col,
        text_col,
    )
    return train_classifier(
        sample, HashingVectorizer(word_ngrams, hash_bits), 1, ftrl_params
    )


def score_quality(
    docs: DataFrame,
    model: TextClassifier,
    *,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted`: 1 if >= `threshold`, else 0.

    Rows are scored independently, without a shuffle. A null or empty text gets the intercept-only score.
    Existing columns with these names are overwritten.
    """
    scored = with_struct_fields(docs, _quality_score_column(model, text_col))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: TextClassifier,
    *,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to be high quality, leaving the schema unchanged."""
    return docs.filter(_quality_score_column(model, text_col)["score"] >= threshold)


def word_ngrams(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of word unigrams, word bigrams and punctuation runs.

    All bigrams of a repeated word share one hash, so repetition is detected even for words unseen in training.
    """
    words = split_words(texts, NON_SPACE)
    punctuation = split_words(texts, PUNCTUATION)
    bigram_starts = words.whole_runs(2)
    bigram_hashes = np.where(
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1],
        0,
        words.gram_hashes(2)[bigram_starts],
    )
    row_indices = np.concatenate(
        [words.owners, words.owners[bigram_starts], punctuation.owners]
    )
    return row_indices, np.concatenate(
        [words.hashes, bigram_hashes, punctuation.hashes]
    )


def _quality_score_column(model: TextClassifier, text_col: str) -> Column:
    return apply_text_kernel(
        text_col,
        lambda texts: {"score": model.probabilities(texts)[:, 0]},
        "score double",
    )
