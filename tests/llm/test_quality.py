"""Tests for the quality classifier and its FTRL optimizer."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from geotopics.llm import jobs
from geotopics.llm.ftrl import FtrlParams
from geotopics.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text with repeated words or symbol noise."""
    return " ".join(
        f"{word} " * 9 if seed % 2 else f"{word}###"
        for word in generate_text(seed, 20).split()
    )


RECORDS = [
    (n, generate_text(n) if n % 3 else generate_corrupted_text(n))
    for n in range(100, 250)
]
QUALITY_LABELS = [(n, int(n % 3 > 0)) for n, _ in RECORDS]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 0), (1, None), (4, 7), (9, 1), (9, 1), (9, 0), (404, 0)]
    return train_quality_model(
        documents(spark, RECORDS + EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, QUALITY_LABELS + edge_case_labels),
    )


def test_ftrl_epoch_matches_reference_updates():
    optimizer = FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=0.2)
    examples = [
        ({0: 1.0, 2: 0.5}, 1.0),
        ({0: 1.0, 1: 2.0}, 0.0),
        ({1: 1.0, 2: 3.0}, 1.0),
    ] * 3
    z, n = [0.0] * 3, [0.0] * 3
    for x, y in examples:
        thresholded_z = {i: math.copysign(max(abs(z[i]) - 0.1, 0), z[i]) for i in x}
        w = {i: -thresholded_z[i] / ((1 + n[i] ** 0.5) / 0.5 + 0.2) for i in x}
        p = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (p - y) * x[i]
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += g * g
    batch = [
        {"columns": list(x), "values": list(x.values()), "label": [y]}
        for x, y in examples
    ]
    state, _ = optimizer.epoch(
        np.zeros((2, 3, 1)), iter([pa.RecordBatch.from_pylist(batch)])
    )
    assert state[:, :, 0] == pytest.approx(np.array([z, n]))


def test_held_out_predictions_match_labels(spark, samples):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(f"{samples}/sf0.1", "labels")
    }
    scored = rows(jobs.quality_scores(spark, f"{samples}/sf0.1"))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 4 == 2) for n, held_out, *_ in scored
    )
    assert all(predicted == (score >= 0.7) for *_, score, predicted in scored)
    for label in (0, 1):
        correct = [
            predicted == label
            for n, held_out, _, predicted in scored
            if held_out and labels.get(n) == label
        ]
        assert np.mean(correct) > 0.97


def test_detects_low_quality_text_with_unseen_words(spark, model):
    unseen_docs = [
        (1, generate_text(1)),
        (2, "zyx " * 40 + "wvu " * 40),
        (3, "qq### ww### ee### rr###"),
    ]
    assert rows(
        score_quality(documents(spark, unseen_docs), model), "doc_id", "predicted"
    ) == [(1, 1), (2, 0), (3, 0)]


def test_sampling_and_training_are_independent_of_partitioning_and_row_order(spark):
    single_partition_model, multi_partition_model = (
        train_quality_model(
            documents(spark, records).repartition(num_partitions),
            make_df(spark, LABELS_SCHEMA, QUALITY_LABELS),
            max_rows=40,
        )
        for records, num_partitions in ((RECORDS, 1), (RECORDS[::-1], 5))
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)


def test_scores_all_edge_case_rows_without_shuffle(spark, model):
    scored_df = score_quality(
        add_conflicting_columns(
            make_df(spark, "doc_id bigint, text string", EDGE_CASE_ROWS), "SCORE"
        ),
        model,
    )
    scores = rows(scored_df, "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_filter_preserves_conflicting_columns(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, [(1, generate_text(1)), (2, generate_corrupted_text(2))]),
        "score",
        "predicted",
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.schema == docs_df.schema and rows(
        filtered_df, "doc_id", "score"
    ) == [(1, "mine")]


def test_empty_training_data_yields_neutral_model(spark):
    model = train_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert rows(
        score_quality(documents(spark, [(1, "text")]), model), "score", "predicted"
    ) == [(0.5, 0)]
    assert rows(score_quality(documents(spark, []), model)) == []
