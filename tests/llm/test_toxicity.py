"""Tests for the ordinal regression model of toxicity severity."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from geotopics.llm import jobs
from geotopics.llm.toxicity import (
    _negative_log_likelihood,
    score_toxicity,
    train_severity_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, severity int"
# Synthetic insults, keyed by the severity grade of the texts that contain them.
INSULTS_BY_SEVERITY = {
    0: [],
    1: ["dimmo", "blunk"],
    2: ["grosk", "snarv"],
    5: ["vroth", "skaz"],
}


def generate_labeled_docs(doc_ids):
    grades = [(n, list(INSULTS_BY_SEVERITY)[n % 4]) for n in doc_ids]
    texts = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 40),
                    *Random(n).choices(INSULTS_BY_SEVERITY[grade] or ["ka"], k=3),
                ]
            ),
        )
        for n, grade in grades
    ]
    return texts, grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_labeled_docs(range(100, 400))
    edge_case_grades = [(None, 2), (1, 0), (2, None), (4, -1), (9, 0), (9, 0), (404, 5)]
    return train_severity_model(
        documents(spark, texts + EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, grades + edge_case_grades),
    )


def test_loss_and_derivatives_match_cumulative_link_model():
    examples = [
        {"grade": grade, "columns": [0, 1], "values": [0.3 * grade, 1.0]}
        for grade in (0, 1, 2, 3, 1)
    ]
    base_params = np.array([0.7, -0.2, -1.0, 0.1, 1.5])

    def evaluate_objective(params):
        return _negative_log_likelihood(
            np.arange(4), params, iter([pa.RecordBatch.from_pylist(examples)])
        )

    def compute_likelihood(example):
        cumulative_probs = 1 / (
            1 + np.exp(base_params[:2] @ example["values"] - base_params[2:])
        )
        return np.diff([0, *cumulative_probs, 1])[example["grade"]]

    loss, gradient, hessian_diagonal = evaluate_objective(base_params)
    assert loss == pytest.approx(
        -sum(np.log(compute_likelihood(example)) for example in examples)
    )
    for axis, step in enumerate(1e-6 * np.eye(5)):
        assert (
            evaluate_objective(base_params + step)[0] - loss
        ) / 1e-6 == pytest.approx(gradient[axis], abs=1e-4)
        assert (evaluate_objective(base_params + step)[1] - gradient)[
            axis
        ] / 1e-6 == pytest.approx(hessian_diagonal[axis], abs=1e-4)


def test_predicts_grades_for_unseen_texts_with_shared_weights(spark, model):
    texts, grades = generate_labeled_docs(range(1000, 1080))
    scored = rows(
        score_toxicity(documents(spark, texts), model),
        "doc_id",
        "grade",
        "severity",
        "toxic",
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean(
            [row[1] == grade for row, (_, grade) in zip(scored, grades, strict=True)]
        )
        > 0.9
    )
    assert [row[3] for row in scored] == [grade > 0 for _, grade in grades]
    assert (
        np.diff([np.mean([row[2] for row in scored[rank::4]]) for rank in range(4)])
        > 0.5
    ).all()


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, samples):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_table(f"{samples}/sf0.1", "labels")
    }
    scored = rows(
        jobs.toxicity_grades(spark, f"{samples}/sf0.1").filter(jobs.held_out()),
        "doc_id",
        "toxic",
        "grade",
    )
    assert np.mean([toxic for n, toxic, _ in scored if labels.get(n) == 1]) > 0.85
    assert np.mean([toxic for n, toxic, _ in scored if labels.get(n) == 0]) < 0.01
    assert {grade for *_, grade in scored} == {0, 1, 2, 3}


@pytest.mark.parametrize("exact", [True, False], ids=["exact copies", "near copies"])
def test_detects_rare_insults_despite_many_duplicates_of_long_document(spark, exact):
    # The insults are synthetic. Each appears in only eight texts.
    insults = [f"zarg{letter} " * 3 for letter in "abcdefghijklmno"]
    toxic_docs = [(n, insults[n % 15] + generate_text(n, 40)) for n in range(120)]
    long_text = " ".join(f"word{n}" for n in range(6000))
    duplicates = [
        (n, long_text if exact else f"{long_text} page{n}") for n in range(400, 500)
    ]
    texts = (
        toxic_docs + [(n, generate_text(n, 40)) for n in range(120, 400)] + duplicates
    )
    model = train_severity_model(
        documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, [(n, int(n < 120)) for n, _ in texts]),
    )

    eval_texts = [
        prefix + generate_text(1000 + n, 40)
        for n, prefix in enumerate(insults + [""] * 15)
    ] + [long_text]
    scored = rows(
        score_toxicity(documents(spark, list(enumerate(eval_texts))), model),
        "doc_id",
        "toxic",
    )
    assert scored == [(n, n < 15) for n in range(31)]
    assert len(model.words) < 100 if exact else len(model.words) > 6000


def test_training_sample_deduplicates_texts_and_keeps_highest_grade(spark):
    texts, grades = generate_labeled_docs(range(40))
    duplicates = [(n, generate_text(0)) for n in range(100, 400)]
    duplicate_grades = [(n, 7 * (n == 250)) for n in range(100, 400)]
    model_with_duplicates = train_severity_model(
        documents(spark, texts + duplicates),
        make_df(spark, LABELS_SCHEMA, grades + duplicate_grades),
        max_rows=41,
    )
    baseline_model = train_severity_model(
        documents(spark, texts + duplicates[:1]),
        make_df(spark, LABELS_SCHEMA, [*grades, (100, 7)]),
    )
    assert (
        model_with_duplicates.grades.tolist() == [0, 1, 2, 5, 7]
        and model_with_duplicates.words.tolist() == baseline_model.words.tolist()
    )
    assert model_with_duplicates.thresholds == pytest.approx(baseline_model.thresholds)


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scored_df = score_toxicity(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "toxic", "Severity"),
        model,
    )
    assert rows(scored_df, "toxic", "grade", "key") == [(False, 0, "mine")] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("grades", "expected"), [([], (0.0, False)), ([(1, 2)], (2.0, True))]
)
def test_fewer_than_two_grades_yield_constant_model(spark, grades, expected):
    docs_df = documents(spark, [(1, "text")])
    model = train_severity_model(docs_df, make_df(spark, LABELS_SCHEMA, grades))
    assert rows(score_toxicity(docs_df, model), "severity", "toxic") == [expected]
    assert rows(score_toxicity(documents(spark, []), model)) == []
