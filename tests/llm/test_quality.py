"""Tests for the ordinal quality classifier, using synthetic texts and ratings."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import ordinal
from ledgerloom.llm.ordinal import SparseRows, fit_cumulative_link
from ledgerloom.llm.quality import QualityModel, drop_low_grades, grade_documents
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    random_text,
    random_words,
    collect_retained_documents,
)

GRADES = (1.0, 2.5, 5.0)


def ratings(spark, rows):
    return make_df(spark, "doc_id bigint, grade double", rows)


def generate_graded_text(rng, grade):
    words = random_words(rng, rng.randint(30, 200), 500)
    if grade == GRADES[0]:
        words = rng.choice([[f"{word}!!" for word in words], words[:1] * len(words)])
    elif grade == GRADES[1]:
        words[rng.randrange(len(words))] = rng.choice(["Clickbait,", "sponsored"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = list(enumerate(GRADES * 150))
    rows = [(doc_id, generate_graded_text(rng, grade)) for doc_id, grade in labels]
    rows += [rows[0], (None, "nameless"), (1000, None), (1001, "unrated")]
    labels += [labels[0], (None, 9.0), (1000, 9.0), (1001, None), (1002, 9.0)]
    return QualityModel.fit(
        documents(spark, rows), ratings(spark, labels), max_examples=400
    )


def test_sparse_products_match_dense_products_across_blocks(monkeypatch):
    monkeypatch.setattr(ordinal, "_ENTRIES_PER_BLOCK", 7)
    rng = np.random.default_rng(2)
    dense = rng.random((20, 9)) * (rng.random((20, 9)) < 0.4)
    sparse = SparseRows(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    row_weights = rng.random(20)
    column_weights = rng.random(9)
    assert sparse.times(column_weights) == pytest.approx(dense @ column_weights)
    assert sparse.transposed_times(row_weights) == pytest.approx(row_weights @ dense)
    assert sparse.dense(np.array([5, 2])) == pytest.approx(dense[:, [5, 2]])


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = (rng.random((6000, 12)) < 0.3) * 1.0
    weights = np.array([2, -1.5, 1] + [0] * 9)
    thresholds = [-1, 0.5, 2]
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    features = SparseRows(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        features, ranks, penalty=0.1
    )
    assert fitted_weights == pytest.approx(weights, abs=0.15)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.15)
    assert np.flatnonzero(
        fit_cumulative_link(features, ranks, penalty=80)[0]
    ).tolist() == [0, 1, 2]


def test_predicts_grades_for_unseen_texts(spark, model):
    assert model.grades == GRADES and model.thresholds[0] < model.thresholds[1]
    rng, true_grades = random.Random(2), GRADES * 60
    unseen_df = documents(
        spark,
        [
            (doc_id, generate_graded_text(rng, grade))
            for doc_id, grade in enumerate(true_grades)
        ],
    )
    for min_grade in (0, 2, 5, 6):
        predictions = collect_sorted_rows(grade_documents(unseen_df, model, min_grade))
        assert (
            sum(
                row[3] != (grade >= min_grade)
                for row, grade in zip(predictions, true_grades)
            )
            <= 2
        )
        assert (
            np.mean(
                [abs(row[1] - grade) for row, grade in zip(predictions, true_grades)]
            )
            < 0.15
        )


def test_unseen_inflection_is_scored_by_stem(spark):
    labels = [(doc_id, float(doc_id % 2)) for doc_id in range(200)]
    rows = [
        (doc_id, random_text(doc_id, 40) + ("" if grade else f" grumbl{doc_id}"))
        for doc_id, grade in labels
    ]
    model = QualityModel.fit(documents(spark, rows), ratings(spark, labels))
    unseen_rows = [(1, random_text(500, 40)), (2, random_text(500, 40) + " Grumblers")]
    assert collect_retained_documents(
        drop_low_grades(documents(spark, unseen_rows), model, 1)
    ) == Counter(unseen_rows[:1])


def test_edge_case_rows_are_graded_on_full_text(spark, model):
    long_text = " ".join(random_words(random.Random(3), 300_000, 500))
    valid_rows = [
        (1, long_text),
        (None, random_text(4, 50)),
        (2, random_text(5, 50)),
        (2, random_text(5, 50)),
    ]
    docs_df = documents(
        spark, [*valid_rows, (3, None), (4, " \n"), (5, long_text + " sponsored")]
    )
    assert collect_retained_documents(drop_low_grades(docs_df, model, 5)) == Counter(
        valid_rows
    )
    blank_df = grade_documents(docs_df, model, 1).filter("doc_id IN (3, 4)")
    assert collect_sorted_rows(blank_df) == [(3, 1.0, 0.0, False), (4, 1.0, 0.0, False)]
    assert grade_documents(documents(spark, []), model, 5).collect() == []


def test_fit_handles_single_grade_and_no_labels(spark):
    docs_df = documents(spark, [(1, "some words")])
    for labels, expected in [
        ([(1, 3.0)], (1, 3.0, 0.0, False)),
        ([], (1, None, 1.0, True)),
    ]:
        model = QualityModel.fit(docs_df, ratings(spark, labels))
        assert collect_sorted_rows(grade_documents(docs_df, model, 4)) == [expected]
