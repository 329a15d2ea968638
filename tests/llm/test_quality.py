"""Test the ordinal quality model on held-out texts. The low-quality text is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import DOCS_DDL, EDGE_CASE_TEXTS, documents, random_words
from tests.support import as_pandas, make_df, rows
from tickbars.llm.quality import fit_grade_model, grade_documents

RATINGS_DDL = "doc_id bigint, grade int"
JUNK_RATIO_BY_GRADE = {1: 0.8, 2: 0.4, 4: 0.12, 5: 0.0}
GRADES = list(JUNK_RATIO_BY_GRADE)


def text_of(number: int) -> str:
    rng = random.Random(-number)
    junk_ratio = JUNK_RATIO_BY_GRADE[GRADES[number % 4]]
    return " ".join(
        f"{word}$$$" if rng.random() < junk_ratio else word
        for word in random_words(number, 200, 100)
    )


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)] + [
        (0, 1),
        (1, None),
        (None, 3),
        (400, 1),
    ]
    return fit_grade_model(
        documents(spark, [*map(text_of, range(400)), None]),
        make_df(spark, RATINGS_DDL, ratings),
    )


def test_predicts_held_out_grades_and_keeps_high_quality_texts(spark, model):
    graded_df = grade_documents(
        documents(spark, map(text_of, range(1_000, 1_200))), model, min_grade=3
    )
    result_pdf = as_pandas(graded_df).sort_values("doc_id")
    true_grades = np.tile(GRADES, 50)
    assert np.abs(result_pdf["expected_grade"] - true_grades).mean() < 0.25
    assert np.mean(result_pdf["keep"] == (true_grades >= 3)) > 0.98


def test_tail_probabilities_are_monotonic_and_long_text_is_not_truncated(model):
    tail_probs = model.tails(
        [text_of(3).encode(), f"{text_of(3)} {text_of(0) * 3_000}".encode(), b""]
    )
    assert model.grades.tolist() == GRADES and (np.diff(model.thresholds) > 0).all()
    assert (tail_probs[:, 0] == 1).all() and (np.diff(tail_probs) <= 0).all()
    assert tail_probs[0, 2] > 0.9 > 0.1 > tail_probs[1, 2]


def test_edge_case_rows_are_graded_and_preserve_extra_columns(spark, model):
    docs = make_df(
        spark,
        f"{DOCS_DDL}, keep string, grade int",
        [(None, text, "old", 7) for text in EDGE_CASE_TEXTS * 2],
    )
    result_pdf = as_pandas(grade_documents(docs, model, min_grade=6))
    assert len(result_pdf) == 2 * len(EDGE_CASE_TEXTS) and set(result_pdf["grade"]) == {
        7
    }
    assert (
        result_pdf["expected_grade"].between(1, 5).all()
        and not result_pdf["keep"].any()
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (0, 0, False)), ([(0, 2)], (2, 1, True))]
)
def test_model_with_fewer_than_two_classes_predicts_constant_grade(
    spark, ratings, expected
):
    docs = documents(spark, ["text"])
    graded_df = grade_documents(
        docs,
        fit_grade_model(docs, make_df(spark, RATINGS_DDL, ratings)),
        2,
        min_probability=1.0,
    )
    assert rows(graded_df, "expected_grade", "tail_probability", "keep") == [expected]
