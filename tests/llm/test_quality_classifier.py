"""The ordinal quality model."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollmatch.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    grade_documents,
)
from rollmatch.llm.sampling import SampleBounds, collect_sample
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    corpus,
    generate_text,
)

GRADES = (1, 2, 4, 5)


def generate_graded_rows(doc_ids: range) -> list[tuple]:
    """Generate synthetic labeled documents in which higher grades have fewer spam words."""

    def build_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        spam_rate = (0.7, 0.4, 0.15, 0.0)[doc_id % 4]
        return " ".join(
            "BUY!!" if rng.random() < spam_rate else word
            for word in generate_text(doc_id, 150).split()
        )

    return [(doc_id, build_text(doc_id), GRADES[doc_id % 4]) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    train_df = corpus(
        spark,
        [*generate_graded_rows(range(400)), *((*row, None) for row in EDGE_CASE_ROWS)],
        "grade int",
    )
    return fit_quality_model(train_df, train_df)


def test_predicts_grades_for_held_out_documents(spark, model):
    assert tuple(model.grades) == GRADES
    assert (np.diff(model.thresholds) > 0).all()
    graded_rows = grade_documents(
        corpus(spark, generate_graded_rows(range(400, 600)), "grade int"), model, 4
    ).collect()
    assert np.mean([abs(row.expected_grade - row.grade) for row in graded_rows]) < 0.25
    assert np.mean([row.kept == (row.grade >= 4) for row in graded_rows]) > 0.97
    assert all(row.kept == (row.tail_probability >= 0.5) for row in graded_rows)


def test_edge_case_rows_get_valid_grades(spark, model):
    docs_df = corpus(spark, EDGE_CASE_ROWS).withColumn("kept", lit("theirs"))
    graded_df = grade_documents(docs_df, model, 4)
    rows = graded_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1 for row in rows
    )
    assert [
        (row.expected_grade, row.tail_probability, row.kept) for row in rows[:3]
    ] == [(1, 0, False)] * 3
    assert rows[6].kept and rows[7] == rows[8]
    assert_preserves_extra_columns(graded_df)

    filtered_df = drop_low_quality(docs_df, model, 4)
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.kept) for row in filtered_df.collect()] == [
        (r.doc_id, "theirs") for r in rows if r.kept
    ]
    assert grade_documents(docs_df.limit(0), model, 4).isEmpty()


@pytest.mark.parametrize(
    ("grade", "expected"),
    [(None, (None, 1, True)), (5, (5, 1, True)), (1, (1, 0, False))],
)
def test_fewer_than_two_grades_yields_constant_model(spark, grade, expected):
    docs_df = corpus(spark, [(1, "some words", grade)], "grade int")
    assert (
        grade_documents(docs_df, fit_quality_model(docs_df, docs_df), 4).first()[-3:]
        == expected
    )


def test_sample_respects_bounds_regardless_of_partitioning(spark):
    docs_df = corpus(spark, generate_graded_rows(range(200)), "grade int")
    labels_df = docs_df.select("doc_id", "grade")
    texts, _ = collect_sample(docs_df, labels_df, SampleBounds(max_rows=50))
    assert 30 < len(texts) <= 50
    capped_texts, _ = collect_sample(
        docs_df.repartition(7), labels_df, SampleBounds(max_rows=50, max_bytes=10_000)
    )
    assert capped_texts == texts[: len(capped_texts)]
    assert 9_000 < sum(map(len, capped_texts)) <= 10_000
