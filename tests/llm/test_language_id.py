"""Tests for language identification, using three synthetic languages that share some syllables."""

import numpy as np
import pytest

from rollmatch.llm import language_id
from rollmatch.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from rollmatch.llm.sampling import SampleBounds
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    corpus,
    generate_text,
)

SYLLABLES = {
    "aa": "ba de ki lo mu na pe ri so tu",
    "bb": "ba de ki schö ung zei ach",
    "cc": "ba lo mu ña ez qué",
}


def generate_labelled_rows(ids: range, num_words: int) -> list[tuple]:
    languages = [sorted(SYLLABLES)[doc_id % 3] for doc_id in ids]
    return [
        (doc_id, generate_text(doc_id, num_words, SYLLABLES[lang]), lang)
        for doc_id, lang in zip(ids, languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = corpus(
        spark,
        [
            *generate_labelled_rows(range(3000), 15),
            *((*row, None) for row in EDGE_CASE_ROWS),
        ],
        "lang string",
    )
    return fit_language_model(
        docs, training=TrainingConfig(buckets=2**15, steps_per_language=2000)
    )


def test_classifies_unseen_texts_with_high_confidence(spark, model):
    rows = identify_languages(
        corpus(spark, generate_labelled_rows(range(5000, 5150), 30), "lang string"),
        model,
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.95 and not row.rejected
        for row in rows
    )


def test_single_word_scores_are_calibrated_and_rejection_improves_precision(
    spark, model
):
    rows = identify_languages(
        corpus(spark, generate_labelled_rows(range(5000, 6500), 1), "lang string"),
        model,
    ).collect()
    correct, rejected = np.array(
        [(row.lang_pred == row.lang, row.rejected) for row in rows]
    ).T
    assert correct.mean() < 0.97
    assert np.mean([row.score for row in rows]) == pytest.approx(
        correct.mean(), abs=0.06
    )
    assert 0 < rejected.mean() < 0.5
    assert correct[~rejected].mean() > correct.mean() > correct[rejected].mean()


def test_handles_edge_cases_and_rejects_unknown_script(spark, model):
    docs = corpus(spark, [*EDGE_CASE_ROWS, (1, "это совсем другой язык")])
    predictions = identify_languages(docs, model)
    rows = [row[-3:] for row in predictions.collect()]
    assert rows[:4] == [("und", 0, True)] * 4
    assert all(
        language in SYLLABLES and 0 < score <= 1 for language, score, _ in rows[4:11]
    )
    assert rows[6][0] == "aa" and rows[7] == rows[8]
    assert rows[-1][0] in SYLLABLES and rows[-1][2]
    assert_preserves_extra_columns(predictions)
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_scores_entire_long_text_regardless_of_chunk_size(model, monkeypatch):
    text = f"{generate_text(1, 30, SYLLABLES['aa'])} {generate_text(2, 300, SYLLABLES['bb'])}"
    baseline = model.logits([text])
    monkeypatch.setattr(language_id, "_STRETCH", 7)
    assert all(
        np.allclose(*pair, atol=1e-3) for pair in zip(baseline, model.logits([text]))
    )
    assert model.languages[baseline[0].argmax()] == "bb"


def test_training_sample_includes_rare_language(spark):
    rows = [(doc_id, generate_text(doc_id, 9), "aa") for doc_id in range(500)] + [
        (500, "schöung zeiach", "bb")
    ]
    bounds = SampleBounds(max_rows=20)
    training = TrainingConfig(buckets=2**10, steps_per_language=10)
    assert fit_language_model(
        corpus(spark, rows, "lang string"), "lang", bounds, training
    ).languages == ("aa", "bb")


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(
        corpus(spark, [], "lang string"), training=TrainingConfig(buckets=8)
    )
    assert identify_languages(corpus(spark, [(1, "words")]), empty_model).first()[
        -3:
    ] == ("und", 0, True)
