"""The fuzzy lexicon and the toxicity model. The insults and misspellings here are synthetic test data."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollmatch.llm.lexicon import Lexicon, allowed_edits
from rollmatch.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    corpus,
    generate_text,
)

STUB_MODEL = ToxicityModel(
    Lexicon({"idiot": 1, "worthless": 1, "trash": 1, "dimwit*": 1}),
    frozenset({"crash"}),
)


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@settings(deadline=None)
@given(
    st.sets(
        st.tuples(
            st.text("aé", min_size=1, max_size=11), st.sampled_from(["", "", "*"])
        ).map("".join)
    ),
    st.lists(st.text("aéz", max_size=12), max_size=30),
)
def test_lexicon_automata_match_brute_force(terms, words):
    lexicon = Lexicon(dict.fromkeys({*terms, "a" * 28}, 1.0))
    words = [*words, *("a" * length for length in (25, 26, 30, 31, 99))]
    expected = []
    for term_index, term in enumerate(lexicon.terms):
        for word_index, word in enumerate(words):
            distance = (
                int(not word.startswith(term[:-1]))
                if "*" in term
                else edit_distance(word, term)
            )
            if distance <= allowed_edits(term):
                expected.append((word_index, term_index, distance))
    assert sorted(zip(*lexicon.matches(words))) == sorted(expected)


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You IDIOT!",
        "what an idi0t",
        "id*ot",
        "so wrthles",
        "dimwitted",
        "I said you are trash",
    ]
    abusive += [
        '"Hello" idiot "bye"',
        'an open " mark\nidiot\nand " another',
        "it's trash, isn't it",
    ]
    harmless = [
        'He shouted "you idiot" and left',
        "«trash» is rude",
        "'idiot' is rude",
        "The word idiot hurts",
    ]
    harmless += ["a car crash", "a long idea"]
    scored_rows = score_toxicity(
        corpus(spark, enumerate(abusive + harmless)), STUB_MODEL
    ).collect()
    assert [row.text for row in scored_rows if row.predicted] == abusive
    assert [tuple(hit) for hit in scored_rows[1].hits] == [
        (2, "idi0t", "idiot", 1, False, 0.6)
    ]
    assert (
        scored_rows[0].score
        > scored_rows[4].score
        > scored_rows[1].score
        > scored_rows[3].score
    )


def test_scores_edge_case_rows(spark):
    docs_df = corpus(
        spark, [*EDGE_CASE_ROWS, (1, f"{generate_text(1, 30_000)} you worthless idiot")]
    )
    scored_df = score_toxicity(docs_df, STUB_MODEL)
    *edge_case_rows, long_row = scored_df.collect()
    assert [(row.doc_id, row.text) for row in edge_case_rows] == EDGE_CASE_ROWS
    assert all(0 < row.score < 0.05 and row.hits == [] for row in edge_case_rows)
    assert long_row.predicted and long_row.hits[-1].position == 30_002
    assert_preserves_extra_columns(scored_df)
    assert score_toxicity(docs_df.limit(0), STUB_MODEL).isEmpty()


def test_learns_lexicon_from_labels(spark):
    insults = ["grubnik", "snarfle", "wazzock"]

    def build_row(doc_id: int) -> tuple:
        is_toxic = doc_id % 5 == 0
        terms = random.Random(doc_id).choices(insults, k=2) if is_toxic else ["snaffle"]
        return (
            doc_id,
            f"{generate_text(doc_id, 30)} {terms[0]} {generate_text(-doc_id, 30)} {terms[-1]}",
            int(is_toxic),
        )

    near_duplicates = [
        (1000 + i, f"{generate_text('copied', 300)} rarity grubnik {i}", 1)
        for i in range(40)
    ]
    train_rows = [
        *map(build_row, range(400)),
        *near_duplicates,
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    train_df = corpus(spark, train_rows, "toxic int")
    model = fit_toxicity_model(train_df, train_df, known_terms={"idiot": 1})
    assert {term for term in model.lexicon.terms if "*" not in term} == {
        *insults,
        "idiot",
    }
    assert model.harmless == {"snaffle"}

    held_out_rows = [
        *map(build_row, range(400, 600)),
        (601, f"{generate_text(601, 40)} you wazock, you gruubnik", 1),
    ]
    assert (
        score_toxicity(corpus(spark, held_out_rows, "toxic int"), model)
        .filter("predicted != toxic")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "fine", 0)], [(1, "fine", 0), (2, "rude", 1)]]
)
def test_flags_nothing_with_insufficient_labels(spark, rows):
    train_df = corpus(spark, rows, "toxic int")
    assert (
        score_toxicity(
            corpus(spark, [(3, "fine")]), fit_toxicity_model(train_df, train_df)
        )
        .first()
        .predicted
        == 0
    )
