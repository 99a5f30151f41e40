"""Unit tests for the cleaning functions and surname similarity scoring."""

import random
from difflib import SequenceMatcher
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollmatch.functions import address, similarity, text
from rollmatch.functions.rows import agree
from rollmatch.operators.labelling import party_label
from rollmatch.sources.tables import create_small_dataframe
from tests.helpers import evaluate

CASES = {
    address.zip_key: {
        "10035-1234": "10035",
        "7030": "7030",
        " 10035": " 1003",
        "": None,
        None: None,
    },
    address.clean_zip: {
        "10035.0": "10035",
        "\t10035-1234\xa0": "10035",
        "7030": "07030",
        "100351234": "100351234",
        " ": "00000",
        "": None,
        None: None,
    },
    address.in_area: {
        **dict.fromkeys(["10001", "10292", "11001", "11249", "11697"], True),
        **dict.fromkeys(
            ["10293", "11002", "11240", "11698", "1001A", "10001\n", "100011", None],
            False,
        ),
    },
    address.house_number: {
        "210 e 117th St": "210",
        "012\xa0Main": "012",
        **dict.fromkeys(
            ["37-12 80TH ST", "12A MAIN ST", "PO BOX 5", " 1 Main", "12", "", None]
        ),
    },
    address.street_name: {
        "210 e 117th St": "E 117TH ST",
        "1\t \nMain \rSt \nrear": "MAIN \rST ",
        "12 ": "",
        "12A MAIN ST": None,
    },
    address.clean_street: {
        "East 117th Street": "E 117",
        "Park Ave South": "PARK S",
        "Avenue A": "AVENUE A",
        "St Marks Pl": "ST MARKS",
        "Main St.": "MAIN.",
        "West St": "W",
        "Eastern Pkwy": "EASTERN",
        "Main \t\xa0St Apt 2": "MAIN APT 2",
        "North-West 1stx": "N-W 1STX",
        "ÉAST Éeast Stñ": "ÉAST ÉEAST STÑ",
        "Große Road": "GROSSE",
        " St": "",
        None: None,
    },
    address.clean_unit: {
        "Apt. 4-C": "4C",
        "#2": "2",
        "Apt Unit 4C": "4C",
        "C4": "C4",
        "Apt B": "",
        "PH": "",
        "Basement": "",
        "2nd Floor": "2NDFLOOR",
        "Fl 2 unit 3": "FL23",
        "Number 5": "BER5",
        "Apt Apt 1": "APT1",
        None: None,
    },
    text.name_key: {
        "　straße\t": "STRASSE",
        "Muñoz": "MUÑOZ",
        " \xa0": None,
        None: None,
    },
    text.email_key: {" Ana@Mail.TEST\n": "ana@mail.test", " ": None},
    text.phone_key: {"+1 (100) 555-0123": "1005550123", "555-0123": None, None: None},
    text.squeeze: {"\t a \xa0\n b ": "a b"},
    party_label: {
        "dem": "Democrat",
        "OTH": "Not registered",
        " DEM": "Cannot Be Determined",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_missing_values_agree_only_when_enabled(spark):
    pairs = [(None, None), (None, ""), ("", ""), ("4C", None), ("", "4C"), ("4C", "4C")]
    assert evaluate(spark, lambda a, b: agree(a, b, True), pairs) == [1, 1, 1, 0, 0, 1]
    assert evaluate(spark, agree, pairs) == [0, 0, 0, 0, 0, 1]


def test_clean_street_handles_long_whitespace_runs(spark):
    whitespace = " " * 200_000
    assert evaluate(
        spark, address.clean_street, [f"A{whitespace}B{whitespace}ST{whitespace}"]
    ) == [f"A{whitespace}B"]


def reference_similarity(first: str, second: str) -> int:
    shorter, longer = sorted((first, second), key=len)

    def get_blocks(candidate):
        return SequenceMatcher(
            None, shorter, candidate, autojunk=False
        ).get_matching_blocks()

    substrings = [
        longer[max(j - i, 0) :][: len(shorter)] for i, j, _ in get_blocks(longer)
    ]
    return round(
        max(
            Fraction(200 * sum(b.size for b in get_blocks(s)), len(shorter + s))
            for s in substrings
        )
    )


@pytest.mark.parametrize(
    ("first", "second", "score"),
    [
        ("LOPEZ-DIAZ", "LOPEZ", 100),
        ("LOPEX", "LOPEZ", 80),
        ("CHEN", "CHAN", 75),
        ("", "", 0),
        (None, "LI", 0),
    ],
)
def test_known_similarities(first, second, score):
    assert similarity.fit_score(first, second) == score


_NAMES = st.text("ABCÑ🌻", min_size=1, max_size=14)


@given(_NAMES, _NAMES, st.integers(1, 100))
def test_similarity_matches_difflib_reference(first, second, threshold):
    expected = reference_similarity(first, second)
    assert similarity.fit_score(first, second) == expected
    assert similarity.fits(first, second, threshold) == (expected >= threshold)


@pytest.mark.parametrize("threshold", [60, 80, 95])
def test_similarity_prefilters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)
    names = [
        "".join(rng.choices("ABCÑÓ🌻", k=rng.randint(1, 11))) for _ in range(12_000)
    ]
    pairs = create_small_dataframe(spark, zip(names, names[1:]), "a string, b string")
    pairs = pairs.withColumns(
        {"x": similarity.letter_bitmask("a"), "y": similarity.letter_bitmask("b")}
    )
    for prefilter in (
        similarity.may_be_similar("a", "b", threshold),
        similarity.share_enough_letters(("a", "b"), ("x", "y"), threshold),
    ):
        rejected = pairs.filter(~prefilter).collect()
        assert rejected
        assert max(similarity.fit_score(row.a, row.b) for row in rejected) < threshold
