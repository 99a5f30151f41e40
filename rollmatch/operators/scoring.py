"""Score contact-voter pairs on seven name and address signals.

Each side is standardized independently, so this can run before a join, once per row instead of per pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from rollmatch.functions.address import (
    clean_street,
    clean_unit,
    house_number,
    street_name,
)
from rollmatch.functions.rows import agree, to_indicator
from rollmatch.functions.similarity import (
    is_similar,
    may_be_similar,
    either_contains_other,
)
from rollmatch.operators.columns import evaluate_once, uppercase_text
from rollmatch.operators.nicknames import first_name_key, with_name_basis
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.schemas import (
    CLEANED_ADDRESS,
    PAIR_CONTACT_SOURCES,
    PAIR_VOTER_SOURCES,
    SIGNALS,
)
from rollmatch.sources.tables import repartition_for_parallelism

# Maps each exact-match signal to the contact and voter columns it compares.
EXACT_SIGNALS = {
    "last_name_match": ("contact_last_name", "voter_last"),
    "first_name_match": ("contact_first_name", "voter_first"),
    "street_name_match": ("contact_street_name_clean", "voter_street_name_clean"),
    "house_num_match": ("contact_house_num", "voter_house_number"),
    "apt_num_match": ("contact_apt_num_clean", "voter_apt_num_clean"),
}

# The only columns `score_pairs` requires from each side.
_FIRST_NAME_KEYS = ("contact_first_key", "voter_first_key")
CONTACT_EVIDENCE, VOTER_EVIDENCE = zip(*EXACT_SIGNALS.values(), _FIRST_NAME_KEYS)


def standardize_contacts(df: DataFrame) -> DataFrame:
    """Uppercase the contact columns of the pair schema and add the parsed address components."""
    return uppercase_text(df, PAIR_CONTACT_SOURCES).withColumns(
        {
            "contact_first_key": first_name_key("contact_first_name"),
            "contact_house_num": house_number("contact_address1"),
            "contact_street_name": street_name("contact_address1"),
            "contact_street_name_clean": clean_street(street_name("contact_address1")),
            "contact_apt_num_clean": clean_unit("contact_apt_num"),
        }
    )


def standardize_voters(df: DataFrame) -> DataFrame:
    """Uppercase the voter columns of the pair schema and add the cleaned street and unit."""
    if CLEANED_ADDRESS in df.columns:
        street = col(CLEANED_ADDRESS)["street"]
        unit = col(CLEANED_ADDRESS)["unit"]
    else:
        street = clean_street("voter_street_name")
        unit = clean_unit("voter_apt_num")
    return uppercase_text(df, PAIR_VOTER_SOURCES).withColumns(
        {
            "voter_first_key": first_name_key("voter_first"),
            "voter_street_name_clean": street,
            "voter_apt_num_clean": unit,
        }
    )


def standardize_pairs(pairs: DataFrame) -> DataFrame:
    """Standardize the contact and voter columns of a pair file."""
    return standardize_voters(standardize_contacts(pairs))


def _prescreen_surnames(pairs: DataFrame, rules: LinkRules) -> DataFrame:
    """Add `_alike`: 1 or 0 where the surname signal can be resolved in the JVM, and null otherwise."""
    surname_cols = EXACT_SIGNALS["last_name_match"]
    needs_comparison = may_be_similar(*surname_cols, rules.surname_threshold)
    prescreen_result = (
        when(either_contains_other(*surname_cols), 1)
        .when(needs_comparison, None)
        .otherwise(0)
    )
    return evaluate_once(pairs, "_alike", prescreen_result)


def _resolve_surname_matches(pairs: DataFrame, rules: LinkRules) -> DataFrame:
    unresolved_names = [
        when(isnull("_alike"), col(name)) for name in EXACT_SIGNALS["last_name_match"]
    ]
    signal = coalesce(
        "_alike", to_indicator(is_similar(*unresolved_names, rules.surname_threshold))
    )
    return evaluate_once(pairs, "fuzzy_last_name_match", signal).drop("_alike")


def with_surname_signal(
    pairs: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Add `fuzzy_last_name_match` to pairs with standardized surnames.

    Most pairs are resolved in the JVM, because one name contains the other or their edit distance
    is too large to meet the threshold. Only the remaining names are passed to the Python UDF.
    """
    return _resolve_surname_matches(_prescreen_surnames(pairs, rules), rules)


def with_nickname_signal(pairs: DataFrame, nicknames: DataFrame | None) -> DataFrame:
    """Add `nickname_match` and its `basis`. Without a nickname table, only equal first names match."""
    with_basis = with_name_basis(pairs, nicknames, *_FIRST_NAME_KEYS)
    return with_basis.withColumn("nickname_match", to_indicator(col("basis") != "none"))


def score_pairs(
    pairs: DataFrame,
    nicknames: DataFrame | None,
    rules: LinkRules = DEFAULT_RULES,
    at_least: Column | None = None,
) -> DataFrame:
    """Add the seven signals and their sum, `match_strength`, to standardized pairs.

    If `at_least` is given, only pairs that meet that minimum score are kept. Pairs whose upper bound
    is below it are filtered out before the Python UDF runs.
    """
    exact_signals = {
        name: to_indicator(agree(*columns, rules.missing_agrees))
        for name, columns in EXACT_SIGNALS.items()
    }
    compared = (
        with_nickname_signal(pairs, nicknames).drop("basis").withColumns(exact_signals)
    )
    compared = _prescreen_surnames(compared, rules)
    if at_least is not None:
        upper_bound = expr(
            " + ".join([*exact_signals, "nickname_match", "nvl(_alike, 1)"])
        )
        compared = compared.filter(upper_bound >= at_least)
    scored = _resolve_surname_matches(compared, rules).withColumn(
        "match_strength", expr(" + ".join(SIGNALS))
    )
    return (
        scored if at_least is None else scored.filter(col("match_strength") >= at_least)
    )


def score_pair_file(
    pairs: DataFrame, nicknames: DataFrame | None, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Standardize and score pairs that follow the pair file schema."""
    return score_pairs(
        standardize_pairs(repartition_for_parallelism(pairs)), nicknames, rules
    )


def unit_status() -> Column:
    """Classify a standardized pair's units as "match", "differ", or "missing" if the contact has none."""
    contact_unit, voter_unit = map(col, EXACT_SIGNALS["apt_num_match"])
    return (
        when(isnull(contact_unit), "missing")
        .when(contact_unit == voter_unit, "match")
        .otherwise("differ")
    )


def score_band(rules: LinkRules = DEFAULT_RULES) -> Column:
    """Classify a scored pair's match strength as "strong", "some" or "none"."""
    strength = col("match_strength")
    return (
        when(strength >= rules.strong_score, "strong")
        .when(strength > 0, "some")
        .otherwise("none")
    )


def filter_by_score(
    scored: DataFrame, lowest: int = 0, highest: int = len(SIGNALS)
) -> DataFrame:
    """Keep the pairs that score between `lowest` and `highest`, inclusive."""
    return scored.filter(col("match_strength").between(lowest, highest))
