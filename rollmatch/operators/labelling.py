"""Label the best-scoring pairs with a match type and a registration outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, greatest, isnotnull, upper, when

from rollmatch import rules as labels
from rollmatch.functions.address import clean_zip, in_area
from rollmatch.functions.rows import any_of, decode
from rollmatch.functions.text import ColumnOrName
from rollmatch.rules import DEFAULT_RULES, LinkRules

# Names count as a mismatch if both signals in any of these pairs are 0.
NAME_VETO_SIGNALS = (
    ("first_name_match", "last_name_match"),
    ("first_name_match", "fuzzy_last_name_match"),
    ("nickname_match", "last_name_match"),
)


def exact_full_match() -> Column:
    """Check that both names and a non-null street name are equal, ignoring house and apartment numbers."""
    return (
        equal_null("contact_first_name", "voter_first")
        & equal_null("contact_last_name", "voter_last")
        & equal_null("contact_street_name_clean", "voter_street_name_clean")
        & isnotnull("voter_street_name_clean")
    )


def is_ambiguous(rules: LinkRules = DEFAULT_RULES) -> Column:
    """Check whether multiple pairs tie for a contact's top score at or above the strong match threshold."""
    return (col("best_rows") > 1) & (col("match_strength") >= rules.strong_score)


def is_vetoed() -> Column:
    """Check whether both the street and the names mismatch, which rejects a pair regardless of score.

    Pairs from name blocking always share a name, so this only affects pairs from other sources.
    """
    name_mismatch = any_of(greatest(*signals) == 0 for signals in NAME_VETO_SIGNALS)
    return name_mismatch & (col("street_name_match") == 0)


def match_type(rules: LinkRules = DEFAULT_RULES) -> Column:
    """Return the first label that applies to a best pair. Requires a cleaned ZIP and `exact_full_match`."""
    strength = col("match_strength")
    return (
        when(is_vetoed(), labels.NO_MATCH)
        .when(~in_area("contact_zip5", rules.zip_ranges), labels.INELIGIBLE)
        .when(is_ambiguous(rules), labels.AMBIGUOUS)
        .when(col("exact_full_match"), labels.PERFECT_MATCH)
        .when(strength >= rules.strong_score, labels.STRONG_MATCH)
        .when(strength >= rules.weak_score, labels.WEAK_MATCH)
        .otherwise(labels.NO_MATCH)
    )


def party_label(enrollment: ColumnOrName) -> Column:
    """Map a case-insensitive party code to its display name."""
    return decode(upper(enrollment), labels.PARTY_LABELS, labels.UNKNOWN_PARTY)


def registration_outcome() -> Column:
    """Return the matched voter's party, unless the contact is ineligible or unmatched.

    Weak and ambiguous matches also get their candidate's party, so interpret it alongside `match_type`.
    """
    match_label = col("match_type")
    return (
        when(match_label == labels.INELIGIBLE, labels.NOT_ELIGIBLE)
        .when(match_label == labels.NO_MATCH, labels.NOT_REGISTERED)
        .otherwise(party_label("party_enrollment"))
    )


def label_matches(best_pairs: DataFrame, rules: LinkRules = DEFAULT_RULES) -> DataFrame:
    """Clean the contact ZIP on the best pairs, and add the match labels and contact phone number."""
    derived_columns = {
        "contact_zip5": clean_zip("contact_zip5"),
        "exact_full_match": exact_full_match(),
        "phone_number": col("contact_phone_number"),
    }
    return (
        best_pairs.withColumns(derived_columns)
        .withColumn("match_type", match_type(rules))
        .withColumn("registration_outcome", registration_outcome())
    )
