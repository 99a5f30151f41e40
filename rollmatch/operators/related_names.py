"""Express fuzzy surname and nickname matching as equi-joins within a group, such as a building."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollmatch.functions.similarity import (
    is_similar,
    letter_bitmask,
    may_be_similar,
    share_enough_letters,
)
from rollmatch.operators.blocking import LAST_NAME_PASS
from rollmatch.operators.joins import tiled_join
from rollmatch.operators.nicknames import explode_name_aliases
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.sources.scratch import materialize

CONTACT_NAME = ("contact_last_name", "contact_first_name")
VOTER_NAME = ("voter_last", "voter_first")


def alike_surnames(
    contacts: DataFrame,
    voters: DataFrame,
    group_keys: Sequence[str],
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Pair each `contact_last_name` with every equal or similar `voter_last` in its group.

    No index is exact for this similarity metric, so each group's distinct surnames are compared in a
    tiled join. The cost is bounded by the number of distinct surnames rather than the number of
    people, and most pairs are filtered out inside the join.
    """
    name_cols = ("contact_last_name", "voter_last")
    mask_cols = ("contact_letters", "voter_letters")
    distinct_surnames = (
        side.select(*group_keys, name_col)
        .dropna()
        .distinct()
        .withColumn(mask_col, letter_bitmask(name_col))
        for side, name_col, mask_col in zip((contacts, voters), name_cols, mask_cols)
    )
    threshold = rules.surname_threshold
    similar_surnames = (
        tiled_join(*distinct_surnames, group_keys)
        .filter(
            share_enough_letters(name_cols, mask_cols, threshold)
            & may_be_similar(*name_cols, threshold)
        )
        .filter(is_similar(*name_cols, threshold))
    )
    return materialize(similar_surnames.drop(*mask_cols), "alike-surnames")


def related_full_names(
    contacts: DataFrame,
    voters: DataFrame,
    group_keys: Sequence[str],
    nicknames: DataFrame | None,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the full-name pairs with equal or related non-blocking names, per group within a block.

    The non-blocking name is the first name in a last-name block, and the last name in a first-name block.
    """
    contact_names = contacts.select(
        *group_keys, *CONTACT_NAME, "contact_first_key"
    ).distinct()
    voter_names = voters.selectExpr(
        *group_keys, *VOTER_NAME, "voter_first_key AS name"
    ).distinct()
    voter_names = materialize(voter_names, "names")
    in_surname_pass = col("pass_name") == LAST_NAME_PASS.name

    contact_aliases = explode_name_aliases(
        contact_names.filter(in_surname_pass), nicknames, "contact_first_key"
    )
    first_name_matches = tiled_join(
        materialize(contact_aliases, "sought"), voter_names, [*group_keys, "name"]
    )
    first_name_matches = first_name_matches.drop("contact_first_key", "name")
    surname_matches = alike_surnames(
        contact_names.filter(~in_surname_pass),
        voter_names.filter(~in_surname_pass),
        group_keys,
        rules,
    )
    surname_matches = surname_matches.selectExpr(
        "*", "block_name AS contact_first_name", "block_name AS voter_first"
    )
    return materialize(first_name_matches.unionByName(surname_matches), "related-names")


def pairs_with_related_names(
    contacts: DataFrame,
    voters: DataFrame,
    group_keys: Sequence[str],
    nicknames: DataFrame | None,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each group's pairs with matching first names or similar surnames.

    A pair that meets both conditions appears twice.
    """
    similar_surnames = alike_surnames(
        contacts, voters, group_keys, rules
    ).withColumnRenamed("voter_last", "name")
    by_surname = tiled_join(
        contacts, similar_surnames, [*group_keys, "contact_last_name"]
    )
    by_first_name = explode_name_aliases(contacts, nicknames, "contact_first_key")
    probes = by_surname.selectExpr("*", "'last' AS kind").unionByName(
        by_first_name.selectExpr("*", "'first' AS kind")
    )
    unpivot_expr = (
        "stack(2, 'last', voter_last, 'first', voter_first_key) AS (kind, name)"
    )
    return tiled_join(
        materialize(probes, "sought"),
        voters.selectExpr("*", unpivot_expr),
        [*group_keys, "kind", "name"],
    )
