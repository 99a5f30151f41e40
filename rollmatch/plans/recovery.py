"""Fallback matching strategies for contacts missed by blocking on name and ZIP."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    min_by,
    negative,
    struct,
    upper,
    when,
)

from rollmatch.functions.address import (
    clean_street,
    house_number,
    in_area,
    street_name,
    zip_key,
)
from rollmatch.functions.text import (
    ColumnOrName,
    before_comma,
    empty_to_null,
    name_key,
    squeeze,
)
from rollmatch.operators.blocking import prepare_contact_side, prepare_voter_side
from rollmatch.operators.columns import unknown_contacts, filter_non_empty
from rollmatch.operators.joins import (
    compute_join_stats,
    count_rows_per_key,
    lookup_join,
    prefilter_by_keys,
    tiled_join,
)
from rollmatch.operators.near_matches import join_one_edit_apart, find_similar_pairs
from rollmatch.operators.nicknames import first_name_key, explode_name_aliases
from rollmatch.operators.related_names import pairs_with_related_names
from rollmatch.operators.scoring import (
    CONTACT_EVIDENCE,
    VOTER_EVIDENCE,
    score_pairs,
    standardize_contacts,
    standardize_voters,
)
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import repartition_for_parallelism

RECORD_SIMILARITY_THRESHOLD = 0.7

_BUILDING_KEYS = ("zip", "house", "street")


def link_by_address(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Link unknown contacts to voters in the same building with a matching first name or similar surname.

    If the address join is dense, contacts are also joined on related names to avoid pairing each
    contact with every voter in the building.
    """

    def prepare_join_side(
        df: DataFrame, columns: list[str], address_columns: str
    ) -> DataFrame:
        key_exprs = (
            f"{column} AS {key}"
            for column, key in zip(address_columns.split(), _BUILDING_KEYS)
        )
        deduplicated = materialize(
            df.selectExpr(*columns, *key_exprs).distinct(), "residents"
        )
        return filter_non_empty(deduplicated, _BUILDING_KEYS)

    left = prepare_join_side(
        standardize_contacts(
            prepare_contact_side(
                unknown_contacts(repartition_for_parallelism(contacts))
            )
        ),
        ["contact_id", *CONTACT_EVIDENCE],
        "contact_zip5 contact_house_num contact_street_name_clean",
    )
    address_keys = left.selectExpr("zip AS voter_zip", "house AS voter_house_number")
    right = prepare_join_side(
        prefilter_by_keys(
            standardize_voters(
                prepare_voter_side(repartition_for_parallelism(voters), rules.counties)
            ),
            address_keys,
            address_keys.columns,
        ),
        ["sboeid", *VOTER_EVIDENCE],
        "voter_zip voter_house_number voter_street_name_clean",
    )
    join_stats = compute_join_stats(count_rows_per_key(left, right, _BUILDING_KEYS))
    if join_stats.is_sparse:
        pairs = tiled_join(left, right, _BUILDING_KEYS, join_stats)
    else:
        pairs = pairs_with_related_names(left, right, _BUILDING_KEYS, nicknames, rules)
    return (
        score_pairs(pairs, nicknames, rules)
        .filter("nickname_match + fuzzy_last_name_match > 0")
        .groupBy("contact_id", "sboeid")
        .agg(
            F.max("match_strength").alias("match_strength"),
            expr("max(first_name_match + last_name_match) = 0 AS missed_by_names"),
        )
    )


def _join_on_keys_and_first_name(
    contacts: DataFrame, voters: DataFrame, nicknames: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join two narrow DataFrames on `join_keys` and an exact or nickname match on `first_name`.

    The first two keys should be cheap to compute, as they prefilter voters before the rest are evaluated.
    """
    left = materialize(contacts.distinct(), "side").dropna(subset=join_keys)
    right = materialize(
        prefilter_by_keys(voters, left, join_keys[:2]).distinct(), "side"
    )
    contact_aliases = explode_name_aliases(left, nicknames, "first_name")
    return tiled_join(
        contact_aliases,
        right.withColumnRenamed("first_name", "name"),
        [*join_keys, "name"],
    )


def link_by_previous_name(
    contacts: DataFrame, voters: DataFrame, nicknames: DataFrame
) -> DataFrame:
    """Link unknown contacts to voters by ZIP, first name and the voter's previous surname."""
    left = unknown_contacts(contacts).select(
        "contact_id",
        first_name_key("contact_first_name").alias("first_name"),
        name_key("contact_last_name").alias("former_surname"),
        zip_key("contact_zip5").alias("zip"),
    )
    right = voters.filter(isnotnull("prevname")).select(
        "sboeid",
        first_name_key("firstname").alias("first_name"),
        name_key(before_comma("prevname")).alias("former_surname"),
        zip_key("rzip5").alias("zip"),
        name_key("lastname").alias("surname"),
    )
    return (
        _join_on_keys_and_first_name(left, right, nicknames, ["former_surname", "zip"])
        .groupBy("contact_id", "sboeid", "former_surname")
        .agg(F.min("surname").alias("current_surname"))
    )


def link_by_previous_address(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Link unknown contacts to voters statewide by name and the voter's previous address."""

    def build_join_columns(
        first_name_col: str, last_name_col: str, address_col: ColumnOrName
    ) -> list[Column]:
        return [
            first_name_key(first_name_col).alias("first_name"),
            name_key(last_name_col).alias("surname"),
            house_number(address_col).alias("house"),
            empty_to_null(clean_street(street_name(address_col))).alias("street"),
        ]

    left = unknown_contacts(contacts).select(
        "contact_id",
        *build_join_columns(
            "contact_first_name", "contact_last_name", "contact_address1"
        ),
    )
    right = voters.filter(isnotnull("prevaddress")).select(
        "sboeid",
        zip_key("rzip5").alias("voter_zip"),
        *build_join_columns("firstname", "lastname", before_comma("prevaddress")),
    )
    return (
        _join_on_keys_and_first_name(
            left, right, nicknames, ["surname", "house", "street"]
        )
        .select("contact_id", "sboeid", "voter_zip")
        .distinct()
        .withColumn("lives_in_area", in_area("voter_zip", rules.zip_ranges))
    )


def explain_unmatched(
    contacts: DataFrame, voters: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Return unknown contacts that have no candidates, each with the likely `reason`.

    Names are checked against a single lookup table of registry names, without generating candidate pairs.
    """
    join_keys = ["kind", "name", "detail"]

    def stack_name_keys(df: DataFrame, last_col: str, first_col: str) -> DataFrame:
        stack_args = f"'last', {last_col}, block_zip, 'first', {first_col}, block_zip, 'full', {last_col}, {first_col}"
        return df.selectExpr("*", f"stack(3, {stack_args}) AS ({', '.join(join_keys)})")

    all_voters = prepare_voter_side(repartition_for_parallelism(voters), counties=None)
    registry_keys = (
        stack_name_keys(all_voters, "voter_last", "voter_first")
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg((count_if(col("countycode").isin(*rules.counties)) > 0).alias("is_served"))
    )
    contact_keys = stack_name_keys(
        prepare_contact_side(unknown_contacts(contacts)),
        "contact_last_name",
        "contact_first_name",
    )
    match_flags = (
        lookup_join(contact_keys, registry_keys, join_keys)
        .groupBy("contact_id")
        .agg(
            expr("count(name) > 0 AS has_name"),
            expr("count_if(kind != 'full' AND is_served) > 0 AS has_candidate"),
            expr("count_if(kind != 'full' AND NOT is_served) > 0 AS in_other_county"),
            expr("count_if(kind = 'full' AND is_served) > 0 AS in_other_zip"),
        )
    )
    reason = (
        when(~col("has_name"), "no_name")
        .when(col("in_other_county"), "other_county")
        .when(col("in_other_zip"), "other_zip")
        .otherwise("not_found")
    )
    return match_flags.filter("NOT has_candidate").select(
        "contact_id", reason.alias("reason")
    )


def find_surname_corrections(contacts: DataFrame, voters: DataFrame) -> DataFrame:
    """For each contact surname not in the registry, suggest the most frequent voter surname at edit distance 1."""

    def count_by_surname(
        df: DataFrame, surname_col: str, id_col: str, *output_columns: str
    ) -> DataFrame:
        counts = (
            df.groupBy(name_key(surname_col))
            .agg(count_distinct(id_col))
            .toDF(*output_columns)
        )
        return materialize(counts.dropna(), "surnames")

    voter_surnames = count_by_surname(
        voters, "lastname", "sboeid", "spelling", "voters"
    )
    contact_surnames = count_by_surname(
        contacts, "contact_last_name", "contact_id", "surname", "contact_count"
    )
    unmatched_surnames = contact_surnames.join(
        voter_surnames, col("surname") == col("spelling"), "left_anti"
    )
    suggestions = (
        join_one_edit_apart(
            unmatched_surnames.select("surname"), "surname", voter_surnames, "spelling"
        )
        .groupBy("surname")
        .agg(
            count("*").alias("option_count"),
            min_by("spelling", struct(negative("voters"), "spelling")).alias(
                "suggestion"
            ),
            F.max("voters").alias("suggestion_voters"),
        )
    )
    return unmatched_surnames.join(suggestions, "surname", "left").fillna(
        0, "option_count"
    )


def find_similar_records(
    contacts: DataFrame,
    voters: DataFrame,
    threshold: float = RECORD_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Fuzzy-match unknown contacts to voters in any ZIP by name and address similarity."""

    def build_match_text(*columns: str) -> Column:
        return squeeze(upper(concat_ws(" ", *columns)))

    contact_text = build_match_text(
        "contact_first_name", "contact_last_name", "contact_address1"
    )
    voter_text = build_match_text("firstname", "lastname", "raddnumber", "rstreetname")
    left = unknown_contacts(repartition_for_parallelism(contacts)).select(
        "contact_id", contact_text
    )
    return find_similar_pairs(
        left,
        repartition_for_parallelism(voters).select("sboeid", voter_text),
        threshold,
    )
