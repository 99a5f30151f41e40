"""Count each contact's distinct candidate voters from block sizes instead of generating all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, lit

from rollmatch.operators.blocking import (
    BLOCK,
    NAME_PASSES,
    contact_blocks,
    voter_blocks,
)
from rollmatch.operators.columns import union_all
from rollmatch.operators.joins import (
    semi_join,
    compute_join_stats,
    count_rows_per_key,
    lookup_join,
    prefilter_by_keys,
    tiled_join,
    with_bloom_flag,
)
from rollmatch.sources.scratch import materialize

# Candidates are counted by which blocking passes find them: each individual pass, both, or either.
_PASS_NAMES = tuple(blocking_pass.name for blocking_pass in NAME_PASSES)
_COUNTED_CATEGORIES = (*_PASS_NAMES, "both")
PASS_CATEGORIES = (*_COUNTED_CATEGORIES, "either")


def distinct_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate `df` and add `is_sole`, which is true for keys with exactly one distinct row."""
    versions = materialize(df.distinct(), "versions")
    duplicate_keys = materialize(
        versions.groupBy(*keys).count().filter("count > 1"), "versions"
    )
    flagged = with_bloom_flag(versions, duplicate_keys, keys, "_may_repeat")
    with_counts = union_all(
        [
            lookup_join(flagged.filter("_may_repeat"), duplicate_keys, keys),
            flagged.filter("NOT _may_repeat"),
        ]
    )
    return with_counts.withColumn("is_sole", isnull("count")).drop(
        "count", "_may_repeat"
    )


def candidate_counts(contacts: DataFrame, voters: DataFrame) -> DataFrame:
    """Count distinct `sboeid` values in each of `PASS_CATEGORIES` for every contact with a candidate.

    When both IDs have a single name in the ZIP, the counts are derived by inclusion-exclusion from
    the voter counts per last, first and full name. Only the few IDs with multiple names could be
    double-counted that way, so pairs are generated only for those.
    """
    contacts = distinct_versions(
        contacts.select(
            "contact_id", "block_zip", "contact_last_name", "contact_first_name"
        ),
        ["contact_id"],
    )
    candidate_voters = prefilter_by_keys(
        voter_blocks(voters), contact_blocks(contacts), BLOCK
    )
    voters = distinct_versions(
        candidate_voters.select("sboeid", "block_zip", "voter_last", "voter_first"),
        ["sboeid", "block_zip"],
    )
    partial_counts = [
        _counts_by_name(contacts.filter("is_sole"), voters.filter("is_sole")),
        _counts_by_pairing(contacts, voters),
    ]
    return (
        union_all(partial_counts)
        .groupBy("contact_id")
        .agg(*(F.sum(category).alias(category) for category in _COUNTED_CATEGORIES))
        .withColumn("either", col("last_name") + col("first_name") - col("both"))
    )


def _counts_by_name(contacts: DataFrame, voters: DataFrame) -> DataFrame:
    join_keys = ["way", "block_zip", "surname", "given_name"]

    def explode_name_keys(
        df: DataFrame, last_column: str, first_column: str
    ) -> DataFrame:
        stack_args = f"'last_name', {last_column}, '', 'first_name', '', {first_column}, 'both', {last_column}, {first_column}"
        keyed = df.selectExpr(
            "*", f"stack(3, {stack_args}) AS (way, surname, given_name)"
        )
        return keyed.dropna(subset=join_keys)

    voter_counts = (
        explode_name_keys(voters, "voter_last", "voter_first")
        .groupBy(*join_keys)
        .count()
    )
    matched = lookup_join(
        explode_name_keys(contacts, "contact_last_name", "contact_first_name"),
        voter_counts,
        join_keys,
        "inner",
    )
    return matched.selectExpr(
        "contact_id",
        *(
            f"if(way = '{category}', count, 0) AS `{category}`"
            for category in _COUNTED_CATEGORIES
        ),
    )


def _counts_by_pairing(contacts: DataFrame, voters: DataFrame) -> DataFrame:
    """Return per-pair counts for the pairs in which at least one ID has multiple versions."""
    voter_sole_flags = expr("explode(if(is_sole, array(false), array(false, true)))")
    left = contact_blocks(contacts).select(
        "contact_id", *BLOCK, voter_sole_flags.alias("is_sole")
    )
    right = voter_blocks(voters).select("sboeid", *BLOCK, "is_sole")
    join_keys = [*BLOCK, "is_sole"]
    left = materialize(left.distinct(), "blocks")
    right = materialize(prefilter_by_keys(right, left, join_keys).distinct(), "blocks")
    return _pass_flags_per_pair(
        tiled_join(
            left,
            right,
            join_keys,
            compute_join_stats(count_rows_per_key(left, right, join_keys)),
        )
    )


def links_found(links: DataFrame, contacts: DataFrame, voters: DataFrame) -> DataFrame:
    """Filter distinct (`contact_id`, `sboeid`) links to those blocking finds, with a flag per pass category."""
    linked_voters = semi_join(voters, links, ["sboeid"])
    linked_voter_blocks = materialize(
        voter_blocks(linked_voters).select("sboeid", *BLOCK).distinct(), "blocks"
    )
    links_with_blocks = tiled_join(links, linked_voter_blocks, ["sboeid"])
    return _pass_flags_per_pair(
        semi_join(links_with_blocks, contact_blocks(contacts), ["contact_id", *BLOCK])
    )


def _pass_flags_per_pair(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy("contact_id", "sboeid")
        .agg(
            *(expr(f"max(int(pass_name = '{name}')) AS {name}") for name in _PASS_NAMES)
        )
        .withColumns({"both": least(*_PASS_NAMES), "either": lit(1)})
    )
