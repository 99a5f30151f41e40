"""Count each contact's candidates by signal pattern, without generating all pairs of large blocks.

In a large block, aggregations count the voters who match a contact on *at least* a subset of the
address fields, and those who also have a related name. Inclusion-exclusion then gives the number who
match on *exactly* those fields, and the number whose non-blocking name is unrelated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    isnotnull,
    lit,
    negative,
    struct,
)

from rollmatch.functions.rows import to_indicator
from rollmatch.operators.blocking import (
    BLOCK,
    LAST_NAME_PASS,
    contact_blocks,
    crowded_blocks,
    deduplicate_across_passes,
    voter_blocks,
)
from rollmatch.operators.candidate_counts import distinct_versions
from rollmatch.operators.columns import explode_field_subsets, union_all
from rollmatch.operators.joins import count_rows_per_key, lookup_join, tiled_join
from rollmatch.operators.related_names import (
    CONTACT_NAME,
    VOTER_NAME,
    related_full_names,
)
from rollmatch.operators.scoring import EXACT_SIGNALS, score_pairs
from rollmatch.operators.sides import LinkInputs
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.schemas import SIGNALS
from rollmatch.sources.scratch import materialize

_NAME_SIGNALS = SIGNALS[:4]
_ADDRESS_SIGNALS = SIGNALS[4:]


def count_signal_patterns(
    inputs: LinkInputs, nicknames: DataFrame | None, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct voter ids per contact id and `SIGNALS` pattern, in the column `pairs`.

    Only an id with multiple versions can repeat a pattern, so only those ids are always joined and
    deduplicated. All other pairs are aggregated map-side or never generated.
    """
    contacts = distinct_versions(
        inputs.contact_evidence().drop("contact_row"), ["contact_id"]
    )
    voters = inputs.voter_evidence().drop("voter_row").fillna("", "voter_boe_id")
    voters = distinct_versions(voters, ["voter_boe_id", "block_zip"])
    contacts, voters = contact_blocks(contacts), voter_blocks(voters)

    single_version_sides = [side.filter("is_sole") for side in (contacts, voters)]
    large_blocks = crowded_blocks(count_rows_per_key(*single_version_sides, BLOCK))
    if large_blocks is None:
        return _score_and_count_pairs(
            tiled_join(contacts, _rename_voter_flag(voters), BLOCK), nicknames, rules
        )

    large_block_flags = large_blocks.withColumn("in_crowd", lit(True))
    contacts, voters = (
        lookup_join(side, large_block_flags, BLOCK).withColumn(
            "in_crowd", expr("is_sole AND in_crowd IS NOT NULL")
        )
        for side in (contacts, voters)
    )
    join_flags = expr("explode(if(in_crowd, array(false), array(false, true)))")
    pairs = tiled_join(
        contacts.withColumn("in_crowd", join_flags),
        _rename_voter_flag(voters),
        [*BLOCK, "in_crowd"],
    )
    partial_counts = [
        _score_and_count_pairs(pairs, nicknames, rules),
        _count_large_block_patterns(
            contacts.filter("in_crowd"), voters.filter("in_crowd"), nicknames, rules
        ),
    ]
    totals = (
        union_all(partial_counts)
        .groupBy("contact_id", *SIGNALS)
        .agg(F.sum("pairs").alias("pairs"))
    )
    return totals.filter("pairs > 0")


def _rename_voter_flag(voters: DataFrame) -> DataFrame:
    return voters.withColumnRenamed("is_sole", "voter_is_sole")


def _score_and_count_pairs(
    pairs: DataFrame, nicknames: DataFrame | None, rules: LinkRules
) -> DataFrame:
    return (
        score_pairs(deduplicate_across_passes(pairs), nicknames, rules)
        .withColumn(
            "repeatable", expr("if(is_sole AND voter_is_sole, NULL, voter_boe_id)")
        )
        .groupBy("contact_id", *SIGNALS)
        .agg(expr("count(DISTINCT repeatable) + count_if(repeatable IS NULL) AS pairs"))
    )


def _count_large_block_patterns(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None,
    rules: LinkRules,
) -> DataFrame:
    """Return signed counts that sum to the number of voters per contact and pattern.

    Every voter in the block is first counted as having an unrelated non-blocking name. Voters with a
    related name are then subtracted and added back under their actual name signals, except in the
    first-name pass if the last-name pass already counts them.
    """
    contact_address, voter_address = zip(
        *(EXACT_SIGNALS[signal] for signal in _ADDRESS_SIGNALS)
    )
    fields = ("street", "house", "unit")
    sub_block_keys = [*BLOCK, "subset", *fields]

    def count_matching_voters(
        contact_rows: DataFrame, name_keys: tuple[str, ...]
    ) -> DataFrame:
        left, right = (
            explode_field_subsets(
                side, dict(zip(fields, map(col, address))), rules.missing_agrees
            )
            for side, address in (
                (contact_rows, contact_address),
                (voters, voter_address),
            )
        )
        return lookup_join(
            left,
            right.groupBy(*sub_block_keys, *name_keys).count(),
            [*sub_block_keys, *name_keys],
            "inner",
        )

    in_surname_pass = to_indicator(col("pass_name") == LAST_NAME_PASS.name)
    unrelated_signals = dict(
        zip(
            _NAME_SIGNALS,
            (
                in_surname_pass,
                in_surname_pass,
                1 - in_surname_pass,
                1 - in_surname_pass,
            ),
        )
    )
    # Use a struct as the join key so that names with a null part still match.
    full_name = {"_name": struct(*CONTACT_NAME)}
    related_names = (
        _name_signals(contacts, voters, nicknames, rules)
        .withColumns(full_name)
        .drop(*CONTACT_NAME)
    )
    expanded_contacts = tiled_join(
        materialize(related_names, "names"),
        contacts.withColumns(full_name),
        [*BLOCK, "_name"],
    )
    related_counts = materialize(
        count_matching_voters(expanded_contacts, VOTER_NAME), "related"
    )
    inclusive_counts = [
        count_matching_voters(contacts, ()).withColumns(unrelated_signals),
        related_counts.withColumns({**unrelated_signals, "count": negative("count")}),
        deduplicate_across_passes(related_counts),
    ]
    return (
        union_all(
            counts.select("contact_id", *_NAME_SIGNALS, "subset", "count")
            for counts in inclusive_counts
        )
        .withColumn("exactly", expr("explode(sequence(0, subset))"))
        .filter("exactly & subset = exactly")
        .selectExpr(
            "contact_id",
            *_NAME_SIGNALS,
            *(
                f"int(getbit(exactly, {bit})) AS {name}"
                for bit, name in enumerate(_ADDRESS_SIGNALS)
            ),
            "if(getbit(bit_count(subset - exactly), 0) = 0, count, -count) AS pairs",
        )
    )


def _name_signals(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None,
    rules: LinkRules,
) -> DataFrame:
    """Return each block's full-name pairs that score on the non-blocking name, with their name signals."""
    name_pairs = related_full_names(contacts, voters, BLOCK, nicknames, rules)
    if rules.missing_agrees:
        incomplete_names = contacts.filter(
            "contact_last_name IS NULL OR contact_first_name IS NULL"
        )
        voter_name_exprs = (
            f"{contact_col} AS {voter_col}"
            for contact_col, voter_col in zip(CONTACT_NAME, VOTER_NAME)
        )
        name_pairs = name_pairs.unionByName(
            incomplete_names.selectExpr(
                *BLOCK, *CONTACT_NAME, *voter_name_exprs
            ).distinct()
        )
    return name_pairs.withColumns(
        {
            "last_name_match": to_indicator(
                equal_null("contact_last_name", "voter_last")
            ),
            "fuzzy_last_name_match": to_indicator(isnotnull("contact_last_name")),
            "first_name_match": to_indicator(
                equal_null("contact_first_name", "voter_first")
            ),
            "nickname_match": to_indicator(isnotnull("contact_first_name")),
        }
    )
