"""Find each contact's high-scoring pairs without scoring, or even generating, all pairs in a block.

A contact's minimum score, `floor`, is the highest score lower bound among its pairs. A pair that
cannot reach it cannot be the best match. The pruning strategy depends on the measured block sizes:

* If the blocks are sparse, all pairs are scored, since there are only a few per row.
* Otherwise a cheap first join computes the minimum scores, and a second drops pairs that cannot reach them.
* If large blocks produce most of the pairs, they are searched through a `SubsetIndex` instead of joined.

All three strategies give the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, lit, when

from rollmatch.operators.blocking import (
    BLOCK,
    Blocks,
    contact_blocks,
    crowded_blocks,
    deduplicate_across_passes,
    voter_blocks,
)
from rollmatch.operators.columns import union_all
from rollmatch.operators.joins import (
    compute_join_stats,
    count_rows_per_key,
    lookup_join,
    disable_broadcast,
    tiled_join,
)
from rollmatch.operators.ordering import first_per_key
from rollmatch.operators.scoring import (
    score_pairs,
    standardize_contacts,
    standardize_voters,
)
from rollmatch.operators.selection import (
    CONTACT_VALUES,
    VOTER_VALUES,
    best_pairs,
    completeness,
    mark_counted_ties,
)
from rollmatch.operators.sides import LinkInputs, prepare_link_inputs
from rollmatch.operators.subset_index import (
    AddMinScore,
    SubsetIndex,
    alphanumeric_zip_group_key,
    field_agreement_mask,
    score_upper_bound,
    score_lower_bound,
)
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.schemas import SIGNALS
from rollmatch.sources.scratch import materialize

_PAIR_SCORE_COLUMNS = ["contact_id", "contact_row", *SIGNALS, "match_strength"]


def build_shortlist(
    blocks: Blocks,
    nicknames: DataFrame | None,
    rules: LinkRules = DEFAULT_RULES,
    lowest: int = 0,
) -> DataFrame:
    """Return scored pairs with all columns, including each contact's best pairs that score at least `lowest`.

    Unless the blocks are sparse, only the best pairs are returned, with the columns `mark_counted_ties` needs.
    """
    if blocks.load.is_sparse:
        standardized = standardize_contacts(blocks.contacts), standardize_voters(
            blocks.voters
        )
        pairs = deduplicate_across_passes(tiled_join(*standardized, BLOCK, blocks.load))
        return score_pairs(
            pairs, nicknames, rules, at_least=lit(lowest) if lowest else None
        )
    inputs = prepare_link_inputs(blocks, given_ids=False)
    scored = _CandidateSearch(inputs, nicknames, rules).hopeful_pairs(
        lowest, leaders_only=False
    )
    return inputs.with_details(_get_top_pairs_with_tie_counts(scored))


def find_best_pairs(
    blocks: Blocks,
    nicknames: DataFrame | None,
    rules: LinkRules = DEFAULT_RULES,
    lowest: int = 0,
) -> DataFrame:
    """Return the `best_pairs` in `blocks` that score at least `lowest`."""
    shortlist = build_shortlist(blocks, nicknames, rules, lowest)
    return (
        best_pairs(shortlist) if blocks.load.is_sparse else mark_counted_ties(shortlist)
    )


def build_primary_shortlist(
    blocks: Blocks, nicknames: DataFrame | None, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Build a shortlist for `select_primary_pairs` with few rows per contact row, however many voters tie."""
    if blocks.load.is_sparse:
        return build_shortlist(blocks, nicknames, rules)
    inputs = prepare_link_inputs(blocks, rank_voters=True)
    representatives = (
        _CandidateSearch(inputs, nicknames, rules)
        .hopeful_pairs(lowest=0, leaders_only=True)
        .groupBy(*_PAIR_SCORE_COLUMNS, alphanumeric_zip_group_key())
        .agg(F.min("voter_row").alias("voter_row"), F.sum("ties").alias("ties"))
    )
    return inputs.with_details(_filter_top_scoring(representatives))


def build_assignment_inputs(
    inputs: LinkInputs,
    lowest: int,
    nicknames: DataFrame | None,
    rules: LinkRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs that score at least `lowest`, as bids and pool members for `assign_greedily`."""
    return _CandidateSearch(inputs, nicknames, rules).pools(lowest)


def _filter_top_scoring(scored: DataFrame) -> DataFrame:
    materialized = materialize(scored, "scored")
    max_scores = materialized.groupBy("contact_id").agg(
        F.max("match_strength").alias("match_strength")
    )
    return lookup_join(
        materialized, disable_broadcast(max_scores), max_scores.columns, "left_semi"
    ).drop("contact_id")


def _get_top_pairs_with_tie_counts(scored: DataFrame) -> DataFrame:
    """Return the top-scoring row id pairs, with the contact's `ties` count and a `may_lead` flag.

    Completeness and voter id break most ties. Pairs with a non-null `alphanumeric_zip_group_key` may
    turn out to be duplicates, so `ties` is null for their contacts.
    """
    sort_key = expr(
        "struct(-contact_values - voter_values AS gaps, isnull(voter_boe_id) AS unnamed, voter_boe_id)"
    )
    materialized = materialize(
        scored.select(
            *_PAIR_SCORE_COLUMNS,
            "voter_row",
            alphanumeric_zip_group_key(),
            sort_key.alias("_order"),
        ),
        "scored",
    )
    score_groups = materialized.groupBy("contact_id", "match_strength").agg(
        when(count("_apart") == 0, count("*")).alias("ties"),
        F.min("_order").alias("_front"),
    )
    top_groups = first_per_key(score_groups, ["contact_id"], [desc("match_strength")])
    return (
        lookup_join(materialized, top_groups, ["contact_id", "match_strength"], "inner")
        .withColumn("may_lead", expr("ties IS NULL OR _order = _front"))
        .drop("contact_id", "_apart", "_order", "_front")
    )


class _CandidateSearch:
    """Candidate pair search that joins regular blocks directly and uses an index for large blocks."""

    def __init__(
        self, inputs: LinkInputs, nicknames: DataFrame | None, rules: LinkRules
    ):
        sides = (
            contact_blocks(
                inputs.contact_evidence(
                    completeness(CONTACT_VALUES).alias("contact_values")
                )
            ),
            voter_blocks(
                inputs.voter_evidence(completeness(VOTER_VALUES).alias("voter_values"))
            ),
        )
        block_sizes = materialize(count_rows_per_key(*sides, BLOCK), "block-sizes")
        self._nicknames = nicknames
        self._rules = rules
        self._index = None
        if (large_blocks := crowded_blocks(block_sizes)) is not None:
            self._index = SubsetIndex(
                *(
                    lookup_join(side, large_blocks, BLOCK, "left_semi")
                    for side in sides
                ),
                rules,
            )
            *sides, block_sizes = (
                lookup_join(df, large_blocks, BLOCK, "left_anti")
                for df in (*sides, block_sizes)
            )
        self._contacts, self._voters = sides
        self._load = compute_join_stats(block_sizes)

    def hopeful_pairs(self, lowest: int, leaders_only: bool) -> DataFrame:
        """Return unique scored pairs, including each contact's best pairs that score at least `lowest`."""
        candidates = self._join(self._contacts)
        if self._index:
            candidates = union_all([candidates, self._index.probes])
        min_score = greatest(F.max(score_lower_bound()), lit(lowest)).alias("floor")
        min_scores = materialize(
            candidates.groupBy("contact_id").agg(min_score), "floors"
        )

        def add_min_score(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, disable_broadcast(min_scores), ["contact_id"], "inner"
            )

        pairs = self._within_reach(add_min_score).withColumn("ties", lit(1))
        if self._index:
            pairs = pairs.unionByName(
                self._index.top_pairs(add_min_score, self._nicknames, leaders_only)
            )
        return self._scored(pairs)

    def pools(self, lowest: int) -> tuple[DataFrame, DataFrame]:
        """Return bids and pool members. In unindexed blocks, each voter forms a single-member pool."""

        def add_min_score(df: DataFrame) -> DataFrame:
            return df.withColumn("floor", lit(lowest))

        scored = self._scored(self._within_reach(add_min_score))
        bids = materialize(
            scored.selectExpr("contact_id", "voter_boe_id AS pool", "match_strength"),
            "bids",
        )
        members = bids.selectExpr("pool", "pool AS voter_boe_id")
        if not self._index:
            return bids, members
        indexed_bids, indexed_members = self._index.pools(
            add_min_score, self._nicknames
        )
        return bids.unionByName(indexed_bids), members.unionByName(indexed_members)

    def _within_reach(self, add_min_score: AddMinScore) -> DataFrame:
        return self._join(add_min_score(self._contacts)).filter(
            score_upper_bound() >= col("floor")
        )

    def _scored(self, pairs: DataFrame) -> DataFrame:
        return score_pairs(
            deduplicate_across_passes(pairs),
            self._nicknames,
            self._rules,
            at_least=col("floor"),
        )

    def _join(self, contacts: DataFrame) -> DataFrame:
        pairs = tiled_join(contacts, self._voters, BLOCK, self._load)
        return pairs.withColumn("subset", field_agreement_mask(self._rules))
