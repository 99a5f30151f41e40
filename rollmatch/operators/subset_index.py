"""An exact index for large blocks, and the score bounds it relies on.

Every pair in a block scores two points for the blocking name. The rest depends on four fields: the
non-blocking name, street, house and unit. The `subset` of fields that are equal sets the score's
*lower bound*. The *upper bound* is at most one point higher, for a related non-blocking name.

Indexing each row under all sixteen subsets therefore lets a contact look up exactly the voters that
reach a given score, instead of joining to every voter in the block.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    min_by,
    shiftleft,
    struct,
    to_json,
    upper,
    when,
)

from rollmatch.functions.rows import agree, to_indicator, total
from rollmatch.operators.blocking import BLOCK, LAST_NAME_PASS
from rollmatch.operators.columns import explode_field_subsets
from rollmatch.operators.joins import (
    semi_join,
    lookup_join,
    prefilter_by_keys,
    disable_broadcast,
    tiled_join,
)
from rollmatch.operators.related_names import (
    CONTACT_NAME,
    VOTER_NAME,
    related_full_names,
)
from rollmatch.operators.scoring import EXACT_SIGNALS
from rollmatch.rules import LinkRules
from rollmatch.sources.scratch import materialize

# A transform that adds `floor`, the minimum score for a contact's pairs, to contact rows.
AddMinScore = Callable[[DataFrame], DataFrame]

_CONTACT_COLUMNS, _VOTER_COLUMNS = zip(*EXACT_SIGNALS.values())
_FIELDS = ("_other_name", "_street", "_house", "_unit")
_SUB_BLOCK_KEYS = (*BLOCK, "subset", *_FIELDS)
_BLOCK_BASE_SCORE = 2


def _field_values(columns: tuple[str, ...]) -> list[Column]:
    last_name, first_name, *address = map(col, columns)
    non_blocking_name = when(
        col("pass_name") == LAST_NAME_PASS.name, first_name
    ).otherwise(last_name)
    return [non_blocking_name, *address]


def field_agreement_mask(rules: LinkRules) -> Column:
    """Return a bitmask of which of the four fields match in a blocked pair, with one bit per field."""
    field_pairs = zip(_field_values(_CONTACT_COLUMNS), _field_values(_VOTER_COLUMNS))
    return total(
        shiftleft(to_indicator(agree(*pair, rules.missing_agrees)), bit)
        for bit, pair in enumerate(field_pairs)
    )


def score_upper_bound() -> Column:
    """Return the maximum score for `subset`, assuming the contact's non-blocking name, if any, is related."""
    return (
        _BLOCK_BASE_SCORE
        + bit_count("subset")
        + to_indicator(isnotnull(_field_values(_CONTACT_COLUMNS)[0]))
    )


def score_lower_bound() -> Column:
    """Return the guaranteed score for `subset`. Equal non-blocking names also count as related."""
    has_equal_names = expr("getbit(subset, 0) = 1")
    return when(has_equal_names, score_upper_bound()).otherwise(
        _BLOCK_BASE_SCORE + bit_count("subset")
    )


def alphanumeric_zip_group_key() -> Column:
    """Return a grouping key that puts each voter whose ZIP contains letters in its own group.

    ZIPs are case-sensitive in blocking but uppercased in the output, so these pairs may be duplicates.
    """
    return when(upper("block_zip") != lower("block_zip"), col("voter_row")).alias(
        "_apart"
    )


class SubsetIndex:
    """An index of the rows in large blocks, keyed by every subset of the four comparison fields.

    Attributes:
        probes: one row per contact row and subset on which at least one voter matches it.
    """

    def __init__(self, contacts: DataFrame, voters: DataFrame, rules: LinkRules):
        indexed_contacts, indexed_voters = (
            explode_field_subsets(
                side, dict(zip(_FIELDS, _field_values(columns))), rules.missing_agrees
            )
            for side, columns in (
                (contacts, _CONTACT_COLUMNS),
                (voters, _VOTER_COLUMNS),
            )
        )
        self._rules, self._voters = rules, indexed_voters
        candidate_voters = prefilter_by_keys(
            indexed_voters, indexed_contacts, _SUB_BLOCK_KEYS
        )
        self.probes = materialize(
            semi_join(
                indexed_contacts, disable_broadcast(candidate_voters), _SUB_BLOCK_KEYS
            ),
            "probes",
        )

    def top_pairs(
        self,
        add_min_score: AddMinScore,
        nicknames: DataFrame | None,
        collapse_ties: bool,
    ) -> DataFrame:
        """Return each contact's unique best pairs in the indexed blocks, if they meet its minimum score.

        All voters matched by a contact's best probe tie with identical signals; otherwise a better probe
        would exist. So with `collapse_ties`, the first voter represents them all, with their count in `ties`.
        """
        probes = self._worthwhile_probes(add_min_score, nicknames)
        max_scores = probes.groupBy("contact_id").agg(F.max("_worth").alias("_worth"))
        best_probes = materialize(
            lookup_join(
                probes,
                disable_broadcast(max_scores),
                ["contact_id", "_worth"],
                "left_semi",
            ),
            "probes",
        )
        voters = self._voters.withColumn("ties", lit(1))
        if collapse_ties:
            matched_voters = self._found_by(best_probes)
            representatives = matched_voters.groupBy(
                *_SUB_BLOCK_KEYS, alphanumeric_zip_group_key()
            ).agg(
                min_by(struct(*matched_voters.columns), "voter_row").alias("first"),
                count("*").alias("ties"),
            )
            voters = materialize(representatives.select("first.*", "ties"), "leaders")
        return tiled_join(best_probes, voters, _SUB_BLOCK_KEYS).drop(*_FIELDS, "_worth")

    def pools(
        self, add_min_score: AddMinScore, nicknames: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return bids and pool members covering all pairs that meet their contact's minimum score.

        The pairs themselves are never generated. Each bid references a `pool` whose member voters all
        score at least `match_strength` against the contact.
        """
        probes = materialize(
            self._worthwhile_probes(add_min_score, nicknames), "probes"
        )
        members = self._found_by(probes)
        pool_key = to_json(struct(*_SUB_BLOCK_KEYS)).alias("pool")
        bids = probes.select(
            "contact_id", pool_key, col("_worth").alias("match_strength")
        )
        return bids, members.select(pool_key, "voter_boe_id")

    def _found_by(self, probes: DataFrame) -> DataFrame:
        """Return the indexed voters whose sub-block keys appear in `probes`."""
        return semi_join(
            prefilter_by_keys(self._voters, probes, _SUB_BLOCK_KEYS),
            disable_broadcast(probes),
            _SUB_BLOCK_KEYS,
        )

    def _worthwhile_probes(
        self, add_min_score: AddMinScore, nicknames: DataFrame | None
    ) -> DataFrame:
        """Return the probes whose score lower bound, `_worth`, meets the contact's minimum score."""
        candidates = add_min_score(self.probes).filter(
            score_upper_bound() >= col("floor")
        )
        candidates = materialize(
            candidates.withColumn("_worth", score_lower_bound()), "probes"
        )
        return candidates.unionByName(
            self._by_related_name(candidates, nicknames)
        ).filter("_worth >= floor")

    def _by_related_name(
        self, probes: DataFrame, nicknames: DataFrame | None
    ) -> DataFrame:
        """Expand probes that do not constrain the non-blocking name into one probe per related voter name."""
        wildcard_probes = probes.filter(score_upper_bound() > col("_worth"))
        voters = prefilter_by_keys(self._voters, wildcard_probes, _SUB_BLOCK_KEYS)
        name_pairs = related_full_names(
            wildcard_probes, voters, _SUB_BLOCK_KEYS, nicknames, self._rules
        )
        column_updates = {
            "subset": col("subset") + 1,
            "_other_name": _field_values(VOTER_NAME)[0],
            "_worth": col("_worth") + 1,
        }
        expanded_probes = tiled_join(
            name_pairs, wildcard_probes, [*_SUB_BLOCK_KEYS, *CONTACT_NAME]
        )
        return expanded_probes.withColumns(column_updates).drop(*VOTER_NAME)
