"""Select the best-scoring pairs for each contact.

Pairs can be heavily skewed by contact id, so nothing here collects all of a contact's rows in one
task. Top scores and tie counts use partial aggregation and are joined back, and only top-scoring
pairs are deduplicated or ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from rollmatch.functions.rows import ascending, count_non_null
from rollmatch.operators.joins import lookup_join, disable_broadcast
from rollmatch.operators.ordering import first_per_key
from rollmatch.operators.pruning import may_be_best_per_key
from rollmatch.operators.scoring import filter_by_score
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.schemas import PAIR_VOTER_SOURCES, SCORED_COLUMNS
from rollmatch.sources.scratch import materialize

# Voter columns masked below the weak-match threshold. The raw street name and bare unit code are not masked.
MASKED_COLUMNS = (
    *(name for name in PAIR_VOTER_SOURCES if name != "voter_street_name"),
    "voter_street_name_clean",
)

# `non_null_count` counts these columns even when they are null, and the house number four times.
ALWAYS_COUNTED = (
    "contact_first_name",
    "voter_first",
    "contact_last_name",
    "voter_last",
    "contact_zip5",
    "voter_zip",
)
COMPLETENESS_WEIGHTS = {"voter_house_number": 4}

_SCORE_GROUP = ["contact_id", "match_strength"]
_TIE_BREAKERS = [
    "voter_boe_id",
    *sorted(set(SCORED_COLUMNS) - {"voter_boe_id", *_SCORE_GROUP}),
]

# Contact-side and voter-side columns that contribute to a pair's completeness score.
CONTACT_VALUES = [name for name in _TIE_BREAKERS if name.startswith("contact_")]
VOTER_VALUES = [
    name
    for name in _TIE_BREAKERS
    if name in PAIR_VOTER_SOURCES or name.startswith("voter_")
]


def collapse_zero_scores(
    scored_df: DataFrame, order_by: Sequence[str] = ("pair_id",)
) -> DataFrame:
    """Return all pairs with a positive score, plus the first zero-score pair for each contact.

    `scored_df` is read twice, so it should be materialized.
    """
    first_zero_df = first_per_key(
        filter_by_score(scored_df, highest=0), ["contact_id"], order_by
    )
    return filter_by_score(scored_df, lowest=1).unionByName(first_zero_df)


def mask_weak_matches(
    scored_df: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
    columns: Sequence[str] = MASKED_COLUMNS,
) -> DataFrame:
    """Set voter details to null on pairs that score below the weak-match threshold."""
    meets_threshold = col("match_strength") >= rules.weak_score
    return scored_df.withColumns(
        {name: when(meets_threshold, col(name)) for name in columns}
    )


def completeness(
    columns: Sequence[str] = (*SCORED_COLUMNS, "is_highest_match_strength")
) -> Column:
    """Return a scored pair's weighted non-null count. Among tied pairs, higher counts rank first."""
    weighted_columns = [
        name for name in columns for _ in range(COMPLETENESS_WEIGHTS.get(name, 1))
    ]
    null_checked_columns = [
        name for name in weighted_columns if name not in ALWAYS_COUNTED
    ]
    return count_non_null(null_checked_columns) + (
        len(weighted_columns) - len(null_checked_columns)
    )


def quality_order() -> list[Column]:
    """Return sort expressions for match strength, then completeness, both descending."""
    return [desc("match_strength"), desc("non_null_count")]


def voter_order() -> list[Column]:
    """Return sort expressions for a contact row's tied pairs with identical signals, using only voter columns."""
    return [completeness(VOTER_VALUES).desc(), *ascending(VOTER_VALUES)]


def prune_dominated_pairs(
    scored_df: DataFrame, is_uncertain: Column, rules: LinkRules
) -> DataFrame:
    """Drop most pairs that cannot affect their contact's primary pair or label, without a shuffle.

    Uncertain pairs are always kept and never cause other pairs to be pruned. Strong ties are also kept
    because they make a contact ambiguous, but weak ties can no longer be counted after pruning.
    """
    strength = col("match_strength")
    completeness_key = (999 - completeness(SCORED_COLUMNS)).cast("string")
    tiebreak_key = concat(completeness_key, expr("nvl(concat('0', voter_boe_id), '1')"))
    sort_key = concat_ws(
        "",
        (9 - strength).cast("string"),
        when(strength < rules.strong_score, tiebreak_key),
    )
    return scored_df.filter(
        may_be_best_per_key("contact_id", when(~is_uncertain, sort_key))
    )


def top_pairs(scored_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each contact's top-scoring pairs, with the scored columns and those in `keep`."""
    materialized_df = materialize(
        scored_df.select(*SCORED_COLUMNS, *keep), "scored-pairs"
    )
    max_scores_df = materialized_df.groupBy("contact_id").agg(
        F.max("match_strength").alias("match_strength")
    )
    return lookup_join(materialized_df, max_scores_df, _SCORE_GROUP, "left_semi")


def _top_pairs_with_lead_flag(
    scored_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `top_pairs` with `may_lead` flagging the pairs that rank first by completeness and voter id.

    Most lower-scoring pairs are pruned before materialization.
    """
    candidates_df = scored_df.select(*SCORED_COLUMNS, *keep).filter(
        may_be_best_per_key("contact_id", -col("match_strength"))
    )
    materialized_df = materialize(
        candidates_df.withColumn("_gaps", -completeness(SCORED_COLUMNS)), "scored-pairs"
    )
    sort_key = expr(
        "struct(-match_strength AS deficit, _gaps, isnull(voter_boe_id) AS unnamed, voter_boe_id)"
    )
    min_keys_df = materialized_df.groupBy("contact_id").agg(
        F.min(sort_key).alias("_front")
    )
    top_df = lookup_join(
        materialized_df, disable_broadcast(min_keys_df), ["contact_id"], "inner"
    ).filter("match_strength = -_front.deficit")
    return top_df.withColumn("may_lead", sort_key == col("_front")).drop(
        "_gaps", "_front"
    )


def best_pairs(scored_df: DataFrame) -> DataFrame:
    """Return each contact's distinct top-scoring pairs, with all ties kept and flagged by `mark_ties`."""
    return mark_ties(_top_pairs_with_lead_flag(scored_df), ["may_lead"])


def mark_ties(top: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the output of `top_pairs` on the scored columns and those in `keep`, and flag ties.

    `best_rows` is the number of distinct pairs per contact. `is_duplicate` is 0 on exactly one of them,
    chosen by highest completeness, then lowest voter id, then lowest values in the remaining columns.
    """
    ranked_df = _add_tiebreak_rank(top.select(*SCORED_COLUMNS, *keep).distinct())
    tie_stats_df = ranked_df.groupBy("contact_id").agg(
        count("*").alias("best_rows"),
        when(count("*") > 1, F.min("_rank")).alias("_first"),
    )
    return (
        lookup_join(ranked_df, tie_stats_df, ["contact_id"], "inner")
        .withColumn("is_duplicate", expr("int(best_rows > 1 AND NOT _rank <=> _first)"))
        .drop("_rank", "_first", "may_lead")
    )


def mark_counted_ties(top: DataFrame) -> DataFrame:
    """Flag ties as in `mark_ties`, but shuffle only the pairs where `may_lead` is true.

    `ties` is the contact's distinct pair count. If it is null, `may_lead` must be true on all of the
    contact's pairs.
    """
    materialized_df = materialize(
        top.select(*SCORED_COLUMNS, "may_lead", "ties"), "top-pairs"
    )
    candidates_df = mark_ties(materialized_df.filter("may_lead"), ["ties"]).withColumn(
        "best_rows", coalesce("ties", "best_rows")
    )
    duplicates_df = _add_tiebreak_rank(
        materialized_df.filter("NOT may_lead")
    ).withColumns({"best_rows": col("ties"), "is_duplicate": lit(1)})
    return candidates_df.unionByName(duplicates_df.select(candidates_df.columns)).drop(
        "ties"
    )


def select_primary_pairs(scored_df: DataFrame) -> DataFrame:
    """Return one pair per contact: the row of `best_pairs` where `is_duplicate` is 0.

    If `scored_df` has a `ties` column, each row is the first of that many tied pairs and represents them all.
    """
    if "ties" not in scored_df.columns:
        scored_df = scored_df.withColumn("ties", lit(1))
    return (
        _add_tiebreak_rank(_top_pairs_with_lead_flag(scored_df, ["ties"]).distinct())
        .groupBy("contact_id")
        .agg(
            min_by(struct(*SCORED_COLUMNS, "non_null_count"), "_rank").alias("_pair"),
            F.sum("ties").alias("best_rows"),
        )
        .selectExpr(
            "_pair.*",
            "1 AS is_highest_match_strength",
            "0 AS is_duplicate",
            "best_rows",
        )
    )


def _add_tiebreak_rank(top: DataFrame) -> DataFrame:
    """Add the completeness score and `_rank`, a composite sort key that orders tied pairs with nulls last.

    If there is a `may_lead` column, pairs where it is false get a null `_rank` to save space.
    """
    tiebreak_exprs = (f"nvl(concat('0', {name}), '1')" for name in _TIE_BREAKERS)
    rank = expr(f"array(string(999 - non_null_count), {', '.join(tiebreak_exprs)})")
    return (
        top.withColumn("is_highest_match_strength", lit(1))
        .withColumn("non_null_count", completeness())
        .withColumn(
            "_rank", when(col("may_lead"), rank) if "may_lead" in top.columns else rank
        )
    )
