"""Evaluation metrics for blocking, scoring and labelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, try_divide

from rollmatch.operators.blocking import (
    Blocks,
    block_sizes,
    prepare_contact_side,
    linked_pairs,
    prepare_voter_side,
)
from rollmatch.operators.candidate_counts import (
    PASS_CATEGORIES,
    candidate_counts,
    links_found,
)
from rollmatch.operators.columns import filter_by_counties, union_all, unknown_contacts
from rollmatch.operators.joins import (
    semi_join,
    lookup_join,
    prefilter_by_keys,
    disable_broadcast,
)
from rollmatch.operators.labelling import is_ambiguous
from rollmatch.operators.nicknames import explode_name_aliases
from rollmatch.operators.pattern_counts import count_signal_patterns
from rollmatch.operators.scoring import (
    score_pair_file,
    score_pairs,
    standardize_contacts,
    standardize_voters,
)
from rollmatch.operators.sides import prepare_link_inputs
from rollmatch.plans.linking import (
    primary_matches,
    primary_of_blocks,
    build_unknown_contact_blocks,
)
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.schemas import SIGNALS
from rollmatch.session import run_concurrently
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe

NO_CANDIDATE = "No candidate"


def count_stage_rows(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the rows at each `stage` of a linking run. Pairs are counted without generating them."""
    link_inputs = prepare_contact_side(unknown_contacts(contacts)), prepare_voter_side(
        voters, rules.counties
    )
    candidate_totals, matches = run_concurrently(
        contacts.sparkSession,
        lambda: candidate_counts(*link_inputs),
        lambda: primary_matches(contacts, voters, nicknames, rules),
    )
    totals = [
        voters.agg(
            count("*").alias("voters_loaded"),
            count_if(col("countycode").isin(*rules.counties)).alias(
                "voters_in_counties"
            ),
        ),
        contacts.selectExpr(
            "count(*) AS contacts_loaded",
            "count_if(contact_boe_id IS NULL) AS contacts_unknown",
        ),
        block_sizes(*link_inputs).selectExpr(
            "sum(pair_count) FILTER (WHERE pass_name = 'last_name') AS last_name_pairs",
            "sum(pair_count) FILTER (WHERE pass_name = 'first_name') AS first_name_pairs",
        ),
        candidate_totals.selectExpr("sum(either) AS distinct_pairs"),
        matches.selectExpr(
            "sum(best_rows) AS best_rows", "count(*) AS contacts_linked"
        ),
    ]
    stage_counts = (
        total.unpivot([], total.columns, "stage", "row_count") for total in totals
    )
    return union_all(stage_counts).fillna(0)


def _filter_confirmed_contacts(
    contacts: DataFrame, voters: DataFrame, rules: LinkRules
) -> DataFrame:
    """Return the contacts whose recorded voter id exactly matches a voter in the configured counties."""
    county_voter_ids = filter_by_counties(voters, rules.counties).selectExpr(
        "sboeid AS contact_boe_id"
    )
    known = contacts.dropna(subset="contact_boe_id")
    return materialize(
        semi_join(known, county_voter_ids, ["contact_boe_id"]), "confirmed-contacts"
    )


def compute_blocking_recall(
    contacts: DataFrame, voters: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each blocking rule's recall, precision and candidate count against the confirmed links."""
    confirmed = _filter_confirmed_contacts(contacts, voters, rules)
    contact_side = prepare_contact_side(confirmed)
    voter_side = prepare_voter_side(voters, rules.counties)
    true_links = confirmed.selectExpr(
        "contact_id", "contact_boe_id AS sboeid"
    ).distinct()

    found_totals, candidate_totals = run_concurrently(
        contacts.sparkSession,
        lambda: links_found(true_links, contact_side, voter_side),
        lambda: candidate_counts(contact_side, voter_side),
    )
    partial_counts = [
        true_links.select(
            explode(lit(list(PASS_CATEGORIES))).alias("rule_name"),
            lit(1).alias("true_links"),
        ),
        candidate_totals.unpivot(
            [], list(PASS_CATEGORIES), "rule_name", "candidate_count"
        ),
        found_totals.unpivot([], list(PASS_CATEGORIES), "rule_name", "links_found"),
        create_small_dataframe(
            contacts.sparkSession,
            [(name,) for name in PASS_CATEGORIES],
            "rule_name string",
        ),
    ]
    count_columns = ["true_links", "candidate_count", "links_found"]
    return (
        union_all(partial_counts)
        .groupBy("rule_name")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .withColumn("recall", try_divide("links_found", "true_links"))
        .withColumn("pair_precision", try_divide("links_found", "candidate_count"))
    )


def evaluate_thresholds(
    pairs: DataFrame, nicknames: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision, recall and F1 at each minimum score, using `is_match` as ground truth."""
    score_counts = (
        score_pair_file(pairs.dropna(subset="is_match"), nicknames, rules)
        .groupBy("match_strength", "is_match")
        .count()
    )
    zero_count_row = create_small_dataframe(
        pairs.sparkSession, [(0, False, 0)], score_counts.schema.toDDL()
    )
    confusion_conditions = {
        "true_positives": "match_strength >= min_score AND is_match",
        "false_positives": "match_strength >= min_score AND NOT is_match",
        "false_negatives": "match_strength < min_score AND is_match",
        "true_negatives": "match_strength < min_score AND NOT is_match",
    }
    true_positives = col("true_positives")
    predicted_positives = true_positives + col("false_positives")
    actual_positives = true_positives + col("false_negatives")
    return (
        score_counts.union(zero_count_row)
        .withColumn("min_score", expr(f"explode(sequence(0, {len(SIGNALS)}))"))
        .groupBy("min_score")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in confusion_conditions.items()
            )
        )
        .withColumns(
            {
                "pair_precision": try_divide(true_positives, predicted_positives),
                "recall": try_divide(true_positives, actual_positives),
                "f1": try_divide(
                    2 * true_positives, predicted_positives + actual_positives
                ),
            }
        )
    )


def _find_contact_ids_with_nickname(
    contacts: DataFrame, nicknames: DataFrame
) -> DataFrame:
    """Return the materialized ids of unknown contacts whose first name has an alias in the nickname table."""
    first_names = standardize_contacts(
        prepare_contact_side(unknown_contacts(contacts))
    ).select("contact_id", "contact_first_key")
    aliases = explode_name_aliases(first_names, nicknames, "contact_first_key").filter(
        "name != contact_first_key"
    )
    return materialize(aliases.select("contact_id").distinct(), "ids-with-nickname")


def compute_nickname_gain(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """How many contacts move from one match type to another once nicknames are used.

    Taking the nicknames away raises no score. So a primary pair that owes no point to one stays primary,
    and keeps its label unless it was ambiguous. Only the other contacts are linked a second time.
    """
    compared_columns = ("match_type", "match_strength", "voter_boe_id")

    def link_with_suffix(
        blocks: Blocks,
        nickname_table: DataFrame | None,
        suffix: str,
        *extra_columns: Column,
    ) -> DataFrame:
        renamed = (col(name).alias(f"{name}_{suffix}") for name in compared_columns)
        return primary_of_blocks(blocks, nickname_table, rules).select(
            "contact_id", *renamed, *extra_columns
        )

    def link_with_nicknames() -> DataFrame:
        may_change = (col("nickname_match") > col("first_name_match")) | is_ambiguous(
            rules
        )
        matches = link_with_suffix(
            build_unknown_contact_blocks(contacts, voters, rules),
            nicknames,
            "with",
            may_change.alias("may_change"),
        )
        return materialize(matches.dropna(subset="contact_id"), "outcomes")

    nickname_matches, ids_with_nickname = run_concurrently(
        contacts.sparkSession,
        link_with_nicknames,
        lambda: _find_contact_ids_with_nickname(contacts, nicknames),
    )
    relink_ids = (
        nickname_matches.filter("may_change")
        .join(disable_broadcast(ids_with_nickname), "contact_id")
        .select("contact_id")
    )
    relink_ids = materialize(relink_ids, "doubtful-ids")
    contacts_to_relink = lookup_join(
        prefilter_by_keys(contacts, relink_ids, ["contact_id"]),
        disable_broadcast(relink_ids),
        ["contact_id"],
        "left_semi",
    )
    blocks = build_unknown_contact_blocks(
        materialize(contacts_to_relink, "doubtful-contacts"),
        voters,
        rules,
        store_voters=True,
    )
    baseline_matches = link_with_suffix(blocks, None, "without")
    baseline_columns = {
        f"{name}_without": expr(
            f"if(match_type_without IS NULL, {name}_with, {name}_without)"
        )
        for name in compared_columns
    }
    return (
        nickname_matches.join(disable_broadcast(baseline_matches), "contact_id", "left")
        .withColumns(baseline_columns)
        .groupBy("match_type_without", "match_type_with")
        .agg(
            count("*").alias("contact_count"),
            expr(
                "count_if(match_strength_with > match_strength_without) AS score_raised"
            ),
            expr(
                "count_if(NOT voter_boe_id_with <=> voter_boe_id_without) AS voter_changed"
            ),
        )
    )


def backtest(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Link contacts with a confirmed voter id as if it were unknown, and report accuracy per match type."""
    confirmed = _filter_confirmed_contacts(contacts, voters, rules)
    true_links = confirmed.selectExpr(
        "contact_id", "upper(contact_boe_id) AS voter_boe_id"
    ).distinct()
    blocks = Blocks(confirmed, voters, rules.counties, store_voters=True)
    # The true voter is among the ties if and only if it has the top score, so ties need not be generated.
    true_pairs = linked_pairs(
        standardize_contacts(blocks.contacts),
        standardize_voters(blocks.voters),
        true_links,
    )
    true_pair_scores = (
        score_pairs(true_pairs, nicknames, rules)
        .select("contact_id", "match_strength")
        .distinct()
    )

    predictions = primary_of_blocks(blocks, nicknames, rules)
    for expected, flag_column in (true_links, "primary_right"), (
        true_pair_scores,
        "any_right",
    ):
        predictions = lookup_join(
            predictions, expected.withColumn(flag_column, lit(True)), expected.columns
        )
    return (
        confirmed.select("contact_id")
        .distinct()
        .join(predictions, "contact_id", "left")
        .fillna(NO_CANDIDATE, "match_type")
        .groupBy("match_type")
        .agg(
            count("*").alias("contact_count"),
            count_if("primary_right").alias("primary_right"),
            count_if("any_right").alias("any_right"),
        )
        .withColumn("accuracy", col("primary_right") / col("contact_count"))
    )


def summarize_signal_patterns(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Count each combination of the seven signals among all candidate pairs and among top-scoring pairs."""
    pattern_counts = count_signal_patterns(
        prepare_link_inputs(build_unknown_contact_blocks(contacts, voters, rules)),
        nicknames,
        rules,
    )
    scored_patterns = materialize(
        pattern_counts.withColumn("match_strength", expr(" + ".join(SIGNALS))),
        "tallies",
    )
    top_scores = scored_patterns.groupBy("contact_id").agg(
        F.max("match_strength").alias("top_strength")
    )
    return (
        lookup_join(scored_patterns, top_scores, ["contact_id"])
        .groupBy(*SIGNALS, "match_strength")
        .agg(
            F.sum("pairs").alias("pair_count"),
            count("*").alias("contact_count"),
            expr("sum(if(match_strength = top_strength, pairs, 0)) AS top_pairs"),
        )
    )
