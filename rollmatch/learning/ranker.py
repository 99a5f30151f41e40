"""Select the top candidate per contact with a model trained on the contacts' known voter ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, negative, struct

from rollmatch.learning import model
from rollmatch.operators.blocking import (
    BLOCK,
    Blocks,
    contact_blocks,
    linked_pairs,
    deduplicate_across_passes,
    voter_blocks,
)
from rollmatch.operators.candidate_counts import candidate_counts, links_found
from rollmatch.operators.columns import known_contacts
from rollmatch.operators.joins import semi_join, lookup_join, tiled_join
from rollmatch.operators.scoring import score_pairs
from rollmatch.operators.sides import prepare_link_inputs
from rollmatch.plans.runs import JobResult, report_job_result
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.session import run_concurrently
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import write_parquet


def rank_candidates(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None,
    target: str,
    rules: LinkRules = DEFAULT_RULES,
) -> JobResult:
    """Select the most probable match for every known or unknown contact that has candidates.

    The model scores every candidate and is trained on all candidates of non-holdout contacts whose
    known voter is among their candidates. Pairs are never materialized or shuffled: they are aggregated
    map-side into counts per feature pattern or the best candidate per contact.

    Writes `<target>/model` and `<target>/choices`, and reports the top-1 accuracy of the model and
    the rule-based score on holdout contacts whose known voter is among their candidates.
    """
    spark = contacts.sparkSession
    inputs = prepare_link_inputs(Blocks(contacts, voters, rules.counties))
    known_links = (
        known_contacts(contacts)
        .selectExpr("contact_id", "contact_boe_id AS sboeid")
        .distinct()
    )
    recalled_links, counts = run_concurrently(
        spark,
        lambda: materialize(
            links_found(known_links, inputs.contacts, inputs.voters), "findable"
        ),
        lambda: materialize(
            candidate_counts(inputs.contacts, inputs.voters), "candidate-counts"
        ),
    )
    blocked_contacts = contact_blocks(inputs.contacts)
    blocked_voters = voter_blocks(inputs.voters)
    train_contacts = materialize(
        semi_join(
            blocked_contacts.filter(~model.is_held_out()),
            recalled_links,
            ["contact_id"],
        ),
        "side",
    )

    def build_features(pairs: DataFrame) -> DataFrame:
        return model.with_features(
            score_pairs(deduplicate_across_passes(pairs), nicknames, rules)
        )

    # Label every candidate as negative, then relabel the few true matches with offsetting weights.
    train_pairs = build_features(tiled_join(train_contacts, blocked_voters, BLOCK))
    positive_pairs = build_features(
        linked_pairs(train_contacts, blocked_voters, known_links)
    )
    examples = train_pairs.selectExpr(
        *model.FEATURES, "false AS is_match", "1 AS weight"
    ).union(positive_pairs.selectExpr(*model.FEATURES, "stack(2, false, -1, true, 1)"))
    model.save_model(spark, model.fit_model(examples), f"{target}/model")

    candidates = build_features(tiled_join(blocked_contacts, blocked_voters, BLOCK))
    predictions = (
        model.with_probability(candidates, model.load_model(spark, f"{target}/model"))
        .groupBy("contact_id")
        .agg(
            _best_candidate_by("match_probability").alias("sboeid"),
            _best_candidate_by("match_strength").alias("sboeid_by_score"),
            F.max("match_probability").alias("confidence"),
            count("*").alias("pairs_rated"),
        )
        .join(
            counts.selectExpr("contact_id", "either AS candidate_count"), "contact_id"
        )
        .withColumn("held_out", model.is_held_out())
    )
    for prediction_col, correct_col in ("sboeid", "model_is_right"), (
        "sboeid_by_score",
        "score_is_right",
    ):
        ground_truth = known_links.toDF("contact_id", prediction_col).withColumn(
            correct_col, lit(True)
        )
        predictions = lookup_join(
            predictions, ground_truth, ["contact_id", prediction_col]
        ).fillna(False, correct_col)
    predictions = write_parquet(predictions, f"{target}/choices")
    metrics = semi_join(
        predictions.filter("held_out"), recalled_links, ["contact_id"]
    ).selectExpr(
        "count(*) AS held_out_contacts",
        "avg(int(model_is_right)) AS model_right_share",
        "avg(int(score_is_right)) AS score_right_share",
    )
    return report_job_result("rank_candidates", predictions, **metrics.first().asDict())


def _best_candidate_by(score_col: str) -> Column:
    """Return the id of the candidate with the highest `score_col`, breaking ties by smallest id."""
    return F.min(struct(negative(score_col), "sboeid"))["sboeid"]
