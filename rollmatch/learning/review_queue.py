"""Active learning: select the most informative pairs for volunteers to label."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from rollmatch.learning import model
from rollmatch.learning.classifier import pair_features
from rollmatch.operators.columns import union_all
from rollmatch.operators.joins import lookup_join
from rollmatch.operators.ordering import top_per_key
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.sources.folders import is_published
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import read_parquet, write_parquet

PAIRS_PER_CYCLE = 100

# Takes the selected `pair_id` values and returns `pair_id` and `is_match` for those it can label.
Labeler = Callable[[DataFrame], DataFrame]


def select_pairs_for_review(
    features: DataFrame, reviewed: DataFrame, count: int = PAIRS_PER_CYCLE
) -> DataFrame:
    """Train on the labels collected so far and select the `count` highest-priority unlabeled pairs.

    `reviewed` holds previously selected pairs, with `is_match` where a label was returned. A pair's
    `priority` is the model's uncertainty, discounted by the number of pairs with identical features
    that are already labeled or selected ahead of it. This keeps each batch diverse.
    `held_out_error` is the model's mean squared error on the held-out labels.
    """
    labels = reviewed.selectExpr("pair_id", "is_match AS answer", "true AS was_asked")
    pool = features.join(labels, "pair_id", "left").withColumn(
        "is_match", coalesce("is_match", "answer")
    )
    training = pool.filter("is_match IS NOT NULL AND NOT held_out")
    scored = model.with_probability(pool, model.fit_model(training))
    held_out_error = scored.filter("held_out").selectExpr(
        "avg(pow(match_probability - int(is_match), 2))"
    )

    unlabeled = scored.filter("is_match IS NULL AND was_asked IS NULL AND NOT held_out")
    candidates = top_per_key(unlabeled, model.FEATURES, ["pair_id"], count, "turn")
    labeled_counts = training.groupBy(*model.FEATURES).count()
    priority = expr(
        "match_probability * (1 - match_probability) / (nvl(count, 0) + turn)"
    )
    order = [desc("priority"), col("pair_id")]
    return (
        lookup_join(candidates, labeled_counts, model.FEATURES)
        .withColumn("priority", priority)
        .orderBy(*order)
        .limit(count)
        .select(
            row_number()
            .over(Window.partitionBy("held_out").orderBy(*order))
            .alias("pick_no"),
            "pair_id",
            "contact_id",
            "match_probability",
            "priority",
            F.round(lit(held_out_error.first()[0]).cast("double"), 6).alias(
                "held_out_error"
            ),
        )
    )


def run_review_cycles(
    pairs: DataFrame,
    nicknames: DataFrame | None,
    labeler: Labeler,
    output_dir: str,
    cycles: int = 3,
    count: int = PAIRS_PER_CYCLE,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Run `cycles` rounds of selection, labeling and retraining; return all selected pairs and labels.

    Each cycle is checkpointed under `output_dir` once labeled, so a restart does not request its
    labels again, and a later run with more `cycles` resumes from the last checkpoint.
    """
    spark = pairs.sparkSession
    features = pair_features(pairs, nicknames, rules)
    reviewed, cycle_results = features.limit(0), []
    for cycle_no in range(1, cycles + 1):
        cycle_path = f"{output_dir}/cycle-{cycle_no:04d}"
        if not is_published(spark, cycle_path):
            selected = materialize(
                select_pairs_for_review(features, reviewed, count), "picks"
            )
            labeled = lookup_join(
                selected, labeler(selected.select("pair_id")), ["pair_id"]
            )
            write_parquet(
                labeled.select(lit(cycle_no).alias("cycle_no"), "*"), cycle_path
            )
        cycle_results.append(read_parquet(spark, cycle_path))
        reviewed = union_all(cycle_results)
    return reviewed
