"""Predict match probabilities for proposed pairs with a model trained on the labeled subset."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollmatch.learning import model
from rollmatch.operators.scoring import score_pair_file
from rollmatch.plans.runs import JobResult, report_job_result
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import write_parquet


def pair_features(
    pairs: DataFrame, nicknames: DataFrame | None, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Materialize each pair's features, rule-based score, label and holdout flag."""
    features = model.with_features(score_pair_file(pairs, nicknames, rules)).select(
        "pair_id",
        "contact_id",
        model.is_held_out().alias("held_out"),
        "is_match",
        "match_strength",
        *model.FEATURES,
    )
    return materialize(features, "pair-features")


def classify_pairs(
    pairs: DataFrame,
    nicknames: DataFrame | None,
    target: str,
    rules: LinkRules = DEFAULT_RULES,
) -> JobResult:
    """Train on labeled pairs outside the holdout set and score all pairs with the saved model.

    Writes `<target>/model` and `<target>/predictions`, and reports holdout metrics for both the
    model and the rule-based score.
    """
    spark = pairs.sparkSession
    features = pair_features(pairs, nicknames, rules)
    train_pairs = features.filter("is_match IS NOT NULL AND NOT held_out")
    model.save_model(spark, model.fit_model(train_pairs), f"{target}/model")

    predictions = (
        model.with_probability(features, model.load_model(spark, f"{target}/model"))
        .drop(*model.FEATURES)
        .withColumn("predicted_match", col("match_probability") >= 0.5)
    )
    predictions = write_parquet(predictions, f"{target}/predictions")
    return report_job_result(
        "classify_pairs", predictions, **evaluate_on_holdout(predictions, rules)
    )


def evaluate_on_holdout(
    predictions: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> dict[str, float]:
    """Compute error metrics and ROC AUC for the model and the rule-based score on labeled holdout pairs."""
    holdout = predictions.filter("held_out AND is_match IS NOT NULL").selectExpr(
        "double(is_match) AS label",
        "match_probability AS model",
        "double(match_strength) AS score",
    )
    metrics = holdout.selectExpr(
        "count(*) AS held_out_pairs",
        "avg(pow(model - label, 2)) AS model_squared_error",
        f"avg(abs(double(score >= {rules.strong_score}) - label)) AS score_error_rate",
    ).first()
    auc_metrics = {
        f"{column}_auc": BinaryClassificationEvaluator(
            rawPredictionCol=column
        ).evaluate(holdout)
        for column in ("model", "score")
        if metrics.held_out_pairs
    }
    return metrics.asDict() | auc_metrics
