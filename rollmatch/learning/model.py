"""Logistic regression match model over binary contact-voter comparison features.

Since every feature is 0 or 1, any number of labeled pairs can be aggregated into a weighted table of
distinct feature patterns. The pairs are scanned once, and the optimizer iterates on that table.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    exp,
    levenshtein,
    lit,
    pmod,
    rint,
    startswith,
    substring,
)

from rollmatch.functions.address import clean_zip, house_number
from rollmatch.functions.rows import agree, to_indicator, total
from rollmatch.functions.text import before_comma, is_non_empty, strip
from rollmatch.schemas import SIGNALS
from rollmatch.sources.folders import finish_publishing, publish
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe

# Comparisons not included in the rule-based score. Ids and timestamps are never used as features.
EXTRA_FEATURES = (
    "same_zip",
    "same_initial",
    "first_name_typo",
    "surname_typo",
    "former_surname",
    "former_house",
    "address_has_house",
    "same_given_unit",
    "email_has_first",
    "email_has_surname",
    "name_missing",
    "street_missing",
)
FEATURES = (*SIGNALS, *EXTRA_FEATURES)

# Hold out one in every N contacts from training, along with all of its pairs.
HOLD_OUT_EVERY = 5

# Prior variance of the coefficients, and the pseudo-count (in labeled pairs) given to each of the
# two prior examples.
_WEIGHT_VARIANCE = 1.0
_PRIOR_VERDICTS = 5
_PROBABILITY_DIGITS = 6


def is_held_out() -> Column:
    """Check whether a row's contact belongs to the holdout set."""
    return pmod("contact_id", lit(HOLD_OUT_EVERY)) == 0


def with_features(scored_pairs: DataFrame) -> DataFrame:
    """Add the `EXTRA_FEATURES` columns to scored pairs."""
    contact_first = strip("contact_first_name")
    contact_last = strip("contact_last_name")
    voter_first = strip("voter_first")
    voter_last = strip("voter_last")
    comparisons = {
        "same_zip": agree(clean_zip("contact_zip5"), clean_zip("voter_zip")),
        "same_initial": agree(
            substring(contact_first, 1, 1), substring(voter_first, 1, 1)
        ),
        "first_name_typo": levenshtein(contact_first, voter_first, 2) > 0,
        "surname_typo": levenshtein(contact_last, voter_last, 2) > 0,
        "former_surname": agree(
            contact_last, strip(before_comma("voter_previous_name"))
        ),
        "former_house": agree(
            "contact_house_num", house_number("voter_previous_address")
        ),
        "address_has_house": startswith(
            "contact_address1", concat("voter_house_number", lit(" "))
        ),
        "same_given_unit": agree("contact_apt_num_clean", "voter_apt_num_clean"),
        "email_has_first": contains("contact_email", voter_first),
        "email_has_surname": contains("contact_email", voter_last),
        "name_missing": ~(is_non_empty(contact_first) & is_non_empty(contact_last)),
        "street_missing": ~is_non_empty("contact_street_name_clean"),
    }
    return scored_pairs.withColumns(
        {name: to_indicator(comparisons[name]) for name in EXTRA_FEATURES}
    )


def fit_model(examples: DataFrame) -> PipelineModel:
    """Fit the model on rows with the `FEATURES` columns and a boolean `is_match` label.

    An optional `weight` column holds frequency weights. Negative weights cancel out matching rows.

    Two prior examples, a match where all signals agree and a non-match where none do, keep the
    model close to the rule-based score when labels are scarce or all of one class. The L2
    regularization strength also decreases as the number of labels grows.
    """
    weight_expr = "weight" if "weight" in examples.columns else "1 AS weight"
    train_rows = examples.selectExpr(*FEATURES, "int(is_match) AS label", weight_expr)
    zero_extras = [0] * len(EXTRA_FEATURES)
    priors = [
        (*[label] * len(SIGNALS), *zero_extras, label, 1) for label in (0, 1)
    ] * _PRIOR_VERDICTS
    patterns = materialize(
        train_rows.union(
            create_small_dataframe(
                examples.sparkSession, priors, train_rows.schema.toDDL()
            )
        )
        .groupBy(*FEATURES, "label")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
        .orderBy(*FEATURES, "label"),
        "patterns",
    )
    reg_param = 1 / (_WEIGHT_VARIANCE * patterns.agg(F.sum("weight")).first()[0])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=reg_param, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(patterns)


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted `match_probability` to a DataFrame with the `FEATURES` columns."""
    lr_model = model.stages[-1]
    logit = total(
        col(name) * float(coef)
        for name, coef in zip(FEATURES, lr_model.coefficients.toArray())
    )
    # Use a native expression so scoring runs inside the generated code of the join that produces the pairs.
    scale = 10**_PROBABILITY_DIGITS
    return df.withColumn(
        "match_probability",
        rint(scale / (1 + exp(-logit - lr_model.intercept))) / scale,
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model to `path`, replacing any existing model."""
    publish(spark, path, model.save)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the model from `path`."""
    finish_publishing(spark, path)
    return PipelineModel.load(str(path))
