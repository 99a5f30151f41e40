"""Supervised and unsupervised Fellegi-Sunter weights for the seven signals, plus name frequency weights.

Spark scores all pairs and counts them by signal pattern. There are at most 128 patterns, and their
counts are sufficient statistics for the estimates.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    exp,
    expr,
    inline,
    lit,
    log2,
    struct,
    when,
)

from rollmatch.functions.rows import total
from rollmatch.functions.text import name_key
from rollmatch.operators.joins import lookup_join
from rollmatch.operators.scoring import score_pair_file
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.schemas import SIGNALS
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe, write_parquet

EM_ITERATIONS = 50
_PROBABILITY_BOUNDS = (0.001, 0.999)


def estimate_signal_weights(
    pairs: DataFrame, nicknames: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each signal's agreement rate for matches (m) and non-matches (u), and its weights in bits.

    Laplace smoothing adds one agreement and one disagreement to each class to keep all weights finite.
    """
    labeled = score_pair_file(pairs.dropna(subset="is_match"), nicknames, rules)
    agreement_counts = [
        struct(
            lit(signal).alias("signal_name"),
            expr(f"count_if(is_match AND {signal} = 1) AS match_agreements"),
            expr(f"count_if(NOT is_match AND {signal} = 1) AS nonmatch_agreements"),
        )
        for signal in SIGNALS
    ]
    return (
        labeled.agg(
            array(*agreement_counts).alias("signals"),
            expr("count_if(is_match) AS matches"),
            expr("count_if(NOT is_match) AS nonmatches"),
        )
        .select(inline("signals"), "matches", "nonmatches")
        .withColumn("m_probability", expr("(match_agreements + 1) / (matches + 2)"))
        .withColumn(
            "u_probability", expr("(nonmatch_agreements + 1) / (nonmatches + 2)")
        )
        .withColumn("agree_weight", expr("log2(m_probability / u_probability)"))
        .withColumn(
            "disagree_weight", expr("log2((1 - m_probability) / (1 - u_probability))")
        )
        .drop("matches", "nonmatches")
    )


@dataclass(frozen=True)
class Mixture:
    """Mixture model parameters: the match prior and each signal's agreement rate in both classes."""

    share: float
    m: np.ndarray
    u: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the log odds of a match when no signal agrees, and the weight each agreement adds."""
        disagree_weights = np.log((1 - self.m) / (1 - self.u))
        intercept = np.log(self.share / (1 - self.share)) + disagree_weights.sum()
        return float(intercept), np.log(self.m / self.u) - disagree_weights

    def match_probability(self) -> Column:
        """Return the posterior match probability of a scored pair."""
        intercept, weights = self.log_odds()
        weighted_sum = total(
            col(signal) * float(weight) for signal, weight in zip(SIGNALS, weights)
        )
        return 1 / (1 + exp(-(weighted_sum + intercept)))


def fit_mixture(scored: DataFrame, iterations: int = EM_ITERATIONS) -> Mixture:
    """Fit a `Mixture` by expectation-maximization, without labels."""
    mixture = Mixture(0.1, np.full(len(SIGNALS), 0.9), np.full(len(SIGNALS), 0.1))
    pattern_counts = np.array(
        sorted(scored.groupBy(*SIGNALS).count().collect()), dtype=float
    )
    if not pattern_counts.size:
        return mixture
    patterns = pattern_counts[:, :-1]
    counts = pattern_counts[:, -1]
    for _ in range(iterations):
        intercept, weights = mixture.log_odds()
        odds = np.exp(intercept + patterns @ weights)
        matches = counts * odds / (1 + odds)
        nonmatches = counts / (1 + odds)
        estimates = (
            matches.sum() / counts.sum(),
            matches @ patterns / matches.sum(),
            nonmatches @ patterns / nonmatches.sum(),
        )
        mixture = Mixture(
            *(np.clip(estimate, *_PROBABILITY_BOUNDS) for estimate in estimates)
        )
    return mixture


def estimate_unsupervised_probabilities(
    pairs: DataFrame,
    nicknames: DataFrame,
    model_path: str,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit a mixture model, save it to `model_path` and return a match probability for every pair."""
    scored = score_pair_file(pairs, nicknames, rules).select(
        "pair_id", "match_strength", *SIGNALS
    )
    scored = materialize(scored, "signals")
    mixture = fit_mixture(scored)
    param_rows = [
        (*rates, mixture.share) for rates in zip(SIGNALS, mixture.m, mixture.u)
    ]
    schema = "signal_name string, m_probability double, u_probability double, match_share double"
    write_parquet(
        create_small_dataframe(pairs.sparkSession, param_rows, schema), model_path
    )
    return scored.select(
        "pair_id",
        "match_strength",
        mixture.match_probability().alias("match_probability"),
        lit(float(mixture.share)).alias("match_share"),
    )


def compute_name_rarity(pairs: DataFrame, voters: DataFrame) -> DataFrame:
    """For each pair, count the voters with the contact's names and compute agreement weights in bits."""
    voter_count = voters.select("sboeid").distinct().count()
    name_cols = {
        "last_name": ("lastname", "voter_last"),
        "first_name": ("firstname", "voter_first"),
    }
    for name, (voter_col, candidate_col) in name_cols.items():
        count_col = f"{name}_voters"
        frequencies = voters.groupBy(name_key(voter_col)).agg(count_distinct("sboeid"))
        keyed = pairs.withColumn(name, name_key(f"contact_{name}"))
        bits = log2((voter_count + 1) / (col(count_col) + 1))
        pairs = (
            lookup_join(keyed, frequencies.toDF(name, count_col).dropna(), [name])
            .fillna(0, count_col)
            .withColumn(
                f"{name}_bits",
                when(col(name) == name_key(candidate_col), bits).otherwise(0.0),
            )
        )
    return pairs.selectExpr(
        "pair_id",
        *(f"{name}_voters" for name in name_cols),
        *(f"{name}_bits" for name in name_cols),
        "last_name_bits + first_name_bits AS name_bits",
    )
