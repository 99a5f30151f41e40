"""Queries that train models, estimate match weights and mine rules from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.learning import classifier, ranker, rule_mining, weights
from rollmatch.queries.links import LINK_TABLES
from rollmatch.queries.proposed_pairs import PAIR_TABLES
from rollmatch.sources.scratch import scratch_path
from rollmatch.sources.tables import read_table, read_tables


def learn_match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on reviewer verdicts and predict a match probability for each proposed pair."""
    pairs, nicknames = read_tables(spark, data_dir, *PAIR_TABLES)
    predictions = classifier.classify_pairs(
        pairs, nicknames, scratch_path(spark, "classifier")
    ).rows
    return predictions.select(
        "pair_id", "contact_id", "held_out", "match_probability", "predicted_match"
    )


def learn_candidate_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on known voter ids and return the top candidate for each contact."""
    tables = read_tables(spark, data_dir, *LINK_TABLES)
    top_candidates = ranker.rank_candidates(*tables, scratch_path(spark, "ranker")).rows
    return top_candidates.select(
        "contact_id", "held_out", "candidate_count", "sboeid", "confidence"
    )


def learn_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weights for the seven match signals from reviewer verdicts."""
    return weights.estimate_signal_weights(*read_tables(spark, data_dir, *PAIR_TABLES))


def learn_weights_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a match probability for each proposed pair from unlabeled signal patterns."""
    pairs, nicknames = read_tables(spark, data_dir, *PAIR_TABLES)
    return weights.estimate_unsupervised_probabilities(
        pairs, nicknames, scratch_path(spark, "mixture")
    )


def weigh_name_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each pair's name agreement by inverse name frequency in the registry."""
    return weights.compute_name_rarity(
        *read_tables(spark, data_dir, "review_pairs", "voters")
    )


def learn_blocking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two-field blocking rules that together cover the most confirmed matches."""
    return rule_mining.mine_blocking_rules(read_table(spark, data_dir, "review_pairs"))


def mine_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine nicknames from known contacts and append new ones to a copy of the nickname table."""
    contacts, voters, nicknames = read_tables(spark, data_dir, *LINK_TABLES)
    evidence = rule_mining.nickname_evidence(contacts, voters, nicknames)
    rule_mining.extend_nicknames(nicknames, evidence, scratch_path(spark, "nicknames"))
    return evidence
