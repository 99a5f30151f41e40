"""Queries that score, select and label candidate pairs proposed by volunteers."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators import scoring
from rollmatch.operators.selection import best_pairs
from rollmatch.plans import pair_files
from rollmatch.schemas import (
    BEST_PAIR_COLUMNS,
    PAIR_COLUMNS,
    PAIR_VOTER_SOURCES,
    SIGNALS,
)
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.scratch import scratch_path
from rollmatch.sources.tables import read_table, read_tables

PAIR_TABLES = ("review_pairs", "nicknames")


def surname_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's partial-ratio surname similarity, which tolerates typos and compound names."""
    return pair_files.surname_similarities(read_table(spark, data_dir, "review_pairs"))


def nickname_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair's first names are equal or one is a nickname of the other."""
    pairs, nicknames = read_tables(spark, data_dir, *PAIR_TABLES)
    compared = scoring.with_nickname_signal(scoring.standardize_pairs(pairs), nicknames)
    return compared.select("pair_id", "nickname_match", "basis")


def unit_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair's apartment numbers as matching, different or missing from the contact."""
    pairs = scoring.standardize_pairs(read_table(spark, data_dir, "review_pairs"))
    status = scoring.unit_status().alias("unit_status")
    return pairs.select(
        "pair_id", "contact_apt_num_clean", "voter_apt_num_clean", status
    )


def score_pair_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's cleaned address components, seven match signals and total score."""
    return scoring.score_pair_file(*read_tables(spark, data_dir, *PAIR_TABLES)).select(
        "pair_id",
        "contact_id",
        "contact_house_num",
        "contact_street_name",
        "contact_street_name_clean",
        "voter_street_name_clean",
        "contact_apt_num_clean",
        "voter_apt_num_clean",
        *SIGNALS,
        "match_strength",
    )


def mask_weak_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs with voter details masked where the match score is at most 1."""
    masked = pair_files.masked_pairs(*read_tables(spark, data_dir, *PAIR_TABLES))
    voter_columns = [
        *PAIR_VOTER_SOURCES,
        "voter_street_name_clean",
        "voter_apt_num_clean",
    ]
    return masked.select("pair_id", "contact_id", "match_strength", *voter_columns)


def select_best_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each contact's top-scoring pairs and mark the most complete one as primary."""
    scored = scoring.score_pair_file(*read_tables(spark, data_dir, *PAIR_TABLES))
    return best_pairs(scored).select(*BEST_PAIR_COLUMNS)


def rank_best_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all best pairs as one work list, ranked by descending score and then completeness."""
    pairs, nicknames = read_tables(spark, data_dir, *PAIR_TABLES)
    return pair_files.export_work_list(
        pairs, nicknames, scratch_path(spark, "work-list")
    )


def label_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs to CSV, run the full pair file pipeline and return the labelled matches."""
    pairs, nicknames = read_tables(spark, data_dir, *PAIR_TABLES)
    output_dir = scratch_path(spark, "label")
    write_csv(pairs.select("pair_id", *PAIR_COLUMNS), f"{output_dir}/pairs")
    return pair_files.label_pair_file(
        spark, f"{output_dir}/pairs", output_dir, nicknames
    ).rows


def find_conflicting_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that volunteers labelled both match and non-match, with the latest verdict and score."""
    return pair_files.conflicting_verdicts(*read_tables(spark, data_dir, *PAIR_TABLES))
