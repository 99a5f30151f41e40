"""Data profiling queries for the voter registry and the blocks used in linking."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.plans import profiles
from rollmatch.sources.tables import read_table, read_tables


def party_enrollment_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the party distribution per county as a baseline for the linked contacts."""
    return profiles.summarize_enrollment_by_county(
        read_table(spark, data_dir, "voters")
    )


def audit_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counties where the served county codes and the service area ZIPs are inconsistent."""
    return profiles.check_service_area_by_county(read_table(spark, data_dir, "voters"))


def profile_registry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, cardinality and the most frequent value for each registry column."""
    return profiles.profile_columns(read_table(spark, data_dir, "voters"))


def profile_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs that each name-and-ZIP block will generate."""
    return profiles.profile_block_sizes(
        *read_tables(spark, data_dir, "contacts", "voters")
    )


def approx_registry_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of voters, surnames and blocks, per county and statewide."""
    return profiles.estimate_registry_cardinalities(
        read_table(spark, data_dir, "voters")
    )


def approx_candidate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the candidate count per contact for each blocking pass."""
    return profiles.estimate_candidate_quantiles(
        *read_tables(spark, data_dir, "contacts", "voters")
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: ZIPs, names and addresses frequent enough to skew a blocking pass."""
    return profiles.find_frequent_keys(read_table(spark, data_dir, "voters"))
