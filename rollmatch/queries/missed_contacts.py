"""Fallback matching and diagnostics for contacts that the main linking job misses."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.plans import recovery
from rollmatch.queries.links import LINK_TABLES
from rollmatch.sources.tables import read_tables


def link_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match contacts to voters with a similar name at the same street address."""
    return recovery.link_by_address(*read_tables(spark, data_dir, *LINK_TABLES))


def link_by_previous_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match contacts to voters on the voter's previous surname."""
    return recovery.link_by_previous_name(*read_tables(spark, data_dir, *LINK_TABLES))


def link_moved_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match contacts to voters on the voter's previous address."""
    return recovery.link_by_previous_address(
        *read_tables(spark, data_dir, *LINK_TABLES)
    )


def explain_unmatched_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown contacts missing from the linking output, each with the likely reason."""
    return recovery.explain_unmatched(
        *read_tables(spark, data_dir, "contacts", "voters")
    )


def suggest_surname_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction from the registry for each contact surname not found in it."""
    return recovery.find_surname_corrections(
        *read_tables(spark, data_dir, "contacts", "voters")
    )


def approx_similar_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown contacts to voters by text similarity, even if no field matches exactly."""
    return recovery.find_similar_records(
        *read_tables(spark, data_dir, "contacts", "voters")
    )
