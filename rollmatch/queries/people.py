"""Deduplication, household grouping and entity resolution for contacts, sign-ups and voters."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.plans import identities, signups
from rollmatch.queries.links import LINK_TABLES
from rollmatch.sources.scratch import scratch_path
from rollmatch.sources.tables import read_table, read_tables, write_parquet


def find_duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people registered under multiple voter ids, a major cause of ambiguous matches."""
    return identities.detect_duplicate_registrations(
        read_table(spark, data_dir, "voters")
    )


def group_voter_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group voters into households by normalized address, along with the contacts at each address."""
    return identities.summarize_households(
        *read_tables(spark, data_dir, "voters", "contacts")
    )


def reconcile_contacts_and_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile contacts and sign-ups by email to identify the records that need migrating."""
    return signups.reconcile_by_email(
        *read_tables(spark, data_dir, "contacts", "signups")
    )


def cluster_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contact ids into connected components linked by shared emails and phone numbers."""
    return identities.cluster_contacts(read_table(spark, data_dir, "contacts"))


def merge_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate contacts by reducing each cluster to its most complete record."""
    contacts = read_table(spark, data_dir, "contacts")
    return identities.merge_contacts(contacts, scratch_path(spark, "merged"))


def resolve_person_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table mapping each contact id and voter id to a person key."""
    person_keys = identities.person_keys(*read_tables(spark, data_dir, *LINK_TABLES))
    return write_parquet(person_keys, scratch_path(spark, "person-keys"))


def assign_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match contacts to voters one-to-one, assigning the strongest matches first."""
    return identities.match_one_to_one(*read_tables(spark, data_dir, *LINK_TABLES))
