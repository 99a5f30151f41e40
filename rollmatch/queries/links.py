"""Queries that link contacts and sign-ups to the voter registry and update existing matches."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators.columns import unknown_contacts
from rollmatch.plans import linking, pair_files, signups, upkeep
from rollmatch.rules import LinkRules
from rollmatch.schemas import MATCH_COLUMNS, MATCH_SUMMARY_COLUMNS
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.scratch import materialize, scratch_path
from rollmatch.sources.tables import read_table, read_tables, table_path, write_parquet
from rollmatch.sources.voter_file import write_lines

LINK_TABLES = ("contacts", "voters", "nicknames")


def build_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export candidate pairs of unknown contacts and voters, blocked on ZIP and first or last name."""
    contacts, voters = read_tables(spark, data_dir, "contacts", "voters")
    return linking.export_candidate_pairs(
        contacts, voters, scratch_path(spark, "pairs")
    ).rows


def link_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main linking job and return each unknown contact's best voter records, match type and outcome."""
    return _link(spark, data_dir, scratch_path(spark, "link"))


def resume_links_with_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contact's match by applying reviewer verdicts to a linking run's saved candidate pairs."""
    target = scratch_path(spark, "resume")
    _link(spark, data_dir, target)
    reviews, nicknames = read_tables(spark, data_dir, "review_pairs", "nicknames")
    return pair_files.resume_with_verdicts(
        spark, f"{target}/candidate_pairs", reviews, target, nicknames
    ).rows


def _link(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    write_csv(
        unknown_contacts(read_table(spark, data_dir, "contacts")), f"{target}/unknown"
    )
    registry_path = table_path(data_dir, "voters")
    nicknames_path = table_path(data_dir, "nicknames")
    return linking.link_files(
        spark, registry_path, f"{target}/unknown", nicknames_path, target
    ).rows


def link_from_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged pipeline on raw voter files and contact pages and return the matches."""
    target = scratch_path(spark, "raw-link")
    write_lines(read_table(spark, data_dir, "voter_file_lines"), f"{target}/files")
    pages_path = table_path(data_dir, "contact_pages")
    nicknames_path = table_path(data_dir, "nicknames")
    return linking.link_raw_sources(
        spark, f"{target}/files", pages_path, nicknames_path, target
    ).rows.select(
        "contact_id",
        "voter_boe_id",
        "contact_zip5",
        "match_strength",
        "non_null_count",
        "is_duplicate",
        "match_type",
        "registration_outcome",
    )


def link_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sign-up with its primary match. Sign-ups have no id or apartment field."""
    linked_signups = signups.link_signups(
        *read_tables(spark, data_dir, "signups", "voters", "nicknames")
    )
    linked_signups = materialize(linked_signups, "linked-signups")
    write_csv(linked_signups, scratch_path(spark, "signup-export"))
    return linked_signups


def link_without_missing_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's primary match under stricter rules where missing values do not count as agreement."""
    strict_rules = LinkRules(missing_agrees=False)
    matches = linking.primary_matches(
        *read_tables(spark, data_dir, *LINK_TABLES), strict_rules
    )
    return matches.select(*MATCH_SUMMARY_COLUMNS)


def write_back_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write confident matches back to a copy of the contacts table so the next run skips those contacts."""
    contacts, voters, nicknames = read_tables(spark, data_dir, *LINK_TABLES)
    target = scratch_path(spark, "write-back")
    write_parquet(contacts, f"{target}/contacts")
    matches = linking.primary_matches(contacts, voters, nicknames)
    return upkeep.write_back(matches, f"{target}/contacts", f"{target}/changes").rows


def relink_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts whose stored match changes after merging new voter file deliveries."""
    target = scratch_path(spark, "relink")
    matches = linking.find_all_matches(*read_tables(spark, data_dir, *LINK_TABLES))
    write_parquet(matches.select(*MATCH_COLUMNS), f"{target}/matches")
    table_names = ("contacts", "voters", "voter_file_lines", "nicknames")
    return upkeep.relink(
        spark, *(table_path(data_dir, name) for name in table_names), target
    ).rows
