"""Reports on matches and on the voter IDs recorded by staff."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.plans import match_reports, outreach
from rollmatch.plans.linking import (
    find_all_matches,
    find_confident_matches,
    primary_matches,
)
from rollmatch.queries.links import LINK_TABLES
from rollmatch.rules import DEFAULT_RULES
from rollmatch.sources.scratch import scratch_path
from rollmatch.sources.tables import read_tables


def list_ambiguous_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contacts with tied strong matches, flagging ties where all records belong to one voter."""
    matches = find_all_matches(
        *read_tables(spark, data_dir, *LINK_TABLES), lowest=DEFAULT_RULES.strong_score
    )
    return match_reports.find_ambiguous_contacts(matches)


def summarize_matches_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP, how many contacts were matched, how well and with which outcome."""
    matches = primary_matches(*read_tables(spark, data_dir, *LINK_TABLES))
    return match_reports.count_matches_by_zip(matches)


def find_voters_claimed_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voters linked to multiple contacts, which suggests duplicate contacts or incorrect links."""
    contacts, voters, nicknames = read_tables(spark, data_dir, *LINK_TABLES)
    matches = find_confident_matches(contacts, voters, nicknames)
    return match_reports.find_voters_with_multiple_contacts(contacts, voters, matches)


def sample_matches_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic, weighted sample for manual review, stratified by match type."""
    matches = primary_matches(*read_tables(spark, data_dir, *LINK_TABLES))
    sample = match_reports.export_review_sample(matches, scratch_path(spark, "sample"))
    match_columns = ["contact_id", "voter_boe_id", "match_strength", "match_type"]
    return sample.select(*match_columns, "draw_no", "stratum_size", "sample_weight")


def verify_known_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate recorded voter IDs against the registry, since linkage skips contacts that have one."""
    return match_reports.verify_recorded_voter_ids(
        *read_tables(spark, data_dir, *LINK_TABLES)
    )


def find_stale_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known contacts whose recorded registration status no longer matches the registry."""
    return match_reports.detect_stale_statuses(
        *read_tables(spark, data_dir, "contacts", "voters")
    )


def append_voter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich known or confidently linked contacts with their districts, party and voting history."""
    tables = read_tables(spark, data_dir, *LINK_TABLES)
    return outreach.export_voter_profiles(*tables, scratch_path(spark, "profiles")).rows


def compare_turnout_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare turnout of linked contacts with that of all voters, per assembly district and election."""
    return outreach.compute_turnout_by_district(
        *read_tables(spark, data_dir, *LINK_TABLES)
    )
