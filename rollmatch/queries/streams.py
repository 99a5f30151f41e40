"""Streaming queries that replay stored tables in micro-batches and run until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.sources.scratch import scratch_path
from rollmatch.sources.tables import read_table, read_tables
from rollmatch.streaming import downloads, matches, voters
from rollmatch.streaming.runner import StreamTarget, replay_as_stream


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(read_table(spark, data_dir, table), table)


def _target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(scratch_path(spark, "stream"))


def stream_voter_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current registry for the served counties from raw lines that may arrive out of order."""
    lines = _replay_table(spark, data_dir, "voter_file_lines")
    return voters.maintain_registry(lines, _target(spark)).finish()


def stream_waiting_contact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming voter line with the name and ZIP of a previously unmatched contact."""
    lines = _replay_table(spark, data_dir, "voter_file_lines")
    static_tables = read_tables(spark, data_dir, "contacts", "voters")
    return voters.alert_waiting_contacts(lines, *static_tables, _target(spark)).finish()


def stream_contact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the known and unknown contact tables as pages arrive."""
    pages = _replay_table(spark, data_dir, "contact_pages")
    return downloads.maintain_contacts(pages, _target(spark)).finish()


def stream_new_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a sign-up list deduplicated by email across overlapping downloads."""
    pages = _replay_table(spark, data_dir, "signup_pages")
    return downloads.maintain_signup_list(pages, _target(spark)).finish()


def stream_download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched pages, failed pages and received records per service and hour."""
    page_streams = (
        _replay_table(spark, data_dir, table)
        for table in ("contact_pages", "signup_pages")
    )
    return downloads.track_progress(*page_streams, _target(spark)).finish()


def stream_link_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each contact's primary match as its rows arrive."""
    contacts = _replay_table(spark, data_dir, "contacts")
    static_tables = read_tables(spark, data_dir, "voters", "nicknames")
    return matches.link_arriving_contacts(
        contacts, *static_tables, _target(spark)
    ).finish()


def stream_best_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each contact's top-scoring proposed voter and whether the match is ambiguous as pairs arrive."""
    pairs = _replay_table(spark, data_dir, "review_pairs")
    nicknames = read_table(spark, data_dir, "nicknames")
    return matches.track_leading_pairs(pairs, nicknames, _target(spark)).finish()
