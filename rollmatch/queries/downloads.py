"""Queries that ingest downloaded pages into contact and sign-up tables."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.plans import contacts
from rollmatch.schemas import CONTACT_COLUMNS
from rollmatch.sources.csv_files import read_csv
from rollmatch.sources.pages import (
    CONTACT_DIALECT,
    SIGNUP_DIALECT,
    extract_custom_properties,
    parse_pages,
)
from rollmatch.sources.scratch import scratch_path
from rollmatch.sources.tables import read_table, read_tables, write_parquet

TRIAL_RECORD_CAP = 200


def split_downloaded_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the downloaded contacts and export those with and without a voter id separately."""
    pages = read_table(spark, data_dir, "contact_pages")
    result = contacts.split_contacts(pages, scratch_path(spark, "split"))
    return result.rows.select("page_id", "record_no", *CONTACT_COLUMNS, "is_known")


def capped_contact_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial of the contact split with a small record cap per download."""
    pages = read_table(spark, data_dir, "contact_pages")
    result = contacts.split_capped_contacts(
        pages, scratch_path(spark, "trial"), TRIAL_RECORD_CAP
    )
    position_columns = ["page_id", "record_no", "download_id", "download_position"]
    return result.rows.select(
        *position_columns, "contact_id", "contact_boe_id", "is_known"
    )


def export_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all downloaded sign-ups as one table, indexed in download order."""
    pages = read_table(spark, data_dir, "signup_pages")
    return contacts.export_signups(pages, scratch_path(spark, "signups")).rows.drop(
        "download_id"
    )


def audit_page_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and page errors for each contact and sign-up download."""
    contact_pages, signup_pages = read_tables(
        spark, data_dir, "contact_pages", "signup_pages"
    )
    return contacts.audit_downloads(contact_pages, CONTACT_DIALECT).unionByName(
        contacts.audit_downloads(signup_pages, SIGNUP_DIALECT)
    )


def flatten_custom_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each custom property on a valid page into a label, regardless of its name or type."""
    pages = read_table(spark, data_dir, "contact_pages")
    return extract_custom_properties(parse_pages(pages, CONTACT_DIALECT))


def reload_contact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the contacts through the CSV export that the downstream job reads."""
    export_path = scratch_path(spark, "export")
    contacts.export_contacts(read_table(spark, data_dir, "contacts"), export_path)
    return read_csv(spark, export_path)


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly downloaded contacts into a copy of the contacts table."""
    existing_contacts, pages = read_tables(spark, data_dir, "contacts", "contact_pages")
    target = scratch_path(spark, "upsert")
    write_parquet(existing_contacts, f"{target}/contacts")
    result = contacts.upsert_contacts(
        pages, f"{target}/contacts", f"{target}/quarantine"
    )
    return result.rows.select(*CONTACT_COLUMNS, "origin")
