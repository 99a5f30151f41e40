"""Streaming jobs that ingest API pages from the contact and signup services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    window,
)

from rollmatch.functions.text import email_key
from rollmatch.plans.contacts import RECORD_VERSION
from rollmatch.schemas import CONTACT_TEXT_COLUMNS
from rollmatch.sources.pages import (
    CONTACT_DIALECT,
    SIGNUP_DIALECT,
    ApiDialect,
    bad_pages,
    extract_contact_records,
    parse_pages,
    extract_signup_records,
)
from rollmatch.sources.scratch import materialize
from rollmatch.streaming.runner import StreamingJob, StreamTarget
from rollmatch.streaming.tables import KeyedTable


def maintain_contacts(pages: DataFrame, target: StreamTarget) -> StreamingJob:
    """Upsert each contact's latest record into `known` or `unknown`, moving it if its status changes.

    Malformed pages and records without an id go to `quarantine`. The job's result is the union of
    `known` and `unknown`.
    """
    known_table, unknown_table = (
        KeyedTable(pages.sparkSession, f"{target.path}/{name}", ["contact_id"])
        for name in ("known", "unknown")
    )
    parsed_pages = parse_pages(pages, CONTACT_DIALECT)
    records = extract_contact_records(parsed_pages)
    payload = struct(
        *CONTACT_TEXT_COLUMNS,
        isnotnull("contact_boe_id").alias("is_known"),
        "fetched_at",
    )
    latest_records = (
        records.dropna(subset="contact_id")
        .groupBy("contact_id")
        .agg(
            max_by(payload, struct(*RECORD_VERSION)).alias("record"),
            count("*").alias("version_count"),
        )
        .select("contact_id", "record.*", "version_count")
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes, "changed-contacts")
        known_table.upsert(changes, batch_id, keep=col("is_known"))
        unknown_table.upsert(changes, batch_id, keep=~col("is_known"))

    queries = [
        target.update("contacts", latest_records, upsert_batch),
        target.append("quarantine/pages", bad_pages(parsed_pages)),
        target.append("quarantine/records", records.filter(isnull("contact_id"))),
    ]
    return StreamingJob(
        queries, lambda: known_table.read().unionByName(unknown_table.read())
    )


def maintain_signup_list(pages: DataFrame, target: StreamTarget) -> StreamingJob:
    """Deduplicate records by email into `signups`, keeping the earliest record and an occurrence count.

    Malformed pages and records without an email go to `quarantine`.
    """
    signups_table = KeyedTable(
        pages.sparkSession, f"{target.path}/signups", ["email_key"]
    )
    parsed_pages = parse_pages(pages, SIGNUP_DIALECT)
    records = extract_signup_records(parsed_pages).withColumn(
        "email_key", email_key("signup_email")
    )
    payload = struct("signup_first_name", "signup_last_name", "signup_zip_code")
    deduplicated_signups = (
        records.dropna(subset="email_key")
        .groupBy("email_key")
        .agg(
            min_by(payload, struct(*RECORD_VERSION)).alias("earliest"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            count("*").alias("sightings"),
        )
        .select("email_key", "earliest.*", "first_seen_at", "last_seen_at", "sightings")
    )
    queries = [
        target.update("signups", deduplicated_signups, signups_table.upsert),
        target.append("quarantine/pages", bad_pages(parsed_pages)),
        target.append("quarantine/records", records.filter(isnull("email_key"))),
    ]
    return StreamingJob(queries, signups_table.read)


def track_progress(
    contact_pages: DataFrame, signup_pages: DataFrame, target: StreamTarget
) -> StreamingJob:
    """Maintain page and record counts in `progress`, grouped by service and hour fetched."""

    def get_record_counts(pages: DataFrame, dialect: ApiDialect) -> DataFrame:
        source = lit(dialect.source).alias("source")
        return parse_pages(pages, dialect).select(source, "fetched_at", "record_count")

    progress = KeyedTable(
        contact_pages.sparkSession, f"{target.path}/progress", ["source", "hour_start"]
    )
    metrics = {
        "page_count": "count(*)",
        "bad_pages": "count_if(record_count IS NULL)",
        "empty_pages": "count_if(record_count = 0)",
        "record_count": "sum(nvl(record_count, 0))",
    }
    hourly_metrics = (
        get_record_counts(contact_pages, CONTACT_DIALECT)
        .union(get_record_counts(signup_pages, SIGNUP_DIALECT))
        .groupBy("source", window("fetched_at", "1 hour"))
        .agg(*(expr(expression).alias(name) for name, expression in metrics.items()))
        .selectExpr("source", "window.start AS hour_start", *metrics)
    )
    return StreamingJob(
        [target.update("progress", hourly_metrics, progress.upsert)], progress.read
    )
