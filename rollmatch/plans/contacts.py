"""Build contact and sign-up tables from landed API pages, and upsert the stored contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from rollmatch.functions.rows import ascending
from rollmatch.functions.text import empty_to_null
from rollmatch.operators import paging
from rollmatch.operators.columns import known_contacts, unknown_contacts
from rollmatch.operators.ordering import preview, with_row_number
from rollmatch.operators.upsert import count_origins, upsert
from rollmatch.plans.runs import JobResult, log, report_job_result
from rollmatch.schemas import CONTACT_COLUMNS, CONTACT_TEXT_COLUMNS
from rollmatch.session import run_concurrently
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.pages import (
    CONTACT_DIALECT,
    PAGE_SIZE,
    SIGNUP_DIALECT,
    SIGNUP_KEYS,
    ApiDialect,
    bad_pages,
    extract_contact_records,
    parse_pages,
    extract_signup_records,
)
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import read_parquet, replace_table, write_parquet

# Default record limit for a capped download.
RECORD_CAP = 200_000

# Version ordering: the record with the highest values in these columns is a contact's latest.
RECORD_VERSION = ("fetched_at", "page_id", "record_no")


def _parse_and_quarantine_pages(
    pages: DataFrame, dialect: ApiDialect, quarantine_path: str
) -> DataFrame:
    """Parse each page once, write invalid pages to `<quarantine_path>/pages` and return the valid ones."""
    body_if_invalid = when(isnull("record_count"), col("response_body"))
    parsed = materialize(
        parse_pages(pages, dialect).withColumn("response_body", body_if_invalid),
        "pages",
    )
    write_parquet(bad_pages(parsed), f"{quarantine_path}/pages")
    return parsed.filter(isnotnull("record_count"))


def _select_pages_to_ingest(
    valid_pages: DataFrame, max_records: int | None
) -> tuple[DataFrame, dict[str, int]]:
    """Return the pages to ingest and, if `max_records` is set, a metric counting the skipped records."""
    eligible_pages = paging.pages_before_end(valid_pages)
    if max_records is None:
        return eligible_pages, {}
    selected_pages = paging.limit_pages_by_records(eligible_pages, max_records)
    total, selected = (
        pages.agg(F.sum("record_count")).first()[0] or 0
        for pages in (eligible_pages, selected_pages)
    )
    return selected_pages, {"records_left_out": total - selected}


def split_contacts(
    pages: DataFrame,
    target: str,
    max_records: int | None = None,
    table: str = "downloaded_contacts",
) -> JobResult:
    """Flatten the downloads in `pages` and export contacts with and without a voter id separately.

    All contacts are saved as `table`, stored at `<target>/contacts`. The CSV exports are
    `<target>/known` and `<target>/unknown`, the latter with a row index in download order. If `max_records`
    is set, ingestion of each download stops once it reaches that limit, and the skipped count is reported.
    """
    valid_pages = _parse_and_quarantine_pages(
        pages, CONTACT_DIALECT, f"{target}/quarantine"
    )
    selected_pages, limit_metrics = _select_pages_to_ingest(valid_pages, max_records)
    records = extract_contact_records(
        paging.join_page_bodies(selected_pages, valid_pages)
    )
    if max_records is not None:
        position = col("first_position") + col("record_no")
        records = records.withColumn("download_position", position).drop(
            "first_position"
        )
    flagged = records.withColumn("is_known", isnotnull("contact_boe_id"))
    contacts = replace_table(flagged, table, f"{target}/contacts")

    sort_keys = [*paging.PAGE_ORDER, "record_no"]
    preview_rows = preview(
        contacts, ["contact_boe_id", "contact_registration_status"], sort_keys
    )
    counts = contacts.selectExpr(
        "count(*) AS contacts_downloaded",
        "count_if(is_known) AS contacts_known",
        "count_if(NOT is_known) AS contacts_unknown",
    )

    def export_unknown() -> None:
        indexed = with_row_number(
            unknown_contacts(contacts), sort_keys, "row_index", has_ties=False
        )
        write_csv(indexed.select("row_index", *CONTACT_COLUMNS), f"{target}/unknown")

    metrics, *_ = run_concurrently(
        pages.sparkSession,
        counts.first,
        export_unknown,
        lambda: write_csv(
            known_contacts(contacts).select(*CONTACT_COLUMNS), f"{target}/known"
        ),
        lambda: log.info(
            "first contacts:\n%s", "\n".join(map(str, preview_rows.collect()))
        ),
    )
    return report_job_result(
        "split_contacts", contacts, **metrics.asDict(), **limit_metrics
    )


def split_capped_contacts(
    pages: DataFrame, target: str, max_records: int = RECORD_CAP
) -> JobResult:
    """Run `split_contacts` with a record limit per download, for a trial run or to respect a quota."""
    return split_contacts(pages, target, max_records)


def export_signups(
    pages: DataFrame,
    target: str,
    max_records: int | None = None,
    table: str = "downloaded_signups",
) -> JobResult:
    """Flatten the sign-up downloads in `pages` and number the rows in download order.

    The rows are saved as `table`, stored at `<target>/signups`, and exported as CSV to `<target>/export`.
    Only pages are ranked; each row's index is derived from its position within its page. See
    `split_contacts` for `max_records`.
    """
    valid_pages = _parse_and_quarantine_pages(
        pages, SIGNUP_DIALECT, f"{target}/quarantine"
    )
    selected_pages, limit_metrics = _select_pages_to_ingest(valid_pages, max_records)
    records = extract_signup_records(
        paging.join_page_bodies(paging.with_first_index(selected_pages), valid_pages)
    )
    indexed = records.selectExpr(
        "first_index + record_no AS row_index", *SIGNUP_KEYS, "download_id"
    )
    signups = replace_table(indexed, table, f"{target}/signups")
    write_csv(signups.drop("download_id"), f"{target}/export")
    return report_job_result(
        "export_signups", signups, signups_downloaded=signups.count(), **limit_metrics
    )


def export_contacts(contacts: DataFrame, output_path: str) -> None:
    """Write contacts as CSV with a leading deterministic `row_index` based only on their values."""
    normalized = contacts.withColumns(
        {name: empty_to_null(name) for name in CONTACT_TEXT_COLUMNS}
    )
    write_csv(
        with_row_number(normalized, ascending(CONTACT_COLUMNS), "row_index"),
        output_path,
    )


def upsert_contacts(
    pages: DataFrame, table_path: str, quarantine_path: str
) -> JobResult:
    """Upsert downloaded contacts into the table at `table_path`. Idempotent and safe to interrupt."""
    valid_pages = _parse_and_quarantine_pages(pages, CONTACT_DIALECT, quarantine_path)
    records = materialize(
        extract_contact_records(
            paging.join_page_bodies(paging.pages_before_end(valid_pages), valid_pages)
        ),
        "records",
    )
    write_parquet(records.filter(isnull("contact_id")), f"{quarantine_path}/records")
    updates = records.dropna(subset="contact_id").select(
        *CONTACT_COLUMNS, *RECORD_VERSION
    )
    existing = read_parquet(pages.sparkSession, table_path)
    merged = write_parquet(
        upsert(existing, updates, "contact_id", RECORD_VERSION), table_path
    )
    return report_job_result("upsert_contacts", merged, **count_origins(merged))


def audit_downloads(
    pages: DataFrame, dialect: ApiDialect, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Report each download's invalid, superseded and missing pages, record counts and completeness."""
    page_index = materialize(
        parse_pages(pages, dialect).select(
            *paging.PAGE_ORDER, "page_id", "record_count"
        ),
        "pages",
    )
    landed_counts = page_index.groupBy("download_id").agg(
        count("*").alias("page_count"), count("record_count").alias("good_pages")
    )
    offset = col("page_offset")
    end_offset = col("end_offset")
    record_count = col("record_count")
    is_expected = (offset >= 0) & (offset < end_offset) & (offset % page_size == 0)
    deduplicated_counts = (
        paging.counting_pages(page_index)
        .groupBy("download_id", "end_offset")
        .agg(
            count("*").alias("counting_pages"),
            count_if(is_expected).alias("expected_pages"),
            F.sum(when(isnull(end_offset) | (offset < end_offset), record_count)).alias(
                "records_taken"
            ),
            F.sum(when(offset > end_offset, record_count)).alias("records_beyond"),
        )
    )
    required_page_count = expr(
        f"(if(end_offset < 0, 0, end_offset) + {page_size - 1}) DIV {page_size}"
    )
    missing_page_count = required_page_count - col("expected_pages")
    return (
        landed_counts.join(deduplicated_counts, "download_id", "left")
        .fillna(0, ["counting_pages", "records_taken", "records_beyond"])
        .select(
            lit(dialect.source).alias("source"),
            "download_id",
            "page_count",
            expr("page_count - good_pages AS bad_pages"),
            expr("good_pages - counting_pages AS superseded_pages"),
            "end_offset",
            "records_taken",
            "records_beyond",
            missing_page_count.alias("missing_pages"),
            equal_null(missing_page_count, lit(0)).alias("is_complete"),
        )
    )
