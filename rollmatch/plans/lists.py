"""Fetch lists from paginated APIs, export them and report download metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollmatch.operators.columns import known_contacts, union_all, unknown_contacts
from rollmatch.operators.joins import lookup_join
from rollmatch.operators.ordering import with_row_number
from rollmatch.operators.paging import PAGE_ORDER
from rollmatch.plans.contacts import export_signups, split_contacts
from rollmatch.plans.runs import JobResult, report_job_result
from rollmatch.session import run_concurrently
from rollmatch.sources.service import (
    PagedService,
    get_download_states,
    land_pages,
    require_complete_downloads,
)
from rollmatch.sources.tables import read_parquet, write_parquet

RECORD_COLUMNS = tuple("""
    export_name row_index download_id is_complete contact_id first_name last_name phone_number email
    address1 address2 city county state zip5 registration_status boe_id
    """.split())


@dataclass(frozen=True)
class ListSource:
    """A paginated service, and the `download_id` and `url` of each list to fetch from it."""

    service: PagedService
    downloads: DataFrame


def fetch_lists(
    source: ListSource, landing_path: str, max_records: int | None = None
) -> JobResult:
    """Land a source's pages and report the counts. Raises `IncompleteDownloadError` if pages are missing."""
    states = get_download_states(
        land_pages(source.downloads, source.service, landing_path, max_records)
    )
    counts = states.selectExpr(
        "coalesce(sum(records), 0) AS records_downloaded",
        "coalesce(sum(open_pages), 0) AS pages_missing",
        "count_if(is_complete) AS downloads_complete",
        "count_if(NOT is_complete) AS downloads_unfinished",
    )
    result = report_job_result("fetch_lists", states, **counts.first().asDict())
    require_complete_downloads({source.service.dialect.source: states})
    return result


def fetch_and_export(
    contacts: ListSource, signups: ListSource, target: str
) -> JobResult:
    """Run `fetch_and_export_lists`, then raise `IncompleteDownloadError` if pages are missing."""
    result = fetch_and_export_lists(contacts, signups, target)
    spark = result.rows.sparkSession
    source_names = (source.service.dialect.source for source in (contacts, signups))
    require_complete_downloads(
        {
            name: read_parquet(spark, f"{target}/{name}/downloads")
            for name in source_names
        }
    )
    return result


def fetch_and_export_lists(
    contacts: ListSource, signups: ListSource, target: str
) -> JobResult:
    """Fetch both sources and export all landed records, including those from incomplete downloads.

    `<target>/contacts` and `<target>/signups` each contain the landed `pages`, the state of all `downloads`,
    and the outputs of `split_contacts` or `export_signups`. A rerun fetches only missing pages and
    overwrites the other outputs. Returns the records of all three exports with the `RECORD_COLUMNS` schema.
    """

    def land_source(source: ListSource) -> tuple[str, DataFrame, DataFrame]:
        output_dir = f"{target}/{source.service.dialect.source}"
        pages = land_pages(source.downloads, source.service, f"{output_dir}/pages")
        states = write_parquet(get_download_states(pages), f"{output_dir}/downloads")
        return output_dir, pages.drop("attempts", "record_count"), states

    def run_contact_exports() -> tuple[dict, dict[str, DataFrame], DataFrame]:
        output_dir, pages, states = land_source(contacts)
        result = split_contacts(pages, output_dir)
        exports = {
            name: with_row_number(
                filter_fn(result.rows),
                [*PAGE_ORDER, "record_no"],
                "row_index",
                has_ties=False,
            )
            for name, filter_fn in (
                ("known", known_contacts),
                ("unknown", unknown_contacts),
            )
        }
        return result.figures, exports, states

    def run_signup_exports() -> tuple[dict, dict[str, DataFrame], DataFrame]:
        output_dir, pages, states = land_source(signups)
        result = export_signups(pages, output_dir)
        renamed = result.rows.withColumnsRenamed(
            {"signup_address": "address1", "signup_zip_code": "zip5"}
        )
        return result.figures, {"signups": renamed}, states

    metrics = {"downloads_unfinished": 0}
    export_dfs = []
    for source_metrics, exports, states in run_concurrently(
        contacts.downloads.sparkSession, run_contact_exports, run_signup_exports
    ):
        metrics |= source_metrics
        metrics["downloads_unfinished"] += states.filter("NOT is_complete").count()
        export_dfs += [
            _to_export_records(name, df, states) for name, df in exports.items()
        ]
    return report_job_result(
        "fetch_and_export", union_all(export_dfs).select(*RECORD_COLUMNS), **metrics
    )


def _to_export_records(export_name: str, df: DataFrame, states: DataFrame) -> DataFrame:
    prefixed_columns = (
        name for name in df.columns if name.startswith(("contact_", "signup_"))
    )
    renamed = df.withColumnsRenamed(
        {
            name: name.partition("_")[2]
            for name in prefixed_columns
            if name != "contact_id"
        }
    )
    with_status = lookup_join(
        renamed, states.select("download_id", "is_complete"), ["download_id"]
    )
    return with_status.withColumn("export_name", lit(export_name))
