"""Parallel, resumable downloads from an offset-paginated API.

A download's size is unknown until its first empty page, so pages are fetched in growing batches
(waves), in which each task fetches short ranges of consecutive pages (spans). Each wave is committed
atomically, and the next is planned solely from the landed pages, which also lets a restart resume.
Large workloads are split across waves, so per-task work is bounded regardless of download count or size.
"""

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from rollmatch.operators.joins import lookup_join
from rollmatch.sources import pages as page_formats
from rollmatch.sources.folders import Folder, is_published
from rollmatch.sources.pages import PAGE_SIZE, ApiDialect
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe, write_parquet

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(page_formats)

# Takes a URL and returns the HTTP status and body, or (None, None) if there is no response.
Transport = Callable[[str], tuple[int | None, str | None]]

PAGES_PER_SPAN = 16

# Approximate maximum number of spans per connection in a wave.
SPANS_PER_TASK = 512

# Growth factor: a wave requests up to this multiple of the pages already requested for a download.
_GROWTH = 4

# Maximum number of incomplete downloads listed per source in an error message.
_NAMED_GAPS = 20

_ANSWER = (
    "download_id bigint, page_offset bigint, fetched_at timestamp, http_status int, "
    "response_body string, record_count int, attempts int"
)
_LANDED = f"page_id bigint, {_ANSWER}"


@dataclass(frozen=True)
class HttpTransport:
    """HTTP GET transport with fixed headers, such as the API access token."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 60.0

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        request = Request(url, headers={"Accept": "application/json"})
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class PagedService:
    """Client for a paginated API, limited to `connections` concurrent requests."""

    dialect: ApiDialect
    transport: Transport
    page_size: int = PAGE_SIZE
    attempts: int = 4
    first_wait: float = 1.0
    connections: int = 8

    def page_url(self, url: str, offset: int) -> str:
        query = {
            self.dialect.limit_parameter: self.page_size,
            self.dialect.offset_parameter: offset,
        }
        return f"{url}{'&' if '?' in url else '?'}{urlencode(query)}"

    def fetch_page(self, url: str, offset: int) -> dict:
        """Fetch one page, retrying with exponential backoff until it is valid or attempts run out."""
        for attempt in range(1, self.attempts + 1):
            status, body = self.transport(self.page_url(url, offset))
            record_count = self._count_records(body)
            if record_count is not None or attempt == self.attempts:
                break
            time.sleep(self.first_wait * 2 ** (attempt - 1))
        return {
            "page_offset": offset,
            "fetched_at": datetime.now(UTC),
            "http_status": status,
            "response_body": body,
            "record_count": record_count,
            "attempts": attempt,
        }

    def walk_spans(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fetch the pages of each span, up to and including the first empty one."""
        for batch in batches:
            for span in batch.itertuples():
                responses = []
                for offset in range(span.start, span.stop, self.page_size):
                    responses.append(
                        {
                            "download_id": span.download_id,
                            **self.fetch_page(span.url, offset),
                        }
                    )
                    if responses[-1]["record_count"] == 0:
                        break
                yield pd.DataFrame(responses)

    def _count_records(self, body: str | None) -> int | None:
        try:
            records = json.loads(body)[self.dialect.records_key]
        except (ValueError, TypeError, KeyError):
            return None
        return len(records) if isinstance(records, list) else None


def read_landed_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read all responses landed at `location`. Failed pages have a null `record_count`."""
    paths = [f"{location}/{wave}" for wave in Folder(spark, location).children("wave=")]
    return (
        spark.read.schema(_LANDED).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], _LANDED)
    )


class IncompleteDownloadError(RuntimeError):
    """Raised when some pages could not be fetched. A rerun retries them and skips successful pages."""


def fetch_pages(
    downloads_df: DataFrame,
    service: PagedService,
    location: str,
    max_records: int | None = None,
) -> DataFrame:
    """Run `land_pages`, then raise `IncompleteDownloadError` if any requested page is still missing."""
    landed_df = land_pages(downloads_df, service, location, max_records)
    require_complete_downloads({service.dialect.source: get_download_states(landed_df)})
    return landed_df


def get_download_states(landed_df: DataFrame) -> DataFrame:
    """Return `records`, `open_pages`, `first_open_offset` and `is_complete` for each download.

    Pages after the first empty page are ignored. A page is open if every attempt to fetch it failed.
    A download is complete once it has reached an empty page and has no open pages.
    """
    offsets_df = landed_df.groupBy("download_id", "page_offset").agg(
        F.max("record_count").alias("size")
    )
    end_offsets_df = (
        offsets_df.where("size = 0")
        .groupBy("download_id")
        .agg(F.min("page_offset").alias("end_offset"))
    )
    return (
        lookup_join(offsets_df, end_offsets_df, ["download_id"])
        .where("end_offset IS NULL OR page_offset <= end_offset")
        .groupBy("download_id")
        .agg(
            expr("coalesce(sum(size), 0) AS records"),
            expr("count_if(size IS NULL) AS open_pages"),
            expr("min(page_offset) FILTER (WHERE size IS NULL) AS first_open_offset"),
            expr(
                "bool_and(size IS NOT NULL AND end_offset IS NOT NULL) AS is_complete"
            ),
        )
    )


def require_complete_downloads(states_by_source: Mapping[str, DataFrame]) -> None:
    """Raise `IncompleteDownloadError` if any source's `get_download_states` result has open pages.

    The message lists the first `_NAMED_GAPS` affected downloads per source.
    """
    errors = [
        f"{source} download {state.download_id} has {state.records} records and lacks "
        f"{state.open_pages} pages from offset {state.first_open_offset}"
        for source, states_df in states_by_source.items()
        for state in states_df.where("open_pages > 0")
        .orderBy("download_id")
        .take(_NAMED_GAPS)
    ]
    if errors:
        raise IncompleteDownloadError("; ".join(errors))


def land_pages(
    downloads_df: DataFrame,
    service: PagedService,
    location: str,
    max_records: int | None = None,
) -> DataFrame:
    """Fetch the available pages from each download's `url` into `location` and return all landed pages.

    A valid page is written once and never refetched. A page that exhausts its retries is recorded as
    failed, does not end the download, and is retried by the next run. A download pauses once it has
    `max_records` records, or when a full span of consecutive pages has failed.
    """
    spark = downloads_df.sparkSession
    first_wave = next(
        wave for wave in count() if not is_published(spark, f"{location}/wave={wave}")
    )
    wave, spans_per_wave = first_wave, service.connections * SPANS_PER_TASK
    while True:
        landed_df = read_landed_pages(spark, location)
        progress_df = lookup_join(
            downloads_df,
            _get_download_progress(landed_df, service.page_size),
            ["download_id"],
        )
        spans_df = _plan_next_page_ranges(
            progress_df, service.page_size, max_records, spans_per_wave
        )
        if wave == first_wave:
            spans_df = spans_df.unionByName(
                _get_failed_page_ranges(landed_df, progress_df)
            )
        spans_df = materialize(spans_df, "spans")
        num_buckets = -(-spans_df.count() // spans_per_wave)
        if not num_buckets:
            return landed_df
        for bucket in range(num_buckets):
            # Commit a download's spans in the same wave so an interruption leaves no gaps between its pages.
            bucket_df = spans_df.where(
                pmod(xxhash64("download_id"), lit(num_buckets)) == bucket
            )
            responses_df = bucket_df.repartition(service.connections).mapInPandas(
                service.walk_spans, _ANSWER
            )
            page_id = monotonically_increasing_id() + (wave << 48)
            write_parquet(
                responses_df.select(page_id.alias("page_id"), "*"),
                f"{location}/wave={wave}",
            )
            wave += 1


def _get_download_progress(landed_df: DataFrame, page_size: int) -> DataFrame:
    return landed_df.groupBy("download_id").agg(
        expr("min(page_offset) FILTER (WHERE record_count = 0) AS end_offset"),
        expr(
            f"max(page_offset) FILTER (WHERE record_count > 0) + {page_size} AS good_until"
        ),
        expr(f"max(page_offset) + {page_size} AS asked_until"),
        expr("sum(record_count) AS records"),
    )


def _plan_next_page_ranges(
    progress_df: DataFrame, page_size: int, max_records: int | None, max_spans: int
) -> DataFrame:
    """Plan up to `max_spans` spans after the last requested page of each unfinished download."""
    span_size = PAGES_PER_SPAN * page_size
    fetch_size = least(
        greatest(col("asked_until") * _GROWTH, lit(span_size)),
        lit(max_spans * span_size),
    )
    if max_records is not None:
        fetch_size = least(fetch_size, max_records - col("records"))
    return (
        progress_df.fillna(0, ["good_until", "asked_until", "records"])
        .where(f"end_offset IS NULL AND asked_until - good_until < {span_size}")
        .where(fetch_size > 0)
        .withColumn("wave_stop", col("asked_until") + fetch_size)
        .withColumn(
            "start", expr(f"explode(sequence(asked_until, wave_stop - 1, {span_size}))")
        )
        .selectExpr(
            "download_id",
            "url",
            "start",
            f"least(start + {span_size}, wave_stop) AS stop",
        )
    )


def _get_failed_page_ranges(landed_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Return a single-page span for each offset before its download's end where every attempt failed."""
    offsets_df = landed_df.groupBy("download_id", "page_offset").agg(
        F.count("record_count").alias("good")
    )
    return (
        lookup_join(offsets_df.where("good = 0"), progress_df, ["download_id"], "inner")
        .where("end_offset IS NULL OR page_offset < end_offset")
        .selectExpr(
            "download_id", "url", "page_offset AS start", "page_offset + 1 AS stop"
        )
    )
