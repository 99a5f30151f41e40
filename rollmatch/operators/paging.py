"""Select the valid pages of a download, excluding failed, duplicate and past-the-end pages.

Selection runs on one narrow metadata row per page. Page bodies are only joined on their unique
`page_id`, so a single large download does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by

from rollmatch.operators.joins import lookup_join
from rollmatch.operators.ordering import with_exclusive_prefix_sum

PAGE_ORDER = ("download_id", "page_offset")


def counting_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest valid page for each download and offset, with the download's `end_offset`.

    A download ends at its first empty page; `end_offset` is null if it has no empty page yet.
    """
    latest_pages = (
        parsed.filter(isnotnull("record_count"))
        .groupBy(*PAGE_ORDER)
        .agg(
            F.max("page_id").alias("page_id"),
            max_by("record_count", "page_id").alias("record_count"),
        )
    )
    end_offsets = (
        latest_pages.filter("record_count = 0")
        .groupBy("download_id")
        .agg(F.min("page_offset").alias("end_offset"))
    )
    return lookup_join(latest_pages, end_offsets, ["download_id"])


def pages_before_end(parsed: DataFrame) -> DataFrame:
    """Return the latest valid pages that precede their download's end offset, if it has one."""
    before_end = counting_pages(parsed).filter(
        "end_offset IS NULL OR page_offset < end_offset"
    )
    return before_end.drop("end_offset")


def with_first_index(pages: DataFrame) -> DataFrame:
    """Add `first_index`: the cumulative record count of all preceding pages across downloads."""
    return with_exclusive_prefix_sum(pages, PAGE_ORDER, "record_count", "first_index")


def limit_pages_by_records(pages: DataFrame, max_records: int) -> DataFrame:
    """Keep the pages that start within the first `max_records` records of their download.

    Pages are never truncated, so the last one can exceed the limit. Adds `first_position`, the
    number of records on the download's preceding pages.
    """
    indexed = with_first_index(pages)
    download_starts = indexed.groupBy("download_id").agg(
        F.min("first_index").alias("download_start")
    )
    return (
        lookup_join(indexed, download_starts, ["download_id"])
        .withColumn("first_position", col("first_index") - col("download_start"))
        .filter(col("first_position") < max_records)
        .drop("first_index", "download_start")
    )


def join_page_bodies(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Join the selected `pages` to their parsed bodies, keeping the columns of both.

    Bodies compress so well that Spark would mistake them for the small side without the join hint.
    """
    return parsed.join(
        pages.drop(*PAGE_ORDER, "record_count").hint("shuffle_hash"), "page_id"
    )
