"""Building and maintaining the stored voter registry."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    equal_null,
    expr,
    lit,
    pmod,
)

from rollmatch.functions.address import clean_street, clean_unit, zip_key
from rollmatch.functions.rows import ascending, count_non_null
from rollmatch.functions.text import empty_to_null, null_to_empty, upper_or_null
from rollmatch.operators.columns import filter_by_counties
from rollmatch.operators.joins import lookup_join, with_bloom_flag
from rollmatch.operators.ordering import first_per_key, with_row_number
from rollmatch.plans.runs import JobResult, report_job_result
from rollmatch.rules import SERVICE_COUNTIES
from rollmatch.schemas import (
    CLEANED_ADDRESS,
    PAIR_VOTER_SOURCES,
    REGISTRY_COLUMNS,
    TABLE_SCHEMAS,
)
from rollmatch.session import run_concurrently
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import (
    read_parquet,
    create_small_dataframe,
    repartition_for_parallelism,
    write_parquet,
)

# Version ordering for a voter's ingested lines: the line with the highest values is current.
LINE_VERSION = ("issued_at", "line_id")

# Number of hash buckets in a ZIP-partitioned registry. Changing it requires rewriting existing registries.
ZIP_BUCKETS = 64

# A change in any of these columns can affect a voter's matches.
MATCHED_COLUMNS = (
    "lastname",
    "firstname",
    "raddnumber",
    "rstreetname",
    "rapartment",
    "rzip5",
    "countycode",
)


def store_by_zip(
    voters: DataFrame, location: str, counties: Iterable[str] = SERVICE_COUNTIES
) -> DataFrame:
    """Write the columns needed to link voters in `counties`, partitioned by `zip_bucket`.

    Batch and streaming runs both accept the output as their registry, and it supports partition
    pruning via `prune_registry_partitions`.
    """
    served_voters = filter_by_counties(voters, counties)
    bucketed_voters = served_voters.select(
        "countycode", *PAIR_VOTER_SOURCES.values(), _zip_bucket("rzip5")
    )
    return write_parquet(bucketed_voters, location, partition_by=["zip_bucket"])


def prune_registry_partitions(registry: DataFrame, contacts: DataFrame) -> DataFrame:
    """Filter a ZIP-partitioned registry to the partitions that may contain candidates for `contacts`."""
    buckets = contacts.select(_zip_bucket("contact_zip5")).distinct().collect()
    return registry.filter(col("zip_bucket").isin([row.zip_bucket for row in buckets]))


def _zip_bucket(zip_code: str) -> Column:
    return pmod(F.hash(null_to_empty(zip_key(zip_code))), lit(ZIP_BUCKETS)).alias(
        "zip_bucket"
    )


def restrict_registry(
    spark: SparkSession, location: str, counties: Iterable[str] = SERVICE_COUNTIES
) -> JobResult:
    """Overwrite the registry at `location`, keeping only `counties`. Idempotent and safe to interrupt."""
    registry = read_parquet(spark, location)
    rows_before = registry.count()
    filtered = write_parquet(filter_by_counties(registry, counties), location)
    return report_job_result(
        "restrict_registry",
        filtered,
        rows_before=rows_before,
        rows_after=filtered.count(),
    )


def standardize_voter_records(voters: DataFrame) -> DataFrame:
    """Project each registry row to its ID, county and the normalized fields used for linking."""
    return repartition_for_parallelism(voters).select(
        "sboeid",
        empty_to_null("countycode").alias("countycode"),
        upper_or_null("firstname").alias("voter_first"),
        upper_or_null("lastname").alias("voter_last"),
        zip_key("rzip5").alias("voter_zip"),
        upper_or_null("raddnumber").alias("voter_house_number"),
        clean_street(empty_to_null("rstreetname")).alias("voter_street_name_clean"),
        clean_unit(empty_to_null("rapartment")).alias("voter_apt_num_clean"),
    )


def store_standardized(voters: DataFrame, location: str) -> DataFrame:
    """Write the distinct `standardize_voter_records` rows with their counts, partitioned by county."""
    standardized = standardize_voter_records(voters)
    records_with_counts = standardized.groupBy(standardized.columns).agg(
        count("*").alias("record_count")
    )
    return write_parquet(records_with_counts, location, partition_by=["countycode"])


def read_standardized(spark: SparkSession, location: str) -> DataFrame:
    """Read the output of `store_standardized` as a registry for linking, with nulls for missing columns."""
    schema = standardize_voter_records(
        create_small_dataframe(spark, [], TABLE_SCHEMAS["voters"])
    ).schema
    detail_columns = (
        (col(name) if name in schema.names else lit(None).cast("string")).alias(source)
        for name, source in PAIR_VOTER_SOURCES.items()
        if source != "sboeid"
    )
    address = expr(
        "struct(voter_street_name_clean AS street, voter_apt_num_clean AS unit)"
    )
    stored = read_parquet(spark, location, schema)
    return stored.select(
        "sboeid", "countycode", *detail_columns, address.alias(CLEANED_ADDRESS)
    )


def select_current_records(voters: DataFrame) -> DataFrame:
    """Keep one full row per voter ID, preferring non-purged, then most recent, then most complete."""
    sort_order = [
        equal_null("status", lit("P")),
        desc_nulls_last("regdate"),
        count_non_null(REGISTRY_COLUMNS).desc(),
        *ascending(REGISTRY_COLUMNS),
    ]
    return first_per_key(voters, ["sboeid"], sort_order)


def deduplicate_stored_registry(voters: DataFrame) -> DataFrame:
    """Deduplicate a stored registry with `select_current_records`.

    Scans the registry three times, but a Bloom filter keeps most rows with a unique ID out of the shuffle.
    """
    duplicate_ids = materialize(
        voters.groupBy("sboeid").count().filter("count > 1"), "repeated-ids"
    )
    flagged = with_bloom_flag(voters, duplicate_ids, ["sboeid"], "_may_repeat")
    deduplicated = select_current_records(flagged.filter("_may_repeat"))
    return deduplicated.unionByName(flagged.filter("NOT _may_repeat")).drop(
        "_may_repeat"
    )


def store_current_records(voters: DataFrame, location: str) -> DataFrame:
    """Write each voter's current record with the voter's row count before deduplication."""
    duplicate_ids = voters.groupBy("sboeid").count().filter("count > 1")
    records_with_counts = lookup_join(
        deduplicate_stored_registry(voters), duplicate_ids, ["sboeid"]
    )
    return write_parquet(
        records_with_counts.selectExpr(
            *REGISTRY_COLUMNS, "coalesce(count, 1) AS record_count"
        ),
        location,
    )
