"""Queries that apply address and ZIP normalization to user-entered values."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.functions.address import (
    clean_zip,
    house_number,
    in_area,
    street_name,
    zip_key,
)
from rollmatch.plans import profiles
from rollmatch.sources.tables import read_table, read_tables


def split_contact_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each contact's address line into a house number and street name."""
    return read_table(spark, data_dir, "contacts").select(
        "contact_id",
        "contact_address1",
        house_number("contact_address1").alias("contact_house_num"),
        street_name("contact_address1").alias("contact_street_name"),
    )


def normalize_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct contact and voter street name with its normalized form."""
    return profiles.profile_street_spellings(
        *read_tables(spark, data_dir, "contacts", "voters")
    )


def normalize_unit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct contact and voter apartment value with its normalized unit code."""
    return profiles.profile_unit_spellings(
        *read_tables(spark, data_dir, "contacts", "voters")
    )


def check_zip_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's ZIP blocking key, cleaned ZIP and service area flag."""
    zips = read_table(spark, data_dir, "contacts").select(
        "contact_id",
        "contact_zip5",
        zip_key("contact_zip5").alias("zip_key"),
        clean_zip("contact_zip5").alias("zip_clean"),
    )
    return zips.withColumn("in_area", in_area("zip_clean"))
