"""Parse landed responses from the paginated contact and sign-up APIs and extract their records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    posexplode,
)

from rollmatch.functions.json_values import (
    extract_json_array,
    first_label,
    integer_or_null,
    list_length,
)
from rollmatch.operators.columns import evaluate_once
from rollmatch.schemas import build_string_schema
from rollmatch.sources.tables import repartition_for_parallelism

PAGE_SIZE = 100


@dataclass(frozen=True)
class ApiDialect:
    """An API's pagination parameters and the response key that holds its records."""

    source: str
    records_key: str
    limit_parameter: str
    offset_parameter: str


CONTACT_DIALECT = ApiDialect("contacts", "data", "_limit", "_offset")
SIGNUP_DIALECT = ApiDialect("signups", "list", "limit", "offset")

# Schema of a nested contact record, followed by the source field of each contact column.
_CONTACT_RECORD = (
    "id variant, first_name string, last_name string, phone_number string, email string, "
    "address struct<address1 string, address2 string, city string, state string, zip_code string>, "
    "custom_user_properties struct<`registration-status` variant, `boe-state-file-id` variant>"
)
_CONTACT_PATHS = {
    "contact_first_name": "first_name",
    "contact_last_name": "last_name",
    "contact_phone_number": "phone_number",
    "contact_email": "email",
    "contact_address1": "address.address1",
    "contact_address2": "address.address2",
    "contact_city": "address.city",
    "contact_state": "address.state",
    "contact_zip5": "address.zip_code",
}
_CONTACT_PROPERTIES = {
    "contact_registration_status": "registration-status",
    "contact_boe_id": "boe-state-file-id",
}

# Maps each sign-up column to its JSON key in a flat record.
SIGNUP_KEYS = {
    "signup_first_name": "first_name",
    "signup_last_name": "last_name",
    "signup_phone_number": "can2_phone",
    "signup_email": "email",
    "signup_address": "can2_user_address",
    "signup_city": "can2_user_city",
    "signup_county": "can2_county",
    "signup_state": "can2_state_abbreviated",
    "signup_zip_code": "zip_code",
}


def parse_pages(pages: DataFrame, dialect: ApiDialect) -> DataFrame:
    """Add `records`, an array of JSON strings, and `record_count`. Both are null for invalid pages.

    A page is valid if its body is a complete JSON object with an array of records. The HTTP status
    is ignored, since the APIs also return errors with status 200.
    """
    parsed_df = evaluate_once(
        repartition_for_parallelism(pages),
        "records",
        extract_json_array("response_body", dialect.records_key),
    )
    return parsed_df.withColumn("record_count", array_size("records"))


def bad_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages that have no records array, with only their original columns."""
    return parsed_df.filter(isnull("record_count")).drop("records", "record_count")


def _explode_records(parsed_df: DataFrame, schema: str) -> DataFrame:
    """Return one row per record, parsing each separately so a malformed record cannot affect others."""
    exploded_df = parsed_df.select(
        "*", posexplode("records").alias("record_no", "record_text")
    )
    records_df = evaluate_once(exploded_df, "record", from_json("record_text", schema))
    return records_df.drop(
        "response_body", "http_status", "records", "record_count", "record_text"
    )


def extract_contact_records(parsed_df: DataFrame) -> DataFrame:
    """Flatten the nested contact records in parsed pages, keeping the page metadata."""
    columns = {"contact_id": integer_or_null(col("record.id"))}
    columns |= {name: col(f"record.{path}") for name, path in _CONTACT_PATHS.items()}
    columns |= {
        name: first_label(col(f"record.custom_user_properties.`{key}`"))
        for name, key in _CONTACT_PROPERTIES.items()
    }
    return (
        _explode_records(parsed_df, _CONTACT_RECORD).withColumns(columns).drop("record")
    )


def extract_signup_records(parsed_df: DataFrame) -> DataFrame:
    """Extract the sign-up records from parsed pages, keeping the page metadata."""
    columns = {name: col(f"record.{key}") for name, key in SIGNUP_KEYS.items()}
    return (
        _explode_records(parsed_df, build_string_schema(SIGNUP_KEYS.values()))
        .withColumns(columns)
        .drop("record")
    )


def extract_custom_properties(parsed_df: DataFrame) -> DataFrame:
    """Return one row per contact record and non-null custom property, with the value's first label."""
    records_df = _explode_records(
        parsed_df, "id variant, custom_user_properties map<string, variant>"
    )
    value = col("value")
    return (
        records_df.select(
            "page_id",
            "record_no",
            integer_or_null(col("record.id")).alias("contact_id"),
            explode("record.custom_user_properties").alias("property_name", "value"),
        )
        .filter(isnotnull(value) & ~is_variant_null(value))
        .select(
            "page_id",
            "record_no",
            "property_name",
            "contact_id",
            isnotnull(list_length(value)).alias("is_list"),
            coalesce(list_length(value), lit(1)).alias("item_count"),
            first_label(value).alias("label"),
        )
    )
