"""Linking the flat sign-up list to the voter registry and reconciling it with contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from rollmatch.functions.text import email_key, name_key
from rollmatch.operators.columns import union_all
from rollmatch.plans.linking import primary_matches
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.sources.scratch import materialize

# Columns used to deduplicate sign-ups, mapped to the equivalent contact columns.
SIGNUP_TO_CONTACT_COLUMNS = {
    "signup_first_name": "contact_first_name",
    "signup_last_name": "contact_last_name",
    "signup_phone_number": "contact_phone_number",
    "signup_email": "contact_email",
    "signup_address": "contact_address1",
    "signup_zip_code": "contact_zip5",
}


def link_signups(
    signups: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None = None,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each distinct sign-up with its primary match, or with nulls if it has no candidate."""
    distinct_signups = signups.groupBy(*SIGNUP_TO_CONTACT_COLUMNS).agg(
        count("*").alias("signup_rows")
    )
    signups_with_ids = materialize(
        distinct_signups.withColumn("contact_id", monotonically_increasing_id()),
        "people",
    )
    null_columns = dict.fromkeys(
        ["contact_address2", "contact_boe_id"], lit(None).cast("string")
    )
    contacts = signups_with_ids.withColumnsRenamed(
        SIGNUP_TO_CONTACT_COLUMNS
    ).withColumns(null_columns)
    matches = primary_matches(contacts, voters, nicknames, rules).select(
        "contact_id",
        "best_rows",
        "voter_boe_id",
        "match_strength",
        "match_type",
        "registration_outcome",
    )
    return (
        signups_with_ids.join(matches, "contact_id", "left")
        .drop("contact_id")
        .fillna(0, "best_rows")
    )


def reconcile_by_email(contacts: DataFrame, signups: DataFrame) -> DataFrame:
    """For each email, report which sources contain it, its count in each, and whether any surname matches."""
    contact_emails = contacts.select(
        email_key("contact_email").alias("email_key"),
        name_key("contact_last_name").alias("surname"),
        "contact_id",
        "contact_boe_id",
    )
    signup_emails = signups.select(
        email_key("signup_email").alias("email_key"),
        name_key("signup_last_name").alias("surname"),
    )
    all_emails = union_all([contact_emails, signup_emails]).dropna(subset="email_key")
    email_stats = all_emails.groupBy("email_key").agg(
        count_distinct("contact_id").alias("contact_count"),
        expr("count_if(contact_id IS NULL) AS signup_rows"),
        F.min("contact_id").alias("lowest_contact_id"),
        expr("count(contact_boe_id) > 0 AS has_voter_id"),
    )
    surname_matches = (
        all_emails.dropna(subset="surname")
        .groupBy("email_key", "surname")
        .agg(expr("count(contact_id) NOT IN (0, count(*)) AS surname_agrees"))
        .filter("surname_agrees")
        .drop("surname")
        .distinct()
    )
    presence = (
        when(col("signup_rows") == 0, "contacts_only")
        .when(col("contact_count") == 0, "signups_only")
        .otherwise("both")
    )
    return (
        email_stats.join(surname_matches, "email_key", "left")
        .fillna(False, "surname_agrees")
        .select(
            "email_key",
            presence.alias("presence"),
            *email_stats.columns[1:],
            "surname_agrees"
        )
    )
