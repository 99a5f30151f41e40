"""Reports for reviewing and acting on contact-to-voter matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    expr,
    isnull,
    least,
    lit,
    sha2,
    sort_array,
    upper,
    when,
)

from rollmatch.functions.text import trim_and_upper, name_key, upper_or_null
from rollmatch.operators.columns import known_contacts
from rollmatch.operators.joins import (
    semi_join,
    lookup_join,
    prefilter_by_keys,
    tiled_join,
)
from rollmatch.operators.labelling import is_ambiguous, party_label
from rollmatch.operators.nicknames import first_name_key
from rollmatch.operators.ordering import top_per_key
from rollmatch.operators.scoring import with_nickname_signal, with_surname_signal
from rollmatch.plans.registry import select_current_records
from rollmatch.rules import (
    CONFIDENT_MATCHES,
    DEFAULT_RULES,
    MAIN_ENROLLMENTS,
    MINOR_PARTY,
    PARTY_LABELS,
    LinkRules,
)
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.scratch import materialize

SAMPLES_PER_MATCH_TYPE = 50


def find_ambiguous_contacts(
    matches: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Return contacts with multiple rows tied for the best match, along with the tied voter IDs."""
    group_keys = ["contact_id", "match_strength"]
    return (
        matches.filter(is_ambiguous(rules))
        .groupBy(*group_keys, "voter_boe_id")
        .agg(
            count("*").alias("records"),
            F.min("party_enrollment").alias("first_party"),
            F.max("party_enrollment").alias("last_party"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("tied_rows"),
            sort_array(collect_list("voter_boe_id")).alias("voter_boe_ids"),
            expr("count(voter_boe_id) = 1 AS single_voter"),
            expr("min(first_party) IS DISTINCT FROM max(last_party) AS parties_differ"),
        )
    )


def count_matches_by_zip(primary_matches: DataFrame) -> DataFrame:
    """Count linked contacts by ZIP, match type and outcome, with each group's share of its ZIP."""
    match_counts = primary_matches.groupBy(
        "contact_zip5", "match_type", "registration_outcome"
    ).agg(
        count("*").alias("contact_count"), avg("match_strength").alias("mean_strength")
    )
    # Window partitions stay small: one row per match type and outcome, regardless of ZIP size.
    zip_total = F.sum("contact_count").over(Window.partitionBy("contact_zip5"))
    return match_counts.withColumn("zip_contacts", zip_total).withColumn(
        "zip_share", col("contact_count") / col("zip_contacts")
    )


def find_voters_with_multiple_contacts(
    contacts: DataFrame, voters: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return registered voters linked to multiple contacts by a recorded ID or a confident match."""

    def select_links(df: DataFrame, voter_id_col: str, is_recorded: bool) -> DataFrame:
        voter_key = name_key(voter_id_col).alias("voter_boe_id")
        return df.select(
            voter_key, "contact_id", lit(is_recorded).alias("is_noted")
        ).dropna()

    confident_matches = matches.filter(col("match_type").isin(*CONFIDENT_MATCHES))
    links = select_links(contacts, "contact_boe_id", True).union(
        select_links(confident_matches, "voter_boe_id", False)
    )
    registry_ids = voters.select(name_key("sboeid").alias("voter_boe_id"))
    return (
        semi_join(links, registry_ids, ["voter_boe_id"])
        .groupBy("voter_boe_id", "contact_id")
        .agg(
            expr("bool_or(is_noted) AS noted"), expr("bool_or(NOT is_noted) AS linked")
        )
        .groupBy("voter_boe_id")
        .agg(
            sort_array(collect_list("contact_id")).alias("contact_ids"),
            count("*").alias("contact_count"),
            count_if("noted").alias("noted_count"),
            count_if("linked").alias("linked_count"),
        )
        .filter("contact_count > 1")
    )


def export_review_sample(
    matches: DataFrame, location: str, draws: int = SAMPLES_PER_MATCH_TYPE
) -> DataFrame:
    """Write a stratified sample of up to `draws` primary matches per match type to CSV for review.

    Rows are ranked by a hash of the contact ID, so the sample is deterministic. `sample_weight`
    is the number of contacts that each sampled row represents.
    """
    matches = materialize(matches, "primary-matches")
    id_hash = sha2(col("contact_id").cast("string"), 256)
    strata = matches.groupBy("match_type").agg(count("*").alias("stratum_size"))
    sample = lookup_join(
        top_per_key(matches, ["match_type"], [id_hash], draws, "draw_no"),
        strata,
        ["match_type"],
    )
    weight = col("stratum_size") / least("stratum_size", lit(draws))
    weighted_sample = materialize(sample.withColumn("sample_weight", weight), "sample")
    write_csv(weighted_sample.orderBy("match_type", "draw_no"), location)
    return weighted_sample


def verify_recorded_voter_ids(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a `verdict` on whether each recorded voter ID exists, matches the name and is still active."""
    link_keys = ["contact_id", "contact_boe_id"]
    comparison_keys = ["voter_key", "contact_first_key", "contact_last_name"]
    recorded_ids = known_contacts(contacts).select(
        *link_keys,
        trim_and_upper("contact_boe_id").alias("voter_key"),
        first_name_key("contact_first_name").alias("contact_first_key"),
        upper_or_null("contact_last_name").alias("contact_last_name"),
    )
    registry = voters.select(
        trim_and_upper("sboeid").alias("voter_key"),
        first_name_key("firstname").alias("voter_first_key"),
        upper_or_null("lastname").alias("voter_last"),
        equal_null("status", lit("P")).alias("is_purged"),
    )
    records = materialize(
        semi_join(registry, recorded_ids, ["voter_key"])
        .groupBy(registry.columns)
        .count(),
        "records",
    )
    record_counts = records.groupBy("voter_key").agg(
        F.sum("count").alias("record_count")
    )

    pairs = tiled_join(
        recorded_ids.select(comparison_keys).distinct(), records, ["voter_key"]
    )
    name_matches = (
        with_nickname_signal(with_surname_signal(pairs, rules), nicknames)
        .withColumn("fits", least("nickname_match", "fuzzy_last_name_match") == 1)
        .groupBy(comparison_keys)
        .agg(
            expr("bool_or(fits) AS fits"),
            expr("bool_or(fits AND NOT is_purged) AS is_live"),
        )
    )
    verdict = (
        when(isnull(F.max("record_count")), "id_not_found")
        .when(bool_or("is_live"), "confirmed")
        .when(bool_or("fits"), "purged")
        .otherwise("name_conflict")
    )
    return (
        lookup_join(
            lookup_join(recorded_ids, record_counts, ["voter_key"]),
            name_matches,
            comparison_keys,
        )
        .groupBy(link_keys)
        .agg(
            expr("coalesce(max(record_count), 0) AS record_count"),
            verdict.alias("verdict"),
        )
    )


def detect_stale_statuses(contacts: DataFrame, voters: DataFrame) -> DataFrame:
    """Return known contacts whose recorded registration status differs from the voter's current party.

    Linking skips known contacts, so their party changes would otherwise go undetected. IDs and
    statuses are trimmed and uppercased before comparison. Non-party statuses (such as blank or
    "Unsure") and voters without an enrollment are never flagged. "Other" matches any minor party.
    """
    status = trim_and_upper("noted_status")
    enrollment = name_key("enrollment")
    recorded = contacts.select(
        "contact_id",
        name_key("contact_boe_id").alias("sboeid"),
        col("contact_registration_status").alias("noted_status"),
    )
    parties = [label.upper() for label in (*PARTY_LABELS.values(), MINOR_PARTY)]
    recorded = recorded.dropna().filter(status.isin(parties))
    candidate_voters = prefilter_by_keys(
        voters.withColumn("sboeid", name_key("sboeid")), recorded, ["sboeid"]
    )
    current = (
        select_current_records(candidate_voters)
        .filter(enrollment.isNotNull())
        .select(
            "sboeid",
            party_label(enrollment).alias("current_status"),
            equal_null("status", lit("P")).alias("is_purged"),
            (~enrollment.isin(*MAIN_ENROLLMENTS)).alias("is_minor"),
        )
    )
    status_matches = (status == upper("current_status")) | (
        (status == MINOR_PARTY.upper()) & col("is_minor")
    )
    return (
        lookup_join(recorded.distinct(), current, ["sboeid"], "inner")
        .filter(~status_matches)
        .drop("is_minor")
    )
