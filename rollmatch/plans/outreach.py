"""District and voting history reports for linked contacts, built from the voter registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    count,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    size,
    upper,
)

from rollmatch.functions.text import SPACE, name_key
from rollmatch.operators.columns import filter_by_counties
from rollmatch.operators.joins import (
    semi_join,
    lookup_join,
    prefilter_by_keys,
    disable_broadcast,
)
from rollmatch.plans.linking import primary_matches
from rollmatch.plans.registry import select_current_records, deduplicate_stored_registry
from rollmatch.plans.runs import JobResult, report_job_result
from rollmatch.plans.upkeep import apply_confident_matches
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import write_parquet

PROFILE_COLUMNS = (
    "sboeid",
    "status",
    "enrollment",
    "countycode",
    "ed",
    "ld",
    "cd",
    "sd",
    "ad",
)

# Each voting history entry starts with a year or date, followed by a two-letter election type.
_HISTORY_ENTRY = rf"(?:^|;){SPACE}*+([0-9]{{4}})(?:[0-9]{{4}})? ([A-Z]{{2}})"


def elections(history_col: str = "voterhistory") -> Column:
    """Parse a voting history into distinct (election_year, election_kind) structs, skipping malformed entries.

    "20241105 GE(P)" and "2024 General Election(A)" parse to the same election.
    """
    text = upper(coalesce(history_col, lit("")))
    years, kinds = (
        regexp_extract_all(text, lit(_HISTORY_ENTRY), group) for group in (1, 2)
    )
    entries = arrays_zip(years, kinds).cast(
        "array<struct<election_year: int, election_kind: string>>"
    )
    return array_distinct(entries)


def export_voter_profiles(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None,
    target: str,
    rules: LinkRules = DEFAULT_RULES,
) -> JobResult:
    """Export one outreach profile per contact-voter pair linked by a recorded ID or a confident match.

    `PROFILE_COLUMNS` and the voting history come from the voter's current record, in any county.
    Writes Parquet to `<target>/profiles` and a CSV copy to `<target>/profiles_export`.
    """
    links = _get_contact_voter_links(contacts, voters, nicknames, rules)
    candidate_voters = prefilter_by_keys(
        voters.withColumn("voter_key", name_key("sboeid")), links, ["voter_key"]
    )
    linked_voters = semi_join(candidate_voters, disable_broadcast(links), ["voter_key"])
    records = select_current_records(linked_voters).withColumn("elections", elections())

    def count_votes(election_kind: str) -> Column:
        return size(
            F.filter("elections.election_kind", lambda kind: kind == election_kind)
        )

    profiles = records.select(
        "voter_key",
        *PROFILE_COLUMNS,
        count_votes("GE").alias("general_votes"),
        count_votes("PR").alias("primary_votes"),
        array_max("elections.election_year").alias("last_vote_year"),
    )
    joined = lookup_join(
        links, disable_broadcast(profiles), ["voter_key"], "inner"
    ).drop("voter_key")
    stored = write_parquet(joined, f"{target}/profiles")
    write_csv(stored, f"{target}/profiles_export")
    return report_job_result("export_voter_profiles", stored, profiles=stored.count())


def compute_turnout_by_district(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute turnout per assembly district and election, for all voters and for linked voters.

    A voter is included if their current record is in a served county, regardless of status.
    """
    linked = _get_contact_voter_links(contacts, voters, nicknames, rules).selectExpr(
        "voter_key", "true AS is_linked"
    )
    served_voters = filter_by_counties(
        deduplicate_stored_registry(voters), rules.counties
    )
    records = served_voters.select(
        "ad", name_key("sboeid").alias("voter_key"), elections().alias("elections")
    )
    # Append a null sentinel election to every voter so the same aggregation also yields district totals.
    vote_counts = materialize(
        lookup_join(records, linked.distinct(), ["voter_key"])
        .select(
            "ad",
            "is_linked",
            explode(array_append("elections", None)).alias("election"),
        )
        .groupBy("ad", "election.election_year", "election.election_kind")
        .agg(count("*").alias("voted_count"), count("is_linked").alias("linked_voted")),
        "turnout",
    )
    district_totals = vote_counts.filter(isnull("election_year")).selectExpr(
        "ad", "voted_count AS voter_count", "linked_voted AS linked_count"
    )
    return lookup_join(
        vote_counts.dropna(subset="election_year"), district_totals, ["ad"]
    ).selectExpr(
        *("ad", "election_year", "election_kind"),
        *("voter_count", "voted_count", "linked_count", "linked_voted"),
        "voted_count / voter_count AS turnout",
        "try_divide(linked_voted, linked_count) AS linked_turnout",
    )


def _get_contact_voter_links(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None,
    rules: LinkRules,
) -> DataFrame:
    """Return distinct (`contact_id`, `voter_key`) pairs from recorded IDs and confident matches."""
    updated_contacts = apply_confident_matches(
        contacts, primary_matches(contacts, voters, nicknames, rules)
    )
    links = updated_contacts.select(
        "contact_id", name_key("contact_boe_id").alias("voter_key")
    )
    return materialize(links.dropna().distinct(), "named-voters")
