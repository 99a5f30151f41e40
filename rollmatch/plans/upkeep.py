"""Incremental updates to stored contacts and matches from new matches and voter file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from rollmatch.functions.rows import all_of
from rollmatch.operators.blocking import (
    BLOCK,
    contact_blocks,
    prepare_contact_side,
    voter_blocks,
    prepare_voter_side,
)
from rollmatch.operators.columns import union_all, unknown_contacts
from rollmatch.operators.joins import semi_join, lookup_join, disable_broadcast
from rollmatch.operators.upsert import split_by_updates
from rollmatch.plans.linking import find_all_matches, store_matches
from rollmatch.plans.registry import LINE_VERSION, with_delivery
from rollmatch.plans.runs import JobResult, StagedRun, report_job_result
from rollmatch.rules import CONFIDENT_MATCHES, DEFAULT_RULES, LinkRules
from rollmatch.schemas import MATCH_COLUMNS, PAIR_VOTER_SOURCES
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import (
    read_input,
    read_nicknames,
    read_parquet,
    write_parquet,
)
from rollmatch.sources.voter_file import delivered_records

# Columns compared to detect a change in a contact's primary match.
MATCH_STATE = ("voter_boe_id", "match_strength", "match_type", "registration_outcome")

# Voter columns needed for relinking: those used for linking and those that determine merge precedence.
_RELINKED_COLUMNS = {
    "countycode",
    *PAIR_VOTER_SOURCES.values(),
    *LINE_VERSION,
    "origin",
}


def apply_confident_matches(contacts: DataFrame, matches: DataFrame) -> DataFrame:
    """Fill in the voter id and registration status of contacts with a unique, confident match.

    An existing voter id is never overwritten, even if it is an empty string. `was_filled` flags
    the rows whose id came from a match.
    """
    if "was_filled" not in contacts.columns:
        contacts = contacts.withColumn("was_filled", lit(False))
    confident_matches = matches.filter(
        col("match_type").isin(*CONFIDENT_MATCHES) & (col("best_rows") == 1)
    )
    match_lookup = confident_matches.select(
        "contact_id", "voter_boe_id", "registration_outcome"
    )

    should_fill = isnull("contact_boe_id") & isnotnull("voter_boe_id")
    new_status = when(should_fill, col("registration_outcome"))
    updates = {
        "contact_boe_id": coalesce("contact_boe_id", "voter_boe_id"),
        "contact_registration_status": coalesce(
            new_status, "contact_registration_status"
        ),
        "was_filled": should_fill | equal_null("was_filled", lit(True)),
    }
    return (
        lookup_join(contacts, disable_broadcast(match_lookup), ["contact_id"])
        .withColumns(updates)
        .select(contacts.columns)
    )


def write_back(matches: DataFrame, contacts_path: str, export: str) -> JobResult:
    """Apply confident matches to the contacts at `contacts_path` in place. Idempotent and safe to interrupt.

    The filled rows are also written to `export` as CSV for the membership system.
    """
    contacts = read_parquet(matches.sparkSession, contacts_path)
    updated_contacts = write_parquet(
        apply_confident_matches(contacts, matches), contacts_path
    )
    filled_contacts = updated_contacts.filter("was_filled")
    export_rows = filled_contacts.select(
        "contact_id", "contact_boe_id", "contact_registration_status"
    )
    write_csv(export_rows.distinct(), export)
    return report_job_result(
        "write_back", updated_contacts, rows_filled=filled_contacts.count()
    )


def find_contacts_sharing_blocks(
    contacts: DataFrame, voters: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct ids of unknown contacts that share a blocking key with any of `voters`."""
    blocks = contact_blocks(prepare_contact_side(unknown_contacts(contacts)))
    shared_blocks = semi_join(
        blocks, voter_blocks(prepare_voter_side(voters, rules.counties)), BLOCK
    )
    return shared_blocks.select("contact_id").distinct()


def diff_primary_matches(old_matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Return the contacts whose primary match was gained, lost or changed, with the old and new values."""

    def select_match_state(matches: DataFrame, prefix: str) -> DataFrame:
        prefixed_columns = (f"{name} AS {prefix}_{name}" for name in MATCH_STATE)
        return matches.filter("is_duplicate = 0").selectExpr(
            "contact_id", *prefixed_columns
        )

    joined = select_match_state(old_matches, "old").join(
        select_match_state(new_matches, "new"), "contact_id", "full"
    )
    change_kind = when(isnull("old_match_type"), "gained").when(
        isnull("new_match_type"), "lost"
    )
    is_unchanged = all_of(
        equal_null(f"old_{name}", f"new_{name}") for name in MATCH_STATE
    )
    return joined.filter(~is_unchanged).select(
        "contact_id",
        change_kind.otherwise("changed").alias("change_kind"),
        *joined.columns[1:],
    )


def _select_relink_columns(records: DataFrame) -> DataFrame:
    return records.select(
        [name for name in records.columns if name.lower() in _RELINKED_COLUMNS]
    )


def relink(
    spark: SparkSession,
    contacts: str,
    registry: str,
    lines: str,
    nicknames: str | None,
    target: str,
    rules: LinkRules = DEFAULT_RULES,
) -> JobResult:
    """Incrementally update `<target>/matches` and its export, built from `registry`, with the raw delivery `lines`.

    Only contacts that share a block with a delivered voter's old or new record are relinked, but
    the result equals a full run on the merged registry. Returns the contacts whose match changed.
    These are written to `<target>/changes` before any match is replaced, so a restarted run
    reports the same changes.
    """
    existing_matches = read_parquet(spark, f"{target}/matches")

    def relink_affected_contacts() -> JobResult:
        # Contacts with a null id were already quarantined by the original linking run.
        valid_contacts = read_input(spark, contacts, "contacts").dropna(
            subset="contact_id"
        )
        existing_voters = read_parquet(spark, registry)
        delivery_lines = read_input(spark, lines, "voter_file_lines")
        nickname_lookup = read_nicknames(spark, nicknames)

        incoming_voters = materialize(
            _select_relink_columns(delivered_records(delivery_lines)), "delivered"
        )
        # Materialize the rows the delivery may replace, since they are read several times. The rest are read once.
        affected_voters, unaffected_voters = split_by_updates(
            _select_relink_columns(existing_voters), incoming_voters, "sboeid"
        )
        affected_voters = materialize(affected_voters, "touched")
        previous_versions = semi_join(affected_voters, incoming_voters, ["sboeid"])
        voter_versions = union_all([incoming_voters, previous_versions])
        affected_ids = write_parquet(
            find_contacts_sharing_blocks(valid_contacts, voter_versions, rules),
            f"{target}/relinked/contacts",
        )
        # Linking reads both inputs several times, so materialize them to avoid recomputing the upstream joins.
        affected_contacts = materialize(
            lookup_join(valid_contacts, affected_ids, ["contact_id"], "left_semi"),
            "affected",
        )
        merged_voters = union_all(
            [
                unaffected_voters,
                with_delivery(affected_voters, incoming_voters, is_split=True),
            ]
        )
        new_matches = find_all_matches(
            affected_contacts, merged_voters, nickname_lookup, rules, store_voters=True
        )
        new_matches = write_parquet(
            new_matches.select(*MATCH_COLUMNS), f"{target}/relinked/matches"
        )
        old_matches = lookup_join(
            existing_matches, affected_ids, ["contact_id"], "left_semi"
        )
        changes = write_parquet(
            diff_primary_matches(old_matches, new_matches), f"{target}/changes"
        )
        return JobResult(
            changes, {"relinked": affected_ids.count(), "changed": changes.count()}
        )

    run = StagedRun(
        spark, target, filter(None, [contacts, registry, lines, nicknames]), rules
    )
    metrics = run.stage("relink", relink_affected_contacts)
    relinked_ids = read_parquet(
        spark, f"{target}/relinked/contacts", "contact_id bigint"
    )
    unaffected_matches = lookup_join(
        existing_matches, relinked_ids, ["contact_id"], "left_anti"
    )
    relinked_matches = read_parquet(
        spark, f"{target}/relinked/matches", existing_matches.schema
    )
    store_matches(unaffected_matches.unionByName(relinked_matches), target)
    return report_job_result(
        "relink", read_parquet(spark, f"{target}/changes"), **metrics
    )
