"""Streaming jobs that process incoming voter file lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from rollmatch.functions.address import zip_key
from rollmatch.functions.text import upper_or_null
from rollmatch.operators.columns import filter_by_counties, unknown_contacts
from rollmatch.operators.joins import anti_join, tiled_join
from rollmatch.plans.registry import LINE_VERSION
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.sources.scratch import materialize
from rollmatch.sources.voter_file import delivered_records, undeliverable_lines
from rollmatch.streaming.runner import StreamingJob, StreamTarget
from rollmatch.streaming.tables import BatchLog, KeyedTable

_IDENTITY = ["first_name", "last_name", "zip"]


def maintain_registry(
    lines: DataFrame, target: StreamTarget, rules: LinkRules = DEFAULT_RULES
) -> StreamingJob:
    """Upsert each voter's latest record into `registry`, keeping only voters in `rules.counties`.

    State is retained for voters in all counties, so a late-arriving line cannot reinsert a voter who
    has since moved away. Invalid lines go to `quarantine/lines`.
    """
    registry_table = KeyedTable(
        lines.sparkSession, f"{target.path}/registry", ["sboeid"]
    )
    latest_records = (
        delivered_records(lines)
        .groupBy(col("sboeid").alias("voter"))
        .agg(max_by(struct("*"), struct(*LINE_VERSION)).alias("line"))
        .select("line.*")
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        registry_table.upsert(
            changes, batch_id, keep=col("countycode").isin(*rules.counties)
        )

    queries = [
        target.update("registry", latest_records, upsert_batch),
        target.append("quarantine/lines", undeliverable_lines(lines)),
    ]
    return StreamingJob(queries, registry_table.read)


def _identity_key_columns(
    first_name: str, last_name: str, zip_code: str
) -> list[Column]:
    columns = upper_or_null(first_name), upper_or_null(last_name), zip_key(zip_code)
    return [column.alias(name) for column, name in zip(columns, _IDENTITY)]


def alert_waiting_contacts(
    lines: DataFrame,
    contacts: DataFrame,
    voters: DataFrame,
    target: StreamTarget,
    rules: LinkRules = DEFAULT_RULES,
) -> StreamingJob:
    """Append to `alerts` when a line's name and ZIP match an unknown contact with no match in `voters`."""
    voter_keys = _identity_key_columns("firstname", "lastname", "rzip5")
    keyed_contacts = unknown_contacts(contacts).select(
        "contact_id",
        *_identity_key_columns(
            "contact_first_name", "contact_last_name", "contact_zip5"
        ),
    )
    keyed_voters = filter_by_counties(voters, rules.counties).select(*voter_keys)
    unmatched = materialize(
        anti_join(keyed_contacts.dropna().distinct(), keyed_voters, _IDENTITY),
        "waiting",
    )

    alert_columns = ["line_id", "sboeid", "enrollment", "issued_at"]
    incoming_voters = filter_by_counties(
        delivered_records(lines, with_id_only=False), rules.counties
    )
    alert_log = BatchLog(lines.sparkSession, f"{target.path}/alerts")

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        matches = tiled_join(materialize(batch_df, "arrived"), unmatched, _IDENTITY)
        alert_log.append(matches.select("contact_id", *alert_columns), batch_id)

    query = target.update(
        "alerts", incoming_voters.select(*alert_columns, *voter_keys), append_alerts
    )
    return StreamingJob([query], alert_log.read)
