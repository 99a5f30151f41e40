"""Streaming jobs that incrementally update each contact's best match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    min_by,
    negative,
    struct,
    when,
)

from rollmatch.operators.blocking import Blocks
from rollmatch.operators.columns import union_all, unknown_contacts
from rollmatch.operators.joins import semi_join
from rollmatch.operators.scoring import score_pair_file
from rollmatch.plans.linking import primary_of_blocks
from rollmatch.plans.registry import store_by_zip, prune_registry_partitions
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.schemas import MATCH_SUMMARY_COLUMNS, SIGNALS
from rollmatch.sources.scratch import materialize, scratch_path
from rollmatch.streaming.runner import StreamingJob, StreamTarget
from rollmatch.streaming.tables import BatchLog, KeyedTable


def link_arriving_contacts(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None,
    target: StreamTarget,
    rules: LinkRules = DEFAULT_RULES,
) -> StreamingJob:
    """Link incoming unknown contacts to a static registry and upsert each primary match into `matches`.

    Incoming rows are logged in `arrivals`, sorted by id. Each micro-batch links its contacts using all
    of their logged rows, so rows with the same id are ranked together regardless of arrival time. It
    reads only its id range from the log and its ZIP partitions from the registry. The registry is
    partitioned by `store_by_zip` at startup unless `voters` already has that layout.
    """
    spark = contacts.sparkSession
    if "zip_bucket" not in voters.columns:
        voters = store_by_zip(voters, scratch_path(spark, "registry"), rules.counties)
    contact_log = BatchLog(spark, f"{target.path}/arrivals")
    matches_table = KeyedTable(spark, f"{target.path}/matches", ["contact_id"])

    def link_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = contact_log.append(
            unknown_contacts(batch_df).sortWithinPartitions("contact_id"), batch_id
        )
        id_range = new_rows.agg(F.min("contact_id"), F.max("contact_id")).first()
        logged_rows = contact_log.read().filter(col("contact_id").between(*id_range))
        history = materialize(
            semi_join(logged_rows, new_rows, ["contact_id"]).distinct(), "arrived"
        )
        blocks = Blocks(
            history,
            prune_registry_partitions(voters, history),
            rules.counties,
            store_voters=True,
        )
        primary_matches = primary_of_blocks(blocks, nicknames, rules)
        matches_table.upsert(primary_matches.select(*MATCH_SUMMARY_COLUMNS), batch_id)

    return StreamingJob(
        [target.update("matches", contacts, link_batch)], matches_table.read
    )


def track_leading_pairs(
    pairs: DataFrame,
    nicknames: DataFrame | None,
    target: StreamTarget,
    rules: LinkRules = DEFAULT_RULES,
) -> StreamingJob:
    """Upsert each contact's earliest top-scoring pair into `leaders`, tracking ties with other voters.

    The aggregation state per contact has a fixed size regardless of the number of candidate voters:
    voters are first deduplicated per contact and score, so one counter per score is enough.
    """
    leaders_table = KeyedTable(
        pairs.sparkSession, f"{target.path}/leaders", ["contact_id"]
    )
    dedup_keys = ["contact_id", "match_strength", "voter_boe_id"]
    scored = (
        score_pair_file(
            pairs.withColumn("id_as_given", col("voter_boe_id")), nicknames, rules
        )
        .withColumn("voter_boe_id", col("id_as_given"))
        .select(*dedup_keys, "pair_id", "proposed_at")
    )
    new_voters = (
        scored.select(dedup_keys)
        .dropDuplicates()
        .selectExpr("contact_id", "match_strength AS new_at")
    )

    payload = struct("pair_id", "voter_boe_id", "proposed_at", "match_strength")
    sort_key = struct(negative("match_strength"), "proposed_at", "pair_id")
    voters_per_score = [
        expr(f"count_if(new_at = {score})") for score in range(len(SIGNALS) + 1)
    ]
    is_contested = (col("top_voters") > 1) & (
        col("match_strength") >= rules.strong_score
    )
    top_pairs = (
        union_all([scored, new_voters])
        .groupBy("contact_id")
        .agg(
            min_by(payload, when(isnotnull("pair_id"), sort_key)).alias("leader"),
            count("pair_id").alias("pair_count"),
            array(*voters_per_score).alias("voters"),
        )
        .selectExpr(
            "contact_id",
            "leader.*",
            "pair_count",
            "voters[leader.match_strength] AS top_voters",
        )
        .withColumn("is_contested", is_contested)
    )
    return StreamingJob(
        [target.update("leaders", top_pairs, leaders_table.upsert)], leaders_table.read
    )
