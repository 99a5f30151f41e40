"""Greedy one-to-one matching of contacts to voters, highest score first.

The result is identical to scanning all candidate pairs (offers) in order and accepting each one whose
contact and voter are both unmatched. Pairs grow quadratically among people with the same name, so they
are never materialized. Instead, a *bid* links a contact to a *pool* of voters, making all of its
*members* candidates at the bid's score. Each task scans only a bounded batch of bids and members.
"""

from collections import defaultdict
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, negative, struct

from rollmatch.operators.columns import union_all
from rollmatch.operators.graph import with_connected_component
from rollmatch.operators.joins import semi_join, lookup_join
from rollmatch.operators.ordering import with_row_number
from rollmatch.sources.scratch import (
    ScratchTable,
    materialize_with_cleanup,
    materialize,
)

OFFER = ("contact_id", "voter_boe_id", "match_strength")

# Maximum bids and members per sequential scan. The member limit must exceed the bid limit.
BIDS_PER_WALK = 200_000
MEMBERS_PER_WALK = 2_000_000

# Keep accepting mutual best matches while each pass resolves at least this fraction of the bids.
_WORTHWHILE_SHARE = 0.25


def assign_greedily(bids: DataFrame, members: DataFrame) -> DataFrame:
    """Return the matches for `bids` (contact_id, pool, match_strength) and `members` (pool, voter_boe_id).

    Candidate pairs rank by descending score, then contact id, then voter id. A pair that ranks first for
    both its contact and its voter is always accepted, so each pass accepts all such pairs at once.
    This stalls on long chains and large same-name groups, which fall back to a sequential scan.
    `best_strength` is the score of the contact's best candidate.
    """
    state = _Market(bids.distinct(), members.dropna().distinct())
    best_scores = state.bids.groupBy("contact_id").agg(
        F.max("match_strength").alias("best_strength")
    )
    best_scores = materialize(best_scores, "best-offers")
    matches = [state.bids.select(*OFFER).limit(0)]
    is_stalled = False
    while state.open_bids:
        find_matches = state.walk if is_stalled else state.mutual_favourites
        matches.append(
            materialize_with_cleanup(bids.sparkSession, find_matches, "accepted")
        )
        count_before = state.open_bids
        state = state.without(matches[-1])
        if not is_stalled and state.open_bids > count_before * (1 - _WORTHWHILE_SHARE):
            state, is_stalled = state.in_components(), True
    return union_all(matches).join(best_scores, "contact_id")


class _Market:
    """Matching state: unresolved bids, each with its pool's lowest `voter_boe_id`, and those pools' members.

    The scratch tables are freed when the next state is derived from this one.
    """

    def __init__(self, bids: DataFrame, members: DataFrame):
        members_table = ScratchTable(semi_join(members, bids, ["pool"]), "members")
        self.members = members_table.rows
        min_voter_ids = self.members.groupBy("pool").agg(
            F.min("voter_boe_id").alias("voter_boe_id")
        )
        bids_table = ScratchTable(
            lookup_join(bids.drop("voter_boe_id"), min_voter_ids, ["pool"], "inner"),
            "bids",
        )
        self.bids = bids_table.rows
        self.open_bids = bids_table.rows.count()
        self._tables = bids_table, members_table

    def without(self, matches: DataFrame) -> "_Market":
        dfs_and_keys = zip((self.bids, self.members), OFFER)
        return self._next(
            *(
                lookup_join(df, matches.select(key), [key], "left_anti")
                for df, key in dfs_and_keys
            )
        )

    def in_components(self) -> "_Market":
        """Label each bid with its pool's connected `component`, linking pools by shared contacts and voters."""
        node_expr = "concat('P:', pool) AS node"
        edges = self.bids.selectExpr(
            node_expr, "concat('C:', contact_id) AS other"
        ).union(self.members.selectExpr(node_expr, "concat('V:', voter_boe_id)"))
        bids = with_connected_component(
            self.bids.selectExpr("*", node_expr), "node", edges, "component"
        )
        return self._next(bids.drop("node"), self.members)

    def mutual_favourites(self) -> DataFrame:
        sort_key = struct(negative("match_strength").alias("weakness"), *OFFER)
        best_by_contact, best_by_pool = (
            self.bids.groupBy(key).agg(F.min(sort_key).alias("offer"))
            for key in ("contact_id", "pool")
        )
        best_by_voter = (
            lookup_join(self.members, best_by_pool, ["pool"], "inner")
            .groupBy("voter_boe_id")
            .agg(F.min("offer")["contact_id"].alias("contact_id"))
        )
        return (
            best_by_contact.select("offer.*")
            .join(best_by_voter, list(OFFER[:2]), "left_semi")
            .select(*OFFER)
        )

    def walk(self) -> DataFrame:
        """Resolve each component's top-ranked bids sequentially, processing components in parallel.

        Components are independent, and accepting a pair never depends on lower-ranked pairs. A scan loads
        the first members of each pool, in proportion to its bid count. If it exhausts a truncated pool,
        it stops, and the next pass resumes with the remaining members.
        """
        max_bids = BIDS_PER_WALK

        def match_batch(bids: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
            queues = defaultdict(list)
            truncated_pools = set(members.pool[members.is_last])
            for member in members.sort_values("place", ascending=False).itertuples():
                queues[member.pool].append(member.voter_boe_id)
            sorted_bids = bids.sort_values("place").itertuples()
            bid_groups = [
                (*key, [bid.pool for bid in group])
                for key, group in groupby(
                    sorted_bids, lambda bid: (bid.contact_id, bid.match_strength)
                )
            ]
            matches, matched_voters = {}, set()
            # A full batch may truncate its last bid group, which is only safe to process if it is also the first.
            for contact_id, score, pools in bid_groups[
                : max(len(bid_groups) - (len(bids) == max_bids), 1)
            ]:
                if contact_id in matches:
                    continue
                for pool in pools:
                    while queues[pool] and queues[pool][-1] in matched_voters:
                        queues[pool].pop()
                if any(pool in truncated_pools and not queues[pool] for pool in pools):
                    break
                if available_voters := [
                    queues[pool][-1] for pool in pools if queues[pool]
                ]:
                    matches[contact_id] = contact_id, min(available_voters), score
                    matched_voters.add(min(available_voters))
            return pd.DataFrame(list(matches.values()), columns=list(OFFER))

        sort_keys = [desc("match_strength"), "contact_id", "voter_boe_id", "pool"]
        top_bids = _with_group_position(self.bids, "component", sort_keys).where(
            col("place") < max_bids
        )
        batch_sizes = top_bids.groupBy("component").agg(count("*").alias("batch"))
        quotas = lookup_join(
            top_bids.groupBy("component", "pool").count(), batch_sizes, ["component"]
        ).selectExpr(
            "pool",
            "component AS pool_component",
            f"count * {MEMBERS_PER_WALK} div batch AS share",
        )
        members = lookup_join(
            _with_group_position(self.members, "pool", ["voter_boe_id"]),
            quotas,
            ["pool"],
            "inner",
        )
        top_members = members.where("place < share").withColumn(
            "is_last", expr("place = share - 1")
        )
        cogrouped = top_bids.groupBy("component").cogroup(
            materialize(top_members, "seen").groupBy("pool_component")
        )
        return cogrouped.applyInPandas(match_batch, self.bids.select(*OFFER).schema)

    def _next(self, bids: DataFrame, members: DataFrame) -> "_Market":
        next_state = _Market(bids, members)
        for table in self._tables:
            table.free()
        return next_state


def _with_group_position(df: DataFrame, group_col: str, sort_keys: list) -> DataFrame:
    """Add `place`, the zero-based position within each group, without shuffling a whole group to one task."""
    numbered_df = with_row_number(df, [group_col, *sort_keys], "place", has_ties=False)
    offsets_df = numbered_df.groupBy(group_col).agg(F.min("place").alias("start"))
    return (
        lookup_join(numbered_df, offsets_df, [group_col])
        .withColumn("place", expr("place - start"))
        .drop("start")
    )
