"""Contact and voter inputs for a record linkage run, standardized once and materialized.

Pairs are generated and scored from a narrow projection of the comparison columns. All other columns
are joined back by row id, and only for the selected pairs.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from rollmatch.operators.blocking import Blocks
from rollmatch.operators.columns import uppercase_text
from rollmatch.operators.joins import lookup_join, prefilter_by_keys, disable_broadcast
from rollmatch.operators.ordering import with_row_number
from rollmatch.operators.scoring import (
    CONTACT_EVIDENCE,
    VOTER_EVIDENCE,
    standardize_contacts,
    standardize_voters,
)
from rollmatch.operators.selection import voter_order
from rollmatch.schemas import PAIR_CONTACT_SOURCES, PAIR_VOTER_SOURCES
from rollmatch.session import run_concurrently
from rollmatch.sources.scratch import materialize


@dataclass(frozen=True)
class LinkInputs:
    """Deduplicated, standardized contacts and voters, with row ids in `contact_row` and `voter_row`."""

    contacts: DataFrame
    voters: DataFrame

    def contact_evidence(self, *extra_cols: Column) -> DataFrame:
        """Select the contact ids, the blocking and scoring columns, and `extra_cols`."""
        return self.contacts.select(
            "contact_row", "contact_id", "block_zip", *CONTACT_EVIDENCE, *extra_cols
        )

    def voter_evidence(self, *extra_cols: Column) -> DataFrame:
        """Select the voter ids, the blocking and scoring columns, and `extra_cols`."""
        return self.voters.select(
            "voter_row", "voter_boe_id", "block_zip", *VOTER_EVIDENCE, *extra_cols
        )

    def with_details(self, pairs: DataFrame) -> DataFrame:
        """Join all contact and voter columns onto pairs of row ids."""
        pairs = materialize(pairs, "winners")
        voters = prefilter_by_keys(self.voters.drop("block_zip"), pairs, ["voter_row"])
        with_contact = lookup_join(
            pairs, disable_broadcast(self.contacts), ["contact_row"], "inner"
        )
        return lookup_join(
            with_contact, disable_broadcast(voters), ["voter_row"], "inner"
        )


def prepare_link_inputs(
    blocks: Blocks, rank_voters: bool = False, given_ids: bool = True
) -> LinkInputs:
    """Standardize and materialize the rows of `blocks`, deduplicating first to limit join fan-out.

    If `rank_voters` is true, `voter_row` follows `voter_order`. The raw `sboeid` column is dropped
    from voters if `rank_voters` is true or `given_ids` is false.
    """

    def deduplicate(df: DataFrame, text_columns: Iterable[str]) -> DataFrame:
        return uppercase_text(
            df.drop("pass_name", "block_name"), text_columns
        ).distinct()

    def assign_row_ids(df: DataFrame, id_col: str) -> DataFrame:
        return materialize(df.withColumn(id_col, monotonically_increasing_id()), "side")

    def prepare_contacts() -> DataFrame:
        return assign_row_ids(
            standardize_contacts(deduplicate(blocks.contacts, PAIR_CONTACT_SOURCES)),
            "contact_row",
        )

    def prepare_voters() -> DataFrame:
        voters = (
            blocks.voters
            if given_ids and not rank_voters
            else blocks.voters.drop("sboeid")
        )
        standardized = standardize_voters(deduplicate(voters, PAIR_VOTER_SOURCES))
        if not rank_voters:
            return assign_row_ids(standardized, "voter_row")
        return with_row_number(
            standardized,
            voter_order(),
            "voter_row",
            has_ties=False,
            expected_rows=blocks.load.rows,
        )

    return LinkInputs(
        *run_concurrently(
            blocks.contacts.sparkSession, prepare_contacts, prepare_voters
        )
    )
