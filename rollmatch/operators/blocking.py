"""Blocking: a contact is only compared with voters who share its ZIP and its first or last name."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from rollmatch.functions.address import zip_key
from rollmatch.functions.text import empty_to_null, null_to_empty, upper_or_null
from rollmatch.operators.columns import filter_by_counties
from rollmatch.operators.joins import (
    JoinStats,
    compute_join_stats,
    count_rows_per_key,
    prefilter_by_keys,
    tiled_join,
)
from rollmatch.rules import SERVICE_COUNTIES
from rollmatch.schemas import CLEANED_ADDRESS, PAIR_CONTACT_SOURCES, PAIR_VOTER_SOURCES
from rollmatch.sources.scratch import materialize


@dataclass(frozen=True)
class BlockingPass:
    """A blocking rule that pairs contacts and voters in the same ZIP when the given columns are equal."""

    name: str
    contact_column: str
    voter_column: str


LAST_NAME_PASS = BlockingPass("last_name", "contact_last_name", "voter_last")
FIRST_NAME_PASS = BlockingPass("first_name", "contact_first_name", "voter_first")
NAME_PASSES = (LAST_NAME_PASS, FIRST_NAME_PASS)

# Blocking key columns. A missing ZIP is stored as an empty string so that missing ZIPs match each other.
BLOCK = ("pass_name", "block_name", "block_zip")

# A block counts as crowded if both sides have more rows than this.
CROWD = 32

# Crowded blocks are handled separately if they produce more than this fraction of all candidate pairs.
CROWDED_SHARE = 0.5

_PREPARATIONS = {
    "contact_first_name": upper_or_null,
    "contact_last_name": upper_or_null,
    "contact_zip5": zip_key,
    "voter_first": upper_or_null,
    "voter_last": upper_or_null,
    "voter_zip": zip_key,
}


def _pair_columns(source_columns: Mapping[str, str]) -> list[Column]:
    return [
        _PREPARATIONS.get(name, empty_to_null)(source).alias(name)
        for name, source in source_columns.items()
    ]


def prepare_contact_side(contacts: DataFrame) -> DataFrame:
    """Select and normalize the contact columns of the pair schema, and add `block_zip`."""
    block_zip = null_to_empty(zip_key("contact_zip5")).alias("block_zip")
    return contacts.select(
        "contact_id", *_pair_columns(PAIR_CONTACT_SOURCES), block_zip
    )


def prepare_voter_side(
    voters: DataFrame, counties: Iterable[str] | None = SERVICE_COUNTIES
) -> DataFrame:
    """Select and normalize the voter columns of the pair schema, and add `block_zip`.

    Voters are filtered to `counties`; pass None to keep all. The voter ID, county code and
    `CLEANED_ADDRESS` column (if present) are passed through unchanged.
    """
    block_zip = null_to_empty(zip_key("rzip5")).alias("block_zip")
    filtered_voters = (
        voters if counties is None else filter_by_counties(voters, counties)
    )
    optional_columns = {CLEANED_ADDRESS} & set(voters.columns)
    return filtered_voters.select(
        "sboeid",
        "countycode",
        *_pair_columns(PAIR_VOTER_SOURCES),
        block_zip,
        *optional_columns,
    )


def _explode_blocks(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{pass_name}', `{column}`" for pass_name, column in columns.items()
    )
    blocks = df.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (pass_name, block_name)"
    )
    return blocks.filter("block_name IS NOT NULL")


def contact_blocks(
    contacts: DataFrame, passes: Sequence[BlockingPass] = NAME_PASSES
) -> DataFrame:
    """Explode each prepared contact row into one row per blocking key."""
    return _explode_blocks(
        contacts,
        {blocking_pass.name: blocking_pass.contact_column for blocking_pass in passes},
    )


def voter_blocks(
    voters: DataFrame, passes: Sequence[BlockingPass] = NAME_PASSES
) -> DataFrame:
    """Explode each prepared voter row into one row per blocking key."""
    return _explode_blocks(
        voters,
        {blocking_pass.name: blocking_pass.voter_column for blocking_pass in passes},
    )


def block_sizes(contacts: DataFrame, voters: DataFrame) -> DataFrame:
    """Count the contact rows, voter rows and candidate pairs per block without generating the pairs."""
    return count_rows_per_key(
        contact_blocks(contacts), voter_blocks(voters), BLOCK
    ).selectExpr(
        *BLOCK,
        "left_rows AS contact_rows",
        "right_rows AS voter_rows",
        "left_rows * right_rows AS pair_count",
    )


def crowded_blocks(key_counts: DataFrame) -> DataFrame | None:
    """Return the materialized keys of the crowded blocks, given the output of `count_rows_per_key`.

    Return None if they produce at most half of all pairs, since joining them then at most doubles the work.
    """
    is_crowded = least("left_rows", "right_rows") > CROWD
    pair_count = col("left_rows").cast("double") * col("right_rows")
    if not key_counts.agg(
        F.sum(when(is_crowded, pair_count)) > F.sum(pair_count) * CROWDED_SHARE
    ).first()[0]:
        return None
    return materialize(key_counts.filter(is_crowded).select(*BLOCK), "crowded-blocks")


class Blocks:
    """The given contacts and the voters in `counties`, exploded by blocking key for the name passes.

    If there are few contacts, voters who share no block with any of them are filtered out up front.
    With `store_voters`, the remaining voters are materialized so that the registry is scanned only once.
    """

    def __init__(
        self,
        contacts: DataFrame,
        voters: DataFrame,
        counties: Iterable[str] = SERVICE_COUNTIES,
        store_voters: bool = False,
    ):
        self.contacts = contact_blocks(prepare_contact_side(contacts))
        registry_blocks = voter_blocks(
            prepare_voter_side(voters, counties).drop("countycode")
        )
        self.voters = prefilter_by_keys(registry_blocks, self.contacts, BLOCK)
        if store_voters:
            self.voters = materialize(self.voters, "block-voters")

    @cached_property
    def load(self) -> JoinStats:
        """Row and pair counts for the join on the blocking key."""
        return compute_join_stats(count_rows_per_key(self.contacts, self.voters, BLOCK))

    def pairs(self) -> DataFrame:
        """Return one row per candidate pair and pass that finds it, using a single join for all passes."""
        return tiled_join(self.contacts, self.voters, BLOCK, self.load)


def linked_pairs(contacts: DataFrame, voters: DataFrame, links: DataFrame) -> DataFrame:
    """Join blocked contacts and voters, restricted to the distinct (contact ID, voter ID) pairs in `links`."""
    _, voter_id_column = links.columns
    linked_contacts = materialize(tiled_join(links, contacts, ["contact_id"]), "sought")
    return deduplicate_across_passes(
        tiled_join(linked_contacts, voters, [*BLOCK, voter_id_column])
    )


def deduplicate_across_passes(pairs: DataFrame) -> DataFrame:
    """Drop pairs from the first-name pass that the last-name pass also finds, without a shuffle."""
    same_last_name = coalesce(col("contact_last_name") == col("voter_last"), lit(False))
    return pairs.filter((col("pass_name") == LAST_NAME_PASS.name) | ~same_last_name)
