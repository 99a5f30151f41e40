"""The main record linkage job: block, score, select and label matches from tables or raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from rollmatch.operators.blocking import Blocks
from rollmatch.operators.columns import filter_by_counties, unknown_contacts
from rollmatch.operators.labelling import label_matches
from rollmatch.operators.selection import select_primary_pairs, quality_order
from rollmatch.operators.shortlist import build_primary_shortlist, find_best_pairs
from rollmatch.plans.contacts import split_contacts
from rollmatch.plans.registry import load_registry, read_standardized
from rollmatch.plans.runs import ObservedRows, JobResult, StagedRun, report_job_result
from rollmatch.rules import CONFIDENT_MATCHES, DEFAULT_RULES, LinkRules
from rollmatch.schemas import MATCH_COLUMNS, PAIR_COLUMNS, SIGNALS
from rollmatch.session import run_concurrently
from rollmatch.sources.csv_files import read_csv, write_csv
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import (
    read_input,
    read_nicknames,
    read_parquet,
    write_parquet,
)

# Pair files with more rows than this are gzipped and split into parts of at most this many rows.
PAIRS_PER_PART = 100_000


def build_unknown_contact_blocks(
    contacts: DataFrame,
    voters: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
    store_voters: bool = False,
) -> Blocks:
    """Build blocks from contacts without a voter id and voters in the configured counties."""
    return Blocks(unknown_contacts(contacts), voters, rules.counties, store_voters)


def candidate_pairs(
    contacts: DataFrame, voters: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Return candidate pairs for unknown contacts, one row per pair and blocking pass that finds it."""
    return (
        build_unknown_contact_blocks(contacts, voters, rules)
        .pairs()
        .select(*PAIR_COLUMNS)
    )


def find_all_matches(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None = None,
    rules: LinkRules = DEFAULT_RULES,
    lowest: int = 0,
    store_voters: bool = False,
) -> DataFrame:
    """Return each unknown contact's top-scoring voter records with match labels, including all ties.

    The columns are `MATCH_COLUMNS` and `best_rows`, the contact's row count. Contacts without
    candidates are omitted; `plans.recovery.explain_unmatched` lists them. Contacts whose top score is
    below `lowest` are also omitted, which avoids generating their many low-scoring ties. `store_voters`
    is passed to `Blocks`.
    """
    return _link_blocks(
        build_unknown_contact_blocks(contacts, voters, rules, store_voters),
        nicknames,
        rules,
        lowest,
    )


def find_confident_matches(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None = None,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the perfect and strong matches from `find_all_matches`."""
    # A perfect match scores two points for the name it was blocked on and one for the street. The other
    # name may be missing on both sides.
    min_score = min(3 + rules.missing_agrees, rules.strong_score)
    matches = find_all_matches(contacts, voters, nicknames, rules, min_score)
    return matches.filter(col("match_type").isin(*CONFIDENT_MATCHES))


def primary_matches(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame | None = None,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each linked contact's `find_all_matches` row with `is_duplicate` 0. Ties are only counted."""
    return primary_of_blocks(
        build_unknown_contact_blocks(contacts, voters, rules), nicknames, rules
    )


def primary_of_blocks(
    blocks: Blocks, nicknames: DataFrame | None, rules: LinkRules
) -> DataFrame:
    """Return the primary match for each contact in `blocks`, known or unknown. See `primary_matches`."""
    primary_pairs = select_primary_pairs(
        build_primary_shortlist(blocks, nicknames, rules)
    )
    return label_matches(primary_pairs, rules).select(*MATCH_COLUMNS, "best_rows")


def _link_blocks(
    blocks: Blocks, nicknames: DataFrame | None, rules: LinkRules, lowest: int = 0
) -> DataFrame:
    best_pairs = find_best_pairs(blocks, nicknames, rules, lowest)
    return label_matches(best_pairs, rules).select(*MATCH_COLUMNS, "best_rows")


def _write_pairs(pairs: DataFrame, pair_count: int, output_path: str) -> None:
    """Write pairs as CSV, gzipped if large. Pairs in a block repeat the same records, so they compress well."""
    write_csv(
        pairs,
        output_path,
        gzip_rows=PAIRS_PER_PART if pair_count > PAIRS_PER_PART else None,
    )


def export_candidate_pairs(
    contacts: DataFrame,
    voters: DataFrame,
    output_path: str,
    rules: LinkRules = DEFAULT_RULES,
) -> JobResult:
    """Write `candidate_pairs` as CSV with a header."""
    pairs = materialize(candidate_pairs(contacts, voters, rules), "candidate-pairs")
    pair_count = pairs.count()
    _write_pairs(pairs, pair_count, output_path)
    counts = _count_inputs(
        unknown_contacts(contacts), filter_by_counties(voters, rules.counties)
    )
    return report_job_result(
        "export_candidate_pairs", pairs, **counts, pairs=pair_count
    )


def store_matches(matches: DataFrame, target: str) -> DataFrame:
    """Write matches as Parquet to `<target>/matches` and as CSV, best matches first, to `<target>/export`."""
    stored_matches = write_parquet(matches.select(*MATCH_COLUMNS), f"{target}/matches")
    # Match quality has low cardinality, so the extra sort keys are needed to spread the sort across tasks.
    sort_keys = [*quality_order(), "contact_id", "is_duplicate", "voter_boe_id"]
    write_csv(stored_matches.orderBy(*sort_keys), f"{target}/export")
    return stored_matches


def link_files(
    spark: SparkSession,
    registry: str,
    contacts: str,
    nicknames: str | None,
    target: str,
    rules: LinkRules = DEFAULT_RULES,
    keep_pairs: bool = True,
    multiline: bool = True,
) -> JobResult:
    """Link a contacts CSV to a Parquet registry and write the results under `target` with `store_matches`.

    Unknown contacts without a `contact_id` cannot be linked; they are counted and written to
    `<target>/quarantine/contacts`. With `keep_pairs`, all candidate pairs are written to
    `<target>/candidate_pairs`, one row each, for the `pair_files` jobs. Matching does not depend on
    that file. `multiline` is passed to `read_csv`.
    """
    voters = read_input(spark, registry, "voters")
    observed_contacts = ObservedRows(
        unknown_contacts(read_csv(spark, contacts, multiline=multiline))
    )
    contacts_to_link = materialize(observed_contacts.rows, "contacts")
    nickname_table = read_nicknames(spark, nicknames)
    observed_voters = ObservedRows(filter_by_counties(voters, rules.counties))

    def link_contacts() -> tuple[DataFrame, int]:
        blocks = Blocks(
            contacts_to_link.dropna(subset="contact_id"),
            observed_voters.rows,
            rules.counties,
            store_voters=True,
        )
        pair_count = blocks.load.pairs

        def save_pairs() -> None:
            if keep_pairs:
                _write_pairs(
                    blocks.pairs().select(*PAIR_COLUMNS),
                    pair_count,
                    f"{target}/candidate_pairs",
                )

        stored_matches, _ = run_concurrently(
            spark,
            lambda: store_matches(_link_blocks(blocks, nickname_table, rules), target),
            save_pairs,
        )
        return stored_matches, pair_count

    def quarantine_contacts() -> int:
        return write_parquet(
            contacts_to_link.filter(isnull("contact_id")),
            f"{target}/quarantine/contacts",
        ).count()

    (matches, pair_count), quarantined_count = run_concurrently(
        spark, link_contacts, quarantine_contacts
    )
    counts = {
        "contacts_without_id": quarantined_count,
        **_count_inputs(observed_contacts, observed_voters),
    }
    return report_job_result(
        "link_files",
        matches,
        **counts,
        candidate_pairs=pair_count,
        best_rows=matches.count(),
    )


def link_standardized(
    contacts: DataFrame,
    registry: str,
    nicknames: DataFrame | None,
    target: str,
    rules: LinkRules = DEFAULT_RULES,
) -> JobResult:
    """Link contacts to the shared `store_standardized` registry, reading only the configured county partitions.

    Writes each unknown contact's primary voter id, signals and label to `<target>/links`, and unknown contacts
    without a `contact_id` to `<target>/quarantine/contacts`. Top scores equal those of `link_files`. This registry
    omits party and other details, so a voter's records that differ only in those fields do not produce ties.
    """
    voters = read_standardized(contacts.sparkSession, registry)
    contacts_to_link = materialize(unknown_contacts(contacts), "contacts")
    quarantined = write_parquet(
        contacts_to_link.filter(isnull("contact_id")), f"{target}/quarantine/contacts"
    )
    matches = primary_matches(
        contacts_to_link.dropna(subset="contact_id"), voters, nicknames, rules
    )
    links = matches.select(
        "contact_id",
        "voter_boe_id",
        *SIGNALS,
        "match_strength",
        "best_rows",
        "match_type",
    )
    stored_links = write_parquet(links, f"{target}/links")
    return report_job_result(
        "link_standardized",
        stored_links,
        contacts_linked=stored_links.count(),
        contacts_without_id=quarantined.count(),
    )


def link_raw_sources(
    spark: SparkSession,
    voter_files: str,
    contact_pages: str,
    nicknames: str | None,
    target: str,
    rules: LinkRules = DEFAULT_RULES,
) -> JobResult:
    """Run the three-stage pipeline from raw voter files and landed contact pages to labelled matches.

    Stages pass data through their outputs under `target`, and a restart skips the stages
    that have already completed.
    """

    def run_load_stage() -> JobResult:
        return load_registry(spark, voter_files, target, rules.counties)

    def run_split_stage() -> JobResult:
        pages = read_input(spark, contact_pages, "contact_pages")
        result = split_contacts(pages, target)
        write_parquet(
            result.rows.filter(isnull("contact_id")), f"{target}/quarantine/records"
        )
        return result

    def run_link_stage() -> JobResult:
        input_paths = f"{target}/registry", f"{target}/unknown"
        return link_files(
            spark, *input_paths, nicknames, target, rules, keep_pairs=False
        )

    run = StagedRun(
        spark, target, filter(None, [voter_files, contact_pages, nicknames]), rules
    )
    voter_metrics, contact_metrics = run_concurrently(
        spark,
        lambda: run.stage("load", run_load_stage),
        lambda: run.stage("split", run_split_stage),
    )
    metrics = {**voter_metrics, **contact_metrics, **run.stage("link", run_link_stage)}
    return report_job_result(
        "link_raw_sources", read_parquet(spark, f"{target}/matches"), **metrics
    )


def _count_inputs(
    contacts_to_link: DataFrame | ObservedRows, county_voters: DataFrame | ObservedRows
) -> dict[str, int]:
    return {
        "contacts_read": contacts_to_link.count(),
        "voters_read": county_voters.count(),
    }
