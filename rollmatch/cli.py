"""Command-line interface with one subcommand per job. Options are derived from function parameters."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollmatch import queries
from rollmatch.plans import contacts as contact_jobs
from rollmatch.plans import linking, lists, outreach, pair_files, upkeep
from rollmatch.plans import registry as registry_jobs
from rollmatch.plans.contacts import RECORD_CAP
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.session import build_session
from rollmatch.sources import service
from rollmatch.sources.csv_files import read_csv
from rollmatch.sources.folders import list_expired_versions
from rollmatch.sources.pages import CONTACT_DIALECT, SIGNUP_DIALECT
from rollmatch.sources.tables import (
    read_input,
    read_nicknames,
    read_parquet,
    create_small_dataframe,
    write_parquet,
)
from rollmatch.streaming import downloads, matches, voters
from rollmatch.streaming.runner import StreamTarget, read_parquet_stream

_DIALECTS = {dialect.source: dialect for dialect in (CONTACT_DIALECT, SIGNUP_DIALECT)}

_OPTIONS = {
    "source": {"help": "raw voter files"},
    "lines": {
        "help": "Parquet table of delivered raw lines, as made by import-delivery"
    },
    "registry": {"help": "Parquet registry"},
    "pages": {"help": "Parquet table of landed pages"},
    "signup_pages": {"help": "Parquet table of landed sign-up pages"},
    "contacts": {"help": "Parquet table of contacts"},
    "contact_export": {"help": "CSV export of contacts, with a header"},
    "pair_file": {"help": "CSV pair file, with a header"},
    "pairs": {"help": "Parquet table of proposed pairs"},
    "nicknames": {
        "help": "Parquet table of nicknames; without it only equal first names agree"
    },
    "target": {"help": "folder for the outputs"},
    "max_records": {"type": int, "help": "records after which a download stops"},
    "issued_at": {
        "type": datetime.fromisoformat,
        "help": "when the state issued the files, as in ISO 8601",
    },
    "multiline": {"action": "store_true", "help": "let quoted fields hold line breaks"},
    "single_line": {
        "action": "store_true",
        "help": "no CSV value spans lines, so large files can be split",
    },
    "signup_url": {"help": "address of the sign-up list, without paging parameters"},
    "signup_headers": {
        "help": "local JSON file of request headers for the sign-up service"
    },
    "skip_pairs": {"action": "store_true", "help": "do not save the candidate pairs"},
    "url": {"help": "address of the list, without paging parameters"},
    "dialect": {"choices": list(_DIALECTS), "help": "which kind of service answers"},
    "download_id": {"type": int, "help": "number of this walk through the list"},
    "headers": {"help": "local JSON file of request headers, such as the access token"},
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else stop when caught up"
    },
    "output": {"help": "a table or export that an earlier command wrote"},
    "keep": {"type": int, "help": "how many of the latest replaced versions to keep"},
    "name": {"help": "name of a function in rollmatch.queries"},
    "data": {"help": "folder that holds the input tables"},
}


def load_registry(spark, rules, source, target):
    """Validate raw voter files and write the configured counties as Parquet."""
    registry_jobs.load_registry(spark, source, target, rules.counties)


def load_multiline(spark, source, target):
    """Validate raw voter files with multiline quoted fields and write all counties as Parquet."""
    registry_jobs.load_multiline_files(spark, source, target)


def restrict_registry(spark, rules, registry):
    """Filter a stored registry to the configured counties in place."""
    registry_jobs.restrict_registry(spark, registry, rules.counties)


def merge_delivery(spark, lines, registry, target):
    """Merge a delivery's raw lines into a stored registry."""
    delivery = read_input(spark, lines, "voter_file_lines")
    registry_jobs.merge_delivery(delivery, registry, f"{target}/quarantine")


def import_delivery(spark, source, issued_at, target, multiline=False):
    """Ingest a delivery's voter files into the raw lines table used by other commands."""
    registry_jobs.import_delivery(spark, source, issued_at, target, multiline)


def index_registry(spark, rules, registry, target):
    """Write a column-pruned copy of the registry by ZIP for batch and streaming linking jobs."""
    registry_jobs.store_by_zip(
        read_input(spark, registry, "voters"), target, rules.counties
    )


def standardize_registry(spark, registry, target):
    """Store a cleaned copy of a registry by county, with names and addresses only, for link-standardized."""
    registry_jobs.store_standardized(read_input(spark, registry, "voters"), target)


def fetch_pages(
    spark, url, dialect, target, download_id=1, headers=None, max_records=None
):
    """Fetch a list from a paginated API and store the raw pages, resuming any previous run."""
    source = _create_list_source(spark, _DIALECTS[dialect], url, download_id, headers)
    lists.fetch_lists(source, target, max_records or None)


def fetch_lists(
    spark, url, signup_url, target, download_id=1, headers=None, signup_headers=None
):
    """Fetch contacts and sign-ups and write all three exports, resuming any previous run."""
    contact_source = _create_list_source(
        spark, CONTACT_DIALECT, url, download_id, headers
    )
    signup_source = _create_list_source(
        spark, SIGNUP_DIALECT, signup_url, download_id, signup_headers
    )
    lists.fetch_and_export(contact_source, signup_source, target)


def _create_list_source(spark, dialect, url, download_id, headers) -> lists.ListSource:
    transport = service.HttpTransport(
        json.loads(Path(headers).read_text()) if headers else {}
    )
    download = create_small_dataframe(
        spark, [(download_id, url)], "download_id bigint, url string"
    )
    return lists.ListSource(service.PagedService(dialect, transport), download)


def split_contacts(spark, pages, target, max_records=None):
    """Flatten raw contact pages and export known and unknown contacts."""
    contact_jobs.split_contacts(
        read_input(spark, pages, "contact_pages"), target, max_records or None
    )


def split_capped(spark, pages, target, max_records=RECORD_CAP):
    """Split contacts up to a per-download record limit and report how many records were excluded."""
    contact_jobs.split_capped_contacts(
        read_input(spark, pages, "contact_pages"), target, max_records
    )


def export_signups(spark, signup_pages, target, max_records=None):
    """Flatten raw sign-up pages and export them."""
    pages = read_input(spark, signup_pages, "signup_pages")
    contact_jobs.export_signups(pages, target, max_records or None)


def upsert_contacts(spark, pages, contacts, target):
    """Upsert records from raw contact pages into the contacts table."""
    raw_pages = read_input(spark, pages, "contact_pages")
    contact_jobs.upsert_contacts(raw_pages, contacts, f"{target}/quarantine")


def build_pairs(spark, rules, registry, contact_export, target):
    """Write candidate pairs for unknown contacts to a pair file."""
    tables = read_csv(spark, contact_export), read_input(spark, registry, "voters")
    linking.export_candidate_pairs(*tables, f"{target}/pairs", rules)


def label_pairs(spark, rules, pair_file, target, nicknames=None, single_line=False):
    """Score, select and label the pairs in a pair file."""
    aliases = read_nicknames(spark, nicknames)
    pair_files.label_pair_file(
        spark, pair_file, target, aliases, rules, multiline=not single_line
    )


def apply_verdicts(
    spark, rules, pair_file, pairs, target, nicknames=None, single_line=False
):
    """Resolve each contact's voter match from a saved pair file and review verdicts."""
    reviews = read_input(spark, pairs, "review_pairs")
    aliases = read_nicknames(spark, nicknames)
    pair_files.resume_with_verdicts(
        spark, pair_file, reviews, target, aliases, rules, not single_line
    )


def link(
    spark,
    rules,
    registry,
    contact_export,
    target,
    nicknames=None,
    skip_pairs=False,
    single_line=False,
):
    """Find and label the best-matching voter records for each unknown contact."""
    input_paths = registry, contact_export, nicknames
    linking.link_files(
        spark, *input_paths, target, rules, not skip_pairs, multiline=not single_line
    )


def link_standardized(
    spark, rules, registry, contact_export, target, nicknames=None, single_line=False
):
    """Find each unknown contact's voter id in the copy that standardize-registry stored."""
    contacts = read_csv(spark, contact_export, multiline=not single_line)
    linking.link_standardized(
        contacts, registry, read_nicknames(spark, nicknames), target, rules
    )


def export_profiles(spark, rules, contacts, registry, target, nicknames=None):
    """Export each linked contact's districts, party and voting record."""
    tables = read_input(spark, contacts, "contacts"), read_input(
        spark, registry, "voters"
    )
    outreach.export_voter_profiles(
        *tables, read_nicknames(spark, nicknames), target, rules
    )


def link_raw(spark, rules, source, pages, target, nicknames=None):
    """Run the load, split and link stages, skipping any that have already completed."""
    linking.link_raw_sources(spark, source, pages, nicknames, target, rules)


def relink(spark, rules, contacts, registry, lines, target, nicknames=None):
    """Update the matches in the target directory for a delivery not yet merged into the registry."""
    upkeep.relink(spark, contacts, registry, lines, nicknames, target, rules)


def write_back(spark, rules, contacts, registry, target, nicknames=None):
    """Link stored contacts and write high-confidence matches back to the contacts table."""
    tables = read_parquet(spark, contacts), read_input(spark, registry, "voters")
    primary_matches = linking.primary_matches(
        *tables, read_nicknames(spark, nicknames), rules
    )
    upkeep.write_back(primary_matches, contacts, f"{target}/changes")


def stream_registry(spark, rules, lines, target, every=None):
    """Update the registry from a stream of voter file lines."""
    line_stream = read_parquet_stream(spark, lines, "voter_file_lines")
    voters.maintain_registry(line_stream, StreamTarget(target, every), rules).wait()


def stream_alerts(spark, rules, lines, contacts, registry, target, every=None):
    """Emit alerts when incoming voter file lines match a previously unmatched contact."""
    line_stream = read_parquet_stream(spark, lines, "voter_file_lines")
    tables = read_input(spark, contacts, "contacts"), read_input(
        spark, registry, "voters"
    )
    voters.alert_waiting_contacts(
        line_stream, *tables, StreamTarget(target, every), rules
    ).wait()


def stream_contacts(spark, pages, target, every=None):
    """Update known and unknown contacts from a stream of contact pages."""
    page_stream = read_parquet_stream(spark, pages, "contact_pages")
    downloads.maintain_contacts(page_stream, StreamTarget(target, every)).wait()


def stream_signups(spark, signup_pages, target, every=None):
    """Maintain a sign-up list, deduplicated by email, from a stream of sign-up pages."""
    page_stream = read_parquet_stream(spark, signup_pages, "signup_pages")
    downloads.maintain_signup_list(page_stream, StreamTarget(target, every)).wait()


def stream_progress(spark, pages, signup_pages, target, every=None):
    """Track hourly metrics for the contact and sign-up downloads."""
    streams = read_parquet_stream(spark, pages, "contact_pages"), read_parquet_stream(
        spark, signup_pages, "signup_pages"
    )
    downloads.track_progress(*streams, StreamTarget(target, every)).wait()


def stream_link(spark, rules, contacts, registry, target, nicknames=None, every=None):
    """Link a stream of contacts to the registry."""
    contact_stream = read_parquet_stream(spark, contacts, "contacts")
    tables = read_input(spark, registry, "voters"), read_nicknames(spark, nicknames)
    matches.link_arriving_contacts(
        contact_stream, *tables, StreamTarget(target, every), rules
    ).wait()


def stream_leaders(spark, rules, pairs, target, nicknames=None, every=None):
    """Track each contact's top-ranked pair from a stream of proposed pairs."""
    pair_stream = read_parquet_stream(spark, pairs, "review_pairs")
    aliases = read_nicknames(spark, nicknames)
    matches.track_leading_pairs(
        pair_stream, aliases, StreamTarget(target, every), rules
    ).wait()


def list_expired(spark, output, keep=1):
    """Print an output's expired version directories, one per line, for a retention job to delete."""
    for folder in list_expired_versions(spark, output, keep):
        print(folder)


def query(spark, name, data, target):
    """Run a predefined query on a directory of input tables and write the result as Parquet."""
    available_queries = discover_queries()
    if name not in available_queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(available_queries))}"
        )
    write_parquet(available_queries[name](spark, data), f"{target}/{name}")


COMMANDS = (
    load_registry,
    load_multiline,
    index_registry,
    standardize_registry,
    import_delivery,
    restrict_registry,
    merge_delivery,
    fetch_pages,
    fetch_lists,
    split_contacts,
    split_capped,
    export_signups,
    upsert_contacts,
    build_pairs,
    label_pairs,
    link,
    link_raw,
    link_standardized,
    apply_verdicts,
    export_profiles,
    relink,
    write_back,
    stream_registry,
    stream_alerts,
    stream_contacts,
    stream_signups,
    stream_progress,
    stream_link,
    stream_leaders,
    list_expired,
    query,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules except `*_sql`, keyed by name."""
    module_names = (
        entry.name
        for entry in pkgutil.iter_modules(queries.__path__, "rollmatch.queries.")
    )
    modules = (
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rollmatch", description="Link contacts to a voter registry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option, parameter in inspect.signature(command).parameters.items():
            if option == "rules":
                _add_rule_options(subparser)
            elif option != "spark":
                is_required = parameter.default is parameter.empty
                kwargs = (
                    {"required": True}
                    if is_required
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **kwargs, **_OPTIONS[option]
                )
    return parser


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("linking rules")
    group.add_argument(
        "--counties",
        nargs="+",
        default=DEFAULT_RULES.counties,
        help="served county codes",
    )
    group.add_argument(
        "--surname-threshold",
        type=int,
        default=DEFAULT_RULES.surname_threshold,
        help="similarity, out of 100, from which surnames are alike",
    )
    group.add_argument(
        "--strict", action="store_true", help="give two missing values no point"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if "counties" in options:
        options["rules"] = LinkRules(
            counties=tuple(options.pop("counties")),
            surname_threshold=options.pop("surname_threshold"),
            missing_agrees=not options.pop("strict"),
        )
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("rollmatch").setLevel(logging.INFO)
    command(SparkSession.getActiveSession() or build_session(), **options)
