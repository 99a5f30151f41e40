"""Test that each CLI command passes its options to the correct job."""

from unittest.mock import Mock, create_autospec

import pytest

from rollmatch import LinkRules, cli

JOBS = {
    "load-registry --source s": (cli.registry_jobs, "load_registry"),
    "merge-delivery --lines {lines} --registry r": (
        cli.registry_jobs,
        "merge_delivery",
    ),
    "fetch-pages --url https://crm.example --dialect signups": (
        cli.lists,
        "fetch_lists",
    ),
    "load-multiline --source s": (cli.registry_jobs, "load_multiline_files"),
    "apply-verdicts --pair-file p --pairs {contacts}": (
        cli.pair_files,
        "resume_with_verdicts",
    ),
    "export-profiles --contacts {contacts} --registry {voters}": (
        cli.outreach,
        "export_voter_profiles",
    ),
    "split-contacts --pages {pages}": (cli.contact_jobs, "split_contacts"),
    "export-signups --signup-pages {pages}": (cli.contact_jobs, "export_signups"),
    "upsert-contacts --pages {pages} --contacts c": (
        cli.contact_jobs,
        "upsert_contacts",
    ),
    "build-pairs --registry {voters} --contact-export {export}": (
        cli.linking,
        "export_candidate_pairs",
    ),
    "label-pairs --pair-file p": (cli.pair_files, "label_pair_file"),
    "link-raw --source s --pages p": (cli.linking, "link_raw_sources"),
    "relink --contacts c --registry r --lines l": (cli.upkeep, "relink"),
    "write-back --contacts {contacts} --registry {voters}": (cli.upkeep, "write_back"),
    "stream-registry --lines {landing}": (cli.voters, "maintain_registry"),
    "stream-alerts --lines {landing} --contacts {contacts} --registry {voters}": (
        cli.voters,
        "alert_waiting_contacts",
    ),
    "stream-contacts --pages {landing}": (cli.downloads, "maintain_contacts"),
    "stream-signups --signup-pages {landing}": (cli.downloads, "maintain_signup_list"),
    "stream-progress --pages {landing} --signup-pages {landing}": (
        cli.downloads,
        "track_progress",
    ),
    "stream-link --contacts {landing} --registry {voters}": (
        cli.matches,
        "link_arriving_contacts",
    ),
    "stream-leaders --pairs {landing}": (cli.matches, "track_leading_pairs"),
}


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    """Provide a function that runs a command with an autospecced job and returns the job's positional args."""
    (tmp_path / "export.csv").write_text("contact_id\n1\n")
    tables = dict(
        lines="voter_file_lines",
        pages="contact_pages",
        voters="voters",
        contacts="contacts",
    )
    paths = {option: f"{odd_dir}/{name}.parquet" for option, name in tables.items()}
    monkeypatch.setattr(cli.linking, "primary_matches", Mock())

    def capture_job_args(line: str, module, job_name: str) -> tuple:
        mock_job = create_autospec(getattr(module, job_name))
        monkeypatch.setattr(module, job_name, mock_job)
        argv = line.format(
            **paths, landing=tmp_path, export=tmp_path / "export.csv"
        ).split()
        cli.main([*argv, "--target", "outputs"])
        mock_job.assert_called_once()
        return mock_job.call_args.args

    return capture_job_args


@pytest.mark.parametrize("line", JOBS, ids=lambda line: line.split()[0])
def test_command_calls_job_with_target(run, line):
    assert any("outputs" in str(argument) for argument in run(line, *JOBS[line]))


def test_rule_options_are_parsed_into_link_rules(run):
    line = "link --registry r --contact-export c --skip-pairs"
    line += " --counties 03 24 --surname-threshold 90 --strict"
    rules = LinkRules(counties=("03", "24"), surname_threshold=90, missing_agrees=False)
    assert run(line, cli.linking, "link_files")[1:] == (
        "r",
        "c",
        None,
        "outputs",
        rules,
        False,
    )


@pytest.mark.parametrize(
    ("command", "cap"),
    [
        ("split-contacts", None),
        ("split-contacts --max-records 200", 200),
        ("split-capped", 200_000),
    ],
)
def test_only_split_capped_has_default_record_limit(run, command, cap):
    assert (
        run(f"{command} --pages {{pages}}", cli.contact_jobs, "split_contacts")[-1]
        == cap
    )
