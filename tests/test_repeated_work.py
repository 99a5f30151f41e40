"""Check that jobs avoid redundant scans and linking. All personal data is synthetic."""

from datetime import UTC, datetime

import pytest

from rollmatch.operators import joins
from rollmatch.plans import evaluation, linking, registry, upkeep
from rollmatch.queries.quality import measure_nickname_gain
from rollmatch.queries.quality_sql import MEASURE_NICKNAME_GAIN_SQL
from rollmatch.schemas import MATCH_COLUMNS
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.tables import write_parquet
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    plans_of_huge_tables,
    raw_line,
    table,
)
from tests.test_linking import CONTACTS, VOTERS

UNMATCHED_VOTERS = [
    {"sboeid": f"S{n}", "lastname": f"S{n}", "rzip5": "10001", "countycode": "24"}
    for n in range(5000)
]


@pytest.fixture
def rows_read(spark, request):
    """Provide a function that runs a job and returns its result and the number of rows its tasks read from files."""
    sc = spark.sparkContext

    def run_and_count_input_rows(job):
        sc.setJobGroup(request.node.name, "counted")
        try:
            result = job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        job_infos = map(
            tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name)
        )
        stage_ids = {
            stage_id
            for info in job_infos
            for stage_id in info.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return result, sum(
            status_store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return run_and_count_input_rows


def delivery(spark, day: int, *voters: dict):
    issued_at = datetime(2025, 6, day, tzinfo=UTC)
    lines = (
        {"line_id": n, "issued_at": issued_at, "raw_line": raw_line(**voter)}
        for n, voter in enumerate(voters)
    )
    return table(spark, "voter_file_lines", *lines)


def prepare_relink_inputs(base_dir, contacts, voters, lines) -> list:
    """Write the input tables and their matches to Parquet, and return the arguments for `relink`."""
    write_parquet(
        linking.find_all_matches(contacts, voters).select(*MATCH_COLUMNS),
        base_dir / "matches",
    )
    inputs = {"contacts": contacts, "registry": voters, "lines": lines}
    for name, df in inputs.items():
        write_parquet(df, base_dir / name)
    return [*(base_dir / name for name in inputs), None, base_dir]


def test_relink_scans_registry_at_most_twice(spark, tmp_path, rows_read):
    tables = table(spark, "contacts", *CONTACTS), table(
        spark, "voters", *VOTERS, *UNMATCHED_VOTERS
    )
    relink_args = prepare_relink_inputs(
        tmp_path, *tables, delivery(spark, 1, VOTERS[0] | {"enrollment": "WOR"})
    )
    result, input_row_count = rows_read(lambda: upkeep.relink(spark, *relink_args))
    assert to_multiset(
        result.rows.select("contact_id", "new_registration_outcome")
    ) == {(1, "WFP"): 1}
    assert len(UNMATCHED_VOTERS) < input_row_count < 2.5 * len(UNMATCHED_VOTERS)


def test_nickname_gain_relinks_only_contacts_whose_match_may_depend_on_a_nickname(
    spark, monkeypatch
):
    linked_ids = {}
    original_link = evaluation.primary_of_blocks

    def link_and_record_ids(blocks, nicknames, rules):
        linked_ids[nicknames is not None] = {
            row.contact_id for row in blocks.contacts.collect()
        }
        return original_link(blocks, nicknames, rules)

    monkeypatch.setattr(evaluation, "primary_of_blocks", link_and_record_ids)
    # Contact 2 is duplicated and gains a point from a nickname. Contact 9's candidates tie only because of a nickname.
    base_contact = {
        "contact_last_name": "Ray",
        "contact_address1": "5 Oak St",
        "contact_zip5": "10001",
    }
    edge_cases = [
        CONTACTS[1],
        CONTACTS[1] | {"contact_id": None},
        base_contact | {"contact_id": 9, "contact_first_name": "Bob"},
    ]
    base_voter = {
        "lastname": "RAY",
        "raddnumber": "5",
        "rstreetname": "OAK ST",
        "rzip5": "10001",
        "countycode": "24",
    }
    tied_voters = [
        base_voter
        | {"sboeid": None, "firstname": "BOB", "rapartment": "2", "dob": "19800101"},
        base_voter | {"sboeid": "R2", "firstname": "ROBERT"},
    ]
    contacts = table(
        spark, "contacts", *CONTACTS, *edge_cases, base_contact | {"contact_id": 10}
    )
    name_pairs = [("robert", "bob"), ("anna", "ann"), ("james", None)]
    nicknames = table(
        spark,
        "nicknames",
        *({"given_name": name, "nickname": nickname} for name, nickname in name_pairs),
    )
    gain = evaluation.compute_nickname_gain(
        contacts, table(spark, "voters", *VOTERS, *tied_voters), nicknames
    )
    assert set(to_multiset(gain)) == {
        ("Perfect match", "Perfect match", 1, 0, 0),
        ("Perfect match", "Cannot be determined", 1, 0, 0),
        ("Strong match", "Strong match", 4, 1, 0),
        ("Cannot be determined", "Cannot be determined", 1, 0, 0),
        (
            "Ineligible: Address outside of NYC",
            "Ineligible: Address outside of NYC",
            1,
            0,
            0,
        ),
        ("Weak match", "Weak match", 1, 0, 0),
    }
    assert linked_ids == {True: {None, *range(1, 11)}, False: {2, 9}}


@pytest.mark.parametrize(
    "broadcast_keys", [joins.BROADCAST_KEYS, 64], ids=["few contacts", "many contacts"]
)
def test_link_files_scans_registry_once(
    spark, tmp_path, monkeypatch, rows_read, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    edge_case_contacts = [
        CONTACTS[0],
        {"contact_last_name": "Nair"},
        {"contact_id": 9, "contact_boe_id": "V9"},
    ]
    edge_case_voters = [
        VOTERS[0],
        {"countycode": "24"},
        VOTERS[1] | {"countycode": "03"},
        {},
    ]
    write_csv(
        table(spark, "contacts", *CONTACTS, *edge_case_contacts), tmp_path / "contacts"
    )
    write_parquet(
        table(spark, "voters", *VOTERS, *UNMATCHED_VOTERS, *edge_case_voters),
        tmp_path / "registry",
    )
    input_paths = tmp_path / "registry", tmp_path / "contacts", None
    result, input_row_count = rows_read(
        lambda: linking.link_files(spark, *input_paths, tmp_path)
    )
    expected_metrics = {
        "contacts_without_id": 1,
        "contacts_read": 10,
        "voters_read": 5011,
        "best_rows": 9,
    }
    assert result.figures.items() >= expected_metrics.items()
    assert len(UNMATCHED_VOTERS) < input_row_count < 1.5 * len(UNMATCHED_VOTERS)


@pytest.mark.parametrize(
    "contacts", [[], [{"contact_id": 1}]], ids=["no contact", "no name"]
)
def test_voters_are_counted_even_if_no_contact_can_be_linked(spark, tmp_path, contacts):
    write_csv(table(spark, "contacts", *contacts), tmp_path / "contacts")
    write_parquet(table(spark, "voters", *VOTERS), tmp_path / "registry")
    metrics = linking.link_files(
        spark, tmp_path / "registry", tmp_path / "contacts", None, tmp_path
    ).figures
    assert (metrics["contacts_read"], metrics["voters_read"], metrics["best_rows"]) == (
        len(contacts),
        9,
        0,
    )


def test_nickname_gain_with_skew_handling_matches_two_full_runs(spark, odd_dir):
    with plans_of_huge_tables(spark):
        assert_matches_sql(
            measure_nickname_gain(spark, odd_dir), odd_dir, MEASURE_NICKNAME_GAIN_SQL
        )
