"""Test the linking job on a dataset small enough to verify by hand. All personal data is synthetic."""

import json

import pytest

from rollmatch import LinkRules, cli
from rollmatch.operators.shortlist import build_shortlist
from rollmatch.plans import linking
from rollmatch.schemas import MATCH_COLUMNS
from rollmatch.sources import scratch
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.tables import read_parquet, read_tables, write_parquet
from tests.helpers import to_multiset, read_csv_rows, get_physical_plan, raw_line, table

_VOTER_FIELDS = "sboeid firstname lastname raddnumber rstreetname rapartment rzip5 enrollment mailadd1"
VOTERS = [
    dict(zip(_VOTER_FIELDS.split(), values), countycode="24")
    for values in [
        ("V1", "ANNA", "RIVERA", "210", "EAST 117 STREET", "4C", "10035", "DEM"),
        ("V2", "ROBERT", "CHEN", "55", "OCEAN PARKWAY", None, "11218", "BLK"),
        ("V3", "MARIA", "LOPEZ", "9", "GRAND STREET", "2", "10002", "WOR"),
        ("V4", "JAMES", "OKAFOR", "700", "PARK AVENUE", "1A", "10021", "REP"),
        (
            "V5",
            "JAMES",
            "OKAFOR",
            "700",
            "PARK AVENUE",
            "1A",
            "10021",
            "DEM",
            "PO BOX 5",
        ),
        ("V6", "LENA", "FISK", "3", "MAIN STREET", None, "10701", "DEM"),
        ("V7", "OMAR", "HADDAD", "37-12", "80 STREET", None, "11372", "CON"),
        ("V8", "PRIYA", "NAIR", "14", "BAY STREET", "3", "10301", "OTH"),
        ("V9", "DEV", "NAIR", "90", "HILL ROAD", "5", "10301", "DEM"),
    ]
]
_CONTACT_FIELDS = "id first_name last_name address1 address2 zip5"
CONTACTS = [
    {f"contact_{name}": value for name, value in zip(_CONTACT_FIELDS.split(), values)}
    for values in [
        (1, "Anna", "Rivera", "210 E 117th St", "Apt. 4-C", "10035-1234"),
        (2, "Bob", "Chen", "55 Ocean Pkwy", None, "11218"),
        (3, "Maria", "Lopez-Diaz", "9 Grand St", "#2", "10002"),
        (4, "James", "Okafor", "700 Park Ave", "1a", "10021"),
        (5, "Lena", "Fisk", "3 Main St", None, "10701"),
        (6, "Omar", "Haddad", "37-12 80th St", None, "11372"),
        (7, "Sam", "Nair", "1 Elm St", "9", "10301"),
        (8, "Zoe", "Quill", "2 Elm St", None, "10035"),
    ]
]
OUTCOME_COLUMNS = "contact_id voter_boe_id match_strength match_type is_duplicate registration_outcome".split()
EXPECTED = [
    (1, "V1", 7, "Perfect match", 0, "Democrat"),
    (2, "V2", 5, "Strong match", 0, "Unaffiliated"),
    (3, "V3", 6, "Strong match", 0, "WFP"),
    (4, "V4", 7, "Cannot be determined", 1, "Republican"),
    (4, "V5", 7, "Cannot be determined", 0, "Democrat"),
    (5, "V6", 7, "Ineligible: Address outside of NYC", 0, "Not eligible"),
    (6, "V7", 5, "Strong match", 0, "Cannot Be Determined"),
    (7, "V8", 2, "Weak match", 0, "Not registered"),
    (7, "V9", 2, "Weak match", 1, "Democrat"),
]


def outcomes(matches) -> list[tuple]:
    return sorted(to_multiset(matches.select(OUTCOME_COLUMNS)).elements())


@pytest.fixture
def people(spark):
    return table(spark, "contacts", *CONTACTS), table(spark, "voters", *VOTERS)


def test_link_command_writes_pairs_matches_and_sorted_export(
    spark, people, tmp_path, caplog
):
    write_csv(people[0], tmp_path / "contacts")
    write_parquet(people[1], tmp_path / "registry")
    options = {"registry": "registry", "contact-export": "contacts", "target": "out"}
    cli.main(
        ["link", *(f"--{option}={tmp_path / name}" for option, name in options.items())]
    )

    assert outcomes(read_parquet(spark, tmp_path / "out/matches")) == EXPECTED
    assert len(read_csv_rows(tmp_path / "out/candidate_pairs")) == 14
    assert (
        "contacts_read=8, voters_read=9, candidate_pairs=14, best_rows=9" in caplog.text
    )
    exported_rows = read_csv_rows(tmp_path / "out/export")
    assert tuple(exported_rows[0]) == MATCH_COLUMNS
    sort_keys = [
        (int(row["match_strength"]), int(row["non_null_count"]))
        for row in exported_rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_nicknames_and_custom_rules_affect_scores(spark, people):
    nicknames = table(spark, "nicknames", {"given_name": "robert", "nickname": "bob"})
    rules = LinkRules(
        missing_agrees=False, zip_ranges=((10701, 11218),), strong_score=4
    )
    matches = {
        row.contact_id: row
        for row in linking.primary_matches(*people, nicknames, rules).collect()
    }
    assert (
        matches[2].nickname_match,
        matches[2].apt_num_match,
        matches[2].match_type,
    ) == (1, 0, "Strong match")
    assert (matches[5].match_strength, matches[5].match_type) == (6, "Perfect match")
    assert matches[1].registration_outcome == "Not eligible"


def make_same_surname_tables(spark, count: int) -> tuple:
    """So many contacts and voters who share a surname, a ZIP and the lack of a unit, and nothing else."""
    contact = {
        "contact_first_name": "Ann",
        "contact_last_name": "Lee",
        "contact_address1": "1 A St",
    }
    voter = {
        "firstname": "BO",
        "lastname": "LEE",
        "raddnumber": "2",
        "rstreetname": "B",
        "countycode": "24",
    }
    return (
        table(
            spark,
            "contacts",
            *(
                {**contact, "contact_zip5": "10001", "contact_id": n}
                for n in range(count)
            ),
        ),
        table(
            spark,
            "voters",
            *({**voter, "rzip5": "10001", "sboeid": f"V{n:04d}"} for n in range(count)),
        ),
    )


def test_ties_are_counted_without_being_materialized(spark, monkeypatch):
    row_counts, original_store = [], scratch._store

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    matches = linking.primary_matches(*make_same_surname_tables(spark, 1500))
    assert to_multiset(
        matches.select("voter_boe_id", "match_strength", "best_rows")
    ) == {("V0000", 3, 1500): 1500}
    assert max(row_counts) <= 4 * 1500


def make_nested_records() -> list[dict]:
    return [
        {
            **{
                key: contact[f"contact_{key}"]
                for key in ("id", "first_name", "last_name")
            },
            "address": {
                "address1": contact["contact_address1"],
                "address2": contact["contact_address2"],
                "zip_code": contact["contact_zip5"],
            },
        }
        for contact in CONTACTS
    ]


def test_cli_end_to_end_from_raw_sources_to_refreshed_export(
    spark, tmp_path, monkeypatch
):
    first_page = json.dumps(
        {"data": make_nested_records(), "list": [{"email": "a@mail.test"}]}
    )

    def fake_transport(url):
        return 200, (
            first_page if url.endswith("offset=0") else '{"data": [], "list": []}'
        )

    monkeypatch.setattr(cli.service, "HttpTransport", lambda headers: fake_transport)
    (tmp_path / "voters.txt").write_bytes(
        b"\n".join(raw_line(**voter) for voter in VOTERS)
    )
    (tmp_path / "later.txt").write_bytes(
        raw_line(**VOTERS[0] | {"enrollment": "WOR", "mailadd1": "A\nB"})
    )
    input_args = "--registry {0}/by_zip --contact-export {0}/contacts/unknown"
    for command in (
        "load-registry --source {0}/voters.txt --target {0}",
        "index-registry --registry {0}/registry --target {0}/by_zip",
        "fetch-lists --url https://crm.example --signup-url https://list.example --target {0}",
        f"link {input_args} --target {{0}}",
        "import-delivery --source {0}/later.txt --issued-at 2025-06-01 --multiline --target {0}/lines",
        "relink --contacts {0}/contacts/contacts --registry {0}/registry --lines {0}/lines --target {0}",
    ):
        cli.main(command.format(tmp_path).split())
    assert outcomes(read_parquet(spark, tmp_path / "matches")) == [
        (*EXPECTED[0][:-1], "WFP"),
        *EXPECTED[1:],
    ]
    [updated_row] = (
        row for row in read_csv_rows(tmp_path / "export") if row["contact_id"] == "1"
    )
    assert (
        updated_row["registration_outcome"],
        updated_row["voter_mailing_address1"],
    ) == ("WFP", "A\nB")
    assert [
        row["signup_email"] for row in read_csv_rows(tmp_path / "signups/export")
    ] == ["a@mail.test"]


def test_link_raw_sources_skips_completed_stages_on_restart(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "voters.txt").write_bytes(
        b"\n".join([*(raw_line(**voter) for voter in VOTERS), b'"cut off'])
    )
    records = make_nested_records()
    body = json.dumps({"data": [*records, {**records[0], "id": None}]})
    page = {"page_id": 1, "download_id": 1, "page_offset": 0, "response_body": body}
    write_parquet(table(spark, "contact_pages", page), tmp_path / "pages")

    def run_pipeline():
        source_paths = tmp_path / "voters.txt", tmp_path / "pages"
        return linking.link_raw_sources(spark, *source_paths, None, tmp_path / "out")

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(linking, "link_files", raise_interrupted)
        run_pipeline()
    monkeypatch.setattr(linking, "load_registry", raise_interrupted)
    monkeypatch.setattr(linking, "split_contacts", raise_interrupted)
    result = run_pipeline()
    assert outcomes(result.rows) == EXPECTED
    completed_stage_metrics = {
        "lines_quarantined": 1,
        "rows_kept": 9,
        "contacts_downloaded": 9,
    }
    assert result.figures.items() >= completed_stage_metrics.items()
    assert read_parquet(spark, tmp_path / "out/quarantine/records").count() == 1

    (tmp_path / "voters.txt").write_bytes(raw_line(**VOTERS[0]))
    with pytest.raises(InterruptedError):
        run_pipeline()


def test_physical_plan_prunes_registry_scan_and_has_one_python_udf_node(
    spark, sample_dir
):
    contacts, voters, nicknames = read_tables(
        spark, sample_dir, "contacts", "voters", "nicknames"
    )
    plan = get_physical_plan(
        build_shortlist(
            linking.build_unknown_contact_blocks(contacts, voters), nicknames
        )
    )
    assert "PushedFilters: [In(countycode" in plan
    assert "voterhistory" not in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert plan.count("EvalPython") == 1
