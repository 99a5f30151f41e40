"""Test jobs and reports on small, handwritten inputs. All people and API pages are synthetic."""

import json
import logging

from rollmatch.learning import rule_mining
from rollmatch.plans import contacts, match_reports, outreach, registry
from rollmatch.queries import links
from rollmatch.sources.tables import read_parquet, create_small_dataframe, write_parquet
from tests.helpers import to_multiset, read_csv_rows, get_physical_plan, table


def pages(spark, key: str, *record_lists: list | None):
    rows = (
        {
            "page_id": page,
            "download_id": 1,
            "page_offset": 100 * page,
            "response_body": json.dumps({key: records}),
        }
        for page, records in enumerate(record_lists)
    )
    return table(spark, "contact_pages", *rows)


def test_status_is_stale_only_when_recorded_party_differs_from_registry(spark):
    cases = {
        1: ("Democrat", "V1", "DEM"),
        2: ("Democrat", "V2", "REP"),
        3: ("", "V3", "DEM"),
        4: ("Unsure", "V4", "DEM"),
        5: ("Other", "V5", "CON"),
        6: ("Other", "V6", "DEM"),
        7: ("WFP", " v7\t", "BLK"),
        8: ("Not Registered", "V8", "OTH"),
        9: ("WFP", "V9", None),
    }
    contact_rows = (
        {
            "contact_id": case_id,
            "contact_registration_status": status,
            "contact_boe_id": voter_id,
        }
        for case_id, (status, voter_id, _) in cases.items()
    )
    voters = (
        {"sboeid": f"V{case_id}", "enrollment": case[2]}
        for case_id, case in cases.items()
    )
    stale_df = match_reports.detect_stale_statuses(
        table(spark, "contacts", *contact_rows), table(spark, "voters", *voters)
    )
    assert sorted(stale_df.drop("is_purged").collect()) == [
        (2, "V2", "Democrat", "Republican"),
        (6, "V6", "Other", "Democrat"),
        (7, "V7", "WFP", "Unaffiliated"),
    ]


def test_large_download_is_truncated_only_when_capped_and_reports_dropped_records(
    spark, tmp_path
):
    record_lists = [[{}] * 10_000] * 21
    signups = contacts.export_signups(
        pages(spark, "list", *record_lists), tmp_path / "signups"
    )
    assert signups.figures == {"signups_downloaded": 210_000}
    pages_df = pages(spark, "data", *record_lists)
    assert (
        contacts.split_contacts(pages_df, tmp_path / "whole").figures[
            "contacts_downloaded"
        ]
        == 210_000
    )
    capped_metrics = contacts.split_capped_contacts(
        pages_df, tmp_path / "capped", max_records=5
    ).figures
    assert (
        capped_metrics["contacts_downloaded"],
        capped_metrics["records_left_out"],
    ) == (10_000, 200_000)


def test_split_contacts_logs_first_five_contacts(spark, tmp_path, caplog):
    records = [
        {"custom_user_properties": {"boe-state-file-id": f"V{n}"}} for n in range(7)
    ]
    with caplog.at_level(logging.INFO, "rollmatch"):
        contacts.split_contacts(
            pages(spark, "data", records[:3], records[3:]), tmp_path
        )
    assert [f"'V{n}'" in caplog.text for n in range(7)] == [True] * 5 + [False] * 2


def test_upsert_quarantines_invalid_pages_and_records_without_id(spark, tmp_path):
    write_parquet(table(spark, "contacts", {"contact_id": 1}), tmp_path / "contacts")
    pages_df = pages(spark, "data", [{"id": 2}, {"first_name": "Nobody"}], None)
    merged_df = contacts.upsert_contacts(
        pages_df, tmp_path / "contacts", tmp_path / "aside"
    ).rows
    assert sorted(row.contact_id for row in merged_df.collect()) == [1, 2]
    assert to_multiset(
        read_parquet(spark, tmp_path / "aside/pages").select("page_id")
    ) == {(1,): 1}
    assert to_multiset(
        read_parquet(spark, tmp_path / "aside/records").select("contact_first_name")
    ) == {("Nobody",): 1}


def test_review_sample_export_includes_sample_weights(spark, tmp_path):
    labels = [
        (contact_id, "Weak match" if contact_id else "Strong match")
        for contact_id in range(7)
    ]
    primary_matches = create_small_dataframe(
        spark, labels, "contact_id bigint, match_type string"
    )
    match_reports.export_review_sample(primary_matches, tmp_path / "sample", draws=2)
    sample = [
        (row["match_type"], row["draw_no"], row["sample_weight"])
        for row in read_csv_rows(tmp_path / "sample")
    ]
    assert sample == [
        ("Strong match", "1", "1.0"),
        ("Weak match", "1", "3.0"),
        ("Weak match", "2", "3.0"),
    ]


def test_link_signups_exports_matched_and_unmatched_rows(spark, tmp_path, monkeypatch):
    signups = (
        {"signup_last_name": name, "signup_zip_code": "10001"}
        for name in ("Lee", "Lee", "Nobody")
    )
    voter = {"sboeid": "V1", "lastname": "LEE", "rzip5": "10001", "countycode": "24"}
    for name, rows in {"signups": signups, "voters": [voter], "nicknames": []}.items():
        write_parquet(table(spark, name, *rows), tmp_path / f"{name}.parquet")
    monkeypatch.setattr(links, "scratch_path", lambda *_: tmp_path / "export")
    links.link_signups(spark, tmp_path)
    columns = ("signup_last_name", "signup_rows", "voter_boe_id")
    exported = sorted(
        tuple(map(row.get, columns)) for row in read_csv_rows(tmp_path / "export")
    )
    assert exported == [("Lee", "2", "V1"), ("Nobody", "1", "")]


def test_extend_nicknames_adds_only_entries_with_enough_support(spark, tmp_path):
    first_names = ["Peg"] * 20 + ["Zed"]
    contact_rows = (
        {
            "contact_boe_id": f"V{n}",
            "contact_last_name": "Lee",
            "contact_first_name": name,
        }
        for n, name in enumerate(first_names)
    )
    voters = (
        {"sboeid": f"V{n}", "lastname": "LEE", "firstname": "MARGARET"}
        for n in range(len(first_names))
    )
    nicknames = table(spark, "nicknames", {"given_name": "robert", "nickname": "bob"})
    tables = table(spark, "contacts", *contact_rows), table(spark, "voters", *voters)
    evidence = rule_mining.nickname_evidence(*tables, nicknames)
    rule_mining.extend_nicknames(nicknames, evidence, tmp_path / "nicknames")
    assert sorted(read_parquet(spark, tmp_path / "nicknames").collect()) == [
        ("margaret", "peg"),
        ("robert", "bob"),
    ]


def test_profiles_and_turnout_count_each_election_once(spark, tmp_path):
    histories = [
        "20241105 GE(P); 2024 General Election(A);2022 pr;202 GE",
        "2024 GE",
        None,
    ]
    voters = (
        {"sboeid": f"V{n}", "ad": "54", "countycode": "24", "voterhistory": history}
        for n, history in enumerate(histories)
    )
    tables = (
        table(spark, "contacts", {"contact_id": 9, "contact_boe_id": " v0"}),
        table(spark, "voters", *voters),
        None,
    )
    outreach.export_voter_profiles(*tables, tmp_path)
    [profile] = read_csv_rows(tmp_path / "profiles_export")
    assert list(profile.values())[-4:] == ["54", "1", "1", "2024"]
    assert sorted(outreach.compute_turnout_by_district(*tables).collect()) == [
        ("54", 2022, "PR", 3, 1, 1, 1, 1 / 3, 1.0),
        ("54", 2024, "GE", 3, 2, 1, 1, 2 / 3, 1.0),
    ]


def test_registry_partitions_are_pruned_to_contact_zip_buckets(spark, tmp_path):
    voters = (
        {"sboeid": f"V{code}", "rzip5": str(code), "countycode": "24"}
        for code in range(10001, 10021)
    )
    partitioned_df = registry.store_by_zip(
        table(spark, "voters", *voters), tmp_path / "registry"
    )
    pruned_df = registry.prune_registry_partitions(
        partitioned_df, table(spark, "contacts", {"contact_zip5": "10007-1234"})
    )
    assert (
        "V10007" in {row.sboeid for row in pruned_df.collect()}
        and pruned_df.count() < 4
    )
    assert (
        "zip_bucket"
        in get_physical_plan(pruned_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )
