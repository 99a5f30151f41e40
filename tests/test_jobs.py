"""Tests for the side outputs of the batch jobs and their behavior on reruns."""

import csv
from collections import Counter

import pytest

from rollmatch import cli
from rollmatch.operators import paging
from rollmatch.plans import contacts, identities, linking, registry, upkeep
from rollmatch.queries import people, shared_sql
from rollmatch.queries.voter_files_sql import MERGE_VOTER_DELIVERY_SQL
from rollmatch.schemas import CONTACT_COLUMNS, MATCH_COLUMNS
from rollmatch.sources.tables import (
    read_parquet,
    read_table,
    read_tables,
    create_small_dataframe,
    table_path,
    write_parquet,
)
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    read_csv_rows,
    reference_greedy_assignment,
    plans_of_huge_tables,
    run_sql,
    table,
)


def test_restrict_registry_is_idempotent(spark, tmp_path):
    county_codes = ["24", "24", " 24", "03", "", None]
    table(
        spark, "voters", *({"countycode": code} for code in county_codes)
    ).write.parquet(str(tmp_path / "voters"))
    result = registry.restrict_registry(spark, tmp_path / "voters")
    assert result.figures == {"rows_before": 6, "rows_after": 2}
    cli.main(
        [
            "restrict-registry",
            f"--registry={tmp_path / 'voters'}",
            "--counties",
            "24",
            "03",
        ]
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "voters")).select("countycode")
    ) == {("24",): 2}


def test_paging_keeps_whole_pages_until_record_limit_or_empty_page(spark):
    page_sizes_by_download = {1: [2, 2, 2], 2: [2, 0, 2], 3: [1, 2, 2, 0], 4: [1, 1]}
    rows = [
        (download_id, 2 * page_index, 10 * download_id + page_index, size)
        for download_id, sizes in page_sizes_by_download.items()
        for page_index, size in enumerate(sizes)
    ]
    pages = create_small_dataframe(
        spark, rows, "download_id int, page_offset int, page_id int, record_count int"
    )
    limited_pages = paging.limit_pages_by_records(
        paging.pages_before_end(pages), max_records=3
    )
    assert dict(limited_pages.groupBy("download_id").sum("record_count").collect()) == {
        1: 4,
        2: 2,
        3: 3,
        4: 2,
    }


def test_split_contacts_exports_each_contact_once(spark, odd_dir, tmp_path):
    result = contacts.split_contacts(
        read_table(spark, odd_dir, "contact_pages"), tmp_path, table="members"
    )
    known = read_csv_rows(tmp_path / "known")
    unknown = read_csv_rows(tmp_path / "unknown")
    assert (tuple(known[0]), tuple(unknown[0])) == (
        CONTACT_COLUMNS,
        ("row_index", *CONTACT_COLUMNS),
    )
    assert sorted(int(row["row_index"]) for row in unknown) == list(
        range(result.figures["contacts_unknown"])
    )
    assert len(known) + len(unknown) == result.figures["contacts_downloaded"]
    assert to_multiset(spark.table("members")) == to_multiset(result.rows)


def test_write_back_fills_only_missing_ids_from_unique_strong_matches(spark, tmp_path):
    existing_rows = [(1, None), (1, ""), (2, None), (3, None), (4, None)]
    rows = (
        {"contact_id": contact_id, "contact_boe_id": boe_id}
        for contact_id, boe_id in existing_rows
    )
    write_parquet(table(spark, "contacts", *rows), tmp_path / "contacts")
    match_rows = [
        (1, "V1", 1, "Strong match"),
        (2, "V2", 2, "Perfect match"),
        (3, "V3", 1, "Weak match"),
    ]
    schema = "contact_id bigint, voter_boe_id string, best_rows int, match_type string"
    matches = create_small_dataframe(
        spark, [*match_rows, (4, None, 1, "Strong match")], schema
    )
    matches = matches.selectExpr("*", "'WFP' AS registration_outcome")
    for _ in range(2):
        result = upkeep.write_back(matches, tmp_path / "contacts", tmp_path / "changes")
        actual = set(
            to_multiset(
                result.rows.select("contact_id", "contact_boe_id", "was_filled")
            )
        )
        assert actual == {
            (1, "V1", True),
            *((*row, False) for row in existing_rows[1:]),
        }
        assert [list(row.values()) for row in read_csv_rows(tmp_path / "changes")] == [
            ["1", "V1", "WFP"]
        ]


def test_incremental_relink_matches_full_run_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    initial_matches = linking.find_all_matches(
        *read_tables(spark, sample_dir, "contacts", "voters", "nicknames")
    )
    stored_matches = write_parquet(
        initial_matches.select(*MATCH_COLUMNS), tmp_path / "matches"
    )
    initial_linked_count = stored_matches.filter("is_duplicate = 0").count()
    table_names = ("contacts", "voters", "voter_file_lines", "nicknames")
    input_paths = [table_path(sample_dir, name) for name in table_names]
    changes = to_multiset(upkeep.relink(spark, *input_paths, tmp_path).rows)
    rerun = upkeep.relink(spark, *input_paths, tmp_path)

    assert to_multiset(rerun.rows) == changes
    assert (
        0 < rerun.figures["changed"] < rerun.figures["relinked"] < initial_linked_count
    )
    merged_voters_sql = (
        f"FROM ({MERGE_VOTER_DELIVERY_SQL}) WHERE {shared_sql.SERVED_COUNTY_FILTER}"
    )
    full_run_sql = f"SELECT * EXCLUDE (best_rows) FROM ({shared_sql.linked(voters=merged_voters_sql)})"
    assert_matches_sql(
        read_parquet(spark, tmp_path / "matches"), sample_dir, full_run_sql
    )


def test_merge_contacts_maps_each_contact_to_its_surviving_record(spark, tmp_path):
    rows = [
        {"contact_id": 1, "contact_email": "a@mail.test"},
        {
            "contact_id": 2,
            "contact_email": "A@mail.test",
            "contact_phone_number": "100-555-0100",
        },
        {"contact_id": 3, "contact_phone_number": "+11005550100"},
        {"contact_id": 4},
    ]
    identities.merge_contacts(table(spark, "contacts", *rows), tmp_path)
    assert dict(read_parquet(spark, tmp_path / "survivors").collect()) == {
        1: 2,
        2: 2,
        3: 2,
        4: 4,
    }


def test_one_to_one_assignment_matches_greedy_reference_on_strong_pairs(spark, odd_dir):
    strong_pairs_sql = f"""
        SELECT contact_id, voter_boe_id, max(match_strength)
        FROM ({shared_sql.scored(shared_sql.candidate_pairs())})
        WHERE match_strength >= 5 AND voter_boe_id IS NOT NULL GROUP BY ALL"""
    pairs = list(to_multiset(run_sql(odd_dir, strong_pairs_sql)))
    best_scores = {
        contact_id: score
        for contact_id, _, score in sorted(pairs, key=lambda pair: pair[2])
    }
    expected = [
        (*pair, pair[2] < best_scores[pair[0]])
        for pair in reference_greedy_assignment(pairs)
    ]
    assert any(is_fallback for *_, is_fallback in expected)
    with plans_of_huge_tables(spark):
        assert to_multiset(people.assign_one_to_one(spark, odd_dir)) == Counter(
            expected
        )


def test_cli_runs_query_by_name_and_rejects_unknown_names(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name=check_zip_eligibility",
            f"--data={odd_dir}",
            f"--target={tmp_path}",
        ]
    )
    output_df = read_parquet(spark, tmp_path / "check_zip_eligibility")
    assert output_df.count() == read_table(spark, odd_dir, "contacts").count()
    with pytest.raises(SystemExit, match="unknown query"):
        cli.main(
            ["query", "--name=nothing", f"--data={odd_dir}", f"--target={tmp_path}"]
        )
