"""Tests for linking contacts to the shared, standardized registry. All personal data is synthetic."""

from contextlib import nullcontext

import pytest

from rollmatch.cli import main
from rollmatch.plans.linking import link_standardized, primary_matches
from rollmatch.plans.registry import store_standardized
from rollmatch.rules import PERFECT_MATCH
from rollmatch.schemas import CONTACT_COLUMNS, REGISTRY_COLUMNS, TABLE_SCHEMAS
from rollmatch.sources.csv_files import write_csv
from rollmatch.sources.tables import read_tables, create_small_dataframe
from tests.helpers import to_multiset, plans_of_huge_tables


@pytest.mark.parametrize("huge", [False, True])
def test_top_scores_match_full_registry_linking(spark, odd_dir, tmp_path, huge):
    contacts_df, voters_df, nicknames_df = read_tables(
        spark, odd_dir, "contacts", "voters", "nicknames"
    )
    expected = to_multiset(
        primary_matches(contacts_df, voters_df, nicknames_df).select(
            "contact_id", "match_strength"
        )
    )
    store_standardized(voters_df, f"{tmp_path}/shared")
    with plans_of_huge_tables(spark) if huge else nullcontext():
        links_df = link_standardized(
            contacts_df, f"{tmp_path}/shared", nicknames_df, str(tmp_path)
        ).rows
    assert (
        expected
        and to_multiset(links_df.select("contact_id", "match_strength")) == expected
    )


def test_cli_standardizes_once_and_filters_by_county(spark, tmp_path):
    # Standardizing this value twice would also strip the second prefix.
    apartment = "Apt Unit B2"
    voter = {
        "firstname": "Ada",
        "lastname": "Quill",
        "raddnumber": "12",
        "rstreetname": "East 117th Street",
    }
    voter |= {
        "rapartment": apartment,
        "rzip5": "10035",
        "countycode": "03",
        "sboeid": "NY1",
    }
    voters = [
        voter,
        voter | {"status": "P"},
        voter | {"countycode": "3", "sboeid": "NY0"},
    ]
    contact = {
        "contact_first_name": "ada",
        "contact_last_name": "quill",
        "contact_address1": "12 E 117 St",
    }
    contact |= {"contact_address2": apartment, "contact_zip5": "10035"}

    def create_df(table_name: str, columns: tuple, rows: list[dict]):
        return create_small_dataframe(
            spark,
            [list(map(row.get, columns)) for row in rows],
            TABLE_SCHEMAS[table_name],
        )

    create_df("voters", REGISTRY_COLUMNS, voters).write.parquet(f"{tmp_path}/registry")
    write_csv(
        create_df("contacts", CONTACT_COLUMNS, [contact | {"contact_id": 7}, contact]),
        f"{tmp_path}/contacts",
    )
    main(
        [
            "standardize-registry",
            "--registry",
            f"{tmp_path}/registry",
            "--target",
            f"{tmp_path}/shared",
        ]
    )
    input_args = [
        "--registry",
        f"{tmp_path}/shared",
        "--contact-export",
        f"{tmp_path}/contacts",
    ]
    main(
        [
            "link-standardized",
            *input_args,
            "--target",
            str(tmp_path),
            "--counties",
            "03",
        ]
    )

    links_df = spark.read.parquet(f"{tmp_path}/links")
    summary_df = links_df.select(
        "contact_id", "voter_boe_id", "match_strength", "best_rows", "match_type"
    )
    assert summary_df.collect() == [(7, "NY1", 7, 1, PERFECT_MATCH)]
    assert spark.read.parquet(f"{tmp_path}/quarantine/contacts").count() == 1
