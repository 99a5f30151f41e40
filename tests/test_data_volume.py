"""Test how much data the jobs shuffle, write and broadcast. All test data is synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from rollmatch.operators import joins, near_matches, selection
from rollmatch.operators.candidate_counts import distinct_versions
from rollmatch.operators.graph import edges_within_groups
from rollmatch.operators.sides import LinkInputs
from rollmatch.plans import linking, registry
from rollmatch.sources import scratch
from rollmatch.sources.csv_files import read_csv, write_csv
from rollmatch.sources.tables import create_small_dataframe, write_parquet
from tests.helpers import to_multiset, get_max_shuffle_rows, table
from tests.test_linking import make_same_surname_tables


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def stored(monkeypatch):
    """Record the columns and row count of each scratch table written."""
    table_stats, original_store = [], scratch._store

    def store_spy(df, path):
        written_df = original_store(df, path)
        table_stats.append((written_df.columns, written_df.count()))
        return written_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    return table_stats


@pytest.mark.parametrize("large", [False, True])
def test_prefilter_with_many_keys_bounds_broadcast_size_and_keeps_all_matches(
    spark, monkeypatch, large
):
    broadcast_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_counts.append(df.count()) or original_broadcast(df),
    )
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 250)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    filtered_rows = to_multiset(joins.prefilter_by_keys(df, keys_df, ["key"], large))
    assert to_multiset(keys_df) <= filtered_rows and filtered_rows.total() < 3500
    assert sum(broadcast_counts) <= (1000 if large else 250)


@pytest.mark.parametrize("keys", [800, 8000])
def test_key_filter_is_packed_into_few_broadcast_rows(spark, monkeypatch, keys):
    broadcast_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_counts.append(df.count()) or original_broadcast(df),
    )
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 1000)
    filtered_rows = to_multiset(
        joins.prefilter_by_keys(spark.range(10 * keys), spark.range(keys), ["id"])
    )
    assert (
        to_multiset(spark.range(keys)) <= filtered_rows
        and filtered_rows.total() < 1.5 * keys
    )
    assert sum(broadcast_counts) <= 125


def test_bloom_flag_matches_keys_of_different_types(spark):
    df = spark.range(100)
    flagged_df = joins.with_bloom_flag(
        df, df.selectExpr("int(id) AS id"), ["id"], "may_occur"
    )
    assert flagged_df.filter("may_occur").count() == 100


def test_unmatched_bands_are_not_materialized_across_batches(
    spark, monkeypatch, stored
):
    rng = random.Random(7)
    texts = list(
        enumerate("".join(rng.choices("ABCDEFGHIJKLMNOP", k=40)) for _ in range(1000))
    )
    typos = [(key, text[:20] + "x" + text[21:]) for key, text in texts[:50]]
    input_dfs = [
        create_small_dataframe(spark, rows, "id int, text string")
        for rows in (typos, texts)
    ]
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 25)
    pairs = near_matches.find_similar_pairs(*input_dfs, 0.7).collect()
    assert sorted(row[:2] for row in pairs) == [(key, key) for key in range(50)]
    batch_sizes = [
        count for columns, count in stored if {"right_key", "band"} <= set(columns)
    ]
    assert len(batch_sizes) == 2 and sum(batch_sizes) < 3 * len(texts)


def test_tiled_similarity_join_materializes_few_bands_and_keeps_all_pairs(
    spark, monkeypatch, stored
):
    rng = random.Random(3)
    street = "".join(rng.choices("ABCDEFGHIJKLMNOP", k=120))
    df = create_small_dataframe(
        spark,
        [(key, f"{key:03d} {street}") for key in range(200)],
        "id int, text string",
    )
    monkeypatch.setattr(joins, "TILE_SIDE", 100)
    pairs_df = near_matches.find_similar_pairs(df, df.toDF("other_id", "text"), 0.7)
    assert pairs_df.count() == 200 * 200
    assert any("_left_strip" in columns and "band" in columns for columns, _ in stored)
    band_counts = [
        count
        for columns, count in stored
        if columns[0] == "right_key" and columns[-1] == "band"
    ]
    assert 0 < sum(band_counts) < 8 * 200


def test_only_potential_top_ranked_ties_are_fully_compared(spark, monkeypatch):
    compared_dfs, mark_ties = [], selection.mark_ties
    monkeypatch.setattr(
        selection,
        "mark_ties",
        lambda df, *args: compared_dfs.append(df) or mark_ties(df, *args),
    )
    matches = linking.find_all_matches(*make_same_surname_tables(spark, 20))
    expected = {(f"V{n:04d}", int(n > 0), 20): 20 for n in range(20)}
    assert (
        to_multiset(matches.select("voter_boe_id", "is_duplicate", "best_rows"))
        == expected
    )
    assert [df.count() for df in compared_dfs] == [20]


def test_dense_and_sparse_tie_handling_agree_on_case_only_differences(
    spark, monkeypatch
):
    zips = ("1001a", "1001A", "10001")
    contacts = [
        {
            "contact_id": key,
            "contact_last_name": "Lee",
            "contact_zip5": zip_code,
            "contact_email": email,
        }
        for key, contact_zips in ((1, zips), (2, zips[2:]), (None, zips[2:]))
        for zip_code in contact_zips
        for email in (None, "a@mail.test", "b@mail.test")
    ]
    voters = [
        {
            "sboeid": key,
            "lastname": "LEE",
            "rzip5": zip_code,
            "dob": dob,
            "countycode": "24",
        }
        for key, dob in (
            ("v1", None),
            ("v2", "1"),
            ("V2", "1"),
            ("V2", "2"),
            ("V3", "1"),
            ("", "1"),
        )
        for zip_code in zips
    ]
    input_dfs = table(spark, "contacts", *contacts), table(spark, "voters", *voters)
    results = []
    for pairs_per_row in (0, 1000):
        monkeypatch.setattr(joins, "SPARSE_PAIRS_PER_ROW", pairs_per_row)
        results.append(to_multiset(linking.find_all_matches(*input_dfs)))
    assert results[0] == results[1] != {}


def test_large_pair_export_writes_all_pairs_to_bounded_gzip_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(linking, "PAIRS_PER_PART", 10)
    contacts, voters = make_same_surname_tables(spark, 5)
    write_csv(contacts, tmp_path / "contacts")
    write_parquet(voters, tmp_path / "registry")
    linking.link_files(
        spark, tmp_path / "registry", tmp_path / "contacts", None, tmp_path
    )
    parts = [
        gzip.decompress(part.read_bytes()).splitlines()
        for part in tmp_path.glob("candidate_pairs/part-*")
    ]
    assert parts and all(
        lines[0].startswith(b"contact_id,") and len(lines) <= 11 for lines in parts
    )
    assert to_multiset(read_csv(spark, tmp_path / "candidate_pairs")) == to_multiset(
        linking.candidate_pairs(contacts, voters)
    )


def test_lower_ranked_pairs_in_sparse_blocks_are_not_materialized(spark, stored):
    contacts, voters = make_same_surname_tables(spark, 50)
    voters = voters.withColumn(
        "firstname", expr("if(sboeid = 'V0007', 'ANNE', firstname)")
    )
    nicknames = table(spark, "nicknames", {"given_name": "anne", "nickname": "ann"})
    primary_matches = linking.primary_matches(
        contacts.filter("contact_id < 2"), voters, nicknames
    )
    assert to_multiset(primary_matches.select("voter_boe_id", "best_rows")) == {
        ("V0007", 1): 2
    }
    assert max(count for _, count in stored) == 2


def test_only_matched_voter_details_are_shuffled(shuffling):
    voters = shuffling.range(1000).selectExpr(
        "id AS voter_row", "'' AS block_zip", "string(id) AS voter_dob"
    )
    pairs = shuffling.range(10).selectExpr("id AS contact_row", "7 * id AS voter_row")
    enriched_df = LinkInputs(pairs.select("contact_row"), voters).with_details(pairs)
    assert get_max_shuffle_rows(enriched_df, "voter_dob") == 10
    assert set(to_multiset(enriched_df)) == {(n, 7 * n, str(7 * n)) for n in range(10)}


def test_single_version_keys_are_flagged_without_shuffle(shuffling):
    versions = distinct_versions(
        shuffling.range(1000).selectExpr("id % 990 AS key", "id AS name"), ["key"]
    )
    assert 20 <= get_max_shuffle_rows(versions, "name") < 100
    assert to_multiset(versions) == {
        (n % 990, n, 10 <= n < 990): 1 for n in range(1000)
    }


def test_large_pair_export_is_compressed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linking, "PAIRS_PER_PART", 500)
    result = linking.export_candidate_pairs(
        *make_same_surname_tables(spark, 30), tmp_path / "pairs"
    )
    assert to_multiset(result.rows) == to_multiset(read_csv(spark, tmp_path / "pairs"))
    assert result.figures["pairs"] == 900
    compressed = b"".join(part.read_bytes() for part in tmp_path.glob("pairs/part-*"))
    assert 5 * len(compressed) < len(gzip.decompress(compressed))


def test_singleton_groups_are_not_shuffled_when_building_edges(shuffling):
    members = shuffling.range(1000).selectExpr("id % 990 AS name", "id AS node")
    edges = edges_within_groups(members, ["name"], "node")
    assert get_max_shuffle_rows(edges, "node") == 20
    assert set(to_multiset(edges)) == {
        (n, n % 990) for n in (*range(10), *range(990, 1000))
    }


def test_deduplication_skips_shuffle_for_single_record_voters(shuffling):
    voters = table(
        shuffling,
        "voters",
        *({"sboeid": f"V{n % 490}", "regdate": f"{n:08d}"} for n in range(500)),
    )
    deduplicated_df = registry.deduplicate_stored_registry(voters)
    assert 10 <= get_max_shuffle_rows(deduplicated_df, "voterhistory") < 60
    assert to_multiset(deduplicated_df) == to_multiset(
        registry.select_current_records(voters)
    )
