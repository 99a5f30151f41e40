"""Test that approximate queries stay within their error bounds relative to brute-force results."""

from collections import Counter
from itertools import product

from rollmatch.queries import input_profiles, missed_contacts, shared_sql
from tests.helpers import to_multiset, run_sql, trigram_jaccard


def test_cardinalities_are_within_five_percent(spark, odd_dir, sample_dir):
    exact_sql = """
        SELECT grouping(countycode) = 1, countycode, count(*), count(DISTINCT sboeid),
            count(DISTINCT surname), count(DISTINCT surname || '|' || zip),
            count(DISTINCT given || '|' || zip)
        FROM (
            SELECT *, upper(nullif(lastname, '')) AS surname, upper(nullif(firstname, '')) AS given,
                left(coalesce(rzip5, ''), 5) AS zip
            FROM voters)
        GROUP BY ROLLUP (countycode)"""
    for data_dir in (odd_dir, sample_dir):
        expected = {
            row[:2]: row[2:] for row in to_multiset(run_sql(data_dir, exact_sql))
        }
        actual = {
            row[:2]: row[2:]
            for row in to_multiset(
                input_profiles.approx_registry_cardinalities(spark, data_dir)
            )
        }
        assert actual.keys() == expected.keys()
        for county, (row_count, *distinct_counts) in expected.items():
            assert actual[county][0] == row_count
            for estimate, exact_count in zip(actual[county][1:], distinct_counts):
                assert abs(estimate - exact_count) <= max(3, exact_count / 20)


def test_candidate_quantiles_are_within_rank_tolerance(spark, odd_dir):
    def count_blocking_keys(source_sql: str, name_col: str, zip_col: str) -> Counter:
        return to_multiset(
            run_sql(odd_dir, f"SELECT {name_col}, {zip_col} FROM ({source_sql})")
        )

    rows = input_profiles.approx_candidate_quantiles(spark, odd_dir).collect()
    assert len(rows) == 12
    unknown_contacts_sql = shared_sql.prepare_contacts(shared_sql.UNKNOWN_CONTACTS)
    for part in ("last", "first"):
        voter_keys = count_blocking_keys(
            shared_sql.prepare_voters(shared_sql.SERVED_VOTERS),
            f"voter_{part}",
            "voter_zip",
        )
        contact_keys = count_blocking_keys(
            unknown_contacts_sql, f"contact_{part}_name", "contact_zip5"
        )
        candidate_counts = [
            voter_keys[key] if key[0] else 0 for key in contact_keys.elements()
        ]
        for row in (row for row in rows if row.pass_name == f"{part}_name"):
            rank = row.quantile_pct / 100 * len(candidate_counts)
            assert (row.contact_rows, row.max_candidates) == (
                len(candidate_counts),
                max(candidate_counts),
            )
            assert (
                sum(count < row.approx_candidates for count in candidate_counts)
                <= rank + 1
            )
            assert (
                sum(count <= row.approx_candidates for count in candidate_counts)
                >= rank - 1
            )


def test_similar_records_have_exact_scores_and_high_recall(spark, odd_dir):
    def load_normalized_texts(query):
        rows = to_multiset(run_sql(odd_dir, query))
        return [
            (person_id, " ".join(" ".join(filter(None, parts)).upper().split()))
            for person_id, *parts in rows
        ]

    contacts = load_normalized_texts(
        "SELECT contact_id, contact_first_name, contact_last_name, contact_address1 "
        "FROM contacts WHERE contact_boe_id IS NULL"
    )
    voters = load_normalized_texts(
        "SELECT sboeid, firstname, lastname, raddnumber, rstreetname FROM voters"
    )
    scored_pairs = sorted(
        (trigram_jaccard(c[1], v[1]), c[0], v[0]) for c, v in product(contacts, voters)
    )
    expected = {
        (contact_id, voter_id): score
        for score, contact_id, voter_id in scored_pairs
        if score >= 0.7
    }

    rows = missed_contacts.approx_similar_records(spark, odd_dir).collect()
    actual = {(row.contact_id, row.sboeid): row.similarity for row in rows}
    assert len(rows) == len(actual) >= 0.9 * len(expected) > 20
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, score in expected.items() if score == 1)
