"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import desc, parse_json, spark_partition_id

from rollmatch.operators import assignment, columns, joins, near_matches, ordering
from rollmatch.operators.graph import with_connected_component
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe
from tests.helpers import (
    to_multiset,
    reference_greedy_assignment,
    get_physical_plan,
    trigram_jaccard,
)


@pytest.fixture
def many_partitions(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled to simulate large shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_max_task_share(df) -> float:
    partition_sizes = Counter(
        df.select(spark_partition_id()).toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_conform_to_schema_aligns_columns_and_is_idempotent(spark):
    df = create_small_dataframe(
        spark,
        [(7, "x", None), (None, "y", "NULL")],
        "WARD int, extra string, name string",
    )
    conformed_df = columns.conform_to_schema(df, ["name", "city", "ward"])
    assert conformed_df.dtypes == [
        ("name", "string"),
        ("city", "string"),
        ("ward", "string"),
    ]
    assert list(to_multiset(conformed_df)) == [(None, "", "7"), ("NULL", "", None)]
    assert to_multiset(
        columns.conform_to_schema(conformed_df, conformed_df.columns)
    ) == to_multiset(conformed_df)


def test_labels_are_flattened_by_column_type(spark):
    schema = "role array<struct<label: string>>, shifts int, tags array<string>"
    df = create_small_dataframe(
        spark, [([{"label": "X"}, {"label": "Y"}], 5, ["t"]), ([], None, None)], schema
    )
    flattened_df = columns.flatten_label(columns.flatten_label_lists(df), "shifts")
    assert flattened_df.columns == ["role_label", "shifts", "tags"]
    assert list(to_multiset(flattened_df)) == [("X", "5", ("t",)), (None, None, None)]

    json_df = create_small_dataframe(
        spark, [('[{"label":"X"}]',), ("[]",), ("5",)], "value string"
    )
    variant_df = json_df.select(parse_json("value").alias("value"))
    assert list(to_multiset(columns.flatten_label(variant_df, "value"))) == [
        ("X",),
        (None,),
        ("5",),
    ]


def test_tiled_join_matches_plain_join_and_distributes_duplicate_hot_key_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_SIDE", 10)
    left = create_small_dataframe(
        spark,
        [("hot", 1)] * 90 + [("cold", 2), (None, 3), ("left", 4)],
        "key string, a int",
    )
    right = create_small_dataframe(
        spark, [("hot", 1)] * 120 + [("cold", 2), (None, 3)], "key string, b int"
    )
    joined_df = joins.tiled_join(left, right, ["key"])
    assert to_multiset(joined_df) == to_multiset(left.join(right, "key"))
    assert get_max_task_share(joined_df) < 0.25


def test_lookup_join_splits_skewed_key_when_joining_an_aggregate(many_partitions):
    many_partitions.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    many_partitions.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    many_partitions.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = many_partitions.range(0, 40_000, 1, 8).selectExpr(
        "if(id < 2000, id, NULL) AS key", "id"
    )
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"]).filter(
        "nvl(count, 0) + id > 0"
    )
    assert get_max_task_share(joined_df) < 0.25


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id > 10 AS key", "id")
    deduplicated_df = ordering.first_per_key(df, ["key"], [desc("id")])
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert set(to_multiset(deduplicated_df)) == {(False, 10), (True, 99)}


def test_row_numbers_are_consecutive_with_skewed_sort_key(many_partitions):
    values = [5] * 400 + list(range(200))
    df = create_small_dataframe(
        many_partitions, [(value,) for value in values], "value int"
    )
    numbered_df = ordering.with_row_number(df, [desc("value")], "position", start=1)
    assert sorted(to_multiset(numbered_df)) == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_prefix_sum_accumulates_across_range_partitions(many_partitions):
    amounts = random.Random(1).choices(range(100), k=300)
    df = create_small_dataframe(
        many_partitions, enumerate(amounts), "place int, amount int"
    )
    totals_df = ordering.with_exclusive_prefix_sum(df, ["place"], "amount", "before")
    assert [row[2] for row in sorted(to_multiset(totals_df))] == list(
        accumulate(amounts[:-1], initial=0)
    )


def test_connected_components_handle_long_paths_and_star_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (300, 300),
        (301, None),
    ]
    nodes = spark.range(302).toDF("node")
    components = with_connected_component(
        nodes,
        "node",
        create_small_dataframe(spark, edges * 2, "a bigint, b bigint"),
        "root",
    )
    expected = {
        node: 0 if node < 150 else 200 if 200 <= node < 300 else node
        for node in range(302)
    }
    assert dict(components.collect()) == expected


def run_greedy_assignment(
    spark, candidates: list[tuple], members: list[tuple]
) -> Counter:
    tables = (
        create_small_dataframe(
            spark, candidates, "contact_id bigint, pool string, match_strength int"
        ),
        create_small_dataframe(spark, members, "pool string, voter_boe_id string"),
    )
    return to_multiset(assignment.assign_greedily(*tables).select(*assignment.OFFER))


def test_batched_assignment_matches_greedy_reference(spark, monkeypatch):
    monkeypatch.setattr(assignment, "BIDS_PER_WALK", 25)
    monkeypatch.setattr(assignment, "MEMBERS_PER_WALK", 50)
    rng = random.Random(4)
    members = [(f"V{voter}", f"V{voter}") for voter in range(40)]
    members += [("all", f"N{voter:02d}") for voter in range(14)] + [
        ("few", f"N{voter:02d}") for voter in (0, 1, 9)
    ]
    candidates = [
        (rng.randrange(40), f"V{rng.randrange(42)}", rng.randint(5, 7))
        for _ in range(60)
    ]
    # Earlier contacts take all the members of pool "few" that are initially loaded for contact 105.
    candidates += [
        (contact, "few" if contact == 105 else "all", 5) for contact in range(100, 116)
    ]
    pairs = [
        (contact, voter, score)
        for contact, pool, score in candidates
        for voter_pool, voter in members
        if voter_pool == pool
    ]
    assert run_greedy_assignment(spark, candidates, members) == Counter(
        reference_greedy_assignment(pairs)
    )


def test_large_shared_pool_is_assigned_in_one_pass(spark, monkeypatch):
    calls, original_walk = [], assignment._Market.walk
    monkeypatch.setattr(
        assignment._Market, "walk", lambda self: calls.append(1) or original_walk(self)
    )
    ids = range(20_000)
    assignments = run_greedy_assignment(
        spark, [(i, "all", 5) for i in ids], [("all", f"{i:05d}") for i in ids]
    )
    assert assignments == Counter((i, f"{i:05d}", 5) for i in ids)
    assert len(calls) == 1


def test_finds_all_pairs_at_edit_distance_one(spark):
    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("AÑ🌻", repeat=size)
    ]
    words_df = create_small_dataframe(spark, [(word,) for word in words], "text string")

    def get_deletion_variants(word):
        return [word[:i] + word[i + 1 :] for i in range(len(word))]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return a in get_deletion_variants(b) or b in get_deletion_variants(a)

    pairs_df = near_matches.join_one_edit_apart(
        words_df.toDF("a"), "a", words_df.toDF("b"), "b"
    )
    assert to_multiset(pairs_df) == Counter(
        pair for pair in product(words, words) if is_one_edit_apart(*pair)
    )


def test_similarity_join_has_exact_scores_and_high_recall(spark):
    rng = random.Random(5)
    originals = [
        "".join(rng.choices("ABCDEFGHÑ🌻 ", k=rng.randint(15, 40))) for _ in range(300)
    ]
    typos = {
        text[:i] + "x" + text[i + 1 :]
        for text in originals
        for i in [rng.randrange(15)]
    }
    left = [*typos, "AB", "", None, "ABABAB"]
    right = [*originals, "AB", "BABA"]
    input_dfs = (
        create_small_dataframe(spark, zip(texts, texts), "id string, text string")
        for texts in (left, right)
    )
    actual = {
        (a, b): score
        for a, b, score in near_matches.find_similar_pairs(*input_dfs, 0.7).collect()
    }

    reference_scores = {
        (a, b): trigram_jaccard(a, b) for a, b in product(filter(None, left), right)
    }
    expected = {pair: score for pair, score in reference_scores.items() if score >= 0.7}
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected) > 200
    assert actual["ABABAB", "BABA"] == 1


def test_pair_reports_max_similarity_even_if_only_a_weaker_variant_was_a_candidate(
    spark,
):
    rng = random.Random(6)
    originals = dict(
        enumerate("".join(rng.choices("ABCDEFGHIJKLMNOP", k=60)) for _ in range(100))
    )
    variants = [
        (key, substring)
        for key, text in originals.items()
        for substring in (text[15:], text[:46])
    ]
    input_dfs = (
        create_small_dataframe(spark, rows, "id int, text string")
        for rows in (variants, originals.items())
    )
    pairs = near_matches.find_similar_pairs(
        *input_dfs, threshold=0.7, recall=0.3
    ).collect()
    assert 20 < len(pairs) < 100
    for key, _, score in pairs:
        assert score == max(
            trigram_jaccard(text, originals[key])
            for text_key, text in variants
            if text_key == key
        )
