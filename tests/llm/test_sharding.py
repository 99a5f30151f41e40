"""Consistent hashing with bounded loads."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from rollmatch.llm.sharding import HashRing, assign_shards, write_shards
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, assert_preserves_extra_columns, corpus

ROWS = [(doc_id, "same text") for doc_id in range(5003)]


def assert_contiguous(rows: list) -> Counter:
    loads = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, load in sorted(loads.items()) for slot in range(load)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    return loads


@pytest.mark.parametrize(
    "ring", [HashRing(12), HashRing(12, points_per_shard=3, slack=0.1)]
)
def test_assignment_skips_only_full_shards(spark, ring):
    rows = (
        assign_shards(corpus(spark, ROWS), ring)
        .withColumn("position", xxhash64("doc_id"))
        .collect()
    )
    loads = assert_contiguous(rows)
    capacities = ring.capacities(len(ROWS))
    assert all(loads[shard] <= capacity for shard, capacity in enumerate(capacities))
    assert ring.slack or max(loads.values()) - min(loads.values()) == 1

    points, overflow_count = ring.points(), 0
    for row in rows:
        point_index = start_index = bisect_left(points, (row.position,))
        while (candidate_shard := points[point_index % len(points)][1]) != row.shard:
            assert loads[candidate_shard] == capacities[candidate_shard]
            point_index += 1
        overflow_count += point_index > start_index
    assert overflow_count


def test_adding_shard_moves_few_documents_and_repartitioning_moves_none(spark):
    def get_assignments(docs_df, num_shards: int) -> dict:
        return {
            row.doc_id: (row.shard, row.slot)
            for row in assign_shards(docs_df, HashRing(num_shards)).collect()
        }

    docs_df = corpus(spark, ROWS)
    before = get_assignments(docs_df, 12)
    after = get_assignments(docs_df, 13)
    assert (
        sum(before[doc_id][0] != after[doc_id][0] for doc_id in before)
        < 2 * len(ROWS) / 13
    )
    assert get_assignments(docs_df.repartition(7), 12) == before


def test_writes_all_edge_case_rows_despite_key_skew(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *[(7, "hot")] * 300]
    docs_df = corpus(spark, rows).withColumn("shard", lit("old"))
    stored_df = write_shards(docs_df, f"{tmp_path}/shards", HashRing(5))
    assert to_multiset(stored_df.select("doc_id", "text")) == Counter(rows)
    assert sorted(assert_contiguous(stored_df.collect()).values()) == [
        62,
        62,
        63,
        63,
        63,
    ]
    assert len(list(tmp_path.glob("shards/shard=*"))) == 5
    assert_preserves_extra_columns(stored_df)


def test_handles_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert write_shards(corpus(spark, []), f"{tmp_path}/shards", HashRing(5)).isEmpty()
    with pytest.raises(ValueError):
        HashRing(0)
