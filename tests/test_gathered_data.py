"""Test that data returned to the driver scales with input size, not the shuffle partition count."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import desc, spark_partition_id

from rollmatch.operators import joins, ordering
from rollmatch.sources.tables import create_small_dataframe
from tests.helpers import assert_matches_sql, to_multiset, get_physical_plan
from tests.test_queries_against_sql import QUERIES, statement

PARTITIONS = 64


@pytest.fixture
def wide_session(spark):
    """Return a session with far more shuffle partitions than small tables need."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    return session


@pytest.fixture
def sampled_ranges(monkeypatch):
    """Record how many range partitions Spark samples for in each sort that feeds a Parquet write."""
    partition_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        matches = re.findall(
            r"Exchange rangepartitioning\(.*, (\d+)\), [A-Z_]+",
            get_physical_plan(writer._df),
        )
        partition_counts.extend(map(int, matches))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return partition_counts


@pytest.fixture
def ranges_of(wide_session, odd_dir, sampled_ranges, monkeypatch):
    """Provide a function that checks a query on the dense-block path and returns its range partition counts."""
    monkeypatch.setattr(joins, "SPARSE_PAIRS_PER_ROW", 0)

    def run_query(name: str) -> list[int]:
        assert_matches_sql(
            QUERIES[name](wide_session, odd_dir), odd_dir, statement(name)
        )
        return sampled_ranges

    return run_query


@pytest.mark.parametrize(
    "expected_rows, ranges", [(0, 4), (600, 6), (10**9, PARTITIONS), (None, PARTITIONS)]
)
def test_expected_rows_sets_partition_count_without_changing_row_numbers(
    wide_session, sampled_ranges, monkeypatch, expected_rows, ranges
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    values = [5] * 400 + list(range(200))
    df = create_small_dataframe(
        wide_session, [(value,) for value in values], "value int"
    )
    numbered_df = ordering.with_row_number(
        df, [desc("value")], "position", expected_rows=expected_rows
    )
    assert sorted(to_multiset(numbered_df).elements()) == list(
        enumerate(sorted(values, reverse=True))
    )
    assert sampled_ranges == [ranges]


def test_tiled_join_spreads_hot_key_without_using_all_shuffle_partitions(
    wide_session, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_SIDE", 10)
    rows = [("hot", i) for i in range(30)] + [("cold", 0), (None, 0)]
    left, right = (
        create_small_dataframe(wide_session, rows, f"key string, {name} int")
        for name in "ab"
    )
    joined_df = joins.tiled_join(left, right, ["key"])
    assert to_multiset(joined_df) == to_multiset(left.join(right, "key"))
    assert joined_df.rdd.getNumPartitions() < PARTITIONS / 2
    assert (
        max(to_multiset(joined_df.select(spark_partition_id())).values()) < 30 * 30 / 2
    )


def test_write_back_uses_one_range_partition_per_core(spark, ranges_of):
    assert ranges_of("write_back_matches") == [spark.sparkContext.defaultParallelism]


def test_zip_summary_uses_one_range_partition_per_core(spark, ranges_of):
    assert ranges_of("summarize_matches_by_zip") == [
        spark.sparkContext.defaultParallelism
    ]


def test_strict_linking_uses_one_range_partition_per_core(spark, ranges_of):
    assert ranges_of("link_without_missing_credit") == [
        spark.sparkContext.defaultParallelism
    ]


def test_review_sample_uses_one_range_partition_per_core(spark, ranges_of):
    assert ranges_of("sample_matches_for_review") == [
        spark.sparkContext.defaultParallelism
    ]
