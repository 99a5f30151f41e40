"""Test that linking never broadcasts contacts or voters, however small their estimated size."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from rollmatch.operators import blocking, joins
from rollmatch.sources.scratch import materialize
from tests.helpers import assert_matches_sql
from tests.test_queries_against_sql import QUERIES, statement

PERSON_LEVEL_COLUMNS = {
    "contact_id",
    "contact_row",
    "voter_row",
    "voter_key",
    "voter_boe_id",
    "sboeid",
    "subset",
}


def get_broadcast_columns(df: DataFrame) -> set[str]:
    """Execute `df` and return the column names of every broadcast exchange in its plan."""

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "BroadcastExchangeExec":
            yield from node.schema().fieldNames()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return {
        name.removeprefix("_lookup_")
        for name in walk_plan(df._jdf.queryExecution().executedPlan())
    }


@pytest.fixture
def broadcast_by(spark, odd_dir, monkeypatch):
    """Provide a function that checks a query against SQL and returns the columns broadcast in any step."""
    broadcast_columns = set()
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        broadcast_columns.update(get_broadcast_columns(writer._df))
        original_write(writer, path)

    def run_query(name: str) -> set[str]:
        assert_matches_sql(
            materialize(QUERIES[name](spark, odd_dir), "result"),
            odd_dir,
            statement(name),
        )
        assert (
            broadcast_columns
        ), "the key filter and the nicknames are meant to be broadcast"
        return broadcast_columns

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return run_query


@pytest.fixture
def crowded(monkeypatch):
    """Lower the thresholds so that small blocks use the index lookup meant for dense blocks."""
    monkeypatch.setattr(joins, "SPARSE_PAIRS_PER_ROW", 0)
    monkeypatch.setattr(blocking, "CROWD", 2)
    monkeypatch.setattr(blocking, "CROWDED_SHARE", 0)


def test_voter_profiles_do_not_broadcast_person_data_for_dense_blocks(
    broadcast_by, crowded
):
    assert not broadcast_by("append_voter_profiles") & PERSON_LEVEL_COLUMNS


def test_write_back_does_not_broadcast_person_data(broadcast_by):
    assert not broadcast_by("write_back_matches") & PERSON_LEVEL_COLUMNS


def test_zip_summary_does_not_broadcast_person_data(broadcast_by):
    assert not broadcast_by("summarize_matches_by_zip") & PERSON_LEVEL_COLUMNS


def test_strict_linking_does_not_broadcast_person_data(broadcast_by):
    assert not broadcast_by("link_without_missing_credit") & PERSON_LEVEL_COLUMNS


def test_review_sample_does_not_broadcast_person_data(broadcast_by):
    assert not broadcast_by("sample_matches_for_review") & PERSON_LEVEL_COLUMNS
