"""Helpers for building small test DataFrames and comparing results."""

import csv
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollmatch.operators import blocking, joins
from rollmatch.schemas import REGISTRY_COLUMNS, TABLE_SCHEMAS
from rollmatch.sources.tables import create_small_dataframe


def table(spark, name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with the named input table's schema; omitted columns are null."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[name]).names
    assert all(set(row) <= set(columns) for row in rows)
    return create_small_dataframe(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        TABLE_SCHEMAS[name],
    )


def raw_line(**fields: str | None) -> bytes:
    """Build a Latin-1 encoded voter file line with every field quoted."""
    quoted = (
        '"' + (fields.get(name) or "").replace('"', '""') + '"'
        for name in REGISTRY_COLUMNS
    )
    return ",".join(quoted).encode("latin-1", errors="replace")


def evaluate(spark, column_fn, values: list) -> list:
    """Apply a column function to each string or tuple of strings and collect the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    columns = [f"text{i}" for i in range(len(rows[0]))]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    )
    return [row[0] for row in df.select(column_fn(*columns)).collect()]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value.timestamp() if isinstance(value, datetime) else value


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of normalized tuples for order-independent comparison."""
    arrow_table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        )
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert expected.num_rows, "the tables must give the query something to find"
    assert to_multiset(actual) == to_multiset(expected)


def read_csv_rows(export_dir: Path | str) -> list[dict]:
    """Read a CSV export's records in file name order, as a non-Spark consumer would."""
    records = []
    for path in sorted(Path(export_dir).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


@contextmanager
def plans_of_huge_tables(spark):
    """Force large-table query plans on small inputs: tiled joins, block skew handling and no broadcasts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "TILE_SIDE", 2)
        patch.setattr(joins, "BROADCAST_KEYS", 0)
        patch.setattr(blocking, "CROWD", 2)
        patch.setattr(blocking, "CROWDED_SHARE", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_shuffle_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and return the largest row count written by any shuffle that includes `column`."""

    def iter_shuffle_row_counts(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec" and column in node.schema().fieldNames():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_row_counts(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(i))

    df.collect()
    return max(
        iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan()), default=0
    )


def reference_greedy_assignment(
    candidates: list[tuple[int, str, int]],
) -> list[tuple[int, str, int]]:
    """Greedily select one-to-one (contact, voter, score) matches in descending score order."""
    assigned_ids, matches = set(), []
    for contact, voter, score in sorted(
        candidates, key=lambda candidate: (-candidate[2], *candidate)
    ):
        if not {contact, voter} & assigned_ids:
            assigned_ids |= {contact, voter}
            matches.append((contact, voter, score))
    return matches


def trigram_jaccard(left: str, right: str) -> float:
    left_trigrams, right_trigrams = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (left, right)
    )
    return len(left_trigrams & right_trigrams) / max(
        len(left_trigrams | right_trigrams), 1
    )
