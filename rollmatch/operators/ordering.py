"""Top-N rows, row numbers and running totals that avoid moving a whole table or group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from rollmatch.functions.text import ColumnOrName
from rollmatch.session import get_shuffle_partitions
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe

# Target rows per range partition when the size of a sort is known in advance.
ROWS_PER_RANGE = 500_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in `rank_column`.

    Spark pushes a `row_number` limit (up to 1,000 by default) down to each map task, so a hot
    key shuffles only `count` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, with all of its columns."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def preview(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int = 5,
) -> DataFrame:
    """Return the given columns of the first `count` rows in sort order."""
    return df.orderBy(*order_by).limit(count).select(*columns)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    start: int = 0,
    has_ties: bool = True,
    expected_rows: int | None = None,
) -> DataFrame:
    """Add a gapless global row number as the first column. Tied rows get consecutive numbers.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the preceding
    partitions. A materialized ID breaks ties, so a large group of equal rows can also span partitions.

    To choose range boundaries, Spark collects the sort keys of about 300 rows per shuffle partition on the
    driver, even if it later coalesces most partitions. For wide keys, an approximate `expected_rows` limits
    that sample to the partitions actually needed. It does not affect the numbering.
    """
    if has_ties:
        with_tiebreaker = materialize(
            df.withColumn("_tie", monotonically_increasing_id()), "unordered"
        )
        sorted_df = _range_partition_and_sort(
            with_tiebreaker, [*order_by, "_tie"], expected_rows
        ).drop("_tie")
    else:
        sorted_df = _range_partition_and_sort(df, order_by, expected_rows)
    position_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(position_columns), "ordered")
    offsets = _range_offsets(
        partitioned, size=F.count("*"), base=F.min("_serial") - start
    )
    row_number = col("_serial") + col("_offset")
    return partitioned.join(offsets, "_range").select(
        row_number.alias(name), *df.columns
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_column: str, name: str
) -> DataFrame:
    """Add the sum of the integer `value_column` over all preceding rows. `order_by` must be unique."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranged",
    )
    offsets = _range_offsets(partitioned, size=F.sum(value_column), base=lit(0))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        col("_offset") + F.sum(value_column).over(running_window) - col(value_column)
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, prefix_sum.alias(name)
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], expected_rows: int | None
) -> DataFrame:
    """Sort into partitions sized for `expected_rows`: at least one per core, capped at the shuffle partition count."""
    if expected_rows is None:
        return df.orderBy(*order_by)
    spark = df.sparkSession
    num_partitions = max(
        expected_rows // ROWS_PER_RANGE, spark.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(
        min(num_partitions, get_shuffle_partitions(spark)), *order_by
    ).sortWithinPartitions(*order_by)


def _range_offsets(partitioned: DataFrame, size: Column, base: Column) -> DataFrame:
    """Return one offset per range partition: the total `size` of the preceding partitions minus its own `base`."""
    partition_stats = sorted(partitioned.groupBy("_range").agg(size, base).collect())
    preceding_sizes = accumulate((row[1] for row in partition_stats), initial=0)
    offsets = [
        (row[0], preceding_size - row[2])
        for row, preceding_size in zip(partition_stats, preceding_sizes)
    ]
    return create_small_dataframe(
        partitioned.sparkSession, offsets, "_range int, _offset bigint"
    )
