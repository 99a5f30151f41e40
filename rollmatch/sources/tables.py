"""Read and write Parquet tables, and register them as temporary views or catalog tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollmatch.schemas import TABLE_SCHEMAS
from rollmatch.sources.folders import Folder, finish_publishing, publish

# Tables in this range benefit from repartitioning but are too small for Spark's file splits to parallelize.
_REPARTITION_BYTES_RANGE = range(2 * 2**20, 2**30)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet table at `path` using the declared schema of the input table `name`."""
    return read_parquet(spark, path, TABLE_SCHEMAS[name])


def read_nicknames(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the nickname table at `path`, or return None if no path is given."""
    return read_input(spark, path, "nicknames") if path else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from `data_dir`."""
    return read_input(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a mid-sized table with few files across all cores before expensive per-row work.

    A Parquet row group is read by one task, however many cores are idle. Larger tables are returned
    unchanged.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        size_bytes in _REPARTITION_BYTES_RANGE
        and 0 < 2 * len(df.inputFiles()) <= parallelism
    ):
        return df.repartition(parallelism)
    return df


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Pass `schema` if its partition columns hold codes that must remain strings."""
    finish_publishing(spark, path)
    return spark.read.load(str(path), format="parquet", schema=schema)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and read it back. `df` may safely read from the same path."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    publish(df.sparkSession, path, df.write.partitionBy(*partition_by).parquet)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(str(path))
    return stored_df.select(df.columns) if partition_by else stored_df


def replace_table(
    df: DataFrame, name: str, path: str, persistent: bool = False
) -> DataFrame:
    """Write `df` to `path`, register it as the table `name`, and read it back.

    Creates a session-scoped temporary view, or an external catalog table if `persistent` is set.
    Managed tables are never replaced, since dropping one would delete its data files.
    """
    spark = df.sparkSession
    catalog = df.sparkSession.catalog
    stored_df = write_parquet(df, path)
    if not persistent:
        stored_df.createOrReplaceTempView(name)
        return spark.table(name)
    catalog.dropTempView(name)
    if catalog.tableExists(name):
        if catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    return catalog.createTable(
        name, Folder(spark, path).path, "parquet", stored_df.schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as counts or model weights."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
