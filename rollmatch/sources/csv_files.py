"""Read and write CSV exports, preserving ZIP codes, phone numbers and free text verbatim."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollmatch.operators.columns import flatten_label_lists
from rollmatch.sources.folders import finish_publishing, publish

# Standard quoting: a quote inside a value is doubled, and a backslash is an ordinary character.
QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

ID_TYPES = {"row_index": "bigint", "pair_id": "bigint", "contact_id": "bigint"}


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    encoding: str = "UTF-8",
    gzip_rows: int | None = None,
) -> None:
    """Overwrite the folder `path` with CSV files, quoting only where needed.

    If `df` is sorted, reading the files in name order preserves that sort. CSV does not support arrays,
    so lists of labelled items are flattened to their first label. If `gzip_rows` is set, files are
    gzipped and capped at that many rows each, since gzip is not splittable.
    """
    writer = flatten_label_lists(df).write.options(
        header=header,
        encoding=encoding,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **QUOTE_OPTIONS,
    )
    if gzip_rows:
        writer = writer.options(compression="gzip", maxRecordsPerFile=gzip_rows)
    publish(df.sparkSession, path, writer.csv)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] = ID_TYPES,
    infer: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files that share a header. Columns not in `types` are strings unless `infer` is set.

    Empty values become null. With `multiline`, values may span lines, but each file is read by one
    task. Otherwise, large files are split across tasks and a malformed line raises an error.
    """
    finish_publishing(spark, path)
    reader = spark.read.options(header=True, multiLine=multiline, **QUOTE_OPTIONS)
    if not multiline:
        reader = reader.options(mode="FAILFAST", columnPruning=False)
    csv_dtypes = reader.csv(str(path), inferSchema=infer).dtypes
    schema = ", ".join(
        f"`{name}` {'string' if name in types else dtype}" for name, dtype in csv_dtypes
    )
    # Spark can validate each file's header, unless it auto-named a blank column, such as a row index.
    has_blank_name = any(
        name == f"_c{index}" for index, (name, _) in enumerate(csv_dtypes)
    )
    df = reader.csv(str(path), schema, enforceSchema=has_blank_name)
    return df.withColumns(
        {name: col(name).cast(types[name]) for name in df.columns if name in types}
    )
