"""Document keys, and helpers for running NumPy code over text in bounded-size blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, digest: binary>"

# Target block size, chosen so a block's arrays fit in CPU cache. A block may exceed it by one text.
BLOCK_BYTES = 2**19

# Use smaller Arrow batches than Spark's 64 MiB default, since each task holds several copies off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def text_digest() -> Column:
    """Return a 128-bit digest of the text. Null and empty texts have the same digest."""
    return unhex(substring(sha2(text_bytes(), 256), 1, 32))


def document_key() -> Column:
    """Return a non-null key for joining results back to input rows, even with null or duplicate ids.

    Rows with the same id and text are treated as one document and get the same result.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )


def id_order() -> Column:
    """Return a sort key that orders the `document` column (a `document_key`) by id, with null ids last."""
    return struct(isnull("document.doc_id").alias("unnamed"), "document")


def aggregate_by_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate by `document`. Prefixing the key with a hash lets Spark sort by integers instead of structs."""
    return (
        df.groupBy(xxhash64("document").alias("_hash"), "document")
        .agg(agg_expr)
        .drop("_hash")
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that split an array of texts into consecutive blocks."""
    block_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // block_bytes
    )
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def with_text_results(
    docs: DataFrame,
    compute: Callable[[list[bytes]], Sequence],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema`. `compute` maps a block of texts to one array per column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = (
            compute(texts[block].to_pylist())
            for block in iter_text_blocks(texts, block_bytes)
        )
        structs = [
            _batch(columns, arrow_schema).to_struct_array() for columns in results
        ]
        return pa.chunked_array(structs, pa.struct(arrow_schema)).combine_chunks()

    _set_default_batch_size(docs)
    result = arrow_udf(compute_batch, spark_schema)(text_bytes())
    return docs.withColumns({name: result[name] for name in spark_schema.names})


def map_text_blocks(
    df: DataFrame,
    compute: Callable[[list[bytes], pa.RecordBatch], Iterable[Sequence]],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flat-map texts to rows. `compute` takes a block's texts and rows, and yields batches of columns."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], block_bytes):
                for columns in compute(batch["text"][block].to_pylist(), batch[block]):
                    yield _batch(columns, arrow_schema)

    _set_default_batch_size(df)
    return df.withColumn("text", text_bytes()).mapInArrow(
        compute_partition, spark_schema
    )


def _set_default_batch_size(df: DataFrame) -> None:
    """Set the session's Arrow batch size unless already configured. This does not affect results."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
