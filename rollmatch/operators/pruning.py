"""Identify dominated rows map-side, so they can be pruned before materialization or a shuffle."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType


def may_be_best_per_key(key: str, rank: Column) -> Column:
    """Return a predicate that is false only if another row with the same key has a lower `rank`.

    Rows are compared only within an Arrow batch, and rows with a null rank always pass. Any row order
    is safe, but more rows are pruned when the input is clustered by key.
    """

    def compare_batch(keys: pa.Array, ranks: pa.Array) -> pa.Array:
        batch = pa.table({"key": keys, "standing": ranks})
        min_per_key = batch.group_by("key", use_threads=False).aggregate(
            [("standing", "min")]
        )
        min_ranks = min_per_key["standing_min"].take(
            pc.index_in(keys, min_per_key["key"].combine_chunks())
        )
        return pc.equal(ranks, min_ranks.combine_chunks()).fill_null(True)

    return arrow_udf(compare_batch, BooleanType()).asNondeterministic()(key, rank)
