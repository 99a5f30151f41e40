"""Assign documents to shards using consistent hashing with bounded loads.

Follows Mirrokni, Thorup and Zadimoghaddam (2016). Each shard owns many points (virtual nodes) on a hash
ring. A document probes clockwise from the hash of its id to the first point whose shard is not full.
No shard exceeds its capacity, and few documents move when a shard is added.

Documents that hash to the same arc share a probe sequence, so planning needs only their counts. A second
hash splits each arc into stripes, which are interleaved across arcs to simulate random arrival order.
The plan has one row per (stripe, arc) cell regardless of corpus size, and the corpus is shuffled once.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from rollmatch.sources.folders import publish
from rollmatch.sources.tables import read_parquet, create_small_dataframe


@dataclass(frozen=True)
class HashRing:
    """Consistent hash ring. `slack` is the fraction by which a shard may exceed the mean load.

    With no slack, shard row counts differ by at most one. Adding slack reduces overflow to other shards.
    """

    shards: int
    points_per_shard: int = 100
    slack: float = 0.0
    stripes: int = 16

    def __post_init__(self) -> None:
        if min(self.shards, self.points_per_shard, self.stripes) < 1 or self.slack < 0:
            raise ValueError(
                f"counts must be positive and the slack not negative: {self}"
            )

    def points(self) -> list[tuple[int, int]]:
        """Return (position, shard) pairs in clockwise order. A shard's points are independent of other shards."""
        return sorted(
            (xxhash.xxh3_64_intdigest(f"{shard}/{point}".encode()) - 2**63, shard)
            for shard in range(self.shards)
            for point in range(self.points_per_shard)
        )

    def capacities(self, n_docs: int) -> list[int]:
        """Return the maximum number of documents for each shard."""
        base_capacity, remainder = divmod(
            n_docs + math.ceil(n_docs * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(docs: DataFrame, ring: HashRing) -> DataFrame:
    """Assign each row a `shard` and a `slot`, a consecutive zero-based index within that shard.

    The result depends on the ids and texts, not on row order or partitioning. `docs` is read twice and
    must return the same rows both times. Rows with a null id are hashed by text. Null and empty texts
    get no special handling, and duplicate rows each get their own slot. Existing `shard` or `slot`
    columns are replaced, all others pass through, and empty input produces empty output.
    """
    spark = docs.sparkSession
    row_hash = xxhash64("text", "doc_id")
    rows = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        row_hash.alias("arrival"),
        _ring_cell_id(ring, row_hash).alias("cell"),
    )
    tasks_per_shard = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / ring.shards
    )
    counts = rows.groupBy("cell").count().toArrow().sort_by("cell").to_pydict()
    plan = create_small_dataframe(
        spark,
        _walk(ring, dict(zip(counts["cell"], counts["count"])), tasks_per_shard),
        "cell long, task int, stops array<struct<last_rank: long, shard: int, slot_offset: long>>",
    )
    return (
        rows.join(broadcast(plan), "cell", "left")
        .repartitionById(ring.shards * tasks_per_shard, "task")
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("task", "cell").orderBy("arrival")),
        )
        .withColumn(
            "stop",
            F.filter(
                "stops", lambda allocation: allocation["last_rank"] >= col("rank")
            )[0],
        )
        .select(
            "row.*", "stop.shard", (col("stop.slot_offset") + col("rank")).alias("slot")
        )
    )


def write_shards(docs: DataFrame, path: str, ring: HashRing) -> DataFrame:
    """Write the output of `assign_shards` as Parquet under `<path>/shard=N` and read it back."""
    sharded = assign_shards(docs, ring).sortWithinPartitions("shard", "slot")
    publish(docs.sparkSession, path, sharded.write.partitionBy("shard").parquet)
    return read_parquet(docs.sparkSession, path, sharded.schema)


def _ring_cell_id(ring: HashRing, row_hash: Column) -> Column:
    """Encode a document's stripe and arc as a cell id. An arc is identified by the index of its end point."""
    points = np.array([point for point, _ in ring.points()], np.int64)

    def find_arcs(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(points, positions.to_numpy()) % len(points))

    position = xxhash64(col("doc_id").cast("long"), when(isnull("doc_id"), col("text")))
    return pmod(row_hash, lit(ring.stripes)) * len(points) + arrow_udf(
        find_arcs, "long"
    )(position)


def _walk(
    ring: HashRing, cell_sizes: dict[int, int], tasks_per_shard: int
) -> list[tuple]:
    """Build the assignment plan: the writer task and shard allocations for each cell, in order.

    A cell is split only when a shard reaches capacity, so nearly every task writes a single file.
    """
    point_shards = [shard for _, shard in ring.points()]
    capacities = ring.capacities(sum(cell_sizes.values()))
    loads = [0] * ring.shards
    plan = []
    for cell, size in cell_sizes.items():
        point, n_assigned, allocations = cell, 0, []
        while n_assigned < size:
            shard = point_shards[point % len(point_shards)]
            if n_rows := min(size - n_assigned, capacities[shard] - loads[shard]):
                if not allocations:
                    task = (
                        shard * tasks_per_shard
                        + loads[shard] * tasks_per_shard // capacities[shard]
                    )
                allocations.append(
                    (n_assigned + n_rows, shard, loads[shard] - n_assigned - 1)
                )
                n_assigned, loads[shard] = n_assigned + n_rows, loads[shard] + n_rows
            point += 1
        plan.append((cell, task, allocations))
    return plan
