"""Skew-resistant joins that stay balanced when one key accounts for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from rollmatch.session import get_shuffle_partitions
from rollmatch.sources.scratch import materialize

# A key that produces more than TILE_SIDE**2 pairs is split into tiles of about that many pairs.
TILE_SIDE = 512

# Maximum output pairs per input row for a join to count as sparse.
SPARSE_PAIRS_PER_ROW = 4

# Maximum broadcast size of a key filter, in 8-byte words. Large filters multiply this by `_LARGE_FILTER`.
BROADCAST_KEYS = 2**18
_LARGE_FILTER = 4

# Each broadcast row has several words of overhead, so the filter is packed into few, wide rows.
_WORDS_PER_ROW = 8

# Keys per word at which the Bloom filter's false positive rate is about 4% and nearly 100%, respectively.
_SHARP_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 8, 64

_TILES_PER_TASK = 16
_MOST_TASKS = 200_000


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Add a merge hint to a table that grows with the input, so that its next join broadcasts neither side.

    Spark estimates the size of a materialized table, and any aggregate of it, from its compressed files.
    Millions of IDs and scores can look small that way, and would be collected on the driver and broadcast.
    """
    return table.hint("merge")


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise splits
    the skewed partitions of `df`. Splitting requires both sides to be shuffled specifically for this join,
    which the null-safe condition ensures even when the table was just aggregated on `keys`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other`."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key does not occur in `other`."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def prefilter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], large: bool = False
) -> DataFrame:
    """Drop most rows whose key is not in `other` to shrink a later shuffle. Matching rows are always kept.

    Counts `other` first. Small key sets are broadcast as hashes, larger ones as a Bloom filter (see `with_bloom_flag`).
    """
    count = other.count()
    if count > BROADCAST_KEYS // _WORDS_PER_ROW:
        return (
            _probe_bloom_filter(df, other, keys, "_wanted", count, large)
            .filter("_wanted")
            .drop("_wanted")
        )
    key_hashes = broadcast(other.select(xxhash64(*keys).alias("_wanted")))
    return df.join(key_hashes, xxhash64(*keys) == col("_wanted"), "left_semi")


def with_bloom_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], name: str, large: bool = False
) -> DataFrame:
    """Add a boolean column `name` that is false only if the key is not in `other`, without shuffling `df`.

    Rows with equal keys get the same flag. It comes from a broadcast Bloom filter of bounded size, so
    the false positive rate grows with the number of keys.
    """
    # Equal values of different types have different hashes.
    if df.select(*keys).dtypes != other.select(*keys).dtypes:
        return df.withColumn(name, lit(True))
    return _probe_bloom_filter(df, other, keys, name, other.count(), large)


def large_filter_capacity() -> int:
    """Return the number of keys a large Bloom filter can hold with a low false positive rate."""
    return BROADCAST_KEYS * _LARGE_FILTER * _SHARP_KEYS_PER_WORD


def _probe_bloom_filter(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    name: str,
    count: int,
    large: bool,
) -> DataFrame:
    max_words = BROADCAST_KEYS * (_LARGE_FILTER if large else 1)
    if not 0 < count <= max_words * _MOST_KEYS_PER_WORD:
        return df.withColumn(name, lit(count > 0))
    key_hash = xxhash64(*keys)
    num_filter_rows = max(
        min(max_words, 2 * count // _SHARP_KEYS_PER_WORD + _WORDS_PER_ROW)
        // _WORDS_PER_ROW,
        1,
    )
    word_index = pmod(shiftright(key_hash, 18), lit(_WORDS_PER_ROW)).cast("int")
    row_index = pmod(shiftright(key_hash, 24), lit(num_filter_rows))
    one = lit(1).cast("long")
    bits = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (0, 6, 12)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    key_masks = other.select(
        row_index.alias("_filter_row"), word_index.alias("word"), mask.alias("mask")
    )
    words = array(
        *(expr(f"bit_or(if(word = {i}, mask, 0))") for i in range(_WORDS_PER_ROW))
    )
    bloom_filter = key_masks.groupBy("_filter_row").agg(words.alias("_words"))
    might_contain = coalesce(get("_words", word_index), lit(0)).bitwiseAND(mask) == mask
    probed = df.join(broadcast(bloom_filter), row_index == col("_filter_row"), "left")
    return probed.withColumn(name, might_contain).drop("_filter_row", "_words")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `left_rows` and `right_rows` counts for each non-null key present on both sides."""
    combined = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    return (
        combined.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            expr("count_if(_is_left) AS left_rows"),
            expr("count_if(!_is_left) AS right_rows"),
        )
        .filter("left_rows > 0 AND right_rows > 0")
    )


@dataclass(frozen=True)
class JoinStats:
    """Size and skew statistics for a join: matched input rows, output pairs, and hot keys and their tiles."""

    rows: int
    pairs: int
    hot_tiles: int
    hot_keys: DataFrame

    @property
    def is_sparse(self) -> bool:
        """Whether generating all pairs is cheaper than pruning them up front."""
        return not self.hot_tiles and self.pairs <= SPARSE_PAIRS_PER_ROW * self.rows


def compute_join_stats(key_counts: DataFrame) -> JoinStats:
    """Aggregate the output of `count_rows_per_key` into join statistics."""
    tile_grids = key_counts.withColumns(
        {
            "_left_strips": _strips("left_rows", "right_rows"),
            "_right_strips": _strips("right_rows", "left_rows"),
        }
    )
    totals = tile_grids.selectExpr(
        "sum(left_rows + right_rows)",
        "sum(double(left_rows) * right_rows)",
        "sum(nullif(_left_strips * _right_strips, 1))",
    ).first()
    hot_keys = tile_grids.filter("_left_strips * _right_strips > 1").drop(
        "left_rows", "right_rows"
    )
    return JoinStats(*(int(total or 0) for total in totals), hot_keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    stats: JoinStats | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys so that no task produces all pairs for one of them.

    AQE detects skew from a join's input size, so it misses keys where a few thousand rows per side
    produce millions of pairs. Both sides are therefore counted first, unless `stats` is given, and
    each hot key's pairs are split into tiles (one per combination of left and right salt) that are
    distributed across the cluster. `left` should be the smaller side.
    """
    keys = list(keys)
    if stats is None:
        right = prefilter_by_keys(right, left, keys)
        stats = compute_join_stats(count_rows_per_key(left, right, keys))
    if not stats.hot_tiles:
        return _merge_join(left, right, keys)

    hot_keys = materialize(stats.hot_keys, "hot-keys")
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    hot_pairs = _merge_join(
        _spread_over_tiles(left, hot_keys, keys, "left", "right"),
        _spread_over_tiles(right, hot_keys, keys, "right", "left"),
        [*keys, "_left_strip", "_right_strip"],
        tasks=min(
            max(stats.hot_tiles // _TILES_PER_TASK, 2 * parallelism), _MOST_TASKS
        ),
    )
    # Spark runs the join over all shuffle partitions, and even empty tasks report metrics to the driver.
    if (
        num_partitions := 2 * max(stats.hot_tiles, parallelism)
    ) < get_shuffle_partitions(left.sparkSession):
        hot_pairs = hot_pairs.coalesce(num_partitions)
    non_skewed_sides = (
        lookup_join(side, hot_keys, keys, "left_anti") for side in (left, right)
    )
    return _merge_join(*non_skewed_sides, keys).unionByName(
        hot_pairs.drop("_left_strip", "_right_strip")
    )


def _merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], tasks: int | None = None
) -> DataFrame:
    """Force a sort-merge join, since Spark greatly underestimates an exploded side and might broadcast it.

    The join key is prefixed with a hash, so the sort compares integers instead of similar strings.
    """
    join_keys = ["_hash", *keys]
    sides = [side.withColumn("_hash", xxhash64(*keys)) for side in (left, right)]
    if tasks:
        sides = [side.repartition(tasks, *join_keys) for side in sides]
    return sides[0].hint("merge").join(sides[1], join_keys).drop("_hash")


def _strips(count_column: str, other_count_column: str) -> Column:
    """Return the number of salt buckets (strips) for one side of a key."""
    return expr(
        f"ceil({count_column} * least({other_count_column}, {TILE_SIDE}) / {TILE_SIDE**2})"
    )


def _spread_over_tiles(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Salt each row of a hot key and replicate it for every salt value of the other side.

    The salt is derived from row position, so identical rows are distributed too. Salted rows are
    materialized before the shuffle, so a retried task cannot assign a row a different salt.
    """
    salt = pmod(xxhash64(monotonically_increasing_id()), col(f"_{side}_strips"))
    salted = materialize(
        lookup_join(df, hot_keys, keys, "inner").withColumn(f"_{side}_strip", salt),
        "hot-rows",
    )
    replicated = salted.withColumn(
        f"_{other_side}_strip", expr(f"explode(sequence(0, _{other_side}_strips - 1))")
    )
    return replicated.drop("_left_strips", "_right_strips")
