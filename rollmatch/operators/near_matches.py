"""Fuzzy string joins based on edit distance or trigram Jaccard similarity."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    size,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from rollmatch.functions.rows import total
from rollmatch.operators.columns import evaluate_once, union_all
from rollmatch.operators.joins import (
    JoinStats,
    compute_join_stats,
    count_rows_per_key,
    large_filter_capacity,
    prefilter_by_keys,
    tiled_join,
)
from rollmatch.session import run_concurrently
from rollmatch.sources.scratch import materialize_with_cleanup, materialize

GRAM_LENGTH = 3

# Number of MinHash values per LSH band. Wider bands produce fewer false positive candidates.
_BAND_WIDTH = 6
_MASK_WORDS = 2
_MINHASH_SEED = 20250505

# One in this many texts is sampled to detect hot band hashes, whose pairs are split across tasks.
_TEXT_SAMPLE_MODULUS = 16


def join_one_edit_apart(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Join rows whose strings differ by exactly one insertion, deletion or substitution.

    Each string is exploded into every pattern with one wildcard replacing a character or inserted in a gap.
    Strings share a pattern only if they are at most one edit apart, so the join produces no unnecessary pairs.
    """

    def explode_patterns(df: DataFrame, column: str) -> DataFrame:
        prefix = f"left({column}, slot DIV 2)"
        suffix = f"substring({column}, (slot + 3) DIV 2)"
        slots = df.withColumn(
            "slot", expr(f"explode(sequence(0, 2 * length({column})))")
        )
        return slots.withColumn("_pattern", expr(f"xxhash64({prefix}, {suffix})")).drop(
            "slot"
        )

    pairs = tiled_join(
        explode_patterns(left, left_column),
        explode_patterns(right, right_column),
        ["_pattern"],
    )
    matches = pairs.filter(levenshtein(left_column, right_column, 1) == 1)
    return matches.drop("_pattern").distinct()


def trigram_jaccard(left_column: str, right_column: str) -> Column:
    """Return the Jaccard similarity of the character trigram sets of two string columns."""
    trigrams = [
        regexp_extract_all(column, lit("(?s)(?=(...))."), 1)
        for column in (left_column, right_column)
    ]
    return try_divide(size(array_intersect(*trigrams)), size(array_union(*trigrams)))


def find_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: float, recall: float = 0.98
) -> DataFrame:
    """Return the ID pairs from two (id, text) tables whose highest text `similarity` is at least `threshold`.

    Candidates are generated with MinHash LSH. A pair exactly at the threshold is found with probability
    `recall`, a more similar pair with higher probability, and a pair with equal trigram sets always.
    All texts of each candidate pair are then compared, so every reported similarity is exact.

    `left` should be the smaller table. Bands are processed in batches small enough for its hashes to fit
    in a key filter, which drops most hashes of `right` before the shuffle. The rest are shuffled once.
    """
    spark = left.sparkSession
    band_match_probability = min(threshold**_BAND_WIDTH, recall)
    band_count = int(np.ceil(np.log1p(-recall) / np.log1p(-band_match_probability)))
    (left_rows, left_texts), (right_rows, right_texts) = run_concurrently(
        spark,
        lambda: _prepare_side(left, "left"),
        lambda: _prepare_side(right, "right"),
    )
    may_reach_threshold = _similarity_upper_bound() >= threshold

    def prefilter_right_bands(
        texts: DataFrame, band_slice: slice, left_bands: DataFrame
    ) -> DataFrame:
        return prefilter_by_keys(
            _explode_bands(texts, "right", band_count, band_slice),
            left_bands,
            ["band"],
            large=True,
        )

    def generate_candidates(band_slice: slice) -> DataFrame:
        left_bands = materialize(
            _explode_bands(left_texts, "left", band_count, band_slice), "bands"
        )
        left_sample = left_bands.filter(_is_sampled(col("left_key")))
        right_sample = prefilter_right_bands(
            right_texts.filter(_is_sampled(xxhash64("right_text"))),
            band_slice,
            left_sample,
        )
        stats = _estimate_band_join_stats(
            left_sample, materialize(right_sample, "bands")
        )
        band_matches = tiled_join(
            left_bands,
            prefilter_right_bands(right_texts, band_slice, left_bands),
            ["band"],
            stats,
        )
        return (
            band_matches.filter(may_reach_threshold)
            .select("left_key", "right_key")
            .distinct()
        )

    batch_size = max(large_filter_capacity() // max(left_texts.count(), 1), 1)
    batches = (
        partial(generate_candidates, slice(start, start + batch_size))
        for start in range(0, band_count, batch_size)
    )
    key_pairs = materialize(
        union_all(
            materialize_with_cleanup(spark, batch, "proposed") for batch in batches
        ).distinct(),
        "proposed",
    )
    with_left_ids = tiled_join(
        key_pairs,
        _prefilter_candidate_rows(key_pairs, "left_key", left_rows, "left"),
        ["left_key"],
    )
    with_left_ids = materialize(
        with_left_ids.select("left_id", "right_key").distinct(), "proposed"
    )
    id_pairs = tiled_join(
        with_left_ids,
        _prefilter_candidate_rows(with_left_ids, "right_key", right_rows, "right"),
        ["right_key"],
    )
    id_pairs = materialize(
        id_pairs.select("left_id", "right_id").distinct(), "proposed"
    )

    with_left_texts = tiled_join(
        id_pairs,
        _prefilter_candidate_rows(id_pairs, "left_id", left_rows, "left"),
        ["left_id"],
    )
    right_candidates = _prefilter_candidate_rows(
        id_pairs, "right_id", right_rows, "right"
    )
    text_pairs = tiled_join(
        materialize(with_left_texts, "proposed"), right_candidates, ["right_id"]
    ).filter(may_reach_threshold)
    return (
        evaluate_once(
            text_pairs, "similarity", trigram_jaccard("left_text", "right_text")
        )
        .filter(col("similarity") >= threshold)
        .groupBy("left_id", "right_id")
        .agg(F.max("similarity"))
        .toDF(left.columns[0], right.columns[0], "similarity")
    )


def _prepare_side(df: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Materialize one side's rows and its distinct texts, dropping texts too short to contain a trigram."""
    text_column = f"{prefix}_text"
    renamed = df.toDF(f"{prefix}_id", text_column)
    rows = materialize(
        evaluate_once(renamed, text_column, col(text_column)).filter(
            length(text_column) >= GRAM_LENGTH
        ),
        "texts",
    )
    return rows, materialize(rows.select(text_column).distinct(), "texts")


def _prefilter_candidate_rows(
    candidates: DataFrame, key: str, df: DataFrame, prefix: str
) -> DataFrame:
    """Drop most rows whose `key` is not in `candidates`, then deduplicate and add `_sketch_columns`."""
    text_column = f"{prefix}_text"
    keyed = df.withColumn(f"{prefix}_key", xxhash64(text_column))
    filtered = (
        prefilter_by_keys(keyed, candidates, [key]).select(*df.columns).distinct()
    )
    with_signatures = filtered.withColumn(
        "hashes", _minhash_signature(text_column, 0, slice(0))
    )
    return materialize(
        with_signatures.select(*df.columns, *_sketch_columns(prefix)), "texts"
    )


def _is_sampled(key: Column) -> Column:
    return key % _TEXT_SAMPLE_MODULUS == 0


def _estimate_band_join_stats(
    left_sample: DataFrame, right_sample: DataFrame
) -> JoinStats:
    """Estimate band join statistics from sampled texts. They affect only partitioning, never the result."""
    key_counts = count_rows_per_key(left_sample, right_sample, ["band"])
    scaled_counts = {
        name: col(name) * _TEXT_SAMPLE_MODULUS for name in ("left_rows", "right_rows")
    }
    return compute_join_stats(key_counts.withColumns(scaled_counts))


def _explode_bands(
    texts: DataFrame, prefix: str, band_count: int, band_slice: slice
) -> DataFrame:
    """Return one row per text and selected band, with the text's `_sketch_columns` and the `band` hash."""
    with_signatures = texts.withColumn(
        "hashes", _minhash_signature(f"{prefix}_text", band_count, band_slice)
    )
    sketches = with_signatures.select(
        *_sketch_columns(prefix),
        F.slice("hashes", _MASK_WORDS + 1, band_count).alias("band"),
    )
    return sketches.withColumn("band", explode("band"))


def _sketch_columns(prefix: str) -> list[Column]:
    """Return the hash, length and trigram masks shuffled in place of a text. Hash collisions only add comparisons."""
    text_column = f"{prefix}_text"
    masks = (
        col("hashes")[word].alias(f"{prefix}_mask{word}") for word in range(_MASK_WORDS)
    )
    return [
        xxhash64(text_column).alias(f"{prefix}_key"),
        length(text_column).alias(f"{prefix}_length"),
        *masks,
    ]


def _similarity_upper_bound() -> Column:
    """Return an upper bound on Jaccard similarity: each differing mask bit implies a trigram in only one text."""
    differing_bits = total(
        expr(f"bit_count(left_mask{word} ^ right_mask{word})")
        for word in range(_MASK_WORDS)
    )
    trigram_count = col("left_length") + col("right_length") - 2 * (GRAM_LENGTH - 1)
    return try_divide(trigram_count - differing_bits, trigram_count + differing_bits)


def _minhash_signature(text_column: str, band_count: int, band_slice: slice) -> Column:
    """Return a text's trigram bitmask followed by the hashes of the selected bands, computed per Arrow batch."""
    rng = np.random.default_rng(_MINHASH_SEED)
    multipliers = (
        rng.integers(2**64, size=(band_count, _BAND_WIDTH), dtype=np.uint64)[band_slice]
        | 1
    )
    mix_constants = rng.integers(2**64, size=2, dtype=np.uint64) | 1

    def compute_signatures(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        code_points = np.frombuffer(
            "".join(values).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        trigram_counts = np.array([len(value) - 2 for value in values])
        text_indices = np.repeat(np.arange(len(values)), trigram_counts)
        positions = np.arange(len(text_indices)) + 2 * text_indices
        trigrams = (
            code_points[positions] << 42
            | code_points[positions + 1] << 21
            | code_points[positions + 2]
        )
        for mix_constant in mix_constants:
            trigrams *= mix_constant
            trigrams ^= trigrams >> 32

        trigram_offsets = np.cumsum(trigram_counts) - trigram_counts
        hashes = np.zeros((_MASK_WORDS + len(multipliers), len(values)), np.uint64)
        for word, mask in enumerate(hashes[:_MASK_WORDS]):
            is_in_word = ((trigrams >> 6) % _MASK_WORDS == word).astype(np.uint64)
            mask += np.bitwise_or.reduceat(
                is_in_word << (trigrams & 63), trigram_offsets
            )
        for band, band_multipliers in zip(hashes[_MASK_WORDS:], multipliers):
            for multiplier in band_multipliers:
                band += np.minimum.reduceat(trigrams * multiplier, trigram_offsets)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(hashes)
        return pa.ListArray.from_arrays(offsets, hashes.T.ravel().view(np.int64))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(compute_signatures, ArrayType(LongType())).asNondeterministic()(
        text_column
    )
