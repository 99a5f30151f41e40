"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Items are split into windows, and windows into shingles. If a document span contains `k` of a
window's `m` shingles, it contains at least one of any `m - k + 1` of them (Chaudhuri et al., "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006). The steps are:

1. Scan the corpus to count the occurrences of each benchmark shingle.
2. Take each window's rarest `m - k + 1` shingles as its prefix.
3. Scan the corpus again to join document shingles to the prefixes.
4. Prune candidate spans with length and position filters.
5. Verify the remaining spans word by word, so hash collisions cannot affect the result.

Neither scan shuffles document text, and the benchmark can be any size. Tasks receive only a
bounded-size Bloom filter, which drops nearly all non-matching shingles before the joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from rollmatch.llm.arrays import to_list_array, segment_offsets, concat_ranges
from rollmatch.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    map_text_blocks,
    with_text_results,
)
from rollmatch.llm.words import ALPHANUMERIC, Words
from rollmatch.operators.joins import lookup_join
from rollmatch.sources.scratch import materialize_with_cleanup, materialize

# Maximum number of 64-bit cells in the Bloom filter (32 MiB). Each key sets three bits in one cell,
# indexed by the key's 6-bit fields at these bit offsets.
_MOST_CELLS = 2**22
_BIT_PLACES = (40, 46, 52)

_PROBES_PER_BATCH = 10_000


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark passage and flagging a document as contaminated.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if shorter. It matches an equal-length
    document span that contains `containment_percent` of its shingles, each within `max_shift` words
    of its original offset. The defaults require an exact word match. A document is contaminated if
    matching spans cover at least `hit_percent` of its words, and at least one word.
    """

    window_words: int = 13
    shingle_words: int = 4
    containment_percent: int = 100
    max_shift: int = 0
    hit_percent: int = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.containment_percent <= 100
        ):
            raise ValueError(
                f"a shingle must fit into a window, and containment be 1 to 100: {self}"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per row of `docs`, describing its overlap with `benchmark` (item_id, text).

    The columns are `doc_id`, `n_words`, `n_hit` (words in any match), `spans` (those words as sorted,
    zero-based, half-open ranges of word indices), `item_ids` (ascending) and `contaminated`.

    Null and empty texts have no words in either input. An item with a null id counts toward hits but is not
    listed, and a duplicate item is listed once. Duplicate documents and null document ids are preserved, and
    other columns are ignored. An empty benchmark matches nothing, and empty `docs` gives an empty result.
    """
    return (
        _compute_contamination(docs, benchmark, rule)
        .select("document.doc_id", "*")
        .drop("document")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all input columns."""
    contaminated_keys = (
        _compute_contamination(docs, benchmark, rule)
        .filter("contaminated")
        .select("document")
        .distinct()
    )
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return keyed_docs.join(
        materialize(contaminated_keys, "contaminated"), "document", "left_anti"
    ).select("row.*")


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    def build() -> DataFrame:
        item_windows = materialize(_item_windows(benchmark, rule), "item-windows")
        shingles = materialize(_window_shingles(item_windows), "window-shingles")
        # Items shorter than a shingle require searching for shorter n-grams as well.
        size = least(F.size("window"), lit(rule.shingle_words))
        sizes = sorted(row[0] for row in shingles.select(size).distinct().collect())

        prefixes = materialize(
            _select_prefix_shingles(
                shingles, _count_corpus_shingles(docs, shingles, sizes), rule
            ),
            "prefixes",
        )
        candidates = materialize(
            _find_candidate_positions(docs, prefixes, sizes, rule), "probes"
        )
        matches = _verify(candidates.join(prefixes, "shingle"), rule)
        items = item_windows.select("window", "item_id").distinct()
        word_counts = candidates.filter(isnull("shingle")).select("document", "n_words")
        return _summarize_contamination(
            word_counts, matches.join(items, "window"), rule
        )

    return materialize_with_cleanup(docs.sparkSession, build, "contamination")


def _words(texts: list[bytes]) -> Words:
    return Words([text.lower() for text in texts], ALPHANUMERIC)


def _item_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return one row per sliding window of each item, with its words (`window`) and hashes (`shingles`)."""

    def tokenize(texts: list[bytes]) -> tuple:
        words = _words(texts)
        return to_list_array(words.strings(), words.bounds), to_list_array(
            *words.shingles(rule.shingle_words)
        )

    fields = "words array<binary>, hashes array<long>"
    items = with_text_results(benchmark.select("item_id", "text"), tokenize, fields)
    last_start = greatest(F.size("words") - rule.window_words + 1, lit(1))
    starts = when(F.size("words") > 0, sequence(lit(1), last_start))
    return items.withColumn("start", explode(starts)).select(
        "item_id",
        F.slice("words", col("start"), rule.window_words).alias("window"),
        F.slice(
            "hashes", col("start"), rule.window_words - rule.shingle_words + 1
        ).alias("shingles"),
    )


def _window_shingles(item_windows: DataFrame) -> DataFrame:
    """Explode each distinct window into one row per `shingle`, with its `offset` in the window."""
    windows = item_windows.drop("item_id").distinct()
    return windows.select(
        "window",
        F.size("shingles").alias("n_shingles"),
        posexplode("shingles").alias("offset", "shingle"),
    )


def _min_matching_shingles(rule: ContaminationRule) -> Column:
    return expr(f"(n_shingles * {rule.containment_percent} + 99) div 100")


def _build_bloom_filter(shingles: DataFrame) -> np.ndarray:
    n_cells = min(2 ** (2 * shingles.count()).bit_length(), _MOST_CELLS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {bit_offset}) & 63))"
        for bit_offset in _BIT_PLACES
    )
    cell_masks = (
        shingles.groupBy(col("shingle").bitwiseAND(n_cells - 1))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return bloom_filter


def _probe_bloom_filter(
    words: Words, size: int, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of the `size`-word n-grams that pass the Bloom filter."""
    hashes = words.run_hashes(size)
    cells = bloom_filter[hashes & (len(bloom_filter) - 1)]
    is_candidate = 1
    for bit_offset in _BIT_PLACES:
        is_candidate = is_candidate & (cells >> ((hashes >> bit_offset) & 63))
    indices = np.flatnonzero(is_candidate & (words.remaining >= size))
    return indices, hashes[indices]


def _count_corpus_shingles(
    docs: DataFrame, shingles: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return partial counts of benchmark shingles in the corpus, including Bloom filter false positives."""
    bloom_filter = _build_bloom_filter(shingles)

    def count_shingles(texts: list[bytes], _: pa.RecordBatch) -> Iterator[tuple]:
        words = _words(texts)
        for size in sizes:
            yield np.unique(
                _probe_bloom_filter(words, size, bloom_filter)[1], return_counts=True
            )

    return map_text_blocks(
        docs.select("text"), count_shingles, "shingle long, count long"
    )


def _select_prefix_shingles(
    shingles: DataFrame, corpus_counts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each window's rarest shingles, ranked by combined corpus and benchmark frequency."""
    counts = corpus_counts.union(shingles.select("shingle", lit(1)))
    frequencies = counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    rank = row_number().over(
        Window.partitionBy("window").orderBy("frequency", "shingle", "offset")
    )
    ranked = lookup_join(shingles, frequencies, ["shingle"]).withColumn("rank", rank)
    return ranked.filter(
        col("rank") <= col("n_shingles") - _min_matching_shingles(rule) + 1
    ).drop("rank", "frequency")


def _find_candidate_positions(
    docs: DataFrame, prefixes: DataFrame, sizes: list[int], rule: ContaminationRule
) -> DataFrame:
    """Find document positions that may match a prefix shingle, with the context words a window could cover.

    Also emit one row per document with a null shingle to carry its word count.
    """
    bloom_filter = _build_bloom_filter(prefixes)

    def probe(texts: list[bytes], batch: pa.RecordBatch) -> Iterator[tuple]:
        words = _words(texts)
        yield batch["document"], words.counts, *[[None] * len(texts)] * 4
        for size in sizes:
            candidate_indices, hashes = _probe_bloom_filter(words, size, bloom_filter)
            margin = rule.window_words - size if size == rule.shingle_words else 0
            for chunk_start in range(0, len(candidate_indices), _PROBES_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _PROBES_PER_BATCH)
                starts = candidate_indices[chunk]
                doc_indices = words.owners[candidate_indices[chunk]]
                positions = starts - words.bounds[doc_indices]
                n_before = np.minimum(positions, margin)
                lengths = n_before + np.minimum(words.remaining[starts], size + margin)
                context = to_list_array(
                    words.strings(concat_ranges(starts - n_before, lengths)),
                    segment_offsets(lengths),
                )
                doc_columns = (
                    batch["document"].take(doc_indices),
                    words.counts[doc_indices],
                )
                yield *doc_columns, hashes[
                    chunk
                ], positions, positions - n_before, context

    fields = "n_words long, shingle long, position int, context_start int, context array<binary>"
    keyed_docs = docs.select(document_key().alias("document"), "text")
    return map_text_blocks(keyed_docs, probe, f"document {DOCUMENT_KEY_TYPE}, {fields}")


def _verify(candidates: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Verify candidates word by word and return the spans (`start`, `stop`) that match their window."""
    length = F.size("window")
    last_offset = col("n_shingles") - 1
    max_shift = rule.max_shift
    position = col("position")
    aligned_start = col("position") - col("offset")
    # A span must fit in the document and contain the shared shingle within `max_shift` of its window offset.
    min_start = greatest(lit(0), position - last_offset, aligned_start - max_shift)
    max_start = least(
        col("n_words").cast("int") - length, position, aligned_start + max_shift
    )
    starts = explode(sequence(min_start, max_start))
    spans = candidates.filter(min_start <= max_start).withColumn("start", starts)

    size = least(length, lit(rule.shingle_words))
    start_in_context = col("start") - col("context_start") + 1

    def is_contained(offset: Column) -> Column:
        allowed_offsets = sequence(
            greatest(offset - max_shift, lit(0)), least(offset + max_shift, last_offset)
        )
        expected_words = F.slice("window", offset + 1, size)
        return exists(
            allowed_offsets,
            lambda i: F.slice("context", start_in_context + i, size) == expected_words,
        )

    n_matching = F.size(F.filter(sequence(lit(0), last_offset), is_contained))
    stop = (col("start") + length).alias("stop")
    return spans.filter(n_matching >= _min_matching_shingles(rule)).select(
        "document", "window", "start", stop
    )


def _summarize_contamination(
    word_counts: DataFrame, matches: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Merge overlapping matches per document and flag contaminated documents."""
    preceding_rows = (
        Window.partitionBy("document")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("start")
    stop = col("stop")
    prev_max_stop = col("covered")
    span_starts = collect_list(
        when(prev_max_stop.isNull() | (start > prev_max_stop), start)
    )
    span_stops = array_append(
        collect_list(when(start > prev_max_stop, prev_max_stop)), F.max(stop)
    )
    hits = (
        matches.withColumn("covered", F.max(stop).over(preceding_rows))
        .groupBy("document")
        .agg(
            F.sum(greatest(stop - greatest(start, prev_max_stop), lit(0))).alias(
                "n_hit"
            ),
            sort_array(span_starts).alias("start"),
            sort_array(span_stops).alias("stop"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return lookup_join(word_counts, hits, ["document"]).select(
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce(arrays_zip("start", "stop"), array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )
