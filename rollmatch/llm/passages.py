"""Find every fixed-size word window that occurs earlier in a corpus, ignoring whitespace differences.

A window's *anchor* (minimizer) is its lowest-hash n-gram, where n is a third of the window size, so equal
windows have equal anchors. Adjacent windows usually share an anchor and are merged into a *segment*.
This prunes the search:

1. A segment whose anchor is unique contains no repeated windows.
2. A segment that is byte-identical to an earlier one contains only repeated windows.
3. The remaining segments share an anchor but differ, e.g. at passage boundaries, and are compared window by window.

Segments are partitioned by anchor, so one task runs steps 2 and 3 together. For a hot key (an anchor with too
much text for one task, flagged as `crowded`), each step runs as a distributed aggregation instead.

Hashes only select candidates; matches are verified on the text. Equal pieces (segments or windows) are grouped
rather than compared pairwise, so the cost per copy is the same for common and rare passages.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    shiftright,
    struct,
)

from rollmatch.llm.arrays import to_list_array, segment_offsets
from rollmatch.llm.documents import (
    aggregate_by_document,
    id_order,
    map_text_blocks,
    iter_text_blocks,
)
from rollmatch.llm.words import Words
from rollmatch.operators.joins import lookup_join, prefilter_by_keys
from rollmatch.sources.scratch import materialize_with_cleanup

# First word index, last word index and hash of each piece in a block of texts.
Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]

# An anchor is treated as a hot key if its segments total more than this many bytes.
CROWDED_BYTES = 2**20


def find_repeated_passages(
    docs: DataFrame, size: int, hash_bits: int = 63
) -> DataFrame:
    """Return, per `document`, the `passages` of its `text` covered by previously seen `size`-word windows.

    Passages may overlap. Each is a byte range packed into an integer; decode them with `as_spans`.
    """
    spark = docs.sparkSession

    def build() -> DataFrame:
        segments = materialize_with_cleanup(
            spark,
            lambda: _find_duplicate_candidates(docs, _anchor_segments, size, hash_bits),
            "suspect-stretches",
        )
        regular_segments, hot_segments = (
            segments.withColumn(
                "pieces", expr(f"filter(pieces, piece -> {predicate})")
            ).filter("size(pieces) > 0")
            for predicate in ("NOT piece.crowded", "piece.crowded")
        )
        repeats = _within_document_repeats(segments).union(
            _find_repeats_within_partitions(_with_texts(regular_segments, docs), size)
        )
        if not hot_segments.isEmpty():
            repeats = repeats.union(
                _find_hot_key_repeats(docs, hot_segments, size, hash_bits)
            )
        return aggregate_by_document(repeats, collect_list("span").alias("passages"))

    return materialize_with_cleanup(spark, build, "passages")


def as_spans(numbers: Iterable[int] | None) -> list[tuple[int, int]]:
    """Decode packed integers into (start, stop) byte ranges."""
    return [divmod(number, 2**32) for number in numbers or ()]


def _find_repeats_within_partitions(suspect_rows: DataFrame, size: int) -> DataFrame:
    """Return the `document` and `span` of repeats among segments whose anchors are not hot keys."""

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_sort_in_corpus_order, _rebatch_by_hash(batches)):
            is_first = _is_first_occurrence(block["text"])
            yield block.select(["document", "span"]).filter(~is_first)

            distinct = block.filter(is_first)
            counts = np.unique(distinct["hash"].to_numpy(), return_counts=True)[1]
            variants = distinct.filter(np.repeat(counts > 1, counts))
            if len(variants):
                yield _find_repeated_windows(variants, size)

    partitioned = (
        _extract_span_texts(suspect_rows, bytes)
        .repartition("hash")
        .sortWithinPartitions("hash")
    )
    return partitioned.mapInArrow(
        find_repeats, partitioned.select("document", "span").schema
    )


def _rebatch_by_hash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `hash` into small blocks, without splitting a hash across blocks."""
    pending = []
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            (rows,) = (
                pa.Table.from_batches([*pending, batch[block]])
                .combine_chunks()
                .to_batches()
            )
            hashes = rows["hash"].to_numpy()
            last_group_start = int(np.searchsorted(hashes, hashes[-1]))
            if last_group_start:
                yield rows[:last_group_start]
            pending = [rows[last_group_start:]]
    yield from pending


def _sort_in_corpus_order(block: pa.RecordBatch) -> pa.RecordBatch:
    """Sort segments by hash, `id_order` and position, dropping copies that come from duplicate rows."""
    keys = pa.table(
        [block["hash"], *block["document"].flatten(), block["span"]],
        ["hash", "id", "digest", "span"],
    )
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    codes = [
        pc.dictionary_encode(key.combine_chunks(), "encode").indices.to_numpy()[order]
        for key in keys.columns
    ]
    return block.take(order[np.diff(codes, prepend=-1).any(axis=0)])


def _find_repeated_windows(variants: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Return the `document` and `span` of each run of windows that occur earlier in these segments."""
    words = Words(variants["text"].to_pylist())
    window_starts = np.flatnonzero(words.remaining >= size)
    codes = sliding_window_view(
        words.strings().dictionary_encode().indices.to_numpy(), size
    )[window_starts]
    windows = pa.Array.from_buffers(
        pa.binary(codes[0].nbytes),
        len(window_starts),
        [None, pa.py_buffer(codes.ravel())],
    )
    repeats = window_starts[~_is_first_occurrence(windows)]
    first_words = repeats[np.diff(repeats, prepend=-2) != 1]
    last_words = repeats[np.diff(repeats, append=-2) != 1] + size - 1
    row_ids = words.owners[first_words]
    shifts = (variants["span"].to_numpy()[row_ids] >> 32) - words.starts[
        words.bounds[row_ids]
    ]
    spans = (words.starts[first_words] + shifts) << 32 | (
        words.stops[last_words] + shifts
    )
    return pa.record_batch(
        [variants["document"].take(row_ids), pa.array(spans)], ["document", "span"]
    )


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value."""
    is_first = np.zeros(len(values), bool)
    is_first[
        np.unique(values.dictionary_encode().indices.to_numpy(), return_index=True)[1]
    ] = True
    return is_first


def _find_hot_key_repeats(
    docs: DataFrame, segments: DataFrame, size: int, hash_bits: int
) -> DataFrame:
    """Return the `document` and `span` of repeats among `segments`, using aggregations that tolerate anchor skew."""
    spark = docs.sparkSession
    distinct = materialize_with_cleanup(
        spark, lambda: _firsts(_with_texts(segments, docs), bytes), "distinct-stretches"
    )

    # Treat each variant as a separate document, ordered by its source document and start offset.
    variant_key = (
        col("document").withField("start", shiftright("span", 32)).alias("document")
    )
    variants = materialize_with_cleanup(
        spark,
        lambda: _filter_duplicate_hashes(distinct).select(variant_key, "text"),
        "variants",
    )
    windows = materialize_with_cleanup(
        spark,
        lambda: _find_duplicate_candidates(variants, _hash_windows, size, hash_bits),
        "suspect-windows",
    )
    window_repeats = _within_document_repeats(windows).union(
        _exclude_first_occurrences(
            windows, _firsts(variants.join(windows, "document"), _normalize_whitespace)
        )
    )
    document_span = col("span") + col("document.start") * (2**32 + 1)
    return _exclude_first_occurrences(segments, distinct).union(
        window_repeats.select(col("document").dropFields("start"), document_span)
    )


def _hash_windows(words: Words, size: int) -> Pieces:
    window_starts = np.flatnonzero(words.remaining >= size)
    return (
        window_starts,
        window_starts + size - 1,
        words.run_hashes(size)[window_starts],
    )


def _anchor_segments(words: Words, size: int) -> Pieces:
    """Merge adjacent windows that share an anchor into segments.

    Ties go to the leftmost anchor, so two equal windows never fall in the same segment.
    """
    anchor_size = -(-size // 3)
    hashes = words.run_hashes(anchor_size)
    n_candidates = size - anchor_size + 1
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes))
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_starts = np.flatnonzero(words.remaining >= size)
    anchors = rolling_min[window_starts] & (2**32 - 1)
    is_first = np.diff(anchors, prepend=-1) != 0
    is_last = np.diff(anchors, append=-1) != 0
    return (
        window_starts[is_first],
        window_starts[is_last] + size - 1,
        hashes[anchors[is_first]],
    )


def _find_duplicate_candidates(
    docs: DataFrame,
    extract_pieces: Callable[[Words, int], Pieces],
    size: int,
    hash_bits: int,
) -> DataFrame:
    """Return, per document, the `pieces` (`span`, `hash`, `crowded`) whose hash occurs more than once.

    Exact duplicates of an earlier piece in the same document are resolved locally and returned as spans in `repeats`.
    """

    def hash_pieces(texts: list[bytes], batch: pa.RecordBatch) -> Iterator[tuple]:
        words = Words(texts)
        first_words, last_words, hashes = extract_pieces(words, size)
        row_ids = words.owners[first_words]
        offsets = segment_offsets([len(text) + 1 for text in texts])[row_ids] + 1
        starts = words.starts[first_words] - offsets
        stops = words.stops[last_words] - offsets
        is_new = np.ones(len(hashes), bool)
        _, groups, counts = np.unique(
            hashes + row_ids, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(counts[groups] > 1)
        seen = {}
        locations = zip(
            row_ids[candidates].tolist(),
            starts[candidates].tolist(),
            stops[candidates].tolist(),
        )
        is_new[candidates] = [
            seen.setdefault((row, texts[row][start:stop]), start) == start
            for row, start, stop in locations
        ]

        row_range = np.arange(len(texts) + 1)
        bounds = np.searchsorted(row_ids[is_new], row_range)
        repeat_row_ids, repeats = _merge_overlaps(
            row_ids[~is_new], starts[~is_new], stops[~is_new]
        )
        yield (
            batch["document"],
            to_list_array((starts << 32 | stops)[is_new], bounds),
            to_list_array(hashes[is_new] >> (64 - hash_bits), bounds),
            to_list_array(repeats, np.searchsorted(repeat_row_ids, row_range)),
        )

    schema = f"{_document_field(docs)}, span array<long>, hash array<long>, repeats array<long>"
    hashed = materialize_with_cleanup(
        docs.sparkSession, lambda: map_text_blocks(docs, hash_pieces, schema), "pieces"
    )
    hash_matches = _filter_duplicate_hashes(
        hashed.selectExpr("document", "inline(arrays_zip(span, hash))")
    )
    candidate_docs = aggregate_by_document(
        hash_matches, collect_set(struct("span", "hash", "crowded")).alias("pieces")
    )
    return candidate_docs.join(
        hashed.filter("size(repeats) > 0").select("document", "repeats"),
        "document",
        "full",
    )


def _merge_overlaps(
    row_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping pieces within each row and return row ids and spans. Input must be sorted ascending."""
    is_first = np.ones(len(row_ids), bool)
    is_first[1:] = (row_ids[1:] != row_ids[:-1]) | (starts[1:] > stops[:-1])
    return row_ids[is_first], starts[is_first] << 32 | stops[np.roll(is_first, -1)]


def _within_document_repeats(candidates: DataFrame) -> DataFrame:
    return candidates.select("document", explode("repeats").alias("span"))


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each candidate to its `text`. Prefiltering by id keeps most other texts out of the shuffle."""
    join_inputs = (
        df.withColumn("_id", col("document.doc_id")) for df in (docs, candidates)
    )
    return (
        prefilter_by_keys(*join_inputs, ["_id"], large=True)
        .drop("_id")
        .join(candidates, "document")
    )


def _filter_duplicate_hashes(pieces: DataFrame) -> DataFrame:
    """Keep pieces whose hash occurs more than once, flagging hot keys as `crowded`."""
    is_hot_key = F.sum(col("span") % 2**32 - shiftright("span", 32)) > CROWDED_BYTES
    hash_stats = pieces.groupBy("hash").agg(
        count("*").alias("count"), is_hot_key.alias("crowded")
    )
    return lookup_join(
        pieces,
        hash_stats.filter("count > 1").drop("count").hint("shuffle_hash"),
        ["hash"],
        "inner",
    )


def _extract_span_texts(
    suspect_rows: DataFrame, spell: Callable[[bytes], bytes]
) -> DataFrame:
    """Return each piece's `document`, `span` and `hash`, with its `text` normalized by `spell`."""

    def extract_texts(texts: list[bytes], batch: pa.RecordBatch) -> Iterator[tuple]:
        row_ids, (spans, hashes, _) = (
            batch["pieces"].value_parent_indices(),
            batch["pieces"].flatten().flatten(),
        )
        locations = zip(row_ids.to_pylist(), as_spans(spans.to_pylist()))
        span_texts = [spell(texts[row][start:stop]) for row, (start, stop) in locations]
        yield batch["document"].take(row_ids), spans, hashes, span_texts

    return map_text_blocks(
        suspect_rows,
        extract_texts,
        f"{_document_field(suspect_rows)}, span long, hash long, text binary",
    )


def _firsts(suspect_rows: DataFrame, spell: Callable[[bytes], bytes]) -> DataFrame:
    """Deduplicate pieces by `hash` and `text` (normalized by `spell`), keeping the first `document` and `span`."""
    return (
        _extract_span_texts(suspect_rows, spell)
        .groupBy("hash", "text")
        .agg(F.min(struct(id_order().alias("owner"), "span")).alias("first"))
        .select("first.owner.document", "first.span", "hash", "text")
    )


def _exclude_first_occurrences(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the `document` and `span` of candidate pieces that are not in `first_occurrences`."""
    first_spans = first_occurrences.groupBy("document").agg(
        collect_list("span").alias("kept")
    )
    spans = coalesce(array_except("pieces.span", "kept"), "pieces.span")
    return candidates.join(first_spans, "document", "left").select(
        "document", explode(spans).alias("span")
    )


def _document_field(df: DataFrame) -> str:
    return f"document {df.schema['document'].dataType.simpleString()}"


def _normalize_whitespace(text: bytes) -> bytes:
    return b" ".join(text.split())
