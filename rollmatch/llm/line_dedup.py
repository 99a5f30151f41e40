"""Deduplicate runs of lines across the corpus, regardless of their position in a document.

Texts are split by content-defined chunking: a rolling hash over the last few line hashes determines each
boundary, so a passage is chunked the same way in every document, whatever precedes it.

This misses the lines before a passage's first boundary and after its last, and any passage inside a long
line. Each text is therefore also split at sentence boundaries into *soft lines*, which are content-defined
too, and long runs of duplicate soft lines are removed. Passages of over 50 words need neither kind of
boundary: `passages` finds all of them in full.

Chunks are counted by hash, which keeps most text out of that shuffle. Chunks with duplicate hashes are
then grouped by their bytes, and text is removed only on an exact match.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollmatch.llm.arrays import to_list_array, segment_offsets, segment_ids
from rollmatch.llm.documents import (
    DOCUMENT_KEY_TYPE,
    document_key,
    aggregate_by_document,
    id_order,
    map_text_blocks,
)
from rollmatch.llm.passages import as_spans, find_repeated_passages
from rollmatch.llm.words import byte_class
from rollmatch.operators.joins import lookup_join
from rollmatch.sources.scratch import materialize_with_cleanup, materialize

Span = tuple[int, int]

# A span plus a flag that is true for a soft line and false for a chunk.
Piece = tuple[int, int, bool]

# Parallel arrays of text index, start offset and stop offset for the spans in a block of texts.
SpanArrays = tuple[np.ndarray, np.ndarray, np.ndarray]

_SENTENCE_TERMINATORS = byte_class(rb"[.!?\n]")
_IS_BLANK = np.frombuffer(byte_class(rb"[^\S\n]"), bool)
_BLANKS = b" \t\r\x0b\x0c"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. Blank lines belong to the surrounding chunk but are not counted or hashed.

    A chunk has `min_lines` to `max_lines` lines. Within that range, it ends after a line with probability
    `cut_chance`, based on the hash of the last `window_lines` lines. Chunks under `min_bytes` are never
    removed. A line of over `paragraph_words` words is treated as an unwrapped paragraph and also compared
    on its own; None disables this. `hash_bits` affects only the number of false-positive candidates.

    A run of duplicate soft lines is removed if it has at least `min_lines` soft lines and `passage_words`
    words. If `passage_words` is None, only whole lines are removed. Otherwise any `long_passage_words`
    consecutive words that occur earlier are also removed, regardless of boundaries. Neither kind of passage
    is removed if duplicate soft lines and long passages cover more than `max_passage_share` of a text's bytes.
    """

    window_lines: int = 2
    min_lines: int = 2
    max_lines: int = 16
    cut_chance: float = 0.5
    min_bytes: int = 40
    paragraph_words: int | None = 50
    passage_words: int | None = 25
    max_passage_share: float = 1.0
    hash_bits: int = 63
    long_passage_words: int = 51


def chunk_spans(
    text: bytes, chunking: ChunkingConfig = ChunkingConfig()
) -> Iterator[Span]:
    """Yield the byte ranges of a text's chunks. A short final chunk is extended to overlap the previous one."""
    # The shift pushes a line's hash out of the 64 bits once it has left the window.
    shift = -(-64 // chunking.window_lines)
    boundary_threshold = chunking.cut_chance * 2**64
    recent_starts: deque[int] = deque(maxlen=chunking.min_lines)
    rolling_hash = line_count = start = stop = 0
    for line_start, stop in _non_blank_line_spans(text):
        rolling_hash = (
            (rolling_hash << shift) + xxhash.xxh3_64_intdigest(text[line_start:stop])
        ) % 2**64
        recent_starts.append(line_start)
        start = start if line_count else line_start
        line_count = line_count + 1
        if line_count >= (
            chunking.min_lines
            if rolling_hash < boundary_threshold
            else chunking.max_lines
        ):
            yield start, stop
            line_count = 0
    if line_count and len(recent_starts) == chunking.min_lines:
        yield min(start, recent_starts[0]), stop


def soft_line_spans(
    text: bytes, chunking: ChunkingConfig = ChunkingConfig()
) -> Iterator[Span]:
    """Return the byte ranges of a text split after each sentence or line of at least `min_bytes`."""
    _, starts, stops = _find_soft_lines([text], chunking)
    return zip(starts.tolist(), stops.tolist())


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from each row's `text` the chunks and passages that occur earlier in the corpus, keeping all rows.

    Occurrences are ordered by doc_id, then by position in the text. Null ids sort last, and ties on id are
    broken by text digest. `removed_lines` and `removed_bytes` are added, replacing any columns with those
    names; all others pass through. A null text stays null, and a text with every line removed becomes
    empty. Rows with the same id and text are one document: they get the same result and do not count as
    duplicates of each other. Empty input gives empty output.
    """
    deduplicated = _deduplicate_text(
        docs.drop("removed_lines", "removed_bytes"), chunking
    )
    return deduplicated.select("row.*", "removed_lines", "removed_bytes")


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Like `remove_repeated_chunks`, but keep only the input columns and drop rows that become blank."""
    should_keep = (col("removed_bytes") == 0) | col("row.text").rlike(r"\S")
    return _deduplicate_text(docs, chunking).filter(should_keep).select("row.*")


def _deduplicate_text(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each input row as a `row` struct with deduplicated text, plus removed line and byte counts."""
    # The struct's text is truncated so it only records whether it was null. Both joins below read just
    # these columns, so Spark shuffles the corpus once and reuses the exchange.
    row_without_text = struct("*").withField(
        "text", F.left(col("text").cast("string"), lit(0))
    )
    keyed_docs = docs.select(
        document_key().alias("document"), "text", row_without_text.alias("row")
    )
    candidates = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_candidates(keyed_docs.drop("row"), chunking),
        "suspect-chunks",
    )

    first_occurrences = _first_occurrences(keyed_docs.join(candidates, "document"))
    duplicates = candidates.join(first_occurrences, "document", "left").select(
        "document",
        coalesce(array_except("spans", "first_spans"), "spans").alias("spans"),
    )

    docs_with_spans = keyed_docs.join(duplicates, "document", "left")
    if chunking.passage_words is None:
        docs_with_spans = docs_with_spans.withColumn(
            "passages", lit(None).cast("array<long>")
        )
    else:
        passages = find_repeated_passages(
            keyed_docs.drop("row"), chunking.long_passage_words, chunking.hash_bits
        )
        docs_with_spans = docs_with_spans.join(passages, "document", "left")

    def remove_duplicate_spans(
        texts: list[bytes], batch: pa.RecordBatch
    ) -> Iterator[tuple]:
        records = zip(
            texts, _decode_pieces(batch), map(as_spans, batch["passages"].to_pylist())
        )
        results = [
            _without(text, _spans_to_remove(text, pieces, passage_spans, chunking))
            for text, pieces, passage_spans in records
        ]
        yield *zip(*results), batch["row"]

    schema = StructType.fromDDL(
        "text binary, removed_lines long, removed_bytes long"
    ).add(keyed_docs.schema["row"])
    result = map_text_blocks(docs_with_spans, remove_duplicate_spans, schema)
    text = concat("row.text", col("text").cast("string"))
    return result.withColumn("row", col("row").withField("text", text)).drop("text")


def _find_duplicate_candidates(
    keyed_docs: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return, per document, the `spans` of the chunks and soft lines whose hash occurs more than once."""

    def hash_chunks(texts: list[bytes], batch: pa.RecordBatch) -> Iterator[tuple]:
        for is_soft, find_spans in enumerate(
            [_find_chunks]
            if chunking.passage_words is None
            else [_find_chunks, _find_soft_lines]
        ):
            text_idx, starts, stops = find_spans(texts, chunking)
            locations = zip(text_idx.tolist(), starts.tolist(), stops.tolist())
            hashes = [
                xxhash.xxh3_64_intdigest(texts[row][start:stop], is_soft)
                for row, start, stop in locations
            ]
            truncated_hashes = np.array(hashes, np.uint64) >> (64 - chunking.hash_bits)
            spans = starts << 32 | stops << 1 | is_soft
            offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
            yield batch["document"], to_list_array(spans, offsets), to_list_array(
                truncated_hashes.view(np.int64), offsets
            )

    schema = f"document {DOCUMENT_KEY_TYPE}, span array<long>, hash array<long>"
    chunk_hashes = materialize(
        map_text_blocks(keyed_docs, hash_chunks, schema), "chunks"
    )
    chunks = chunk_hashes.selectExpr("document", "inline(arrays_zip(span, hash))")
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").drop("count")
    candidates = lookup_join(
        chunks, duplicate_hashes.hint("shuffle_hash"), ["hash"], "left_semi"
    )
    return aggregate_by_document(candidates, collect_set("span").alias("spans"))


def _first_occurrences(candidate_docs: DataFrame) -> DataFrame:
    """Return each document's `first_spans`: the candidate spans whose bytes have no earlier occurrence."""

    def extract_span_content(
        texts: list[bytes], batch: pa.RecordBatch
    ) -> Iterator[tuple]:
        text_idx = batch["spans"].value_parent_indices().to_numpy()
        spans = batch["spans"].flatten().to_numpy()
        locations = zip(
            text_idx.tolist(), (spans >> 32).tolist(), (spans % 2**32 >> 1).tolist()
        )
        yield batch["document"].take(text_idx), spans, [
            texts[row][start:stop] for row, start, stop in locations
        ]

    first_occurrences = (
        map_text_blocks(
            candidate_docs,
            extract_span_content,
            f"document {DOCUMENT_KEY_TYPE}, span long, content binary",
        )
        .groupBy(xxhash64("content"), "content", (col("span") % 2).alias("soft"))
        .agg(F.min(struct(id_order().alias("owner"), "span")).alias("first"))
        .select("first.owner.document", "first.span")
    )
    return aggregate_by_document(
        first_occurrences, collect_list("span").alias("first_spans")
    )


def _decode_pieces(batch: pa.RecordBatch) -> list[list[Piece]]:
    """Unpack each row's spans. They are packed as integers so Spark's array set operations take linear time."""
    return [
        [
            (packed >> 32, packed % 2**32 >> 1, packed % 2 == 1)
            for packed in sorted(packed_spans or ())
        ]
        for packed_spans in batch["spans"].to_pylist()
    ]


def _find_chunks(texts: list[bytes], chunking: ChunkingConfig) -> SpanArrays:
    """Return the spans of chunks and paragraphs of at least `min_bytes`."""
    spans_per_text = [
        [
            *chunk_spans(text, chunking),
            *_paragraph_spans(text, chunking.paragraph_words),
        ]
        for text in texts
    ]
    starts, stops = (
        np.array(
            [offset for spans in spans_per_text for span in spans for offset in span],
            np.int64,
        )
        .reshape(-1, 2)
        .T
    )
    is_long_enough = stops - starts >= chunking.min_bytes
    return (
        segment_ids([len(spans) for spans in spans_per_text])[is_long_enough],
        starts[is_long_enough],
        stops[is_long_enough],
    )


def _find_soft_lines(texts: list[bytes], chunking: ChunkingConfig) -> SpanArrays:
    """Split texts into soft lines at sentence boundaries.

    A sentence ends at a line feed, or at whitespace after `.`, `!` or `?` that does not start a CRLF.
    """
    joined = b"\0".join([*texts, b"\0"])
    data = np.frombuffer(joined, np.uint8)
    offsets = segment_offsets([len(text) + 1 for text in texts])
    terminators = np.flatnonzero(
        np.frombuffer(joined.translate(_SENTENCE_TERMINATORS), bool)
    )
    is_newline = data[terminators] == ord("\n")
    next_bytes = data[terminators + 1]
    precedes_whitespace = _IS_BLANK[next_bytes] & (
        (next_bytes != ord("\r")) | (data[terminators + 2] != ord("\n"))
    )
    ends = (terminators + 2 - is_newline)[is_newline | precedes_whitespace]
    lengths = np.minimum(
        np.diff(ends, prepend=0), ends - offsets[np.searchsorted(offsets, ends) - 1]
    )

    boundaries = np.sort(np.concatenate([offsets, ends[lengths > chunking.min_bytes]]))
    text_idx = np.searchsorted(offsets, boundaries[1:]) - 1
    keep_mask = (np.diff(boundaries) > 1) | (boundaries[1:] < offsets[text_idx + 1])
    starts = boundaries[:-1] - offsets[text_idx]
    stops = boundaries[1:] - 1 - offsets[text_idx]
    return text_idx[keep_mask], starts[keep_mask], stops[keep_mask]


def _spans_to_remove(
    text: bytes, duplicates: list[Piece], passages: list[Span], chunking: ChunkingConfig
) -> list[Span]:
    """Return the spans to remove: `passages`, plus all chunks and long soft-line runs in the sorted `duplicates`."""
    removals, runs = [], []
    for start, stop, is_soft in duplicates:
        if not is_soft:
            removals.append((start, stop))
        elif runs and runs[-1][1] + 1 == start:
            runs[-1] = runs[-1][0], stop, runs[-1][2] + 1
        else:
            runs.append((start, stop, 1))
    passages = _merge_spans(passages)
    covered_spans = _merge_spans([*passages, *(run[:2] for run in runs)])
    if sum(
        stop - start for start, stop in covered_spans
    ) <= chunking.max_passage_share * len(text):
        removals += [
            _extend_over_whitespace(text, start, stop) for start, stop in passages
        ]
        removals += [
            (start, stop)
            for start, stop, line_count in runs
            if line_count >= chunking.min_lines
            and len(text[start:stop].split()) >= chunking.passage_words
        ]
    return sorted(removals)


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _extend_over_whitespace(text: bytes, start: int, stop: int) -> Span:
    """Extend a span that ends a line over trailing whitespace, and over indentation if it also starts a line."""
    left, right = start, stop
    while left and text[left - 1] in _BLANKS:
        left -= 1
    while right < len(text) and text[right] in _BLANKS:
        right += 1
    if text[right : right + 1].strip():
        return start, stop
    return (start if left and text[left - 1 : left].strip() else left), right


def _non_blank_line_spans(text: bytes) -> Iterator[Span]:
    start = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            yield start, start + len(line)
        start += len(line) + 1


def _paragraph_spans(text: bytes, word_threshold: int | None) -> Iterator[Span]:
    if word_threshold is not None:
        for start, stop in _non_blank_line_spans(text):
            if (
                stop - start > 2 * word_threshold
                and len(text[start:stop].split(None, word_threshold)) > word_threshold
            ):
                yield start, stop


def _without(text: bytes, spans: list[Span]) -> tuple[bytes, int, int]:
    """Remove the sorted `spans` and return the remaining text with the removed line and byte counts.

    Text before and after a removed span stays on separate lines if it was on separate lines originally.
    """
    if not spans:
        return text, 0, 0
    terminated_text = text + b"\n"
    output = bytearray()
    cursor = 0
    for start, stop in spans:
        output += terminated_text[cursor:start]
        if output and terminated_text.find(b"\n", start, stop + 1) >= 0:
            output[-1:] = b"\n"
        cursor = max(cursor, stop + 1)
    output += terminated_text[cursor:]
    remaining_text = bytes(output[:-1])
    return (
        remaining_text,
        terminated_text.count(b"\n") - output.count(b"\n"),
        len(text) - len(remaining_text),
    )
