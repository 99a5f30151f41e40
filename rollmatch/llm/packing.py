"""Pack documents into variable-length training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Pieces are placed longest first, each into the open sequence (of any length)
with the least remaining capacity that fits it. If none fits, a new sequence is opened, using the length
with the lowest cost per token that can hold the piece. Finally, each sequence is shrunk to the cheapest
length that holds its contents (Friesen and Langston, "Variable Sized Bin Packing", 1986).

Pieces are assigned pseudo-randomly to fixed-size groups, which are packed in parallel. Planning shuffles
only piece metadata, not text or tokens.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from rollmatch.llm.arrays import to_list_array, segment_offsets
from rollmatch.llm.documents import map_text_blocks, text_bytes, with_text_results
from rollmatch.llm.tokenizer import ENCODING_BLOCK_BYTES, TokenEncoder
from rollmatch.operators.joins import lookup_join
from rollmatch.operators.ordering import with_row_number

# Training cost by sequence length: fixed overhead + per-token cost + quadratic attention cost.
DEFAULT_COSTS = {
    length: 64 + length + length**2 / 65_536
    for length in (256, 512, 1024, 2048, 4096, 8192)
}

# Maximum number of pieces packed together by one task.
PIECES_PER_GROUP = 50_000

_PLACEMENT_FIELDS = (
    "doc_id long, text_hash long, piece int, token_start long, n_tokens int, "
    "sequence_id long, sequence_length int, offset int"
)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in input order. Return each piece's sequence id and offset, and each sequence's length.

    Ties on remaining capacity go to the older sequence, and ties on cost go to the shorter length.
    """
    lengths = sorted(costs)
    candidate_lengths = [lengths[i:] for i in range(len(lengths))]
    initial_lengths = [
        min(choices, key=lambda length: costs[length] / length)
        for choices in candidate_lengths
    ]
    final_lengths = [min(choices, key=costs.get) for choices in candidate_lengths]

    open_sequences: list[tuple[int, int]] = []
    sequence_ids, offsets, token_counts = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            remaining, sequence_id = open_sequences.pop(best_fit_index)
        else:
            remaining = initial_lengths[bisect_left(lengths, size)]
            sequence_id = len(token_counts)
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(token_counts[sequence_id])
        token_counts[sequence_id] += size
        if remaining > size:
            insort(open_sequences, (remaining - size, sequence_id))
    return (
        sequence_ids,
        offsets,
        [final_lengths[bisect_left(lengths, n_tokens)] for n_tokens in token_counts],
    )


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return the placement of every document piece. `costs` maps allowed sequence lengths to their costs.

    A document consists of its text tokens plus one end token. Its pieces are numbered from 0 in `piece`
    and contain `n_tokens` tokens starting at `token_start`. Each is placed at `offset` in sequence
    `sequence_id`, of length `sequence_length`. Sequence ids are unique but not consecutive. `text_hash`
    distinguishes documents that share a `doc_id`.

    Null or empty text yields only the end token. Every row is packed, including duplicates and rows with
    a null id. Pieces of equal length are ordered by hash, so the result does not depend on the order or
    partitioning of `docs`. Other columns are ignored, and empty input produces empty output.
    """
    max_length = lit(max(costs))
    token_counts = with_text_results(
        _with_text_hash(docs),
        lambda texts: [encoder.count(texts) + 1],
        "tokens long",
        ENCODING_BLOCK_BYTES,
    )
    starts = posexplode(sequence(lit(0), col("tokens") - 1, max_length))
    pieces = (
        token_counts.select(
            "doc_id", "text_hash", "tokens", starts.alias("piece", "token_start")
        )
        .withColumn(
            "n_tokens",
            least(col("tokens") - col("token_start"), max_length).cast("int"),
        )
        .drop("tokens")
    )
    numbered = with_row_number(
        pieces, [xxhash64("doc_id", "text_hash", "piece"), *pieces.columns], "position"
    )

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("position", "ascending")])
        sequence_ids, offsets, lengths = pack_best_fit(
            group["n_tokens"].to_pylist(), costs
        )
        return (
            group.drop_columns(["position", "group"])
            .append_column(
                "sequence_id",
                pa.array(np.add(sequence_ids, key[0].as_py() * group_pieces)),
            )
            .append_column(
                "sequence_length", pa.array(lengths, pa.int32()).take(sequence_ids)
            )
            .append_column("offset", pa.array(offsets, pa.int32()))
        )

    groups = numbered.withColumn("group", expr(f"position div {group_pieces}")).groupBy(
        "group"
    )
    return groups.applyInArrow(pack_group, _PLACEMENT_FIELDS)


def build_sequences(
    placements: DataFrame,
    docs: DataFrame,
    encoder: TokenEncoder,
    end_id: int,
    pad_id: int,
) -> DataFrame:
    """Build training sequences from the placements that `pack_documents` computed for `docs`.

    Each row has a `sequence_id`, token `ids` padded to the sequence length, and the `doc_ids` and
    `piece_lengths` of its pieces in order, from which an attention mask can be derived.
    """

    def encode(texts: list[bytes], batch: pa.RecordBatch) -> Iterator[tuple]:
        ids = [
            np.append(text_ids, np.int32(end_id)) for text_ids in encoder.encode(texts)
        ]
        id_lists = to_list_array(
            np.concatenate(ids), segment_offsets(list(map(len, ids)))
        )
        yield batch["doc_id"], batch["text_hash"], id_lists

    join_keys = ["doc_id", "text_hash"]
    schema = "doc_id long, text_hash long, ids array<int>"
    tokens = map_text_blocks(
        _with_text_hash(docs).dropDuplicates(join_keys),
        encode,
        schema,
        ENCODING_BLOCK_BYTES,
    )
    piece_tokens = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens")
    ).alias("ids")
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "n_tokens", piece_tokens))
    ).alias("pieces")
    padding = (col("sequence_length") - F.sum("n_tokens")).cast("int").alias("padding")
    return (
        lookup_join(placements, tokens, join_keys, "inner")
        .groupBy("sequence_id", "sequence_length")
        .agg(pieces, padding)
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), array_repeat(lit(pad_id), "padding")).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.n_tokens").alias("piece_lengths"),
        )
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), xxhash64(text_bytes()).alias("text_hash"), "text"
    )
