"""Best-fit packing into sequences of several lengths."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from rollmatch.llm.packing import pack_best_fit, build_sequences, pack_documents
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

# Sequence length 64 has the lowest cost per token.
COSTS = {16: 24, 64: 70, 128: 160}


@settings(deadline=None)
@given(st.lists(st.integers(1, 128), max_size=60))
def test_best_fit_matches_brute_force(sizes):
    capacities = []
    loads = []
    expected_placements = []
    for size in sizes:
        candidates = [
            (capacities[i] - loads[i], i)
            for i in range(len(capacities))
            if loads[i] + size <= capacities[i]
        ]
        if not candidates:
            capacities.append(64 if size <= 64 else 128)
            loads.append(0)
        i = min(candidates)[1] if candidates else len(capacities) - 1
        expected_placements.append((i, loads[i]))
        loads[i] += size
    sequence_ids, offsets, lengths = pack_best_fit(sizes, COSTS)
    assert list(zip(sequence_ids, offsets)) == expected_placements
    assert lengths == [
        min(length for length in COSTS if length >= token_count)
        for token_count in loads
    ]


def test_allocates_sequences_by_cost_then_fills_and_shrinks_them():
    assert pack_best_fit([100, 40, 28, 20, 9, 5], COSTS) == (
        [0, 1, 0, 1, 2, 2],
        [0, 0, 100, 40, 0, 9],
        [128, 64, 16],
    )


def test_sequences_contain_every_token_exactly_once(spark, encoder, plain_ids):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(600)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = corpus(spark, rows)
    placements_df = pack_documents(docs_df, encoder, COSTS, group_pieces=500)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(placements_df, docs_df, encoder, 50256, -1).collect()
    }

    actual = Counter()
    for piece in placements_df.collect():
        ids = sequences[piece.sequence_id].ids
        assert (
            len(ids) == piece.sequence_length and piece.token_start == 128 * piece.piece
        )
        actual[
            piece.doc_id,
            piece.token_start,
            tuple(ids[piece.offset : piece.offset + piece.n_tokens]),
        ] += 1
    encoded = [(doc_id, [*plain_ids(text), 50256]) for doc_id, text in rows]
    expected = (
        (doc_id, i, tuple(ids[i : i + 128]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 128)
    )
    assert actual == Counter(expected)

    total_capacity = sum(len(row.ids) for row in sequences.values())
    padding = sum(row.ids.count(-1) for row in sequences.values())
    assert total_capacity - padding == sum(len(ids) for _, ids in encoded)
    assert padding < 0.02 * total_capacity
    assert to_multiset(
        pack_documents(docs_df.repartition(7), encoder, COSTS, group_pieces=500)
    ) == to_multiset(placements_df)


def test_empty_input_returns_empty_output(spark, encoder):
    assert pack_documents(corpus(spark, []), encoder).isEmpty()
