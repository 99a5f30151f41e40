"""Writing token ids and reading them back."""

import json
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard

from rollmatch.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, f"{generate_text(doc_id % 9, 20)} {generate_text(doc_id, 5)}")
        for doc_id in range(900, 0, -1)
    ),
]


@pytest.fixture(scope="module")
def store(spark, encoder, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "my store"
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    try:
        write_token_store(
            corpus(spark, ROWS),
            str(store_dir),
            encoder,
            end_id=0,
            dictionary_bytes=8192,
        )
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    return store_dir


def test_round_trips_all_rows_in_doc_id_order(spark, store, plain_ids):
    # Simulate an orphaned file from a failed task attempt.
    (store / "frames" / "000000-abandoned.zst").write_bytes(b"half a frame")
    rows = read_token_store(spark, str(store)).orderBy("start").collect()
    expected = Counter((doc_id, (*plain_ids(text), 0)) for doc_id, text in ROWS)
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        *accumulate((len(row.ids) for row in rows[:-1]), initial=0)
    ]
    assert len(list((store / "frames").iterdir())) > 2


def test_fetches_documents_by_id(spark, store, plain_ids):
    rows = read_token_store(
        spark, str(store), where="doc_id IN (5, 6, 700)", as_bytes=True
    ).collect()
    token_ids_by_doc = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    }
    assert token_ids_by_doc == {
        doc_id: [*plain_ids(dict(ROWS)[doc_id]), 0] for doc_id in (5, 6, 700)
    }


def test_frames_support_random_access_and_dictionary_improves_compression(
    store, plain_ids
):
    (entry,) = pq.read_table(store / "index", filters=[("doc_id", "=", 77)]).to_pylist()
    frame = (store / "frames" / entry["file"]).read_bytes()[entry["offset"] :][
        : entry["n_bytes"]
    ]
    dictionary = zstandard.ZstdCompressionDict((store / "dictionary.zstd").read_bytes())
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    id_type = json.loads((store / "manifest.json").read_text())["id_type"]
    assert np.frombuffer(decompressed, id_type).tolist() == [
        *plain_ids(dict(ROWS)[77]),
        0,
    ]
    assert len(frame) < 0.7 * len(zstandard.compress(decompressed))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too little to train on")]])
def test_round_trips_tiny_tables_and_rejects_modified_dictionary(
    spark, encoder, plain_ids, tmp_path, rows
):
    write_token_store(corpus(spark, rows), f"{tmp_path}/store", encoder, end_id=7)
    expected = [(doc_id, 0, [*plain_ids(text), 7]) for doc_id, text in rows]
    assert read_token_store(spark, f"{tmp_path}/store").collect() == expected

    (tmp_path / "store" / "dictionary.zstd").write_bytes(
        b"deliberately wrong, for this test"
    )
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, f"{tmp_path}/store")
