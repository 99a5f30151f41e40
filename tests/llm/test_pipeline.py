"""The five pipeline stages, run on a corpus with one synthetic case per stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, lines, generate_text

CLEAN = [(doc_id, "\n".join(lines(doc_id, 12))) for doc_id in range(60)]
LOW_QUALITY = [
    (doc_id, generate_text(doc_id, 90).upper().replace(" ", "!! "))
    for doc_id in range(100, 120)
]
CASES = [
    (200, CLEAN[0][1]),
    (201, "\n".join([*lines(201, 20), CLEAN[1][1]])),
    (202, generate_text("near", 200)),
    (203, generate_text("near", 199)),
    (204, f"{generate_text(204, 80)} {generate_text('question', 20)}"),
    (205, generate_text("short", 50)),
    (206, generate_text("short", 49)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100), None) for doc_id, _ in (CLEAN + LOW_QUALITY)[::2]
    ]
    tables = {
        "documents": corpus(
            spark, CLEAN + LOW_QUALITY + CASES + EDGE_CASE_ROWS
        ).withColumn("n_chars", length("text")),
        "labels": create_small_dataframe(
            spark, [*labels, (1, None, 1)], "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, generate_text("question", 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, data_dir, monkeypatch, plain_ids):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, sf_dir):
            stage_inputs.append(docs_df.collect())
            return stage(spark, docs_df, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, data_dir)

    ids_by_stage = [Counter(row.doc_id for row in rows) for rows in stage_inputs]
    low_quality_and_blank_ids = [*dict(LOW_QUALITY), 9001, 9002, 9003, None]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        Counter(dropped_ids)
        for dropped_ids in (low_quality_and_blank_ids, [200, 203], [206, 9008], [204])
    ]
    assert len({tuple(rows[0].asDict()) for rows in stage_inputs}) == 1
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1])
    assert len({row.doc_id: row.text for row in stage_inputs[-1]}[201]) < len(
        dict(CASES)[201]
    )

    token_counts = Counter()
    for row in stage_inputs[-1]:
        token_counts[row.doc_id] += len(plain_ids(row.text)) + 1
    assert to_multiset(packed_df.groupBy("doc_id").sum("n_tokens")) == Counter(
        token_counts.items()
    )


def test_removes_duplicate_passage_spanning_most_of_document(spark, data_dir):
    passage, prefix, suffix, unique_text = (
        " ".join(f"{line}." for line in lines(seed, count, 14))
        for seed, count in enumerate((7, 20, 20, 3))
    )
    long_text = f"{prefix} {passage} {suffix}"
    short_text = f"{unique_text} {passage}"
    assert 0.65 < len(passage) / len(short_text) < 0.75
    docs_df = corpus(spark, [(1, long_text), (2, short_text)])
    for stage in (corpus_pipeline.dedup_lines, corpus_pipeline.dedup_documents):
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
    assert dict(docs_df.select("doc_id", "text").collect()) == {
        1: long_text,
        2: unique_text,
    }


def test_every_stage_handles_empty_input(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.isEmpty()
