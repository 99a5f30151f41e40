"""The predefined queries, run on the sample tables."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollmatch.llm import queries, queries_sql
from tests.helpers import to_multiset
from tests.llm.corpora import run_corpus_sql


@pytest.fixture(scope="module")
def documents(sample_dir):
    docs_pdf, labels_pdf = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, how="left").sort_values("doc_id")


def assign_folds(doc_ids, num_folds: int):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.host_rules, queries_sql.TEXT_SIGNALS_SQL),
        (queries.decontamination, queries_sql.DECONTAMINATION_SQL),
        (queries.jaccard_join, queries_sql.JACCARD_JOIN_SQL),
    ],
    ids=["host_rules", "decontamination", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    expected = run_corpus_sql(sample_dir, statement)
    result_df = query(spark, sample_dir)
    assert result_df.columns[: expected.num_columns] == expected.column_names
    assert to_multiset(result_df.select(expected.column_names)) == to_multiset(expected)


def test_quality_predictions_match_labels(spark, sample_dir, documents):
    result_pdf = (
        queries.quality_classifier(spark, sample_dir)
        .toPandas()
        .merge(documents, validate="1:1")
    )
    assert len(result_pdf) == len(documents)
    assert (result_pdf.kept == result_pdf.quality)[
        result_pdf.quality.notna()
    ].mean() > 0.98
    assert 0.8 < result_pdf.kept[result_pdf.quality.isna()].mean() < 0.92


def test_identifies_language_of_held_out_documents(spark, sample_dir, documents):
    result_pdf = (
        queries.language_id(spark, sample_dir)
        .toPandas()
        .merge(documents, validate="1:1")
    )
    assert len(result_pdf) == len(documents) and result_pdf.held_out.equals(
        assign_folds(result_pdf.doc_id, 3) == 1
    )
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.97


def test_detects_toxicity_in_held_out_documents(spark, sample_dir, documents):
    result_pdf = (
        queries.toxicity(spark, sample_dir).toPandas().merge(documents, validate="1:1")
    )
    assert len(result_pdf) == len(documents) and result_pdf.held_out.equals(
        assign_folds(result_pdf.doc_id, 4) == 2
    )
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.6
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.03


def test_shards_are_balanced_and_contain_all_texts(spark, sample_dir, documents):
    result_pdf = queries.sharding(spark, sample_dir).toPandas().sort_values("doc_id")
    texts = [text.encode() for text in documents.text]
    assert list(zip(result_pdf["size"], result_pdf.text_crc32)) == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    assert (
        set(result_pdf.shard) == set(range(24))
        and np.ptp(result_pdf.shard.value_counts()) <= 1
    )


def test_token_store_checksums_match_reference(spark, sample_dir, documents, plain_ids):
    ids = [np.array([*plain_ids(text), 0], "<u4") for text in documents.text]
    expected = zip(
        documents.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert to_multiset(queries.token_store(spark, sample_dir)) == Counter(expected)
