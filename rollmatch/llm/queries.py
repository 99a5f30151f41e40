"""Queries that run each corpus operator with its production settings on the tables in a data directory.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic) and `benchmark` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from rollmatch.llm.decontamination import find_contamination
from rollmatch.llm.documents import text_bytes
from rollmatch.llm.host_rules import apply_host_rules
from rollmatch.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from rollmatch.llm.language_id import fit_language_model, identify_languages
from rollmatch.llm.line_dedup import remove_repeated_chunks
from rollmatch.llm.packing import pack_documents
from rollmatch.llm.quality_classifier import (
    OrdinalModel,
    fit_quality_model,
    grade_documents,
)
from rollmatch.llm.sharding import HashRing, write_shards
from rollmatch.llm.token_store import read_token_store, write_token_store
from rollmatch.llm.tokenizer import TokenEncoder
from rollmatch.llm.toxicity import fit_toxicity_model, score_toxicity
from rollmatch.sources.scratch import scratch_path
from rollmatch.sources.tables import table_path

# Ordinal grades derived from a document's `quality` and `toxic` labels.
JUNK, WELL_FORMED_BUT_ABUSIVE, CLEAN = range(3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit the ordinal quality model on the labelled documents, with grades from `JUNK` to `CLEAN`."""
    labels = read_corpus_table(spark, data_dir, "labels").dropna(subset="quality")
    grade_expr = when(col("quality") == 0, JUNK).when(
        col("toxic") == 1, WELL_FORMED_BUT_ABUSIVE
    )
    ratings = labels.select("doc_id", grade_expr.otherwise(CLEAN).alias("grade"))
    return fit_quality_model(read_corpus_table(spark, data_dir), ratings)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to grade above `JUNK`."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return grade_documents(
        docs, quality_model(spark, data_dir), WELL_FORMED_BUT_ABUSIVE
    ).drop("text")


def host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule signals and whether the document and its source pass the rules."""
    return apply_host_rules(read_corpus_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are `held_out` from training."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", _is_held_out(3, 1), "text", "lang"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that already appear in earlier documents."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shards whose row counts differ by at most one, and return a manifest of the stored records.

    `size` is the record size in bytes, including the 8-byte id. `law` names the balancing criterion.
    `grown_shard` is null because, with bounded loads, the id alone does not determine the shard.
    """
    stored = write_shards(
        read_corpus_table(spark, data_dir),
        scratch_path(spark, "shards"),
        HashRing(shards=24),
    )
    return stored.select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + 8).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for one quarter of the documents are `held_out` from training."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", _is_held_out(4, 2), "text"
    )
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", "toxic", _is_held_out(4, 2)
    )
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter("NOT held_out"))
    )
    return scored.select(
        "doc_id", "held_out", "score", "predicted", size("hits").alias("n_hits")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in sequences of 256 to 8,192 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir), TokenEncoder())


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a store, read it back, and return each document's checksum."""
    path = scratch_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir), path, TokenEncoder(), end_id=0
    )
    stored = read_token_store(spark, path, as_bytes=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")
