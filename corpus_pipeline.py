"""Corpus preprocessing pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory with the `documents`, `labels`
and `benchmark` tables. All stages except the last preserve their input columns, regardless of column
names. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rollmatch.llm.decontamination import drop_contaminated
from rollmatch.llm.jaccard_join import drop_near_duplicates
from rollmatch.llm.line_dedup import drop_repeated_chunks
from rollmatch.llm.packing import pack_documents
from rollmatch.llm.quality_classifier import drop_low_quality
from rollmatch.llm.queries import (
    WELL_FORMED_BUT_ABUSIVE,
    quality_model,
    read_corpus_table,
)
from rollmatch.llm.tokenizer import TokenEncoder
from rollmatch.sources.scratch import ScratchTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality documents, using a classifier trained on the `labels` table."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), WELL_FORMED_BUT_ABUSIVE)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate chunks and passages, keeping the first occurrence, and drop documents left empty.

    Recomputes `n_chars` if present. Null and empty input texts have no chunks and are retained.
    """
    deduped = drop_repeated_chunks(docs)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(deduped.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group (80% five-word shingle overlap) and texts with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into training sequences, returning one row per document segment."""
    return pack_documents(docs, TokenEncoder())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each stage's Parquet output until the next is written."""
    docs = read_corpus_table(spark, sf_dir)
    previous_table = None
    for name, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.free()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
