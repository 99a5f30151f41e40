"""Bounded, deterministic sampling of labelled documents. Used only for model fitting, never for scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from rollmatch.llm.documents import text_bytes, text_digest
from rollmatch.operators.joins import lookup_join
from rollmatch.sources.scratch import ScratchTable


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the document count and text bytes used to fit a model in a single process."""

    max_rows: int = 8_000
    max_bytes: int = 16 * 2**20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, per_label: bool = False
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash and return their `text`, `label` and `rank`.

    `labels` has two columns, a doc_id and a label; rows containing nulls are ignored. Texts are deduplicated
    per label, and empty texts are dropped. With `per_label`, the sample is balanced across labels so that
    rare ones are represented. Ids are sampled from `labels` alone, so the corpus is never shuffled.
    """
    labels = labels.toDF("doc_id", "label").dropna()
    if per_label:
        labels = lookup_join(labels, labels.groupBy("label").count(), ["label"])
    else:
        labels = labels.withColumn("count", lit(labels.count()))
    rank = pmod(xxhash64(lit("sample"), "doc_id"), lit(2**52)) / 2**52 * col("count")
    candidates = labels.select("doc_id", "label", rank.alias("rank")).filter(
        col("rank") < max_rows
    )
    sampled_ids = broadcast(
        candidates.distinct().orderBy("rank", "label").limit(max_rows)
    )
    texts = (
        docs.select("doc_id", "text").join(sampled_ids, "doc_id").filter("text != ''")
    )
    return texts.groupBy("text", "label").agg(F.min("rank").alias("rank"))


def collect_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds, per_label: bool = False
) -> tuple[list[bytes], list]:
    """Collect texts and labels from `sample_labelled_documents` to the driver, within `bounds`.

    Texts larger than a quarter of the byte limit are skipped. Selection uses text sizes rather than
    contents, so no task gathers texts that do not fit within the limit.
    """
    size = octet_length("text")
    sort_keys = ["rank", "label", "digest"]
    candidates = sample_labelled_documents(
        docs, labels, bounds.max_rows, per_label
    ).filter(size <= bounds.max_bytes // 4)
    sample = ScratchTable(
        candidates.withColumns({"size": size, "digest": text_digest()}), "sample"
    )
    within_bounds = (
        sample.rows.drop("text")
        .orderBy(*sort_keys)
        .limit(bounds.max_rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(col("bytes_so_far") <= bounds.max_bytes)
    )
    selected = sample.rows.join(
        broadcast(within_bounds), sort_keys, "left_semi"
    ).withColumn("text", text_bytes())
    table = selected.toArrow().sort_by([(name, "ascending") for name in sort_keys])
    sample.free()
    return table["text"].to_pylist(), table["label"].to_pylist()
