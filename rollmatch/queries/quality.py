"""Audits and evaluation metrics for the record linkage rules."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.plans import evaluation
from rollmatch.queries.links import LINK_TABLES
from rollmatch.queries.proposed_pairs import PAIR_TABLES
from rollmatch.sources.scratch import scratch_path
from rollmatch.sources.tables import read_tables, write_parquet


def count_rows_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table of input and output row counts for each linkage stage."""
    counts = evaluation.count_stage_rows(*read_tables(spark, data_dir, *LINK_TABLES))
    return write_parquet(counts, scratch_path(spark, "audit"))


def measure_blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each blocking pass's candidate count and its recall of recorded links."""
    return evaluation.compute_blocking_recall(
        *read_tables(spark, data_dir, "contacts", "voters")
    )


def measure_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision and recall at each score threshold, using review verdicts as ground truth."""
    return evaluation.evaluate_thresholds(*read_tables(spark, data_dir, *PAIR_TABLES))


def measure_nickname_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match types with and without the nickname lookup table."""
    return evaluation.compute_nickname_gain(*read_tables(spark, data_dir, *LINK_TABLES))


def backtest_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy per match type by linking known contacts with their voter IDs withheld."""
    return evaluation.backtest(*read_tables(spark, data_dir, *LINK_TABLES))


def count_signal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs and top-scoring pairs for each combination of match signals."""
    return evaluation.summarize_signal_patterns(
        *read_tables(spark, data_dir, *LINK_TABLES)
    )
