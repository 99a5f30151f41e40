"""Job results and checkpointed stages for resumable runs."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollmatch.sources.folders import Folder, is_published
from rollmatch.sources.tables import read_parquet, create_small_dataframe, write_parquet

log = logging.getLogger("rollmatch")

_STAGE_RECORD_SCHEMA = "inputs string, measure string, row_count bigint"


@dataclass(frozen=True)
class JobResult:
    """A job's main stored output and its metrics."""

    rows: DataFrame
    figures: Mapping[str, float]


def report_job_result(
    job_name: str, output_df: DataFrame, **metrics: float
) -> JobResult:
    """Log a job's metrics and return them with its output as a `JobResult`."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return JobResult(output_df, metrics)


class ObservedRows:
    """Counts `rows` with a Spark `Observation` as they are written, avoiding a separate scan.

    Write `rows` before calling `count`, with no shuffle before the write: a retried map task would double-count.
    """

    def __init__(self, df: DataFrame):
        self._unobserved = df
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count("*").alias("rows"))

    def count(self) -> int:
        """Return the row count.

        Spark skips scanning rows that are joined to an empty table, so those are counted directly.
        """
        was_scanned = self._observation._jo.getRow().length() > 0
        return (
            was_scanned and self._observation.get["rows"]
        ) or self._unobserved.count()


class StagedRun:
    """Runs named stages under one target directory, skipping those that have already completed.

    A stage is checkpointed under `<target>/stages` only after all of its outputs are written. The
    checkpoint stores a fingerprint of the inputs and settings, so changing either reruns every stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        input_paths: Iterable[str],
        settings: object,
    ):
        self._spark, self._target = spark, target
        fingerprints = [
            repr(settings),
            *(Folder(spark, path).fingerprint() for path in input_paths),
        ]
        self._inputs = hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()

    def stage(self, name: str, stage_fn: Callable[[], JobResult]) -> Mapping[str, int]:
        """Run `stage_fn` and return its row counts, or load them from a matching checkpoint."""
        path = f"{self._target}/stages/{name}"
        if is_published(self._spark, path):
            checkpoint = read_parquet(self._spark, path, _STAGE_RECORD_SCHEMA).collect()
            if {row.inputs for row in checkpoint} == {self._inputs}:
                log.info("%s: finished earlier, skipped", name)
                return {row.measure: row.row_count for row in checkpoint}
        metrics = stage_fn().figures
        rows = [(self._inputs, metric, count) for metric, count in metrics.items()]
        write_parquet(
            create_small_dataframe(self._spark, rows, _STAGE_RECORD_SCHEMA), path
        )
        return metrics
