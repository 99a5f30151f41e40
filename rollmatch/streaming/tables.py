"""Plain Parquet tables that a stream updates incrementally, without a full rewrite per batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from rollmatch.operators.upsert import latest_per_key
from rollmatch.sources.folders import Folder
from rollmatch.sources.tables import write_parquet

# Number of batches to accumulate before compacting them into a snapshot.
BATCHES_PER_SNAPSHOT = 50


class BatchLog:
    """An append-only log of micro-batches. A retried batch overwrites its own folder.

    Readers see the latest snapshot and all subsequent batches. Earlier folders are no longer read
    and can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._folder = Folder(spark, path)
        self._batches_per_snapshot = batches_per_snapshot

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, compacting earlier batches if needed, and return the written rows."""
        batch_name = f"{batch_id:012d}-batch"
        prior_folders = [
            folder for folder in self._live_folders() if folder < batch_name
        ]
        if len(prior_folders) > self._batches_per_snapshot:
            snapshot_name = prior_folders[-1].replace("batch", "snapshot")
            write_parquet(
                self._current(prior_folders), f"{self._folder.path}/{snapshot_name}"
            )
        return write_parquet(df, f"{self._folder.path}/{batch_name}")

    def read(self) -> DataFrame:
        """Return the table as of the last written batch."""
        folders = self._live_folders()
        if not folders:
            raise FileNotFoundError(
                f"no batch has been stored in {self._folder.path} yet"
            )
        return self._current(folders)

    def _current(self, folders: Sequence[str]) -> DataFrame:
        return self._folder.spark.read.parquet(
            *(f"{self._folder.path}/{name}" for name in folders)
        )

    def _live_folders(self) -> list[str]:
        folders = self._folder.children("0")
        latest_snapshot = max(
            (name for name in folders if name.endswith("snapshot")), default=""
        )
        return [name for name in folders if name >= latest_snapshot]


class KeyedTable(BatchLog):
    """A merge-on-read `BatchLog` that returns each key's row from the latest batch containing it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        super().__init__(spark, path, batches_per_snapshot)
        self._keys = list(keys)

    def upsert(
        self, changes: DataFrame, batch_id: int, keep: Column | None = None
    ) -> None:
        """Insert or replace one row per key. Delete keys for which `keep` evaluates to false or null."""
        is_kept = lit(True) if keep is None else coalesce(keep, lit(False))
        metadata_columns = {
            "_batch_id": lit(batch_id).cast("bigint"),
            "_is_kept": is_kept,
        }
        self.append(changes.withColumns(metadata_columns), batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("_batch_id", "_is_kept")

    def _current(self, folders: Sequence[str]) -> DataFrame:
        return latest_per_key(
            super()._current(folders), self._keys, ["_batch_id"]
        ).filter("_is_kept")
