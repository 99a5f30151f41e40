"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, keeps generated row IDs stable, and gives the
optimizer accurate size statistics for planning the next join.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rollmatch.sources.folders import Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    root = get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = ManagedFolder(Folder(spark, root), "rollmatch")
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def _get_current_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _get_application_folder(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or current `scratch_scope` ends."""
    return f"{_get_current_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    folder = ManagedFolder(Folder(spark, _get_application_folder(spark)), "scope")
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once."""
    return _store(rows, scratch_path(rows.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build`, then clean up its intermediate tables and shuffle files."""
    path = scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return _store(build(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


class ScratchTable:
    """A materialized DataFrame that can be deleted once the next step has written its own result."""

    def __init__(self, rows: DataFrame, label: str):
        spark = rows.sparkSession
        self._folder = ManagedFolder(Folder(spark, _get_current_folder(spark)), label)
        self.rows = _store(rows, f"{self._folder.path}/rows")

    def free(self) -> None:
        self._folder.remove()


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
