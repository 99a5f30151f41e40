"""Hadoop file system helpers for managing folders and replacing them without exposing partial output."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

HISTORY_DIR = "_history"


class Folder:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(self._location).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def children(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with `prefix`."""
        entries = self._system.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def fingerprint(self) -> str:
        """Return a fingerprint of the path or glob that changes when files are added, removed or resized."""
        signatures = []
        for entry in self._system.globStatus(self._location) or []:
            size = self._system.getContentSummary(entry.getPath()).getLength()
            signatures.append(
                f"{entry.getPath().toString()}:{size}:{entry.getModificationTime()}"
            )
        return "|".join(signatures)

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A uniquely named folder created by this run. The library only deletes folders of this type."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        if not self._system.mkdirs(self._location):
            raise OSError(f"could not create {self.path}")

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Write to a staging folder with `write_fn`, then move the output to `path`.

    `write_fn` may read from `path`, which is unchanged until staging completes. The previous version
    is archived under `_history` next to `path`. `finish_publishing` recovers from a crash between
    the last two renames. Concurrent writes to the same path are not supported.
    """
    target = Folder(spark, path)
    finish_publishing(spark, path)
    history = _get_history_folder(target)
    pending = history / "next"
    staging = ManagedFolder(history, "draft")
    try:
        write_fn(f"{staging.path}/content")
        _archive_folder(pending, history, "abandoned")
        (staging / "content").move_to(pending)
    finally:
        staging.remove()
    _archive_folder(target, history, "until")
    finish_publishing(spark, path)


def finish_publishing(spark: SparkSession, path: str) -> None:
    """Commit any fully staged output if `path` is missing. Safe for readers to call."""
    target = Folder(spark, path)
    if target.exists():
        return
    pending = _get_history_folder(target) / "next"
    try:
        if pending.exists():
            pending.move_to(target)
    except (OSError, Py4JJavaError):
        # Ignore the error if a concurrent process committed the same output first.
        if not target.exists():
            raise


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether committed output exists at `path`, finishing any interrupted publish first."""
    finish_publishing(spark, path)
    return Folder(spark, path).exists()


def list_expired_versions(spark: SparkSession, path: str, keep: int) -> list[str]:
    """List abandoned staged output and all but the latest `keep` archived versions, for a retention job.

    Nothing is deleted. The current version and staged output that may still be committed are excluded.
    """
    if keep < 0:
        raise ValueError(f"cannot keep {keep} versions")
    history = _get_history_folder(Folder(spark, path))
    newest_first = history.children("until-")[::-1]
    return [
        f"{history.path}/{name}"
        for name in sorted(history.children("abandoned-") + newest_first[keep:])
    ]


def _archive_folder(folder: Folder, history: Folder, label: str) -> None:
    if folder.exists():
        folder.move_to(history / f"{label}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}")


def _get_history_folder(target: Folder) -> Folder:
    parent, _, name = target.path.rpartition("/")
    return Folder(target.spark, f"{parent}/{HISTORY_DIR}/{name}")
