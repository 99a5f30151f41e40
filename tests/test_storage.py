"""Tests that writes are crash-safe and scratch tables use the cluster's configured directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollmatch.sources import scratch
from rollmatch.sources.folders import Folder, publish
from rollmatch.sources.tables import read_parquet, write_parquet


def test_write_parquet_can_overwrite_its_source_table(spark, tmp_path):
    stored_df = write_parquet(spark.range(10), tmp_path / "table")
    assert write_parquet(stored_df.filter("id < 3"), tmp_path / "table").count() == 3
    [previous_version_dir] = (tmp_path / "_history" / "table").iterdir()
    assert read_parquet(spark, previous_version_dir).count() == 10


def test_failed_write_preserves_existing_data_and_removes_staging_dir(spark, tmp_path):
    write_parquet(spark.range(10), tmp_path / "table")

    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(spark, tmp_path / "table", write_then_fail)
    assert read_parquet(spark, tmp_path / "table").count() == 10
    assert not list((tmp_path / "_history" / "table").iterdir())


@pytest.mark.parametrize(("moves_done", "rows_seen"), [(0, 10), (1, 10), (2, 3)])
def test_interruption_between_renames_leaves_complete_table(
    spark, tmp_path, monkeypatch, moves_done, rows_seen
):
    write_parquet(spark.range(10), tmp_path / "table")
    original_move_to = Folder.move_to
    completed_moves = []

    def move_or_fail(folder, target):
        if len(completed_moves) == moves_done:
            raise InterruptedError
        completed_moves.append(original_move_to(folder, target))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_fail)
        write_parquet(spark.range(3), tmp_path / "table")
    assert read_parquet(spark, tmp_path / "table").count() == rows_seen
    assert write_parquet(spark.range(5), tmp_path / "table").count() == 5


def test_scratch_tables_use_shared_root_and_scope_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(scratch.materialize(spark.range(3), "lasting"))
    with scratch.scratch_scope(spark):
        scoped_paths = get_input_paths(scratch.materialize(spark.range(3), "passing"))
    scratch_root = urlparse(scratch.get_scratch_root(spark)).path
    assert all(
        path.exists() and path.is_relative_to(scratch_root) for path in unscoped_paths
    )
    assert scoped_paths and not any(path.exists() for path in scoped_paths)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
