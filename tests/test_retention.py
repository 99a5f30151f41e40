"""Tests for listing the expired versions of an output."""

import pytest

from rollmatch.cli import main
from rollmatch.sources.folders import list_expired_versions
from rollmatch.sources.tables import write_parquet


def test_lists_versions_beyond_retention_limit_without_deleting_them(
    spark, tmp_path, capsys
):
    path = f"{tmp_path}/table"
    assert list_expired_versions(spark, path, keep=0) == []
    for row_count in range(1, 5):
        write_parquet(spark.range(row_count), path)

    main(["list-expired", "--output", path])
    assert [
        spark.read.parquet(version_dir).count()
        for version_dir in capsys.readouterr().out.splitlines()
    ] == [1, 2]
    assert [len(list_expired_versions(spark, path, keep)) for keep in (0, 3, 9)] == [
        3,
        0,
        0,
    ]
    with pytest.raises(ValueError):
        list_expired_versions(spark, path, keep=-1)
