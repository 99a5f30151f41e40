"""Tests that streaming jobs resume after a failure without losing or duplicating rows."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, xxhash64

from rollmatch.queries import shared_sql, streams_sql
from rollmatch.sources.tables import read_table, read_tables, create_small_dataframe
from rollmatch.streaming import downloads, matches, voters
from rollmatch.streaming.runner import StreamTarget, read_parquet_stream
from rollmatch.streaming.tables import KeyedTable
from tests.helpers import assert_matches_sql, to_multiset, run_sql


def append_half_of_table(spark, data_dir, table_name, landing_dir, first: bool) -> None:
    df = read_table(spark, data_dir, table_name)
    df.filter((xxhash64("*") < 0) == first).write.mode("append").parquet(
        str(landing_dir)
    )


@pytest.mark.parametrize(
    ("job", "arriving", "static", "statement"),
    [
        (
            voters.maintain_registry,
            "voter_file_lines",
            [],
            streams_sql.STREAM_VOTER_FILE_LOAD_SQL,
        ),
        (
            downloads.maintain_contacts,
            "contact_pages",
            [],
            streams_sql.STREAM_CONTACT_SPLIT_SQL,
        ),
        (
            matches.track_leading_pairs,
            "review_pairs",
            ["nicknames"],
            streams_sql.STREAM_BEST_PAIR_SQL,
        ),
        (
            matches.link_arriving_contacts,
            "contacts",
            ["voters", "nicknames"],
            streams_sql.STREAM_LINK_CONTACTS_SQL,
        ),
    ],
    ids=["registry", "contacts", "leaders", "matches"],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, job, arriving, static, statement
):
    def run_job():
        stream_df = read_parquet_stream(spark, tmp_path / "landing", arriving)
        static_dfs = read_tables(spark, odd_dir, *static)
        return job(stream_df, *static_dfs, StreamTarget(str(tmp_path / "out"))).finish()

    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    append_half_of_table(spark, odd_dir, arriving, tmp_path / "landing", first=True)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_job()
    append_half_of_table(spark, odd_dir, arriving, tmp_path / "landing", first=False)
    assert_matches_sql(run_job(), odd_dir, statement)


def test_signup_counts_and_quarantine_persist_across_restarts(spark, odd_dir, tmp_path):
    for first in (True, False):
        append_half_of_table(
            spark, odd_dir, "signup_pages", tmp_path / "landing", first
        )
        pages_df = read_parquet_stream(spark, tmp_path / "landing", "signup_pages")
        signups_df = downloads.maintain_signup_list(
            pages_df, StreamTarget(str(tmp_path / "out"))
        ).finish()
    assert_matches_sql(signups_df, odd_dir, streams_sql.STREAM_NEW_SIGNUPS_SQL)

    totals_sql = (
        f"SELECT count(*) - count(size), sum(size) FROM ({shared_sql.SIGNUP_PAGES})"
    )
    [(invalid_page_count, record_count)] = to_multiset(run_sql(odd_dir, totals_sql))
    quarantine_dir = tmp_path / "out/quarantine"
    quarantine_counts = [
        spark.read.parquet(f"{quarantine_dir}/{name}").count()
        for name in ("pages", "records")
    ]
    assert quarantine_counts == [
        invalid_page_count,
        record_count - sum(row.sightings for row in signups_df.collect()),
    ]


def test_alerts_are_emitted_exactly_once_across_restarts(spark, odd_dir, tmp_path):
    static_dfs = read_tables(spark, odd_dir, "contacts", "voters")
    for first in (True, False):
        append_half_of_table(
            spark, odd_dir, "voter_file_lines", tmp_path / "landing", first
        )
        lines_df = read_parquet_stream(spark, tmp_path / "landing", "voter_file_lines")
        alerts_df = voters.alert_waiting_contacts(
            lines_df, *static_dfs, StreamTarget(str(tmp_path / "out"))
        ).finish()
    assert_matches_sql(
        alerts_df, odd_dir, streams_sql.STREAM_WAITING_CONTACT_ALERTS_SQL
    )


def test_download_progress_persists_across_restarts(spark, odd_dir, tmp_path):
    table_names = ("contact_pages", "signup_pages")
    for first in (True, False):
        for name in table_names:
            append_half_of_table(spark, odd_dir, name, tmp_path / name, first)
        stream_dfs = (
            read_parquet_stream(spark, tmp_path / name, name) for name in table_names
        )
        progress_df = downloads.track_progress(
            *stream_dfs, StreamTarget(str(tmp_path / "out"))
        ).finish()
    assert_matches_sql(progress_df, odd_dir, streams_sql.STREAM_DOWNLOAD_PROGRESS_SQL)


def test_keyed_table_is_consistent_across_snapshots_and_replayed_batches(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], batches_per_snapshot=2)
    with pytest.raises(FileNotFoundError):
        keyed_table.read()
    batches = [{1: "a", 2: "b"}, {1: None}, {3: "c"}, {2: "d"}, {1: "e"}]
    expected = {}
    for batch_id in (0, 1, 2, 3, 3, 4):
        changes = batches[batch_id]
        batch_df = create_small_dataframe(
            spark, changes.items(), "key int, value string"
        )
        keyed_table.upsert(batch_df, batch_id, keep=col("value") != "")
        expected |= changes
        assert to_multiset(keyed_table.read()) == {
            (key, value): 1 for key, value in expected.items() if value
        }
    assert list(tmp_path.glob("*-snapshot"))
