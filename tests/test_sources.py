"""Tests for reading and writing voter files, CSV exports and API pages. All malformed input is synthetic."""

import csv
import io
import json
import random

import pytest
from rollmatch.sources import pages
from rollmatch.sources.csv_files import read_csv, write_csv
from rollmatch.sources.tables import (
    read_parquet,
    replace_table,
    create_small_dataframe,
    write_parquet,
)
from tests.helpers import to_multiset, read_csv_rows, table

SPECIAL_CHARS = ["a", ",", '"', "\\", " ", "#", "é", "\t", "\x85", "\0"]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([*SPECIAL_CHARS, "\n", "\r", "🌻"], k=rng.randint(1, 5)))
        for _ in range(2000)
    ]
    texts += ["007", "+1", "10035.0", "NA", "NULL", None]
    rows = [(contact_id, text, text) for contact_id, text in enumerate(texts)]
    source_df = create_small_dataframe(
        spark, rows, "contact_id bigint, middle string, last string"
    )
    write_csv(source_df, tmp_path / "export")
    assert to_multiset(read_csv(spark, tmp_path / "export")) == to_multiset(source_df)


def test_write_csv_uses_minimal_quoting(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(" a\\b ", 'x,"y"', None)], "a string, b string, c string"
    )
    write_csv(df, tmp_path / "out")
    [part_file] = (tmp_path / "out").glob("part-*")
    assert part_file.read_text() == 'a,b,c\n a\\b ,"x,""y""",\n'
    assert read_csv_rows(tmp_path / "out") == [{"a": " a\\b ", "b": 'x,"y"', "c": ""}]


def test_read_csv_uses_header_of_external_export(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b",contact_zip5,contact_id\r\n0,07030,5\r\n")
    assert read_csv(spark, tmp_path / "export.csv").collect() == [("0", "07030", 5)]
    inferred_df = read_csv(
        spark, tmp_path / "export.csv", {"contact_zip5": "string"}, infer=True
    )
    assert inferred_df.collect() == [(0, "07030", 5)]


def test_read_csv_without_multiline_splits_file_and_rejects_multiline_records(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [
        "contact_id,contact_zip5",
        *(f"{contact_id},07030" for contact_id in range(300)),
    ]
    (tmp_path / "whole.csv").write_text("\n".join(lines))
    df = read_csv(session, tmp_path / "whole.csv", multiline=False)
    assert sorted(df.collect()) == [(contact_id, "07030") for contact_id in range(300)]
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1

    (tmp_path / "spanning.csv").write_text('contact_id,contact_zip5\n1,"07\n030"\n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(session, tmp_path / "spanning.csv", multiline=False).select(
            "contact_zip5"
        ).collect()


def test_replaced_persistent_table_is_visible_to_other_sessions(spark, tmp_path):
    for row_count in (5, 3):
        replace_table(
            spark.range(row_count),
            "kept_members",
            tmp_path / "members",
            persistent=True,
        )
    assert spark.newSession().table("kept_members").count() == 3


def parse_page_bodies(spark, *bodies):
    raw_pages_df = table(
        spark, "contact_pages", *({"response_body": body} for body in bodies)
    )
    return pages.parse_pages(raw_pages_df, pages.CONTACT_DIALECT)


def test_valid_page_requires_single_json_object_with_data_array(spark):
    valid = {
        '{"data":[]}': 0,
        ' {"m":{"a":1e3},"data":[{},null]}\n': 2,
        '{"data":[{"a":1,"a":2}]}': 1,
    }
    invalid = [
        None,
        "",
        "null",
        "<html>",
        '{"data":null}',
        '{"data":{}}',
        '{"data":"[]"}',
        '{"Data":[]}',
    ]
    invalid += [
        '[{"data":[]}]',
        '{"data":[]}x',
        '{"data":[]}}',
        '{"data":[]},{}',
        '{"data":[],"m":{"l',
    ]
    invalid += [
        "{'data':[]}",
        '{"data":[],}',
        '{"data":[01.5]}',
        '{"data":[1.5,1.]}',
        '{1.5:2.5,"data":[]}',
    ]
    record_counts = [
        row.record_count for row in parse_page_bodies(spark, *valid, *invalid).collect()
    ]
    assert record_counts == [*valid.values(), *[None] * len(invalid)]


def test_json_numbers_preserve_original_text(spark):
    body = (
        '{"data":[{"id":9007199254740993,"first_name":"a \\"1.5,\\" b","phone_number":11004897896.0,'
        '"address":{"zip_code":1.50,"city":-2E+3},"custom_user_properties":{"boe-state-file-id":7.0}}]}'
    )
    [row] = pages.extract_contact_records(parse_page_bodies(spark, body)).collect()
    assert (row.contact_id, row.contact_first_name) == (9007199254740993, 'a "1.5," b')
    assert (row.contact_phone_number, row.contact_zip5) == ("11004897896.0", "1.50")
    assert (row.contact_city, row.contact_boe_id) == ("-2E+3", "7.0")


def test_malformed_values_do_not_affect_other_records_or_fields(spark):
    records = [
        None,
        5,
        {"id": "1", "address": "x", "custom_user_properties": [], "email": "e"},
        {"id": 2},
    ]
    rows = pages.extract_contact_records(
        parse_page_bodies(spark, json.dumps({"data": records}))
    ).collect()
    actual = [(row.record_no, row.contact_id, row.contact_email) for row in rows]
    assert actual == [(0, None, None), (1, None, None), (2, None, "e"), (3, 2, None)]


@pytest.mark.parametrize("partition_by", [(), ("code",)])
def test_write_parquet_preserves_codes_as_strings(spark, tmp_path, partition_by):
    df = create_small_dataframe(
        spark, [("03", 1), (" 24", 2), (None, 3)], "code string, n int"
    )
    assert to_multiset(
        write_parquet(df, tmp_path / "table", partition_by)
    ) == to_multiset(df)


def test_replace_table_overwrites_all_rows(spark, tmp_path):
    replace_table(spark.range(5), "people", tmp_path / "people")
    replace_table(spark.range(2), "people", tmp_path / "people")
    assert (
        spark.sql("SELECT * FROM people").count()
        == read_parquet(spark, tmp_path / "people").count()
        == 2
    )
