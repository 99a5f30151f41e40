"""Tests for fetching from a paginated API. The service, its responses and the token are all fake."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse

import pytest

from rollmatch.plans.contacts import export_signups
from rollmatch.plans.lists import ListSource, fetch_and_export, fetch_lists
from rollmatch.sources import service
from rollmatch.sources.pages import CONTACT_DIALECT, SIGNUP_DIALECT
from rollmatch.sources.service import (
    HttpTransport,
    PagedService,
    IncompleteDownloadError,
    fetch_pages,
)
from rollmatch.sources.tables import read_input, create_small_dataframe
from tests.helpers import to_multiset, read_csv_rows


def fake_service(dialect, log_path, should_fail=lambda offset: False):
    """Build a fake API that serves two records per page and logs every request. The URL path sets the record count."""

    def transport(url):
        parsed_url = urlparse(url)
        query = parse_qs(parsed_url.query)
        offset, limit = (
            int(query[name][0])
            for name in (dialect.offset_parameter, dialect.limit_parameter)
        )
        with open(log_path, "a") as log_file:
            log_file.write(f"{url}\n")
        if should_fail(offset):
            return 200, '{"error": "try again"}'
        record_ids = range(int(parsed_url.path.strip("/")))[offset : offset + limit]
        return 200, json.dumps(
            {
                dialect.records_key: [
                    {"email": str(record_id)} for record_id in record_ids
                ]
            }
        )

    return PagedService(
        dialect, transport, page_size=2, attempts=2, first_wait=0, connections=3
    )


def make_downloads_df(spark, *record_counts):
    rows = [(count, f"https://crm.example/{count}?view=all") for count in record_counts]
    return create_small_dataframe(spark, rows, "download_id bigint, url string")


def count_records_per_download(pages) -> dict:
    return dict(pages.groupBy("download_id").sum("record_count").collect())


def test_fetches_all_records_with_one_request_per_page(spark, tmp_path):
    api = fake_service(CONTACT_DIALECT, tmp_path / "log")
    pages = fetch_pages(make_downloads_df(spark, 0, 3, 75), api, tmp_path / "pages")
    assert count_records_per_download(pages) == {0: 0, 3: 3, 75: 75}
    requests = (tmp_path / "log").read_text().split()
    assert (
        len(requests)
        == len(set(requests))
        == pages.select("page_id").distinct().count()
    )


def test_many_downloads_are_distributed_across_batches_of_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(service, "SPANS_PER_TASK", 4, raising=False)
    record_counts = [*range(31), 40]
    pages = fetch_pages(
        make_downloads_df(spark, *record_counts),
        fake_service(CONTACT_DIALECT, tmp_path / "log"),
        tmp_path / "pages",
    )
    assert count_records_per_download(pages) == {
        count: count for count in record_counts
    }
    requests = (tmp_path / "log").read_text().split()
    assert (
        len(requests)
        == len(set(requests))
        == pages.select("page_id").distinct().count()
    )
    downloads_per_task = to_multiset(
        pages.filter("page_offset = 0").select("_metadata.file_path")
    )
    assert max(downloads_per_task.values()) <= 6


def test_rerun_after_outage_fetches_only_missing_pages(spark, tmp_path):
    failing_api = fake_service(
        SIGNUP_DIALECT, tmp_path / "first", lambda offset: offset == 4 or offset >= 20
    )
    with pytest.raises(
        IncompleteDownloadError,
        match="signups download 41 has 18 records .* from offset 4",
    ):
        fetch_pages(make_downloads_df(spark, 41), failing_api, tmp_path / "pages")
    assert count_records_per_download(
        service.read_landed_pages(spark, tmp_path / "pages")
    ) == {41: 18}

    recovered_source = ListSource(
        fake_service(SIGNUP_DIALECT, tmp_path / "second"), make_downloads_df(spark, 41)
    )
    assert list(fetch_lists(recovered_source, tmp_path / "pages").figures.values()) == [
        41,
        0,
        1,
        0,
    ]
    offsets = {
        int(url.rpartition("=")[2]) for url in (tmp_path / "second").read_text().split()
    }
    assert {offset for offset in offsets if offset < 20} == {4}
    signups = export_signups(
        read_input(spark, tmp_path / "pages", "signup_pages"), tmp_path / "out"
    ).rows
    assert sorted(signups.select("row_index", "signup_email").collect()) == [
        (n, str(n)) for n in range(41)
    ]


def test_auth_failure_raises_after_other_source_is_exported(spark, tmp_path):
    unauthorized_api = PagedService(
        CONTACT_DIALECT, lambda url: (401, "who are you?"), attempts=1
    )
    signup_source = ListSource(
        fake_service(SIGNUP_DIALECT, tmp_path / "log"), make_downloads_df(spark, 3)
    )
    with pytest.raises(
        IncompleteDownloadError, match="^contacts download 1 has 0 records"
    ):
        fetch_and_export(
            ListSource(unauthorized_api, make_downloads_df(spark, 1)),
            signup_source,
            tmp_path,
        )
    exported_rows = read_csv_rows(tmp_path / "signups/export")
    assert next(iter(exported_rows[0])) == "row_index"
    assert sorted((row["row_index"], row["signup_email"]) for row in exported_rows) == [
        (n, n) for n in "012"
    ]

    contact_source = ListSource(
        fake_service(CONTACT_DIALECT, tmp_path / "log"), make_downloads_df(spark, 1)
    )
    result = fetch_and_export(contact_source, signup_source, tmp_path)
    records = to_multiset(
        result.rows.select(
            "export_name", "row_index", "download_id", "is_complete", "email"
        )
    )
    assert sorted(records) == [
        *(("signups", n, 3, True, str(n)) for n in range(3)),
        ("unknown", 0, 1, True, "0"),
    ]
    assert (
        result.figures.items()
        >= {"contacts_downloaded": 1, "signups_downloaded": 3}.items()
    )


def test_download_stops_after_page_that_reaches_max_records(spark, tmp_path):
    api = fake_service(CONTACT_DIALECT, tmp_path / "log")
    pages = fetch_pages(
        make_downloads_df(spark, 99), api, tmp_path / "pages", max_records=5
    )
    assert count_records_per_download(pages) == {99: 6}


def test_fetch_page_retries_until_response_is_valid():
    responses = iter(
        [
            (None, None),
            (200, '{"data": null}'),
            (200, '{"data": [{'),
            (200, '{"data": [{}]}'),
        ]
    )
    api = PagedService(CONTACT_DIALECT, lambda url: next(responses), first_wait=0)
    page = api.fetch_page("https://crm.example", 0)
    assert (page["attempts"], page["record_count"]) == (4, 1)


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (None, (200, "é")),
        (
            HTTPError(
                "https://crm.example", 429, "slow down", None, io.BytesIO(b"later")
            ),
            (429, "later"),
        ),
        (URLError("unreachable"), (None, None)),
    ],
)
def test_http_transport_sends_headers_and_does_not_raise_on_errors(
    monkeypatch, failure, answer
):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up"
        if failure:
            raise failure
        return FakeResponse("é".encode())

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    transport = HttpTransport({"Authorization": "Bearer made-up"})
    assert transport("https://crm.example/people") == answer
    assert "made-up" not in repr(transport)
