"""Tests for pagination and the HTTP client, using stubbed responses and a dummy token instead of a real server."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from hirescope import schemas
from hirescope.operators import paging
from hirescope.plans.stages import fetch_pages
from hirescope.sources import listing_service
from hirescope.sources.listing_service import HttpService, RecordedService
from tests.comparing import assert_same_rows, to_dicts
from tests.rows import at, frame, make_page_body

TOKEN = "made-up-token"
URL = "https://listings.example/search"


def test_pagination_reports_each_stop_reason(spark):
    def make_responses(*cursors: str | None) -> list[tuple]:
        return [
            (cursor, 200, make_page_body({}, cursor=next_cursor))
            for cursor, next_cursor in zip((None, *cursors), cursors)
        ]

    scenarios = [
        (make_responses("a", "b", None), ("last_page", 3, 3, 200)),
        (make_responses(""), ("last_page", 1, 1, 200)),
        (make_responses("a", "b", "a"), ("repeated_cursor", 3, 3, 200)),
        (make_responses(*"abcdefg"), ("page_cap", 5, 5, 200)),
        (make_responses(*"abcd", None), ("last_page", 5, 5, 200)),
        (
            [(None, 200, make_page_body(cursor="a")), ("a", 200, "{}")],
            ("last_page", 2, 0, 200),
        ),
        (
            [
                *make_responses("a"),
                ("a", 500, make_page_body({})),
                ("a", 200, make_page_body({})),
            ],
            ("http_error", 1, 1, 500),
        ),
        (
            [*make_responses("a"), ("a", 200, make_page_body({})[:-1])],
            ("bad_body", 1, 1, 200),
        ),
        ([(None, 200, None)], ("bad_body", 0, 0, 200)),
        (make_responses("lost"), ("no_answer", 1, 1, None)),
    ]
    recorded_responses = [
        (100 * search_id + n, search_id, cursor, status, at("2026-07-01"), body)
        for search_id, (responses, _) in enumerate(scenarios, start=1)
        for n, (cursor, status, body) in enumerate(responses)
    ]
    searches_df = paging.build_title_searches(spark, ["Data Engineer"] * len(scenarios))
    requests_df = paging.paginate_searches(
        searches_df, RecordedService(frame(spark, schemas.RESPONSE, recorded_responses))
    )
    assert_same_rows(
        paging.summarize_search_outcomes(requests_df),
        [(n, *outcome) for n, (_, outcome) in enumerate(scenarios, start=1)],
    )


def test_live_fetch_sends_each_request_once_and_stores_pages_without_token(
    spark, lake, tmp_path
):
    request_log = tmp_path / "calls.jsonl"

    def transport(url, payload, headers, timeout):
        assert (url, headers["Authorization"], timeout) == (URL, f"Bearer {TOKEN}", 60)
        with request_log.open("ab") as log_file:
            log_file.write(payload + b"\n")
        request = json.loads(payload)
        if request["job_title_or"] == ["Slow"]:
            raise TimeoutError
        return 200, make_page_body(
            {"id": "é"}, cursor=None if "cursor" in request else "next"
        )

    searches_df = paging.build_title_searches(
        spark, ["Data Engineer", "Slow"], page_size=10
    )
    service = HttpService(URL, lambda: TOKEN, connections=2, transport=transport)
    summary = fetch_pages(lake, searches_df, service)

    assert (summary["searches"], summary["failed_searches"], summary["pages"]) == (
        2,
        1,
        2,
    )
    assert sorted(map(json.loads, request_log.read_text().splitlines()), key=str) == [
        {"job_title_or": ["Data Engineer"], "limit": 10, "cursor": "next"},
        {"job_title_or": ["Data Engineer"], "limit": 10},
        {"job_title_or": ["Slow"], "limit": 10},
    ]
    assert_same_rows(
        lake.report("failed_searches").read(), [(2, "no_answer", 0, 0, None)]
    )
    assert TOKEN not in f"{service} {to_dicts(lake.raw.read())}"
    assert not any(
        TOKEN.encode() in path.read_bytes()
        for path in Path(lake.root).rglob("*")
        if path.is_file()
    )

    fetch_pages(lake, searches_df, service, max_pages=1)
    assert lake.raw.read().select("file_id").distinct().count() == 3


def test_malformed_token_is_rejected_without_leaking_into_the_error(spark):
    service = HttpService(URL, lambda: f"{TOKEN}\n{TOKEN}", connections=1)
    with pytest.raises(PythonException, match="cannot carry") as exc_info:
        paging.paginate_searches(
            paging.build_title_searches(spark, ["Data Engineer"]), service
        )
    assert TOKEN not in str(exc_info.value)


class FakeResponse(io.BytesIO):
    status = 200


def test_post_does_not_forward_headers_on_redirect(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.method, request.data, timeout) == ("POST", b"{}", 60)
        assert (request.headers, request.unredirected_hdrs) == (
            {},
            {"Authorization": TOKEN},
        )
        return FakeResponse("é".encode())

    monkeypatch.setattr(listing_service, "urlopen", fake_urlopen)
    assert listing_service.post(URL, b"{}", {"Authorization": TOKEN}, 60) == (200, "é")


def test_post_returns_status_without_body_on_http_error(monkeypatch):
    def raise_http_error(request, timeout):
        raise HTTPError(URL, 401, "refused", {}, io.BytesIO(TOKEN.encode()))

    monkeypatch.setattr(listing_service, "urlopen", raise_http_error)
    assert listing_service.post(URL, b"{}", {}, 60) == (401, None)


def test_post_times_out_while_reading_response_body(monkeypatch):
    monkeypatch.setattr(
        listing_service, "urlopen", lambda request, timeout: FakeResponse(b"late")
    )
    with pytest.raises(TimeoutError):
        listing_service.post(URL, b"{}", {}, -1)
