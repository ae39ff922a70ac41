"""Tests for parsing and archiving raw pages. The malformed JSON is synthetic."""

import json
import random
from datetime import date

from hirescope import schemas
from hirescope.operators import pages
from hirescope.sources.raw_zone import read_page_files
from tests.comparing import assert_same_rows, to_dicts
from tests.rows import at, frame, make_page_body


def make_pages_df(spark, *bodies: str):
    return frame(
        spark,
        schemas.PAGE,
        [(file_id, 1, at("2026-06-24"), body) for file_id, body in enumerate(bodies)],
    )


def test_type_mismatch_nulls_only_the_affected_value(spark):
    body = make_page_body(
        {
            "id": 7,
            "remote": "true",
            "hybrid": True,
            "visa_sponsorship": False,
            "unknown": {"id": "inner"},
        },
        {
            "min_annual_salary_usd": 90000.0,
            "max_annual_salary_usd": 12500000.5,
            "id": "1.5E7",
        },
        None,
        "not an object",
        {
            "sources": ["board", {"id": "inner"}],
            "technology_slugs": "sql",
            "company": "Acme",
        },
        {
            "sources": [{"provider": "board", "rank": 1}, None],
            "technology_slugs": ["sql", None],
        },
    )
    rows = to_dicts(
        pages.flatten_postings(make_pages_df(spark, body), keep=[])
        .orderBy("position")
        .drop("position")
    )
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ] == [
        {"id": "7", "hybrid": True, "visa_sponsorship": "false"},
        {
            "id": "1.5E7",
            "min_annual_salary_usd": "90000.0",
            "max_annual_salary_usd": "12500000.5",
        },
        {},
        {},
        {"company": "Acme"},
        {"sources": [{"provider": "board"}, None], "technology_slugs": ["sql", None]},
    ]


def test_only_complete_json_objects_are_readable(spark):
    valid_body = make_page_body({"id": "a"})
    malformed_bodies = [
        "",
        "<html>",
        "null",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body[:30],
        f"{valid_body} and more",
        valid_body.replace('"', "'"),
    ]
    empty_bodies = [
        "{}",
        '{"data": null}',
        '{"data": []}',
        '{"data": {"id": "a"}, "metadata": 5}',
    ]
    pages_df = make_pages_df(
        spark, f"\n{valid_body}\n", *malformed_bodies, *empty_bodies
    )
    assert_same_rows(
        pages.unreadable_pages(pages_df).select("body"),
        [(body,) for body in malformed_bodies],
    )
    assert_same_rows(
        pages.audit_pages(pages_df), [(date(2026, 6, 24), 13, 8, 4, 1, 0, 1)]
    )
    assert pages.flatten_postings(pages_df).count() == 1


def test_body_cannot_break_out_of_its_json_wrapper(spark):
    body = '{"data":[{"id":"a"}]}'
    pages_df = make_pages_df(
        spark,
        body + '],"x":[{}',
        body + '],"complete":true}',
        body + ",{}",
        body + ',{}],"x":[1',
    )
    assert_same_rows(
        pages.audit_pages(pages_df), [(date(2026, 6, 24), 4, 4, 0, 0, 0, 0)]
    )
    assert (
        pages.flatten_postings(pages_df).isEmpty()
        and pages.schema_drift(pages_df).isEmpty()
    )


def test_stringified_json_object_is_not_parsed_as_a_posting(spark):
    pages_df = make_pages_df(
        spark,
        make_page_body('{"id": "text"}', {"id": '{"a": 1}'}),
        r'{"data": ["\u007b\u0022id\": 1}"]}',
    )
    assert_same_rows(
        pages.flatten_postings(pages_df).select("position", "id"),
        [(0, None), (1, '{"a": 1}'), (0, None)],
    )
    assert_same_rows(
        pages.audit_pages(pages_df), [(date(2026, 6, 24), 2, 0, 0, 3, 2, 1)]
    )
    assert_same_rows(
        pages.schema_drift(pages_df), [(date(2026, 6, 24), "id", "string", 1, True)]
    )


def test_numbers_in_string_fields_keep_their_original_notation(spark):
    posting = {
        "salary_string": 12500000.5,
        "technology_slugs": [0.0005, "1.0E7"],
        "sources": [{"provider": -3e7}],
    }
    postings_df = pages.flatten_postings(
        make_pages_df(spark, make_page_body({**posting, "description": 'a "2.5E9", b'}))
    )
    expected = [("12500000.5", ["0.0005", "1.0E7"], ["-30000000.0"], 'a "2.5E9", b')]
    assert_same_rows(
        postings_df.select(
            "salary_string", "technology_slugs", "sources.provider", "description"
        ),
        expected,
    )


def test_schema_drift_reports_top_level_field_types_regardless_of_nested_content(spark):
    fields = '"id": "7", "id": "", "a": {"k": 1, "k": 2}, "b": [1], "c": "true", "d": true, "e": 1.5, "f": null'
    body = '{"data": [{' + fields + "}]}"
    field_types = {
        "id": "string",
        "a": "object",
        "b": "array",
        "c": "string",
        "d": "boolean",
        "e": "number",
        "f": "null",
    }
    expected = [
        (date(2026, 6, 24), name, json_type, 1, name == "id")
        for name, json_type in field_types.items()
    ]
    assert_same_rows(pages.schema_drift(make_pages_df(spark, body)), expected)


def test_validation_of_fuzzed_pages_matches_strict_json_parser(spark):
    rng = random.Random(4)

    def make_fuzzed_body() -> str:
        text = (
            '{"data":[{"id":1,"tags":["a","b"]},null],"metadata":{"next_cursor":"c"}}'
        )
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(["", *'{}[],:"\\x1 \n'])
                + text[offset + rng.randint(0, 1) :]
            )
        return text

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    bodies = [make_fuzzed_body() for _ in range(10_000)]
    unreadable_df = pages.unreadable_pages(make_pages_df(spark, *bodies))
    assert_same_rows(
        unreadable_df.select("body"),
        [(body,) for body in bodies if not is_json_object(body)],
    )


def test_deduplication_keeps_latest_by_fetch_time_page_file_and_position(spark):
    def make_page(file_id: int, page_number: int, fetch_time: str, *ids: str) -> tuple:
        postings = (
            {"id": posting_id, "url": f"{file_id}/{position}"}
            for position, posting_id in enumerate(ids)
        )
        return (
            file_id,
            page_number,
            at(f"2026-06-24T{fetch_time}"),
            make_page_body(*postings),
        )

    rows = [
        make_page(9, 5, "08:00", "a"),
        make_page(8, 1, "09:00", "a", "b"),
        make_page(2, 2, "09:00", "b", "c", "d", "d"),
        make_page(3, 2, "09:00", "c"),
    ]
    bronze_df = pages.to_bronze(frame(spark, schemas.PAGE, rows))
    assert_same_rows(
        bronze_df.select("id", "url"),
        [("a", "8/0"), ("b", "2/0"), ("c", "3/0"), ("d", "2/3")],
    )


def test_raw_zone_reads_only_the_requested_date_partition(spark, lake):
    rows = [
        (1, 2, at("2026-06-24T23:59:59.9"), "é\r\n\0"),
        (2, 1, at("2026-06-25"), ""),
    ]
    lake.raw.land(frame(spark, schemas.PAGE, rows))
    assert lake.raw.dates() == [date(2026, 6, 24), date(2026, 6, 25)]

    first_day_df = lake.raw.read([date(2026, 6, 24)])
    assert_same_rows(
        first_day_df.select("page_name", "body"),
        [("jobs_page_2_2026-06-24T23-59-59Z.json", "é\r\n\0")],
    )
    assert all("ingest_date=2026-06-24" in path for path in first_day_df.inputFiles())
    assert lake.raw.read([date(2020, 1, 1)]).isEmpty()


def test_json_file_archive_is_read_by_date(spark, tmp_path):
    names = [
        "2026-06-24/jobs_page_3_2026-06-24T08-21-17Z.json",
        "2026-06-24/notes.txt",
        "2026-06-25/by_hand.json",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(make_page_body({"id": name}))

    postings_df = pages.flatten_postings(
        read_page_files(spark, str(tmp_path), date(2026, 6, 24))
    )
    assert_same_rows(
        postings_df.select("page_number", "fetched_at", "id"),
        [(3, at("2026-06-24T08:21:17"), names[0])],
    )
    assert read_page_files(spark, str(tmp_path)).dropna().count() == 2

    (tmp_path / "2026-06-25" / "jobs_page_2_2026-06-25T00-00-01Z.json").touch()
    audit_df = pages.audit_pages(
        read_page_files(spark, str(tmp_path), date(2026, 6, 25))
    )
    assert_same_rows(audit_df, [(date(2026, 6, 25), 2, 1, 0, 1, 0, 1)])
