"""Tests for column expressions, run with a non-UTC session time zone."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hirescope.functions import numbers, skills, times
from tests.comparing import to_dicts
from tests.rows import at, frame


@pytest.fixture
def evaluate(strained):
    def evaluate_expression(expression, data_type: str, values) -> list:
        df = frame(strained, f"value {data_type}", [(value,) for value in values])
        return [
            row["result"]
            for row in to_dicts(df.select(expression("value").alias("result")))
        ]

    return evaluate_expression


def test_parse_time_assumes_utc_unless_offset_is_given(evaluate):
    expected_by_input = {
        "2026-03-01": "2026-03-01T00:00",
        " 2026-03-01 ": "2026-03-01T00:00",
        "2026-03-01T08:15": "2026-03-01T08:15",
        "2026-03-01T08:15Z": "2026-03-01T08:15",
        "2026-03-08 02:30:00": "2026-03-08T02:30",
        "2026-03-01T08:15:30.25Z": "2026-03-01T08:15:30.25",
        "2026-03-01T01:15+02:00": "2026-02-28T23:15",
        "2026-03-01T08:15:00-0530": "2026-03-01T13:45",
        "2026-03-01T08:15:00+02": "2026-03-01T06:15",
    }
    assert evaluate(times.parse_time, "string", expected_by_input) == [
        at(text) for text in expected_by_input.values()
    ]


def test_parse_time_returns_null_for_invalid_input(evaluate):
    invalid_inputs = [
        None,
        "",
        "n/a",
        "2026",
        "2026-03",
        "2026-3-1",
        "2026-02-30",
        "2026-03-01T25:00",
        "08:15",
        "2026-03-01\n",
    ]
    assert set(evaluate(times.parse_time, "string", invalid_inputs)) == {None}


def test_parse_decimal_accepts_only_decimal_numbers(evaluate):
    assert evaluate(
        numbers.parse_decimal, "string", ["9", " -1.5 ", "+.5", "2.", "1E3"]
    ) == [9, -1.5, 0.5, 2, 1000]
    invalid_inputs = [None, "", "85k", "85d", "90,000", "NaN", "inf", "."]
    assert set(evaluate(numbers.parse_decimal, "string", invalid_inputs)) == {None}


def test_date_functions_use_utc_before_and_after_epoch(evaluate):
    timestamps = [at("1969-12-31T23:59:59.9"), at("2026-03-01T00:00:01"), None]
    assert evaluate(times.utc_date, "timestamp", timestamps) == [
        date(1969, 12, 31),
        date(2026, 3, 1),
        None,
    ]
    assert evaluate(times.utc_month, "timestamp", timestamps) == [
        date(1969, 12, 1),
        date(2026, 3, 1),
        None,
    ]
    assert evaluate(times.utc_file_stamp, "timestamp", timestamps[:2]) == [
        "1969-12-31T23-59-59Z",
        "2026-03-01T00-00-01Z",
    ]


def test_percentage_rounds_half_up_and_returns_null_for_zero_denominator(evaluate):
    assert evaluate(
        lambda denominator: numbers.percentage(F.lit(1), denominator), "int", [3, 32, 0]
    ) == [33.33, 3.13, None]


def test_skills_drop_empty_and_duplicate_entries_that_tokens_keep(evaluate):
    skill_strings = ["", " a ,b,, a,\tc, d e "]
    assert evaluate(skills.tokens, "string", skill_strings) == [
        [""],
        ["a", "b", "", "a", "\tc", "d e"],
    ]
    assert evaluate(skills.skills, "string", skill_strings) == [
        [],
        ["a", "b", "\tc", "d e"],
    ]
    assert evaluate(
        skills.listed_skills, "array<string>", [None, [None, "", " a,b", "a,b"]]
    ) == [[], ["a,b"]]
