"""Builders for input tables with skew and edge cases beyond the supplied data. All added rows are synthetic."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hirescope.sources.inputs import INPUT_SCHEMAS, input_path
from tests.rows import make_arrow_table, at, make_delivery, make_page_body


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            input_path(str(output_dir), name),
            row_group_size=100,
        )
    return str(output_dir)


def build_edge_case_tables(data_dir: str) -> dict[str, list]:
    """Load the tables in ``data_dir`` and inject hot keys, random nulls, duplicate rows and handwritten edge cases."""
    rng = random.Random(5)
    tables = {
        name: pq.read_table(input_path(data_dir, name)).to_pylist()
        for name in INPUT_SCHEMAS
    }
    hot_vacancy = {
        "company": "Hot Co",
        "job_title": "Data Engineer",
        "location": "Hub",
        "country": "Hotland",
    }

    for name, key_column in (
        ("bronze_jobs", "id"),
        ("silver_jobs", "job_id"),
        ("posting_feed", "id"),
    ):
        rows = list(
            {
                row.get("delivery_id", n): row for n, row in enumerate(tables[name])
            }.values()
        )
        nullable_columns = sorted(
            rows[0].keys() - {"delivery_id", "fetched_at", "technologies"}
        )
        for row in rows:
            row.update(rng.choice([{key_column: "hot"}, hot_vacancy, {}]))
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.02}
            )
        tables[name] = rows + rng.sample(rows, 30) + [rows[0]] * 8

    raw_timestamps = [
        "2026-06-01T10:00:00+05:30",
        " 2026-06-02 ",
        "2026-06-01 23:59:59.5",
    ]
    raw_timestamps += ["2026-02-30", "2026", "10:30", "today"]
    raw_salaries = ["1e5", " +.5 ", "NaN", "Infinity", "85d", "0x10", "12."]
    tables["bronze_jobs"] += [
        {
            "id": f"edge{n}",
            "discovered_at": timestamp,
            "date_posted": timestamp,
            "min_annual_salary_usd": salary,
        }
        for n, (timestamp, salary) in enumerate(zip(raw_timestamps, raw_salaries))
    ] + [
        {},
        {
            "id": "",
            "technology_slugs": [None, "", " a,b ", "\tsql", "sql", "sql"],
            "sources": [None],
        },
    ]

    messy_technologies = " , ,sql , sql,\tsql,É,é,\U0001f680,ｚ"
    tables["silver_jobs"] += [
        {"technologies": ""},
        {
            "job_id": "",
            "job_title": "DATA ENGINEER",
            "technologies": messy_technologies,
            "company": "",
        },
        {
            "job_id": "nan",
            "technologies": "sql",
            "min_salary_usd": float("nan"),
            "max_salary_usd": 5.0,
        },
        {
            "job_id": "inf",
            "technologies": "sql",
            "min_salary_usd": 5.0,
            "max_salary_usd": float("inf"),
        },
        {
            "job_id": "old",
            "technologies": "cobol",
            "date_posted": at("1969-12-31T23:59:59.5"),
            "url": " ",
        },
    ]

    fetch_times = [
        at("2026-06-10") + timedelta(hours=6 * n, microseconds=n // 3) for n in range(5)
    ]
    tables["posting_feed"] += [
        make_delivery(
            10**9 + n,
            fetched_at.isoformat(),
            "edge",
            company="Six Hours",
            technology_slugs=[None, [], [None]][n % 3],
        )
        for n, fetched_at in enumerate(fetch_times)
    ] + [
        make_delivery(-1, "2026-08-01", None),
        make_delivery(-2, "2026-08-02", "", company=""),
    ]

    mistyped_posting = {"id": 7, "remote": "true", "hybrid": 1}
    valid_body = make_page_body(
        mistyped_posting, None, {"id": "7", "max_annual_salary_usd": 12500000.5}, {}
    )
    bodies = [
        valid_body,
        valid_body,
        valid_body[:-1],
        valid_body + "x",
        "",
        "null",
        "[]",
        "{}",
        '{"data": null}',
        make_page_body({"id": "hot"}),
    ]
    tables["raw_pages"] += [
        (10**9 + n, 1, at("2026-06-30T23:59:59.9"), body)
        for n, body in enumerate(bodies)
    ]
    tables["raw_pages"].append((-1, 2, at("2026-06-01"), "<html>"))
    tables["raw_pages"].append(
        (-2, 1, at("2026-06-02"), make_page_body({}, {"id": "hot"}))
    )

    cursor_chains = {
        -1: [None, "a", "b", "a"],
        -2: [None, *"abcdefg"],
        -3: [None, ""],
        -4: [None, "lost"],
        -5: [],
    }
    for search_id, cursors in cursor_chains.items():
        tables["job_searches"].append((search_id, ["Data Engineer"], 25))
        for n, (request_cursor, next_cursor) in enumerate(zip(cursors, cursors[1:])):
            responded_at = at("2026-07-01T23:59:58") + timedelta(seconds=n)
            body = make_page_body({}, cursor=next_cursor)
            tables["api_responses"].append(
                (
                    100 * search_id + n,
                    search_id,
                    request_cursor,
                    200,
                    responded_at,
                    body,
                )
            )
    return tables
