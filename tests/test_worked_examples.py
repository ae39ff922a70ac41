"""Edge-case tests for report queries, using small inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from hirescope.queries.index import QUERIES
from tests.awkward_data import write_tables
from tests.comparing import assert_same_rows
from tests.rows import at, make_delivery, make_page_body


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given tables. A string silver row sets only `technologies`."""

    def run_query(name: str, silver_rows=(), **tables):
        rows = [
            (
                {"technologies": row}
                if isinstance(row, str)
                else {"technologies": "", **row}
            )
            for row in silver_rows
        ]
        (data_dir := tmp_path / name).mkdir()
        return QUERIES[name](
            spark, write_tables(data_dir, {"silver_jobs": rows, **tables})
        )

    return run_query


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_salary_fields(midpoint: float, **fields) -> dict:
    return {"min_salary_usd": midpoint / 2, "max_salary_usd": midpoint * 1.5, **fields}


def test_rising_skills_at_period_boundaries(run):
    rows = table(
        "discovered_at technologies",
        (at("2026-06-29T23:00"), "new,both,both"),
        (at("2026-04-01"), ""),
        (at("2026-03-31T23:59:59"), "both"),
        (at("2026-02-01"), ""),
        (at("2026-01-01"), "gone"),
        (at("2025-12-31T23:59:59"), "ancient"),
        (None, "undated"),
    )
    assert_same_rows(
        run("rising_skills", rows),
        [("new", 1, 0, None), ("both", 1, 1, 1.5), ("gone", 0, 1, 0.0)],
    )


def test_monthly_trend_compares_with_previous_calendar_month_only(run):
    timestamps = [
        at("2025-12-31T23:59"),
        at("2026-01-01"),
        at("2026-01-31"),
        at("2026-03-01"),
        None,
    ]
    rows = table(
        "date_posted technologies",
        *zip(timestamps, ["sql", "sql, sql", "", "sql", "sql"]),
    )
    expected = [
        (date(2025, 12, 1), "sql", 1, 1.0, 0),
        (date(2026, 1, 1), "sql", 1, 0.5, 1),
    ]
    assert_same_rows(
        run("monthly_skill_trend", rows),
        [*expected, (date(2026, 3, 1), "sql", 1, 1.0, 0)],
    )


def test_rolling_volume_includes_current_and_six_preceding_days(run):
    rows = [{"date_posted": at(f"2026-01-{day:02}")} for day in (1, 1, 7, 8, 29)]
    counts_by_day = {
        1: (2, 2, 2, 2),
        7: (1, 3, 3, 3),
        8: (1, 2, 4, 4),
        29: (1, 1, 3, 5),
    }
    assert_same_rows(
        run("country_rolling_volume", rows),
        [(None, date(2026, 1, day), *n) for day, n in counts_by_day.items()],
    )


def test_repost_intervals_use_earliest_timestamp_per_id(run):
    rows = table(
        "job_id date_posted company job_title location",
        ("9", at("2026-01-01T23:00"), " Acme", "Dev", "Bonn"),
        ("9", at("2026-05-01"), "Acme", "Dev", "Bonn"),
        ("2", at("2026-01-02T01:00"), "ACME", "dev ", "bonn"),
        ("10", at("2026-01-02T01:00"), "Acme", "Dev", "Bonn"),
        ("undated", None, "Acme", "Dev", "Bonn"),
        ("a", at("2026-01-01"), "Acme", "Dev", " "),
        ("b", at("2026-01-02"), "Acme", "Dev", " "),
    )
    expected = [
        ("acme", "dev", "bonn", "10", "9", 1, 1),
        ("acme", "dev", "bonn", "2", "10", 0, 2),
    ]
    assert_same_rows(run("repost_gaps", rows), expected)


def test_vacancy_groups_link_transitively_by_url_and_name_ignoring_blanks(run):
    rows = table(
        "job_id url company job_title location",
        ("9", "u/1"),
        ("10", " u/1 ", "Acme", "Dev", "Bonn"),
        ("11", None, "ACME", " dev", "bonn"),
        ("case", "U/1"),
        (None, "U/1", "Acme", "Dev", "Bonn"),
        ("x", " ", "Bolt", "Dev", ""),
        ("y", " ", "Bolt", "Dev", ""),
    )
    linked_rows = [(job_id, "10", 3) for job_id in ("9", "10", "11")]
    assert_same_rows(
        run("vacancy_groups", rows),
        linked_rows + [(job_id, job_id, 1) for job_id in ("case", "x", "y")],
    )


def test_posting_history_adds_version_when_tracked_column_changes(run):
    events = [
        (1, "2026-06-01", "A"),
        (2, "2026-06-02", "A"),
        (3, "2026-06-03", None),
        (4, "2026-06-03", "A"),
    ]
    feed = [
        make_delivery(n, timestamp, "a", job_title=title, url=str(n))
        for n, timestamp, title in events
    ] * 2
    history_df = run(
        "posting_history", posting_feed=[*feed, make_delivery(5, "2026-06-01", None)]
    )
    june_1 = at("2026-06-01")
    june_3 = at("2026-06-03")
    expected = [
        (1, "A", june_1, june_3, 2),
        (2, None, june_3, june_3, 1),
        (3, "A", june_3, None, 1),
    ]
    assert_same_rows(
        history_df.select(
            "version", "job_title", "valid_from", "valid_to", "deliveries"
        ),
        expected,
    )


def test_open_postings_span_first_to_last_delivery_and_use_latest_country(run):
    feed = [
        make_delivery(1, "2026-06-01T23:59", "a", country="Old"),
        make_delivery(2, "2026-06-03", "a"),
    ]
    feed += [make_delivery(3, "2026-06-05", "b"), make_delivery(4, "2026-06-04", None)]
    counts_by_day = {1: (1, 1, 0), 2: (1, 0, 0), 3: (1, 0, 1), 5: (1, 1, 1)}
    expected = [
        (None, date(2026, 6, day), *counts) for day, counts in counts_by_day.items()
    ]
    assert_same_rows(run("open_postings_by_day", posting_feed=feed), expected)


def test_merge_preview_compares_latest_delivery_with_all_matching_target_rows(run):
    bronze = table(
        "id company technology_slugs",
        ("same", "Acme"),
        ("twice", "Acme", []),
        ("twice", "acme", None),
    )
    feed = [
        make_delivery(n, "2026-06-02", job_id, company="Acme")
        for n, job_id in enumerate(["same", "twice", "new"])
    ]
    feed += [
        make_delivery(8, "2026-06-01", "same", company="Stale"),
        make_delivery(9, "2026-06-01", None),
    ]
    expected = [
        ("same", "unchanged", 1, []),
        ("twice", "update", 2, ["company", "technology_slugs"]),
    ]
    assert_same_rows(
        run("merge_preview", bronze_jobs=bronze, posting_feed=feed),
        [*expected, ("new", "insert", 0, [])],
    )


def test_duplicate_keys_distinguish_exact_duplicates_from_revisions(run):
    bronze = table(
        "id technology_slugs",
        ("a", ["x", "y"]),
        ("a", ["y", "x"]),
        ("a", ["x", "y"]),
        ("a ", None),
    )
    duplicates_df = run("duplicate_keys", [{}, {}, {"job_id": "a"}], bronze_jobs=bronze)
    assert_same_rows(duplicates_df, [("bronze", "a", 3, 2), ("silver", None, 2, 1)])


def test_layer_reconciliation_requires_all_rows_of_an_id_to_match(run):
    bronze = table(
        "id technology_slugs",
        ("same", ["a", None, " b"]),
        ("differs", None),
        ("new", None),
        (None, None),
    )
    silver = table(
        "job_id technologies",
        ("same", "a, b"),
        ("differs", ""),
        ("differs", "x"),
        ("old", ""),
    )
    expected = [("same", 1, 1, "same"), ("differs", 1, 2, "differs")]
    expected += [("new", 1, 0, "bronze_only"), ("old", 0, 1, "silver_only")]
    assert_same_rows(run("layer_reconciliation", silver, bronze_jobs=bronze), expected)


def test_next_skills_come_from_postings_with_exactly_one_missing_skill(run):
    profiles = [(1, [" a ", None]), (2, None)]
    next_skills_df = run(
        "profile_next_skills",
        ["a,z", "z,a,z", "a,b,c", "b", "a", ""],
        skill_profiles=profiles,
    )
    assert_same_rows(
        next_skills_df,
        [(1, 1, "z", 2, 2), (1, 2, "b", 1, 2), (2, 1, "a", 1, 4), (2, 2, "b", 1, 2)],
    )


def test_search_yield_counts_new_and_exclusive_postings(run):
    def make_response(response_id: int, search_id: int, *job_ids: str | None) -> tuple:
        return (
            response_id,
            search_id,
            None,
            200,
            at("2026-07-01"),
            make_page_body(*({"id": job_id} for job_id in job_ids)),
        )

    responses = [
        make_response(1, 1, "stored", "shared", "own", "own", None),
        make_response(2, 2, "shared"),
    ]
    searches = [(search_id, ["Dev"], 25) for search_id in (1, 2, 3)]
    yield_df = run(
        "search_yield",
        job_searches=searches,
        api_responses=responses,
        bronze_jobs=[{"id": "stored"}, {}],
    )
    assert_same_rows(yield_df, [(1, 1, 3, 2, 1), (2, 1, 1, 1, 0), (3, 1, 0, 0, 0)])


def test_salary_quartiles_are_interpolated_at_every_grain(run):
    invalid_rows = table(
        "min_salary_usd max_salary_usd",
        (0.0, 5.0),
        (9.0, 5.0),
        (5.0, math.inf),
        (5.0, None),
    )
    rows = [
        make_salary_fields(10, country="X"),
        make_salary_fields(20, country="X"),
        make_salary_fields(60),
        *invalid_rows,
    ]
    x_stats = (2, 15.0, 12.5, 15.0, 17.5)
    null_stats = (1, 60.0, 60.0, 60.0, 60.0)
    overall_stats = (3, 30.0, 15.0, 20.0, 40.0)
    expected = [
        (grain, "X", None, *x_stats) for grain in ("country_seniority", "country")
    ]
    expected += [
        (grain, None, None, *null_stats) for grain in ("country_seniority", "country")
    ]
    expected += [(grain, None, None, *overall_stats) for grain in ("seniority", "all")]
    assert_same_rows(run("salary_by_country_seniority", rows), expected)


def test_salary_premium_is_relative_to_peer_group_and_requires_ten_rows(run):
    high_pay_rows = [make_salary_fields(300, country="Rich", technologies="go")] * 5 + [
        make_salary_fields(200, country="Rich", technologies="nine")
    ] * 9
    low_pay_rows = [make_salary_fields(10, technologies="go")] * 5
    assert_same_rows(
        run("skill_salary_premium", high_pay_rows + low_pay_rows),
        [("go", 10, 155.0, 1.25)],
    )


def test_salary_outliers_differ_from_median_by_more_than_factor_of_three(run):
    rows = [make_salary_fields(amount) for amount in (29, 30, 80, 100, 270, 271)] + [
        make_salary_fields(9000, country="Alone")
    ]
    expected = [
        (None, None, None, 29.0, 6, 90.0, "low"),
        (None, None, None, 271.0, 6, 90.0, "high"),
    ]
    assert_same_rows(run("salary_outliers", rows), expected)


def test_company_hiring_summary_breaks_top_skill_ties_by_name(run):
    rows = [
        make_salary_fields(
            10,
            company="A",
            job_id="1",
            country="X",
            technologies="z,b",
            date_posted=at("2026-01-01"),
        )
    ]
    rows += [
        make_salary_fields(
            30,
            company="A",
            job_id="1",
            technologies="b,z,c",
            date_posted=at("2026-02-01"),
        )
    ]
    rows += [{"company": "a"}, {}]
    expected = [
        ("A", 2, 1, 1, 3, "b", 20.0, at("2026-01-01"), at("2026-02-01")),
        ("a", 1, 0, 0, 0, *[None] * 4),
    ]
    assert_same_rows(run("company_hiring_summary", rows), expected)


def test_skill_normalization_ignores_case_and_whitespace_but_keeps_accents(run):
    rows = table("job_id technologies", ("1", "SQL,\tsql ,É"), (None, "sql,e, "))
    assert_same_rows(
        run("skill_demand_normalized", rows),
        [("sql", 1, 3, 3), ("é", 1, 1, 1), ("e", 0, 1, 1)],
    )


def test_skill_graph_edges_require_five_co_occurrences(run):
    rows = ["a,b"] * 5 + ["a,c"] * 4 + ["a"] + [""] * 10
    assert_same_rows(
        run("related_skills", rows), [("a", "b", 5, 0.5, 2.0), ("b", "a", 5, 1.0, 2.0)]
    )
    assert_same_rows(
        run("skill_stacks", rows), [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    )


def test_country_skill_share_is_compared_with_overall_share(run):
    rows = table(
        "country technologies", ("X", "b,a"), ("X", ""), (None, "a"), (None, "a")
    )
    expected = [
        ("X", 1, "a", 1, 0.5, 2 / 3),
        ("X", 2, "b", 1, 0.5, 2.0),
        (None, 1, "a", 2, 1.0, 4 / 3),
    ]
    assert_same_rows(run("country_top_skills", rows), expected)


def test_weighted_job_matches_give_rare_skills_higher_weight(run):
    common_idf, rare_idf = math.log(2.5), math.log(4)
    expected = [
        (None, common_idf, common_idf + rare_idf, common_idf / (common_idf + rare_idf)),
        (None, common_idf, common_idf, 1.0),
    ]
    assert_same_rows(
        run("weighted_job_matches", ["sql,rust", "sql", ""]),
        [*expected, (None, 0.0, 0.0, 0.0)],
    )


def test_role_skill_gap_is_percentage_of_jobs_in_that_role(run):
    rows = table(
        "job_id job_title technologies",
        *[("1", "data engineer", "go,sql")] * 2,
        (None, "Data Engineer", "c"),
    )
    rows += table(
        "job_id job_title",
        ("2", "DATA ENGINEERING"),
        ("3", "Big Data Engineer"),
        ("4", "Data  Engineer"),
    )
    assert_same_rows(
        run("role_recommendations", rows), [("Data Engineer", "go", 1, 3, 33.33)]
    )


def test_conversion_failures_include_only_non_null_unparseable_values(run):
    bronze = table(
        "date_posted min_annual_salary_usd",
        ("2026-02-30", "85k"),
        (" 2026-02-28 ", "85k"),
        ("", "1e5"),
        (),
    )
    expected = [
        ("date_posted", "2026-02-30", 1),
        ("date_posted", "", 1),
        ("min_annual_salary_usd", "85k", 2),
    ]
    assert_same_rows(run("conversion_failures", bronze_jobs=bronze), expected)


def test_source_scorecard_excludes_negative_discovery_lag(run):
    valid_row = {
        "job_id": "",
        "job_title": "",
        "company": "",
        "date_posted": at("2026-01-02"),
        "source": "board",
    }
    rows = [
        {**valid_row, "discovered_at": at(timestamp)}
        for timestamp in ("2026-01-01", "2026-01-02", "2026-01-02T03:00")
    ]
    assert_same_rows(
        run("source_scorecard", [*rows, make_salary_fields(10)]),
        [("board", 3, 0, 0, 1.5), (None, 1, 1, 1, None)],
    )


MARKET = table(
    "job_id job_title country remote hybrid work_arrangement technologies",
    ("1", "Data Engineer", "X", True, True, "remote", "sql,go,etl"),
    ("2", "Analyst", "X", None, False, "Remote", "go,ada"),
    ("3", "Analyst", None, False, False, None, "sql"),
)


def test_dashboard_country_coverage_and_work_arrangement_distributions(run):
    assert_same_rows(
        run("country_share", MARKET),
        [("X", 2, 66.67, 50.0, 50.0), (None, 1, 33.33, 0.0, 0.0)],
    )
    assert_same_rows(run("coverage_distribution", MARKET), [(60, 1), (0, 1), (100, 1)])
    assert_same_rows(
        run("arrangement_mix", MARKET),
        [(name, 1, 33.33) for name in ("remote", "Remote", None)],
    )


def test_top_lists_are_limited_to_ten_and_break_ties_by_name(run):
    top_lists_df = run(
        "dashboard_top_lists", [*MARKET, ",".join(f"z{n}" for n in range(9, -1, -1))]
    )
    expected_skills = ["go", "sql", "ada", "etl", "z0", "z1", "z2", "z3", "z4", "z5"]
    assert_same_rows(
        top_lists_df.where("list_name = 'skill_demand'").select("rank", "skill"),
        list(enumerate(expected_skills, 1)),
    )
    expected_top_rows = [
        ("skill_demand", "go", None, 2, None),
        ("skill_gaps", "go", None, 2, None),
    ]
    expected_top_rows += [
        ("co_occurrence", "etl", "go", 1, None),
        ("recommendations", "go", None, 2, 200.0),
    ]
    assert_same_rows(top_lists_df.where("rank = 1").drop("rank"), expected_top_rows)


def test_report_republish_counts_rows_changed_by_new_profile(run):
    unchanged = [
        ("skill_demand", 4, 4, 0),
        ("country_market", 2, 2, 0),
        ("co_occurrence", 3, 3, 0),
    ]
    changed = [
        ("job_matches", 4, 4, 3),
        ("skill_gaps", 2, 3, 1),
        ("recommendations", 2, 3, 1),
    ]
    assert_same_rows(run("report_republish", [*MARKET, MARKET[2]]), unchanged + changed)
