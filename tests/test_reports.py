"""Tests for the gold tables, dashboard and quality checks on seven postings with hand-computed expected results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators import cleaning, dashboard, gold, quality
from tests.comparing import assert_same_rows
from tests.rows import frame, silver

COLUMNS = (
    "id",
    "job_title",
    "company",
    "country",
    "country_code",
    "remote",
    "hybrid",
    "technology_slugs",
)
POSTINGS = [
    (
        "A",
        "Data Engineer",
        "Acme",
        "Germany",
        "DE",
        True,
        False,
        ["python", "sql", "kafka"],
    ),
    (
        "B",
        "Senior DATA ENGINEERING Lead",
        "Bolt",
        "Germany",
        "DEU",
        False,
        True,
        [" kafka", "kafka", "python"],
    ),
    (
        "C",
        "Analytics Engineer",
        None,
        "France",
        "FR",
        None,
        None,
        ["kafka", "dbt", "SQL"],
    ),
    ("D", "Data Engineer", "Dyno", None, None, True, True, None),
    (
        "E",
        "Data Platform Engineer",
        "Echo",
        "France",
        "FR",
        False,
        False,
        ["kafka", None, "git,dbt"],
    ),
    ("F", None, "Fern", "France", "FR", False, False, ["kafka"]),
    ("G", "Data Engineer", "Gale", "Germany", "DE", False, False, ["", "sql"]),
]
TEXT_COLUMNS = (
    "date_posted",
    "discovered_at",
    "min_annual_salary_usd",
    "max_annual_salary_usd",
)
TEXT_VALUES = [
    ("2026-03-01", "2026-03-02T08:00:00Z", "90000", "120000"),
    ("2026-03-05", "2026-03-04T08:00:00Z", "150000", "100000"),
    ("n/a", "2026-03-02T08:00:00Z", "-1", None),
    ("2026-03-01", None, None, None),
    ("2026-03-01", "2026-03-02T08:00:00Z", None, "-5"),
    ("2026-03-01", "2026-03-02T08:00:00Z", "80000", "negotiable"),
    ("2026-03-01", "2026-03-01T00:00:00Z", "70000", "70000"),
]


@pytest.fixture(scope="module")
def postings(spark):
    rows = [
        dict(zip(COLUMNS + TEXT_COLUMNS, posting + text_values))
        for posting, text_values in zip(POSTINGS, TEXT_VALUES)
    ]
    return cleaning.clean_postings(frame(spark, schemas.BRONZE, rows))


def test_skill_demand_is_sorted_and_counts_mentions_or_postings_in_clean_mode(postings):
    expected = [
        ("kafka", 6),
        ("dbt", 2),
        ("python", 2),
        ("sql", 2),
        ("SQL", 1),
        ("git", 1),
    ]
    assert gold.skill_demand(postings).collect() == expected
    assert gold.skill_demand(postings, clean=True).first() == ("kafka", 5)


def test_country_market_and_kpis(postings):
    assert gold.country_market(postings).collect() == [
        ("France", 3, 0, 0),
        ("Germany", 3, 1, 1),
        (None, 1, 1, 1),
    ]
    assert dashboard.market_kpis(
        gold.country_market(postings), gold.skill_demand(postings)
    ).collect() == [(7, 2, 6, 2)]


def test_job_matches_count_duplicate_and_empty_tokens_except_in_clean_mode(postings):
    def get_matches(**options):
        return gold.job_matches(postings, **options).drop(
            "job_title", "company", "country", "url"
        )

    assert_same_rows(
        get_matches(),
        [
            ("A", ["python", "sql"], ["kafka"], 2, 66.67, 14.29),
            ("B", ["python"], ["kafka"], 1, 33.33, 7.14),
            ("C", [], ["kafka", "dbt", "SQL"], 0, 0.0, 0.0),
            ("D", [], [""], 0, 0.0, 0.0),
            ("E", ["git"], ["kafka", "dbt"], 1, 33.33, 7.14),
            ("F", [], ["kafka"], 0, 0.0, 0.0),
            ("G", ["sql"], [""], 1, 50.0, 7.14),
        ],
    )
    assert_same_rows(
        get_matches(clean=True).where("job_id IN ('B', 'D')"),
        [("B", ["python"], ["kafka"], 1, 50.0, 7.14), ("D", [], [], 0, 0.0, 0.0)],
    )
    assert_same_rows(
        get_matches(profile=[]).where("job_id = 'F'"),
        [("F", [], ["kafka"], 0, 0.0, None)],
    )


@pytest.mark.parametrize("unique_ids", [False, True])
def test_co_occurrence_counts_only_postings_matching_the_role(postings, unique_ids):
    expected = [
        ("kafka", "python", 2),
        ("", "sql", 1),
        ("kafka", "sql", 1),
        ("python", "sql", 1),
    ]
    assert gold.co_occurrence(postings, unique_ids=unique_ids).collect() == expected
    assert gold.co_occurrence(
        postings, "data_engineer%", unique_ids=unique_ids
    ).isEmpty()


def test_recommendations_can_exceed_100_percent_unless_same_population_is_set(postings):
    assert gold.recommendations(postings).collect() == [
        ("kafka", 5, 125.0),
        ("dbt", 2, 50.0),
        ("SQL", 1, 25.0),
    ]
    assert gold.recommendations(postings, same_population=True).collect() == [
        ("kafka", 2, 50.0)
    ]
    assert gold.recommendations(postings, role="Astronaut").first() == (
        "kafka",
        5,
        None,
    )


def test_null_ids_count_as_one_role_job_and_are_excluded_from_gap_and_pair_counts(
    spark, postings
):
    with_null_ids_df = postings.unionByName(
        silver(
            spark, [{"job_title": "Data Engineer", "technologies": "kafka,rust"}] * 2
        )
    )
    assert gold.skill_demand(with_null_ids_df).first() == ("kafka", 8)
    assert_same_rows(gold.co_occurrence(with_null_ids_df), gold.co_occurrence(postings))
    expected = [
        ("kafka", 5, 100.0),
        ("dbt", 2, 40.0),
        ("SQL", 1, 20.0),
        ("rust", 0, 0.0),
    ]
    assert_same_rows(gold.recommendations(with_null_ids_df), expected)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab,, \t", max_size=12), min_size=15))
def test_skills_split_into_matched_and_missing_and_gaps_equal_unmatched_demand(
    spark, skill_lists
):
    postings_df = silver(spark, skill_lists)
    profile = ["a", "ab"]
    distinct_tokens = [
        list(dict.fromkeys(token.strip(" ") for token in text.split(",")))
        for text in skill_lists
    ]
    expected = [
        ([t for t in tokens if t in profile], [t for t in tokens if t not in profile])
        for tokens in distinct_tokens
    ]
    assert_same_rows(
        gold.job_matches(postings_df, profile).select(
            "matched_skills", "missing_skills"
        ),
        expected,
    )

    unmatched_demand_df = gold.skill_demand(postings_df, clean=True).where(
        ~F.col("technology").isin(profile)
    )
    assert_same_rows(gold.skill_gaps(postings_df, profile), unmatched_demand_df)


def test_quality_report(postings):
    assert_same_rows(
        quality.build_quality_report(postings),
        [
            ("required_fields", 2, "FAIL"),
            ("duplicate_ids", 0, "PASS"),
            ("negative_salary", 2, "FAIL"),
            ("salary_range", 1, "FAIL"),
            ("timestamp_parsing", 2, "FAIL"),
            ("timestamp_order", 1, "WARNING"),
            ("remote_values", 0, "PASS"),
            ("country_codes", 1, "FAIL"),
        ],
    )


def test_quality_report_on_external_table_with_custom_rule(postings):
    external_df = postings.union(postings.where("job_id = 'A'")).withColumn(
        "remote", F.expr("if(remote, 'yes', 'false')")
    )
    rules = [
        quality.REMOTE_VALUES,
        quality.Rule("no_country", ("country IS NULL",), "WARNING"),
    ]
    expected = [
        ("duplicate_ids", 1, "FAIL"),
        ("remote_values", 3, "FAIL"),
        ("no_country", 1, "WARNING"),
    ]
    assert_same_rows(quality.build_quality_report(external_df, rules), expected)
