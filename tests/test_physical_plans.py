"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from hirescope.functions.skills import skills
from hirescope.operators import (
    cleaning,
    dashboard,
    feed,
    gold,
    pages,
    profiles,
    quality,
    skill_market,
)
from hirescope.sources.inputs import read_input


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def postings(spark, tiny_data) -> DataFrame:
    return read_input(spark, tiny_data, "silver_jobs")


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{node_pattern}", plan, re.MULTILINE))


def test_matching_and_cleaning_avoid_shuffles_and_python_udfs(
    spark, tiny_data, postings, plan_of
):
    for df in gold.job_matches(postings), cleaning.clean_postings(
        read_input(spark, tiny_data, "bronze_jobs")
    ):
        assert count_plan_nodes(plan_of(df), "(Exchange|Python)") == 0


def test_skill_demand_reads_one_column_and_splits_it_once(postings, plan_of):
    plan = plan_of(gold.skill_demand(postings, ordered=False))
    assert "ReadSchema: struct<technologies:string>" in plan
    assert (plan.count("split("), count_plan_nodes(plan, "Exchange")) == (1, 1)


def test_co_occurrence_avoids_windows_and_shuffle_joins_and_shuffles_once_with_unique_ids(
    postings, plan_of
):
    assert (
        count_plan_nodes(
            plan_of(gold.co_occurrence(postings)),
            "(Window|SortMergeJoin|ShuffledHashJoin)",
        )
        == 0
    )
    plan = plan_of(gold.co_occurrence(postings, unique_ids=True, ordered=False))
    assert (
        plan.count("split("),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Join"),
    ) == (1, 1, 0)


@pytest.mark.parametrize("allowed", [0, 1])
def test_skill_set_matching_avoids_sorts_aggregates_and_hash_partitioning(
    spark, tiny_data, postings, plan_of, allowed
):
    profile_index = profiles.build_profile_index(
        read_input(spark, tiny_data, "skill_profiles")
    )
    plan = plan_of(
        profiles._match_skill_sets(
            allowed, postings.select(skills().alias("skills")), profile_index
        )
    )
    assert (
        count_plan_nodes(plan, "(Sort|Aggregate)") == 0
        and "hashpartitioning" not in plan
    )
    assert plan.count("sort_array(") == 1


def test_quality_report_scans_input_once(postings, plan_of):
    assert (
        count_plan_nodes(plan_of(quality.build_quality_report(postings)), "Scan") == 1
    )


def country_share(postings: DataFrame) -> DataFrame:
    return dashboard.country_share(gold.country_market(postings))


@pytest.mark.parametrize(
    "report", [gold.recommendations, country_share, skill_market.rising_skills]
)
def test_totals_are_computed_lazily_without_joins(spark, postings, plan_of, report):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup(report.__name__, "building a report")
    plan = plan_of(report(postings))
    assert (
        get_job_ids(report.__name__),
        count_plan_nodes(plan, "(Join|Cartesian)"),
    ) == ([], 0)


def test_hot_keys_are_reduced_before_the_shuffle(spark, tiny_data, postings, plan_of):
    assert "partial_max(" in plan_of(
        feed.get_latest_deliveries(read_input(spark, tiny_data, "posting_feed"))
    )
    assert "row_number(), 10, Partial" in plan_of(
        skill_market.country_top_skills(postings)
    )


@pytest.mark.parametrize(
    "reader",
    [pages.flatten_postings, pages.to_bronze, pages.audit_pages, pages.schema_drift],
)
def test_each_page_and_posting_is_parsed_once(spark, tiny_data, plan_of, reader):
    plan = plan_of(reader(read_input(spark, tiny_data, "raw_pages")))
    assert len(re.findall(r"from_json\((?!StructField\((?:complete|data),)", plan)) == 2
    # The two additional from_json calls are evaluated only for potentially malformed bodies.
    assert (
        plan.count("from_json(StructField(complete,")
        == plan.count("from_json(StructField(data,")
        == 1
    )
