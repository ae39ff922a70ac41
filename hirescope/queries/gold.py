"""Queries for the gold tables and the dashboard.

Publishing queries overwrite their tables in the lake at ``destination``, or create a new lake if none is given.
Dashboard queries read the gold tables if ``data_dir`` is a lake that has them, and otherwise compute from silver.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirescope import defaults
from hirescope.operators import audits, dashboard, gold
from hirescope.plans import expiry, reporting, stages
from hirescope.queries import sql_parts as sql
from hirescope.session import checkpoint, run_concurrently
from hirescope.sources.inputs import read_input, create_seeded_lake
from hirescope.sources.lake import Lake

_LIST_LENGTH = 10


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stages.get_gold_builders(read_input(spark, data_dir, "silver_jobs"))[name]()


def _publish_gold_table(
    spark: SparkSession, data_dir: str, name: str, destination: str | None
) -> DataFrame:
    table = Lake.at(spark, destination).gold(name)
    table.overwrite(_build_gold_table(spark, data_dir, name))
    return table.read()


def _read_or_build_gold_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    table = Lake(spark, data_dir).gold(name)
    return table.read() if table.exists() else _build_gold_table(spark, data_dir, name)


def _substitute_revised_profile(statement: str) -> str:
    return statement.replace(
        sql.PROFILE, sql.string_list_literal(defaults.REVISED_PROFILE)
    )


def skill_demand(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish how often each technology is listed in postings."""
    return gold.sort_by_demand(
        _publish_gold_table(spark, data_dir, "skill_demand", destination)
    )


SKILL_DEMAND_SQL = f"""
SELECT technology, count(*) AS job_count FROM (SELECT unnest({sql.TOKENS}) AS technology FROM silver_jobs)
WHERE technology <> '' GROUP BY technology"""


def country_market(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish total, remote and hybrid posting counts per country."""
    return gold.sort_by_demand(
        _publish_gold_table(spark, data_dir, "country_market", destination)
    )


COUNTRY_MARKET_SQL = """
SELECT country, count(*) AS job_count, count(*) FILTER (remote) AS remote_jobs, count(*) FILTER (hybrid) AS hybrid_jobs
FROM silver_jobs GROUP BY country"""


def job_matches(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish each posting's matched and missing skills against the default profile."""
    return _publish_gold_table(spark, data_dir, "job_matches", destination)


JOB_MATCHES_SQL = f"""
SELECT job_id, job_title, company, country,
       list_filter(once, lambda token: token IN {sql.PROFILE}) AS matched_skills,
       list_filter(once, lambda token: token NOT IN {sql.PROFILE}) AS missing_skills,
       len(matched_skills)::INT AS match_count,
       {sql.percentage("match_count", "len(tokens)")} AS job_skill_coverage,
       {sql.percentage("match_count", f"len({sql.PROFILE})")} AS profile_skill_match, url
FROM (SELECT *, {sql.distinct_in_order("tokens")} AS once FROM (SELECT *, {sql.TOKENS} AS tokens FROM silver_jobs))"""


def skill_gaps(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the job count for each technology missing from the default profile."""
    return gold.sort_by_demand(
        _publish_gold_table(spark, data_dir, "skill_gaps", destination)
    )


SKILL_GAPS_SQL = f"""
SELECT missing_skill, count(DISTINCT job_id) AS job_count
FROM (SELECT job_id, unnest({sql.TOKENS}) AS missing_skill FROM silver_jobs)
WHERE missing_skill <> '' AND missing_skill NOT IN {sql.PROFILE} GROUP BY missing_skill"""


def co_occurrence(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish co-occurrence counts for technology pairs in postings for the default role."""
    return gold.sort_by_demand(
        _publish_gold_table(spark, data_dir, "co_occurrence", destination)
    )


CO_OCCURRENCE_SQL = f"""
WITH asked AS (SELECT job_id, unnest(list_distinct({sql.TOKENS})) AS token FROM silver_jobs WHERE {sql.MATCHES_ROLE})
SELECT a.token AS skill_1, b.token AS skill_2, count(*) AS job_count
FROM asked a JOIN asked b ON a.job_id = b.job_id AND a.token < b.token GROUP BY ALL"""


def recommendations(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the technologies to learn, with demand as a percentage of the default role's job count."""
    return gold.sort_by_demand(
        _publish_gold_table(spark, data_dir, "recommendations", destination)
    )


RECOMMENDATIONS_SQL = f"""
WITH role_jobs AS (SELECT DISTINCT job_id FROM silver_jobs WHERE {sql.MATCHES_ROLE})
SELECT missing_skill AS skill, job_count,
       {sql.percentage("job_count", "(SELECT count(*) FROM role_jobs)")} AS demand_percentage
FROM ({SKILL_GAPS_SQL})"""


def gold_analytics(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish all six gold tables and return their row counts."""
    lake = create_seeded_lake(spark, data_dir, "silver", root=destination)
    stages.publish_gold(lake)
    return stages.count_gold_rows(lake)


GOLD_ANALYTICS_SQL = f"""
SELECT 'skill_demand' AS table_name, count(*) AS row_count FROM ({SKILL_DEMAND_SQL})
UNION ALL SELECT 'country_market', count(*) FROM ({COUNTRY_MARKET_SQL})
UNION ALL SELECT 'job_matches', count(*) FROM ({JOB_MATCHES_SQL})
UNION ALL SELECT 'skill_gaps', count(*) FROM ({SKILL_GAPS_SQL})
UNION ALL SELECT 'co_occurrence', count(*) FROM ({CO_OCCURRENCE_SQL})
UNION ALL SELECT 'recommendations', count(*) FROM ({RECOMMENDATIONS_SQL})"""


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's market KPIs."""
    market, demand = (
        _read_or_build_gold_table(spark, data_dir, name)
        for name in ("country_market", "skill_demand")
    )
    return dashboard.market_kpis(market, demand)


MARKET_KPIS_SQL = f"""
SELECT count(*) AS total_jobs, count(DISTINCT country) AS countries,
       (SELECT count(*) FROM ({SKILL_DEMAND_SQL})) AS unique_skills, count(*) FILTER (remote) AS remote_jobs
FROM silver_jobs"""


def dashboard_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills, skill gaps, skill pairs and recommendations."""

    def get_top_rows(name: str) -> DataFrame:
        return checkpoint(
            gold.sort_by_demand(_read_or_build_gold_table(spark, data_dir, name)).limit(
                _LIST_LENGTH
            )
        )

    table_names = ("skill_demand", "skill_gaps", "co_occurrence")
    demand, gaps, pairs = run_concurrently(
        spark, [partial(get_top_rows, name) for name in table_names]
    )
    table = Lake(spark, data_dir).gold("recommendations")
    recommended_skills = (
        table.read()
        if table.exists()
        else gold.recommend_from_gaps(gaps, read_input(spark, data_dir, "silver_jobs"))
    )
    return dashboard.build_top_lists(
        demand, gaps, pairs, recommended_skills, _LIST_LENGTH
    )


DASHBOARD_TOP_LISTS_SQL = f"""
WITH entries (list_name, skill, paired_skill, job_count, demand_percentage) AS (
    SELECT 'skill_demand', technology, NULL, job_count, NULL FROM ({SKILL_DEMAND_SQL})
    UNION ALL SELECT 'skill_gaps', missing_skill, NULL, job_count, NULL FROM ({SKILL_GAPS_SQL})
    UNION ALL SELECT 'co_occurrence', skill_1, skill_2, job_count, NULL FROM ({CO_OCCURRENCE_SQL})
    UNION ALL SELECT 'recommendations', skill, NULL, job_count, demand_percentage FROM ({RECOMMENDATIONS_SQL}))
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY job_count DESC, skill, paired_skill)::INT AS rank,
       skill, paired_skill, job_count, demand_percentage
FROM entries QUALIFY rank <= 10"""


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's share of all postings and its remote and hybrid percentages."""
    return dashboard.country_share(
        _read_or_build_gold_table(spark, data_dir, "country_market")
    )


COUNTRY_SHARE_SQL = f"""
SELECT country, job_count, {sql.percentage("job_count", "sum(job_count) OVER ()")} AS share_percentage,
       {sql.percentage("remote_jobs", "job_count")} AS remote_percentage,
       {sql.percentage("hybrid_jobs", "job_count")} AS hybrid_percentage
FROM ({COUNTRY_MARKET_SQL})"""


def coverage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per 10-point bucket of skill coverage for the default profile."""
    return dashboard.coverage_distribution(
        _read_or_build_gold_table(spark, data_dir, "job_matches")
    )


COVERAGE_DISTRIBUTION_SQL = f"""
SELECT (floor(job_skill_coverage / 10) * 10)::INT AS band_start, count(*) AS job_count
FROM ({JOB_MATCHES_SQL}) GROUP BY band_start"""


def arrangement_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of postings per work arrangement."""
    return dashboard.arrangement_mix(read_input(spark, data_dir, "silver_jobs"))


ARRANGEMENT_MIX_SQL = f"""
SELECT work_arrangement, count(*) AS job_count,
       {sql.percentage("count(*)", "sum(count(*)) OVER ()")} AS share_percentage
FROM silver_jobs GROUP BY work_arrangement"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish gold for the revised profile, then refresh all eleven dashboard items using only those tables."""
    lake = create_seeded_lake(spark, data_dir, "silver", root=destination)
    stages.publish_gold(lake, profile=defaults.REVISED_PROFILE)
    return reporting.refresh_dashboard(lake)


DASHBOARD_REFRESH_SQL = _substitute_revised_profile(
    f"""
SELECT item, NULL::VARCHAR AS label, NULL::VARCHAR AS paired_label, value, NULL::DOUBLE AS percentage
FROM (UNPIVOT ({MARKET_KPIS_SQL}) ON COLUMNS(*) INTO NAME item VALUE value)
UNION ALL SELECT list_name, skill, paired_skill, job_count, demand_percentage FROM ({DASHBOARD_TOP_LISTS_SQL})
UNION ALL SELECT 'country_share', country, NULL, job_count, share_percentage FROM ({COUNTRY_SHARE_SQL})
UNION ALL SELECT 'coverage_distribution', band_start::VARCHAR, NULL, job_count, NULL FROM ({COVERAGE_DISTRIBUTION_SQL})
UNION ALL SELECT 'work_arrangement', 'remote', NULL, count(*) FILTER (remote), NULL FROM silver_jobs
UNION ALL SELECT 'work_arrangement', 'hybrid', NULL, count(*) FILTER (hybrid), NULL FROM silver_jobs"""
)


def report_republish(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Republish the profile-dependent reports for the revised profile and return a summary of the changes."""
    lake = create_seeded_lake(spark, data_dir, "silver", root=destination)
    if missing_tables := [
        name for name in stages.GOLD_TABLES if not lake.gold(name).exists()
    ]:
        stages.publish_gold(lake, tables=missing_tables)
    return reporting.republish_reports(
        lake, defaults.PROFILE_REPORTS, defaults.REVISED_PROFILE
    )


_GOLD_SQL = {
    "skill_demand": SKILL_DEMAND_SQL,
    "country_market": COUNTRY_MARKET_SQL,
    "job_matches": JOB_MATCHES_SQL,
    "skill_gaps": SKILL_GAPS_SQL,
    "co_occurrence": CO_OCCURRENCE_SQL,
    "recommendations": RECOMMENDATIONS_SQL,
}
REPORT_REPUBLISH_SQL = " UNION ALL ".join(
    f"""(WITH earlier AS ({statement}), later AS ({_substitute_revised_profile(statement)})
    SELECT '{name}' AS table_name, (SELECT count(*) FROM earlier) AS previous_rows, count(*) AS row_count,
           count(*) FILTER (to_json(later) NOT IN (SELECT to_json(earlier) FROM earlier)) AS new_rows
    FROM later)"""
    for name, statement in _GOLD_SQL.items()
)


def posting_expiry(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Move expired postings from silver to the archive, publish gold from the rest, and return table row counts."""
    lake = create_seeded_lake(spark, data_dir, "silver", root=destination)
    expiry.expire_postings(lake)
    stages.publish_gold(lake)
    posting_tables = {
        "silver": lake.silver.read(),
        "archive": expiry.get_archive_table(lake).read(),
    }
    return audits.count_table_rows(posting_tables).union(stages.count_gold_rows(lake))


_CURRENT_POSTINGS = f"""
SELECT * EXCLUDE (seen) FROM (SELECT *, coalesce(discovered_at, date_posted) AS seen FROM silver_jobs)
QUALIFY coalesce(if(job_id IS NULL, seen, max(seen) OVER (PARTITION BY job_id)), 'infinity')
        >= '{defaults.EXPIRY_CUTOFF} 00:00:00Z'"""

POSTING_EXPIRY_SQL = f"""
SELECT 'silver' AS table_name, count(*) AS row_count FROM ({_CURRENT_POSTINGS})
UNION ALL SELECT 'archive', (SELECT count(*) FROM silver_jobs) - count(*) FROM ({_CURRENT_POSTINGS})
UNION ALL FROM ({sql.over(GOLD_ANALYTICS_SQL, silver_jobs=_CURRENT_POSTINGS)})"""
