"""Queries on salaries, employers, vacancies, and posting volume over time."""

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators import employers, feed, salaries, skill_market
from hirescope.queries import sql_parts as sql
from hirescope.sources.inputs import read_input
from hirescope.sources.lake import Lake

_WITH_PEERS = f"""(
    SELECT *, count(*) OVER peers AS peer_count, median(salary) OVER peers AS peer_median
    FROM {sql.JOBS_WITH_SALARY} WINDOW peers AS (PARTITION BY country, seniority))"""

_VACANCY_NAMES = ", ".join(
    f"nullif(lower(trim({name}, ' ')), '') AS {name}" for name in employers.VACANCY_KEY
)


def salary_by_country_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean salary and exact quartiles by country and seniority, with subtotals and a grand total."""
    return salaries.summarize_salaries(read_input(spark, data_dir, "silver_jobs"))


SALARY_BY_COUNTRY_SENIORITY_SQL = f"""
SELECT ['country_seniority', 'country', 'seniority', 'all'][grouping(country, seniority) + 1] AS grain,
       country, seniority, count(*) AS job_count, avg(salary) AS mean_salary, quantile_cont(salary, 0.25) AS p25_salary,
       median(salary) AS median_salary, quantile_cont(salary, 0.75) AS p75_salary
FROM {sql.JOBS_WITH_SALARY} GROUP BY CUBE (country, seniority) HAVING count(*) > 0"""


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's salary premium relative to postings with the same country and seniority."""
    return salaries.compute_skill_premiums(read_input(spark, data_dir, "silver_jobs"))


SKILL_SALARY_PREMIUM_SQL = f"""
SELECT skill, count(*) AS job_count, median(salary) AS median_salary, median(salary / peer_median) AS premium
FROM (SELECT salary, peer_median, unnest({sql.SKILLS}) AS skill FROM {_WITH_PEERS})
GROUP BY skill HAVING count(*) >= 10"""


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries above three times, or below a third of, the median for their country and seniority."""
    return salaries.salary_outliers(read_input(spark, data_dir, "silver_jobs"))


SALARY_OUTLIERS_SQL = f"""
SELECT job_id, country, seniority, salary, peer_count, peer_median,
       CASE WHEN salary > 3 * peer_median THEN 'high' WHEN salary * 3 < peer_median THEN 'low' END AS direction
FROM {_WITH_PEERS} WHERE direction IS NOT NULL"""


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles per skill with a bounded rank error."""
    return salaries.approx_skill_quantiles(read_input(spark, data_dir, "silver_jobs"))


def company_hiring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's posting volume, country count, median salary and required skills."""
    return employers.summarize_hiring(read_input(spark, data_dir, "silver_jobs"))


COMPANY_HIRING_SUMMARY_SQL = f"""
WITH asked AS (
    SELECT company, count(*) AS skill_count, first(skill ORDER BY jobs DESC, skill) AS top_skill
    FROM (SELECT company, skill, count(*) AS jobs FROM {sql.MENTIONS} GROUP BY ALL) GROUP BY company)
SELECT company, count(*) AS job_count, count(DISTINCT job_id) AS distinct_jobs, count(DISTINCT country) AS countries,
       coalesce(skill_count, 0) AS distinct_skills, top_skill, median({sql.SALARY}) AS median_salary,
       min(date_posted) AS first_posted, max(date_posted) AS last_posted
FROM silver_jobs LEFT JOIN asked USING (company) WHERE company IS NOT NULL GROUP BY ALL"""


def repost_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancies reposted under a new job ID, with the number of days since the previous posting."""
    return employers.repost_gaps(read_input(spark, data_dir, "silver_jobs"))


REPOST_GAPS_SQL = f"""
WITH adverts AS (
    SELECT company, job_title, location, job_id, min(date_posted) AS posted
    FROM (SELECT {_VACANCY_NAMES}, job_id, date_posted FROM silver_jobs) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT company, job_title, location, job_id, lag(job_id) OVER vacancy AS previous_job_id,
       ({sql.utc_date("posted")} - {sql.utc_date("lag(posted) OVER vacancy")})::INT AS gap_days,
       row_number() OVER vacancy - 1 AS repost_number
FROM adverts WINDOW vacancy AS (PARTITION BY company, job_title, location ORDER BY posted, job_id)
QUALIFY repost_number > 0"""


def vacancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job ID to its canonical vacancy ID."""
    return employers.vacancy_groups(read_input(spark, data_dir, "silver_jobs"))


VACANCY_GROUPS_SQL = f"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT job_id, nullif(trim(url, ' '), '') AS url, {_VACANCY_NAMES} FROM silver_jobs WHERE job_id IS NOT NULL),
anchored (job_id, anchor) AS (
    SELECT job_id, min(job_id) OVER (PARTITION BY url) FROM named WHERE url IS NOT NULL
    UNION SELECT job_id, min(job_id) OVER (PARTITION BY company, job_title, location) FROM named
    WHERE company || job_title || location IS NOT NULL),
links (source, target) AS MATERIALIZED (FROM anchored UNION SELECT anchor, job_id FROM anchored),
reach (job_id, other) AS (
    SELECT job_id, job_id FROM named
    UNION SELECT target, other FROM reach JOIN links ON source = job_id AND other < target)
SELECT job_id, min(other) AS vacancy_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach GROUP BY job_id"""


def vacancy_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand deduplicated by vacancy, alongside the job count that includes reposts."""
    silver = read_input(spark, data_dir, "silver_jobs")
    return employers.vacancy_demand(silver, employers.vacancy_groups(silver))


VACANCY_SKILL_DEMAND_SQL = f"""
SELECT skill, count(DISTINCT job_id) AS job_count, count(DISTINCT vacancy_id) AS vacancy_count,
       1 - vacancy_count / job_count AS repost_share
FROM {sql.MENTIONS} JOIN ({VACANCY_GROUPS_SQL}) USING (job_id) GROUP BY skill"""


def country_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling and cumulative posting counts per country."""
    return skill_market.country_rolling_volume(
        read_input(spark, data_dir, "silver_jobs")
    )


COUNTRY_ROLLING_VOLUME_SQL = f"""
SELECT *, sum(job_count) OVER (calendar RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS jobs_7d,
       sum(job_count) OVER (calendar RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS jobs_28d,
       sum(job_count) OVER calendar::BIGINT AS jobs_to_date
FROM (SELECT country, {sql.utc_date("date_posted")} AS posted_on, count(*) AS job_count
      FROM silver_jobs WHERE date_posted IS NOT NULL GROUP BY ALL)
WINDOW calendar AS (PARTITION BY country ORDER BY posted_on)"""


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feed's SCD Type 2 history: every version of each posting with its validity period."""
    table = Lake.scratch(spark).table("posting_history")
    table.overwrite(feed.posting_history(read_input(spark, data_dir, "posting_feed")))
    return table.read()


_TRACKED = ", ".join(feed.TRACKED_COLUMNS)
POSTING_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER arrival = 1 OR ({_TRACKED}) IS DISTINCT FROM lag(({_TRACKED})) OVER arrival AS starts
    FROM {sql.DISTINCT_DELIVERIES} WHERE id IS NOT NULL
    WINDOW arrival AS (PARTITION BY id ORDER BY fetched_at, delivery_id)),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY fetched_at, delivery_id)::INT AS version FROM marked)
SELECT id, version, {_TRACKED}, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS deliveries
FROM numbered GROUP BY id, version, {_TRACKED}"""


def open_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, new and last-seen postings per country and day."""
    return feed.open_postings_by_day(read_input(spark, data_dir, "posting_feed"))


OPEN_POSTINGS_BY_DAY_SQL = f"""
WITH lifetimes AS (
    SELECT last(country ORDER BY fetched_at, delivery_id) AS country,
           {sql.utc_date("min(fetched_at)")} AS opened, {sql.utc_date("max(fetched_at)")} AS closed
    FROM posting_feed WHERE id IS NOT NULL GROUP BY id)
SELECT country, open_on, count(*) AS open_jobs, count(*) FILTER (open_on = opened) AS new_jobs,
       count(*) FILTER (open_on = closed) AS last_seen_jobs
FROM (SELECT *, unnest(generate_series(opened, closed, INTERVAL 1 DAY))::DATE AS open_on FROM lifetimes)
GROUP BY country, open_on"""


def approx_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily cardinality sketches and estimate distinct postings and employers per day, month and overall."""
    table = Lake.scratch(spark).table("daily_sketches")
    table.overwrite(
        feed.build_daily_sketches(read_input(spark, data_dir, "posting_feed"))
    )
    return feed.estimate_distinct_counts(table.read())
