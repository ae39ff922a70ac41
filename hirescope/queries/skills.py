"""Queries on skill demand, trends and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators import skill_market, skill_network, skill_sets
from hirescope.queries import sql_parts as sql
from hirescope.sources.inputs import read_input


def skill_demand_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per skill after normalizing case and trimming whitespace."""
    return skill_market.compute_normalized_demand(
        read_input(spark, data_dir, "silver_jobs")
    )


SKILL_DEMAND_NORMALIZED_SQL = """
SELECT lower(trim(piece, ' ' || chr(9) || chr(10) || chr(13))) AS skill, count(DISTINCT job_id) AS job_count,
       count(*) AS mentions, count(DISTINCT piece) AS spellings
FROM (SELECT job_id, unnest(string_split(technologies, ',')) AS piece FROM silver_jobs)
WHERE skill <> '' GROUP BY skill"""


def country_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten skills by demand, with the ratio of their local share to their global share."""
    return skill_market.country_top_skills(read_input(spark, data_dir, "silver_jobs"))


COUNTRY_TOP_SKILLS_SQL = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS country_rows, count(*) OVER () AS all_rows FROM silver_jobs)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, skill)::INT AS rank, skill,
       count(*) AS job_count, count(*) / country_rows AS share,
       share / (sum(count(*)) OVER (PARTITION BY skill) / all_rows) AS specialization
FROM (SELECT *, unnest({sql.SKILLS}) AS skill FROM sized)
GROUP BY country, skill, country_rows, all_rows QUALIFY rank <= 10"""


def monthly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly demand and market share per skill."""
    return skill_market.monthly_skill_trend(read_input(spark, data_dir, "silver_jobs"))


MONTHLY_SKILL_TREND_SQL = f"""
WITH dated AS (
    SELECT technologies, date_trunc('month', {sql.utc_date("date_posted")})::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS month_rows
    FROM silver_jobs WHERE date_posted IS NOT NULL),
counts AS (
    SELECT month_start, skill, count(*) AS job_count, count(*) / month_rows AS share
    FROM (SELECT *, unnest({sql.SKILLS}) AS skill FROM dated) GROUP BY month_start, skill, month_rows)
SELECT this.*, coalesce(earlier.job_count, 0) AS previous_count
FROM counts this LEFT JOIN counts earlier
  ON earlier.skill = this.skill AND earlier.month_start + INTERVAL 1 MONTH = this.month_start"""


def rising_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each skill's share of postings in the last 90 days with its share in the previous 90 days."""
    return skill_market.rising_skills(read_input(spark, data_dir, "silver_jobs"))


RISING_SKILLS_SQL = f"""
WITH aged AS (
    SELECT technologies, {sql.utc_date("max(discovered_at) OVER ()")} - {sql.utc_date("discovered_at")} AS age
    FROM silver_jobs QUALIFY age < 180)
SELECT skill, count(*) FILTER (age < 90) AS recent_jobs, count(*) FILTER (age >= 90) AS earlier_jobs,
       (recent_jobs / (SELECT count(*) FROM aged WHERE age < 90))
       / (nullif(earlier_jobs, 0) / (SELECT count(*) FROM aged WHERE age >= 90)) AS share_ratio
FROM (SELECT age, unnest({sql.SKILLS}) AS skill FROM aged) GROUP BY skill"""


def related_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for skill pairs that co-occur at least five times."""
    return skill_network.related_skills(read_input(spark, data_dir, "silver_jobs"))


RELATED_SKILLS_SQL = f"""
SELECT source AS skill, target AS related_skill, together, together / a.job_count AS confidence,
       confidence / (b.job_count / (SELECT count(*) FROM silver_jobs)) AS lift
FROM {sql.SKILL_LINKS} JOIN {sql.SKILL_COUNTS} a ON a.skill = source JOIN {sql.SKILL_COUNTS} b ON b.skill = target
WHERE together >= 5"""


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's PageRank in the skill co-occurrence graph."""
    return skill_network.compute_skill_centrality(
        read_input(spark, data_dir, "silver_jobs")
    )


SKILL_CENTRALITY_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT source, target, together / sum(together) OVER (PARTITION BY source) AS part,
           count(DISTINCT source) OVER () AS skills
    FROM {sql.SKILL_LINKS}),
scores (iteration, skill, degree, score) AS (
    SELECT 0, source, count(*), 1 / skills FROM links GROUP BY source, skills
    UNION ALL
    SELECT iteration + 1, target, count(*), 0.15 / skills + 0.85 * sum(score * part)
    FROM scores JOIN links ON source = skill WHERE iteration < 20 GROUP BY iteration, target, skills)
SELECT skill, degree, score FROM scores WHERE iteration = 20"""


def skill_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skills into stacks using connected components over strong co-occurrence edges."""
    return skill_network.skill_stacks(read_input(spark, data_dir, "silver_jobs"))


SKILL_STACKS_SQL = f"""
WITH RECURSIVE counts AS MATERIALIZED {sql.SKILL_COUNTS},
strong AS MATERIALIZED (
    SELECT source, target FROM {sql.SKILL_LINKS} JOIN counts a ON a.skill = source JOIN counts b ON b.skill = target
    WHERE together >= 5 AND 10 * together >= a.job_count + b.job_count - together),
reach (skill, other) AS (
    SELECT skill, skill FROM counts
    UNION SELECT target, other FROM reach JOIN strong ON source = skill AND other < target)
SELECT skill, min(other) AS stack, count(*) OVER (PARTITION BY min(other)) AS stack_size FROM reach GROUP BY skill"""


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of skills with a minimum support of 0.5% of postings."""
    return skill_sets.find_frequent_skill_sets(
        read_input(spark, data_dir, "silver_jobs")
    )


FREQUENT_SKILL_SETS_SQL = f"""
WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT row_id, skill, (SELECT count(*) FROM silver_jobs) AS total FROM {sql.MENTIONS}),
holders (row_id, skill_set, set_size, last_skill, all_rows) AS (
    SELECT row_id, skill, 1, skill, total FROM mentions
    UNION ALL
    SELECT row_id, skill_set || ',' || skill, set_size + 1, skill, total
    FROM holders JOIN mentions USING (row_id) WHERE skill > last_skill
    QUALIFY count(*) OVER (PARTITION BY skill_set, skill) >= greatest(10, total / 200))
SELECT skill_set, set_size, count(*) AS job_count, count(*) / all_rows AS support
FROM holders WHERE set_size > 1 GROUP BY skill_set, set_size, all_rows"""


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent skill pairs using a bounded-size sketch."""
    return skill_sets.approx_frequent_pairs(read_input(spark, data_dir, "silver_jobs"))
