"""Queries that match skill profiles to postings and recommend skills to learn."""

from pyspark.sql import DataFrame, SparkSession

from hirescope import defaults
from hirescope.operators import gold, profiles, skill_fit
from hirescope.operators.similar_jobs import find_similar_jobs
from hirescope.queries import sql_parts as sql
from hirescope.sources.inputs import read_input


def job_matches_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the default profile against bronze slug arrays, avoiding empty, duplicate and comma-split tokens."""
    bronze = read_input(spark, data_dir, "bronze_jobs")
    postings = bronze.withColumnsRenamed(
        {"id": "job_id", "technology_slugs": "technologies"}
    )
    matches = gold.job_matches(postings, clean=True)
    return matches.select(
        "job_id",
        "matched_skills",
        "missing_skills",
        "job_skill_coverage",
        "profile_skill_match",
    )


JOB_MATCHES_CLEAN_SQL = f"""
WITH trimmed AS (
    SELECT id, [trim(slug, ' ') FOR slug IN coalesce(technology_slugs, []) IF trim(slug, ' ') <> ''] AS slugs
    FROM bronze_jobs)
SELECT id AS job_id, list_filter(skills, lambda s: s IN {sql.PROFILE}) AS matched_skills,
       list_filter(skills, lambda s: s NOT IN {sql.PROFILE}) AS missing_skills,
       coalesce({sql.percentage("len(matched_skills)", "len(skills)")}, 0) AS job_skill_coverage,
       {sql.percentage("len(matched_skills)", f"len({sql.PROFILE})")} AS profile_skill_match
FROM (SELECT id, {sql.distinct_in_order("slugs")} AS skills FROM trimmed)"""


def role_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default profile's missing skills per role, with demand measured within that role's postings."""
    return skill_fit.role_recommendations(read_input(spark, data_dir, "silver_jobs"))


ROLE_RECOMMENDATIONS_SQL = f"""
WITH role_rows AS (
    SELECT role, job_id, technologies, count(DISTINCT job_id) OVER (PARTITION BY role) AS role_jobs
    FROM silver_jobs
    JOIN (SELECT unnest({sql.string_list_literal(defaults.ROLES)}) AS role) ON contains(lower(job_title), lower(role))
    WHERE job_id IS NOT NULL)
SELECT role, skill, count(DISTINCT job_id) AS job_count, role_jobs,
       {sql.percentage("job_count", "role_jobs")} AS demand_percentage
FROM (SELECT *, unnest({sql.SKILLS}) AS skill FROM role_rows)
WHERE skill NOT IN {sql.PROFILE} GROUP BY role, skill, role_jobs"""


def weighted_job_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default profile's coverage of each posting, weighting skills by inverse document frequency."""
    return skill_fit.weighted_job_matches(read_input(spark, data_dir, "silver_jobs"))


WEIGHTED_JOB_MATCHES_SQL = f"""
WITH weights AS (SELECT skill, ln(1 + (SELECT count(*) FROM silver_jobs) / job_count) AS weight FROM {sql.SKILL_COUNTS})
SELECT job_id, coalesce(sum(weight) FILTER (skill IN {sql.PROFILE}), 0) AS matched_weight, sum(weight) AS total_weight,
       matched_weight / total_weight AS weighted_coverage
FROM {sql.MENTIONS} JOIN weights USING (skill) GROUP BY row_id, job_id
UNION ALL SELECT job_id, 0, 0, 0 FROM silver_jobs WHERE len({sql.SKILLS}) = 0"""


def profile_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jobs for each profile, ranked by skill coverage."""
    skill_profiles = read_input(spark, data_dir, "skill_profiles")
    return profiles.rank_top_jobs(
        skill_profiles, read_input(spark, data_dir, "silver_jobs")
    )


PROFILE_TOP_JOBS_SQL = f"""
WITH scored AS (
    SELECT profile_id, job_id, count(*)::INT AS match_count, count(*) / asked AS coverage
    FROM (SELECT row_id, job_id, skill, count(*) OVER (PARTITION BY row_id) AS asked FROM {sql.MENTIONS})
    JOIN {sql.PROFILE_SKILLS} USING (skill) WHERE job_id IS NOT NULL GROUP BY profile_id, row_id, job_id, asked
    QUALIFY row_number() OVER (PARTITION BY profile_id, job_id ORDER BY coverage DESC, match_count DESC) = 1)
SELECT profile_id,
       row_number() OVER (PARTITION BY profile_id ORDER BY coverage DESC, match_count DESC, job_id)::INT AS rank,
       job_id, match_count, coverage
FROM scored QUALIFY rank <= 10"""


def profile_next_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's top five skills, ranked by the number of postings where it is the only missing skill."""
    skill_profiles = read_input(spark, data_dir, "skill_profiles")
    return profiles.rank_next_skills(
        skill_profiles, read_input(spark, data_dir, "silver_jobs")
    )


PROFILE_NEXT_SKILLS_SQL = f"""
WITH mentions AS MATERIALIZED (
    SELECT row_id, skill, list(skill) OVER (PARTITION BY row_id) AS asked FROM {sql.MENTIONS}),
lone AS (SELECT list(skill) AS skills FROM mentions WHERE len(asked) = 1),
one_short AS (
    SELECT profile_id, list_filter(asked, lambda s: s NOT IN matched)[1] AS skill
    FROM (SELECT profile_id, asked, list(skill) AS matched FROM mentions JOIN {sql.PROFILE_SKILLS} USING (skill)
          GROUP BY profile_id, row_id, asked HAVING count(*) = len(asked) - 1)
    UNION ALL
    SELECT * FROM (SELECT profile_id, unnest((SELECT skills FROM lone)) AS skill FROM skill_profiles)
    ANTI JOIN {sql.PROFILE_SKILLS} USING (profile_id, skill))
SELECT profile_id, row_number() OVER (PARTITION BY profile_id ORDER BY count(*) DESC, skill)::INT AS rank, skill,
       count(*) AS unlocked_jobs, job_count
FROM one_short JOIN {sql.SKILL_COUNTS} USING (skill) GROUP BY profile_id, skill, job_count QUALIFY rank <= 5"""


def skill_learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten skills for the default profile, maximizing newly fully matched postings at each step."""
    return skill_fit.build_learning_path(read_input(spark, data_dir, "silver_jobs"))


SKILL_LEARNING_PATH_SQL = f"""
WITH RECURSIVE gaps AS MATERIALIZED (
    SELECT list_filter({sql.SKILLS}, lambda s: s NOT IN {sql.PROFILE}) AS lacking
    FROM silver_jobs WHERE len({sql.SKILLS}) > 0),
wanted AS MATERIALIZED (SELECT lacking, unnest(lacking) AS candidate FROM gaps),
path (step, skill, unlocked_jobs, covered_jobs, learned) AS (
    SELECT 0, NULL::VARCHAR, 0::BIGINT, count(*), []::VARCHAR[] FROM gaps WHERE len(lacking) = 0
    UNION ALL
    SELECT step + 1, candidate, count(*) FILTER (list_has_all(list_append(learned, candidate), lacking)) AS gain,
           covered_jobs + gain, list_append(learned, candidate)
    FROM path JOIN wanted ON candidate NOT IN learned WHERE step < 10 GROUP BY step, candidate, covered_jobs, learned
    QUALIFY row_number() OVER (ORDER BY gain DESC, candidate) = 1)
SELECT step, skill, unlocked_jobs, covered_jobs FROM path WHERE step > 0"""


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job, find up to five other jobs with similar skill sets."""
    return find_similar_jobs(read_input(spark, data_dir, "silver_jobs"))
