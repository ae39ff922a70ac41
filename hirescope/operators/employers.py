"""Employer hiring summaries, repost detection and grouping of postings into vacancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import normalize_text, skills
from hirescope.functions.times import utc_date
from hirescope.operators.salaries import filter_valid_salaries
from hirescope.scale.graphs import connected_components
from hirescope.scale.lookup import lookup_join
from hirescope.scale.sequences import (
    exact_quantiles,
    with_group_positions,
    assign_range_slices,
)

# Postings that match on these columns, ignoring case and surrounding whitespace, belong to the same vacancy.
VACANCY_KEY = ("company", "job_title", "location")


def summarize_hiring(silver: DataFrame) -> DataFrame:
    """Summarize each company's posting volume, countries, date range, median salary and required skills."""
    postings = silver.where(F.col("company").isNotNull())
    posting_stats = postings.groupBy("company").agg(
        F.count("*").alias("job_count"),
        F.count_distinct("job_id").alias("distinct_jobs"),
        F.count_distinct("country").alias("countries"),
        F.min("date_posted").alias("first_posted"),
        F.max("date_posted").alias("last_posted"),
    )
    skill_counts = (
        postings.select("company", F.explode(skills()).alias("skill"))
        .groupBy("company", "skill")
        .count()
    )
    skill_stats = skill_counts.groupBy("company").agg(
        F.count("*").alias("distinct_skills"),
        F.min(F.struct(-F.col("count"), "skill"))["skill"].alias("top_skill"),
    )
    median_salaries = exact_quantiles(
        filter_valid_salaries(postings), ["company"], "salary", {"median_salary": 0.5}
    )
    summary = (
        posting_stats.join(skill_stats, "company", "left")
        .join(median_salaries, "company", "left")
        .fillna(0, "distinct_skills")
    )
    return summary.select(
        "company",
        "job_count",
        "distinct_jobs",
        "countries",
        "distinct_skills",
        "top_skill",
        "median_salary",
        "first_posted",
        "last_posted",
    )


def repost_gaps(silver: DataFrame) -> DataFrame:
    """Return each job id that reposts a vacancy, with the previous job id and the gap in days."""
    normalized = silver.select(
        *(normalize_text(name).alias(name) for name in VACANCY_KEY),
        "job_id",
        "date_posted",
    ).dropna()
    postings = normalized.groupBy(*VACANCY_KEY, "job_id").agg(
        F.min("date_posted").alias("date_posted")
    )
    order_by = ["date_posted", "job_id"]
    sequenced = with_group_positions(
        assign_range_slices(postings, VACANCY_KEY, order_by),
        VACANCY_KEY,
        order_by,
        carry=order_by,
    )
    return sequenced.where("preceding > 0").select(
        *VACANCY_KEY,
        "job_id",
        F.col("previous.job_id").alias("previous_job_id"),
        F.date_diff(utc_date("date_posted"), utc_date("previous.date_posted")).alias(
            "gap_days"
        ),
        F.col("preceding").alias("repost_number"),
    )


def vacancy_groups(silver: DataFrame) -> DataFrame:
    """Assign each job id to a vacancy: the connected component of ids that share a URL or ``VACANCY_KEY``."""
    postings = silver.where(F.col("job_id").isNotNull())
    vacancy_key = F.array(*(normalize_text(name) for name in VACANCY_KEY))
    match_keys = F.array(F.array(F.nullif(F.trim("url"), F.lit(""))), vacancy_key)
    job_keys = postings.select("job_id", F.explode(match_keys).alias("trait")).where(
        ~F.exists("trait", F.isnull)
    )

    # Linking each id to its match key's minimum id gives the same components as all pairs, with one edge per id and key.
    id_bounds = job_keys.groupBy("trait").agg(
        F.min("job_id").alias("target"), F.max("job_id").alias("last")
    )
    edges = lookup_join(
        job_keys,
        id_bounds.where("target <> last").drop("last"),
        ["trait"],
        null_safe=False,
    )
    components = connected_components(
        edges.select(F.col("job_id").alias("source"), "target")
    )
    return (
        postings.select("job_id")
        .distinct()
        .join(components.withColumnRenamed("node", "job_id"), "job_id", "left")
        .select(
            "job_id",
            F.coalesce("component", "job_id").alias("vacancy_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def vacancy_demand(silver: DataFrame, vacancies: DataFrame) -> DataFrame:
    """Count the job ids and vacancies that require each skill, and the share of those ids that are reposts.

    ``vacancies`` is the output of ``vacancy_groups``.
    """
    job_skills = silver.select("job_id", F.explode(skills()).alias("skill")).distinct()
    counts = (
        job_skills.join(vacancies, "job_id")
        .groupBy("skill")
        .agg(
            F.count("*").alias("job_count"),
            F.count_distinct("vacancy_id").alias("vacancy_count"),
        )
    )
    return counts.withColumn(
        "repost_share", 1 - F.col("vacancy_count") / F.col("job_count")
    )
