"""Skill gap analysis, weighted job matching and learning recommendations for a skill profile."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import defaults
from hirescope.functions.numbers import percentage
from hirescope.functions.skills import skills, literal_string_array, title_contains
from hirescope.scale.lookup import lookup_join
from hirescope.scale.totals import row_count
from hirescope.session import checkpoint

_LEARNING_PATH_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "skill": pa.string(),
        "unlocked_jobs": pa.int64(),
        "covered_jobs": pa.int64(),
    }
)


def role_recommendations(
    silver: DataFrame,
    profile: Sequence[str] = defaults.PROFILE,
    roles: Sequence[str] = defaults.ROLES,
) -> DataFrame:
    """For each role, return the skills missing from ``profile`` and the percentage of its jobs requiring each."""
    role_postings = (
        silver.where(F.col("job_id").isNotNull())
        .withColumn("role", F.explode(literal_string_array(roles)))
        .where(title_contains(F.col("role")))
    )
    role_totals = role_postings.groupBy("role").agg(
        F.count_distinct("job_id").alias("role_jobs")
    )
    missing_skills = role_postings.withColumn(
        "skill", F.explode(F.array_except(skills(), literal_string_array(profile)))
    )
    gap_counts = missing_skills.groupBy("role", "skill").agg(
        F.count_distinct("job_id").alias("job_count")
    )
    # Safe to broadcast: one row per entry in ``roles``.
    gaps_with_totals = gap_counts.join(F.broadcast(role_totals), "role")
    return gaps_with_totals.withColumn(
        "demand_percentage", percentage("job_count", "role_jobs")
    )


def explode_skills_with_row_id(silver: DataFrame) -> DataFrame:
    """Explode skills into ``(row, job_id, skill)``, emitting a single null skill for rows that have none.

    Job ids are not unique, so each row gets a surrogate id, checkpointed to keep it stable.
    """
    indexed = checkpoint(
        silver.select(
            F.monotonically_increasing_id().alias("row"), "job_id", "technologies"
        )
    )
    return indexed.select("row", "job_id", F.explode_outer(skills()).alias("skill"))


def weighted_job_matches(
    silver: DataFrame, profile: Sequence[str] = defaults.PROFILE
) -> DataFrame:
    """Compute each posting's IDF-weighted coverage by ``profile``; a skill in n of N rows has weight ln(1 + N / n)."""
    mentions = explode_skills_with_row_id(silver)
    counts = mentions.dropna(subset="skill").groupBy("skill").count()
    weights = counts.select(
        "skill", F.log1p(row_count(silver) / F.col("count")).alias("weight")
    )

    weight_totals = (
        lookup_join(mentions, weights, ["skill"], "left")
        .groupBy("row", "job_id")
        .agg(
            F.sum(F.when(F.col("skill").isin(list(profile)), F.col("weight"))).alias(
                "matched_weight"
            ),
            F.sum("weight").alias("total_weight"),
        )
    )
    coverage = F.col("matched_weight") / F.col("total_weight")
    return (
        weight_totals.drop("row").withColumn("weighted_coverage", coverage).fillna(0.0)
    )


def build_learning_path(
    silver: DataFrame, profile: Sequence[str] = defaults.PROFILE, max_steps: int = 10
) -> DataFrame:
    """Greedily select up to ``max_steps`` skills to learn, each maximizing the number of newly covered postings.

    Postings are grouped once by their set of missing skills, and each step runs one aggregation over those groups.
    """
    spark = silver.sparkSession
    required_skills = silver.select(skills().alias("skills")).where(
        F.size("skills") > 0
    )
    missing_skills = required_skills.select(
        F.sort_array(F.array_except("skills", literal_string_array(profile))).alias(
            "lacking"
        )
    )
    # A posting missing more than ``max_steps`` skills can never be fully covered.
    gap_counts = checkpoint(
        missing_skills.where(F.size("lacking") <= max_steps)
        .groupBy("lacking")
        .agg(F.count("*").alias("jobs"))
    )
    covered_jobs = (
        gap_counts.where(F.size("lacking") == 0).agg(F.sum("jobs")).first()[0] or 0
    )

    path: list[dict] = []
    for step in range(1, max_steps + 1):
        remaining = F.array_except(
            "lacking", literal_string_array(entry["skill"] for entry in path)
        )
        gains = (
            gap_counts.where(F.size(remaining) == 1)
            .groupBy(remaining[0].alias("skill"))
            .agg(F.sum("jobs").alias("jobs"))
        )
        best = gains.orderBy(F.desc("jobs"), "skill").first()
        skill, unlocked_jobs = best or (
            missing_skills.agg(F.min(F.array_min(remaining))).first()[0],
            0,
        )
        if skill is None:
            break
        covered_jobs += unlocked_jobs
        path.append(
            {
                "step": step,
                "skill": skill,
                "unlocked_jobs": unlocked_jobs,
                "covered_jobs": covered_jobs,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(path, _LEARNING_PATH_SCHEMA))
