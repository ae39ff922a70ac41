"""Prediction and recommendation queries.

Models evaluated against a baseline overwrite their predictions and metrics in the lake at ``destination``.
"""

from pyspark.sql import DataFrame, SparkSession

from hirescope.models import (
    associations,
    forecast,
    salary,
    segments,
    seniority,
    substitutes,
)
from hirescope.plans.scoring import publish_predictions
from hirescope.sources.inputs import read_input
from hirescope.sources.lake import Lake


def salary_estimates(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Estimate a salary for every posting, including those with no stated salary."""
    estimates = salary.estimate_salaries(
        read_input(spark, data_dir, "silver_jobs", spread=True)
    )
    published = publish_predictions(
        Lake.at(spark, destination), "salary_estimates", estimates, salary.error_report
    )
    return published.drop("baseline_salary")


def seniority_predictions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Predict each posting's seniority from its title and description."""
    predictions = seniority.predict_seniority(
        read_input(spark, data_dir, "silver_jobs", spread=True)
    )
    lake = Lake.at(spark, destination)
    published = publish_predictions(
        lake, "seniority_predictions", predictions, seniority.accuracy_report
    )
    return published.drop("baseline_label")


def skill_completion(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Predict the top ten candidates for the held-out last skill of each newer posting."""
    predictions = associations.predict_held_out_skills(
        read_input(spark, data_dir, "silver_jobs")
    )
    published = publish_predictions(
        Lake.at(spark, destination),
        "skill_completion",
        predictions,
        associations.hit_report,
    )
    return published.drop("baseline_hit")


def posting_segments(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Cluster postings that list skills into twelve market segments."""
    segmented = segments.cluster_postings(read_input(spark, data_dir, "silver_jobs"))
    return publish_predictions(
        Lake.at(spark, destination),
        "posting_segments",
        segmented,
        segments.segment_report,
    )


def skill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand three months ahead for each established skill, alongside the actual values."""
    return forecast.forecast_demand(read_input(spark, data_dir, "silver_jobs"))


def profile_skill_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten skills for each profile based on its existing skills."""
    profiles = read_input(spark, data_dir, "skill_profiles")
    silver = read_input(spark, data_dir, "silver_jobs")
    return associations.recommend_skills(profiles, silver)


def skill_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitute skills in silver postings: pairs that appear in similar contexts but rarely co-occur."""
    return substitutes.find_substitutes(read_input(spark, data_dir, "silver_jobs"))


def board_skill_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitute skills in job board postings, which list one tool per requirement."""
    return substitutes.find_substitutes(
        read_input(spark, data_dir, "board_postings", spread=True)
    )


def substitute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default profile's coverage of each posting, with partial credit for substitute skills.

    Substitutes are learned from the job board postings.
    """
    silver = read_input(spark, data_dir, "silver_jobs")
    return substitutes.compute_coverage_with_substitutes(
        silver, board_skill_substitutes(spark, data_dir)
    )
