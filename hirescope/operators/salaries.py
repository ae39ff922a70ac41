"""Salary statistics. A posting's salary is the midpoint of its range; invalid ranges are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numbers import salary_midpoint
from hirescope.functions.skills import skills
from hirescope.scale.lookup import lookup_join
from hirescope.scale.sequences import exact_quantiles

PEER_GROUP_COLUMNS = ("country", "seniority")

# Grouping columns for each grain of the summary.
_GROUPING_SETS = {
    "country_seniority": PEER_GROUP_COLUMNS,
    "country": ("country",),
    "seniority": ("seniority",),
    "all": (),
}


def filter_valid_salaries(silver: DataFrame) -> DataFrame:
    """Return rows with a valid salary range, adding its midpoint as ``salary``."""
    return silver.withColumn("salary", salary_midpoint()).where(
        F.col("salary").isNotNull()
    )


def with_peer_stats(silver: DataFrame) -> DataFrame:
    """Return rows with a valid salary, adding ``peer_count`` and exact ``peer_median`` by country and seniority."""
    salaries = filter_valid_salaries(silver)
    peer_stats = exact_quantiles(
        salaries, PEER_GROUP_COLUMNS, "salary", {"peer_median": 0.5}
    )
    return lookup_join(
        salaries,
        peer_stats.drop("value_mean").withColumnRenamed("value_count", "peer_count"),
        PEER_GROUP_COLUMNS,
    )


def summarize_salaries(silver: DataFrame) -> DataFrame:
    """Compute the mean salary and exact quartiles by country and seniority, by each separately, and overall."""

    def build_grouping_key(grain: str) -> Column:
        keys = (
            F.when(F.lit(name in _GROUPING_SETS[grain]), F.col(name)).alias(name)
            for name in PEER_GROUP_COLUMNS
        )
        return F.struct(F.lit(grain).alias("grain"), *keys)

    expanded = filter_valid_salaries(silver).select(
        F.inline(F.array(*map(build_grouping_key, _GROUPING_SETS))), "salary"
    )
    quartiles = {"p25_salary": 0.25, "median_salary": 0.5, "p75_salary": 0.75}
    summary = exact_quantiles(
        expanded, ["grain", *PEER_GROUP_COLUMNS], "salary", quartiles
    )
    return summary.withColumnsRenamed(
        {"value_count": "job_count", "value_mean": "mean_salary"}
    )


def compute_skill_premiums(silver: DataFrame, min_jobs: int = 10) -> DataFrame:
    """Compute each skill's median salary and median ratio of salary to peer median; 1 means no premium."""
    measures = F.create_map(
        F.lit("salary"),
        "salary",
        F.lit("ratio"),
        F.col("salary") / F.col("peer_median"),
    )
    mentions = with_peer_stats(silver).withColumn("skill", F.explode(skills()))
    unpivoted = mentions.select("skill", F.explode(measures).alias("measure", "value"))
    medians = exact_quantiles(unpivoted, ["skill", "measure"], "value", {"median": 0.5})
    return (
        medians.where(F.col("value_count") >= min_jobs)
        .groupBy("skill", F.col("value_count").alias("job_count"))
        .agg(
            F.max(F.when(F.col("measure") == "salary", F.col("median"))).alias(
                "median_salary"
            ),
            F.max(F.when(F.col("measure") == "ratio", F.col("median"))).alias(
                "premium"
            ),
        )
    )


def salary_outliers(silver: DataFrame, factor: float = 3) -> DataFrame:
    """Return rows with a salary above ``peer_median * factor`` or below ``peer_median / factor``."""
    salary = F.col("salary")
    median = F.col("peer_median")
    direction = F.when(salary > factor * median, "high").when(
        salary * factor < median, "low"
    )
    flagged = with_peer_stats(silver).select(
        "job_id",
        *PEER_GROUP_COLUMNS,
        salary,
        "peer_count",
        median,
        direction.alias("direction"),
    )
    return flagged.where(F.col("direction").isNotNull())


def approx_skill_quantiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each skill's p10, p50 and p90 salary to within ``rank_error``, using mergeable sketches."""
    estimates = F.percentile_approx("salary", [0.1, 0.5, 0.9], round(1 / rank_error))
    return (
        filter_valid_salaries(silver)
        .select(F.explode(skills()).alias("skill"), "salary")
        .groupBy("skill")
        .agg(
            F.count("*").alias("job_count"),
            *(
                estimates[i].alias(name)
                for i, name in enumerate(("p10_salary", "p50_salary", "p90_salary"))
            ),
        )
    )
