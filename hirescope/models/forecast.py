"""Monthly demand forecasting per skill."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import defaults
from hirescope.functions.times import utc_midnight
from hirescope.operators.skill_market import count_skills_by_month

# Shrinkage strength: at this many rows of history, a skill's own trend and the market trend are weighted equally.
_PRIOR_ROWS = 50


def forecast_demand(
    silver: DataFrame,
    cutoff: date = defaults.TRAINING_CUTOFF,
    history: int = 12,
    horizon: int = 3,
    min_jobs: int = 24,
) -> DataFrame:
    """Forecast ``horizon`` months for each skill with at least ``min_jobs`` in the ``history`` months to ``cutoff``.

    ``forecast_jobs`` extrapolates a least-squares trend whose slope is shrunk towards overall market growth, more
    strongly for skills with fewer rows. ``baseline_jobs`` is the historical mean and ``actual_jobs`` the observed
    count. All trends are fitted at once from two sums per skill.
    """
    if cutoff.day != 1 or history < 2:
        raise ValueError(
            "cutoff must be the first of a month, with at least two months of history"
        )
    date_posted = F.col("date_posted")
    start, end = (
        utc_midnight(_add_months(cutoff, months)) for months in (-history, horizon)
    )
    month_offset = F.months_between("month_start", F.lit(cutoff)).cast("int")
    mean_offset = -(history + 1) / 2
    sum_of_squares = history * (history**2 - 1) / 12

    past_jobs = F.when(month_offset < 0, F.col("job_count"))
    trends = (
        count_skills_by_month(
            silver.where((date_posted >= start) & (date_posted < end))
        )
        .groupBy("skill")
        .agg(
            F.sum(past_jobs).alias("jobs"),
            (F.sum(past_jobs * (month_offset - mean_offset)) / sum_of_squares).alias(
                "slope"
            ),
            F.array(
                *(
                    F.sum(F.when(month_offset == step, F.col("job_count")))
                    for step in range(horizon)
                )
            ).alias("actuals"),
        )
        .where(F.col("jobs") >= min_jobs)
    )
    market_slope = F.col("jobs") * trends.agg(F.sum("slope") / F.sum("jobs")).scalar()
    slope = (F.col("jobs") * F.col("slope") + _PRIOR_ROWS * market_slope) / (
        F.col("jobs") + _PRIOR_ROWS
    )
    baseline = F.col("jobs") / history
    return trends.select("*", F.posexplode("actuals").alias("ahead", "actual")).select(
        "skill",
        F.add_months(F.lit(cutoff), F.col("ahead")).alias("month_start"),
        baseline.alias("baseline_jobs"),
        F.coalesce("actual", F.lit(0)).alias("actual_jobs"),
        F.greatest(baseline + slope * (F.col("ahead") - mean_offset), F.lit(0.0)).alias(
            "forecast_jobs"
        ),
    )


def _add_months(first_of_month: date, months: int) -> date:
    years, month = divmod(first_of_month.month - 1 + months, 12)
    return date(first_of_month.year + years, month + 1, 1)
