"""Skill demand by normalized name, country and period, and posting volume over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.skills import skills
from hirescope.functions.times import to_micros, period_index, utc_date, utc_month
from hirescope.scale.lookup import equi_join
from hirescope.scale.ranking import top_n_per_group
from hirescope.scale.totals import row_count

_WHITESPACE_CHARS = " \t\r\n"


def compute_normalized_demand(silver: DataFrame) -> DataFrame:
    """Count distinct jobs, mentions and spellings per skill, after normalizing case and trimming whitespace."""
    raw_tokens = silver.select(
        "job_id", F.explode(F.split("technologies", ",")).alias("spelling")
    )
    normalized = raw_tokens.withColumn(
        "skill", F.lower(F.btrim("spelling", F.lit(_WHITESPACE_CHARS)))
    ).where("skill <> ''")
    return normalized.groupBy("skill").agg(
        F.count_distinct("job_id").alias("job_count"),
        F.count("*").alias("mentions"),
        F.count_distinct("spelling").alias("spellings"),
    )


def country_top_skills(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's ``top_n`` skills by demand, with their local share and its ratio to the global share."""
    mentions = silver.select("country", F.explode(skills()).alias("skill"))
    counts = mentions.groupBy("country", "skill").agg(F.count("*").alias("job_count"))
    country_totals = silver.groupBy("country").agg(F.count("*").alias("country_rows"))
    skill_totals = counts.groupBy("skill").agg(F.sum("job_count").alias("skill_rows"))

    top_skills = top_n_per_group(
        counts, ["country"], [F.desc("job_count"), "skill"], top_n
    )
    share = F.col("job_count") / F.col("country_rows")
    specialization = share / (F.col("skill_rows") / row_count(silver))
    return equi_join(
        equi_join(top_skills, country_totals, ["country"]), skill_totals, ["skill"]
    ).select(
        "country",
        "rank",
        "skill",
        "job_count",
        share.alias("share"),
        specialization.alias("specialization"),
    )


def count_skills_by_month(silver: DataFrame) -> DataFrame:
    """Return ``(month_start, skill, job_count)``, grouped by the UTC month of ``date_posted``."""
    dated = silver.where(F.col("date_posted").isNotNull()).withColumn(
        "month_start", utc_month("date_posted")
    )
    mentions = dated.select("month_start", F.explode(skills()).alias("skill"))
    return mentions.groupBy("month_start", "skill").agg(F.count("*").alias("job_count"))


def monthly_skill_trend(silver: DataFrame) -> DataFrame:
    """Compute each skill's monthly row count, share of that month's rows, and count in the previous calendar month."""
    monthly_totals = silver.groupBy(utc_month("date_posted").alias("month_start")).agg(
        F.count("*").alias("month_rows")
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    # The broadcast table and each skill's window partition stay small: both have one row per month.
    previous_month_window = (
        Window.partitionBy("skill").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        count_skills_by_month(silver)
        .join(F.broadcast(monthly_totals), "month_start")
        .select(
            "month_start",
            "skill",
            "job_count",
            (F.col("job_count") / F.col("month_rows")).alias("share"),
            F.coalesce(F.sum("job_count").over(previous_month_window), F.lit(0)).alias(
                "previous_count"
            ),
        )
    )


def rising_skills(silver: DataFrame, days: int = 90) -> DataFrame:
    """Compare each skill's row count and share in the latest ``days`` of discoveries with the preceding ``days``."""
    day = timedelta(days=1)
    day_after_latest = period_index(F.max("discovered_at"), day) + 1
    earlier_start, recent_start = (
        silver.agg(
            F.timestamp_micros((day_after_latest - offset) * to_micros(day))
        ).scalar()
        for offset in (2 * days, days)
    )
    discovered_at = F.col("discovered_at")
    postings = silver.where(discovered_at >= earlier_start).withColumn(
        "recent", discovered_at >= recent_start
    )

    period_counts = F.count_if("recent").alias("recent_jobs"), F.count_if(
        ~F.col("recent")
    ).alias("earlier_jobs")
    recent_total, earlier_total = (
        postings.agg(count).scalar() for count in period_counts
    )
    counts = (
        postings.select("recent", F.explode(skills()).alias("skill"))
        .groupBy("skill")
        .agg(*period_counts)
    )
    ratio = F.try_divide(
        F.col("recent_jobs") / recent_total, F.try_divide("earlier_jobs", earlier_total)
    )
    return counts.withColumn("share_ratio", ratio)


def country_rolling_volume(silver: DataFrame) -> DataFrame:
    """Compute daily, rolling 7- and 28-day, and cumulative posting counts per country, for days with postings."""
    daily_counts = (
        silver.where(F.col("date_posted").isNotNull())
        .groupBy("country", utc_date("date_posted").alias("posted_on"))
        .agg(F.count("*").alias("job_count"))
    )
    # Each country's window partition has one row per day, regardless of posting volume.
    country_window = Window.partitionBy("country").orderBy(F.unix_date("posted_on"))
    frame_starts = {
        "jobs_7d": -6,
        "jobs_28d": -27,
        "jobs_to_date": Window.unboundedPreceding,
    }
    return daily_counts.withColumns(
        {
            name: F.sum("job_count").over(country_window.rangeBetween(start, 0))
            for name, start in frame_starts.items()
        }
    )
