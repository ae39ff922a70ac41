"""Derive each posting's latest state, change history and lifetime from a feed that delivers it many times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.times import utc_date
from hirescope.scale.ranking import newest_per_key
from hirescope.scale.sequences import (
    SLICE_COLUMN,
    with_group_positions,
    assign_range_slices,
)
from hirescope.schemas import DELIVERY_RECENCY
from hirescope.session import checkpoint

TRACKED_COLUMNS = (
    "job_title",
    "remote",
    "min_annual_salary_usd",
    "max_annual_salary_usd",
    "technology_slugs",
)

# 2^14 registers take about 8 KB and give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each id, with all its columns. Null ids are treated as a single posting."""
    return newest_per_key(feed, ["id"], DELIVERY_RECENCY)


def drop_null_ids(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("id").isNotNull())


def posting_history(
    feed: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with a validity interval for each version of a posting.

    Consecutive deliveries of an id with the same ``tracked_columns`` values form one version.
    """
    deliveries = (
        drop_null_ids(feed)
        .select("id", *DELIVERY_RECENCY, F.struct(*tracked_columns).alias("values"))
        .distinct()
    )
    sequenced = with_group_positions(
        assign_range_slices(deliveries, ["id"], DELIVERY_RECENCY),
        ["id"],
        DELIVERY_RECENCY,
        carry=["values"],
    )
    changes = sequenced.where(
        ~F.col("values").eqNullSafe(F.col("previous.values"))
    ).select(
        SLICE_COLUMN,
        "id",
        *DELIVERY_RECENCY,
        "values",
        F.col("preceding").alias("start"),
        F.col("group_total").alias("end"),
    )
    versions = with_group_positions(
        checkpoint(changes), ["id"], DELIVERY_RECENCY, carry=["fetched_at", "start"]
    )
    return versions.select(
        "id",
        (F.col("preceding") + 1).cast("int").alias("version"),
        "values.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.coalesce("next.start", "end") - F.col("start")).alias("deliveries"),
    )


def open_postings_by_day(feed: DataFrame) -> DataFrame:
    """Count open, new and last-seen postings per country and day. A posting is open from its first to last delivery.

    Each posting emits one open and one close event instead of a row per day; only the daily totals are exploded.
    """
    lifetimes = (
        drop_null_ids(feed)
        .groupBy("id")
        .agg(
            F.min("fetched_at").alias("first"),
            F.max(F.struct(*DELIVERY_RECENCY, "country")).alias("last"),
        )
    )
    events = F.create_map(
        F.lit(True), utc_date("first"), F.lit(False), utc_date("last.fetched_at")
    )
    daily_changes = (
        lifetimes.select("last.country", F.explode(events).alias("opens", "day"))
        .groupBy("country", "day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    # Each window partition is small: at most one row per day.
    country_window = Window.partitionBy("country").orderBy("day")
    intervals = daily_changes.withColumns(
        {
            "left_open": F.sum(F.col("opened") - F.col("closed")).over(country_window),
            "days": F.coalesce(
                F.date_diff(F.lead("day").over(country_window), "day"), F.lit(1)
            ),
        }
    )
    daily_rows = intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    new_jobs, last_seen_jobs = (
        F.when(F.col("offset") == 0, F.col(name)).otherwise(0)
        for name in ("opened", "closed")
    )
    return daily_rows.select(
        "country",
        F.date_add("day", "offset").alias("open_on"),
        (F.col("left_open") + last_seen_jobs).alias("open_jobs"),
        new_jobs.alias("new_jobs"),
        last_seen_jobs.alias("last_seen_jobs"),
    ).where("open_jobs > 0")


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Build fixed-size HyperLogLog sketches of the distinct ``jobs`` and ``companies`` delivered per UTC ``day``."""

    def build_sketch(name: str) -> Column:
        # Hash the values because the sketch skips empty strings. Guard against nulls, whose hash is not null.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _HLL_PRECISION
        )

    return feed.groupBy(utc_date("fetched_at").alias("day")).agg(
        build_sketch("id").alias("jobs"), build_sketch("company").alias("companies")
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct jobs and companies per day, per month and overall from ``build_daily_sketches`` output."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("jobs", "companies")
    ]
    periods = F.create_map(F.lit("day"), "day", F.lit("month"), F.trunc("day", "month"))
    by_period = sketches.select(
        "*", F.explode(periods).alias("grain", "period_start")
    ).groupBy("grain", "period_start")
    overall = sketches.agg(
        F.lit("all").alias("grain"),
        F.lit(None).cast("date").alias("period_start"),
        *estimates,
    )
    return by_period.agg(*estimates).unionByName(overall)
