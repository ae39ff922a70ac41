"""Data quality gates that keep invalid rows, or entire failing batches, out of the tables that reports read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions.times import utc_date
from hirescope.operators import quality
from hirescope.operators.cleaning import clean_postings
from hirescope.operators.feed import drop_null_ids, get_latest_deliveries
from hirescope.plans.merges import upsert_into
from hirescope.scale.totals import row_count, with_running_total
from hirescope.session import checkpoint, run_concurrently
from hirescope.sources.lake import Lake


def quarantine_failing_rows(lake: Lake) -> DataFrame:
    """Split silver into the ``silver_sound`` and ``silver_quarantine`` tables, and return the quarantined rows."""
    valid_rows, invalid_rows = quality.split_by_quality(lake.silver.read())
    valid_table = lake.table("silver_sound")
    quarantine_table = lake.table("silver_quarantine")
    run_concurrently(
        lake.spark,
        [
            lambda: valid_table.overwrite(valid_rows),
            lambda: quarantine_table.overwrite(invalid_rows),
        ],
    )
    return quarantine_table.read()


def load_gated_batches(
    lake: Lake, feed: DataFrame, max_failing_percent: float = 15
) -> DataFrame:
    """Batch ``feed`` by UTC date and publish to silver each batch with at most ``max_failing_percent`` failing deliveries.

    Other batches are written in full, uncleaned, to the ``held_deliveries`` table. Returns each date's status and
    silver's row count as of that date. All batches are validated first, and those that pass are then applied in a
    single merge, with the same result as one merge per date.
    """
    batch_date = utc_date("fetched_at").alias("batch_date")
    cleaned = clean_postings(feed, keep=["delivery_id", batch_date])
    flags = cleaned.select(
        "batch_date", "delivery_id", quality.violates_any_rule().alias("fails")
    ).distinct()
    counts = flags.groupBy("batch_date").agg(
        F.count("*").alias("deliveries"), F.count_if("fails").alias("failing")
    )
    exceeds_threshold = (
        F.col("failing") * 100 > F.col("deliveries") * max_failing_percent
    )
    batch_statuses = checkpoint(
        counts.withColumn(
            "status", F.when(exceeds_threshold, "held").otherwise("published")
        )
    )

    def filter_by_status(status: str) -> DataFrame:
        # Safe to broadcast: at most one row per calendar day.
        dates = F.broadcast(batch_statuses.where(F.col("status") == status))
        return feed.select("*", batch_date).join(dates, "batch_date", "left_semi")

    existing = lake.silver.read()
    published = drop_null_ids(filter_by_status("published"))
    held = (
        filter_by_status("held")
        .select(*schemas.DELIVERY.names)
        .dropDuplicates(["delivery_id"])
    )
    run_concurrently(
        lake.spark,
        [
            lambda: upsert_into(
                lake.silver,
                clean_postings(get_latest_deliveries(published)),
                ["job_id"],
            ),
            lambda: upsert_into(
                lake.table("held_deliveries", schemas.DELIVERY), held, ["delivery_id"]
            ),
        ],
    )

    first_seen = published.groupBy(F.col("id").alias("job_id")).agg(
        F.min("batch_date").alias("batch_date")
    )
    insert_counts = (
        first_seen.join(existing.select("job_id").distinct(), "job_id", "left_anti")
        .groupBy("batch_date")
        .count()
    )
    batch_stats = batch_statuses.join(insert_counts, "batch_date", "left").fillna(0)
    return with_running_total(
        batch_stats, "batch_date", "count", "table_rows", start=row_count(existing)
    ).drop("count")
