"""Queries that load bronze and silver: by stage, as an end-to-end workflow, and incrementally."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions.times import utc_date, utc_midnight
from hirescope.operators import audits, cleaning, feed, merge
from hirescope.plans import incremental, stages
from hirescope.plans.backfill import backfill_bronze
from hirescope.plans.merges import upsert_into
from hirescope.plans.workflow import Workflow
from hirescope.queries import sql_parts as sql
from hirescope.queries.gold import (
    GOLD_ANALYTICS_SQL,
    RECOMMENDATIONS_SQL,
    SKILL_DEMAND_SQL,
)
from hirescope.queries.ingestion import FETCHED_PAGES_SQL, PAGE_POSTINGS_SQL
from hirescope.scale.lookup import Lookup
from hirescope.sources.inputs import (
    read_input,
    load_recorded_service,
    create_seeded_lake,
)
from hirescope.sources.lake import Lake

_BRONZE_COLUMNS = ", ".join(schemas.BRONZE.names)


def bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zone's latest ingest date into bronze, and return the merged table."""
    lake = create_seeded_lake(spark, data_dir, "bronze")
    raw_pages = read_input(spark, data_dir, "raw_pages")
    if latest_date := raw_pages.agg(utc_date(F.max("fetched_at"))).first()[0]:
        lake.raw.land(raw_pages.where(F.col("fetched_at") >= utc_midnight(latest_date)))
        stages.load_bronze(lake, latest_date)
    return lake.bronze.read()


BRONZE_INGESTION_SQL = f"""
WITH batch AS (
    SELECT {_BRONZE_COLUMNS} FROM ({PAGE_POSTINGS_SQL})
    WHERE ingest_date = (SELECT {sql.utc_date("max(fetched_at)")} FROM raw_pages)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, page_number, file_id, position) DESC) = 1)
{sql.select_upserted("bronze_jobs", "batch", "id")}"""


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze from the raw zone, stopping halfway and resuming, and return load metrics per ingest date."""
    lake = create_seeded_lake(spark, data_dir, "raw", "bronze")
    if ingest_dates := lake.raw.dates():
        backfill_bronze(lake, until=ingest_dates[(len(ingest_dates) - 1) // 2])
    return backfill_bronze(Lake(spark, lake.root))


BRONZE_BACKFILL_SQL = f"""
WITH batches AS (
    SELECT ingest_date, count(*) AS copies,
           id IS NOT NULL
           AND (id IN (SELECT id FROM bronze_jobs) OR ingest_date > min(ingest_date) OVER same_id) AS known
    FROM ({PAGE_POSTINGS_SQL}) GROUP BY ingest_date, id WINDOW same_id AS (PARTITION BY id)),
dates AS (SELECT {sql.utc_date("fetched_at")} AS ingest_date, count(*) AS pages FROM raw_pages GROUP BY ALL),
loads AS (
    SELECT ingest_date, pages, coalesce(sum(copies), 0)::BIGINT AS postings, count(copies) AS batch_rows,
           count(*) FILTER (known) AS updated, batch_rows - updated AS inserted
    FROM dates LEFT JOIN batches USING (ingest_date) GROUP BY ingest_date, pages)
SELECT *, ((SELECT count(*) FROM bronze_jobs) + sum(inserted) OVER (ORDER BY ingest_date))::BIGINT AS table_rows
FROM loads"""

BRONZE_AFTER_ALL_DATES_SQL = f"""
WITH batch AS (
    SELECT {_BRONZE_COLUMNS} FROM ({PAGE_POSTINGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY id, CASE WHEN id IS NULL THEN ingest_date END
                               ORDER BY (fetched_at, page_number, file_id, position) DESC) = 1)
{sql.select_upserted("bronze_jobs", "batch", "id")}"""


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every bronze row and cast its columns to their target types."""
    return cleaning.clean_postings(read_input(spark, data_dir, "bronze_jobs"))


CLEAN_POSTINGS_SQL = sql.select_cleaned("bronze_jobs")


def silver_transformation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze, run quality checks, upsert into silver, and return the merged table."""
    lake = create_seeded_lake(spark, data_dir, "bronze", "silver")
    stages.load_silver(lake)
    return lake.silver.read()


SILVER_TRANSFORMATION_SQL = f"""
WITH batch AS ({sql.deduplicate_jobs(f"({CLEAN_POSTINGS_SQL})")}) {sql.select_upserted("silver_jobs", "batch", "job_id")}"""


def daily_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages, from the searches to the gold tables, and return the stored recommendations."""
    lake = create_seeded_lake(spark, data_dir, "bronze", "silver")
    Workflow(lake, "daily").run(
        read_input(spark, data_dir, "job_searches"),
        load_recorded_service(spark, data_dir),
    )
    return lake.gold("recommendations").read()


DAILY_WORKFLOW_SQL = sql.over(
    RECOMMENDATIONS_SQL,
    silver_jobs=sql.over(
        SILVER_TRANSFORMATION_SQL,
        bronze_jobs=sql.over(BRONZE_AFTER_ALL_DATES_SQL, raw_pages=FETCHED_PAGES_SQL),
    ),
)


class _SimulatedFailure(Exception):
    """Injected failure that aborts a run immediately after a table write."""


def workflow_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by injecting failures after the silver merge and the third gold table, resuming each time."""
    root = create_seeded_lake(spark, data_dir, "raw", "bronze", "silver").root

    def run_workflow(fail_after: str | None) -> Lake:
        def on_write(table_name: str) -> None:
            if table_name == fail_after:
                raise _SimulatedFailure(table_name)

        lake = Lake(spark, root, on_write)
        with suppress(_SimulatedFailure):
            Workflow(lake, "rehearsal", gold_together=fail_after is None).run_from_raw(
                lake.raw.dates()[-1:]
            )
        return lake

    run_workflow(fail_after="silver")
    run_workflow(fail_after=f"gold/{stages.GOLD_TABLES[2]}")
    recovered_lake = run_workflow(fail_after=None)
    layers = {
        "bronze": recovered_lake.bronze.read(),
        "silver": recovered_lake.silver.read(),
    }
    return audits.count_table_rows(layers).union(stages.count_gold_rows(recovered_lake))


WORKFLOW_RESTART_SQL = sql.over(
    f"""{GOLD_ANALYTICS_SQL}
    UNION ALL SELECT 'bronze', count(*) FROM bronze_jobs UNION ALL SELECT 'silver', count(*) FROM silver_jobs""",
    bronze_jobs=BRONZE_INGESTION_SQL,
    silver_jobs=sql.over(SILVER_TRANSFORMATION_SQL, bronze_jobs=BRONZE_INGESTION_SQL),
)


def incremental_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into silver only the bronze rows past its ``discovered_at`` high-water mark, and return those rows."""
    return incremental.load_new_discoveries(
        create_seeded_lake(spark, data_dir, "bronze", "silver")
    )


INCREMENTAL_SILVER_LOAD_SQL = f"""
WITH fresh AS (
    SELECT * FROM ({CLEAN_POSTINGS_SQL})
    WHERE job_id IS NOT NULL AND discovered_at > (SELECT coalesce(max(discovered_at), '-infinity') FROM silver_jobs))
SELECT *, CASE WHEN job_id IN (SELECT job_id FROM silver_jobs) THEN 'update' ELSE 'insert' END AS merge_action
FROM ({sql.deduplicate_jobs("fresh")})"""


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update skill demand from the feed's latest deliveries, and return the counts before and after."""
    latest_deliveries = feed.get_latest_deliveries(
        feed.drop_null_ids(read_input(spark, data_dir, "posting_feed"))
    )
    lake = create_seeded_lake(spark, data_dir, "silver")
    return incremental.refresh_skill_demand(
        lake, cleaning.clean_postings(latest_deliveries), batch_id="feed"
    )


_SILVER_AFTER_FEED_SQL = f"""
WITH batch AS ({sql.select_cleaned(sql.LATEST_DELIVERIES)} WHERE id IS NOT NULL)
{sql.select_upserted("silver_jobs", "batch", "job_id")}"""

INCREMENTAL_GOLD_REFRESH_SQL = f"""
SELECT technology, coalesce(earlier.job_count, 0) AS previous_count, coalesce(rebuilt.job_count, 0) AS job_count
FROM ({SKILL_DEMAND_SQL}) earlier
FULL JOIN ({sql.over(SKILL_DEMAND_SQL, silver_jobs=_SILVER_AFTER_FEED_SQL)}) rebuilt USING (technology)"""


def latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each posting in the feed."""
    return feed.get_latest_deliveries(read_input(spark, data_dir, "posting_feed"))


LATEST_POSTINGS_SQL = f"SELECT * FROM {sql.LATEST_DELIVERIES}"


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which postings a merge of the feed into bronze would insert, update or leave unchanged."""
    latest_deliveries = feed.drop_null_ids(latest_postings(spark, data_dir))
    return merge.preview_upsert(
        read_input(spark, data_dir, "bronze_jobs"), latest_deliveries, ["id"]
    )


_CHANGED = ", ".join(
    f"CASE WHEN count(b.id) FILTER (b.{name} IS DISTINCT FROM d.{name}) > 0 THEN '{name}' END"
    for name in schemas.BRONZE.names
)
MERGE_PREVIEW_SQL = f"""
SELECT id, CASE WHEN stored_rows = 0 THEN 'insert' WHEN changed_columns = [] THEN 'unchanged' ELSE 'update' END
       AS merge_action, stored_rows, changed_columns
FROM (SELECT d.id, count(b.id) AS stored_rows, list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed_columns
      FROM {sql.LATEST_DELIVERIES} d LEFT JOIN bronze_jobs b ON b.id = d.id WHERE d.id IS NOT NULL GROUP BY d.id)"""


def null_safe_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into bronze twice with null-safe key matching; the second upsert is a no-op."""
    lake = create_seeded_lake(spark, data_dir, "bronze")
    batch = Lookup.of(latest_postings(spark, data_dir))
    for _ in range(2):
        upsert_into(lake.bronze, batch, ["id"], null_safe=True)
    return lake.bronze.read()


NULL_SAFE_UPSERT_SQL = f"""
WITH batch AS (SELECT {_BRONZE_COLUMNS} FROM {sql.LATEST_DELIVERIES})
{sql.select_upserted("bronze_jobs", "batch", "id", equals="IS NOT DISTINCT FROM")}"""
