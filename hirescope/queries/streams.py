"""Streaming queries. Each replays its full input table in three batches and restarts after the first."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas
from hirescope.queries import sql_parts as sql
from hirescope.queries.ingestion import PAGE_POSTINGS_SQL
from hirescope.sources.inputs import read_input
from hirescope.sources.lake import Lake
from hirescope.streaming import alerts, bursts, counts, upserts
from hirescope.streaming.replay import replay


def stream_bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw pages into a bronze table that keeps the latest record for each posting."""
    lake = Lake.scratch(spark)
    replay(lake, read_input(spark, data_dir, "raw_pages"), upserts.ingest_pages)
    return upserts.get_live_bronze_table(lake).read().drop("page_number", "position")


STREAM_BRONZE_INGESTION_SQL = f"""
SELECT {", ".join(schemas.BRONZE.names)}, file_id, fetched_at FROM ({PAGE_POSTINGS_SQL}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, page_number, file_id, position) DESC) = 1"""


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a silver table without letting late-arriving deliveries overwrite newer ones."""
    lake = Lake.scratch(spark)
    replay(lake, read_input(spark, data_dir, "posting_feed"), upserts.upsert_deliveries)
    return upserts.get_live_silver_table(lake).read()


STREAM_SILVER_UPSERT_SQL = f"{sql.select_cleaned(sql.LATEST_DELIVERIES, 'delivery_id', 'fetched_at')} WHERE id IS NOT NULL"


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain skill demand counts incrementally, retracting skills removed by a posting update."""
    lake = Lake.scratch(spark)
    replay(lake, read_input(spark, data_dir, "posting_feed"), counts.track_skill_demand)
    return counts.get_live_skill_demand_table(lake).read()


STREAM_SKILL_DEMAND_SQL = sql.over(
    f"FROM {sql.SKILL_COUNTS}", silver_jobs=STREAM_SILVER_UPSERT_SQL
)


def stream_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one announcement per posting, deduplicating repeated deliveries."""
    lake = Lake.scratch(spark)
    replay(lake, read_input(spark, data_dir, "posting_feed"), alerts.announce_postings)
    return alerts.get_announcements_table(lake).read()


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct postings per country over sliding 24-hour windows."""
    lake = Lake.scratch(spark)
    replay(
        lake, read_input(spark, data_dir, "posting_feed"), counts.track_country_windows
    )
    return counts.get_live_country_windows_table(lake).read()


STREAM_COUNTRY_WINDOWS_SQL = f"""
SELECT to_timestamp((floor(epoch(fetched_at) / 21600) - steps_back) * 21600) AS window_start, country,
       count(*) AS deliveries, count(DISTINCT id) AS job_count,
       count(DISTINCT id) FILTER (remote) AS remote_jobs, count(DISTINCT id) FILTER (hybrid) AS hybrid_jobs
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM {sql.DISTINCT_DELIVERIES}) GROUP BY window_start, country"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running violation counts and check statuses for each fetch date."""
    lake = Lake.scratch(spark)
    replay(lake, read_input(spark, data_dir, "posting_feed"), counts.monitor_quality)
    return counts.get_live_quality_table(lake).read()


_CHECK_COUNTS = ", ".join(
    f"count(*) FILTER ({condition}) AS {name}"
    for name, condition in sql.BLOCKING_CHECKS.items()
)
STREAM_QUALITY_MONITOR_SQL = f"""
WITH counts AS (
    SELECT {sql.utc_date("fetched_at")} AS fetch_date, count(*) AS deliveries, {_CHECK_COUNTS},
           count(*) FILTER (discovered_at < date_posted) AS timestamp_order
    FROM ({sql.select_cleaned(sql.DISTINCT_DELIVERIES, "fetched_at")}) GROUP BY fetch_date)
SELECT fetch_date, check_name, deliveries, violations, {sql.CHECK_STATUS} AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (fetch_date, deliveries)) INTO NAME check_name VALUE violations)"""


def stream_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per profile for each incoming posting that matches it."""
    lake = Lake.scratch(spark)
    job = partial(
        alerts.alert_profiles, profiles=read_input(spark, data_dir, "skill_profiles")
    )
    replay(lake, read_input(spark, data_dir, "posting_feed"), job)
    return alerts.get_profile_alerts_table(lake).read()


def stream_hiring_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each employer's deliveries into hiring bursts, merging bursts bridged by late-arriving data."""
    lake = Lake.scratch(spark)
    replay(
        lake, read_input(spark, data_dir, "posting_feed"), bursts.track_hiring_bursts
    )
    return bursts.get_live_bursts_table(lake).read()


STREAM_HIRING_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY company ORDER BY fetched_at) AS gap
    FROM {sql.DISTINCT_DELIVERIES} WHERE company IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 6 HOURS) OVER (PARTITION BY company ORDER BY fetched_at) AS burst
    FROM gaps)
SELECT company, min(fetched_at) AS burst_start, max(fetched_at) AS burst_end, count(*) AS deliveries,
       count(DISTINCT id) AS job_count
FROM numbered GROUP BY company, burst"""
