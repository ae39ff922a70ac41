"""Backfill bronze by replaying the raw zone."""

from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators.pages import flatten_postings
from hirescope.plans.merges import upsert_into
from hirescope.scale.lookup import Lookup
from hirescope.scale.ranking import newest_per_key
from hirescope.scale.totals import row_count, with_running_total
from hirescope.session import checkpoint, run_concurrently
from hirescope.sources.files import HadoopFileSystem
from hirescope.sources.lake import Lake
from hirescope.sources.raw_zone import Landing
from hirescope.sources.table import Table

_COUNT_COLUMNS = ("pages", "postings", "batch_rows", "updated", "inserted")
_LOAD_LOG_SCHEMA = schemas.build_schema(
    ingest_date=schemas.DATE,
    **dict.fromkeys([*_COUNT_COLUMNS, "table_rows"], schemas.LONG),
)


def backfill_bronze(
    lake: Lake, until: date | None = None, dates_per_merge: int = 31
) -> DataFrame:
    """Load all landings not yet backfilled, up to and including ``until``, and return the load log by date.

    The result matches running ``load_bronze`` once per date, oldest first, but takes only one merge per
    ``dates_per_merge`` dates. Late-arriving pages are loaded too, but never overwrite a newer version of a posting;
    their counts are added to the totals for their date. Before each merge, its landings are recorded in a manifest
    under ``backfills/``. The manifest provides the merge's idempotency key, so a restart never applies it twice.
    """
    fs = HadoopFileSystem(lake.spark)
    load_log = lake.table(
        "reports/backfill_log", _LOAD_LOG_SCHEMA, _aggregate_log_by_date
    )
    loaded = set()
    landings = [
        landing for landing in lake.raw.landings() if landing.day <= (until or date.max)
    ]
    for batch_number in count():
        manifest_path, idempotency_key = (
            f"{lake.root}/backfills/{batch_number}.json",
            f"backfill/{batch_number}",
        )
        if not fs.exists(manifest_path):
            pending = [landing for landing in landings if landing not in loaded]
            if not pending:
                return load_log.read()
            dates = sorted({landing.day for landing in pending})[:dates_per_merge]
            fs.create_json(
                manifest_path,
                [(day.isoformat(), folder) for day, folder in pending if day in dates],
            )
        batch = [
            Landing(date.fromisoformat(day), folder)
            for day, folder in fs.read_json(manifest_path)
        ]
        if not lake.bronze.has(idempotency_key):
            _merge_landings(
                lake,
                load_log,
                batch,
                [landing for landing in loaded if landing.day >= batch[0].day],
                idempotency_key,
            )
        loaded.update(batch)


def _merge_landings(
    lake: Lake,
    load_log: Table,
    landings: list[Landing],
    loaded_landings: list[Landing],
    idempotency_key: str,
) -> None:
    pages = lake.raw.read_landings(landings)
    daily_batches = checkpoint(_deduplicate_daily_batches(pages))
    batch = _collapse_daily_batches(daily_batches)
    if loaded_landings:
        batch = _drop_superseded_rows(batch, lake.raw.read_landings(loaded_landings))
    # The load log is computed from the pre-merge state of bronze, so write it before the upsert.
    write_log = partial(
        load_log.append,
        _build_load_log(pages, daily_batches, lake.bronze.read()).select(
            *_LOAD_LOG_SCHEMA.names
        ),
        idempotency_key,
    )
    _, postings = run_concurrently(
        lake.spark, [write_log, partial(Lookup.of, batch.select("posting.*"))]
    )
    upsert_into(lake.bronze, postings, ["id"], idempotency_key)


def _aggregate_log_by_date(entries: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return entries.groupBy("ingest_date").agg(
        *sums, F.max("table_rows").alias("table_rows")
    )


def _deduplicate_daily_batches(pages: DataFrame) -> DataFrame:
    """Deduplicate by ingest date and id, returning the latest ``posting``, its ``recency`` and the number of ``copies``."""
    postings = flatten_postings(
        pages, ["ingest_date", "file_id", "page_number", "fetched_at"]
    )
    recency = F.struct(*schemas.PAGE_RECENCY)
    latest_aggs = F.max(recency).alias("recency"), F.max_by(
        F.struct(*schemas.BRONZE.names), recency
    ).alias("posting")
    return postings.groupBy("ingest_date", "id").agg(
        F.count("*").alias("copies"), *latest_aggs
    )


def _collapse_daily_batches(daily_batches: DataFrame) -> DataFrame:
    """Keep each id's row from its latest ingest date. Null ids never match in a merge, so keep one per date."""
    keyed = daily_batches.drop("copies").withColumn(
        "slot", F.when(F.col("id").isNull(), F.col("ingest_date"))
    )
    return newest_per_key(keyed, ["id", "slot"], ["ingest_date"])


def _drop_superseded_rows(batch: DataFrame, loaded_pages: DataFrame) -> DataFrame:
    """Drop rows from ``batch`` that are superseded by a version in ``loaded_pages``."""
    loaded_postings = flatten_postings(loaded_pages, fields=["id"])
    latest_loaded = loaded_postings.groupBy("id").agg(
        F.max(F.struct(*schemas.PAGE_RECENCY)).alias("loaded")
    )
    return batch.join(latest_loaded, "id", "left").where(
        "loaded IS NULL OR recency > loaded"
    )


def _build_load_log(
    pages: DataFrame, daily_batches: DataFrame, bronze: DataFrame
) -> DataFrame:
    # Each id has at most one row per date here, so neither the window nor the join has a hot key.
    seen_earlier = F.col("ingest_date") > F.min("ingest_date").over(
        Window.partitionBy("id")
    )
    existing_ids = bronze.select("id").distinct().withColumn("stored", F.lit(True))
    is_update = F.col("id").isNotNull() & (F.col("stored") | seen_earlier)
    flagged = daily_batches.join(existing_ids, "id", "left").withColumn(
        "known", is_update
    )
    load_counts = flagged.groupBy("ingest_date").agg(
        F.sum("copies").alias("postings"),
        F.count("*").alias("batch_rows"),
        F.count_if("known").alias("updated"),
    )
    daily_stats = (
        pages.groupBy("ingest_date")
        .agg(F.count("*").alias("pages"))
        .join(load_counts, "ingest_date", "left")
        .fillna(0)
    )
    stats_with_inserts = daily_stats.withColumn(
        "inserted", F.col("batch_rows") - F.col("updated")
    )
    return with_running_total(
        stats_with_inserts,
        "ingest_date",
        "inserted",
        "table_rows",
        start=row_count(bronze),
    )
