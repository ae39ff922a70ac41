"""Streaming upserts that maintain the latest version of each posting from raw pages and feed deliveries.

Each micro-batch appends its latest records without reading the target table. The live tables store the recency
columns and deduplicate on read (merge-on-read), so a late-arriving older version never overrides a newer one.
"""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope import schemas
from hirescope.operators.cleaning import clean_postings
from hirescope.operators.feed import drop_null_ids, get_latest_deliveries
from hirescope.operators.pages import decode_pages, filter_posting_rows
from hirescope.scale.lookup import lookup_join
from hirescope.scale.ranking import newest_per_key
from hirescope.schemas import (
    DELIVERY_RECENCY,
    TIMESTAMP,
    INT,
    LONG,
    PAGE_RECENCY,
    build_schema,
)
from hirescope.session import checkpoint, run_concurrently
from hirescope.sources.lake import Lake
from hirescope.sources.table import Table
from hirescope.streaming.batches import for_each_batch


def get_live_bronze_table(lake: Lake) -> Table:
    schema = build_schema(
        schemas.BRONZE,
        file_id=LONG,
        fetched_at=TIMESTAMP,
        page_number=INT,
        position=INT,
    )
    return lake.table(
        "live/bronze",
        schema,
        partial(newest_per_key, keys=["id"], recency=PAGE_RECENCY),
    )


def get_live_silver_table(lake: Lake) -> Table:
    schema = build_schema(schemas.SILVER, delivery_id=LONG, fetched_at=TIMESTAMP)
    return lake.table(
        "live/silver",
        schema,
        partial(newest_per_key, keys=["job_id"], recency=DELIVERY_RECENCY),
    )


def ingest_pages(lake: Lake, pages: DataFrame, **trigger: Any) -> StreamingQuery:
    """Upsert postings from a stream of raw pages into ``live/bronze``.

    Unparseable pages are quarantined in ``rejected/pages`` and postings with a null id in ``rejected/postings``.
    """
    bronze = get_live_bronze_table(lake)
    rejected_pages = lake.table("rejected/pages")
    rejected_postings = lake.table("rejected/postings")

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        decoded_df = checkpoint(decode_pages(batch_df))
        postings_df = filter_posting_rows(decoded_df)
        latest_df = newest_per_key(drop_null_ids(postings_df), ["id"], PAGE_RECENCY)
        unreadable_ids_df = decoded_df.where("NOT readable").select("file_id")
        run_concurrently(
            lake.spark,
            [
                lambda: bronze.append(
                    latest_df.select(*bronze.schema.names), commit_id
                ),
                lambda: rejected_pages.append(
                    lookup_join(batch_df, unreadable_ids_df, ["file_id"], "left_semi"),
                    commit_id,
                ),
                lambda: rejected_postings.append(
                    postings_df.where(F.col("id").isNull()), commit_id
                ),
            ],
        )

    return for_each_batch(
        lake,
        "ingest_pages",
        pages,
        process_batch,
        [bronze, rejected_pages, rejected_postings],
        trigger,
    )


def upsert_deliveries(lake: Lake, feed: DataFrame, **trigger: Any) -> StreamingQuery:
    """Keep ``live_silver`` current from the feed. Deliveries without an id are set aside in ``rejected/deliveries``."""
    silver = get_live_silver_table(lake)
    rejected_deliveries = lake.table("rejected/deliveries", schemas.DELIVERY)

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        latest_df = clean_postings(
            get_latest_deliveries(drop_null_ids(batch_df)), keep=DELIVERY_RECENCY
        )
        run_concurrently(
            lake.spark,
            [
                lambda: silver.append(
                    latest_df.select(*silver.schema.names), commit_id
                ),
                lambda: rejected_deliveries.append(
                    batch_df.where(F.col("id").isNull()), commit_id
                ),
            ],
        )

    deliveries_df = feed.select(*schemas.DELIVERY.names)
    return for_each_batch(
        lake,
        "upsert_deliveries",
        deliveries_df,
        process_batch,
        [silver, rejected_deliveries],
        trigger,
    )
