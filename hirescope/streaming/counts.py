"""Streaming counts. Each micro-batch appends only signed deltas, which are summed on read."""

from collections.abc import Iterator
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hirescope.functions.skills import join_slugs, skills
from hirescope.functions.times import utc_date
from hirescope.operators.cleaning import clean_postings
from hirescope.operators.feed import drop_null_ids
from hirescope.operators.merge import net_counts
from hirescope.operators.quality import CLEANED_ROW_RULES, with_status
from hirescope.schemas import (
    DATE,
    DELIVERY_RECENCY,
    TIMESTAMP,
    LONG,
    TEXT,
    build_schema,
)
from hirescope.sources.lake import Lake
from hirescope.sources.table import Table
from hirescope.streaming.batches import append_batches, deduplicate_stream

_WINDOW_KEYS = ["window_start", "country"]
_QUALITY_KEYS = ["fetch_date", "check_name"]


def get_live_skill_demand_table(lake: Lake) -> Table:
    return lake.table(
        "live/skill_demand",
        build_schema(skill=TEXT, job_count=LONG),
        partial(net_counts, keys=["skill"]),
    )


def get_live_country_windows_table(lake: Lake) -> Table:
    count_fields = dict.fromkeys(
        ("deliveries", "job_count", "remote_jobs", "hybrid_jobs"), LONG
    )
    schema = build_schema(window_start=TIMESTAMP, country=TEXT, **count_fields)
    return lake.table(
        "live/country_windows", schema, partial(net_counts, keys=_WINDOW_KEYS)
    )


def get_live_quality_table(lake: Lake) -> Table:
    def aggregate_with_status(deltas_df: DataFrame) -> DataFrame:
        return with_status(
            net_counts(deltas_df.drop("status"), _QUALITY_KEYS), CLEANED_ROW_RULES
        )

    schema = build_schema(
        fetch_date=DATE, check_name=TEXT, deliveries=LONG, violations=LONG, status=TEXT
    )
    return lake.table("live/quality", schema, aggregate_with_status)


def track_skill_demand(lake: Lake, feed: DataFrame, **trigger: Any) -> StreamingQuery:
    """Maintain ``live/skill_demand``: the number of postings whose latest delivery lists each skill.

    The state store holds each posting's latest skills, so a micro-batch processes only the postings it contains.
    """

    def deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Deduplicate before the shuffle to limit skew: a hot ID sends one row per chunk instead of every delivery.
        for chunk in chunks:
            yield chunk.sort_values(["micros", "delivery_id"]).drop_duplicates(
                "id", keep="last"
            )

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_cols = ("micros", "delivery_id", "listed")
        latest = max(
            row
            for chunk in chunks
            for row in zip(*(chunk[name].tolist() for name in state_cols))
        )
        if not state.exists or latest[:2] > state.get[:2]:
            previous_skills = state.get[2] if state.exists else ""
            state.update(latest)
            yield pd.DataFrame(
                [(previous_skills, latest[2])], columns=["withdrawn", "added"]
            )

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        signed_df = batch_df.select(
            F.explode(F.create_map(F.lit(-1), "withdrawn", F.lit(1), "added"))
        )
        skill_deltas_df = signed_df.withColumn("skill", F.explode(skills("value")))
        return skill_deltas_df.groupBy("skill").agg(F.sum("key").alias("job_count"))

    skills_df = drop_null_ids(feed).select(
        "id",
        F.unix_micros("fetched_at").alias("micros"),
        "delivery_id",
        join_slugs().alias("listed"),
    )
    updates_df = (
        skills_df.mapInPandas(deduplicate_chunks, skills_df.schema)
        .groupBy("id")
        .applyInPandasWithState(
            update_state,
            "withdrawn string, added string",
            skills_df.drop("id").schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return append_batches(
        lake,
        "track_skill_demand",
        updates_df,
        get_live_skill_demand_table(lake),
        trigger,
        compute_deltas,
    )


def track_country_windows(
    lake: Lake,
    feed: DataFrame,
    length: str = "24 hours",
    every: str = "6 hours",
    **trigger: Any
) -> StreamingQuery:
    """Maintain ``live/country_windows``: delivery and distinct posting counts per country and sliding window.

    Distinct counts are not additive, so each micro-batch counts only first occurrences within a window. The state has
    one key per delivery and one per (window, country, posting), recording the micro-batch that first set each flag.
    """
    window_start = F.window("fetched_at", length, every)["start"].alias("window_start")
    batch_ts = F.col("batch")
    flags = {
        "deliveries": F.col("id").isNull(),
        "job_count": F.col("id").isNotNull(),
        "remote_jobs": F.col("remote"),
        "hybrid_jobs": F.col("hybrid"),
    }
    deliveries_df = feed.select("country", *DELIVERY_RECENCY)
    postings_df = drop_null_ids(feed).select(
        "country", window_start, "id", "remote", "hybrid"
    )

    def is_first_seen(condition: Column) -> Column:
        return F.min(F.when(condition, batch_ts)) == F.max(batch_ts)

    first_seen_df = (
        deliveries_df.unionByName(postings_df, allowMissingColumns=True)
        .withColumn("batch", F.current_timestamp())
        .groupBy(*_WINDOW_KEYS, "id", *DELIVERY_RECENCY)
        .agg(
            *(is_first_seen(condition).alias(name) for name, condition in flags.items())
        )
    )

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        # Posting rows are already windowed: use window_start as their event time, then drop the overlapping windows.
        events_df = batch_df.withColumn(
            "fetched_at", F.coalesce("fetched_at", "window_start")
        ).drop("window_start")
        windowed_df = events_df.select("*", window_start).where(
            "deliveries OR (id IS NOT NULL AND window_start = fetched_at)"
        )
        count_cols = (
            F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name) for name in flags
        )
        return net_counts(windowed_df.select(*_WINDOW_KEYS, *count_cols), _WINDOW_KEYS)

    return append_batches(
        lake,
        "track_country_windows",
        first_seen_df,
        get_live_country_windows_table(lake),
        trigger,
        compute_deltas,
    )


def monitor_quality(lake: Lake, feed: DataFrame, **trigger: Any) -> StreamingQuery:
    """Maintain ``live/quality``: the delivery count, violation count and status per quality check and UTC date."""
    violation_flags = (rule.broken().alias(rule.name) for rule in CLEANED_ROW_RULES)
    checked_df = clean_postings(feed, keep=DELIVERY_RECENCY).select(
        *DELIVERY_RECENCY, *violation_flags
    )

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        dated_df = batch_df.withColumn("fetch_date", utc_date("fetched_at"))
        results_df = dated_df.unpivot(
            "fetch_date",
            [rule.name for rule in CLEANED_ROW_RULES],
            "check_name",
            "broken",
        )
        agg_exprs = F.count("*").alias("deliveries"), F.count_if("broken").alias(
            "violations"
        )
        return with_status(
            results_df.groupBy(*_QUALITY_KEYS).agg(*agg_exprs), CLEANED_ROW_RULES
        )

    deduped_df = deduplicate_stream(checked_df, checked_df.columns)
    return append_batches(
        lake,
        "monitor_quality",
        deduped_df,
        get_live_quality_table(lake),
        trigger,
        compute_deltas,
    )
