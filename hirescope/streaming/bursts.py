"""Incremental sessionization of each company's deliveries into hiring bursts.

A session window would require a watermark, which drops late rows, and cannot count distinct postings. Instead, time is
bucketed into *slots* of length ``max_gap``, so a company's deliveries in one slot always belong to the same burst. Each
micro-batch retracts the stored bursts affected by its deliveries and appends the merged bursts, leaving all others
unchanged. A merged burst reuses the posting count of its largest segment, so only the other segments are counted.
"""

from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.functions.times import to_micros, period_index
from hirescope.operators.merge import net_counts
from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.schemas import TIMESTAMP, LONG, TEXT, build_schema
from hirescope.sources.lake import Lake
from hirescope.sources.table import Table
from hirescope.streaming.batches import deduplicate_stream, for_each_batch

_BURST_KEYS = ["company", "burst_start", "burst_end"]
_SLOT_POSTINGS_SCHEMA = build_schema(company=TEXT, slot=LONG, id=TEXT)
_JOB_KEYS = ["company", "burst_start", "id"]


def get_live_bursts_table(lake: Lake) -> Table:
    schema = build_schema(
        company=TEXT,
        burst_start=TIMESTAMP,
        burst_end=TIMESTAMP,
        deliveries=LONG,
        job_count=LONG,
    )
    return lake.table(
        "live/hiring_bursts", schema, partial(net_counts, keys=_BURST_KEYS)
    )


def track_hiring_bursts(
    lake: Lake, feed: DataFrame, max_gap: timedelta = timedelta(hours=6), **trigger: Any
) -> StreamingQuery:
    """Maintain ``live/hiring_bursts``: per-company sessions of consecutive deliveries at most ``max_gap`` apart.

    A late delivery that bridges the gap between two bursts merges them. ``max_gap`` must not change across restarts.
    """
    bursts = get_live_bursts_table(lake)
    slot_postings = lake.table(
        "live/company_sightings", _SLOT_POSTINGS_SCHEMA, lambda df: df.distinct()
    )

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        incoming = Lookup.of(
            batch_df.select(
                "company",
                period_index("fetched_at", max_gap).alias("slot"),
                "id",
                "fetched_at",
            )
        )
        # The deltas depend on the pre-batch state of both tables, so commit them before updating slot_postings.
        if not bursts.has(write_id):
            bursts.append(
                _compute_burst_deltas(
                    bursts.entries(), slot_postings.entries(), incoming, max_gap
                ),
                write_id,
            )
        slot_postings.append(
            incoming.frame.drop("fetched_at").dropna().distinct(), write_id
        )

    deliveries_df = feed.where(F.col("company").isNotNull()).select(
        "delivery_id", "company", "id", "fetched_at"
    )
    deduped_df = deduplicate_stream(deliveries_df, deliveries_df.columns)
    return for_each_batch(
        lake,
        "track_hiring_bursts",
        deduped_df,
        write_batch,
        [bursts, slot_postings],
        trigger,
    )


def _compute_burst_deltas(
    changelog_df: DataFrame,
    slot_postings_df: DataFrame,
    incoming: Lookup,
    max_gap: timedelta,
) -> DataFrame:
    """Return signed deltas for the burst table: retractions of the affected bursts, plus their replacements."""
    segments = Lookup.of(
        _assign_merged_bursts(
            _find_affected_bursts(changelog_df, incoming, max_gap),
            incoming.frame,
            max_gap,
        )
    )
    added_jobs_df = _count_added_jobs(
        segments, slot_postings_df, incoming.frame, max_gap
    )
    merged_df = segments.frame.groupBy("company", "burst_start").agg(
        F.max("last").alias("burst_end"),
        F.sum("deliveries").alias("deliveries"),
        F.max("job_count").alias("job_count"),
    )
    counts_df = merged_df.join(
        added_jobs_df, ["company", "burst_start"], "left"
    ).fillna(0)
    stored_df = segments.frame.where("job_count IS NOT NULL")
    retractions_df = stored_df.selectExpr(
        "company", "first", "last", "-deliveries", "-job_count"
    )
    return (
        counts_df.withColumn("job_count", F.col("job_count") + F.col("added"))
        .drop("added")
        .union(retractions_df)
    )


def _explode_slots(
    start_col: str, end_col: str, max_gap: timedelta, margin: int = 0
) -> Column:
    return F.explode(
        F.sequence(
            period_index(start_col, max_gap) - margin,
            period_index(end_col, max_gap) + margin,
        )
    )


def _find_affected_bursts(
    changelog_df: DataFrame, incoming: Lookup, max_gap: timedelta
) -> DataFrame:
    """Return the stored bursts in or adjacent to a slot with new deliveries, filtering deltas before summing them."""
    cutoff = incoming.frame.agg(
        F.timestamp_micros(F.min(F.unix_micros("fetched_at")) - to_micros(max_gap))
    ).scalar()
    recent_df = changelog_df.where(F.col("burst_end") >= cutoff)
    exploded_df = recent_df.withColumn(
        "slot", _explode_slots("burst_start", "burst_end", max_gap, margin=1)
    )
    affected_df = lookup_join(
        exploded_df,
        incoming.select("company", "slot"),
        ["company", "slot"],
        "left_semi",
        null_safe=False,
    )
    return net_counts(affected_df, [*_BURST_KEYS, "slot"]).drop("slot").distinct()


def _assign_merged_bursts(
    affected_df: DataFrame, incoming_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Label each segment (an affected burst or one slot's new deliveries) with its merged burst's ``burst_start``.

    Only stored bursts have a ``job_count``; the one with the highest count in each merged burst is flagged ``is_core``.
    A company has at most two segments per time slot.
    """
    agg_exprs = (
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
        F.count("*").alias("deliveries"),
    )
    new_segments_df = (
        incoming_df.groupBy("company", "slot").agg(*agg_exprs).drop("slot")
    )
    stored_df = affected_df.withColumnsRenamed(
        {"burst_start": "first", "burst_end": "last"}
    )

    time_window = Window.partitionBy("company").orderBy("first", "last")
    prev_end = F.max("last").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = prev_end.isNull() | (
        F.unix_micros("first") - F.unix_micros(prev_end) > to_micros(max_gap)
    )
    size_window = Window.partitionBy("company", "burst_start").orderBy(
        F.desc("job_count"), "first"
    )
    return (
        stored_df.unionByName(new_segments_df, allowMissingColumns=True)
        .withColumn("burst_start", F.when(is_burst_start, F.col("first")))
        .withColumn("burst_start", F.max("burst_start").over(time_window))
        .withColumn(
            "is_core",
            F.col("job_count").isNotNull() & (F.row_number().over(size_window) == 1),
        )
    )


def _count_added_jobs(
    segments: Lookup,
    slot_postings_df: DataFrame,
    incoming_df: DataFrame,
    max_gap: timedelta,
) -> DataFrame:
    """Count, per merged burst, the distinct postings not already counted by its core segment, as ``added``."""
    exploded_df = segments.frame.withColumn(
        "slot", _explode_slots("first", "last", max_gap)
    )
    slots = Lookup.of(
        exploded_df.groupBy("company", "slot", "burst_start").agg(
            F.bool_or("is_core").alias("is_core")
        )
    )
    # This predicate is pushed down to the scan, which then skips data from older micro-batches.
    slot_postings_df = slot_postings_df.where(
        F.col("slot") >= slots.frame.agg(F.min("slot")).scalar()
    )

    def join_slots(df: DataFrame, condition: str) -> DataFrame:
        return lookup_join(
            df, slots.where(condition), ["company", "slot"], null_safe=False
        ).select(*_JOB_KEYS)

    candidates = Lookup.of(
        join_slots(incoming_df, "true")
        .dropna()
        .union(join_slots(slot_postings_df, "NOT is_core"))
        .distinct()
    )
    counted_df = lookup_join(
        join_slots(slot_postings_df, "is_core"),
        candidates,
        _JOB_KEYS,
        "left_semi",
        null_safe=False,
    )
    uncounted_df = candidates.frame.join(counted_df.distinct(), _JOB_KEYS, "left_anti")
    return uncounted_df.groupBy("company", "burst_start").agg(
        F.count("*").alias("added")
    )
