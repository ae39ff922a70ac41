"""Exactly-once alerts for new postings and for postings that match a skill profile."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirescope.functions.skills import join_slugs, skills
from hirescope.operators.feed import drop_null_ids
from hirescope.operators.profiles import find_matching_profiles, build_profile_index
from hirescope.schemas import TIMESTAMP, INT, LONG, TEXT, build_schema
from hirescope.sources.lake import Lake
from hirescope.sources.table import Table
from hirescope.streaming.batches import append_batches, deduplicate_stream


def get_announcements_table(lake: Lake) -> Table:
    schema = build_schema(
        id=TEXT,
        delivery_id=LONG,
        fetched_at=TIMESTAMP,
        job_title=TEXT,
        company=TEXT,
        url=TEXT,
    )
    return lake.table("live/announcements", schema)


def get_profile_alerts_table(lake: Lake) -> Table:
    return lake.table(
        "live/profile_alerts",
        build_schema(profile_id=LONG, id=TEXT, delivery_id=LONG, match_count=INT),
    )


def announce_postings(lake: Lake, feed: DataFrame, **trigger: Any) -> StreamingQuery:
    """Append each posting to ``live/announcements`` the first time it appears in the feed."""
    table = get_announcements_table(lake)
    new_postings_df = deduplicate_stream(
        drop_null_ids(feed).select(*table.schema.names), ["id"]
    )
    return append_batches(lake, "announce_postings", new_postings_df, table, trigger)


def alert_profiles(
    lake: Lake,
    feed: DataFrame,
    profiles: DataFrame,
    min_skills: int = 3,
    min_percent: float = 60,
    **trigger: Any
) -> StreamingQuery:
    """Append a row to ``live/profile_alerts`` the first time a delivery of a posting matches each profile."""
    table = get_profile_alerts_table(lake)
    posting_skills_df = drop_null_ids(feed).select(
        "id", "delivery_id", skills(join_slugs()).alias("skills")
    )
    matches_df = find_matching_profiles(
        posting_skills_df, build_profile_index(profiles), min_skills, min_percent
    )
    new_matches_df = deduplicate_stream(
        matches_df.select(*table.schema.names), ["profile_id", "id"]
    )
    return append_batches(lake, "alert_profiles", new_matches_df, table, trigger)
