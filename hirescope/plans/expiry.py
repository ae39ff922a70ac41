"""Archive expired postings from silver so that reports cover only current jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import defaults, schemas
from hirescope.functions.times import utc_midnight
from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.sources.lake import Lake
from hirescope.sources.table import Table


def get_archive_table(lake: Lake) -> Table:
    return lake.table("silver_archive", schemas.SILVER)


def expire_postings(lake: Lake, cutoff_date: date = defaults.EXPIRY_CUTOFF) -> None:
    """Move all rows of postings last seen before ``cutoff_date`` (UTC) from silver to the archive table.

    The archive is written first, with an idempotency key derived from the source silver version. An interrupted run
    therefore loses no data, and a retry before the next load archives no duplicates. Publish gold afterwards.
    """
    idempotency_key = f"expiry/{lake.silver.version}/{cutoff_date}"
    current, expired = split_by_age(lake.silver.read(), cutoff_date)
    if not expired.isEmpty():
        get_archive_table(lake).append(expired, idempotency_key)
        lake.silver.overwrite(current, idempotency_key)


def split_by_age(silver: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(current, expired)``; a posting expires if its latest timestamp precedes ``cutoff_date`` (UTC).

    A row's timestamp is ``discovered_at``, falling back to ``date_posted``. Rows with the same id form one posting,
    rows with a null id are evaluated individually, and postings with no timestamp never expire.
    """
    event_time = F.coalesce("discovered_at", "date_posted")
    cutoff = utc_midnight(cutoff_date)
    expiry_by_id = (
        silver.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg((F.max(event_time) < cutoff).alias("is_old"))
    )
    flagged = lookup_join(
        silver,
        Lookup.of(expiry_by_id.where("is_old")),
        ["job_id"],
        "left",
        null_safe=False,
    )
    is_expired = (
        F.col("is_old") | (F.col("job_id").isNull() & (event_time < cutoff))
    ).eqNullSafe(True)
    return flagged.where(~is_expired).drop("is_old"), flagged.where(is_expired).drop(
        "is_old"
    )
