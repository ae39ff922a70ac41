"""Incremental loads whose cost scales with the size of the change rather than the size of the table."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import tokens
from hirescope.functions.times import parse_time
from hirescope.operators import cleaning, gold
from hirescope.operators.merge import net_counts
from hirescope.plans.merges import upsert_into
from hirescope.scale.lookup import Lookup, lookup_join
from hirescope.session import run_concurrently
from hirescope.sources.lake import Lake

log = logging.getLogger(__name__)


def load_new_discoveries(lake: Lake) -> DataFrame:
    """Upsert bronze rows discovered after silver's high watermark into silver; return them with their ``merge_action``.

    Rows without an id or a parseable discovery time can never be loaded, and are counted by reason in
    ``reports/skipped_discoveries``. The merge itself advances the watermark, so a rerun applies no changes.
    """
    bronze = lake.bronze.read()
    silver = lake.silver.read()
    watermark = silver.agg(F.unix_micros(F.max("discovered_at"))).first()[0]
    batch = Lookup.of(
        cleaning.to_silver(
            bronze.where(F.col("id").isNotNull() & _discovered_after(watermark))
        )
    )

    skipped_report = lake.report("skipped_discoveries")
    actions = [lambda: skipped_report.overwrite(_count_unloadable_rows(bronze))]
    if batch.row_count:
        actions.append(lambda: upsert_into(lake.silver, batch, ["job_id"]))
    run_concurrently(lake.spark, actions)
    log.info(
        "applied %d postings to silver; skipped rows are counted in %s",
        batch.row_count,
        skipped_report.path,
    )

    existing_ids = lookup_join(
        silver.select("job_id"), batch.select("job_id"), ["job_id"], "left_semi"
    ).distinct()
    upserted = batch.frame.join(
        existing_ids.withColumn("merge_action", F.lit("update")), "job_id", "left"
    )
    return upserted.fillna("insert", "merge_action")


def _count_unloadable_rows(bronze: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("id").isNull(), "missing_id")
        .when(F.col("discovered_at").isNull(), "missing_discovery_time")
        .when(parse_time("discovered_at").isNull(), "unreadable_discovery_time")
    )
    return (
        bronze.groupBy(reason.alias("reason")).agg(F.count("*").alias("rows")).dropna()
    )


def _discovered_after(watermark: int | None) -> Column:
    """Build a predicate for bronze rows with a parseable discovery time after ``watermark`` (epoch microseconds)."""
    raw_time = F.col("discovered_at")
    discovered_micros = F.unix_micros(parse_time("discovered_at"))
    if watermark is None:
        return discovered_micros.isNotNull()
    # ISO timestamps sort lexicographically, and a UTC offset shifts them by less than a day. Unlike the filter on the
    # parsed time, this looser predicate is pushed down to the scan, which skips old row groups using their statistics.
    earliest_day = (
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=watermark, days=-1)
    ).date()
    return ((raw_time >= earliest_day.isoformat()) | raw_time.startswith(" ")) & (
        discovered_micros > watermark
    )


def refresh_skill_demand(lake: Lake, changes: DataFrame, batch_id: str) -> DataFrame:
    """Upsert ``changes`` (one row per non-null id) into silver and incrementally update ``gold/skill_demand``.

    Returns each technology's ``previous_count`` and new ``job_count``. The demand table is built from silver if
    it does not exist yet. After a failure, retry with the same ``batch_id`` before applying another batch.
    """
    silver = lake.silver.read()
    demand = lake.gold("skill_demand")
    idempotency_key = f"refresh/{batch_id}"
    if not demand.exists():
        demand.overwrite(gold.skill_demand(silver, ordered=False))
    previous_demand = demand.read().withColumnRenamed("job_count", "previous_count")

    batch = Lookup.of(changes)
    # The deltas are computed from the rows that the upsert replaces, so write the demand table first.
    demand.overwrite(
        net_counts(
            demand.read().unionByName(_compute_demand_deltas(silver, batch)),
            ["technology"],
        ),
        idempotency_key,
    )
    upsert_into(lake.silver, batch, ["job_id"], idempotency_key)
    return previous_demand.join(demand.read(), "technology", "full").fillna(0)


def _compute_demand_deltas(silver: DataFrame, batch: Lookup) -> DataFrame:
    """Compute the net change in mentions per technology. Every silver row of a duplicated id is replaced and counted."""
    incoming = batch.select("job_id", "technologies").renamed(technologies="new")
    matched = lookup_join(
        silver.select("job_id", F.col("technologies").alias("old")),
        incoming,
        ["job_id"],
    )
    updates = matched.groupBy("job_id", "old", "new").agg(F.count("*").alias("rows"))
    inserts = incoming.frame.join(
        updates.select("job_id").distinct(), "job_id", "left_anti"
    ).withColumn("rows", F.lit(1))

    technologies_by_sign = F.create_map(F.lit(-1), "old", F.lit(1), "new")
    signed_changes = updates.unionByName(inserts, allowMissingColumns=True).select(
        "rows", F.explode(technologies_by_sign).alias("sign", "listed")
    )
    mentions = signed_changes.withColumn(
        "technology", F.explode(tokens("listed"))
    ).where("technology <> ''")
    return mentions.groupBy("technology").agg(
        F.sum(F.col("sign") * F.col("rows")).alias("job_count")
    )
