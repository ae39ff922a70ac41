"""DataFrame operations for merging a source batch into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.scale.lookup import Lookup, equi_join, bloom_filter_join


def upsert(
    target: DataFrame,
    source: DataFrame | Lookup,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    recency: Sequence[str] = (),
) -> DataFrame:
    """Return ``target`` after upserting ``source``, which must have one row per key.

    Matched target rows are overwritten with all source values, including nulls, and unmatched source rows are
    inserted. Nothing is deleted, so duplicate keys in the target remain. A null key is reinserted on every merge
    unless ``null_safe`` is set. With ``recency``, a row is updated only if the source is greater in those columns.
    """
    source = Lookup.of(source).select(*target.columns)
    source_row = F.col("_incoming")
    should_update = source_row.isNotNull()
    if recency:
        should_update &= F.struct(
            *(source_row[name].alias(name) for name in recency)
        ) > F.struct(*recency)
    merged_row = (
        F.when(should_update, source_row)
        .otherwise(F.struct(*target.columns))
        .alias("_row")
    )

    joined = bloom_filter_join(
        target, source.packed(keys, "_incoming"), keys, "left", null_safe=null_safe
    )
    return (
        joined.select(merged_row)
        .select("_row.*")
        .unionByName(find_new_rows(target, source, keys, null_safe=null_safe))
    )


def find_changed_rows(
    target: DataFrame, source: Lookup, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the target rows whose values ``upsert`` would change."""
    packed_source = source.select(*target.columns).packed(keys, "_incoming")
    matched = bloom_filter_join(target, packed_source, keys, null_safe=null_safe)
    return matched.where(F.struct(*target.columns) != F.col("_incoming")).drop(
        "_incoming"
    )


def find_new_rows(
    target: DataFrame, source: Lookup, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the source rows that ``upsert`` would insert. Only the keys of ``target`` are read, and few are shuffled."""
    existing_keys = bloom_filter_join(
        target.select(*keys),
        source.select(*keys),
        keys,
        "left_semi",
        null_safe=null_safe,
    )
    return equi_join(
        source.frame.select(*target.columns),
        existing_keys.distinct(),
        keys,
        "left_anti",
        null_safe=null_safe,
    )


def preview_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Dry-run ``upsert``, reporting each source key's action (insert, update or unchanged) and changed columns."""
    source = Lookup.of(source.select(*target.columns))
    value_columns = [name for name in target.columns if name not in keys]
    matched = bloom_filter_join(
        target, source.packed(keys, "_incoming"), keys, null_safe=False
    )
    change_exprs = [
        F.when(F.bool_or(~F.col(name).eqNullSafe(F.col("_incoming")[name])), name)
        for name in value_columns
    ]
    diffs = matched.groupBy(*keys).agg(
        F.count("*").alias("stored_rows"), F.array(*change_exprs).alias("changed")
    )

    changed_columns = F.array_compact(F.coalesce("changed", F.array()))
    action = F.when(F.col("stored_rows").isNull(), "insert").when(
        F.size(changed_columns) > 0, "update"
    )
    return (
        source.frame.select(*keys)
        .join(diffs, list(keys), "left")
        .select(
            *keys,
            action.otherwise("unchanged").alias("merge_action"),
            F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
            changed_columns.alias("changed_columns"),
        )
    )


def net_counts(signed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed counts by ``keys``, dropping keys whose counts all net to zero."""
    count_columns = [name for name in signed.columns if name not in keys]
    totals = signed.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return totals.where(" OR ".join(f"`{name}` <> 0" for name in count_columns))
