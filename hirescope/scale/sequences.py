"""Row positions, lag/lead values and exact quantiles for groups that may be too large for one task.

A window function sorts each group in a single task. This module instead range-partitions the rows into evenly sized
*slices*, so a large group spans many of them. Windows run within each slice, and results for groups that cross slice
boundaries are corrected using one summary row per *segment* (the part of a group within one slice).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.scale.lookup import equi_join
from hirescope.session import checkpoint

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and add a slice ID. Checkpointed because each query plan resamples the range bounds."""
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_group_positions(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    weight: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add each row's position within its group to the output of ``assign_range_slices`` (or any subset of it).

    ``order_by`` must be unique within a group. Adds ``preceding`` and ``group_total``: the sum of ``weight``
    (1 per row by default) over the earlier rows and over the whole group. If ``carry`` is given, also adds
    ``previous`` and ``next``: structs of those columns from the adjacent rows, null at the ends of the group.
    """
    segment_keys = [SLICE_COLUMN, *keys]
    row_weight = F.col(weight) if weight else F.lit(1)
    carry_struct = F.struct(*(carry or order_by))
    sort_key = F.struct(*order_by)

    segments_df = sliced_df.groupBy(*segment_keys).agg(
        F.sum(row_weight).alias("_weight"),
        F.min_by(carry_struct, sort_key).alias("_first"),
        F.max_by(carry_struct, sort_key).alias("_last"),
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    boundaries_df = segments_df.select(
        *segment_keys,
        F.sum("_weight")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
        F.sum("_weight").over(Window.partitionBy(*keys)).alias("_total"),
        F.count("*").over(Window.partitionBy(*keys)).alias("_pieces"),
        F.lag("_last").over(group_window).alias("_previous"),
        F.lead("_first").over(group_window).alias("_next"),
    ).where("_pieces > 1")

    segment_window = Window.partitionBy(*segment_keys).orderBy(*order_by)
    running_total = F.sum(row_weight).over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(row_weight).over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    new_cols = {
        "preceding": F.coalesce("_before", F.lit(0)) + running_total - row_weight,
        "group_total": F.coalesce("_total", total),
    }
    if carry:
        new_cols["previous"] = F.coalesce(
            F.lag(carry_struct).over(segment_window), "_previous"
        )
        new_cols["next"] = F.coalesce(
            F.lead(carry_struct).over(segment_window), "_next"
        )
    # Only a slice's first and last group can cross a boundary, so at most two rows per slice are broadcast.
    joined_df = equi_join(sliced_df, F.broadcast(boundaries_df), segment_keys, "left")
    return joined_df.withColumns(new_cols).drop(
        "_before", "_total", "_pieces", "_previous", "_next"
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count``, ``value_mean`` and one column per named quantile for each group, ignoring nulls.

    For n sorted values, quantile q is the value at zero-based position q(n - 1), with linear interpolation.
    """
    counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cdf_df = with_group_positions(
        assign_range_slices(counts_df, keys, [value_col]),
        keys,
        [value_col],
        weight="_copies",
    )

    bound_cols, quantile_cols = [], []
    for name, quantile in quantiles.items():
        position = (F.col("group_total") - 1) * quantile
        for side, index in (("low", F.floor(position)), ("high", F.ceil(position))):
            contains_index = (F.col("preceding") <= index) & (
                index < F.col("preceding") + F.col("_copies")
            )
            bound_cols.append(
                F.max(F.when(contains_index, F.col(value_col))).alias(f"_{name}_{side}")
            )
        low = F.col(f"_{name}_low")
        high = F.col(f"_{name}_high")
        fraction = position - F.floor(position)
        quantile_cols.append(
            F.when(low == high, low)
            .otherwise((1 - fraction) * low + fraction * high)
            .alias(name)
        )

    mean = F.sum(F.col(value_col) * F.col("_copies")) / F.col("group_total")
    bounds_df = cdf_df.groupBy(*keys, "group_total").agg(
        mean.alias("value_mean"), *bound_cols
    )
    return bounds_df.select(
        *keys, F.col("group_total").alias("value_count"), "value_mean", *quantile_cols
    )
