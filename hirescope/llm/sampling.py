"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 2**40


def sampling_key(text: Column | str) -> Column:
    """Hash the text to a value in [0, 1), so that duplicate texts are sampled together."""
    return F.pmod(F.xxhash64(text), F.lit(_HASH_RANGE)) / _HASH_RANGE


def sample_within_budget(
    df: DataFrame, group_column: str, max_rows: int, cost: Column, max_cost: int
) -> DataFrame:
    """Take rows from each group in ascending ``draw`` order until ``max_rows`` or ``max_cost`` is reached.

    Each group is sorted in a single task, so downsample ``df`` to roughly the target size first. The first row of
    a group is kept even if its cost exceeds ``max_cost``.
    """
    preceding_rows = (
        Window.partitionBy(group_column)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_budget = (F.count("*").over(preceding_rows) < max_rows) & (
        F.coalesce(F.sum(cost).over(preceding_rows), F.lit(0)) < max_cost
    )
    return df.withColumn("has_room", within_budget).where("has_room").drop("has_room")
