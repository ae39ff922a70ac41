"""Deduplication and top-N per group, with rows pruned before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], recency: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``recency`` values.

    Ties are broken by the remaining columns in schema order. Nulls sort lowest and null keys form their own group,
    so the result does not depend on input order. Partial aggregation means each task shuffles one row per key.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*keys, *recency)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*recency, *tiebreak_cols)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*rows.columns)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group sorted by ``order_by``, with a 1-based ``rank`` column.

    Spark applies the limit within each task before the shuffle (a partial ``WindowGroupLimit``).
    """
    ranked_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col("rank") <= limit)
