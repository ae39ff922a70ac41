"""Table-wide row counts and running totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery, which keeps the plan lazy and avoids a join."""
    return df.agg(F.count("*")).scalar()


def with_running_total(
    daily_df: DataFrame, date_col: str, value_col: str, output_col: str, start: Column
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` plus ``start``. The unpartitioned window holds only one row per day."""
    cumulative_df = daily_df.withColumn(
        output_col, F.sum(value_col).over(Window.orderBy(date_col))
    )
    return cumulative_df.withColumn(output_col, start + F.col(output_col))
