"""Cleaning of raw bronze rows into flat, typed silver rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions.numbers import parse_decimal
from hirescope.functions.skills import join_slugs
from hirescope.functions.times import parse_time
from hirescope.scale.ranking import newest_per_key

# Silver column -> (bronze source column, parser).
_CONVERSIONS = {
    "date_posted": ("date_posted", parse_time),
    "discovered_at": ("discovered_at", parse_time),
    "min_salary_usd": ("min_annual_salary_usd", parse_decimal),
    "max_salary_usd": ("max_annual_salary_usd", parse_decimal),
}


def clean_postings(bronze: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Convert rows to the silver schema and append the ``keep`` columns. Unparseable values become null."""
    derived = {
        "job_id": F.col("id"),
        "employment_status": F.get("employment_statuses", 0),
        "technologies": join_slugs(),
        "source": F.get("sources", 0)["provider"],
        **{
            name: parse(source_column)
            for name, (source_column, parse) in _CONVERSIONS.items()
        },
    }
    columns = (
        derived[name].alias(name) if name in derived else name
        for name in schemas.SILVER.names
    )
    return bronze.select(*columns, *keep)


def to_silver(bronze: DataFrame) -> DataFrame:
    """Clean and deduplicate by id, keeping the last discovered row. Ties are broken by content for determinism."""
    return newest_per_key(clean_postings(bronze), ["job_id"], ["discovered_at"])


def conversion_failures(bronze: DataFrame) -> DataFrame:
    """Return the non-null raw salary and timestamp values that fail to parse, with their row counts."""
    failures = [
        F.struct(
            F.lit(source_column).alias("column_name"),
            F.when(parse(source_column).isNull(), F.col(source_column)).alias(
                "raw_value"
            ),
        )
        for source_column, parse in _CONVERSIONS.values()
    ]
    return (
        bronze.select(F.inline(F.array(*failures)))
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
