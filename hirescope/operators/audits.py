"""Data quality checks for stored tables: key integrity, row counts and reconciliation between layers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import join_slugs
from hirescope.scale.lookup import Lookup, lookup_join

_MICROSECOND_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def union_with_label(label_column: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``frames`` that share a schema, prepending a ``label_column`` with the name of each row's source."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias(label_column), "*")
            for name, df in frames.items()
        ),
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        "table_name",
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
    )


def audit_keys(
    df: DataFrame, key: str, required: Sequence[str] = ("job_title", "company")
) -> DataFrame:
    """Return one row with counts of rows, distinct keys, duplicates and rows missing a required value.

    Null counts as one distinct key, and the key column is always required.
    """
    is_incomplete = reduce(or_, (F.col(name).isNull() for name in (key, *required)))
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("copies"), F.count_if(is_incomplete).alias("incomplete")
    )
    total_rows = F.coalesce(F.sum("copies"), F.lit(0))
    return key_counts.agg(
        total_rows.alias("total_rows"),
        F.count("*").alias("unique_ids"),
        (total_rows - F.count("*")).alias("duplicates"),
        F.count_if(F.col("copies") > 1).alias("repeated_ids"),
        F.coalesce(F.sum("incomplete"), F.lit(0)).alias("required_violations"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("copies"))), F.lit(0)).alias(
            "missing_ids"
        ),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its total and distinct row counts; one distinct row means exact duplicates.

    Rows are compared by SHA-256, so only 32 bytes per row are shuffled instead of full descriptions. If the
    duplicate keys are few enough to broadcast, only their rows are hashed.
    """
    duplicate_keys = Lookup.of(df.groupBy(key).count().where("count > 1"))
    candidates = (
        lookup_join(df, duplicate_keys, [key], "left_semi")
        if duplicate_keys.fits_broadcast
        else df
    )
    counts = F.count("*").alias("row_count"), F.count_distinct(_row_hash(df)).alias(
        "distinct_rows"
    )
    return candidates.groupBy(key).agg(*counts).where("row_count > 1")


def compare_versions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row with ``previous_rows``, ``row_count`` and ``new_rows``.

    ``new_rows`` counts the current rows that match no previous row, including duplicates.
    """
    versions = {"previous": previous, "current": current}
    digests = union_with_label(
        "version",
        {
            name: df.select(_row_hash(df)).toDF("digest")
            for name, df in versions.items()
        },
    )
    digest_counts = digests.groupBy("digest").agg(
        *(F.count_if(F.col("version") == name).alias(name) for name in versions)
    )
    sum_exprs = {
        "previous_rows": "previous",
        "row_count": "current",
        "new_rows": "if(previous = 0, current, 0)",
    }
    return digest_counts.agg(
        *(
            F.coalesce(F.sum(F.expr(expr)), F.lit(0)).alias(name)
            for name, expr in sum_exprs.items()
        )
    )


def _row_hash(df: DataFrame) -> Column:
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    values = [
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), _MICROSECOND_JSON_OPTIONS), 256))


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each id's row count per layer and its status: bronze_only, silver_only, same or differs."""
    content = F.struct(
        "job_title", "company", "country", "remote", "hybrid", "technologies"
    ).alias("content")
    layers = {
        "bronze": bronze.withColumns(
            {"job_id": F.col("id"), "technologies": join_slugs()}
        ),
        "silver": silver,
    }
    combined = union_with_label(
        "layer",
        {name: layer.select("job_id", content) for name, layer in layers.items()},
    )

    bronze_count, silver_count = (F.count_if(F.col("layer") == name) for name in layers)
    status = (
        F.when(silver_count == 0, "bronze_only")
        .when(bronze_count == 0, "silver_only")
        .when(F.min("content") == F.max("content"), "same")
        .otherwise("differs")
    )
    return (
        combined.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            bronze_count.alias("bronze_rows"),
            silver_count.alias("silver_rows"),
            status.alias("status"),
        )
    )
