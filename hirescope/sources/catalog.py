"""Catalog integration: publish views for SQL users and dashboards, and upsert into catalog tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.sources.lake import Lake
from hirescope.sources.table import Table


def publish_view(table: Table, view_name: str) -> None:
    """Create or replace a catalog view over the current snapshot of ``table``. Readers switch over atomically.

    The table must consist of a single complete directory, as it does after ``overwrite`` or ``compact``.
    """
    data_dirs = table.folders()
    if len(data_dirs) != 1:
        raise ValueError(f"{table.path} is not one whole folder; compact it first")
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{data_dirs[0]}`"
    )


def publish_gold_views(lake: Lake, database: str, table_names: Iterable[str]) -> None:
    """Publish each named gold table as the view ``<database>.<name>``. The database must already exist."""
    for name in table_names:
        publish_view(lake.gold(name), f"{database}.{name}")


def merge_into_catalog(
    df: DataFrame, target: str, keys: Sequence[str], *, null_safe: bool = False
) -> None:
    """Upsert ``df`` into the table ``target``. Its catalog must support ``MERGE``; Spark's built-in one does not."""
    table_name = target.rpartition(".")[2]
    equality_op = "<=>" if null_safe else "="
    condition = F.expr(
        " AND ".join(
            f"{table_name}.`{key}` {equality_op} incoming.`{key}`" for key in keys
        )
    )
    df.alias("incoming").mergeInto(
        target, condition
    ).whenMatched().updateAll().whenNotMatched().insertAll().merge()
