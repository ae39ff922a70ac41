"""Helpers for building small test tables. Columns omitted from a row default to null."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirescope import schemas


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def silver(spark: SparkSession, rows: Iterable[dict | str]) -> DataFrame:
    """Build a silver DataFrame. A string is shorthand for a row with those technologies and a generated job ID."""
    records = [
        {"job_id": f"j{n:03}", "technologies": row} if isinstance(row, str) else row
        for n, row in enumerate(rows)
    ]
    return frame(
        spark, schemas.SILVER, [{"technologies": "", **row} for row in records]
    )


def make_page_body(*postings: object, cursor: str | None = None) -> str:
    return json.dumps(
        {"data": postings, "metadata": {"next_cursor": cursor}},
        indent=2,
        ensure_ascii=False,
    )


def make_delivery(
    delivery_id: int, fetched_at: str, posting_id: str | None, **fields: object
) -> dict:
    return {
        "delivery_id": delivery_id,
        "fetched_at": at(fetched_at),
        "id": posting_id,
        **fields,
    }
