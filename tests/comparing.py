"""Helpers for comparing query results as multisets of rows, ignoring row order."""

import math
from collections.abc import Iterable
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hirescope.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{input_path(data_dir, name)}')"
            )
        return connection.sql(query).to_arrow_table()


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows of ``result`` as tuples in a deterministic order."""
    rows = (
        [tuple(row.values()) for row in to_dicts(result)]
        if isinstance(result, (DataFrame, pa.Table))
        else result
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(expected_rows)


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total number of shuffle records written when the DataFrame was collected."""
    total = 0
    stack = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.metrics().contains("shuffleRecordsWritten"):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else []
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and not hasattr(value, "isoformat")
    ]
    temporal_values = [
        value.isoformat() for value in row if hasattr(value, "isoformat")
    ]
    return (
        exact_values,
        temporal_values,
        [f"{value:.7e}" for value in row if isinstance(value, float)],
    )


def _values_match(value: Any, other: Any) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
