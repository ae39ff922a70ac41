"""Registry for looking up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirescope.queries import (
    gold,
    ingestion,
    loads,
    market,
    matching,
    models,
    quality,
    skills,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingestion,
        loads,
        quality,
        gold,
        matching,
        skills,
        market,
        models,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB statement equivalent to the named query, or ``None`` if it has none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
