"""Numeric parsing, and the percentage and salary expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_decimal(text: Column | str) -> Column:
    """Parse ``text`` as a decimal number, or return null. A plain cast would also accept ``NaN``, ``inf`` and ``85d``."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("double"))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimals, or null if ``total`` is zero."""
    return F.round(F.try_divide(part, total) * 100, 2)


def salary_midpoint() -> Column:
    """Return the midpoint of a silver row's salary range, or null unless the range is positive, ordered and finite."""
    min_salary = F.col("min_salary_usd")
    max_salary = F.col("max_salary_usd")
    # Spark orders NaN above infinity, so the last condition excludes both.
    return F.when(
        (min_salary > 0) & (min_salary <= max_salary) & (max_salary < float("inf")),
        min_salary / 2 + max_salary / 2,
    )
