"""Timestamp parsing and UTC date arithmetic."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_8601_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
_DATE_LENGTH = len("2026-01-31")
_MINUTE_LENGTH = len("2026-01-31T23:59")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_time(text: Column | str) -> Column:
    """Parse ``text`` as an ISO 8601 date or datetime, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would default to the session time zone and also accept ``2026`` or ``10:30``.
    """
    trimmed = F.trim(text)
    after_minutes = F.substr(trimmed, F.lit(_MINUTE_LENGTH + 1))
    with_seconds_and_zone = F.concat(
        F.substring(trimmed, 1, _MINUTE_LENGTH),
        F.when(F.length(trimmed) == _DATE_LENGTH, "T00:00:00")
        .when(after_minutes.startswith(":"), "")
        .otherwise(":00"),
        after_minutes,
        F.when(after_minutes.rlike("[Z+-]"), "").otherwise("Z"),
    )
    return F.when(
        trimmed.rlike(_ISO_8601_PATTERN), with_seconds_and_zone.try_cast("timestamp")
    )


def period_index(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of ``duration`` containing ``instant``, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(period_index(instant, timedelta(days=1)).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month containing ``instant``."""
    return F.trunc(utc_date(instant), "month")


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal, which allows predicate pushdown to Parquet scans."""
    return F.lit(datetime.combine(day, time(), UTC))


def utc_file_stamp(instant: Column | str) -> Column:
    """Format ``instant`` as a filename-safe string with second precision, such as ``2026-06-24T08-21-17Z``."""
    time_parts = [
        F.pmod(period_index(instant, timedelta(**{unit: 1})), F.lit(modulus))
        for unit, modulus in (("hours", 24), ("minutes", 60), ("seconds", 60))
    ]
    return F.format_string(
        "%sT%02d-%02d-%02dZ", utc_date(instant).cast("string"), *time_parts
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(timedelta(hours=1))
