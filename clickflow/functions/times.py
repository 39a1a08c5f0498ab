"""Strict parsing and formatting of dates and times.

Text must match the pattern exactly: ``2026-3-1``, ``2026/03/05``, February 30,
empty text and NULL all give NULL rather than a rolled-over or lenient value.
Times are wall-clock UTC; callers run with the session time zone set to UTC
(see ``clickflow.runtime.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Grouping keys formatted from a timestamp: hour, day, second, day key, minute key.
TIME_KEY_FORMATS = {
    "date_hour": "yyyy-MM-dd_HH",
    "day": "yyyy-MM-dd",
    "second": "yyyy-MM-dd HH:mm:ss",
    "date_key": "yyyyMMdd",
    "minute_key": "yyyyMMddHHmm",
}


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, NULL when it is not exactly that."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, DATE_FORMAT))


def strict_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp, NULL when it is not exactly that."""
    return F.when(text.rlike(_TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def time_keys(ts: Column) -> dict[str, Column]:
    """The grouping-key columns of ``TIME_KEY_FORMATS`` for a timestamp."""
    return {name: F.date_format(ts, fmt) for name, fmt in TIME_KEY_FORMATS.items()}
