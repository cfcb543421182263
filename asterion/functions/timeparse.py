"""Observation time parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: date, 'T' or one space, time, optional 1-6 digit fraction, optional zone.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_utc_timestamp(text: Column) -> Column:
    """The instant written in ``text``; text without a zone is UTC.  Null if not a real time."""
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_TEXT), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """The instant at which the UTC day of ``ts`` starts."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))


def utc_hour_start(ts: Column) -> Column:
    """The instant at which the UTC hour of ``ts`` starts."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
