"""Date expressions for months, ages and UTC days, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def month_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def month_bounds(day: Column | str) -> tuple[Column, Column]:
    """Return the first and last day of the month containing ``day``."""
    return F.trunc(day, "month"), F.last_day(day)


def age_on(as_of_date: Column | str, birth_date: Column | str) -> Column:
    """Return the age in whole 365.25-day years, which can be one too low on a birthday."""
    return F.floor(F.datediff(as_of_date, birth_date) / DAYS_PER_YEAR).cast("int")


def age_band(age: Column) -> Column:
    """Return the lower bound of the ten-year band containing ``age``."""
    return (F.floor(age / 10) * 10).cast("int")


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))
