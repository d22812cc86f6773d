"""UTC date and time helpers. They use Unix seconds, so results do not depend on the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import floor_to_multiple

HOUR_S = 3600
DAY_S = 24 * HOUR_S


def period_number(timestamp: Column, period_s: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_s)


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(floor_to_multiple(F.unix_seconds(timestamp), HOUR_S))


def utc_midnight(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return F.timestamp_seconds(floor_to_multiple(F.unix_seconds(timestamp), DAY_S))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY_S).cast("int"))


def utc_monday(timestamp: Column) -> Column:
    """Return the date of the Monday that starts a timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def within_utc_day(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range filter to allow Parquet predicate pushdown."""
    midnight = datetime.combine(day, time(), UTC)
    return (timestamp >= midnight) & (timestamp < midnight + timedelta(days=1))
