"""Local date and time arithmetic, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Return the run's reference time for detecting future dates: ``as_of`` if set, else the current time."""
    return as_of or datetime.now()


def local_timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. None yields the current time, re-evaluated per streaming micro-batch."""
    if timestamp is None:
        return F.localtimestamp()
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def local_day(day: date | None) -> Column:
    """Return ``day`` as a date literal. It is passed as a string, which unlike a Java date is exact for every year."""
    return F.lit(day and day.isoformat()).cast("date")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its calendar date."""
    return F.to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamps, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the bucket of width ``bucket_seconds`` that contains ``timestamp``."""
    elapsed = (timestamp - local_timestamp_literal(datetime.min)).cast("long")
    return F.call_function("div", elapsed, F.lit(bucket_seconds))


def year_diff(start: Column, end: Column) -> Column:
    """Return the difference in calendar years, so 31 December to 1 January counts as one."""
    return (F.year(end) - F.year(start)).cast("long")


def explode_range(start: Column, end: Column, step: Column | None = None) -> Column:
    """Generate one row per date or number from ``start`` to ``end`` inclusive, or none if ``start > end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end, step)))
