"""Date helpers. Timestamps are timezone-naive, and results ignore the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return F.lit(day).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def month_index(day: Column) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_ends_before(day: date, months: int) -> list[date]:
    """Return the last `months` month-end dates before `day`, oldest first."""
    if months < 1:
        raise ValueError("months must be at least 1")
    return [
        month_start(day, offset) - timedelta(days=1) for offset in range(1 - months, 1)
    ]


def in_year_before(day: Column, run_date: date) -> Column:
    """Check whether `day` is in the trailing twelve months, excluding `run_date` itself."""
    return (day >= F.add_months(F.lit(run_date), -12)) & (day < F.lit(run_date))
