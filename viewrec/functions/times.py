"""Sunday-based weeks and wall-clock time differences, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_WEEK = 53
UNDATED_WEEK = -1


def _days_since_sunday(timestamp: Column | str) -> Column:
    """Count days since Sunday from the epoch (a Thursday); cheaper than `dayofweek`, which builds a calendar date."""
    return F.pmod(F.unix_date(F.to_date(timestamp)) + 4, 7)


def sunday_week(timestamp: Column | str) -> Column:
    """Return the Sunday-based week of the year (0-53); days before the first Sunday are in week 0."""
    return ((F.dayofyear(timestamp) + 6 - _days_since_sunday(timestamp)) / 7).cast(
        "int"
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Sunday on or before `timestamp`."""
    return F.date_sub(timestamp, _days_since_sunday(timestamp))


def cutoffs_including_week(week: Column | str, first_cutoff: int = 0) -> Column:
    """Return the cutoff weeks, from `first_cutoff` onwards, whose cumulative window includes `week`."""
    return F.sequence(
        F.greatest(week, F.lit(first_cutoff)), F.lit(max(first_cutoff, LAST_WEEK))
    )


def week_bounds(year: int, week: int) -> tuple[datetime, datetime]:
    """Return a week's first and last microsecond, clipped to its year; start is after end for an empty week."""
    year_start = datetime(year, 1, 1)
    one_microsecond = timedelta(microseconds=1)
    max_offset = datetime.max.replace(year=year) - year_start
    start_offset = timedelta(days=6 - year_start.weekday(), weeks=week - 1)
    end_offset = start_offset + timedelta(weeks=1) - one_microsecond
    return year_start + max(start_offset, timedelta(0)), year_start + min(
        end_offset, max_offset
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from `start` to `end`: 23:00 to 01:00 is 0, although the date changes."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")
