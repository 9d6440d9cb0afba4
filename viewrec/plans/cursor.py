"""Progress cursor and data readiness check for jobs that process one week at a time."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.functions.times import LAST_WEEK, sunday_week, week_bounds


class WeekNotDueError(RuntimeError):
    """Raised when a week's logs are incomplete or the week does not exist. The job's cursor is unchanged."""


def _has_days(year: int, week: int) -> bool:
    first_day, last_day = week_bounds(year, week)
    return first_day <= last_day


class WeekCursor(NamedTuple):
    """A week of a given year, or that week number across all years if `year` is None."""

    week: int
    year: int | None = None

    def following(self) -> Self:
        """Return the next week, rolling over to the week of 1 January. Without a year, raise after week 53."""
        if self.year is None or _has_days(self.year, self.week + 1):
            if self.week >= LAST_WEEK:
                raise WeekNotDueError(
                    f"week {LAST_WEEK} is finished; name a year to go on into the next one"
                )
            return self._replace(week=self.week + 1)
        return type(self)(0 if _has_days(self.year + 1, 0) else 1, self.year + 1)

    def require_arrived(self, log: DataFrame) -> None:
        """Raise `WeekNotDueError` unless the latest log timestamp is after this week."""
        max_log_dt = F.max("log_dt")
        year, week = log.agg(F.year(max_log_dt), sunday_week(max_log_dt)).first()
        if year is None or (year, week) <= (self.year or year, self.week):
            raise WeekNotDueError(f"the logs do not reach past week {self.week} yet")
