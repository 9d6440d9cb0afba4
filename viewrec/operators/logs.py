"""Clean the watch and click logs, filter them by week, and union them into one events table.

An *event* has `subsr_id`, `program_id`, `log_dt`, `log_week`, `is_watch`, the watch ratio `rating`
(null for clicks) and `titled` (null for viewings). Catalyst prunes any columns the caller does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.numbers import nan_to_null, watch_ratio
from viewrec.functions.times import sunday_week, week_bounds, whole_days_between
from viewrec.schemas import PAIR


def is_excluded() -> Column:
    """Check whether the source flags a row as excluded: any `e_bool` other than 0, including null."""
    return ~F.col("e_bool").eqNullSafe(0)


def has_null_id() -> Column:
    """Check whether a log row has a null subscriber or programme id."""
    return F.col("subsr_id").isNull() | F.col("program_id").isNull()


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep the rows not excluded by the source and drop the `e_bool` flag."""
    return df.filter(F.col("e_bool") == 0).drop("e_bool")


def filter_usable_rows(log: DataFrame) -> DataFrame:
    """Keep valid log rows with non-null subscriber and programme ids."""
    return filter_valid_rows(log).filter(~has_null_id())


def get_distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of an id column."""
    return df.select(column).filter(F.col(column).isNotNull()).distinct()


def _log_week(log: DataFrame) -> Column:
    """Use the stored `log_week` if present, to allow partition pruning; otherwise derive it from `log_dt`."""
    return F.col("log_week") if "log_week" in log.columns else sunday_week("log_dt")


def filter_through_week(
    log: DataFrame, week: int, year: int | None = None
) -> DataFrame:
    """Keep dated rows with a week number up to and including `week`, in any year.

    If `year` is given, keep all rows through the end of that year's week. This filter supports predicate pushdown.
    """
    if year is None:
        return log.filter(_log_week(log) <= week)
    return log.filter(
        F.col("log_dt")
        <= F.lit(week_bounds(year, week)[1].isoformat()).cast("timestamp_ntz")
    )


def filter_to_week(log: DataFrame, week: int, year: int | None = None) -> DataFrame:
    """Keep dated rows in `week`, optionally restricted to `year`."""
    week_rows = log.filter(_log_week(log) == week)
    return (
        week_rows
        if year is None
        else week_rows.filter(
            _is_in_time_range(*(bound.isoformat() for bound in week_bounds(year, week)))
        )
    )


def _is_in_time_range(start: str, end: str) -> Column:
    return F.col("log_dt").between(
        F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    )


def filter_dated_rows(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp, which can be assigned to a week."""
    return log.filter(F.col("log_dt").isNotNull())


def _to_events(
    log: DataFrame, is_watch: bool, rating: Column, titled: Column
) -> DataFrame:
    return filter_usable_rows(log).select(
        *PAIR,
        "log_dt",
        _log_week(log).alias("log_week"),
        F.lit(is_watch).alias("is_watch"),
        rating.alias("rating"),
        titled.alias("titled"),
    )


def to_watch_events(watches: DataFrame) -> DataFrame:
    """Convert usable watch log rows to events."""
    return _to_events(
        watches, True, rating=watch_ratio(), titled=F.lit(None).cast("boolean")
    )


def to_click_events(clicks: DataFrame) -> DataFrame:
    """Convert usable click log rows to events."""
    return _to_events(
        clicks,
        False,
        rating=F.lit(None).cast("double"),
        titled=F.col("program_name").isNotNull(),
    )


def union_log_events(
    watches: DataFrame,
    clicks: DataFrame,
    week: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Union watch and click events, optionally keeping only those up to and including `week`."""
    events = to_watch_events(watches).unionByName(to_click_events(clicks))
    return events if week is None else filter_through_week(events, week, year)


def with_watch_ratios(watches: DataFrame) -> DataFrame:
    """Return usable viewings with their watch ratio (`use_tms_ratio`) and `log_week`."""
    return filter_usable_rows(watches).withColumns(
        {
            "use_tms": nan_to_null("use_tms"),
            "disp_rtm_sec": nan_to_null("disp_rtm_sec"),
            "use_tms_ratio": watch_ratio(),
            "log_week": sunday_week("log_dt"),
        }
    )


def with_recency(events: DataFrame) -> DataFrame:
    """Compute `recency` as the number of whole days between each event and the latest event in the input."""
    max_timestamp = events.agg(F.max("log_dt")).scalar()
    return events.select(
        *PAIR,
        "log_dt",
        whole_days_between(F.col("log_dt"), max_timestamp).alias("recency"),
    )
