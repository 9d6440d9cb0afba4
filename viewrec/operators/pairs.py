"""Aggregate events to one row per subscriber-programme pair: ratings, totals and features.

Each table here takes a single shuffle, preceded by a partial aggregation. Afterwards a subscriber has at
most one row per programme regardless of event volume, which bounds skew in later groupings by subscriber.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.numbers import cap_at
from viewrec.functions.times import whole_days_between
from viewrec.operators.logs import filter_dated_rows, filter_through_week
from viewrec.operators.quantiles import CAP_PERCENT, compute_count_quantile
from viewrec.schemas import PAIR
from viewrec.sources.scratch import materialize


def is_rated() -> Column:
    """Return whether a pair or event has a non-null rating, including zero or negative ones."""
    return F.col("rating").isNotNull()


def is_watched() -> Column:
    """Return whether a pair or event has a positive rating; never null."""
    return is_rated() & (F.col("rating") > 0)


def watched_flag() -> Column:
    """Return the `watched` column of stored ratings: 1 for a positive rating, otherwise null."""
    return F.when(is_watched(), 1).alias("watched")


def get_distinct_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct pairs that have at least one event."""
    return events.select(PAIR).distinct()


def aggregate_pair_ratings(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each pair with its `rating`: the maximum watched fraction over all viewings, or null if unrated.

    `extra_aggs` are additional aggregate expressions over the pair's events.
    """
    return events.groupBy(PAIR).agg(F.max("rating").alias("rating"), *extra_aggs)


def get_rated_pairs(events: DataFrame) -> DataFrame:
    """Return the pairs that have a rating, filtering out other events before the shuffle."""
    return aggregate_pair_ratings(events.filter(is_rated()))


def watched_pairs(events: DataFrame) -> DataFrame:
    """Return the pairs with a positive rating, filtering out other events before the shuffle."""
    return aggregate_pair_ratings(events.filter(is_watched()))


def aggregate_pair_totals(events: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate batch or streaming events into each pair's rating, counts and latest timestamps.

    `watch_cnt` counts viewings with a rating and `click_cnt` counts clicks with a title. Each is null, not 0,
    for a pair that is absent from that log.
    """
    return events.groupBy(*PAIR, *extra_group_cols).agg(
        F.max("rating").alias("rating"),
        F.sum(F.when(F.col("is_watch"), is_rated().cast("long"))).alias("watch_cnt"),
        F.sum(F.col("titled").cast("long")).alias("click_cnt"),
        F.max(F.when(~F.col("is_watch"), F.col("log_dt"))).alias("last_click"),
        F.max("log_dt").alias("last_seen"),
    )


def build_capped_features(events: DataFrame, percent: int = CAP_PERCENT) -> DataFrame:
    """Build per-pair features: quantile-capped click and watch counts, click recency and maximum watched fraction.

    `click_recency` is 0 for the pair whose last click is oldest and increases by one for each day newer.
    """
    totals = materialize(aggregate_pair_totals(events).drop("last_seen"))
    click_range = totals.agg(
        F.struct(F.min("last_click").alias("first"), F.max("last_click").alias("last"))
    ).scalar()
    max_age_days = whole_days_between(click_range["first"], click_range["last"])
    age_days = whole_days_between(F.col("last_click"), click_range["last"])

    def cap_count(column: str) -> Column:
        return cap_at(
            F.col(column), compute_count_quantile(totals, column, percent).scalar()
        ).alias(column)

    return totals.select(
        *PAIR,
        cap_count("click_cnt"),
        (max_age_days - age_days).alias("click_recency"),
        F.col("rating").alias("watch_tms_max"),
        cap_count("watch_cnt"),
    )


def get_pair_first_weeks(events: DataFrame) -> DataFrame:
    """Return each dated pair with its first logged week (`log_week`) and first watched week (`watched_week`).

    These determine which pairs any weekly cutoff includes, so many cutoffs can share one scan of the logs.
    """
    return (
        filter_dated_rows(events)
        .groupBy(PAIR)
        .agg(
            F.min("log_week").alias("log_week"),
            F.min(F.when(is_watched(), F.col("log_week"))).alias("watched_week"),
        )
    )


def find_changed_ratings(events: DataFrame, old_week: int, new_week: int) -> DataFrame:
    """Find the pairs added, first rated or rated higher between two weekly cutoffs, in a single aggregation."""
    within_old_cutoff = F.col("log_week") <= old_week
    old = F.col("old_rating")
    new = F.col("new_rating")
    comparison = (
        filter_through_week(events, new_week)
        .groupBy(PAIR)
        .agg(
            F.bool_or(within_old_cutoff).alias("existed"),
            F.max(F.when(within_old_cutoff, F.col("rating"))).alias("old_rating"),
            F.max("rating").alias("new_rating"),
        )
    )
    change_type = (
        F.when(~F.col("existed"), "added")
        .when(old.isNull() & new.isNotNull(), "first_rated")
        .when(new > old, "raised")
    )
    return comparison.select(*PAIR, change_type.alias("change"), old, new).filter(
        F.col("change").isNotNull()
    )
