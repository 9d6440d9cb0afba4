"""Streaming aggregations of events by subscriber-programme pair, and by programme and calendar week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrec.functions.times import week_start
from viewrec.operators.logs import filter_dated_rows
from viewrec.operators.pairs import aggregate_pair_totals, watched_flag
from viewrec.schemas import PAIR
from viewrec.sources import Store
from viewrec.sources.keyed import KeyedTable, LatestRowTable, AggregateTable
from viewrec.streaming.runtime import upsert_batches

_PROGRAM_WEEK_KEYS = ["week_start", "program_id"]


def pair_ratings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_pair_ratings`."""
    return LatestRowTable(Store(spark, output), "pair_ratings", PAIR)


def start_pair_ratings(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each pair's rating, counts and latest event time, writing only updated pairs."""
    totals = aggregate_pair_totals(events).select(
        *PAIR, "rating", watched_flag(), "watch_cnt", "click_cnt", "last_seen"
    )
    return upsert_batches(
        totals, pair_ratings_table(events.sparkSession, output), interval
    )


def weekly_audience_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_weekly_audience`."""
    aggregations = {"audience": F.sum, "watch_rows": F.max, "click_rows": F.max}
    return AggregateTable(
        Store(spark, output), "weekly_audience", _PROGRAM_WEEK_KEYS, aggregations
    )


def start_weekly_audience(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains exact `audience`, `watch_rows` and `click_rows` per programme and calendar week.

    The state holds one small entry per week, programme and subscriber instead of one set per programme, so
    popular programmes are spread across all partitions to avoid skew. A subscriber is new to an audience if
    their first batch is also their latest, and each new subscriber increments the stored count. A second
    grouping set in the same aggregation maintains the row totals.
    """
    subscriber_keys = [*_PROGRAM_WEEK_KEYS, "subsr_id"]
    updates = (
        filter_dated_rows(events)
        .withColumns(
            {"week_start": week_start("log_dt"), "batch_time": F.current_timestamp()}
        )
        .groupingSets([subscriber_keys, _PROGRAM_WEEK_KEYS], *subscriber_keys)
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            F.count_if("is_watch").alias("watch_rows"),
            F.count_if(~F.col("is_watch")).alias("click_rows"),
        )
    )
    changes = updates.withColumn(
        "audience", (F.col("is_new") & F.col("subsr_id").isNotNull()).cast("long")
    )
    return upsert_batches(
        changes, weekly_audience_table(events.sparkSession, output), interval
    )
