"""Activity reports on the logs: cumulative weekly counts, model staleness, audience sizes and click conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrec.functions.times import cutoffs_including_week, seconds_between, week_start
from viewrec.operators.logs import filter_dated_rows
from viewrec.operators.pairs import is_watched
from viewrec.operators.subscribers import flag_present
from viewrec.schemas import PAIR

SECONDS_PER_DAY = 86_400

# 2^13 registers: a sketch takes at most about 8 kB and has a standard error near 1.2%.
AUDIENCE_SKETCH_BITS = 13


def _sum_where(condition: Column, col_name: str) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def compute_cumulative_weekly_counts(events: DataFrame) -> DataFrame:
    """Compute exact row, subscriber, programme and pair counts as of each logged week's cutoff, in one scan.

    Each distinct key is counted in the week it first appears; each cutoff sums the weeks it includes.
    """
    first_seen = (
        filter_dated_rows(events)
        .withColumn("week", F.col("log_week"))
        .groupingSets(
            [PAIR, ["subsr_id"], ["program_id"], ["log_week"]], *PAIR, "log_week"
        )
        .agg(
            F.min("week").alias("week"),
            F.min(F.when(is_watched(), F.col("week"))).alias("watched_week"),
            F.count_if("is_watch").alias("watch_rows"),
            F.count_if(~F.col("is_watch")).alias("click_rows"),
        )
    )
    weekly_increments = first_seen.groupBy(
        F.col("subsr_id").isNotNull().alias("by_subscriber"),
        F.col("program_id").isNotNull().alias("by_program"),
        "week",
        "watched_week",
    ).agg(
        F.count("*").alias("new"),
        *(F.sum(name).alias(name) for name in ("watch_rows", "click_rows")),
    )
    by_subscriber = F.col("by_subscriber")
    by_program = F.col("by_program")
    run_week = F.col("run_week")
    by_pair = by_subscriber & by_program
    by_week = ~by_subscriber & ~by_program
    cumulative_counts = (
        weekly_increments.withColumn(
            "run_week", F.explode(cutoffs_including_week("week"))
        )
        .groupBy("run_week")
        .agg(
            _sum_where(by_week, "watch_rows").alias("watch_rows"),
            _sum_where(by_week, "click_rows").alias("click_rows"),
            _sum_where(by_subscriber & ~by_program, "new").alias("subscribers"),
            _sum_where(by_program & ~by_subscriber, "new").alias("programs"),
            _sum_where(by_pair, "new").alias("pairs"),
            _sum_where(by_pair & (F.col("watched_week") <= run_week), "new").alias(
                "watched_pairs"
            ),
            F.max("week").alias("latest_week"),
        )
    )
    density = F.col("watched_pairs") / (
        F.col("subscribers").cast("double") * F.col("programs")
    )
    return (
        cumulative_counts.filter(F.col("latest_week") == run_week)
        .drop("latest_week")
        .withColumn("density", density)
    )


def compute_weekly_staleness(
    events: DataFrame, known_subscribers: DataFrame, known_programs: DataFrame
) -> DataFrame:
    """Count active subscribers, programmes and pairs per calendar week, and how many are unknown to the model."""
    active = (
        filter_dated_rows(events)
        .select(week_start("log_dt").alias("week_start"), *PAIR)
        .distinct()
    )
    active = flag_present(active, known_programs, "program_id", "known_program")
    active = flag_present(active, known_subscribers, "subsr_id", "known_subscriber")
    subscriber_cols = ["subsr_id", "known_subscriber"]
    program_cols = ["program_id", "known_program"]
    counts_by_id = (
        active.withColumn(
            "unknown", ~(F.col("known_subscriber") & F.col("known_program"))
        )
        .groupingSets(
            [["week_start", *subscriber_cols], ["week_start", *program_cols]],
            "week_start",
            *subscriber_cols,
            *program_cols,
        )
        .agg(F.count("*").alias("pairs"), F.count_if("unknown").alias("unknown_pairs"))
    )
    is_program = F.col("program_id").isNotNull()
    return counts_by_id.groupBy("week_start").agg(
        F.count("subsr_id").alias("subscribers"),
        F.count("program_id").alias("programs"),
        _sum_where(is_program, "pairs").alias("pairs"),
        F.count_if(~F.col("known_subscriber")).alias("unknown_subscribers"),
        F.count_if(~F.col("known_program")).alias("unknown_programs"),
        _sum_where(is_program, "unknown_pairs").alias("unknown_pairs"),
    )


def build_audience_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (`summary`) of the subscribers for each programme and `log_week`."""
    sketch = F.hll_sketch_agg("subsr_id", AUDIENCE_SKETCH_BITS).alias("summary")
    return filter_dated_rows(events).groupBy("program_id", "log_week").agg(sketch)


def estimate_cumulative_audience(sketches: DataFrame) -> DataFrame:
    """Estimate each programme's cumulative `audience` as of every week in which it has a sketch."""
    cumulative_window = Window.partitionBy("program_id").orderBy("log_week")
    audience = F.hll_sketch_estimate(F.hll_union_agg("summary").over(cumulative_window))
    return sketches.select(
        "program_id", F.col("log_week").alias("run_week"), audience.alias("audience")
    )


def compute_click_conversion(events: DataFrame) -> DataFrame:
    """Compute, per programme, how many clicks are followed by a view within 24 hours, and the mean delay.

    Avoids joining clicks to views, which would be quadratic for a pair with many events. Events are aggregated
    by timestamp and partitioned by pair and day, and each partition also receives the next day's first view.
    A running minimum in descending time order then gives each click its next view.
    """
    events_by_timestamp = (
        filter_dated_rows(events)
        .filter(~F.col("is_watch") | is_watched())
        .groupBy(*PAIR, "log_dt")
        .agg(
            F.count_if(~F.col("is_watch")).alias("clicks"),
            F.bool_or("is_watch").alias("viewed"),
        )
        .withColumn("day", F.col("log_dt").cast("date"))
    )
    next_day_first_views = (
        filter_dated_rows(events)
        .filter(is_watched())
        .groupBy(*PAIR, F.date_sub("log_dt", 1).alias("day"))
        .agg(
            F.min("log_dt").alias("log_dt"),
            F.lit(0).alias("clicks"),
            F.lit(True).alias("viewed"),
        )
    )
    # A hash as the first key lets the sort resolve nearly all comparisons on its 8-byte prefix.
    pair_day_window = Window.partitionBy(F.xxhash64(*PAIR, "day"), *PAIR, "day")
    lookahead_window = pair_day_window.orderBy(F.desc("log_dt")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_view_time = F.min(F.when(F.col("viewed"), F.col("log_dt"))).over(
        lookahead_window
    )
    delays = events_by_timestamp.unionByName(next_day_first_views).withColumn(
        "delay", seconds_between(F.col("log_dt"), next_view_time)
    )
    is_converted = F.col("delay") <= SECONDS_PER_DAY
    converted_clicks = _sum_where(is_converted, "clicks")
    total_delay = F.sum(
        F.when(is_converted, F.col("delay").cast("double") * F.col("clicks"))
    )
    return (
        delays.filter(F.col("clicks") > 0)
        .groupBy("program_id")
        .agg(
            F.sum("clicks").alias("click_rows"),
            converted_clicks.alias("converted"),
            (converted_clicks / F.sum("clicks")).alias("conversion_rate"),
            F.try_divide(total_delay, converted_clicks).alias("mean_delay"),
        )
    )
