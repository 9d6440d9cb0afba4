"""Quantiles of pair features: exact for counts, and cheap approximations for any feature.

Exact quantiles are computed from a histogram. Counts that sum to N rows have fewer than sqrt(2N) + 1 distinct
values, so the histogram stays small at any log size and the pairs never need to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrec.functions.times import cutoffs_including_week
from viewrec.operators.logs import filter_dated_rows
from viewrec.schemas import PAIR
from viewrec.sources.scratch import materialize

CAP_PERCENT = 95


def compute_histogram_quantiles(
    histogram: DataFrame, group_cols: Sequence[str], percent: int
) -> DataFrame:
    """Compute the interpolated quantile `cap` for each group of (`value`, `frequency`) rows.

    Also returns the total count (`pairs`), the count above the quantile (`capped_pairs`) and the maximum
    (`largest`). Positions are integers scaled by 100, so rounding errors cannot select the wrong value.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.select(
        *group_cols,
        "value",
        "frequency",
        F.sum("frequency").over(group_window.orderBy("value")).alias("through"),
        ((F.sum("frequency").over(group_window) - 1) * percent).alias("position"),
    )
    value = F.col("value")
    position = F.col("position")
    bin_start = (F.col("through") - F.col("frequency")) * 100
    bin_end = (F.col("through") - 1) * 100
    lower = F.max(F.when(bin_start <= position, value))
    upper = F.min(F.when(bin_end >= position, value))
    return cumulative.groupBy(*group_cols).agg(
        F.sum("frequency").alias("pairs"),
        (lower + (upper - lower) * (F.max(position) % 100) / 100).alias("cap"),
        F.sum(F.when(bin_start > position, F.col("frequency")).otherwise(0)).alias(
            "capped_pairs"
        ),
        F.max(value).alias("largest"),
    )


def compute_count_quantile(df: DataFrame, column: str, percent: int) -> DataFrame:
    """Return the exact quantile of a count column's non-null values as one `cap` row, or no rows if there are none."""
    counts = df.select(
        F.lit(column).alias("feature"), F.col(column).alias("value")
    ).dropna()
    histogram = counts.groupBy("feature", "value").agg(F.count("*").alias("frequency"))
    return compute_histogram_quantiles(histogram, ["feature"], percent).select("cap")


def compute_weekly_caps(
    events: DataFrame, first_week: int, percent: int = CAP_PERCENT
) -> DataFrame:
    """Compute the `click_cnt` and `watch_cnt` caps for every logged week from `first_week` on, in one scan.

    For each active week, a pair emits a delta of -1 for the histogram bin of its old count and +1 for its new one.
    Only the aggregated deltas are exploded across later cutoffs, never the pairs themselves.
    """
    is_counted = F.when(F.col("is_watch"), F.col("rating").isNotNull()).otherwise(
        F.col("titled")
    )
    weekly_counts = (
        filter_dated_rows(events)
        .groupBy(
            *PAIR, "is_watch", F.greatest("log_week", F.lit(first_week)).alias("week")
        )
        .agg(F.count_if(is_counted).alias("added"), F.max("log_week").alias("log_week"))
    )
    pair_window = Window.partitionBy(*PAIR, "is_watch").orderBy("week")
    running_totals = weekly_counts.withColumns(
        {
            "total": F.sum("added").over(pair_window),
            "is_first": F.row_number().over(pair_window) == 1,
        }
    )
    increment = F.struct(F.col("total").alias("value"), F.lit(1).alias("move"))
    decrement = F.struct(
        (F.col("total") - F.col("added")).alias("value"), F.lit(-1).alias("move")
    )
    pair_deltas = F.inline(
        F.when(F.col("is_first"), F.array(increment)).otherwise(
            F.array(increment, decrement)
        )
    )
    feature = (
        F.when(F.col("is_watch"), "watch_cnt").otherwise("click_cnt").alias("feature")
    )
    bin_deltas = materialize(
        running_totals.select("is_watch", "log_week", pair_deltas)
        .groupBy(feature, "log_week", "value")
        .agg(F.sum("move").alias("move"))
    )
    histograms = (
        bin_deltas.withColumn(
            "run_week", F.explode(cutoffs_including_week("log_week", first_week))
        )
        .join(
            bin_deltas.select(F.col("log_week").alias("run_week")).distinct(),
            "run_week",
            "left_semi",
        )
        .groupBy("run_week", "feature", "value")
        .agg(F.sum("move").alias("frequency"))
        .filter(F.col("frequency") > 0)
    )
    return compute_histogram_quantiles(histograms, ["run_week", "feature"], percent)


def estimate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute an `estimate` per feature and percent from mergeable sketches, with rank error at most 1/`accuracy`."""
    probabilities = [percent / 100 for percent in percents]
    summaries = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.count(feature).alias("pairs"),
            F.percentile_approx(
                F.col(feature).cast("double"), probabilities, accuracy
            ).alias("estimates"),
        )
        for feature in features
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "feature", "pairs", F.posexplode("estimates").alias("place", "estimate")
        )
        .select(
            "feature",
            F.lit(list(percents))[F.col("place")].alias("percent"),
            "pairs",
            "estimate",
        )
    )
