"""Quality metrics for recommendation lists. Evaluated lists include the subscriber's held-out `targets`.

The diversity metrics are means over all pairs of subscribers, computed without a self-join: for n unit
vectors, the sum of all pairwise cosine similarities equals the squared norm of their sum minus n.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.numbers import share
from viewrec.functions.vectors import divide_vector, dot
from viewrec.operators.recommend import LIST_LENGTH

RANKING_METRICS = ("precision", "recall", "map_at_k", "mar_at_k")

# The half-width of a 95% confidence interval, in standard errors.
Z_SCORE_95 = 1.96

# Minimum number of training pairs for each activity band.
ACTIVITY_BANDS = {"none": 0, "light": 1, "medium": 5, "heavy": 20}


def _count_hits(program_ids: Column | str) -> Column:
    return F.size(F.array_intersect(program_ids, "targets"))


def compute_running_hits(recommendations: DataFrame) -> DataFrame:
    """Explode each list into one row per entry with its `rank`, `hit` flag and cumulative `hits_so_far`."""
    entries = recommendations.select(
        "*", F.posexplode("program_ids").alias("place", "program_id")
    )
    rank = F.col("place") + 1
    return entries.select(
        "subsr_id",
        rank.alias("rank"),
        "program_id",
        F.array_contains("targets", F.col("program_id")).alias("hit"),
        _count_hits(F.slice("program_ids", 1, rank)).cast("long").alias("hits_so_far"),
    )


def get_hit_pairs(recommendations: DataFrame) -> DataFrame:
    """Return the pairs that are both recommended and held out."""
    return recommendations.select(
        "subsr_id",
        F.explode(F.array_intersect("program_ids", "targets")).alias("program_id"),
    )


def with_ranking_metrics(
    recommendations: DataFrame, k: int = LIST_LENGTH, skip_lone_zero: bool = True
) -> DataFrame:
    """Add `precision`, `recall`, average precision (`map_at_k`) and average recall (`mar_at_k`) to each list.

    Both averages sum over the hits among the first `k` entries and divide by min(k, targets), so average
    recall stays below 1 even for a perfect list of several targets. The dashboard series also score both as
    0 when the only target is programme 0; `skip_lone_zero=False` treats that id like any other.
    """
    target_count = F.size("targets")
    hit_ranks = F.transform(
        F.array_intersect(F.slice("program_ids", 1, k), "targets"),
        lambda hit: F.array_position("program_ids", hit),
    )
    precisions = F.transform(
        F.sort_array("hit_ranks"), lambda rank, hit_index: (hit_index + 1) / rank
    )
    hits_at_k = F.size("hit_ranks")
    is_skipped = (target_count == 1) & F.array_contains("targets", 0) & skip_lone_zero
    divisor = F.when(is_skipped, 0).otherwise(F.least(target_count, F.lit(k)))
    metrics = {
        "precision": share(_count_hits("program_ids"), F.size("program_ids")),
        "recall": share(_count_hits("program_ids"), target_count),
        "map_at_k": share(
            F.aggregate(precisions, F.lit(0.0), lambda acc, x: acc + x), divisor
        ),
        "mar_at_k": share(
            share(hits_at_k * (hits_at_k + 1.0), 2.0 * target_count), divisor
        ),
    }
    return (
        recommendations.withColumn("hit_ranks", hit_ranks)
        .withColumns(metrics)
        .drop("hit_ranks")
    )


def _with_unit_vectors(recommendations: DataFrame) -> DataFrame:
    with_norm = recommendations.withColumn(
        "norm", F.sqrt(dot("program_ids", "program_ids"))
    )
    return with_norm.withColumn(
        "direction",
        F.when(F.col("norm") > 0, divide_vector("program_ids", F.col("norm"))),
    )


def _cosine_diversity(
    squared_norm_of_sum: Column, unit_vector_count: Column, vector_count: Column
) -> Column:
    return 1 - F.try_divide(
        squared_norm_of_sum - unit_vector_count,
        vector_count.cast("double") * (vector_count - 1),
    )


def _id_diversity(length: int) -> Column:
    component_sums = (
        F.coalesce(F.sum(F.get("direction", index)), F.lit(0.0))
        for index in range(length)
    )
    return _cosine_diversity(
        sum(total * total for total in component_sums),
        F.count("direction"),
        F.count("*"),
    )


def compute_list_diversity(
    recommendations: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with the `subscribers` count and `diversity`, 1 minus the lists' mean pairwise cosine similarity.

    Each list's vector is its raw programme ids in rank order, as in the dashboard series, so ids act as magnitudes.
    `compute_overlap_diversity` measures shared programmes instead. Diversity is null for fewer than two subscribers.
    """
    return _with_unit_vectors(recommendations).agg(
        F.count("*").alias("subscribers"), _id_diversity(length).alias("diversity")
    )


def compute_quality_metrics(
    recommendations: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with `test_pairs`, `test_subscribers`, the mean ranking metrics and `test_diversity`."""
    return _with_unit_vectors(with_ranking_metrics(recommendations)).agg(
        F.coalesce(F.sum(F.size("targets")), F.lit(0)).alias("test_pairs"),
        F.count("*").alias("test_subscribers"),
        *(F.avg(metric).alias(metric) for metric in RANKING_METRICS),
        _id_diversity(length).alias("test_diversity"),
    )


def compute_confidence_intervals(recommendations: DataFrame) -> DataFrame:
    """Compute each ranking metric's `mean` across subscribers and its 95% confidence interval (`low`, `high`).

    Changes in a dashboard series within the interval may be noise. The bounds are null for fewer than two subscribers.
    """

    def summarize_metric(metric: str) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count("*").alias("subscribers"),
            F.avg(metric).alias("mean"),
            F.try_divide(F.stddev_samp(metric), F.sqrt(F.count("*"))).alias(
                "standard_error"
            ),
        )

    estimates = with_ranking_metrics(recommendations).agg(
        F.array(*map(summarize_metric, RANKING_METRICS)).alias("estimates")
    )
    mean = F.col("mean")
    margin = Z_SCORE_95 * F.col("standard_error")
    return estimates.select(F.inline("estimates")).withColumns(
        {"low": mean - margin, "high": mean + margin}
    )


def compute_overlap_diversity(
    recommendations: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Aggregate non-empty lists into one row with `subscribers`, programme-overlap `diversity` and `coverage`."""
    entry = F.posexplode("program_ids").alias("place", "program_id")
    entries = recommendations.select(F.size("program_ids").alias("length"), entry)
    program_stats = entries.groupBy("program_id").agg(
        F.sum(1 / F.sqrt("length")).alias("weight"),
        F.count_if(F.col("place") == 0).alias("lists_led"),
    )
    subscriber_count = F.coalesce(F.sum("lists_led"), F.lit(0))
    totals = program_stats.agg(
        subscriber_count.alias("subscribers"),
        _cosine_diversity(
            F.sum(F.col("weight") ** 2), subscriber_count, subscriber_count
        ).alias("diversity"),
        F.count("*").alias("listed"),
    )
    coverage = F.try_divide(
        "listed", candidates.agg(F.count_distinct("program_id")).scalar()
    )
    return totals.select("subscribers", "diversity", coverage.alias("coverage"))


def compute_metrics_by_length(
    recommendations: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Compute mean `precision`, `recall` and `hit_rate` per `list_length` by truncating lists of the maximum length."""

    def aggregate_metrics(length: int) -> Column:
        hits = F.col(f"hits_{length}")
        return F.struct(
            F.lit(length).alias("list_length"),
            F.avg(share(hits, F.least(F.size("program_ids"), F.lit(length)))).alias(
                "precision"
            ),
            F.avg(share(hits, F.size("targets"))).alias("recall"),
            F.avg((hits > 0).cast("int")).alias("hit_rate"),
        )

    hit_counts = recommendations.withColumns(
        {
            f"hits_{length}": _count_hits(F.slice("program_ids", 1, length))
            for length in lengths
        }
    )
    return hit_counts.agg(
        F.array(*map(aggregate_metrics, lengths)).alias("means")
    ).select(F.inline("means"))


def assign_activity_band(train_pair_count: Column) -> Column:
    """Map a training pair count to the name of its activity band."""
    return F.coalesce(
        *(
            F.when(train_pair_count >= min_pairs, band)
            for band, min_pairs in reversed(ACTIVITY_BANDS.items())
        )
    )


def compute_metrics_by_group(
    recommendations: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute `subscribers`, `hits`, mean `precision` and mean `recall` for each group."""
    counts = F.count("*").alias("subscribers"), F.sum(_count_hits("program_ids")).alias(
        "hits"
    )
    means = (F.avg(metric).alias(metric) for metric in ("precision", "recall"))
    return (
        with_ranking_metrics(recommendations)
        .groupBy(*group_columns)
        .agg(*counts, *means)
    )


def compute_exposure(recommendations: DataFrame, programs: DataFrame) -> DataFrame:
    """Add to `programs` the number of lists containing each programme (`list_count`) and its `mean_rank` in them."""
    exposure = (
        recommendations.select(F.posexplode("program_ids").alias("place", "program_id"))
        .groupBy("program_id")
        .agg(
            F.count("*").alias("list_count"),
            F.avg(F.col("place") + 1).alias("mean_rank"),
        )
    )
    return programs.join(exposure, "program_id", "left").fillna(0, ["list_count"])


def rmse(prediction: Column | float) -> Column:
    """Return an aggregate expression for the root mean squared error between `prediction` and `rating`."""
    return F.sqrt(F.avg((F.col("rating") - prediction) ** 2))
