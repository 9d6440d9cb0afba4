"""Recommendations from a global programme ranking shared by all subscribers, such as most-watched first.

Candidates are not scored per subscriber. A subscriber who has seen s programmes gets their top n from the
first n + s positions, so the cost scales with history size rather than catalogue size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrec.functions.numbers import share
from viewrec.functions.times import LAST_WEEK, cutoffs_including_week
from viewrec.operators.links import repartition_by_subscriber
from viewrec.operators.numbering import number_rows
from viewrec.operators.pairs import is_watched, get_pair_first_weeks
from viewrec.operators.recommend import LIST_LENGTH
from viewrec.schemas import PAIR
from viewrec.session import run_concurrently
from viewrec.sources.scratch import materialize


def count_viewers(pairs: DataFrame) -> DataFrame:
    """Count the watched pairs of each programme in `pairs` as `viewers`."""
    return pairs.groupBy("program_id").agg(F.count_if(is_watched()).alias("viewers"))


def _first_unseen_ranks(seen: Column, length: int) -> Column:
    return F.slice(
        F.array_except(
            F.sequence(F.lit(0).cast("long"), F.size(seen) + length - 1), seen
        ),
        1,
        length,
    )


def recommend_from_global_ranking(
    subscribers: DataFrame,
    seen_pairs: DataFrame,
    programs: DataFrame,
    score: Column,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the top unseen `programs` to each subscriber by descending `score`, breaking ties by lowest id.

    `subscribers` must be distinct. Returns a row per recommendation: its columns, a 1-based `rank` and those of `programs`.
    """
    ranking = number_rows(programs, [score.desc(), "program_id"], "place")
    ranked_seen_pairs = seen_pairs.select(PAIR).join(ranking, "program_id")
    seen_ranks = ranked_seen_pairs.groupBy("subsr_id").agg(
        F.collect_set("place").alias("taken")
    )
    unseen_ranks = _first_unseen_ranks(F.coalesce("taken", F.array()), length)
    entry = F.posexplode(unseen_ranks).alias("index", "place")
    entries = (
        subscribers.join(seen_ranks, "subsr_id", "left")
        .select(*subscribers.columns, entry)
        .join(ranking, "place")
    )
    return entries.select(
        *subscribers.columns, (F.col("index") + 1).alias("rank"), *programs.columns
    )


def _rank_programs_by_week(pairs: DataFrame, first_week: int) -> DataFrame:
    """Return each programme's 0-based rank (`place`) and the programme count (`charted`) per cutoff with test data."""
    new_viewers = pairs.groupBy("program_id", "log_week").count()
    testable_cutoffs = pairs.select(
        (F.col("log_week") - 1).alias("run_week")
    ).distinct()
    viewer_counts = (
        new_viewers.withColumn(
            "run_week", F.explode(cutoffs_including_week("log_week", first_week))
        )
        .join(F.broadcast(testable_cutoffs), "run_week", "left_semi")
        .groupBy("run_week", "program_id")
        .agg(F.sum("count").alias("viewers"))
    )
    numbered = number_rows(
        viewer_counts, ["run_week", F.desc("viewers"), "program_id"], "number"
    )
    week_offsets = numbered.groupBy("run_week").agg(
        F.min("number").alias("first"), F.count("*").alias("charted")
    )
    rank = (F.col("number") - F.col("first")).alias("place")
    return numbered.join(F.broadcast(week_offsets), "run_week").select(
        "run_week", "program_id", rank, "charted"
    )


def _build_weekly_test_sets(pairs: DataFrame, first_week: int) -> DataFrame:
    """Count the next week's new pairs (`targets`) and prior pairs (`history`) per subscriber and cutoff with test data."""
    new_counts = pairs.groupBy(
        "subsr_id", (F.col("log_week") - 1).alias("run_week")
    ).agg(F.count("*").alias("targets"))
    history_size = F.sum("targets").over(
        Window.partitionBy("subsr_id").orderBy("run_week")
    ) - F.col("targets")
    return new_counts.withColumn("history", history_size).filter(
        F.col("run_week") >= first_week
    )


def backtest_popularity(
    events: DataFrame, first_week: int, length: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate most-watched recommendations against the next week's new pairs at each cutoff from `first_week` on."""
    pairs = materialize(
        get_pair_first_weeks(events.filter(is_watched())).select(*PAIR, "log_week")
    )
    rankings, test_sets = run_concurrently(
        events.sparkSession,
        [
            lambda: materialize(_rank_programs_by_week(pairs, first_week)),
            lambda: materialize(_build_weekly_test_sets(pairs, first_week)),
        ],
    )
    is_target = F.col("log_week") > F.col("run_week")
    rank = F.col("place")
    recommended_ranks = _first_unseen_ranks(
        F.collect_list(F.when(~is_target, rank)), length
    )
    subscriber_hits = (
        repartition_by_subscriber(pairs, fan_out=LAST_WEEK - first_week)
        .join(test_sets, "subsr_id")
        .filter(F.col("log_week") <= F.col("run_week") + 1)
        .join(rankings, ["run_week", "program_id"])
        .filter(rank < F.col("history") + length)
        .groupBy("subsr_id", "run_week", "targets", "history", "charted")
        .agg(
            F.size(
                F.array_intersect(
                    recommended_ranks, F.collect_list(F.when(is_target, rank))
                )
            ).alias("hits")
        )
    )
    sums = subscriber_hits.groupBy("run_week").agg(
        F.sum("hits").alias("hits"),
        F.sum(
            share("hits", F.least(F.lit(length), F.col("charted") - F.col("history")))
        ).alias("precision"),
        F.sum(share("hits", "targets")).alias("recall"),
    )
    weekly = (
        test_sets.groupBy("run_week")
        .agg(F.count("*").alias("subscribers"))
        .join(sums, "run_week", "left")
        .fillna(0)
    )
    return weekly.withColumns(
        {
            metric: F.col(metric) / F.col("subscribers")
            for metric in ("precision", "recall")
        }
    )
