"""Build the subscriber-programme interaction matrix in indexed, sparse and dense formats.

A sparse row lists each programme at most once, so its length is bounded by catalogue size rather than log size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.operators.numbering import build_dense_index
from viewrec.operators.pairs import is_rated
from viewrec.schemas import PAIR
from viewrec.session import run_concurrently


@dataclass(frozen=True)
class IndexedMatrix:
    """Interactions keyed by contiguous indices, with the id-to-index mappings."""

    interactions: DataFrame
    subscriber_index: DataFrame
    program_index: DataFrame


def to_weighted_interactions(pairs: DataFrame, observed: Column) -> DataFrame:
    """Convert each `observed` pair to one `interaction` with its rating as the `weight`."""
    return pairs.filter(observed).select(
        *PAIR, F.lit(1).alias("interaction"), F.col("rating").alias("weight")
    )


def build_indexed_matrix(pairs: DataFrame, observed: Column) -> IndexedMatrix:
    """Index all ids in the stored table `pairs`, including those with no `observed` pair."""
    subscribers, programs = run_concurrently(
        pairs.sparkSession,
        [
            lambda: build_dense_index(pairs, "subsr_id", "user_index"),
            lambda: build_dense_index(pairs, "program_id", "item_index"),
        ],
    )
    interactions = (
        to_weighted_interactions(pairs, observed)
        .join(subscribers, "subsr_id")
        .join(programs, "program_id")
    )
    columns = [*PAIR, "user_index", "item_index", "interaction", "weight"]
    return IndexedMatrix(interactions.select(columns), subscribers, programs)


def collect_programs_where(condition: Column) -> Column:
    """Aggregate the distinct programme ids of rows matching `condition` into an ascending array."""
    return F.sort_array(F.collect_set(F.when(condition, F.col("program_id"))))


def build_histories(
    interactions: DataFrame, is_seen: Column, *extra_aggs: Column
) -> DataFrame:
    """Group pairs or events by subscriber and collect the programmes matching `is_seen` as `seen`.

    `extra_aggs` are additional aggregate expressions evaluated per subscriber.
    """
    return interactions.groupBy("subsr_id").agg(
        collect_programs_where(is_seen).alias("seen"), *extra_aggs
    )


def build_subscriber_history(
    interactions: DataFrame, is_seen: Column, subscriber_id: int
) -> DataFrame:
    """Return one subscriber's history as a single row, with an empty `seen` if they have no interactions."""
    # A plain literal would be constant-folded into downstream join conditions, causing nested loop joins.
    join_key = F.coalesce(F.max("subsr_id"), F.lit(subscriber_id)).alias("subsr_id")
    return interactions.filter(F.col("subsr_id") == subscriber_id).agg(
        join_key, collect_programs_where(is_seen).alias("seen")
    )


def build_holdout_histories(split_pairs: DataFrame, observed: Column) -> DataFrame:
    """For each subscriber with a test pair, split their observed programmes into `seen` and held-out `targets`."""
    is_test = F.col("is_test")
    return (
        split_pairs.filter(observed)
        .groupBy("subsr_id")
        .agg(
            collect_programs_where(~is_test).alias("seen"),
            collect_programs_where(is_test).alias("targets"),
        )
        .filter(F.size("targets") > 0)
    )


def build_next_week_histories(first_watches: DataFrame, min_run_week: int) -> DataFrame:
    """Return a row per subscriber and `run_week` >= `min_run_week` where they watched something new the next week.

    `first_watches` has the `log_week` in which each pair was first watched. `seen` holds the programmes watched
    up to and including `run_week`, and `targets` holds those first watched in the following week.
    """

    def filter_by_first_week(condition: Callable[[Column], Column]) -> Column:
        return F.filter("firsts", lambda pair: condition(pair["log_week"]))[
            "program_id"
        ]

    run_week = F.col("run_week")
    return (
        first_watches.groupBy("subsr_id")
        .agg(F.collect_list(F.struct("log_week", "program_id")).alias("firsts"))
        .withColumn("run_week", F.explode(F.array_distinct("firsts.log_week")))
        .withColumn("run_week", run_week - 1)
        .filter(run_week >= min_run_week)
        .select(
            "subsr_id",
            "run_week",
            filter_by_first_week(lambda week: week <= run_week).alias("seen"),
            filter_by_first_week(lambda week: week == run_week + 1).alias("targets"),
        )
    )


def _count_programs(pairs: DataFrame) -> Column:
    return pairs.agg(F.count_distinct("program_id")).scalar()


def build_sparse_rows(pairs: DataFrame) -> DataFrame:
    """Return one row per subscriber with their rated `program_ids` in ascending order and the matching `ratings`."""
    entries = F.sort_array(
        F.collect_list(F.when(is_rated(), F.struct("program_id", "rating")))
    )
    return pairs.groupBy("subsr_id").agg(
        entries["program_id"].alias("program_ids"), entries["rating"].alias("ratings")
    )


def build_rating_rows(pairs: DataFrame) -> DataFrame:
    """Build sparse rows with `empty_cells`, the number of programmes in `pairs` the subscriber has not rated."""
    return build_sparse_rows(pairs).withColumn(
        "empty_cells", _count_programs(pairs) - F.size("program_ids")
    )


def build_seen_rows(pairs: DataFrame, is_seen: Column) -> DataFrame:
    """Return each subscriber's `seen` programmes, with counts of unseen `candidates` and those they interacted with."""
    histories = pairs.groupBy("subsr_id").agg(
        collect_programs_where(is_seen).alias("seen"), F.count("*").alias("touched")
    )
    return histories.select(
        "subsr_id",
        "seen",
        (_count_programs(pairs) - F.size("seen")).alias("candidates"),
        (F.col("touched") - F.size("seen")).alias("touched_candidates"),
    )


def pivot_to_dense_matrix(
    pairs: DataFrame, program_ids: Sequence[int], value_column: Column | str = "rating"
) -> DataFrame:
    """Pivot to one row per subscriber and one column per id in `program_ids`, with null for missing values."""
    return (
        pairs.groupBy("subsr_id")
        .pivot("program_id", list(program_ids))
        .agg(F.max(value_column))
    )
