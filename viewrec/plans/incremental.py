"""Incremental aggregates that merge new weeks without reprocessing earlier logs."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.operators.activity import (
    build_audience_sketches,
    estimate_cumulative_audience,
)
from viewrec.operators.pairs import aggregate_pair_totals
from viewrec.plans.prepare import load_source_events
from viewrec.schemas import PAIR
from viewrec.sources import Sources, Store

_PAIR_AGGREGATES = {
    "rating": F.max,
    "watch_cnt": F.sum,
    "click_cnt": F.sum,
    "last_click": F.max,
}


def merge_pair_totals(
    sources: Sources, output: str, weeks: Collection[int]
) -> DataFrame:
    """Merge `weeks` into the stored per-pair `totals` and return the totals over all merged weeks.

    Each week is a partition holding only that week's pairs, and partitions are aggregated on read, so a merge
    never reads or rewrites other weeks. Reprocessing a week overwrites its partition, which makes the merge
    idempotent and picks up late-arriving rows. Empty weeks are not recorded as merged.
    """
    store = Store(sources.spark, output)
    weekly_totals = aggregate_pair_totals(
        load_source_events(sources).filter(F.col("log_week").isin(list(weeks))),
        "log_week",
    )
    transaction = store.change()
    updates = weekly_totals.fillna(0, ["watch_cnt", "click_cnt"]).drop("last_seen")
    written_weeks = transaction.replace_parts("totals", updates, F.col("log_week"))
    transaction.commit(
        merged_weeks=sorted({*store.state.get("merged_weeks", []), *written_weeks})
    )
    return read_pair_totals(store)


def read_pair_totals(store: Store) -> DataFrame:
    """Aggregate the weekly totals written by `merge_pair_totals` into one row per pair."""
    return (
        store.read("totals")
        .groupBy(PAIR)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in _PAIR_AGGREGATES.items()))
    )


def update_audience_summaries(
    sources: Sources, output: str, weeks: Collection[int] | None = None
) -> DataFrame:
    """Update the audience `summaries` for `weeks` (default: all) and estimate the cumulative audience per week.

    Estimates use only the stored sketches. Reprocessing a week, e.g. for late-arriving rows, overwrites its sketches.
    """
    store = Store(sources.spark, output)
    events = load_source_events(sources)
    if weeks is None:
        summaries = build_audience_sketches(events)
    else:
        is_target_week = F.col("log_week").isin(list(weeks))
        summaries = build_audience_sketches(events.filter(is_target_week))
        if "summaries" in store:
            summaries = summaries.unionByName(
                store.read("summaries").filter(~is_target_week)
            )
    store.publish({"summaries": summaries})
    return estimate_cumulative_audience(store.read("summaries"))
