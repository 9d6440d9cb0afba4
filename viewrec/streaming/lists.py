"""Streaming jobs that refresh recommendation lists from live viewing events and measure their uptake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrec.models import FactorModel
from viewrec.operators.matrices import build_histories
from viewrec.operators.pairs import is_watched
from viewrec.operators.recommend import Recommender
from viewrec.schemas import PAIR
from viewrec.sources import Store
from viewrec.sources.keyed import KeyedTable, LatestRowTable, AggregateTable
from viewrec.streaming.runtime import upsert_batches


def fresh_lists_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_list_refresh`, with one recommendation list per viewer."""
    return LatestRowTable(Store(spark, output), "lists", ["subsr_id"])


def start_list_refresh(
    events: DataFrame, model: FactorModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that re-ranks the model's programmes for the subscribers with viewings in each micro-batch.

    The streaming state holds each viewer's set of watched programmes, which is bounded by the catalogue size.
    """
    histories = build_histories(events.filter(is_watched()), is_watched())
    table = fresh_lists_table(events.sparkSession, output)
    return upsert_batches(histories, table, interval, Recommender(model).lists)


def list_uptake_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_list_uptake`."""
    return AggregateTable(
        Store(spark, output),
        "uptake",
        ["log_date"],
        {"viewings": F.sum, "recommended": F.sum},
    )


def start_list_uptake(
    events: DataFrame,
    lists: DataFrame,
    after_week: int,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts daily `viewings` after `after_week`, and those `recommended` by the stored `lists`.

    Each micro-batch is pre-aggregated by pair and day before the join, which limits skew from very active accounts.
    An inner join lets Spark broadcast a small batch instead of shuffling the lists.
    """
    watches_after_cutoff = events.filter(
        is_watched() & (F.col("log_week") > after_week)
    )
    viewings = watches_after_cutoff.select(*PAIR, F.to_date("log_dt").alias("log_date"))

    def compute_uptake(batch: DataFrame) -> DataFrame:
        hits = (
            batch.groupBy(*PAIR, "log_date")
            .agg(F.count("*").alias("recommended"))
            .join(lists, "subsr_id")
            .filter(F.array_contains("program_ids", F.col("program_id")))
            .select("log_date", F.lit(0).alias("viewings"), "recommended")
        )
        return batch.select(
            "log_date", F.lit(1).alias("viewings"), F.lit(0).alias("recommended")
        ).unionByName(hits)

    return upsert_batches(
        viewings,
        list_uptake_table(events.sparkSession, output),
        interval,
        compute_uptake,
    )
