"""Recommendation lists from a factor model.

A *list* is one row per subscriber with the arrays `program_ids` and `scores`, best first. In this form the
metrics, the wide table and the JSON documents need no further shuffle.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.models.factors import FactorModel
from viewrec.operators.logs import get_distinct_ids
from viewrec.operators.matching import Matcher, RankingConfig, find_top_queries_per_item
from viewrec.operators.matrices import build_subscriber_history
from viewrec.operators.shortlists import match_shortlists

LIST_LENGTH = 10


def _build_item_vectors(model: FactorModel, candidates: DataFrame | None) -> DataFrame:
    items = model.programs
    if candidates is not None:
        items = get_distinct_ids(candidates, "program_id").join(
            items, "program_id", "left"
        )
    return items.select(
        F.col("program_id").alias("id"),
        F.coalesce("bias", F.lit(0.0)).alias("bias"),
        "factors",
    )


def _build_query_vectors(model: FactorModel, histories: DataFrame) -> DataFrame:
    queries = histories.join(
        model.subscribers.select("subsr_id", "bias", "factors"), "subsr_id", "left"
    )
    offset = F.lit(model.global_mean) + F.coalesce("bias", F.lit(0.0))
    return queries.withColumn("bias", offset).withColumnsRenamed(
        {"subsr_id": "id", "seen": "excluded"}
    )


def _to_recommendation_lists(matches: DataFrame) -> DataFrame:
    return matches.withColumnsRenamed({"id": "subsr_id", "ids": "program_ids"})


class Recommender:
    """Ranks the programmes in `candidates`, or all of the model's programmes by default. Build once and reuse."""

    def __init__(
        self,
        model: FactorModel,
        candidates: DataFrame | None = None,
        length: int = LIST_LENGTH,
    ):
        self._model = model
        self._matcher = Matcher(
            _build_item_vectors(model, candidates),
            model.components,
            RankingConfig(length, model.rating_range),
        )

    def lists(self, histories: DataFrame) -> DataFrame:
        """Return the exact list per subscriber in `histories`, excluding `seen` programmes and keeping other columns."""
        return _to_recommendation_lists(
            self._matcher.match(_build_query_vectors(self._model, histories))
        )

    def single_list(
        self, subscriber_id: int, df: DataFrame, is_seen: Column
    ) -> DataFrame:
        """Return one subscriber's list, reading only their own pairs or events and their own factors."""
        model = replace(
            self._model,
            subscribers=self._model.subscribers.filter(
                F.col("subsr_id") == subscriber_id
            ),
        )
        return _to_recommendation_lists(
            self._matcher.match(
                _build_query_vectors(
                    model, build_subscriber_history(df, is_seen, subscriber_id)
                )
            )
        )


def recommend_approximate(
    model: FactorModel,
    candidates: DataFrame,
    histories: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Approximate `Recommender.lists` by scoring only the shortlist for each subscriber's cluster."""
    subscriber_vectors = model.subscribers.withColumnRenamed("subsr_id", "id")
    queries = _build_query_vectors(model, histories)
    items = _build_item_vectors(model, candidates)
    return _to_recommendation_lists(
        match_shortlists(
            queries,
            items,
            subscriber_vectors,
            model.components,
            RankingConfig(length, model.rating_range),
        )
    )


def find_target_audiences(
    model: FactorModel, programs: DataFrame, histories: DataFrame, size: int
) -> DataFrame:
    """For each of the `programs`, find the `size` top-scoring subscribers in `histories` who have not `seen` it."""
    matches = find_top_queries_per_item(
        _build_query_vectors(model, histories),
        _build_item_vectors(model, programs),
        model.components,
        RankingConfig(size),
    )
    entries = matches.select(
        "id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "entry")
    )
    entries = entries.select("id", F.col("place") + 1, "entry.ids", "entry.scores")
    return entries.toDF("program_id", "rank", "subsr_id", "pred_rating")


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists to one row per recommendation: `subsr_id`, 1-based `rank`, `program_id` and `pred_rating`."""
    entries = lists.select(
        "subsr_id", "scores", F.posexplode("program_ids").alias("place", "program_id")
    )
    position = F.col("place")
    score = F.col("scores")[position]
    return entries.select(
        "subsr_id",
        (position + 1).alias("rank"),
        "program_id",
        score.alias("pred_rating"),
    )


def to_wide_lists(lists: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Convert lists to one column per rank, with the best in `vod_0`; short lists are padded with nulls."""
    return lists.select(
        "subsr_id",
        *(F.get("program_ids", index).alias(f"vod_{index}") for index in range(length)),
    )


def diff_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the pairs whose `change` is `added`, `dropped` or `moved`, with their `old_rank` and `new_rank`."""
    old_df, new_df = (
        lists.select("subsr_id", F.col("program_ids").alias(name))
        for name, lists in (("old", old_lists), ("new", new_lists))
    )
    all_program_ids = F.array_distinct(
        F.flatten(F.array_compact(F.array("old", "new")))
    )
    rank_cols = {
        f"{name}_rank": F.nullifzero(F.array_position(name, F.col("program_id"))).cast(
            "int"
        )
        for name in ("old", "new")
    }
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    change_type = (
        F.when(old_rank.isNull(), "added")
        .when(new_rank.isNull(), "dropped")
        .when(old_rank != new_rank, "moved")
    )
    return (
        old_df.join(new_df, "subsr_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .withColumn("program_id", F.explode(all_program_ids))
        .withColumns(rank_cols)
        .select(
            "subsr_id", "program_id", change_type.alias("change"), old_rank, new_rank
        )
        .filter(F.col("change").isNotNull())
    )
