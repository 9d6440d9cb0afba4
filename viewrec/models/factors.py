"""A factor model stored as two tables: `bias` and `factors` for each subscriber and for each programme."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.functions.numbers import clip
from viewrec.functions.vectors import dot, require_width
from viewrec.sources import Sources, Store

RATING_RANGE = (0.0, 1.0)
SIDES = {"subscriber": "subsr_id", "program": "program_id"}
SIDE_ID_KEYS = ["side", "id"]
MODEL_TABLES = ("user_factors", "program_factors")


def stack_sides(subscribers: DataFrame, programs: DataFrame) -> DataFrame:
    """Union subscriber and programme tables with matching value columns into one keyed by `side` and `id`."""
    subscriber_rows, program_rows = (
        df.select(
            F.lit(side).alias("side"), F.col(key).alias("id"), *df.drop(key).columns
        )
        for (side, key), df in zip(SIDES.items(), (subscribers, programs))
    )
    return subscriber_rows.unionByName(program_rows)


def split_sides(stacked: DataFrame) -> list[DataFrame]:
    """Split a stacked table into its subscriber and programme tables."""
    return [
        stacked.filter(F.col("side") == side).drop("side").withColumnRenamed("id", key)
        for side, key in SIDES.items()
    ]


@dataclass(frozen=True)
class FactorModel:
    """Scores a pair as `global_mean` plus both biases plus the dot product; unknown ids contribute zero.

    A model that predicts ratings has a `rating_range` to which predictions are clipped. `parameters`
    records how it was trained.
    """

    subscribers: DataFrame
    programs: DataFrame
    components: int
    global_mean: float = 0.0
    rating_range: Sequence[float] | None = None
    parameters: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_sources(cls, sources: Sources) -> Self:
        """Load the model stored with the source tables."""
        return cls(
            sources.subscriber_factors,
            sources.program_factors,
            **sources.model_settings,
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the latest model saved to `store`; raise `IncompleteStoreError` if any part is missing."""
        store.verify(MODEL_TABLES)
        return cls(*map(store.read, MODEL_TABLES), **store.state["model"])

    def save(
        self, store: Store, tables: dict[str, DataFrame] | None = None, **state: Any
    ) -> None:
        """Overwrite the model in `store`, in a single commit with any additional `tables` and `state`."""
        settings = {
            name: getattr(self, name)
            for name in ("components", "global_mean", "rating_range", "parameters")
        }
        factors = dict(zip(MODEL_TABLES, (self.subscribers, self.programs)))
        store.publish(factors | (tables or {}), model=settings, **state)

    def trained_through(self, week: int, year: int | None = None) -> Self:
        """Return a copy of the model with its last training week recorded in the `cut` parameter."""
        return replace(self, parameters=self.parameters | {"cut": [week, year]})

    def stacked(self) -> DataFrame:
        """Return the union of both tables, keyed by `side` and `id`."""
        return stack_sides(self.subscribers, self.programs)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Return `pairs` with the unclipped `score` and the `known_subscriber` and `known_program` flags.

        Subscribers are joined first, while the rows are narrow. The programme table is broadcast if it is small
        enough; otherwise, adaptive query execution splits the skewed partitions of popular programmes.
        """
        factors = require_width("factors", self.components)
        subscribers = self.subscribers.select("subsr_id", "bias", factors).toDF(
            "subsr_id", "own_bias", "taste"
        )
        programs = self.programs.select("program_id", "bias", factors).toDF(
            "program_id", "appeal", "traits"
        )
        score = F.lit(self.global_mean)
        for term in (
            F.col("own_bias"),
            F.col("appeal"),
            dot("taste", "traits", self.components),
        ):
            score += F.coalesce(term.cast("double"), F.lit(0.0))
        return (
            pairs.join(subscribers, "subsr_id", "left")
            .join(programs, "program_id", "left")
            .select(
                *pairs.columns,
                score.alias("score"),
                F.col("own_bias").isNotNull().alias("known_subscriber"),
                F.col("appeal").isNotNull().alias("known_program"),
            )
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return `pairs` with `pred_rating`: the score, clipped if the model has a rating range."""
        prediction = (
            clip(F.col("score"), *self.rating_range)
            if self.rating_range
            else F.col("score")
        )
        return self.score(pairs).select(*pairs.columns, prediction.alias("pred_rating"))
