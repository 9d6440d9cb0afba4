"""Published model bundle: the factor model and the tables required for serving."""

from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.models.factors import SIDE_ID_KEYS, SIDES, FactorModel, stack_sides
from viewrec.operators.logs import (
    get_distinct_ids,
    filter_through_week,
    filter_valid_rows,
    to_watch_events,
)
from viewrec.operators.matrices import build_histories
from viewrec.operators.pairs import is_watched, get_distinct_pairs
from viewrec.operators.recommend import Recommender
from viewrec.sources import Sources, Store

_TABLES = ("catalog", "subscribers", "seen_pairs")


@dataclass(frozen=True)
class ModelBundle:
    """A model packaged with the catalog, subscribers, seen pairs and metrics of its run week.

    Evaluated models also include `subscriber_metrics`, the per-subscriber values averaged into the ranking metrics.
    """

    model: FactorModel
    catalog: DataFrame
    subscribers: DataFrame
    seen_pairs: DataFrame
    run_week: int
    metrics: dict[str, float | None] = field(default_factory=dict)
    run_year: int | None = None
    subscriber_metrics: DataFrame | None = None

    def publish(self, folder: str) -> None:
        """Atomically replace the bundle in `folder`. The previous bundle stays loadable until the commit."""
        table_names = (
            _TABLES
            if self.subscriber_metrics is None
            else (*_TABLES, "subscriber_metrics")
        )
        state = {
            "run_week": self.run_week,
            "run_year": self.run_year,
            "metrics": self.metrics,
            "bundled": table_names,
        }
        store = Store(self.catalog.sparkSession, folder)
        self.model.save(
            store, {name: getattr(self, name) for name in table_names}, **state
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest bundle from `folder`, raising `IncompleteStoreError` if any part is missing."""
        store = Store(spark, folder)
        table_names = store.state.get("bundled", _TABLES)
        store.verify(table_names)
        state = {
            name: store.state.get(name) for name in ("run_week", "run_year", "metrics")
        }
        return cls(
            FactorModel.load(store),
            **{name: store.read(name) for name in table_names},
            **state
        )

    def lists(self) -> DataFrame:
        """Recommend catalog programs known to the model for every subscriber, reading only the bundle."""
        subscriber_ids = get_distinct_ids(self.subscribers, "subsr_id")
        histories = subscriber_ids.join(
            build_histories(self.seen_pairs, F.lit(True)), "subsr_id", "left"
        )
        return Recommender(
            self.model,
            self.model.programs.join(self.catalog, "program_id", "left_semi"),
        ).lists(histories)

    def inventory(self) -> DataFrame:
        """Return each factor row with `run_week`, its `seen_pairs` count and a `listed` flag for bundled IDs."""
        listed_ids = stack_sides(
            get_distinct_ids(self.subscribers, "subsr_id"),
            get_distinct_ids(self.catalog, "program_id"),
        )
        seen_counts = stack_sides(
            *(self.seen_pairs.groupBy(key).count() for key in SIDES.values())
        )
        return (
            self.model.stacked()
            .select(
                *SIDE_ID_KEYS, F.lit(self.run_week).alias("run_week"), "bias", "factors"
            )
            .join(
                seen_counts.withColumnRenamed("count", "seen_pairs"),
                SIDE_ID_KEYS,
                "left",
            )
            .join(listed_ids.withColumn("listed", F.lit(True)), SIDE_ID_KEYS, "left")
            .fillna({"seen_pairs": 0, "listed": False})
        )


def publish_stored_model(
    sources: Sources, output: str, week: int, year: int | None = None
) -> None:
    """Publish the stored model as a bundle, using the pairs watched through `week` as its seen pairs."""
    seen_pairs = get_distinct_pairs(
        filter_through_week(to_watch_events(sources.watches), week, year).filter(
            is_watched()
        )
    )
    model = FactorModel.from_sources(sources)
    ModelBundle(
        model,
        filter_valid_rows(sources.catalog),
        sources.subscribers,
        seen_pairs,
        week,
        run_year=year,
    ).publish(output)
