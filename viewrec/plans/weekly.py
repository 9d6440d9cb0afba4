"""Weekly job: advance the cutoff by a week, evaluate and refit the ranking model, and publish it with its metrics."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.models import Warp, fit_ranking
from viewrec.models.gradient import GradientLearner
from viewrec.operators.pairs import is_watched
from viewrec.operators.recommend import explode_lists
from viewrec.operators.subscribers import filter_below_max_logged_id
from viewrec.plans.bundle import ModelBundle
from viewrec.plans.cursor import WeekCursor
from viewrec.plans.evaluation import (
    EvaluationResult,
    evaluate_and_refit,
    build_serving_lists,
)
from viewrec.plans.prepare import build_ratings_table, build_serving_tables
from viewrec.schemas import PAIR
from viewrec.session import run_concurrently
from viewrec.sources import Sources, Store
from viewrec.sources.dashboard import MetricHistory

logger = logging.getLogger(__name__)

# First cutoff week (inclusive). Logs start in week 31, so this covers ten weeks.
FIRST_WEEK = 40


@dataclass(frozen=True)
class WeeklyJob:
    """Maintains the model bundle in `<output>/model` and the metric history in `<output>/metrics`.

    All state is stored in `output`. A week is complete only once its metrics are recorded. This is the last
    step of a run, so a retry reprocesses an incomplete week and never skips or duplicates one. Each run
    recomputes all data up to the cutoff, because the test set depends on all pairs and late-arriving rows
    must be included.

    If `year` is set, a run includes all data through that year's week, and the cursor rolls over into later
    years. A week is processed only once the watch log extends past it, unless `logs_complete` indicates that
    no more rows will arrive.
    """

    sources: Sources
    output: str
    first_week: int = FIRST_WEEK
    learner: GradientLearner = Warp()
    year: int | None = None
    logs_complete: bool = False

    def history(self) -> MetricHistory:
        """Return the currently stored metric history."""
        return MetricHistory(self.sources.spark, f"{self.output}/metrics")

    def bundle(self) -> ModelBundle:
        """Load the currently published model bundle."""
        return ModelBundle.load(self.sources.spark, f"{self.output}/model")

    def next_week(self) -> WeekCursor:
        """Return the next week to process."""
        if (last_finished := self.history().last_finished()) is None:
            return WeekCursor(self.first_week, self.year)
        week, year = last_finished
        return WeekCursor(week, year or self.year).following()

    def publish_model(self, cursor: WeekCursor) -> EvaluationResult:
        """Evaluate and refit on data through `cursor` and overwrite the bundle without advancing the stored cursor."""
        return self._publish(cursor, build_ratings_table(self.sources, *cursor))

    def _publish(self, cursor: WeekCursor, ratings: DataFrame) -> EvaluationResult:
        tables = build_serving_tables(self.sources, ratings)
        fit = partial(fit_ranking, observed=is_watched(), learner=self.learner)
        result = evaluate_and_refit(ratings, is_watched(), tables["subscribers"], fit)
        ModelBundle(
            result.model.trained_through(*cursor),
            **tables,
            seen_pairs=ratings.filter(is_watched()).select(PAIR),
            run_week=cursor.week,
            run_year=cursor.year,
            metrics=result.metrics,
            subscriber_metrics=result.subscriber_metrics(),
        ).publish(f"{self.output}/model")
        return result

    def run(self, cursor: WeekCursor | None = None) -> DataFrame:
        """Process `cursor` (default: the next week) and return one row with `run_week`, pair counts and six metrics."""
        cursor = cursor or self.next_week()
        if not self.logs_complete:
            cursor.require_arrived(self.sources.watches)
        logger.info("starting %s", cursor)
        ratings = build_ratings_table(
            self.sources, *cursor, figures=[F.count("*").alias("log_rows")]
        )
        actions = [
            partial(self._publish, cursor, ratings.drop("log_rows")),
            ratings.agg(F.sum("log_rows")).first,
        ]
        result, (log_row_count,) = run_concurrently(self.sources.spark, actions)
        counts = {
            "log_rows": log_row_count or 0,
            "watched_pairs": result.observed_pairs,
        }
        self.history().record(cursor.week, result.metrics, cursor.year, **counts)
        logger.info("finished %s with %s: %s", cursor, counts, result.metrics)
        return result.as_row("watched_pairs").select(
            F.lit(cursor.week).alias("run_week"), "*"
        )


def run_weekly(
    sources: Sources,
    output: str,
    first_week: int = FIRST_WEEK,
    learner: GradientLearner = Warp(),
    week: int | None = None,
    year: int | None = None,
    logs_complete: bool = False,
) -> DataFrame:
    """Evaluate, refit and publish the ranking model with its metrics for `week` (default: the next week)."""
    job = WeeklyJob(sources, output, first_week, learner, year, logs_complete)
    return job.run(None if week is None else WeekCursor(week, year))


def publish_refitted_lists(
    sources: Sources,
    output: str,
    week: int,
    year: int | None = None,
    learner: GradientLearner = Warp(),
) -> DataFrame:
    """Fit on all data through `week` and overwrite `lists` with recommendations for eligible subscribers."""
    ratings = build_ratings_table(sources, week, year)
    model = fit_ranking(ratings, is_watched(), learner)
    recommendations = build_serving_lists(
        model,
        ratings,
        is_watched(),
        filter_below_max_logged_id(sources.subscribers, ratings),
    )
    store = Store(sources.spark, output)
    store.publish(
        {"lists": explode_lists(recommendations)}, run_week=week, run_year=year
    )
    return store.read("lists")
