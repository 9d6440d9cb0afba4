"""Holdout evaluation: the six dashboard metrics, metric history and model selection."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.numbers import round_metric
from viewrec.models import FactorModel, fit_ranking
from viewrec.models.gradient import GradientLearner
from viewrec.operators.holdout import mark_holdout, mask_test_ratings
from viewrec.operators.logs import to_watch_events
from viewrec.operators.matrices import (
    build_histories,
    build_holdout_histories,
    build_next_week_histories,
)
from viewrec.operators.metrics import (
    RANKING_METRICS,
    compute_list_diversity,
    compute_quality_metrics,
    compute_metrics_by_group,
    with_ranking_metrics,
)
from viewrec.operators.pairs import is_watched, get_pair_first_weeks
from viewrec.operators.recommend import LIST_LENGTH, Recommender
from viewrec.plans.prepare import build_ratings_table, load_source_events
from viewrec.session import run_concurrently
from viewrec.sources import Sources, dashboard
from viewrec.sources.scratch import materialize

FitFunction = Callable[[DataFrame], FactorModel]

SNAPSHOT_FILE = "metrics.json"


@dataclass(frozen=True)
class EvaluationResult:
    """A model fitted on all observed pairs, with its six rounded metrics and the observed and test pair counts.

    `tested` holds the test subscribers' `targets` and their recommendations from the fit that held those targets out.
    """

    model: FactorModel
    observed_pairs: int
    test_pairs: int
    metrics: dict[str, float | None]
    tested: DataFrame

    def subscriber_metrics(self) -> DataFrame:
        """Return each test subscriber's `targets` count, `recommended` programs and four ranking metrics."""
        detail_cols = F.size("targets").cast("long").alias("targets"), F.col(
            "program_ids"
        ).alias("recommended")
        return with_ranking_metrics(self.tested).select(
            "subsr_id", *detail_cols, *RANKING_METRICS
        )

    def as_row(self, observed_col_name: str) -> DataFrame:
        """Return the counts and metrics as a single row, with the observed pair count in `observed_col_name`."""
        counts = {observed_col_name: self.observed_pairs, "test_pairs": self.test_pairs}
        return self.model.programs.sparkSession.range(1, numPartitions=1).select(
            *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
            *(
                F.lit(value).cast("double").alias(name)
                for name, value in self.metrics.items()
            ),
        )


def fit_and_recommend_holdout(
    split_pairs: DataFrame, observed: Column, fit: FitFunction
) -> DataFrame:
    """Fit with the test ratings masked and return the test subscribers' recommendations and `targets`."""
    return Recommender(fit(mask_test_ratings(split_pairs)), split_pairs).lists(
        build_holdout_histories(split_pairs, observed)
    )


def prepare_holdout(
    model: FactorModel,
    pairs: DataFrame,
    observed: Column,
    list_length: int = LIST_LENGTH,
) -> tuple[Recommender, DataFrame]:
    """Return a recommender over `pairs` and the test subscribers' histories, without refitting the model."""
    recommender, split_pairs = run_concurrently(
        pairs.sparkSession,
        [
            partial(Recommender, model, pairs, list_length),
            partial(mark_holdout, pairs, observed),
        ],
    )
    return recommender, build_holdout_histories(split_pairs, observed)


def recommend_for_holdout(
    model: FactorModel,
    pairs: DataFrame,
    observed: Column,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the test subscribers' recommendations and `targets`, without refitting the model."""
    recommender, test_histories = prepare_holdout(model, pairs, observed, list_length)
    return recommender.lists(test_histories)


def build_serving_lists(
    model: FactorModel, pairs: DataFrame, is_seen: Column, subscribers: DataFrame
) -> DataFrame:
    """Build recommendation lists for the `subscribers` present in `pairs`, with no holdout."""
    return Recommender(model, pairs).lists(
        build_histories(pairs, is_seen).join(subscribers, "subsr_id", "left_semi")
    )


def _collect_rounded_metrics(
    metrics_df: DataFrame, metric_cols: Sequence[str], *count_cols: str
) -> dict:
    return (
        metrics_df.select(
            *count_cols,
            *(round_metric(F.col(name)).alias(name) for name in metric_cols),
        )
        .first()
        .asDict()
    )


def _compute_test_metrics(lists: DataFrame) -> dict:
    return _collect_rounded_metrics(
        compute_quality_metrics(lists),
        [*RANKING_METRICS, "test_diversity"],
        "test_pairs",
    )


def _compute_overall_diversity(lists: DataFrame) -> dict:
    return _collect_rounded_metrics(
        compute_list_diversity(lists).withColumnRenamed("diversity", "all_diversity"),
        ["all_diversity"],
    )


def evaluate_and_refit(
    pairs: DataFrame, observed: Column, subscribers: DataFrame, fit: FitFunction
) -> EvaluationResult:
    """Compute five metrics on a 25% holdout, and refit on all pairs for serving and `all_diversity`.

    The two fits are independent, so they run concurrently on the materialized `pairs` table.
    """

    def evaluate() -> tuple[DataFrame, dict]:
        split_pairs = materialize(mark_holdout(pairs, observed))
        test_lists = materialize(
            fit_and_recommend_holdout(split_pairs, observed, fit).drop("scores")
        )
        return test_lists, _compute_test_metrics(test_lists)

    def refit() -> tuple[FactorModel, dict]:
        model = fit(pairs)
        return model, _compute_overall_diversity(
            build_serving_lists(model, pairs, observed, subscribers)
        )

    actions = [evaluate, refit, pairs.filter(observed).count]
    (test_lists, test_metrics), (model, overall_metrics), observed_count = (
        run_concurrently(pairs.sparkSession, actions)
    )
    return EvaluationResult(
        model,
        observed_count,
        test_metrics.pop("test_pairs"),
        test_metrics | overall_metrics,
        test_lists,
    )


def publish_metrics_snapshot(sources: Sources, output: str) -> DataFrame:
    """Evaluate the stored model on all six metrics, overwrite the dashboard snapshot and read it back."""
    pairs = build_ratings_table(sources)
    recommender, test_histories = prepare_holdout(
        FactorModel.from_sources(sources), pairs, is_watched()
    )
    serving_histories = build_histories(pairs, is_watched()).join(
        sources.subscribers, "subsr_id", "left_semi"
    )
    actions = [
        lambda: _compute_test_metrics(recommender.lists(test_histories)),
        lambda: _compute_overall_diversity(recommender.lists(serving_histories)),
    ]
    test_metrics, overall_metrics = run_concurrently(sources.spark, actions)
    dashboard.write_snapshot(
        sources.spark, f"{output}/{SNAPSHOT_FILE}", test_metrics | overall_metrics
    )
    return dashboard.read_snapshot(sources.spark, f"{output}/{SNAPSHOT_FILE}")


def track_stored_model(
    sources: Sources, output: str, weeks: Sequence[int]
) -> DataFrame:
    """Record the stored model's ranking metrics for each cutoff week in the order given, and return the history.

    The logs are read once for all weeks. Existing metrics for a week are overwritten.
    """
    model = FactorModel.from_sources(sources)
    first_weeks = materialize(
        get_pair_first_weeks(load_source_events(sources, max(weeks)))
    )

    def evaluate_week(week: int) -> dict:
        test_lists = recommend_for_holdout(
            model,
            first_weeks.filter(F.col("log_week") <= week),
            F.col("watched_week") <= week,
        )
        return _collect_rounded_metrics(
            compute_quality_metrics(test_lists), RANKING_METRICS
        )

    cutoffs = sorted(set(weeks))
    metrics_by_week = dict(
        zip(
            cutoffs,
            run_concurrently(
                sources.spark, [partial(evaluate_week, week) for week in cutoffs]
            ),
        )
    )
    for week in weeks:
        dashboard.MetricHistory(sources.spark, output).record(
            week, metrics_by_week[week]
        )
    return (
        dashboard.MetricHistory(sources.spark, output)
        .read()
        .select("run_week", "metric", "value")
    )


def backtest_stored_model(sources: Sources, first_week: int) -> DataFrame:
    """Evaluate the stored model on the next week's new pairs at every cutoff from `first_week` onward.

    A random split leaks future views into training; this backtest only predicts forward in time. It starts no
    earlier than the model's training cutoff and raises `ValueError` if the model was trained on the full logs.
    Candidates are the programs known to the model, and the output columns match the popularity backtest.
    """
    model = FactorModel.from_sources(sources)
    watch_events = to_watch_events(sources.watches).filter(is_watched())
    if model.parameters and "cut" not in model.parameters:
        raise ValueError(
            "this model was trained on whole logs, so no week is new to it"
        )
    last_trained_week, year = model.parameters.get("cut", (0, None))
    if year is not None:
        # Map earlier years to week 0 so they count as history regardless of their week numbers.
        week = F.when(F.year("log_dt") == year, F.col("log_week")).otherwise(0)
        watch_events = watch_events.filter(F.year("log_dt") <= year).withColumn(
            "log_week", week
        )
    test_histories = build_next_week_histories(
        get_pair_first_weeks(watch_events), max(first_week, last_trained_week)
    )
    return compute_metrics_by_group(
        Recommender(model).lists(test_histories), ["run_week"]
    )


def compare_learners(
    sources: Sources, learners: Sequence[GradientLearner]
) -> DataFrame:
    """Train every learner on the same split and flag the `best` by highest recall, then fewest components."""
    split_pairs = materialize(mark_holdout(build_ratings_table(sources), is_watched()))

    def run_trial(trial_index: int, learner: GradientLearner) -> DataFrame:
        test_lists = fit_and_recommend_holdout(
            split_pairs,
            is_watched(),
            partial(fit_ranking, observed=is_watched(), learner=learner),
        )
        trial_cols = {
            "number": F.lit(trial_index),
            "loss": F.lit(learner.loss),
            "components": F.lit(learner.components),
        }
        metrics_df = compute_quality_metrics(test_lists).withColumns(trial_cols)
        return materialize(
            metrics_df.select(*trial_cols, "test_subscribers", "precision", "recall")
        )

    trials = run_concurrently(
        sources.spark,
        [partial(run_trial, *trial_args) for trial_args in enumerate(learners)],
    )
    results = reduce(DataFrame.unionByName, trials)
    best_index = results.agg(
        F.min_by("number", F.struct(-F.col("recall"), "components", "loss", "number"))
    ).scalar()
    return results.withColumn("best", F.col("number") == best_index).drop("number")
