"""Queries that train individual models or run the jobs that evaluate and publish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.functions.times import LAST_WEEK
from viewrec.models import FactorModel, Logistic, Warp
from viewrec.models.biases import fit_biases
from viewrec.models.least_squares import fold_in
from viewrec.operators.logs import to_watch_events
from viewrec.operators.pairs import get_rated_pairs, watched_pairs
from viewrec.operators.recommend import explode_lists
from viewrec.plans import explicit, training, weekly
from viewrec.plans.cursor import WeekCursor
from viewrec.plans.evaluation import compare_learners
from viewrec.plans.logistic import run_logistic_snapshot
from viewrec.plans.promotion import promote_if_better
from viewrec.plans.serving import recommend_long_tail
from viewrec.queries.lists import SAMPLE_SUBSCRIBER
from viewrec.sources import Sources, Store
from viewrec.sources.scratch import new_scratch_path

BIAS_ITERATIONS = 10
FIRST_YEAR = 2023


def _build_weekly_job(spark: SparkSession, data_dir: str) -> weekly.WeeklyJob:
    return weekly.WeeklyJob(
        Sources.from_parquet(spark, data_dir),
        new_scratch_path(spark, "weekly"),
        logs_complete=True,
    )


def weekly_warp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job for its first week: evaluate and refit the WARP model, then publish it and its metrics."""
    return _build_weekly_job(spark, data_dir).run()


def weekly_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of three weekly runs, where the second is interrupted after saving its model and retried."""
    job = _build_weekly_job(spark, data_dir)
    job.run()
    job.publish_model(job.next_week())
    job.run()
    job.run()
    return job.history().read().drop("run_year", "log_rows")


def year_rollover_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric history after running the first week, the year's last week and the automatic rollover."""
    job = _build_weekly_job(spark, data_dir)
    job.run(WeekCursor(weekly.FIRST_WEEK, FIRST_YEAR))
    job.run(WeekCursor(LAST_WEEK, FIRST_YEAR))
    job.run()
    return job.history().read()


def trained_subscriber_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test subscriber's recommendations and ranking metrics from the weekly job's model bundle."""
    job = _build_weekly_job(spark, data_dir)
    job.run()
    return job.bundle().subscriber_metrics


def model_promotion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model up to the first weekly cutoff and promote it if it beats the stored model on the next week."""
    return promote_if_better(
        Sources.from_parquet(spark, data_dir),
        new_scratch_path(spark, "model"),
        weekly.FIRST_WEEK,
    )


def warp_refit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a WARP model on all data up to the first weekly cutoff and publish eligible subscribers' recommendations."""
    sources = Sources.from_parquet(spark, data_dir)
    return weekly.publish_refitted_lists(
        sources, new_scratch_path(spark, "lists"), weekly.FIRST_WEEK
    )


def logistic_snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot job, producing a corrected catalog and the logistic model's six metrics on the full logs."""
    return run_logistic_snapshot(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "snapshot")
    )


def explicit_recommend_run(
    spark: SparkSession, data_dir: str, subscriber: int = SAMPLE_SUBSCRIBER
) -> DataFrame:
    """Fit the explicit rating model and publish the top 10 recommendations for one subscriber."""
    sources = Sources.from_parquet(spark, data_dir)
    return explicit.run_explicit_recommendation(
        sources, new_scratch_path(spark, "recommendation"), subscriber
    )


def explicit_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explicit model's rating error and top-10 ranking metrics on a 25% holdout set."""
    return explicit.run_explicit_trial(Sources.from_parquet(spark, data_dir))


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic and WARP loss at two model sizes on the same test set and flag the best of the four."""
    learners = [
        learner_cls(components=components)
        for learner_cls in (Logistic, Warp)
        for components in (10, 30)
    ]
    return compare_learners(Sources.from_parquet(spark, data_dir), learners)


def fit_explicit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the explicit rating model on all ratings and return its biases and factors."""
    return training.train_explicit(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "model")
    )


def fit_logistic_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic model on all rated pairs and return its biases and factors."""
    return training.train_logistic(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "model")
    )


def fit_warp_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the WARP ranking model on all watched pairs and return its biases and factors."""
    return training.train_warp(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "model")
    )


def fit_implicit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the confidence-weighted least-squares model on all watched pairs and return its factors."""
    return training.train_implicit(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "model")
    )


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the stored model and train on current watch data, adding any new IDs."""
    return training.update_stored_model(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "model")
    )


def genre_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranking model that uses genres to represent long-tail and cold-start programs."""
    return training.train_genre_model(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "model")
    )


def genre_discovery_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 long-tail or cold-start programs to each viewer using the genre-aware model."""
    sources = Sources.from_parquet(spark, data_dir)
    output_path = new_scratch_path(spark, "model")
    training.train_genre_model(sources, output_path)
    return explode_lists(
        recommend_long_tail(sources, FactorModel.load(Store(spark, output_path)))
    )


def fold_in_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for subscribers missing from the stored model, returning one row per vector element."""
    sources = Sources.from_parquet(spark, data_dir)
    new_factors_df = fold_in(
        FactorModel.from_sources(sources),
        watched_pairs(to_watch_events(sources.watches)),
    )
    return new_factors_df.select(
        "subsr_id", F.posexplode("factors").alias("factor_no", "value")
    )


def alternating_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit program and subscriber rating biases using alternating updates."""
    model = fit_biases(
        get_rated_pairs(to_watch_events(Sources.from_parquet(spark, data_dir).watches)),
        BIAS_ITERATIONS,
    )
    return model.stacked().select(
        "side", "id", "ratings", F.lit(model.global_mean).alias("global_mean"), "bias"
    )
