"""Evaluation queries for the stored model and baselines: holdout ranking metrics, rating error and diversity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.models import FactorModel
from viewrec.operators import metrics
from viewrec.operators.logs import to_watch_events
from viewrec.operators.matrices import build_histories
from viewrec.operators.pairs import is_watched
from viewrec.operators.popularity import backtest_popularity, count_viewers
from viewrec.operators.recommend import LIST_LENGTH, Recommender
from viewrec.operators.subscribers import flag_present
from viewrec.plans import evaluation
from viewrec.plans.explicit import run_baseline_trial
from viewrec.plans.prepare import build_ratings_table
from viewrec.plans.serving import recommend_weekly_from_stored_model
from viewrec.plans.weekly import FIRST_WEEK
from viewrec.sources import Sources
from viewrec.sources.scratch import new_scratch_path

COMPARED_LENGTHS = (5, 10, 20, 50)


def _build_holdout_lists(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    sources = Sources.from_parquet(spark, data_dir)
    return evaluation.recommend_for_holdout(
        FactorModel.from_sources(sources),
        build_ratings_table(sources),
        is_watched(),
        length,
    )


def _build_all_lists_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources.from_parquet(spark, data_dir)
    pairs_df = build_ratings_table(sources)
    return (
        Recommender(FactorModel.from_sources(sources), pairs_df).lists(
            build_histories(pairs_df, is_watched())
        ),
        pairs_df,
    )


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout pairs that appear in the stored model's recommendations."""
    return metrics.get_hit_pairs(_build_holdout_lists(spark, data_dir))


def holdout_running_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation with a holdout hit flag and the cumulative hit count at its rank."""
    return metrics.compute_running_hits(_build_holdout_lists(spark, data_dir))


def subscriber_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, average precision and average recall at k=10 for each test subscriber."""
    return metrics.with_ranking_metrics(_build_holdout_lists(spark, data_dir)).select(
        "subsr_id", *metrics.RANKING_METRICS
    )


def ranking_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four ranking metrics with 95% confidence intervals, to distinguish real changes from noise."""
    return metrics.compute_confidence_intervals(_build_holdout_lists(spark, data_dir))


def holdout_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-list diversity for test subscribers, treating each list as a vector of IDs."""
    return metrics.compute_list_diversity(_build_holdout_lists(spark, data_dir))


def population_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-list diversity over ID vectors for eligible subscribers at the first weekly cutoff."""
    return metrics.compute_list_diversity(
        recommend_weekly_from_stored_model(
            Sources.from_parquet(spark, data_dir), FIRST_WEEK
        )
    )


def list_overlap_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap-based diversity and candidate coverage of the recommendation lists."""
    return metrics.compute_overlap_diversity(
        *_build_all_lists_and_pairs(spark, data_dir)
    )


def metrics_by_list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and hit rate at several list lengths from a single ranking."""
    return metrics.compute_metrics_by_length(
        _build_holdout_lists(spark, data_dir, max(COMPARED_LENGTHS)), COMPARED_LENGTHS
    )


def metrics_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall by activity band and by whether the subscriber is in the stored model."""
    sources = Sources.from_parquet(spark, data_dir)
    model = FactorModel.from_sources(sources)
    recommender, test_df = evaluation.prepare_holdout(
        model, build_ratings_table(sources), is_watched()
    )
    banded_df = test_df.withColumn("band", metrics.assign_activity_band(F.size("seen")))
    recommendations_df = recommender.lists(
        flag_present(banded_df, model.subscribers, "subsr_id", "known")
    )
    return metrics.compute_metrics_by_group(recommendations_df, ["band", "known"]).drop(
        "hits"
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation count alongside the viewer count for each program in the logs."""
    recommendations_df, pairs_df = _build_all_lists_and_pairs(spark, data_dir)
    return metrics.compute_exposure(recommendations_df, count_viewers(pairs_df))


def metrics_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored model's six metrics as a dashboard snapshot and read it back."""
    return evaluation.publish_metrics_snapshot(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "snapshot")
    )


def metric_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's metric history for three weekly cutoffs, recording the second one twice."""
    weeks = [FIRST_WEEK, FIRST_WEEK + 1, FIRST_WEEK + 1, FIRST_WEEK + 2]
    return evaluation.track_stored_model(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "history"), weeks
    )


def bias_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias baseline's RMSE on the holdout set."""
    return run_baseline_trial(Sources.from_parquet(spark, data_dir))


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week's popularity-based recommendations against the next week's first-time views."""
    return backtest_popularity(
        to_watch_events(Sources.from_parquet(spark, data_dir).watches), FIRST_WEEK
    )


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored model's weekly recommendations against the next week's first-time views."""
    return evaluation.backtest_stored_model(
        Sources.from_parquet(spark, data_dir), FIRST_WEEK
    )
