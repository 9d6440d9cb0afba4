"""Scores and top-10 recommendations from the stored model and its baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.functions.numbers import clip
from viewrec.models.factors import RATING_RANGE, FactorModel
from viewrec.operators.logs import get_distinct_ids, to_watch_events
from viewrec.operators.matrices import build_histories
from viewrec.operators.pairs import is_watched, get_distinct_pairs, watched_pairs
from viewrec.operators.popularity import recommend_from_global_ranking, count_viewers
from viewrec.operators.recommend import (
    Recommender,
    recommend_approximate,
    explode_lists,
    to_wide_lists,
)
from viewrec.plans import serving
from viewrec.plans.bundle import ModelBundle, publish_stored_model
from viewrec.plans.prepare import load_source_events
from viewrec.plans.weekly import FIRST_WEEK
from viewrec.schemas import PAIR
from viewrec.sources import Sources
from viewrec.sources.scratch import materialize, new_scratch_path

SAMPLE_SUBSCRIBER = 0


def score_logged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's raw and clipped scores for all logged pairs, including those with unknown IDs."""
    sources = Sources.from_parquet(spark, data_dir)
    scored = FactorModel.from_sources(sources).score(
        get_distinct_pairs(load_source_events(sources))
    )
    clipped_score = clip(F.col("score"), *RATING_RANGE).alias("clipped_score")
    return scored.select(
        *PAIR, "score", clipped_score, "known_subscriber", "known_program"
    )


def recommend_for_subscriber(
    spark: SparkSession, data_dir: str, subscriber: int = SAMPLE_SUBSCRIBER
) -> DataFrame:
    """Recommend the top 10 unwatched programs for one subscriber using the stored model."""
    sources = Sources.from_parquet(spark, data_dir)
    recommender = Recommender(
        FactorModel.from_sources(sources), load_source_events(sources)
    )
    return explode_lists(
        recommender.single_list(
            subscriber, to_watch_events(sources.watches), is_watched()
        )
    )


def recommend_for_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unwatched programs for each subscriber in the logs using the stored model."""
    return explode_lists(
        serving.recommend_from_stored_model(
            Sources.from_parquet(spark, data_dir), is_watched()
        )
    )


def approx_recommend_for_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate recommendations for each subscriber in the logs by scoring only their cluster's candidates."""
    sources = Sources.from_parquet(spark, data_dir)
    events = load_source_events(sources)
    return explode_lists(
        recommend_approximate(
            FactorModel.from_sources(sources),
            events,
            build_histories(events, is_watched()),
        )
    )


def recommendations_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for eligible subscribers at the first cutoff, with one column per rank."""
    return to_wide_lists(
        serving.recommend_weekly_from_stored_model(
            Sources.from_parquet(spark, data_dir), FIRST_WEEK
        )
    )


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's recommendations that are added, dropped or moved in the week after the first cutoff."""
    return serving.diff_stored_model_lists(
        Sources.from_parquet(spark, data_dir), FIRST_WEEK, FIRST_WEEK + 1
    )


def recommendations_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each recommendation list as a JSON document and return the reloaded entries."""
    return serving.publish_list_documents(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "documents")
    )


def titled_lists_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations with titles for all subscribers, with a popularity fallback for cold-start subscribers."""
    return serving.publish_titled_lists(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "lists")
    )


def program_target_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build campaign audiences: the 100 top-scoring subscribers per catalog program who have not watched it."""
    return serving.publish_target_audiences(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "audiences")
    )


def bundle_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a bundle and serve each registered subscriber's top 10 from it without rereading the logs."""
    output = new_scratch_path(spark, "bundle")
    publish_stored_model(Sources.from_parquet(spark, data_dir), output, FIRST_WEEK)
    return explode_lists(ModelBundle.load(spark, output).lists())


def bias_baseline_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline recommendations from the logs using the global mean rating and regularized biases."""
    return serving.recommend_from_baseline(Sources.from_parquet(spark, data_dir))


def popularity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 most popular programs that each registered subscriber has not watched."""
    sources = Sources.from_parquet(spark, data_dir)
    watched = materialize(watched_pairs(to_watch_events(sources.watches)))
    return recommend_from_global_ranking(
        get_distinct_ids(sources.subscribers, "subsr_id"),
        watched,
        count_viewers(watched),
        F.col("viewers"),
    )
