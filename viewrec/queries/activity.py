"""Activity queries: data growth, rating changes, model staleness, audiences, genre affinity and click conversion."""

from pyspark.sql import DataFrame, SparkSession

from viewrec.operators import activity, catalog
from viewrec.operators.logs import to_watch_events
from viewrec.operators.pairs import find_changed_ratings, watched_pairs
from viewrec.plans.incremental import update_audience_summaries
from viewrec.plans.prepare import load_source_events
from viewrec.plans.weekly import FIRST_WEEK
from viewrec.sources import Sources
from viewrec.sources.scratch import materialize, new_scratch_path


def weekly_cut_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of the training data at each weekly cutoff."""
    return activity.compute_cumulative_weekly_counts(
        load_source_events(Sources.from_parquet(spark, data_dir))
    )


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to the ratings table between the first cutoff and the following week."""
    return find_changed_ratings(
        load_source_events(Sources.from_parquet(spark, data_dir)),
        FIRST_WEEK,
        FIRST_WEEK + 1,
    )


def model_staleness_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure activity with IDs missing from the stored model per calendar week, to help decide when to retrain."""
    sources = Sources.from_parquet(spark, data_dir)
    return activity.compute_weekly_staleness(
        load_source_events(sources), sources.subscriber_factors, sources.program_factors
    )


def click_to_watch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each program's 24-hour click-to-watch conversion rate and mean time to conversion."""
    return activity.compute_click_conversion(
        load_source_events(Sources.from_parquet(spark, data_dir))
    )


def approx_cumulative_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each program's cumulative audience at each weekly cutoff from stored weekly summaries."""
    return update_audience_summaries(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "audience")
    )


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's genre affinity by splitting their ratings across the corrected catalog genres."""
    sources = Sources.from_parquet(spark, data_dir)
    corrected_catalog = catalog.patch_genres(
        catalog.filter_valid_catalog(sources.catalog), sources.genre_patches
    )
    genres = materialize(catalog.explode_program_genres(corrected_catalog))
    return catalog.build_genre_profiles(
        watched_pairs(to_watch_events(sources.watches)), genres
    )
