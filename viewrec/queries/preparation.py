"""Data preparation queries that build ratings, features, test sets and the enriched catalog from raw logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrec.operators import catalog, logs, matrices, pairs, quantiles
from viewrec.operators.holdout import mark_holdout
from viewrec.operators.pairs import is_watched
from viewrec.operators.subscribers import filter_below_max_logged_id, flag_present
from viewrec.plans import prepare
from viewrec.plans.prepare import build_ratings_table, load_source_events
from viewrec.plans.weekly import FIRST_WEEK
from viewrec.sources import Sources
from viewrec.sources.scratch import materialize, new_scratch_path


def source_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows that are excluded, incomplete, duplicated or reference unknown IDs."""
    return prepare.validate_sources(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "validation")
    )


def watch_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid watch event with its watch ratio and Sunday-based week number."""
    return logs.with_watch_ratios(Sources.from_parquet(spark, data_dir).watches)


def click_recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click through the first cutoff with its age in days relative to the latest click."""
    clicks = logs.to_click_events(Sources.from_parquet(spark, data_dir).clicks)
    return logs.with_recency(logs.filter_through_week(clicks, FIRST_WEEK))


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's capped counts, click recency and maximum watch ratio at the first cutoff."""
    return pairs.build_capped_features(
        load_source_events(Sources.from_parquet(spark, data_dir), FIRST_WEEK)
    )


def count_cap_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact click and watch count caps, and the number of affected pairs, at each weekly cutoff."""
    return quantiles.compute_weekly_caps(
        load_source_events(Sources.from_parquet(spark, data_dir)), FIRST_WEEK
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of per-pair ratings, watch counts and click counts."""
    totals = pairs.aggregate_pair_totals(
        load_source_events(Sources.from_parquet(spark, data_dir))
    )
    return quantiles.estimate_quantiles(
        totals, ["rating", "watch_cnt", "click_cnt"], [50, 90, 95, 99]
    )


def catalog_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid catalog with each program's audience size at the first cutoff."""
    sources = Sources.from_parquet(spark, data_dir)
    logged_pairs = pairs.get_distinct_pairs(load_source_events(sources, FIRST_WEEK))
    return catalog.with_audience_size(
        catalog.filter_valid_catalog(sources.catalog), logged_pairs
    )


def catalog_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid catalog with each program's total clicks across the full logs."""
    sources = Sources.from_parquet(spark, data_dir)
    return catalog.with_click_totals(
        catalog.filter_valid_catalog(sources.catalog), load_source_events(sources)
    )


def genre_patch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply editorial genre corrections and return the stored catalog."""
    return prepare.correct_catalog(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "catalog")
    )


def eligible_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered subscribers eligible for the first weekly model; `logged` flags activity through its cutoff."""
    sources = Sources.from_parquet(spark, data_dir)
    logged_ids = materialize(
        logs.get_distinct_ids(load_source_events(sources, FIRST_WEEK), "subsr_id")
    )
    return flag_present(
        filter_below_max_logged_id(sources.subscribers, logged_ids),
        logged_ids,
        "subsr_id",
        "logged",
    )


def weekly_prepare_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings, catalog and subscriber tables for the first cutoff and return the ratings."""
    return prepare.prepare_week(
        Sources.from_parquet(spark, data_dir),
        new_scratch_path(spark, "prepared"),
        FIRST_WEEK,
    )


def train_test_prepare_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test tables and return each pair with its split assignment."""
    return prepare.prepare_train_test(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "split")
    )


def indexed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rated pairs as a sparse matrix with contiguous indexes, plus both ID mappings, and return the matrix."""
    return prepare.prepare_indexed_matrix(
        Sources.from_parquet(spark, data_dir), new_scratch_path(spark, "matrix")
    )


def weighted_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly model's training data: watched pairs through the first cutoff, weighted by rating."""
    watch_events = logs.filter_through_week(
        logs.to_watch_events(Sources.from_parquet(spark, data_dir).watches), FIRST_WEEK
    )
    return matrices.to_weighted_interactions(
        pairs.watched_pairs(watch_events), is_watched()
    )


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subscriber-by-program rating matrix, with one sparse row per subscriber."""
    return matrices.build_rating_rows(
        pairs.aggregate_pair_ratings(
            load_source_events(Sources.from_parquet(spark, data_dir))
        )
    )


def seen_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subscriber's seen and unseen programs at the first cutoff, with test pairs masked."""
    split_pairs = mark_holdout(
        build_ratings_table(Sources.from_parquet(spark, data_dir), FIRST_WEEK),
        is_watched(),
    )
    return matrices.build_seen_rows(split_pairs, is_watched() & ~F.col("is_test"))


def holdout_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test subscriber's held-out programs at the first cutoff."""
    watch_events = logs.filter_through_week(
        logs.to_watch_events(Sources.from_parquet(spark, data_dir).watches), FIRST_WEEK
    )
    split_pairs = mark_holdout(
        materialize(pairs.watched_pairs(watch_events)), is_watched()
    )
    holdout_histories = matrices.build_holdout_histories(split_pairs, is_watched())
    count_columns = {
        "n_targets": F.size("targets").cast("long"),
        "n_train": F.size("seen").cast("long"),
    }
    return holdout_histories.withColumns(count_columns).drop("seen")
