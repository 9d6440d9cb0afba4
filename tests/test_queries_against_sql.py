"""Check each SQL-expressible query against its DuckDB reference on realistic, edge-case and empty datasets."""

import re
from functools import partial

import pytest

from tests.comparison import assert_same_rows, duckdb_result, physical_plan
from viewrec.queries import (
    activity,
    activity_sql,
    lists,
    lists_sql,
    neighbours,
    neighbours_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    storage,
    storage_sql,
    training,
    training_sql,
)
from viewrec.session import run_concurrently

QUERY_SQL_PAIRS = [
    (preparation.source_validation_report, preparation_sql.SOURCE_VALIDATION_REPORT),
    (preparation.watch_ratios, preparation_sql.WATCH_RATIOS),
    (preparation.click_recency_days, preparation_sql.CLICK_RECENCY_DAYS),
    (preparation.pair_features, preparation_sql.PAIR_FEATURES),
    (preparation.count_cap_thresholds, preparation_sql.COUNT_CAP_THRESHOLDS),
    (preparation.catalog_audience, preparation_sql.CATALOG_AUDIENCE),
    (preparation.catalog_click_totals, preparation_sql.CATALOG_CLICK_TOTALS),
    (preparation.genre_patch_merge, preparation_sql.GENRE_PATCH_MERGE),
    (preparation.eligible_subscribers, preparation_sql.ELIGIBLE_SUBSCRIBERS),
    (preparation.weekly_prepare_run, preparation_sql.WEEKLY_RATINGS),
    (preparation.train_test_prepare_run, preparation_sql.TRAIN_TEST_SPLIT),
    (preparation.indexed_interactions, preparation_sql.INDEXED_INTERACTIONS),
    (preparation.weighted_interactions, preparation_sql.WEIGHTED_INTERACTIONS),
    (preparation.rating_matrix, preparation_sql.RATING_MATRIX),
    (preparation.seen_matrix, preparation_sql.SEEN_MATRIX),
    (preparation.holdout_targets, preparation_sql.HOLDOUT_TARGETS),
    (storage.week_cursor_extract_run, storage_sql.EXTRACTED_WEEKS),
    (storage.query_csv_export, storage_sql.EXPORTED_WATCH_ROWS),
    (storage.watch_file_ingest, storage_sql.TYPED_WATCH_LINES),
    (storage.watch_log_upsert, storage_sql.MERGED_WATCH_LOG),
    (storage.pair_totals_upsert, storage_sql.PAIR_TOTALS),
    (storage.model_bundle_publish, storage_sql.BUNDLE_INVENTORY),
    (lists.score_logged_pairs, lists_sql.LOGGED_PAIR_SCORES),
    (lists.recommend_for_subscriber, lists_sql.SINGLE_LIST),
    (lists.recommend_for_all, lists_sql.ALL_LISTS),
    (lists.recommendations_wide, lists_sql.WIDE_LISTS),
    (lists.list_changes, lists_sql.LIST_CHANGES),
    (lists.recommendations_json_publish, lists_sql.DOCUMENT_ENTRIES),
    (lists.titled_lists_with_fallback, lists_sql.TITLED_LISTS),
    (lists.bundle_lists, lists_sql.BUNDLE_LISTS),
    (lists.bias_baseline_lists, lists_sql.BIAS_BASELINE_LISTS),
    (lists.popularity_lists, lists_sql.POPULARITY_LISTS),
    (quality.recommendation_hits, quality_sql.RECOMMENDATION_HITS),
    (quality.holdout_running_hits, quality_sql.HOLDOUT_RUNNING_HITS),
    (quality.subscriber_ranking_metrics, quality_sql.SUBSCRIBER_RANKING_METRICS),
    (quality.ranking_metric_intervals, quality_sql.RANKING_METRIC_INTERVALS),
    (quality.holdout_list_diversity, quality_sql.HOLDOUT_LIST_DIVERSITY),
    (quality.population_list_diversity, quality_sql.POPULATION_LIST_DIVERSITY),
    (quality.list_overlap_diversity, quality_sql.LIST_OVERLAP_DIVERSITY),
    (quality.metrics_by_list_length, quality_sql.METRICS_BY_LIST_LENGTH),
    (quality.metrics_by_activity, quality_sql.METRICS_BY_ACTIVITY),
    (quality.recommendation_exposure, quality_sql.RECOMMENDATION_EXPOSURE),
    (quality.metrics_snapshot_publish, quality_sql.METRICS_SNAPSHOT),
    (quality.metric_history_append, quality_sql.METRIC_HISTORY),
    (quality.bias_baseline_rmse, quality_sql.BIAS_BASELINE_RMSE),
    (quality.popularity_backtest, quality_sql.POPULARITY_BACKTEST),
    (quality.model_backtest, quality_sql.MODEL_BACKTEST),
    (activity.weekly_cut_growth, activity_sql.WEEKLY_CUT_GROWTH),
    (activity.rating_changes, activity_sql.RATING_CHANGES),
    (activity.model_staleness_by_week, activity_sql.MODEL_STALENESS_BY_WEEK),
    (activity.click_to_watch_conversion, activity_sql.CLICK_TO_WATCH_CONVERSION),
    (activity.genre_affinity, activity_sql.GENRE_AFFINITY),
    (neighbours.cowatch_neighbours, neighbours_sql.COWATCH_NEIGHBOURS),
    (neighbours.cowatch_lists, neighbours_sql.COWATCH_LISTS),
    (neighbours.watch_graph_components, neighbours_sql.WATCH_GRAPH_COMPONENTS),
    (neighbours.random_walk_scores, neighbours_sql.RANDOM_WALK_SCORES),
    (neighbours.similar_programs, neighbours_sql.SIMILAR_PROGRAMS),
    (training.alternating_rating_biases, training_sql.ALTERNATING_RATING_BIASES),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql_and_avoids_slow_operators(
    spark, small_dir, awkward_dir, empty_dir, query, sql
):
    def compare(data_dir):
        try:
            result = query(spark, data_dir)
            assert_same_rows(result, duckdb_result(data_dir, sql))
        except Exception as error:
            error.add_note(f"tables: {data_dir}")
            raise
        return result

    result, *_ = run_concurrently(
        spark,
        [
            partial(compare, data_dir)
            for data_dir in (small_dir, awkward_dir, empty_dir)
        ],
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
