"""End-to-end tests for job outputs, model quality and failure recovery."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, duckdb_result, rows
from tests.tables import make_dataframe
from viewrec import schemas
from viewrec.models import Warp
from viewrec.operators.metrics import RANKING_METRICS
from viewrec.plans import explicit, incremental, ingest, prepare
from viewrec.plans.bundle import ModelBundle, publish_stored_model
from viewrec.plans.logistic import run_logistic_snapshot
from viewrec.plans.weekly import WeeklyJob
from viewrec.queries import training
from viewrec.queries.fragments_sql import (
    DATED_LOG_CTES,
    FIRST_CUTOFF_CTES,
    WATCHED_PAIRS_CTE,
    IS_RATED,
    SERVED_SUBSCRIBERS_CTE,
    TEST_PAIRS,
    TRAIN_PAIRS,
    IS_WATCHED,
    build_log_ctes,
    split,
    build_query,
)
from viewrec.session import run_concurrently
from viewrec.sources import Sources, Store, files
from viewrec.sources.store import IncompleteStoreError

DASHBOARD_METRICS = [
    "Precision",
    "Recall",
    "MAP",
    "MAR",
    "test_Diversity",
    "all_Diversity",
]


def read_json(*parts):
    return json.loads(Path(*parts).read_text())


def query_single_row(data_dir, *fragments):
    return tuple(
        duckdb_result(data_dir, build_query(*fragments)).to_pylist()[0].values()
    )


def most_watched_lists_sql(audience, seen_pairs):
    return f"""lists AS (
        SELECT subsr_id, program_id FROM (
            FROM (SELECT DISTINCT subsr_id FROM {audience}), (SELECT program_id, count(*) AS n FROM {seen_pairs} GROUP BY 1)
        ) ANTI JOIN (FROM {seen_pairs}) USING (subsr_id, program_id)
        QUALIFY row_number() OVER (PARTITION BY subsr_id ORDER BY n DESC, program_id) <= 10)"""


def recall_of_most_watched(data_dir, log_ctes):
    recall_sql = """SELECT avg(recall) FROM (
        SELECT count(lists.program_id) / count(*) AS recall
        FROM marked LEFT JOIN lists USING (subsr_id, program_id) WHERE is_test GROUP BY subsr_id)"""
    return query_single_row(
        data_dir,
        log_ctes,
        split(),
        most_watched_lists_sql(TEST_PAIRS, TRAIN_PAIRS),
        recall_sql,
    )[0]


def test_weekly_job_beats_popularity_baseline_and_publishes_complete_bundle(
    spark, medium_dir, output
):
    job = WeeklyJob(Sources.from_parquet(spark, medium_dir), output)
    result = job.run().first()
    counts_sql = (
        f"SELECT count(*), count(*) FILTER (is_test) FROM marked WHERE {IS_WATCHED}"
    )
    counts = query_single_row(medium_dir, FIRST_CUTOFF_CTES, split(), counts_sql)
    assert result[:3] == (40, *counts)
    assert all(0 <= value <= 1 and value == round(value, 5) for value in result[3:])
    assert result.mar_at_k <= result.recall
    assert result.recall > 1.1 * recall_of_most_watched(medium_dir, FIRST_CUTOFF_CTES)

    bundle = job.bundle()
    assert (bundle.run_week, tuple(bundle.metrics.values()), job.next_week().week) == (
        40,
        result[3:],
        41,
    )
    assert bundle.seen_pairs.count() == result.watched_pairs
    assert "click_cnt" in bundle.catalog.columns
    aggregates = bundle.subscriber_metrics.agg(
        F.sum("targets"), *map(F.avg, RANKING_METRICS)
    ).first()
    assert aggregates == pytest.approx(result[2:7], abs=5e-6)
    targets_sql = build_query(
        FIRST_CUTOFF_CTES,
        split(),
        f"SELECT subsr_id, count(*) AS targets FROM {TEST_PAIRS} GROUP BY 1",
    )
    assert_same_rows(
        bundle.subscriber_metrics.select("subsr_id", "targets"),
        duckdb_result(medium_dir, targets_sql),
    )
    assert (
        bundle.lists().where(F.size("program_ids") == 10).count()
        == bundle.subscribers.count()
    )
    for name, value in zip(DASHBOARD_METRICS, result[3:]):
        series = read_json(output, "metrics", f"{name.lower()}.json")
        assert series == {"columns": [[f"{name}(2023.08.01)"]], "values": [[value]]}


def test_weekly_retry_after_partial_metrics_write_is_idempotent(
    awkward, tmp_path, monkeypatch
):
    job_options = {"learner": Warp(epochs=1), "logs_complete": True}
    reference_job, interrupted_job = (
        WeeklyJob(awkward, str(tmp_path / name), **job_options) for name in "ab"
    )
    run_concurrently(
        awkward.spark,
        [lambda: (reference_job.run(), reference_job.run()), interrupted_job.run],
    )
    original_write_json = files.write_json

    def fail_at_third_series(spark, path, *args, **kwargs):
        if path.endswith("map.json"):
            raise OSError("storage is unavailable")
        original_write_json(spark, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unavailable"):
        patch.setattr(files, "write_json", fail_at_third_series)
        interrupted_job.run()
    assert (
        interrupted_job.next_week().week,
        interrupted_job.bundle().run_week,
        interrupted_job.history().read().count(),
    ) == (41, 41, 6)

    interrupted_job.run()
    assert rows(interrupted_job.history().read()) == rows(
        reference_job.history().read()
    )
    for name in DASHBOARD_METRICS:
        series = [
            read_json(job.output, "metrics", f"{name.lower()}.json")
            for job in (reference_job, interrupted_job)
        ]
        assert series[0] == series[1] and len(series[0]["values"]) == 2


def test_weekly_job_scans_logs_once(spark, awkward, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sources = awkward.replacing(
        {"vods_sumut": awkward.watches.mapInArrow(count_rows, awkward.watches.schema)}
    )
    job = WeeklyJob(sources, output, learner=Warp(epochs=1), logs_complete=True)
    job.run()
    assert rows_read.value == awkward.watches.count()
    assert (
        job.history().read().first().log_rows
        == prepare.load_source_events(awkward, 40).count()
    )


def test_ratings_files_are_partitioned_by_subscriber(spark, small_dir, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ratings = prepare.build_ratings_table(Sources.from_parquet(spark, small_dir))
    subscriber_ids, paths = zip(
        *rows(ratings.select("subsr_id", F.input_file_name()).distinct())
    )
    assert len(set(paths)) > 1 and len(set(subscriber_ids)) == len(subscriber_ids)


def test_history_has_one_row_per_week_and_metric_after_restart(spark, small_dir):
    history = rows(training.weekly_refresh_restart(spark, small_dir))
    count_sql = f"SELECT count(*) FROM pairs WHERE {IS_WATCHED}"
    counts_by_week = {
        week: query_single_row(small_dir, build_log_ctes(f"week <= {week}"), count_sql)[
            0
        ]
        for week in (40, 41, 42)
    }
    expected = [
        (week, name, count)
        for week, count in counts_by_week.items()
        for name in sorted(DASHBOARD_METRICS)
    ]
    assert [row[:3] for row in history] == expected
    assert all(0 <= value <= 1 and value == round(value, 5) for *_, value in history)


def test_refit_model_beats_popularity_baseline_on_future_views(spark, medium_dir):
    future_views = duckdb_result(
        medium_dir,
        build_query(
            build_log_ctes("week > 40"),
            WATCHED_PAIRS_CTE,
            "SELECT subsr_id, program_id FROM links",
        ),
    )
    future_pairs = set(zip(*future_views.to_pydict().values()))
    baseline_sql = build_query(
        FIRST_CUTOFF_CTES,
        WATCHED_PAIRS_CTE,
        SERVED_SUBSCRIBERS_CTE,
        most_watched_lists_sql("served", "links"),
        "FROM lists",
    )
    baseline = duckdb_result(medium_dir, baseline_sql)
    recommended_pairs = set(
        rows(training.warp_refit_lists(spark, medium_dir).select(schemas.PAIR))
    )
    assert len(recommended_pairs) == len(baseline)
    assert len(recommended_pairs & future_pairs) > len(
        set(zip(*baseline.to_pydict().values())) & future_pairs
    )


def test_model_selection_flags_model_with_highest_recall(spark, medium_dir):
    results = training.model_selection(spark, medium_dir).collect()
    (best,) = [row for row in results if row.best]
    assert sorted(row[:2] for row in results) == [
        ("logistic", 10),
        ("logistic", 30),
        ("warp", 10),
        ("warp", 30),
    ]
    assert (
        best.recall
        == max(row.recall for row in results)
        > recall_of_most_watched(medium_dir, build_log_ctes())
    )


def test_snapshot_job_is_idempotent_and_writes_one_metrics_file(
    spark, small_dir, output
):
    sources = Sources.from_parquet(spark, small_dir)
    result = run_logistic_snapshot(sources, output).first()
    assert run_logistic_snapshot(sources, output).first() == result
    assert [path.name for path in Path(output).glob("*.json")] == ["metrics.json"]
    assert read_json(output, "metrics.json") == {
        "columns": DASHBOARD_METRICS,
        "values": list(result[2:]),
    }
    assert {"click_cnt", "patched"} <= set(Store(spark, output).read("catalog").columns)
    rating_count, program_count = query_single_row(
        small_dir,
        build_log_ctes(),
        "SELECT count(rating), count(DISTINCT program_id) FROM pairs",
    )
    assert result[:2] == (rating_count, -(-rating_count // 4))
    assert result.recall > 4 * 10 / program_count


def test_explicit_top_ten_are_unseen_and_rated_above_average(spark, medium_dir, output):
    recommendations = rows(
        explicit.run_explicit_recommendation(
            Sources.from_parquet(spark, medium_dir), output, 0
        )
    )
    assert [row[:2] for row in recommendations] == [(0, rank) for rank in range(1, 11)]
    assert recommendations == sorted(recommendations, key=lambda row: (-row[3], row[2]))
    assert all(0 <= row[3] <= 1 for row in recommendations)
    assert read_json(output, "recommendation.json")["data"] == [
        list(row[2:]) for row in recommendations
    ]
    is_recommended = f"program_id IN {tuple(row[2] for row in recommendations)}"
    aggregates_sql = f"avg(rating) FILTER ({is_recommended}) > avg(rating), count(*) FILTER ({is_recommended} AND subsr_id = 0)"
    train_stats_sql = (
        f"SELECT {aggregates_sql} FROM marked WHERE {IS_RATED} AND NOT is_test"
    )
    assert query_single_row(
        medium_dir, build_log_ctes(), split(IS_RATED), train_stats_sql
    ) == (True, 0)


def test_explicit_model_beats_mean_baseline_on_held_out_ratings(spark, medium_dir):
    result = training.explicit_quality_run(spark, medium_dir).first()
    baseline_rmse_sql = (
        "sqrt(avg((rating - (SELECT avg(rating) FROM marked WHERE NOT is_test)) ** 2))"
    )
    test_stats_sql = f"SELECT count(*), count(DISTINCT subsr_id), {baseline_rmse_sql} FROM {TEST_PAIRS}"
    expected = query_single_row(
        medium_dir, build_log_ctes(), split(IS_RATED), test_stats_sql
    )
    assert result[:3] == pytest.approx(expected)
    assert result.rmse < 0.95 * result.mean_rmse
    assert 0 < result.precision < 1 and 0 < result.recall < 1


def test_model_jobs_return_null_metrics_for_empty_input(spark, empty_dir):
    expected = {
        training.weekly_warp_run: [(40, 0, 0, *[None] * 6)],
        training.logistic_snapshot_run: [(0, 0, *[None] * 6)],
        training.explicit_quality_run: [(0, 0, *[None] * 4)],
        training.explicit_recommend_run: [],
        training.fold_in_subscribers: [],
        training.trained_subscriber_metrics: [],
        training.model_promotion_run: [(0, None, None, False, None)],
    }
    results = run_concurrently(
        spark,
        [
            partial(query, spark, empty_dir)
            for query in [*expected, training.model_selection]
        ],
    )
    assert [rows(result) for result in results[:-1]] == list(expected.values())
    assert rows(results[-1].where("best")) == [("logistic", 10, 0, None, None, True)]


def test_job_fails_on_missing_column_before_writing(awkward, output):
    with pytest.raises(schemas.SchemaError, match="vodinfo: column ct_cl is missing"):
        WeeklyJob(
            awkward.replacing({"vodinfo": awkward.catalog.drop("ct_cl")}),
            output,
            logs_complete=True,
        ).run()
    assert not Path(output).exists()


def test_rejects_bundle_with_missing_file(spark, awkward, output):
    with pytest.raises(IncompleteStoreError):
        ModelBundle.load(spark, output)
    publish_stored_model(awkward, output, 40)
    next(Path(Store(spark, output).paths("seen_pairs")[0]).glob("part-*")).unlink()
    with pytest.raises(IncompleteStoreError, match="seen_pairs"):
        ModelBundle.load(spark, output)


def test_train_table_masks_exactly_the_test_ratings(spark, awkward, output):
    split_df = prepare.prepare_train_test(awkward, output)
    store = Store(spark, output)
    assert rows(store.read("train")) == rows(
        split_df.select(*schemas.PAIR, "train_rating")
    )
    assert rows(store.read("test")) == rows(
        split_df.where("is_test").select(*schemas.PAIR, "rating")
    )


def test_redelivered_lines_are_ingested_exactly_once(spark, awkward, output):
    ingest.ingest_lines(
        awkward.replacing({"watch_lines": awkward.watch_lines.where("line_id < 200")}),
        output,
    )
    ingest.ingest_lines(awkward, output)
    result = ingest.ingest_lines(awkward, output)
    store = Store(spark, output)
    assert_same_rows(
        store.read("vods_sumut"),
        result.where("status = 'ok'").select(schemas.WATCHES.columns),
    )
    rejected_lines = result.where("status <> 'ok'").select("line_id", "status")
    assert_same_rows(
        store.read("quarantine"), awkward.watch_lines.join(rejected_lines, "line_id")
    )


def test_merge_corrections_is_order_independent_and_idempotent(
    spark, awkward, tmp_path
):
    full_load_dir = str(tmp_path / "once")
    incremental_dir = str(tmp_path / "piecemeal")
    expected = ingest.merge_corrections(awkward, full_load_dir)
    for batch_filter in ("line_id >= 200", "line_id < 200", "true"):
        lines = awkward.watch_lines.where(batch_filter)
        merged = ingest.merge_corrections(
            awkward.replacing({"watch_lines": lines}), incremental_dir
        )
    columns = [*schemas.PAIR, "log_dt", "use_tms", "line_id"]
    assert_same_rows(merged.select(columns), expected.select(columns))
    assert_same_rows(
        *(
            Store(spark, path).read("unusable_lines")
            for path in (full_load_dir, incremental_dir)
        )
    )


def test_correction_rewrites_only_affected_week_partition(spark, awkward, output):
    initial_count = ingest.merge_corrections(awkward, output).count()
    initial_segments = set(Store(spark, output).segments("vods_sumut"))
    correction = make_dataframe(
        spark,
        schemas.WATCH_LINES.schema,
        [(10**6, "late.csv", "1,2,t,,2023-10-09 01:02:03,5,9,1,10,0")],
    )
    assert (
        ingest.merge_corrections(
            awkward.replacing({"watch_lines": correction}), output
        ).count()
        == initial_count + 1
    )
    assert [
        segment.part
        for segment in set(Store(spark, output).segments("vods_sumut"))
        - initial_segments
    ] == [41]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_incremental_audience_estimates_are_within_tolerance(
    spark, request, output, tables
):
    data_dir = request.getfixturevalue(tables)
    sources = Sources.from_parquet(spark, data_dir)
    incremental.update_audience_summaries(sources, output, range(42))
    estimates = incremental.update_audience_summaries(sources, output, range(41, 54))
    exact_counts_sql = """SELECT program_id, run_week, count(DISTINCT subsr_id) AS exact
        FROM (SELECT DISTINCT program_id, week AS run_week FROM activity) JOIN activity USING (program_id)
        WHERE week <= run_week GROUP BY 1, 2"""
    exact_counts = duckdb_result(
        data_dir, build_query(DATED_LOG_CTES, exact_counts_sql)
    ).to_pandas()
    joined = (
        estimates.toArrow()
        .to_pandas()
        .merge(exact_counts, how="outer", validate="one_to_one")
    )
    assert (
        (joined.audience - joined.exact).abs() <= (0.05 * joined.exact).clip(lower=2)
    ).all()
