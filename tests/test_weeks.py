"""Tests for weekly jobs: late-arriving data, year rollover, feeds and model promotion."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, duckdb_result, rows
from viewrec.functions.times import sunday_week
from viewrec.models import FactorModel, Warp
from viewrec.plans.bundle import ModelBundle, publish_stored_model
from viewrec.plans.cursor import WeekCursor, WeekNotDueError
from viewrec.plans.evaluation import backtest_stored_model
from viewrec.plans.incremental import merge_pair_totals
from viewrec.plans.promotion import promote_if_better
from viewrec.plans.weekly import WeeklyJob, run_weekly
from viewrec.queries import storage, storage_sql, training
from viewrec.queries.fragments_sql import (
    FIRST_CUTOFF_CTES,
    IS_RATED,
    WATCH_RATIO,
    IS_USABLE,
    IS_WATCHED,
    WEEK,
    build_log_ctes,
    build_recommendation_ctes,
    build_query,
)
from viewrec.sources import Sources, Store


def filter_sources_before(sources, cutoff):
    is_before_cutoff = F.col("log_dt") < F.lit(cutoff).cast("timestamp_ntz")
    return sources.replacing(
        {
            "vods_sumut": sources.watches.filter(is_before_cutoff),
            "contlog": sources.clicks.filter(is_before_cutoff),
        }
    )


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return Sources.from_parquet(spark, small_dir)


def test_cursor_rolls_over_to_week_containing_january_first():
    assert WeekCursor(52, 2023).following() == (53, 2023)
    assert WeekCursor(53, 2023).following() == (0, 2024)
    assert WeekCursor(52, 2022).following() == (1, 2023)
    assert WeekCursor(52).following() == (53, None)
    with pytest.raises(WeekNotDueError, match="name a year"):
        WeekCursor(53).following()


def test_weekly_job_rejects_incomplete_week(small, output):
    for sources, year in (filter_sources_before(small, "2023-10-08"), None), (
        small,
        2024,
    ):
        with pytest.raises(WeekNotDueError):
            run_weekly(sources, output, year=year)
    assert not Path(output).exists()


def test_totals_include_late_arriving_rows(spark, small, small_dir, output):
    empty_sources = small.replacing(
        {"vods_sumut": small.watches.limit(0), "contlog": small.clicks.limit(0)}
    )
    assert merge_pair_totals(empty_sources, output, [42]).isEmpty()
    assert Store(spark, output).state["merged_weeks"] == []
    merge_pair_totals(filter_sources_before(small, "2023-10-11"), output, range(43))
    assert_same_rows(
        merge_pair_totals(small, output, [41, 42]),
        duckdb_result(small_dir, storage_sql.PAIR_TOTALS),
    )


def test_merge_prunes_partitions_and_does_not_rewrite_existing_files(
    spark, small, small_dir, tmp_path, output
):
    for name, log_df in {"vods_sumut": small.watches, "contlog": small.clicks}.items():
        log_df.withColumn("log_week", sunday_week("log_dt")).write.partitionBy(
            "log_week"
        ).parquet(f"{tmp_path}/{name}")
    sources = small.replacing(
        {
            name: spark.read.parquet(f"{tmp_path}/{name}")
            for name in ("vods_sumut", "contlog")
        }
    )
    merge_pair_totals(sources, output, range(42))
    segments_before = Store(spark, output).segments("totals")
    mtimes = {path: path.stat().st_mtime_ns for path in Path(output).rglob("part-*")}
    # Corrupt the other weeks' partitions so that reading any of them fails.
    for path in tmp_path.glob("*/log_week=*/part-*"):
        if path.parent.name != "log_week=42":
            path.write_bytes(b"spoilt")
    assert_same_rows(
        merge_pair_totals(sources, output, [42]),
        duckdb_result(small_dir, storage_sql.PAIR_TOTALS),
    )
    *existing_segments, new_segment = Store(spark, output).segments("totals")
    assert (existing_segments, new_segment.part) == (
        segments_before,
        42,
    ) and mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_year_rollover_preserves_watch_history(spark, small_dir):
    def get_expected_counts(cutoff):
        counts_sql = f"SELECT (SELECT count(*) FROM activity) AS log_rows, count(*) FROM pairs WHERE {IS_WATCHED}"
        return (
            duckdb_result(
                small_dir,
                build_query(build_log_ctes(f"log_dt < '{cutoff}'"), counts_sql),
            )
            .to_pylist()[0]
            .values()
        )

    history = training.year_rollover_run(spark, small_dir)
    cutoffs = {
        (2023, 40): "2023-10-08",
        (2023, 53): "2024-01-01",
        (2024, 0): "2024-01-07",
    }
    runs = history.groupBy("run_year", "run_week", "log_rows", "watched_pairs").agg(
        F.count_distinct("metric")
    )
    assert rows(runs) == [
        (*cursor, *get_expected_counts(cutoff), 6) for cursor, cutoff in cutoffs.items()
    ]


def test_same_week_in_different_years_is_tracked_separately_and_in_order(
    spark, awkward, output
):
    settings = {"learner": Warp(epochs=1), "week": 40, "logs_complete": True}
    recall_2024, recall_2023 = (
        run_weekly(awkward, output, year=year, **settings).first().recall
        for year in (2024, 2023)
    )
    assert json.loads(Path(output, "metrics", "recall.json").read_text())["values"] == [
        [recall_2023],
        [recall_2024],
    ]
    job = WeeklyJob(awkward, output)
    assert (job.bundle().run_year, job.next_week()) == (2023, (41, 2024))

    sources_with_model = awkward.preferring(Store(spark, f"{output}/model"))
    assert min(rows(backtest_stored_model(sources_with_model, first_week=30)))[0] == 40
    publish_stored_model(awkward, f"{output}/model", 41)
    assert ModelBundle.load(spark, f"{output}/model").subscriber_metrics is None


def test_backtest_rejects_model_trained_on_full_history(spark, awkward, output):
    FactorModel(
        awkward.subscriber_factors,
        awkward.program_factors,
        30,
        parameters={"loss": "warp"},
    ).save(Store(spark, output))
    with pytest.raises(ValueError, match="no week is new"):
        backtest_stored_model(awkward.preferring(Store(spark, output)), 40)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_feeds_contain_only_latest_published_run(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    feed_sql = """SELECT subsr_id, coalesce(n, 0) AS csv_rows, (listed IS NOT NULL)::BIGINT AS documents,
               coalesce(listed, []) AS recommended
        FROM (SELECT subsr_id, count(*) AS n FROM activity WHERE is_watch GROUP BY 1)
        FULL JOIN (SELECT subsr_id, list(program_id ORDER BY rank) AS listed FROM lists GROUP BY 1) USING (subsr_id)"""
    expected_sql = build_query(
        build_log_ctes("week <= 41"),
        build_recommendation_ctes(seen=f"pairs WHERE {IS_RATED}"),
        feed_sql,
    )
    assert_same_rows(
        storage.consumer_feed_republish(spark, data_dir),
        duckdb_result(data_dir, expected_sql),
    )


def test_challenger_is_promoted_only_if_strictly_better(spark, medium_dir, output):
    sources = Sources.from_parquet(spark, medium_dir)
    recall_sql = f"""SELECT count(*), avg(recall) FROM (
        SELECT count(lists.program_id) / count(*) AS recall FROM (
            SELECT subsr_id, program_id FROM vods_sumut WHERE {IS_USABLE} AND {WEEK} = 41 AND {WATCH_RATIO} > 0
            EXCEPT SELECT subsr_id, program_id FROM pairs WHERE {IS_WATCHED}
        ) LEFT JOIN lists USING (subsr_id, program_id) GROUP BY subsr_id)"""
    expected = duckdb_result(
        medium_dir,
        build_query(
            FIRST_CUTOFF_CTES, build_recommendation_ctes("vods_sumut"), recall_sql
        ),
    ).to_pylist()[0]
    first_run = promote_if_better(sources, output, 40).first()
    assert first_run[:2] == pytest.approx(tuple(expected.values()))
    assert (
        first_run.promoted
        and first_run.published_recall
        == first_run.challenger_recall
        > first_run.stored_recall
    )

    published_paths = Store(spark, output).paths("program_factors")
    best_recall = first_run.challenger_recall
    assert promote_if_better(sources, output, 40).first()[1:] == (
        best_recall,
        best_recall,
        False,
        best_recall,
    )
    assert Store(spark, output).paths("program_factors") == published_paths
