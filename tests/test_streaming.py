"""Check that streaming jobs match their batch equivalents across restarts and replayed micro-batches."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.tables import make_dataframe
from viewrec.functions.numbers import hash_bucket
from viewrec.functions.times import week_start
from viewrec.models import FactorModel
from viewrec.operators.logs import (
    filter_dated_rows,
    union_log_events,
    filter_usable_rows,
    to_watch_events,
)
from viewrec.operators.matrices import build_histories
from viewrec.operators.pairs import is_watched, aggregate_pair_totals, watched_pairs
from viewrec.operators.recommend import Recommender, explode_lists
from viewrec.plans.prepare import load_source_events
from viewrec.plans.serving import recommend_from_stored_model
from viewrec.schemas import PAIR, WATCHES
from viewrec.sources import Store
from viewrec.sources.scratch import materialize
from viewrec.sources.store import Change
from viewrec.streaming import landing, lists, totals
from viewrec.streaming.runtime import read_inbox_stream

MONDAY = datetime(2023, 10, 2, 20)


@pytest.fixture
def replay(spark, awkward, tmp_path, output):
    """Return a helper that runs a job twice, each time on two new files per log, with one file per micro-batch.

    The last checkpoint commit is deleted between runs to simulate a crash just after the sink commits.
    """

    def run(start_queries):
        inbox = str(tmp_path / "inbox")
        for run_index in range(2):
            for log in landing.LOGS:
                input_df = awkward.read(log).filter(
                    hash_bucket(2, F.monotonically_increasing_id()) == run_index
                )
                input_df.repartition(2).write.mode("append").parquet(
                    f"{inbox}/{log.name}"
                )
            for commit_file in Path(output).glob("_checkpoint*/**/commits/1"):
                commit_file.unlink()
                commit_file.with_name(".1.crc").unlink(missing_ok=True)
            for query in start_queries(
                *(
                    read_inbox_stream(spark, inbox, log, files_per_batch=1)
                    for log in landing.LOGS
                )
            ):
                query.awaitTermination()
                assert query.lastProgress.batchId == 2 * run_index + 1

    return run


def test_landing_writes_each_row_exactly_once(spark, awkward, replay, output):
    replay(
        lambda *streams: [
            landing.start_landing(stream_df, log, output)
            for stream_df, log in zip(streams, landing.LOGS)
        ]
    )
    for log in landing.LOGS:
        source_df = awkward.read(log)
        landed_df = landing.read_valid_rows(spark, log, output).drop("log_week")
        assert_same_rows(
            landed_df.drop("e_bool"), filter_dated_rows(filter_usable_rows(source_df))
        )
        assert_same_rows(
            landed_df.union(
                landing.read_quarantined_rows(spark, log, output).drop("status")
            ),
            source_df,
        )


def test_pair_ratings_recover_from_sink_failure(
    spark, awkward, replay, output, monkeypatch
):
    original_commit = Change.commit

    def fail_on_odd_batches(change, **state):
        if state["last_batch"] % 2:
            raise OSError("storage is unavailable")
        original_commit(change, **state)

    def fail_then_restart(watches, clicks):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="storage is unavailable"
        ):
            patch.setattr(Change, "commit", fail_on_odd_batches)
            totals.start_pair_ratings(
                union_log_events(watches, clicks), output
            ).awaitTermination()
        return [totals.start_pair_ratings(union_log_events(watches, clicks), output)]

    replay(fail_then_restart)
    expected = aggregate_pair_totals(load_source_events(awkward)).drop("last_click")
    assert_same_rows(
        totals.pair_ratings_table(spark, output).read().drop("watched"), expected
    )


def test_weekly_audience_counts_distinct_subscribers(spark, awkward, replay, output):
    replay(
        lambda watches, clicks: [
            totals.start_weekly_audience(union_log_events(watches, clicks), output)
        ]
    )
    expected = (
        filter_dated_rows(load_source_events(awkward))
        .groupBy(week_start("log_dt").alias("week_start"), "program_id")
        .agg(
            F.count_distinct("subsr_id").alias("audience"),
            F.count_if("is_watch").alias("watch_rows"),
            F.count_if(~F.col("is_watch")).alias("click_rows"),
        )
    )
    assert_same_rows(totals.weekly_audience_table(spark, output).read(), expected)


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that writes (subscriber, program, timestamp) watch events and starts the audience job."""

    def start(watches, interval=None):
        records = [
            (subscriber_id, program_id, None, None, timestamp, 1.0, 2.0, 1, 10, 0)
            for subscriber_id, program_id, timestamp in watches
        ]
        make_dataframe(spark, WATCHES.schema, records).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/{WATCHES.name}")
        events = to_watch_events(read_inbox_stream(spark, str(tmp_path), WATCHES))
        return totals.start_weekly_audience(events, output, interval)

    return start


def list_state_files(output):
    state_files = Path(output, "_checkpoint/state/0/0").glob("[0-9]*")
    return sorted(path.name for path in state_files if path.suffix != ".crc")


def test_available_now_run_writes_snapshot_without_changelog(deliver, output):
    deliver([(1, 10, MONDAY)]).awaitTermination()
    assert list_state_files(output) == ["1.zip"]


def test_weekly_audience_resumes_from_snapshot_and_changelog_checkpoints(
    spark, deliver, output
):
    def run_with_interval_trigger(watches):
        query = deliver(watches, interval="1 second")
        query.processAllAvailable()
        query.stop()

    invalid_watches = [(None, 10, MONDAY), (4, None, MONDAY), (5, 10, None)]
    run_with_interval_trigger([(1, 10, MONDAY), (1, 10, MONDAY)])
    deliver([(1, 10, MONDAY), (2, 10, MONDAY), *invalid_watches]).awaitTermination()
    deliver([]).awaitTermination()
    run_with_interval_trigger([(1, 10, MONDAY), (2, 10, MONDAY), (3, 10, MONDAY)])
    assert list_state_files(output) == ["1.changelog", "2.zip", "3.zip", "4.changelog"]
    assert totals.weekly_audience_table(spark, output).read().collect() == [
        (date(2023, 10, 1), 10, 3, 7, 0)
    ]


def test_refreshed_lists_use_full_watch_history(spark, awkward, replay, output):
    model = FactorModel.from_sources(awkward)
    replay(
        lambda watches, _: [
            lists.start_list_refresh(to_watch_events(watches), model, output)
        ]
    )
    histories = build_histories(
        watched_pairs(to_watch_events(awkward.watches)), is_watched()
    )
    assert_same_rows(
        lists.fresh_lists_table(spark, output).read(),
        Recommender(model, model.programs).lists(histories),
    )


def test_uptake_counts_each_batch_exactly_once(spark, awkward, replay, output):
    published_lists = materialize(
        recommend_from_stored_model(awkward, is_watched(), week=40)
    )
    replay(
        lambda watches, _: [
            lists.start_list_uptake(
                to_watch_events(watches), published_lists, 40, output
            )
        ]
    )
    expected = (
        to_watch_events(awkward.watches)
        .filter(is_watched() & (F.col("log_week") > 40))
        .join(explode_lists(published_lists), PAIR, "left")
        .groupBy(F.col("log_dt").cast("date").alias("log_date"))
        .agg(F.count("*").alias("viewings"), F.count("rank").alias("recommended"))
    )
    assert_same_rows(lists.list_uptake_table(spark, output).read(), expected)


def test_stream_fails_when_table_is_ahead_of_checkpoint(
    spark, awkward, tmp_path, output
):
    awkward.watches.write.parquet(f"{tmp_path}/vods_sumut/2023-10-01")
    Store(spark, output).change().commit(last_batch=5)
    watch_events = to_watch_events(read_inbox_stream(spark, str(tmp_path), WATCHES))
    with pytest.raises(
        Exception,
        match="checkpoint is at batch 0, but table pair_ratings is at batch 5",
    ):
        totals.start_pair_ratings(watch_events, output).awaitTermination()
