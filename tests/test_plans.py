"""Test the physical plan properties that performance at scale depends on."""

import re

from tests.comparison import physical_plan
from viewrec.functions.times import sunday_week
from viewrec.operators import logs, pairs
from viewrec.plans.prepare import load_source_events
from viewrec.queries import lists, quality


def test_ratings_scan_prunes_columns_and_pushes_down_filters(awkward):
    plan = physical_plan(
        pairs.aggregate_pair_ratings(logs.to_watch_events(awkward.watches))
    )
    assert "EqualTo(e_bool,0)" in plan and "IsNotNull(subsr_id)" in plan
    assert (
        "ReadSchema: struct<subsr_id:bigint,program_id:bigint,use_tms:double,disp_rtm_sec:double,e_bool:int>"
        in plan
    )


def test_pair_totals_shuffle_once_after_partial_aggregation(awkward):
    plan = physical_plan(pairs.aggregate_pair_totals(load_source_events(awkward)))
    operators = re.findall(
        r"^\(\d+\) (\w*Aggregate|\w*Exchange|\w*Join)", plan, re.MULTILINE
    )
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_week_cutoff_prunes_later_partitions(spark, awkward, output):
    awkward.watches.withColumn("log_week", sunday_week("log_dt")).write.partitionBy(
        "log_week"
    ).parquet(output)
    plan = physical_plan(
        load_source_events(
            awkward.replacing({"vods_sumut": spark.read.parquet(output)}), week=40
        )
    )
    assert re.search(r"PartitionFilters: .*log_week#\d+ <= 40", plan)


def test_week_filter_with_year_is_pushed_down_as_time_range(awkward):
    plan = physical_plan(logs.filter_to_week(awkward.watches, 40, year=2023))
    assert "GreaterThanOrEqual(log_dt,2023-10-01T00:00)" in plan


def test_single_subscriber_recommendation_pushes_id_filter_into_both_scans(
    spark, awkward_dir
):
    pushed_filters = re.findall(
        r"PushedFilters: .*",
        physical_plan(lists.recommend_for_subscriber(spark, awkward_dir, 7)),
    )
    assert len(pushed_filters) == 2 and all(
        "EqualTo(subsr_id,7)" in filters for filters in pushed_filters
    )


def test_ranking_metrics_shuffle_only_histories_and_subscriber_factors(
    spark, awkward_dir, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(quality.subscriber_ranking_metrics(spark, awkward_dir))
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == [
        "subsr_id",
        "subsr_id",
    ]
    assert "Broadcast" not in plan
