"""Test week filters, features, holdout splits and matrices against hand-calculated or brute-force results."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import duckdb_result, rows
from tests.tables import click_row, make_dataframe, watch_row
from viewrec import schemas
from viewrec.operators import holdout, logs, matrices, pairs
from viewrec.operators.numbering import number_rows
from viewrec.queries import fragments_sql, preparation


@pytest.fixture(scope="module")
def watches(spark):
    watch_rows = [
        watch_row(0, 0, "2023-10-01 10:00", 600.0),
        watch_row(0, 0, "2023-10-02 10:00", 900.0),
        watch_row(0, 1, "2023-10-02 11:00", 0.0),
        watch_row(1, 1, "2023-09-30 23:59:59", 1800.0),
        watch_row(1, 2, "2023-10-03 09:00", 300.0, flag=1),
        watch_row(2, 2, "2022-10-04 09:00", 0.0, 0.0),
        watch_row(4, 0, "2023-10-07 23:59:59", 1200.0),
        watch_row(4, 2, "2023-10-08 00:00", 600.0),
    ]
    return make_dataframe(spark, schemas.WATCHES.schema, watch_rows)


@pytest.fixture(scope="module")
def events(spark, watches):
    click_rows = [
        click_row(0, 0, "2023-10-01 09:00"),
        click_row(0, 0, "2023-10-02 09:00"),
        click_row(0, 0, "2023-10-06 23:00"),
        click_row(1, 3, "2023-10-07 01:00"),
        click_row(2, 1, "2023-10-03 01:00", title=None),
        click_row(2, 0, "2023-10-07 20:00", flag=1),
    ]
    return logs.union_log_events(
        watches, make_dataframe(spark, schemas.CLICKS.schema, click_rows), week=40
    )


def test_week_filters_span_all_years_unless_year_is_given(watches):
    assert logs.filter_through_week(watches, 40).count() == 7
    assert logs.filter_through_week(watches, 39).count() == 1
    assert logs.filter_through_week(watches, 39, year=2023).count() == 2
    assert logs.filter_through_week(watches, 53, year=2022).count() == 1
    assert logs.filter_through_week(watches, 0, year=2024).count() == 8
    assert logs.filter_to_week(watches, 40).count() == 6
    assert logs.filter_to_week(watches, 40, year=2022).count() == 1


def test_features_are_capped_and_null_when_source_log_has_no_events(events):
    assert rows(pairs.build_capped_features(events)) == [
        (0, 0, 2.8, 4, 0.75, 1.8),
        (0, 1, None, None, 0.0, 1.0),
        (1, 1, None, None, 1.5, 1.0),
        (1, 3, 1.0, 4, None, None),
        (2, 1, 0.0, 0, None, None),
        (2, 2, None, None, None, 0.0),
        (4, 0, None, None, 1.0, 1.0),
    ]


def test_zero_rating_counts_as_rated_but_not_watched(events):
    ratings = pairs.aggregate_pair_ratings(events).filter("subsr_id = 0")
    assert rows(matrices.to_weighted_interactions(ratings, pairs.is_rated())) == [
        (0, 0, 1, 0.75),
        (0, 1, 1, 0.0),
    ]
    assert rows(matrices.to_weighted_interactions(ratings, pairs.is_watched())) == [
        (0, 0, 1, 0.75)
    ]


def test_dense_matrix_has_one_column_per_selected_program(events):
    ratings = pairs.aggregate_pair_ratings(events)
    dense = matrices.pivot_to_dense_matrix(ratings, [0, 1])
    assert dense.columns == ["subsr_id", "0", "1"]
    assert rows(dense) == [
        (0, 0.75, 0.0),
        (1, None, 1.5),
        (2, None, None),
        (4, 1.0, None),
    ]
    assert rows(matrices.pivot_to_dense_matrix(ratings, [0, 1], pairs.watched_flag()))[
        0
    ] == (0, 1, None)


@pytest.mark.parametrize(
    ("count", "fraction"), [(1, 0.25), (10, 0.7), (30_001, 0.25), (50, 0.0), (50, 1.0)]
)
@pytest.mark.parametrize("coarse", [False, True], ids=["one pass", "several passes"])
def test_holdout_selects_exactly_the_eligible_pairs_with_lowest_hashes(
    spark, monkeypatch, count, fraction, coarse
):
    if coarse:
        monkeypatch.setattr(holdout, "GROUPS_PER_DOUBLING", 1)
        monkeypatch.setattr(holdout, "POSITION_DIGITS", 3)
    pairs_df = spark.range(2 * count).select(
        (F.col("id") % 97).alias("subsr_id"), F.col("id").alias("program_id")
    )
    split_df = holdout.mark_holdout(
        pairs_df.repartition(5), F.col("program_id") < count, fraction, seed=3
    )
    sorted_by_hash = sorted(
        range(count), key=lambda n: hashlib.md5(f"3:{n % 97}:{n}".encode()).hexdigest()
    )
    held_out_ids = {
        program for _, program in rows(holdout.get_held_out_pairs(split_df))
    }
    assert held_out_ids == set(sorted_by_hash[: math.ceil(round(fraction * count, 9))])


def test_row_numbers_are_contiguous_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = np.random.default_rng(0).integers(-(2**62), 2**62, 5000).tolist()
    numbered = number_rows(
        make_dataframe(spark, "x bigint", [(x,) for x in values]), [F.desc("x")], "n"
    )
    assert rows(numbered.select("n", "x")) == list(
        enumerate(sorted(values, reverse=True))
    )


def test_approximate_quantiles_are_within_rank_error_tolerance(
    spark, medium_dir, awkward_dir, empty_dir
):
    features_sql = """SELECT max(rating) AS rating, if(bool_or(is_watch), count(rating), NULL) AS watch_cnt,
        if(bool_and(is_watch), NULL, count(program_name) FILTER (NOT is_watch)) AS click_cnt
        FROM activity GROUP BY subsr_id, program_id"""
    for data_dir in (medium_dir, awkward_dir):
        exact = duckdb_result(
            data_dir,
            fragments_sql.build_query(fragments_sql.build_log_ctes(), features_sql),
        )
        estimates = rows(preparation.approx_feature_quantiles(spark, data_dir))
        assert len(estimates) == 12
        for feature, percentile, count, estimate in estimates:
            values = exact[feature].drop_null().to_numpy()
            assert count == len(values)
            assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1
    assert rows(preparation.approx_feature_quantiles(spark, empty_dir)) == []
