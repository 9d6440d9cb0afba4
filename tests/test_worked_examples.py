"""Check reports on small synthetic datasets against hand-calculated results."""

from math import sqrt

import pytest

from tests.comparison import rows
from tests.tables import click_row, make_dataframe, watch_row, write_tables
from viewrec.operators.metrics import compute_confidence_intervals
from viewrec.queries import activity, lists, neighbours, preparation, quality
from viewrec.streaming import landing
from viewrec.streaming.runtime import read_inbox_stream

WEEK_40, WEEK_41 = "2023-10-02", "2023-10-09"


def catalog_row(program_id, genres="", flag=0, title="title"):
    return (program_id, title, "film", genres, "2021", None, flag)


def bias_rows(bias_by_id):
    return [(key, bias, [0.0] * 30) for key, bias in bias_by_id.items()]


def approx_rows(expected):
    return [pytest.approx(row) for row in expected]


def test_landing_summary_counts_rows_by_first_validation_failure(
    spark, tmp_path, output
):
    watches = [
        *[watch_row(1, 1, WEEK_40)] * 2,
        watch_row(2, 1, WEEK_40),
        watch_row(None, 1, None, flag=None),
        watch_row(3, 1, None),
    ]
    clicks = [
        click_row(1, None, WEEK_41),
        click_row(None, 1, WEEK_41),
        click_row(1, 1, "2022-01-01"),
    ]
    for log, records in zip(landing.LOGS, (watches, clicks)):
        make_dataframe(spark, log.schema, records).write.parquet(
            f"{tmp_path}/{log.name}"
        )
        landing.start_landing(
            read_inbox_stream(spark, str(tmp_path), log), log, output
        ).awaitTermination()
    assert rows(landing.read_landing_summary(spark, output)) == [
        ("contlog", "missing_id", 41, 2, 1),
        ("contlog", "ok", 0, 1, 1),
        ("vods_sumut", "excluded", -1, 1, 0),
        ("vods_sumut", "missing_time", -1, 1, 1),
        ("vods_sumut", "ok", 40, 3, 2),
    ]


def test_count_caps_interpolate_between_two_highest_counts(spark, tmp_path):
    watches = [
        watch_row(1, 1, WEEK_40),
        watch_row(2, 1, WEEK_40, running_time=0.0),
        *[watch_row(3, 1, WEEK_40)] * 3,
    ]
    tables = {
        "vods_sumut": [*watches, *[watch_row(1, 1, WEEK_41)] * 2],
        "contlog": [click_row(1, 1, WEEK_41, title=None)],
    }
    assert rows(
        preparation.count_cap_thresholds(spark, write_tables(tmp_path, tables))
    ) == approx_rows(
        [
            (40, "watch_cnt", 3, 1 + 0.9 * (3 - 1), 1, 3),
            (41, "click_cnt", 1, 0.0, 0, 0),
            (41, "watch_cnt", 3, 3.0, 0, 3),
        ]
    )


def test_popularity_backtest_includes_new_subscribers_and_excludes_rewatches(
    spark, tmp_path
):
    history = [watch_row(*pair, WEEK_40) for pair in [(1, 10), (2, 10), (2, 11)]]
    holdout = [
        watch_row(*pair, WEEK_41) for pair in [(1, 11), (1, 12), (2, 10), (3, 10)]
    ]
    result = quality.popularity_backtest(
        spark, write_tables(tmp_path, {"vods_sumut": history + holdout})
    )
    assert rows(result) == approx_rows(
        [(40, 2, 2, (1 / 1 + 1 / 2) / 2, (1 / 2 + 1 / 1) / 2)]
    )


def test_cowatch_explanation_picks_most_similar_program_then_lowest_id(spark, tmp_path):
    pairs = [
        (1, 20),
        (1, 21),
        (2, 20),
        (2, 30),
        (3, 21),
        (3, 30),
        (4, 40),
        (4, 41),
        (5, 40),
        (5, 50),
    ]
    pairs += [(6, 41), (6, 50), (7, 41), (7, 50)]
    result = neighbours.cowatch_lists(
        spark,
        write_tables(tmp_path, {"vods_sumut": [watch_row(*p, None) for p in pairs]}),
    )
    assert rows(result.filter("subsr_id IN (1, 4)")) == approx_rows(
        [
            (1, 1, 30, 1 / 2 + 1 / 2, 20),
            (4, 1, 50, 1 / sqrt(2 * 3) + 2 / 3, 41),
        ]
    )


def test_genre_affinity_splits_rating_across_corrected_genres(spark, tmp_path):
    tables = {
        "vods_sumut": [
            watch_row(1, 1, None, 1200.0),
            watch_row(1, 2, None, 300.0),
            watch_row(1, 3, None),
            watch_row(1, 4, None, 0.0),
        ],
        "vodinfo": [
            catalog_row(1, "drama, crime,drama,"),
            catalog_row(2, "news"),
            catalog_row(3, "drama", flag=1),
            catalog_row(4, "drama"),
        ],
        "genre_patches": [(1, 2, "sport"), (2, 2, "drama"), (3, 2, None)],
    }
    assert rows(
        activity.genre_affinity(spark, write_tables(tmp_path, tables))
    ) == approx_rows(
        [
            (1, "crime", 1, 0.5, 0.4),
            (1, "drama", 2, 0.75, 0.6),
        ]
    )


def test_list_changes_reports_added_dropped_and_moved_entries(spark, tmp_path):
    tables = {
        "contlog": [
            *(click_row(1, program_id, WEEK_40) for program_id in (1, 2, 3)),
            click_row(1, 4, WEEK_41),
        ],
        "vods_sumut": [watch_row(1, 2, WEEK_41)],
        "program_factors": bias_rows({1: 4.0, 2: 3.0, 3: 2.0, 4: 1.0}),
    }
    expected = [
        (1, 2, "dropped", 2, None),
        (1, 3, "moved", 3, 2),
        (1, 4, "added", None, 3),
    ]
    assert rows(lists.list_changes(spark, write_tables(tmp_path, tables))) == expected


def test_confidence_interval_uses_95_percent_normal_approximation(spark):
    schema = "subsr_id bigint, program_ids array<bigint>, targets array<bigint>"
    eval_df = make_dataframe(
        spark, schema, [(1, [1, 2], [1]), (2, [1, 2], [2, 3]), (3, [1, 2], [3])]
    )
    std_error = 0.5 / sqrt(3)
    recall_df = compute_confidence_intervals(eval_df).filter("metric = 'recall'")
    assert rows(recall_df) == approx_rows(
        [("recall", 3, 0.5, std_error, 0.5 - 1.96 * std_error, 0.5 + 1.96 * std_error)]
    )


@pytest.fixture
def campaign_dir(tmp_path):
    return write_tables(
        tmp_path,
        {
            "vods_sumut": [
                watch_row(1, 10, WEEK_40),
                watch_row(2, 10, None, 0.0),
                watch_row(3, 10, None, flag=1),
                watch_row(2, 11, None),
            ],
            "vodinfo": [
                catalog_row(10),
                catalog_row(10),
                catalog_row(11),
                catalog_row(12, flag=1),
                catalog_row(14),
            ],
            "userinfo": [(1,), (2,), (2,), (3,), (5,), (None,)],
            "user_factors": bias_rows({1: 2.0, 2: 1.0, 3: 1.0, 4: 9.0}),
            "program_factors": bias_rows({10: 0.5, 11: 0.25, 12: 8.0, 13: 8.0}),
        },
    )


def test_audiences_include_only_registered_non_viewers_with_factors(
    spark, campaign_dir, empty_dir
):
    expected = [(10, 1, 2, 1.5), (10, 2, 3, 1.5), (11, 1, 1, 2.25), (11, 2, 3, 1.25)]
    assert rows(lists.program_target_audiences(spark, campaign_dir)) == expected
    assert lists.program_target_audiences(spark, empty_dir).isEmpty()


def test_bundle_lists_omit_excluded_and_non_catalog_programs(spark, campaign_dir):
    assert rows(
        lists.bundle_lists(spark, campaign_dir).filter("subsr_id IN (1, 5)")
    ) == [
        (1, 1, 11, 2.25),
        (5, 1, 10, 0.5),
        (5, 2, 11, 0.25),
    ]
