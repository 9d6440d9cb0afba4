"""Test ranking and diversity metrics against hand-calculated values."""

import pytest

from tests.comparison import rows
from tests.tables import make_dataframe
from viewrec.operators import metrics

LISTS_SCHEMA = "subsr_id bigint, program_ids array<bigint>, targets array<bigint>"


@pytest.mark.parametrize(
    ("listed", "targets", "expected"),
    [
        ([1, 2, 3, 4], [1, 3, 9], (1 / 2, 2 / 3, 5 / 9, 1 / 3)),
        ([6, 5], [5, 6], (1, 1, 1, 3 / 4)),
        ([0, 1], [0], (1 / 2, 1, 0, 0)),
        ([7, 8], [1], (0, 0, 0, 0)),
        ([], [1], (0, 0, 0, 0)),
        (list(range(1, 21)), [2, 15], (1 / 10, 1, 1 / 4, 1 / 4)),
    ],
    ids=[
        "short list",
        "perfect list",
        "only programme 0",
        "no hit",
        "empty list",
        "hit beyond k",
    ],
)
def test_ranking_metrics(spark, listed, targets, expected):
    metrics_df = metrics.with_ranking_metrics(
        make_dataframe(spark, LISTS_SCHEMA, [(0, listed, targets)])
    )
    assert rows(metrics_df.select(*metrics.RANKING_METRICS)) == [
        pytest.approx(expected)
    ]


def test_program_zero_counts_as_hit_when_skip_lone_zero_is_disabled(spark):
    metrics_df = metrics.with_ranking_metrics(
        make_dataframe(spark, LISTS_SCHEMA, [(0, [0, 1], [0])]), skip_lone_zero=False
    )
    assert rows(metrics_df.select("map_at_k", "mar_at_k")) == [(1, 1)]


def test_hit_pairs_are_both_recommended_and_held_out(spark):
    assert rows(
        metrics.get_hit_pairs(
            make_dataframe(
                spark, LISTS_SCHEMA, [(0, [1, 2, 3], [3, 1, 9]), (1, [9], [2])]
            )
        )
    ) == [(0, 1), (0, 3)]


@pytest.mark.parametrize(
    ("listed", "by_ids", "by_overlap"),
    [
        ([[1, 2], [2, 1]], 0.2, 0),
        ([[1, 2], [3, 6]], 0, 1),
        ([[1, 0], [0, 1]], 1, 0),
        ([[0], [], [4], [4]], 5 / 6, 2 / 3),
        ([[1, 2]], None, None),
    ],
)
def test_diversity_by_ids_and_by_overlap(spark, listed, by_ids, by_overlap):
    recommendations = make_dataframe(
        spark,
        LISTS_SCHEMA,
        [(subscriber_id, ids, []) for subscriber_id, ids in enumerate(listed)],
    )
    candidates = spark.range(10).toDF("program_id")
    assert metrics.compute_list_diversity(
        recommendations
    ).first().diversity == pytest.approx(by_ids)
    assert metrics.compute_overlap_diversity(
        recommendations, candidates
    ).first().diversity == pytest.approx(by_overlap)
