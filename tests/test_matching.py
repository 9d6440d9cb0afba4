"""Compare exact and approximate matching with brute force, below and above the broadcast limit."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, duckdb_result, rows
from viewrec.operators import matching, shortlists
from viewrec.operators.matching import (
    Matcher,
    RankingConfig,
    VectorBatch,
    find_top_queries_per_item,
    match_batch,
)
from viewrec.queries import fragments_sql, lists, lists_sql, quality, quality_sql


def random_vectors(rng, count, width, scale=1.0):
    """Generate random vectors, about a third of them duplicates or zeros so that scores tie."""
    values = rng.normal(size=(count, width + 1)) * scale
    values[rng.random(count) < 0.25] = values[:1]
    values[rng.random(count) < 0.1] = 0
    return VectorBatch(np.arange(count) * 3 - 7, values[:, 0], values[:, 1:])


def to_arrow_table(vectors, excluded=None):
    factors = pa.array(vectors.factors.tolist(), pa.list_(pa.float64()))
    columns = {"id": vectors.ids, "bias": vectors.bias, "factors": factors}
    return pa.table(
        columns
        if excluded is None
        else columns | {"excluded": pa.array(excluded, pa.list_(pa.int64()))}
    )


def random_exclusions(rng, queries, items):
    fractions = rng.choice([0, 0.1, 0.9, 1], len(queries.ids))
    return [
        [*items.ids[rng.random(len(items.ids)) < fraction].tolist(), 10**9]
        for fraction in fractions
    ]


def brute_force_matches(queries, excluded, items, ranking):
    matches = []
    for bias, factors, excluded_ids in zip(
        queries.bias, queries.factors, map(set, excluded)
    ):
        raw_scores = [
            bias + item_bias + math.fsum(factors * item_factors)
            for item_bias, item_factors in zip(items.bias, items.factors)
        ]
        scores = ranking.finish(np.array(raw_scores))
        entries = sorted(
            (-score, item_id)
            for score, item_id in zip(scores, items.ids)
            if item_id not in excluded_ids
        )
        matches.append([item_id for _, item_id in entries[: ranking.length]])
    return matches


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    offer_count=st.sampled_from([0, 1, 5, 40, 700]),
    width=st.sampled_from([0, 1, 7, 30]),
    scale=st.sampled_from([1e-3, 1.0, 1e6]),
    ranking=st.builds(
        RankingConfig,
        st.sampled_from([1, 10, 50]),
        st.none() | st.just((0.0, 1.0)),
        st.none() | st.just(1),
    ),
)
def test_batch_ranking_matches_brute_force(seed, offer_count, width, scale, ranking):
    rng = np.random.default_rng(seed)
    queries = random_vectors(rng, 9, width, scale)
    items = random_vectors(rng, offer_count, width, scale)
    excluded = random_exclusions(rng, queries, items)
    actual = match_batch(to_arrow_table(queries, excluded), items, ranking).as_lists(9)
    assert actual["ids"].to_pylist() == brute_force_matches(
        queries, excluded, items, ranking
    )


def test_ranking_resolves_differences_below_float32_precision():
    items = VectorBatch(
        np.arange(600), np.zeros(600), 1 + np.arange(600)[:, None] * 1e-13
    )
    query_table = to_arrow_table(
        VectorBatch(np.array([0]), np.zeros(1), np.ones((1, 1))), [[599]]
    )
    assert match_batch(query_table, items, RankingConfig(3)).ids.tolist() == [
        598,
        597,
        596,
    ]


@pytest.mark.parametrize("scale", [1e-30, 1.0, 1e18, 1e60])
def test_near_ties_at_top_k_cutoff_are_ranked_exactly_at_any_scale(scale):
    rng = np.random.default_rng(0)
    near_duplicates = rng.normal(size=(200, 30)).repeat(3, axis=0) * (
        1 + rng.normal(size=(600, 30)) * 1e-7
    )
    items = VectorBatch(np.arange(600), np.zeros(600), near_duplicates * scale)
    queries = VectorBatch(
        np.arange(40), np.zeros(40), rng.normal(size=(40, 30)) * scale
    )
    actual = match_batch(
        to_arrow_table(queries, [[]] * 40), items, RankingConfig(10)
    ).as_lists(40)
    assert actual["ids"].to_pylist() == brute_force_matches(
        queries, [[]] * 40, items, RankingConfig(10)
    )


@pytest.fixture
def tiny_limits(monkeypatch):
    monkeypatch.setattr(matching, "MAX_BROADCAST_VALUES", 200)
    monkeypatch.setattr(matching, "OFFERS_PER_TILE", 11)
    monkeypatch.setattr(matching, "SEEKERS_PER_GROUP", 13)


def test_tiled_ranking_matches_brute_force(spark, tiny_limits):
    rng = np.random.default_rng(1)
    queries = random_vectors(rng, 40, 5)
    items = random_vectors(rng, 90, 5)
    excluded = random_exclusions(rng, queries, items)
    matcher = Matcher(
        spark.createDataFrame(to_arrow_table(items)), 5, RankingConfig(10)
    )
    actual = matcher.match(spark.createDataFrame(to_arrow_table(queries, excluded)))
    assert [ids for _, ids in rows(actual.select("id", "ids"))] == brute_force_matches(
        queries, excluded, items, RankingConfig(10)
    )


@pytest.mark.parametrize("seekers_per_group", [1000, 7])
def test_top_queries_per_item_match_brute_force(
    spark, tiny_limits, monkeypatch, seekers_per_group
):
    monkeypatch.setattr(matching, "SEEKERS_PER_GROUP", seekers_per_group)
    monkeypatch.setattr(matching, "LISTS_PER_MERGE", 3)
    rng = np.random.default_rng(3)
    queries = random_vectors(rng, 80, 5)
    items = random_vectors(rng, 30, 5)
    excluded = random_exclusions(rng, queries, items)
    input_dfs = map(
        spark.createDataFrame,
        (to_arrow_table(queries, excluded), to_arrow_table(items)),
    )
    actual = find_top_queries_per_item(*input_dfs, 5, RankingConfig(12))
    excluded_by_item = [
        [
            query_id
            for query_id, excluded_ids in zip(queries.ids, excluded)
            if item_id in excluded_ids
        ]
        for item_id in items.ids
    ]
    assert [ids for _, ids in rows(actual.select("id", "ids"))] == brute_force_matches(
        items, excluded_by_item, queries, RankingConfig(12)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (lists.recommendations_wide, lists_sql.WIDE_LISTS),
        (quality.metrics_by_activity, quality_sql.METRICS_BY_ACTIVITY),
        (quality.model_backtest, quality_sql.MODEL_BACKTEST),
    ],
    ids=["wide lists", "metrics", "several lists per subscriber"],
)
def test_query_results_are_unchanged_above_broadcast_limit(
    spark, awkward_dir, tiny_limits, query, sql
):
    assert_same_rows(query(spark, awkward_dir), duckdb_result(awkward_dir, sql))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_approximate_recommendations_are_complete_with_exact_scores_and_high_recall(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    all_scores_sql = fragments_sql.build_query(
        fragments_sql.build_log_ctes(),
        fragments_sql.build_recommendation_ctes(length=10**9),
        "FROM lists",
    )
    exact = duckdb_result(data_dir, all_scores_sql).to_pandas()
    actual = lists.approx_recommend_for_all(spark, data_dir).toArrow().to_pandas()
    joined = actual.merge(
        exact,
        on=["subsr_id", "program_id"],
        suffixes=("", "_exact"),
        validate="one_to_one",
    )
    assert len(joined) == len(actual) == (exact["rank"] <= 10).sum()
    assert np.allclose(joined.pred_rating, joined.pred_rating_exact)
    assert (joined.groupby("subsr_id").rank_exact.rank() == joined["rank"]).all()
    assert (joined.rank_exact <= 10).sum() >= 0.93 * len(joined)


@pytest.mark.parametrize(
    ("limit", "bias_spread"),
    [(matching.MAX_BROADCAST_VALUES, 0), (12_000, 0), (12_000, 100)],
    ids=["broadcast", "beyond the limit", "beyond the limit with clear favourites"],
)
def test_shortlists_have_high_recall_on_random_factors(
    spark, monkeypatch, limit, bias_spread
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_VALUES", limit)
    rng = np.random.default_rng(2)
    queries = VectorBatch(np.arange(300), np.zeros(300), rng.normal(size=(300, 10)))
    items = VectorBatch(
        np.arange(1200),
        np.linspace(0, bias_spread, 1200) ** 2,
        rng.normal(size=(1200, 10)),
    )
    excluded = [
        items.ids[: 1195 if row == 0 else row % 5].tolist() for row in range(300)
    ]
    queries_df = spark.createDataFrame(to_arrow_table(queries, excluded))
    actual = shortlists.match_shortlists(
        queries_df,
        spark.createDataFrame(to_arrow_table(items)),
        queries_df,
        10,
        RankingConfig(10),
    )
    approximate = [ids for _, ids in rows(actual.select("id", "ids"))]
    exact = brute_force_matches(queries, excluded, items, RankingConfig(10))
    assert list(map(len, approximate)) == list(map(len, exact))
    assert (
        np.mean([len(set(a) & set(b)) / len(b) for a, b in zip(approximate, exact)])
        >= 0.93
    )
