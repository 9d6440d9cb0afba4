"""Test co-watching, graph algorithms, nearest neighbours and clustering, including code paths for large inputs."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, duckdb_result, rows
from tests.tables import make_dataframe
from viewrec.operators import cowatch, graph, links, matching, shared_viewers
from viewrec.operators.clustering import (
    sample_distinct_vectors,
    segment_subscribers,
    normalize_factors,
)
from viewrec.operators.similarity import find_approximate_neighbours
from viewrec.queries import neighbours, neighbours_sql, training, training_sql

RATINGS_SCHEMA = "subsr_id bigint, program_id bigint, rating double"


def make_factor_table(spark, vectors):
    return make_dataframe(
        spark,
        "subsr_id bigint, factors array<float>",
        list(enumerate(np.asarray(vectors).tolist())),
    )


def normalise_rows(vectors):
    vectors = np.float32(vectors).astype(float)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, np.nan)


@pytest.fixture(
    params=["stored", "unstructured", "a third alike", "few", "one", "none"]
)
def vectors(request, medium_dir):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(900, 30))
    return {
        "stored": np.array(
            pq.read_table(f"{medium_dir}/user_factors.parquet")["factors"].to_pylist()
        ),
        "unstructured": noise,
        "a third alike": np.where(rng.random((900, 1)) < 1 / 3, noise[0], noise),
        "few": noise[[0, 1, 1, 2, 2, 2]] * [[1], [1], [2], [1], [1], [0]],
        "one": noise[:1],
        "none": np.zeros((3, 30)),
    }[request.param]


def test_cowatch_neighbours_are_unchanged_by_tree_aggregation(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(shared_viewers, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(shared_viewers, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(shared_viewers, "PRODUCTS_PER_STEP", 500)
    expected = duckdb_result(small_dir, neighbours_sql.COWATCH_NEIGHBOURS)
    assert_same_rows(neighbours.cowatch_neighbours(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("tables", "long_history"),
    [("small_dir", 60), ("small_dir", 1), ("awkward_dir", 12)],
)
def test_cowatch_neighbours_are_unchanged_when_long_histories_are_processed_separately(
    spark, request, monkeypatch, tables, long_history
):
    monkeypatch.setattr(shared_viewers, "LONG_HISTORY", long_history)
    monkeypatch.setattr(shared_viewers, "PROGRAMS_PER_BAND", 20)
    data_dir = request.getfixturevalue(tables)
    expected = duckdb_result(data_dir, neighbours_sql.COWATCH_NEIGHBOURS)
    assert_same_rows(neighbours.cowatch_neighbours(spark, data_dir), expected)


@pytest.mark.parametrize(
    "accounts_per_block", [shared_viewers.LONG_HISTORIES_PER_BLOCK, 16]
)
def test_cowatch_neighbours_are_exact_with_many_long_histories(
    spark, monkeypatch, accounts_per_block
):
    limits = {
        "LONG_HISTORY": 30,
        "PROGRAMS_PER_BAND": 40,
        "MERGE_FAN_IN": 3,
        "PAIRS_PER_BLOCK": 1200,
    }
    for name, value in (
        limits | {"LONG_HISTORIES_PER_BLOCK": accounts_per_block}
    ).items():
        monkeypatch.setattr(shared_viewers, name, value)
    watched = (
        np.random.default_rng(0).random((500, 120))
        < np.repeat([0.8, 0.05], [200, 300])[:, None]
    )
    cooccurrence = watched.T.astype(int) @ watched
    cosines = np.round(
        cooccurrence
        / np.sqrt(np.outer(cooccurrence.diagonal(), cooccurrence.diagonal())),
        9,
    ) - 2 * np.eye(120)
    top_neighbours = np.argsort(-cosines, axis=1, kind="stable")[:, :10]
    expected = [
        (program, position + 1, neighbour, cooccurrence[program, neighbour])
        for (program, position), neighbour in np.ndenumerate(top_neighbours)
    ]
    pairs = make_dataframe(
        spark, RATINGS_SCHEMA, [(*pair, 1.0) for pair in np.argwhere(watched).tolist()]
    )
    assert rows(cowatch.find_cowatch_neighbours(pairs).drop("similarity")) == expected


def test_connected_components_finds_long_chains_when_edges_exceed_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_EDGES_PER_TASK", 20)
    chains = np.random.default_rng(0).permutation(160).reshape(2, 80).tolist()
    edges = [
        (chain[i], chain[i + offset], 1.0)
        for chain in chains
        for i in range(79)
        for offset in (0, 1)
    ]
    actual = (
        graph.connected_components(make_dataframe(spark, RATINGS_SCHEMA, edges))
        .where("side = 'program'")
        .drop("side")
    )
    assert rows(actual) == sorted(
        (program, min(chain), 79, 80) for chain in chains for program in chain
    )


@pytest.mark.parametrize("steps", [1, 2, 5, 24])
def test_personalized_pagerank_matches_power_iteration(spark, steps):
    ratings = np.random.default_rng(steps).random((6, 5)) * np.eye(
        6, 5, dtype=bool
    ).cumsum(axis=0)
    subscriber_scores, program_scores = np.eye(6)[2], np.zeros(5)
    for _ in range(steps):
        subscriber_scores, program_scores = (
            0.85 * ratings @ (program_scores / ratings.sum(axis=0))
            + 0.15 * np.eye(6)[2],
            0.85 * ratings.T @ (subscriber_scores / ratings.sum(axis=1)),
        )
    watched = make_dataframe(
        spark,
        RATINGS_SCHEMA,
        [(*cell, ratings[*cell]) for cell in np.argwhere(ratings).tolist()],
    )
    expected = [
        (program, pytest.approx(score), program <= 2)
        for program, score in enumerate(program_scores)
        if score
    ]
    assert rows(graph.compute_personalized_pagerank(watched, 2, steps)) == expected


def test_biases_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, setting
):
    monkeypatch.setattr(links, "MAX_BROADCAST_PROGRAMS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    expected = duckdb_result(awkward_dir, training_sql.ALTERNATING_RATING_BIASES)
    assert_same_rows(training.alternating_rating_biases(spark, awkward_dir), expected)


def test_approximate_neighbours_are_complete_with_exact_scores_and_high_recall(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr(matching, "OFFERS_PER_TILE", 60)
    monkeypatch.setattr(matching, "SEEKERS_PER_GROUP", 200)
    cosines = np.nan_to_num(normalise_rows(vectors) @ normalise_rows(vectors).T, nan=-2)
    np.fill_diagonal(cosines, -2)
    num_nonzero = int(vectors.any(axis=1).sum())
    k = max(0, min(10, num_nonzero - 1))
    actual = (
        find_approximate_neighbours(make_factor_table(spark, vectors), "subsr_id", 30)
        .toArrow()
        .to_pandas()
    )
    assert (
        len(actual.drop_duplicates(["subsr_id", "neighbour_id"]))
        == len(actual)
        == num_nonzero * k
    )
    assert np.allclose(actual.similarity, cosines[actual.subsr_id, actual.neighbour_id])
    ordered = actual.sort_values(
        ["subsr_id", "similarity", "neighbour_id"], ascending=[True, False, True]
    )
    assert ordered["rank"].tolist() == list(range(1, k + 1)) * num_nonzero
    kth_similarity = np.sort(cosines, axis=1)[:, -k]
    assert (
        actual.similarity >= kth_similarity[actual.subsr_id] - 1e-12
    ).sum() >= 0.85 * len(actual)


def test_segments_converge_and_are_labelled_by_min_subscriber_id(spark, vectors):
    factors_df = make_factor_table(spark, vectors)
    segments = segment_subscribers(factors_df, 30)
    assert_same_rows(segment_subscribers(factors_df.repartition(3), 30), segments)
    actual = segments.toArrow().to_pandas()
    assert sorted(actual.subsr_id) == np.flatnonzero(vectors.any(axis=1)).tolist()
    points = normalise_rows(vectors)[actual.subsr_id]
    labels, assignments = np.unique(actual.segment, return_inverse=True)
    assert len(labels) == min(10, len(np.unique(points, axis=0)))
    assert actual.groupby("segment").subsr_id.min().tolist() == labels.tolist()
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(len(labels))]
    ).reshape(-1, 30)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        actual.distance,
        distances[np.arange(len(assignments)), assignments],
        rtol=1e-9,
        atol=1e-12,
    )
    assert (
        actual.distance <= distances.min(axis=1, initial=np.inf) + 1e-9
    ).sum() >= 0.98 * len(actual)


def test_segmentation_raises_when_not_converged(spark):
    factors_df = make_factor_table(
        spark, np.random.default_rng(0).normal(size=(900, 30))
    )
    with pytest.raises(RuntimeError, match="not settled after 2 passes"):
        segment_subscribers(factors_df, 30, tolerance=0, max_passes=2)


def test_distinct_sample_reaches_requested_size_when_most_vectors_are_duplicates(spark):
    distinct_vectors = np.random.default_rng(0).normal(size=(6, 3))
    points = normalize_factors(
        make_factor_table(spark, distinct_vectors[[*range(6), *[0] * 600]]), "subsr_id"
    )
    assert len(np.unique(sample_distinct_vectors(points, 3, 5), axis=0)) == 5
