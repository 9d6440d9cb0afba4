"""Nearest neighbours by cosine similarity of factor vectors: exact for a catalogue, approximate for subscribers."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrec.functions.batches import from_matrix, to_matrix, to_vector
from viewrec.operators.clustering import (
    iter_centroid_distances,
    sample_distinct_vectors,
    find_nearest_centroid,
    run_kmeans_iteration,
    normalize_factors,
)
from viewrec.operators.matching import (
    VECTOR_COLUMNS,
    Matcher,
    RankingConfig,
    VectorBatch,
    match_batch,
    match_within_cells,
)
from viewrec.session import run_concurrently
from viewrec.sources.scratch import materialize

NUM_NEIGHBOURS = 10
SIMILARITY_DECIMALS = 9
MAX_CELLS = 65_536
CALIBRATION_SAMPLE_SIZE = 200
TARGET_RECALL = 0.92


def _with_self_excluded(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("excluded", F.array("id"))


def _explode_neighbours(matches: DataFrame, id_col: str) -> DataFrame:
    entries = matches.select(
        "id", "scores", F.posexplode("ids").alias("place", "neighbour_id")
    )
    position = F.col("place")
    return entries.select(
        F.col("id").alias(id_col),
        (position + 1).alias("rank"),
        "neighbour_id",
        F.col("scores")[position].alias("similarity"),
    )


def find_exact_neighbours(
    df: DataFrame, id_col: str, num_factors: int, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find the `k` nearest neighbours of each non-zero vector: `rank`, `neighbour_id` and rounded `similarity`."""
    vectors = normalize_factors(df, id_col)
    matcher = Matcher(
        vectors, num_factors, RankingConfig(k, decimals=SIMILARITY_DECIMALS)
    )
    return _explode_neighbours(matcher.match(_with_self_excluded(vectors)), id_col)


def _estimate_num_probes(
    vectors: DataFrame, sample: pa.Table, centroids: np.ndarray, ranking: RankingConfig
) -> int:
    """Estimate, in one scan, how many cells must be probed to reach `TARGET_RECALL` on the calibration sample."""
    num_factors = centroids.shape[1]
    broadcast_inputs = vectors.sparkSession.sparkContext.broadcast((sample, centroids))

    def find_batch_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, cell_centroids = broadcast_inputs.value
        for batch in batches:
            items = VectorBatch.of(batch.sort_by("id"), num_factors)
            matches = match_batch(queries, items, ranking)
            cells = find_nearest_centroid(
                items.factors[np.searchsorted(items.ids, matches.ids)], cell_centroids
            )
            yield pa.record_batch(
                {
                    "seeker": matches.rows,
                    "id": matches.ids,
                    "score": matches.scores,
                    "cell": cells,
                }
            )

    rank = F.row_number().over(
        Window.partitionBy("seeker").orderBy(F.desc("score"), "id")
    )
    candidates = vectors.mapInArrow(
        find_batch_top_k, "seeker bigint, id bigint, score double, cell bigint"
    )
    ground_truth = (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= ranking.length)
        .toArrow()
    )
    if not len(ground_truth):
        return 1
    distances = np.vstack(
        list(
            iter_centroid_distances(
                to_matrix(sample["factors"], num_factors), centroids
            )
        )
    )
    cell_ranks = distances.argsort(axis=1).argsort(axis=1)[
        to_vector(ground_truth["seeker"]), to_vector(ground_truth["cell"])
    ]
    return int(np.quantile(cell_ranks, TARGET_RECALL, method="higher")) + 1


def _with_cells(
    vectors: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add each vector's assigned `cell` and its `num_probes` nearest `cells`."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assigned_cells, probe_cells = [], []
            for distances in iter_centroid_distances(
                to_matrix(batch["factors"]), broadcast_centroids.value
            ):
                assigned_cells.append(distances.argmin(axis=1))
                probe_cells.append(
                    np.argpartition(distances, num_probes - 1, axis=1)[
                        :, :num_probes
                    ].copy()
                )
            batch_with_cell = batch.append_column(
                "cell", pa.array(np.concatenate(assigned_cells))
            )
            yield batch_with_cell.append_column(
                "cells", from_matrix(np.vstack(probe_cells))
            )

    return vectors.mapInArrow(
        assign_cells,
        "id bigint, bias double, factors array<double>, cell bigint, cells array<bigint>",
    )


def find_approximate_neighbours(
    df: DataFrame, id_col: str, num_factors: int, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find `k` approximate neighbours per non-zero vector, with exact `similarity`, using an inverted file (IVF) index.

    The n vectors are clustered into about sqrt(n) / 2 cells and each probes only its nearest cells; a calibration
    sample sets the number of probes. Among duplicate vectors only the lowest ids can be returned, so only
    those are indexed. Queries with fewer than `k` results fall back to an exhaustive search.
    (Jegou, Douze and Schmid 2011.)
    """
    ranking = RankingConfig(k)
    vectors = normalize_factors(df, id_col)
    num_cells = min(MAX_CELLS, max(1, math.isqrt(vectors.count()) // 2))

    def fit_centroids() -> np.ndarray:
        seeds = sample_distinct_vectors(vectors, num_factors, num_cells)
        return (
            run_kmeans_iteration(vectors, seeds).means
            if len(seeds)
            else np.zeros((1, num_factors))
        )

    sample_df = _with_self_excluded(
        vectors.orderBy(F.xxhash64("id")).limit(CALIBRATION_SAMPLE_SIZE)
    )
    centroids, sample = run_concurrently(
        vectors.sparkSession, [fit_centroids, sample_df.toArrow]
    )
    clustered = materialize(
        _with_cells(
            vectors,
            centroids,
            _estimate_num_probes(vectors, sample, centroids, ranking),
        )
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("factors")).orderBy("id")
    )
    items = clustered.select(
        *VECTOR_COLUMNS, "cell", duplicate_rank.alias("copy")
    ).filter(F.col("copy") <= k + 1)
    matches = match_within_cells(
        _with_self_excluded(clustered), items, num_factors, ranking
    )
    neighbours = materialize(matches.filter(F.size("ids") == k))
    fallback_queries = _with_self_excluded(vectors.join(neighbours, "id", "left_anti"))
    if not fallback_queries.isEmpty():
        neighbours = neighbours.unionByName(
            Matcher(vectors, num_factors, ranking).match(fallback_queries)
        )
    return _explode_neighbours(neighbours, id_col)
