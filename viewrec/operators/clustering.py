"""K-means on L2-normalised factors. Each iteration scans the table once and shuffles only per-centroid sums."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import from_matrix, to_matrix, to_vector
from viewrec.sources.scratch import materialize

INIT_SAMPLES_PER_CENTROID = 40
INIT_ATTEMPTS = 8
INIT_ITERATIONS = 10
DISTANCES_PER_STEP = 2_000_000
OVERSAMPLING = 4
HASH_RANGE = 2**62

# Coordinates are summed in fixed point, as integer multiples of this step and of its square. Integer sums are
# order-independent, which keeps the results deterministic.
QUANTIZATION_STEP = 2.0**-28


class ClusterStats(NamedTuple):
    """Per-cluster vector `counts` and `means`, and the total number of reassigned vectors (`moved`)."""

    counts: np.ndarray
    means: np.ndarray
    moved: int


def normalize_factors(df: DataFrame, id_col: str) -> DataFrame:
    """L2-normalise the non-zero `factors` and materialise them with `id` and a `bias` of 0."""

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["factors"])
            is_nonzero = vectors.any(axis=1)
            normalized = vectors[is_nonzero] / np.linalg.norm(
                vectors[is_nonzero], axis=1, keepdims=True
            )
            ids = batch[id_col].filter(is_nonzero)
            yield pa.record_batch(
                {
                    "id": ids,
                    "bias": np.zeros(len(ids)),
                    "factors": from_matrix(normalized),
                }
            )

    return materialize(
        df.select(id_col, "factors").mapInArrow(
            normalize, "id bigint, bias double, factors array<double>"
        )
    )


def iter_centroid_distances(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squared point-to-centroid distances in chunks, minus each point's squared norm (ranking is unaffected)."""
    squared_norms = (centroids**2).sum(axis=1)
    chunk_size = max(1, DISTANCES_PER_STEP // len(centroids))
    for start in range(0, max(1, len(points)), chunk_size):
        yield squared_norms - 2 * points[start : start + chunk_size] @ centroids.T


def find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for distances in iter_centroid_distances(points, centroids)
        ]
    )


def _compute_min_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return ((points - centroids[find_nearest_centroid(points, centroids)]) ** 2).sum(
        axis=1
    )


def init_centroids(sample: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Choose up to `k` initial centroids from a small sample, keeping the best of several k-means++ runs."""
    sample = np.unique(sample.round(12), axis=0)
    if len(sample) <= k:
        return sample
    rng = np.random.default_rng(seed)
    attempts = []
    for _ in range(INIT_ATTEMPTS):
        centroids = sample[[rng.integers(len(sample))]]
        while len(centroids) < k:
            sq_distances = _compute_min_squared_distances(sample, centroids)
            centroids = np.vstack(
                [
                    centroids,
                    sample[
                        rng.choice(len(sample), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(INIT_ITERATIONS):
            membership = np.arange(k)[:, None] == find_nearest_centroid(
                sample, centroids
            )
            sizes = membership.sum(axis=1, keepdims=True)
            centroids = np.where(
                sizes > 0, membership @ sample / np.maximum(sizes, 1), centroids
            )
        attempts.append(centroids)
    return min(
        attempts,
        key=lambda attempt: _compute_min_squared_distances(sample, attempt).sum(),
    )


def sample_distinct_vectors(
    points: DataFrame, width: int, sample_size: int
) -> np.ndarray:
    """Deterministically sample up to `sample_size` distinct vectors by taking those with the lowest hashes.

    Only vectors below a hash threshold are shuffled, unless too few of them remain after deduplication.
    """
    vector_hash = F.pmod(F.xxhash64("factors"), HASH_RANGE)

    def sample_by_hash(fraction: float) -> pa.Table:
        candidates = (
            points.select("factors")
            .filter(vector_hash < round(fraction * HASH_RANGE))
            .distinct()
        )
        return candidates.orderBy(vector_hash).limit(sample_size).toArrow()

    fraction = min(1.0, OVERSAMPLING * sample_size / max(1, points.count()))
    sample = sample_by_hash(fraction)
    if len(sample) < sample_size and fraction < 1:
        sample = sample_by_hash(1.0)
    return to_matrix(sample["factors"], width)


def run_kmeans_iteration(
    points: DataFrame, centroids: np.ndarray, earlier: np.ndarray | None = None
) -> ClusterStats:
    """Run one k-means iteration. A vector counts as moved if the `earlier` centroids assign it to another cluster."""
    k, width = centroids.shape
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(
        (centroids, earlier)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast_centroids.value
        sums = np.zeros((k, 2 * width + 2), np.int64)
        for batch in batches:
            vectors = to_matrix(batch["factors"], width)
            labels = find_nearest_centroid(vectors, current)
            moved = (
                np.ones(len(labels), bool)
                if previous is None
                else labels != find_nearest_centroid(vectors, previous)
            )
            residual, quantized = np.modf(vectors / QUANTIZATION_STEP)
            np.add.at(
                sums,
                labels,
                np.column_stack(
                    [
                        quantized,
                        residual / QUANTIZATION_STEP,
                        np.ones(len(labels)),
                        moved,
                    ]
                ).astype(np.int64),
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"slot": flat_indices, "part": sums.ravel()[flat_indices]}
        )

    partials = points.select("factors").mapInArrow(
        compute_partial_sums, "slot bigint, part bigint"
    )
    summed = partials.groupBy("slot").agg(F.sum("part").alias("total")).toArrow()
    broadcast_centroids.unpersist()
    totals = np.zeros((k, 2 * width + 2))
    totals.flat[to_vector(summed["slot"])] = to_vector(summed["total"])
    quantized, residual, counts, moved = np.split(totals, [width, -2, -1], axis=1)
    means = np.where(
        counts > 0,
        (quantized + residual * QUANTIZATION_STEP)
        * QUANTIZATION_STEP
        / np.maximum(counts, 1),
        centroids,
    )
    return ClusterStats(counts[:, 0], means, int(moved.sum()))


def segment_subscribers(
    subscribers: DataFrame,
    width: int,
    num_segments: int = 10,
    tolerance: float = 0.01,
    max_passes: int = 50,
) -> DataFrame:
    """Cluster subscribers with non-zero factors, returning each one's `segment` and squared `distance` to its mean.

    A segment is identified by its lowest subscriber id. K-means has converged when no segment is empty and at most
    a fraction `tolerance` of subscribers is closer to another segment's mean. Raises `RuntimeError` if it does not
    converge within `max_passes` iterations.
    """
    points = normalize_factors(subscribers, "subsr_id")
    sample = sample_distinct_vectors(
        points, width, INIT_SAMPLES_PER_CENTROID * num_segments
    )
    centroids = (
        init_centroids(sample, num_segments) if len(sample) else np.zeros((1, width))
    )
    stats = run_kmeans_iteration(points, centroids)
    for _ in range(max_passes):
        next_centroids = stats.means.copy()
        for empty_cluster in np.flatnonzero(stats.counts == 0) if len(sample) else ():
            next_centroids[empty_cluster] = sample[
                _compute_min_squared_distances(sample, next_centroids).argmax()
            ]
        next_stats = run_kmeans_iteration(points, next_centroids, earlier=centroids)
        if next_stats.moved <= tolerance * stats.counts.sum() * stats.counts.all():
            break
        centroids, stats = next_centroids, next_stats
    else:
        raise RuntimeError(f"the segments have not settled after {max_passes} passes")
    means = stats.means

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["factors"], width)
            labels = find_nearest_centroid(vectors, centroids)
            distances = ((vectors - means[labels]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {"subsr_id": batch["id"], "cell": labels, "distance": distances}
            )

    assignments = materialize(
        points.mapInArrow(
            assign_clusters, "subsr_id bigint, cell bigint, distance double"
        )
    )
    segment_ids = assignments.groupBy("cell").agg(F.min("subsr_id").alias("segment"))
    return assignments.join(F.broadcast(segment_ids), "cell").select(
        "subsr_id", "segment", "distance"
    )
