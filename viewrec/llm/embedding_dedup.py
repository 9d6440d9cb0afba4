"""Find near-duplicate vectors with random-hyperplane LSH (Charikar 2002) and exact cosine verification.

Only a vector's 32-byte sketch is shuffled to its bucket in every hash table. The full vector is shuffled only
to buckets that contain another sketch close to its own.

Large duplicate groups are resolved without pairwise comparison. Identical vectors collapse into one node.
Vectors within half the threshold angle of a centre form a dense cluster (the `crowd` column), in which the
triangle inequality guarantees that every pair is linked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import (
    from_matrix,
    pack_ragged,
    to_matrix,
    to_vector,
    unpack_ragged,
)
from viewrec.llm.components import EDGES_SCHEMA, UnionFind, connected_components
from viewrec.llm.tiles import (
    BLOCK_ROWS,
    TILE_KEYS,
    tile_bounds,
    assign_cross_cluster_tiles,
    rebatch_by_group,
)
from viewrec.sources.scratch import materialize

MIN_COSINE = 0.9
MISS_RATE = 0.001
BUCKET_ROWS = 256
MIN_BITS = 4
SKETCH_BITS = 256
MAX_CLUSTERS = 256
SAMPLES_PER_CLUSTER = 32

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with `tables` independent hash tables, each keyed by the signs of `bits` random projections.

    Another `SKETCH_BITS` signs form the sketch; sketches within Hamming distance `sketch_distance` count as close.
    """

    bits: int
    tables: int
    sketch_distance: int
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> Self:
        """Choose enough bits for buckets of about `BUCKET_ROWS` and enough tables to meet `miss_rate` at any size.

        The false-negative budget is split 1% to the sketches and 99% to the hash tables.
        """
        if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
            raise ValueError(
                "the cosine and the miss rate must lie strictly between 0 and 1"
            )
        num_bits = max(MIN_BITS, (num_vectors // BUCKET_ROWS).bit_length())
        flip_prob = math.acos(min_cosine) / math.pi
        num_tables = math.ceil(
            math.log(0.99 * miss_rate) / math.log1p(-((1 - flip_prob) ** num_bits))
        )
        distance_pmf = np.polynomial.polynomial.polypow(
            [1 - flip_prob, flip_prob], SKETCH_BITS
        )
        tail_probs = np.cumsum(distance_pmf[::-1])[::-1]
        return cls(
            num_bits, num_tables, int((tail_probs > 0.01 * miss_rate).sum()) - 1, seed
        )

    def hashes(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's `buckets` (one per table) and `sketch`. Different widths never share a bucket."""
        widths = to_vector(vectors.value_lengths())
        buckets = np.empty((len(vectors), self.tables), np.int64)
        sketches = np.empty((len(vectors), SKETCH_BITS), bool)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            matrix = _rescale_vectors(vectors.take(rows))
            rng = np.random.default_rng(self.seed)
            sketches[rows] = matrix @ rng.standard_normal((width, SKETCH_BITS)) > 0
            for table in range(self.tables):
                sign_bits = matrix @ rng.standard_normal((width, self.bits)) > 0
                buckets[rows, table] = sign_bits @ (1 << np.arange(self.bits)) + (
                    width << self.bits
                )
        packed = pack_ragged(
            np.packbits(sketches), np.full(len(vectors), SKETCH_BITS // 8)
        )
        return pa.StructArray.from_arrays(
            [from_matrix(buckets), packed], ["buckets", "sketch"]
        )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert to doubles and scale each row by a power of two, which is exact and keeps the squares in range."""
    matrix = to_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _estimate_cluster_centres(hashed: DataFrame, block_rows: int) -> list[np.ndarray]:
    """Estimate centres as the median direction of a sample from each of the first hash table's largest buckets.

    Missing a cluster only affects performance, because its members fall back to pairwise comparison in tiles.
    """
    first_table = hashed.select("node", "vector", F.col("buckets")[0].alias("bucket"))
    oversized_buckets = (
        first_table.groupBy("bucket").count().filter(F.col("count") > block_rows)
    )
    top_buckets = F.broadcast(
        oversized_buckets.orderBy(F.desc("count"), "bucket").limit(MAX_CLUSTERS)
    )
    sample_groups = first_table.join(top_buckets, "bucket").groupBy(
        "count", "bucket", F.pmod(F.hash("node"), F.lit(SAMPLES_PER_CLUSTER))
    )
    samples = sorted(
        sample_groups.agg(
            F.min_by("vector", F.xxhash64("node")).alias("vector")
        ).collect(),
        reverse=True,
    )
    bucket_samples = (
        [row.vector for row in rows]
        for _, rows in groupby(samples, lambda row: row.bucket)
    )
    medians = (
        np.median(_normalise_vectors(pa.array(vectors)), axis=0)
        for vectors in bucket_samples
    )
    return [median / np.linalg.norm(median) for median in medians if median.any()]


def _assign_clusters(
    hashed: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Add the cluster id as `crowd`: the index of the first centre within half the threshold angle, or null."""
    centres = _estimate_cluster_centres(hashed, block_rows)
    min_centre_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    if not centres:
        return hashed.withColumn("crowd", F.lit(None).cast("bigint"))

    def assign_cluster_ids(vectors: pa.Array) -> pa.Array:
        widths = to_vector(vectors.value_lengths())
        cluster_ids = np.full(len(vectors), -1)
        for width in {len(centre) for centre in centres} & set(widths.tolist()):
            centre_ids = np.flatnonzero([len(centre) == width for centre in centres])
            rows = np.flatnonzero(widths == width)
            in_radius = (
                _normalise_vectors(vectors.take(rows))
                @ np.column_stack([centres[i] for i in centre_ids])
                >= min_centre_cosine
            )
            cluster_ids[rows] = np.where(
                in_radius.any(axis=1), centre_ids[in_radius.argmax(axis=1)], -1
            )
        return pa.array(cluster_ids, mask=cluster_ids < 0)

    return materialize(
        hashed.withColumn("crowd", F.arrow_udf(assign_cluster_ids, "bigint")("vector"))
    )


def _link_within_clusters(hashed: DataFrame) -> DataFrame:
    clusters = hashed.groupBy("crowd").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("members")
    )
    link_count = (F.col("members") - F.col("copies")).alias("links")
    return hashed.join(F.broadcast(clusters), "crowd").select(
        "node", "parent", link_count
    )


def _find_similar_pairs(
    vectors: np.ndarray, cluster_ids: pa.Array, right_start: int, min_cosine: float
) -> IndexPairs:
    """Return a tile's row pairs that meet `min_cosine` and share no cluster; `right_start` is 0 for a self-join."""
    norms = np.linalg.norm(vectors, axis=1)
    left_block = slice(right_start or None)
    is_similar = (
        vectors[left_block]
        @ vectors[right_start:].T
        / np.outer(norms[left_block], norms[right_start:])
        >= min_cosine
    )
    cluster_or_nan = to_vector(cluster_ids.cast(pa.float64()))
    is_similar &= cluster_or_nan[left_block, None] != cluster_or_nan[right_start:]
    left, right = np.nonzero(is_similar if right_start else np.triu(is_similar, 1))
    return left, right + right_start


def _find_candidate_tables(
    hashed: DataFrame, lsh: HyperplaneLSH, block_rows: int
) -> DataFrame:
    """Return, for each `node`, the hash `tables` in which it shares a bucket with a close sketch."""
    min_sketch_cosine = 1 - (2 * lsh.sketch_distance + 1) / SKETCH_BITS

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, TILE_KEYS):
            signs = np.unpackbits(unpack_ragged(tiles["sketch"], np.uint8)[0]).reshape(
                len(tiles), -1
            ) - np.float32(0.5)
            is_candidate = np.zeros(len(tiles), bool)
            for start, right_start, end in zip(*tile_bounds(tiles)):
                for rows in _find_similar_pairs(
                    signs[start:end],
                    tiles["crowd"][start:end],
                    right_start - start,
                    min_sketch_cosine,
                ):
                    is_candidate[start + rows] = True
            yield tiles.select(["node", "table"]).filter(is_candidate)

    members = hashed.select(
        "node", "crowd", "sketch", F.posexplode("buckets").alias("table", "bucket")
    )
    candidates = assign_cross_cluster_tiles(members, block_rows).mapInArrow(
        filter_by_sketch, "node bigint, table int"
    )
    return candidates.groupBy("node").agg(F.collect_set("table").alias("tables"))


def _find_new_pairs(
    tile: pa.RecordBatch, right_start: int, min_cosine: float
) -> IndexPairs:
    """Return the tile's similar pairs, excluding those already counted in a bucket of an earlier hash table."""
    left, right = _find_similar_pairs(
        _rescale_vectors(tile["vector"]), tile["crowd"], right_start, min_cosine
    )
    for buckets in to_matrix(tile["earlier"], dtype=np.int64).T if len(left) else ():
        buckets_differ = buckets[left] != buckets[right]
        left = left[buckets_differ]
        right = right[buckets_differ]
    return left, right


def _link_within_buckets(
    candidates: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return partial results per `node`: its linked vector count (`links`) and a `parent` in the same component."""
    members = candidates.select(
        "node",
        "crowd",
        "copies",
        "vector",
        "buckets",
        F.explode("tables").alias("table"),
    )
    bucket_cols = {
        "bucket": F.get("buckets", F.col("table")),
        "earlier": F.slice("buckets", 1, F.col("table")),
    }

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, TILE_KEYS):
            union_find = UnionFind(to_vector(tiles["node"]))
            copy_counts = to_vector(tiles["copies"])
            link_counts = np.zeros(len(union_find.nodes), np.int64)
            for start, right_start, end in zip(*tile_bounds(tiles)):
                left, right = (
                    rows + start
                    for rows in _find_new_pairs(
                        tiles[start:end], right_start - start, min_cosine
                    )
                )
                union_find.link(left, right)
                np.add.at(link_counts, union_find.places[left], copy_counts[right])
                np.add.at(link_counts, union_find.places[right], copy_counts[left])
            columns = {
                "node": union_find.nodes,
                "parent": union_find.nodes[union_find.roots],
                "links": link_counts,
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    tiled = assign_cross_cluster_tiles(
        members.withColumns(bucket_cols).drop("buckets"), block_rows
    )
    return tiled.mapInArrow(verify_candidates, f"{EDGES_SCHEMA}, links bigint")


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` (smallest reachable id) and `kept` (true for that id).

    Pairs below `min_cosine` are never linked. A pair exactly at the threshold is missed with probability
    `miss_rate`, and more similar pairs far less often.

    A row has no links if its id is null, or if its `embedding` is null, empty, all zeros, or contains a null
    or non-finite element. Vectors of different lengths are never linked. Rows are deduplicated by id, keeping
    the smallest valid vector. Other columns are ignored.
    """
    valid_vector = F.when(
        F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding")),
        F.col("embedding"),
    )
    by_id = embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    vectors = materialize(by_id.agg(F.min(valid_vector).alias("vector")))
    by_vector = vectors.filter(F.col("vector").isNotNull()).groupBy("vector")
    deduped = materialize(
        by_vector.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    lsh = HyperplaneLSH.for_corpus(deduped.count(), min_cosine, miss_rate, seed)
    hash_udf = F.arrow_udf(
        lambda batch: lsh.hashes(batch), "buckets array<bigint>, sketch binary"
    )
    hashed = deduped.withColumn(
        "hashes", hash_udf.asNondeterministic()("vector")
    ).select(*deduped.columns, "hashes.*")
    hashed = _assign_clusters(materialize(hashed), min_cosine, block_rows)
    candidates = materialize(
        hashed.join(_find_candidate_tables(hashed, lsh, block_rows), "node")
    )
    verified = materialize(
        _link_within_buckets(candidates, min_cosine, block_rows).union(
            _link_within_clusters(hashed)
        )
    )
    roots = connected_components(
        verified.filter(F.col("node") != F.col("parent")).select("node", "parent")
    )
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    node_results = deduped.join(link_counts, "node", "left").join(roots, "node", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component_id = F.coalesce("root", "node", "vec_id")
    return vectors.join(node_results, "vector", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
