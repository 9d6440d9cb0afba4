"""Approximate matching: queries in the same cluster share a shortlist of items, and only that shortlist is scored.

A small sample of queries provides the centroids and calibrates the shortlist length needed to recall nearly all
of the sample's exact matches. If the vectors have no cluster structure, shortlists grow to the whole table, so
only the speedup depends on the data, not the accuracy. Items stay in DataFrames regardless of their number.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import from_matrix, from_ragged, to_matrix, to_vector
from viewrec.operators.clustering import find_nearest_centroid, init_centroids
from viewrec.operators.matching import (
    VECTOR_COLUMNS,
    Matcher,
    RankingConfig,
    VectorBatch,
    match_within_cells,
)
from viewrec.operators.numbering import number_rows
from viewrec.session import run_concurrently
from viewrec.sources.scratch import materialize

CALIBRATION_SAMPLE_SIZE = 512
NUM_TASTE_CLUSTERS = 24
TARGET_RECALL = 0.98


def _rank_items_by_cluster(
    items: DataFrame, num_items: int, centroids: np.ndarray
) -> DataFrame:
    """Rank all items against each centroid, returning the cluster (`taste`), item `id` and 0-based rank (`place`)."""

    def score_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bias, factors = VectorBatch.of(batch, centroids.shape[1])
            for cluster_id, centroid in enumerate(centroids):
                cost = -bias - (factors * centroid).sum(axis=1)
                yield pa.record_batch(
                    {"taste": np.full(len(ids), cluster_id), "cost": cost, "id": ids}
                )

    scored = items.mapInArrow(score_items, "taste bigint, cost double, id bigint")
    numbered = number_rows(scored, scored.columns, "number")
    return numbered.select(
        "taste", "id", (F.col("number") - F.col("taste") * num_items).alias("place")
    )


def _match_calibration_sample(
    sample: np.ndarray, centroids: np.ndarray, items: DataFrame, length: int
) -> DataFrame:
    """Return each sample query's cluster (`taste`) with each top item's `id`, over-fetching to allow for exclusions."""
    num_queries = len(sample)
    queries = {
        "id": np.arange(num_queries),
        "bias": np.zeros(num_queries),
        "factors": from_matrix(sample),
        "excluded": from_ragged(np.empty(0, np.int64), np.zeros(num_queries, int)),
        "taste": find_nearest_centroid(sample, centroids),
    }
    exact_matcher = Matcher(items, centroids.shape[1], RankingConfig(2 * length))
    matches = exact_matcher.match(
        items.sparkSession.createDataFrame(pa.table(queries)).coalesce(1)
    )
    return matches.select("taste", F.explode("ids").alias("id"))


def _ceil_log2(length: Column) -> Column:
    """Return the exponent of the smallest power-of-two shortlist that holds `length` items."""
    return F.length(F.bin(length - 1))


def match_shortlists(
    queries: DataFrame,
    items: DataFrame,
    training_vectors: DataFrame,
    num_factors: int,
    ranking: RankingConfig,
) -> DataFrame:
    """Return each query's `id` with approximate top `ids` and their exact `scores`, calibrated on `training_vectors`.

    Each query's shortlist is extended by its number of exclusions, so every result list is full.
    """
    spark = queries.sparkSession
    sample_df = (
        training_vectors.select(VECTOR_COLUMNS)
        .orderBy(F.xxhash64("id"))
        .limit(CALIBRATION_SAMPLE_SIZE)
    )
    sample, items = run_concurrently(
        spark, [sample_df.toArrow, lambda: materialize(items.select(VECTOR_COLUMNS))]
    )
    factors = to_matrix(sample["factors"], num_factors)
    num_items = items.count()
    centroids = np.vstack(
        [np.zeros(num_factors), init_centroids(factors[::2], NUM_TASTE_CLUSTERS)]
    )
    holdout = factors[1::2]
    assign_cluster = F.arrow_udf(
        lambda vectors: pa.array(
            find_nearest_centroid(to_matrix(vectors, num_factors), centroids)
        ),
        "bigint",
    )
    item_ranks, ground_truth, queries = run_concurrently(
        spark,
        [
            lambda: _rank_items_by_cluster(items, num_items, centroids),
            lambda: _match_calibration_sample(
                holdout, centroids, items, ranking.length
            ),
            lambda: materialize(queries.withColumn("taste", assign_cluster("factors"))),
        ],
    )
    ranks = to_vector(ground_truth.join(item_ranks, ["taste", "id"]).toArrow()["place"])
    depth = max(
        ranking.length,
        (
            int(np.quantile(ranks, TARGET_RECALL, method="higher")) + 1
            if len(ranks)
            else num_items
        ),
    )

    max_level = _ceil_log2(F.lit(max(1, num_items)))
    query_level = F.least(
        _ceil_log2(depth + F.coalesce(F.array_size("excluded"), F.lit(0))), max_level
    )
    item_levels = F.sequence(
        F.least(_ceil_log2(F.greatest(F.col("place") + 1, F.lit(depth))), max_level),
        max_level,
    )
    shortlists = item_ranks.withColumn("level", F.explode(item_levels)).join(
        items, "id"
    )
    return match_within_cells(
        queries.withColumn(
            "cells", F.array(query_level * len(centroids) + F.col("taste"))
        ),
        shortlists.withColumn("cell", F.col("level") * len(centroids) + F.col("taste")),
        num_factors,
        ranking,
    )
