"""Item-based collaborative filtering: programme similarity and recommendations from co-watch counts alone."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrec.operators.links import repartition_by_subscriber
from viewrec.operators.recommend import LIST_LENGTH
from viewrec.operators.shared_viewers import ProgramBand, reduce_tiles
from viewrec.operators.similarity import NUM_NEIGHBOURS, SIMILARITY_DECIMALS
from viewrec.schemas import PAIR
from viewrec.sources.scratch import materialize

SIMILARITY_SCALE = 10**SIMILARITY_DECIMALS

_NEIGHBOUR_CANDIDATES_SCHEMA = (
    "program_id bigint, neighbour_id bigint, shared_viewers bigint, similarity double"
)


def _select_top_k_in_tile(
    count: int, programs: ProgramBand, neighbours: ProgramBand, shared: np.ndarray
) -> pa.RecordBatch:
    """For each of the `programs`, select the `count` most similar `neighbours` with at least one shared viewer."""
    cosine = shared / np.sqrt(
        np.outer(programs.viewers.astype(np.float64), neighbours.viewers)
    )
    scaled = np.floor(cosine * SIMILARITY_SCALE + 0.5)
    width = len(neighbours.ids)
    sort_key = (scaled + (shared > 0)) * width - np.arange(width)
    k = min(count, width)
    rows, columns = np.nonzero(
        (sort_key >= np.partition(sort_key, -k, axis=1)[:, [-k]]) & (shared > 0)
    )
    return pa.record_batch(
        {
            "program_id": programs.ids[rows],
            "neighbour_id": neighbours.ids[columns],
            "shared_viewers": shared[rows, columns],
            "similarity": scaled[rows, columns] / SIMILARITY_SCALE,
        }
    )


def find_cowatch_neighbours(
    watched: DataFrame, count: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each programme's `count` nearest neighbours by the cosine similarity of their viewer sets.

    `watched` is a materialised table of watched pairs. Similarities are rounded to nine decimals; the lower id wins ties.
    """
    candidates = reduce_tiles(
        watched, partial(_select_top_k_in_tile, count), _NEIGHBOUR_CANDIDATES_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("program_id").orderBy(F.desc("similarity"), "neighbour_id")
    )
    ranked = candidates.select(
        "program_id", rank.alias("rank"), "neighbour_id", "shared_viewers", "similarity"
    )
    return ranked.filter(F.col("rank") <= count)


def recommend_from_neighbours(
    watched: DataFrame, neighbours: DataFrame, top_k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top unwatched neighbours of each subscriber's programmes, with the top contributor as `because_of`.

    Similarities are summed as integers, which is exact. Each programme is also listed as its own neighbour with a
    null weight, which flags watched candidates for exclusion in the same aggregation and avoids a second join.
    """
    weight = F.round(F.col("similarity") * SIMILARITY_SCALE).cast("long")
    similarity_rank = F.row_number().over(
        Window.partitionBy("neighbour_id").orderBy("similarity", F.desc("program_id"))
    )
    weighted_neighbours = neighbours.select(
        "program_id",
        "neighbour_id",
        weight.alias("weight"),
        similarity_rank.alias("strength"),
    )
    exclusion_markers = neighbours.filter(F.col("rank") == 1).select(
        "program_id", F.col("program_id").alias("neighbour_id")
    )
    candidates = (
        repartition_by_subscriber(watched.select(PAIR), fan_out=NUM_NEIGHBOURS)
        .join(
            materialize(
                weighted_neighbours.unionByName(
                    exclusion_markers, allowMissingColumns=True
                )
            ),
            "program_id",
        )
        .groupBy("subsr_id", "neighbour_id")
        .agg(
            F.sum("weight").alias("total"),
            F.bool_or(F.col("weight").isNull()).alias("veto"),
            F.max_by("program_id", "strength").alias("because_of"),
        )
        .filter(~F.col("veto"))
    )
    rank = F.row_number().over(
        Window.partitionBy("subsr_id").orderBy(F.desc("total"), "neighbour_id")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
        .select(
            "subsr_id",
            "rank",
            F.col("neighbour_id").alias("program_id"),
            (F.col("total") / SIMILARITY_SCALE).alias("score"),
            "because_of",
        )
    )
