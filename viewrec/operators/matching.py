"""Exact top-k item retrieval for each query, without materialising the query-item cross join.

A score is the sum of both biases and the dot product of the factor vectors. *Items* have `id`, `bias` and
`factors`; *queries* also have a list of `excluded` item ids. Null factors are treated as zeros. Each task
multiplies a batch of queries by a bounded item matrix and emits only the top-k results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from viewrec.functions.batches import (
    from_ragged,
    search_sorted_keys,
    positions_in_runs,
    to_matrix,
    to_ragged,
    to_vector,
)
from viewrec.functions.numbers import hash_bucket
from viewrec.sources.scratch import materialize, materialize_all

MAX_BROADCAST_VALUES = 8_000_000
OFFERS_PER_TILE = 50_000
SEEKERS_PER_GROUP = 50_000
REPLICATED_ROWS_PER_TASK = 500_000
LISTS_PER_MERGE = 256
SCORES_PER_STEP = 1_000_000
MIN_QUERIES_PER_STEP = 32
RESCORED_PER_STEP = 20_000

# Candidate selection switches from float32 to float64 once it yields more than this many candidates per rank.
CANDIDATES_PER_RANK = 4

# Conservative bound on the rounding error of a float64 dot product, relative to the vector norms.
DOT_PRODUCT_TOLERANCE = 1e-13

VECTOR_COLUMNS = ["id", "bias", "factors"]
_TASK_KEY = ["cell", "tile", "group"]

ArrowRows = pa.Table | pa.RecordBatch
MatrixIndices = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RankingConfig:
    """Settings for keeping the top `length` scores after optional clipping and rounding. Ties go to the lower id."""

    length: int
    clip: Sequence[float] | None = None
    decimals: int | None = None

    @property
    def resolution(self) -> float:
        """The maximum difference between two raw scores that can tie after rounding."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def finish(self, scores: np.ndarray) -> np.ndarray:
        """Apply the configured clipping and rounding to produce the scores used for ranking and output."""
        if self.clip:
            scores = np.clip(scores, *self.clip)
        if self.decimals is not None:
            scale = 10.0**self.decimals
            scores = (
                np.sign(scores) * np.floor(np.abs(scores) * scale + 0.5) / scale + 0.0
            )
        return scores


class VectorBatch(NamedTuple):
    """The ids, biases and factors of a bounded batch of rows."""

    ids: np.ndarray
    bias: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, rows: ArrowRows, width: int) -> Self:
        bias = to_vector(rows["bias"]).astype(np.float64)
        return cls(to_vector(rows["id"]), bias, to_matrix(rows["factors"], width))

    def take(self, indices: np.ndarray | slice) -> Self:
        return type(self)(*(values[indices] for values in self))


class Matches(NamedTuple):
    """Scored items, sorted by query index (`rows`) and then by descending score."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        return cls(*(np.concatenate(values) for values in zip(*parts)))

    def best(self, length: int) -> Self:
        """Sort the entries and keep the top `length` per query."""
        order = np.lexsort((self.ids, -self.scores, self.rows))
        top_indices = order[positions_in_runs(self.rows[order]) < length]
        return type(self)(*(values[top_indices] for values in self))

    def as_lists(self, row_count: int) -> dict[str, pa.ListArray]:
        lengths = np.bincount(self.rows, minlength=row_count)
        return {
            "ids": from_ragged(self.ids, lengths),
            "scores": from_ragged(self.scores, lengths),
        }


def _compute_top_k_lower_bound(scores: np.ndarray, length: int) -> np.ndarray:
    """Return a lower bound on each row's top `length` scores, which is much cheaper than the exact cutoff."""
    bucket_count = max(128, 4 * length)
    bucket_size = scores.shape[1] // bucket_count
    if bucket_size > 1:
        scores = (
            scores[:, : bucket_size * bucket_count]
            .reshape(len(scores), bucket_size, bucket_count)
            .max(axis=1)
        )
    k = min(length, scores.shape[1])
    return np.partition(scores, -k, axis=1)[:, -k]


def _get_excluded_indices(batch: ArrowRows, items: VectorBatch) -> MatrixIndices:
    """Return the row (ascending) and column indices of excluded query-item pairs in the score matrix."""
    ids, counts = to_ragged(batch["excluded"])
    columns, is_known_item = search_sorted_keys(items.ids, ids)
    return (
        np.repeat(np.arange(len(batch)), counts)[is_known_item],
        columns[is_known_item],
    )


def _iter_candidate_indices(
    batch: ArrowRows, queries: VectorBatch, items: VectorBatch, ranking: RankingConfig
) -> Iterator[MatrixIndices]:
    """Yield score matrix indices of top-k candidates for each chunk of queries, allowing for rounding error."""
    query_matrix = np.column_stack(
        [queries.bias, np.ones(len(queries.ids)), queries.factors]
    )
    item_matrix = np.column_stack([np.ones(len(items.ids)), items.bias, items.factors])
    score_bounds = (
        np.linalg.norm(query_matrix, axis=1) * np.linalg.norm(item_matrix, axis=1).max()
    )
    item_matrix = np.ascontiguousarray(item_matrix.T)
    excluded_rows, excluded_columns = _get_excluded_indices(batch, items)
    chunk_size = max(MIN_QUERIES_PER_STEP, SCORES_PER_STEP // len(items.ids))

    def select_candidates(
        start: int, matrix: np.ndarray, tolerance: float
    ) -> np.ndarray:
        scores = query_matrix[start : start + chunk_size].astype(matrix.dtype) @ matrix
        if ranking.clip:
            np.clip(scores, *ranking.clip, out=scores)
        exclusion_slice = slice(
            *np.searchsorted(excluded_rows, [start, start + chunk_size])
        )
        scores[
            excluded_rows[exclusion_slice] - start, excluded_columns[exclusion_slice]
        ] = -np.inf
        threshold = _compute_top_k_lower_bound(scores, ranking.length) - (
            tolerance * score_bounds[start : start + chunk_size] + ranking.resolution
        )
        return np.flatnonzero(
            scores > np.nextafter(threshold.astype(matrix.dtype), -np.inf)[:, None]
        )

    float32_info = np.finfo(np.float32)
    item_matrix_f32 = (
        np.float32(item_matrix)
        if (score_bounds < float32_info.max / 2).all() and len(query_matrix)
        else None
    )
    for start in range(0, len(query_matrix), chunk_size):
        if item_matrix_f32 is not None:
            flat_indices = select_candidates(
                start, item_matrix_f32, 2 * (len(item_matrix) + 2) * float32_info.eps
            )
            if len(flat_indices) > CANDIDATES_PER_RANK * ranking.length * min(
                chunk_size, len(query_matrix) - start
            ):
                item_matrix_f32 = None
        if item_matrix_f32 is None:
            flat_indices = select_candidates(start, item_matrix, DOT_PRODUCT_TOLERANCE)
        rows, columns = np.divmod(flat_indices, len(items.ids))
        yield rows + start, columns


def _score_candidates(
    queries: VectorBatch, items: VectorBatch, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = queries.bias[rows] + items.bias[columns]
    for start in range(0, len(rows), RESCORED_PER_STEP):
        chunk = slice(start, start + RESCORED_PER_STEP)
        scores[chunk] += (
            queries.factors[rows[chunk]] * items.factors[columns[chunk]]
        ).sum(axis=1)
    return scores


def match_batch(
    batch: ArrowRows, items: VectorBatch, ranking: RankingConfig
) -> Matches:
    """Rank `items`, which must be sorted by id, for one batch of queries.

    Rounding error varies across a matrix product, so it is only used to select candidates. These are rescored
    individually, which makes identical vectors tie exactly and keeps results independent of batching.
    """
    matches = [Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(items.ids):
        queries = VectorBatch.of(batch, items.factors.shape[1])
        for rows, columns in _iter_candidate_indices(batch, queries, items, ranking):
            scores = ranking.finish(_score_candidates(queries, items, rows, columns))
            matches.append(
                Matches(rows, items.ids[columns], scores).best(ranking.length)
            )
    return Matches.joined(matches)


def _with_matches(
    queries: DataFrame, match: Callable[[pa.RecordBatch], Matches]
) -> DataFrame:
    """Apply `match` to each batch, replacing the scoring input columns with `ids` and `scores`."""
    passthrough_fields = [
        field
        for field in queries.schema
        if field.name not in ("bias", "factors", "excluded")
    ]
    names = [field.name for field in passthrough_fields]

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {name: batch[name] for name in names}
                | match(batch).as_lists(len(batch))
            )

    schema = (
        StructType(passthrough_fields)
        .add("ids", ArrayType(LongType()))
        .add("scores", ArrayType(DoubleType()))
    )
    return queries.mapInArrow(match_partition, schema)


def get_broadcast_limit(width: int) -> int:
    """Return the maximum number of items with `width` factors that can be broadcast."""
    return MAX_BROADCAST_VALUES // (width + 2)


def collect_if_small(items: DataFrame, width: int) -> VectorBatch | None:
    """Collect the items sorted by id, or return None if they exceed the broadcast limit."""
    limit = get_broadcast_limit(width)
    head = items.select(VECTOR_COLUMNS).limit(limit + 1).toArrow()
    return VectorBatch.of(head.sort_by("id"), width) if len(head) <= limit else None


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _compute_cell_layout(cell_queries: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the number of items (`offers`), item `tiles` and query `groups` in each cell."""
    size = F.count("*")
    tiles = items.groupBy("cell").agg(
        size.alias("offers"), F.ceil(size / OFFERS_PER_TILE).cast("int").alias("tiles")
    )
    groups = cell_queries.groupBy("cell").agg(
        F.ceil(size / SEEKERS_PER_GROUP).cast("int").alias("groups")
    )
    return materialize(tiles.join(groups, "cell"))


def _replicate_items_by_task(items: DataFrame, layout: DataFrame) -> GroupedData:
    """Replicate each item to every query group in its cell, sizing partitions by the replicated row count."""
    replicated_rows, max_groups = layout.agg(
        F.sum(F.col("offers") * F.col("groups")), F.max("groups")
    ).first()
    if replicated_rows and max_groups > 1:
        items = items.repartition(
            math.ceil(replicated_rows / REPLICATED_ROWS_PER_TASK), "id"
        )
    tile = hash_bucket(F.col("tiles"), "id").alias("tile")
    replicated = items.join(layout, "cell").select(
        "cell", tile, _explode_range("groups").alias("group"), *VECTOR_COLUMNS
    )
    return replicated.groupBy(_TASK_KEY)


def _replicate_queries_by_task(
    cell_queries: DataFrame, layout: DataFrame
) -> GroupedData:
    """Replicate each query to every item tile in its cell, keeping only the exclusions in that tile."""
    return (
        cell_queries.join(layout, "cell")
        .withColumn("tile", _explode_range("tiles"))
        .select(
            "cell",
            "tile",
            hash_bucket(F.col("groups"), "id").alias("group"),
            *(F.col(name).alias(name) for name in VECTOR_COLUMNS),
            F.filter(
                "excluded",
                lambda item_id: hash_bucket(F.col("tiles"), item_id) == F.col("tile"),
            ).alias("excluded"),
        )
        .groupBy(_TASK_KEY)
    )


def _merge_top_k(partial_lists: DataFrame, length: int, *extra_keys: str) -> DataFrame:
    entries = F.arrays_zip(
        F.transform("scores", lambda score: -score).alias("cost"), "ids"
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list(entries))), 1, length)
    merged = partial_lists.groupBy("id", *extra_keys).agg(top_k.alias("best"))
    scores = F.transform("best.cost", lambda cost: -cost)
    return merged.select(
        "id", *extra_keys, F.col("best.ids").alias("ids"), scores.alias("scores")
    )


def match_within_cells(
    queries: DataFrame, items: DataFrame, width: int, ranking: RankingConfig
) -> DataFrame:
    """Return each query's `id` with the top-k `ids` and `scores` among items whose `cell` is in its `cells`.

    Each cell's items are split into tiles and its queries into groups, so task input stays bounded even for
    skewed cells. Both inputs are read twice. Queries whose cells contain no items are omitted.
    """

    def match_tile(group: pa.Table, tile: pa.Table) -> pa.Table:
        matches = match_batch(group, VectorBatch.of(tile.sort_by("id"), width), ranking)
        return pa.table({"id": group["id"]} | matches.as_lists(len(group)))

    cell_queries = queries.select(
        *VECTOR_COLUMNS, "excluded", F.explode("cells").alias("cell")
    )
    layout = _compute_cell_layout(cell_queries, items)
    tasks = _replicate_queries_by_task(cell_queries, layout).cogroup(
        _replicate_items_by_task(items, layout)
    )
    partial_lists = tasks.applyInArrow(
        match_tile, "id bigint, ids array<bigint>, scores array<double>"
    )
    return _merge_top_k(partial_lists, ranking.length)


def find_top_queries_per_item(
    queries: DataFrame, items: DataFrame, width: int, ranking: RankingConfig
) -> DataFrame:
    """Return each item's `id` with the top-k `ids` and `scores` among the queries that do not exclude it.

    Exclusions stay on the query side, since a third of the queries may exclude the same item. Each bounded
    query group computes a partial top-k, and the results are merged by tree aggregation.
    """

    def match_tile(key: tuple, group: pa.Table, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        rows, columns = (
            _get_excluded_indices(group, VectorBatch.of(tile, width))
            if len(tile)
            else np.empty((2, 0), int)
        )
        excluded_query_ids = to_vector(group["id"])[rows[np.argsort(columns)]]
        items_as_queries = tile.append_column(
            "excluded",
            from_ragged(excluded_query_ids, np.bincount(columns, minlength=len(tile))),
        )
        lists = match_batch(
            items_as_queries, VectorBatch.of(group.sort_by("id"), width), ranking
        ).as_lists(len(tile))
        return pa.table(
            {"id": tile["id"], "branch": pa.repeat(key[-1], len(tile))} | lists
        )

    queries, items = materialize_all(
        *(df.withColumn("cell", F.lit(0)) for df in (queries, items))
    )
    layout = _compute_cell_layout(queries, items)
    tasks = _replicate_queries_by_task(queries, layout).cogroup(
        _replicate_items_by_task(items, layout)
    )
    lists = tasks.applyInArrow(
        match_tile, "id bigint, branch int, ids array<bigint>, scores array<double>"
    )
    branch_count = layout.agg(F.max("groups")).first()[0] or 0
    while branch_count > 1:
        branch_count = math.ceil(branch_count / LISTS_PER_MERGE)
        regrouped = lists.withColumn(
            "branch", F.floor(F.col("branch") / LISTS_PER_MERGE)
        )
        lists = _merge_top_k(regrouped, ranking.length, "branch")
    return lists.drop("branch")


class Matcher:
    """Top-k retrieval over items that are broadcast if within the limit, or otherwise shuffled in tiles."""

    def __init__(self, items: DataFrame, width: int, ranking: RankingConfig):
        self._width = width
        self._ranking = ranking
        local_items = collect_if_small(items, width)
        self._broadcast = (
            None
            if local_items is None
            else items.sparkSession.sparkContext.broadcast(tuple(local_items))
        )
        self._table = (
            materialize(items.withColumn("cell", F.lit(0)))
            if local_items is None
            else None
        )

    def match(self, queries: DataFrame) -> DataFrame:
        """Return the top-k `ids` and `scores` per query row, keeping its `id` (which may repeat) and extra columns."""
        broadcast_items = self._broadcast
        ranking = self._ranking
        if broadcast_items is not None:
            return _with_matches(
                queries,
                lambda batch: match_batch(
                    batch, VectorBatch(*broadcast_items.value), ranking
                ),
            )
        queries = materialize(
            queries.withColumn("_row", F.monotonically_increasing_id())
        )
        keyed_queries = queries.withColumns({"id": F.col("_row"), "cells": F.lit([0])})
        lists = match_within_cells(
            keyed_queries, self._table, self._width, ranking
        ).withColumnRenamed("id", "_row")
        return (
            queries.drop("bias", "factors", "excluded").join(lists, "_row").drop("_row")
        )
