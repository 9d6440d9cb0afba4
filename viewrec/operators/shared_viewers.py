"""Programme co-occurrence counts (shared viewers), computed as a tiled product of the watch matrix and its transpose.

A self-join would emit a row for every two programmes of every subscriber. Instead, programmes are hashed
into *bands*, and the product of two bands is a *tile* that one task sums from two kinds of partial results:

- Blocks of subscribers with short histories multiply their sparse rows locally and emit partial counts.
- Long histories, whose quadratic expansion would be huge, are split into one bit matrix per band, and the tile's
  task multiplies two of those. A subscriber thus costs a tile one matrix row, regardless of history length.

Partial results are tree-aggregated, so no task receives those of more than `MERGE_FAN_IN` blocks. The product
is symmetric, so only the tiles and cells on or above the diagonal are computed.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrec.functions.batches import (
    offsets,
    pack_ragged,
    run_starts,
    to_vector,
    unpack_ragged,
)
from viewrec.functions.numbers import hash_bucket
from viewrec.schemas import PAIR
from viewrec.session import run_concurrently
from viewrec.sources.scratch import materialize

LONG_HISTORY = 500
PROGRAMS_PER_BAND = 512
PAIRS_PER_BLOCK = 4_000_000
LONG_HISTORIES_PER_BLOCK = 4096
PRODUCTS_PER_STEP = 500_000
MERGE_FAN_IN = 64

_TILE_KEY = ["row_band", "column_band"]
_COUNTS_SCHEMA = "row_band int, column_band int, cells binary"
_CELL_DTYPE = np.dtype([("row", np.int16), ("column", np.int16), ("shared", np.int64)])


class ProgramBand(NamedTuple):
    """A band's programme ids in ascending order, with their viewer counts."""

    ids: np.ndarray
    viewers: np.ndarray


TileReducer = Callable[[ProgramBand, ProgramBand, np.ndarray], pa.RecordBatch]


def _pack_cells(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pack_ragged(np.rec.fromarrays([rows, columns, counts], _CELL_DTYPE), lengths)


def _multiply_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count shared viewers within one block, processing programmes in bounded chunks (Gustavson 1978).

    A programme's output row counts the programmes that follow it in its viewers' sorted histories.
    """
    if not (batches := list(batches)):
        return
    block = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in ("subsr_id", "band", "place")]
    )
    keys = to_vector(block["band"]).astype(np.int64) << 16 | to_vector(block["place"])
    programs, columns = np.unique(keys, return_inverse=True)
    bands = np.int32(programs >> 16)
    positions = programs & 0xFFFF
    lengths = np.diff(run_starts(to_vector(block["subsr_id"])), append=len(block))

    by_program = np.argsort(columns)
    rows = columns[by_program]
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths)[by_program] - by_program - 1
    row_starts = run_starts(rows)
    chunk_starts = row_starts[
        run_starts(offsets(suffix_lengths)[row_starts] // PRODUCTS_PER_STEP)
    ]

    for low, high in pairwise(
        [*np.union1d(chunk_starts, run_starts(bands[rows])), len(rows)]
    ):
        spans = suffix_lengths[low:high]
        entry_indices = np.repeat(
            by_program[low:high] + 1 - offsets(spans)[:-1], spans
        ) + np.arange(spans.sum())
        cell_keys = columns[entry_indices] * len(programs) + np.repeat(
            rows[low:high], spans
        )
        cells, counts = np.unique(cell_keys, return_counts=True)
        col_idx, row_idx = np.divmod(cells, len(programs))
        starts = run_starts(bands[col_idx])
        packed = _pack_cells(
            positions[row_idx],
            positions[col_idx],
            counts,
            np.diff(starts, append=len(cells)),
        )
        yield pa.record_batch(
            {
                "row_band": bands[row_idx[starts]],
                "column_band": bands[col_idx[starts]],
                "cells": packed,
            }
        )


def _build_bit_matrix(rows: pa.Table) -> pa.Table:
    """Encode one block's long histories within one band as sorted subscriber ids and a bitmap row for each."""
    subscriber_ids, row_idx = np.unique(
        to_vector(rows["subsr_id"]), return_inverse=True
    )
    positions = to_vector(rows["place"])
    watched = np.zeros((len(subscriber_ids), positions.max() + 1), bool)
    watched[row_idx, positions] = True
    packed = {
        "accounts": [subscriber_ids.tobytes()],
        "bits": [np.packbits(watched, axis=1).tobytes()],
    }
    return pa.table({"band": rows["band"][:1], "block": rows["block"][:1]} | packed)


def _replicate_to_tiles(band_df: DataFrame, num_bands: int) -> DataFrame:
    replicated = band_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    )
    tile_cols = {
        "row_band": F.least("band", "other"),
        "column_band": F.greatest("band", "other"),
    }
    return replicated.withColumns(tile_cols).drop("other")


class _Tile:
    """Task-local tile state: the summed partial counts in `shared`, and any band metadata received in `bands`."""

    def __init__(
        self, key: tuple[pa.Scalar, ...], partials: Iterator[pa.RecordBatch], size: int
    ):
        self.row_band = key[0].as_py()
        self.column_band = key[1].as_py()
        self.shared = np.zeros((size, size), np.int64)
        self.bands = {}
        matrices = {}
        for batch in partials:
            cells, _ = unpack_ragged(batch["cells"].drop_null(), _CELL_DTYPE)
            np.add.at(
                self.shared.reshape(-1),
                cells["row"].astype(np.int64) * size + cells["column"],
                cells["shared"],
            )
            for record in batch.filter(batch["cells"].is_null()).to_pylist():
                if record.get("programs"):
                    self.bands[record["band"]] = ProgramBand(
                        *np.array(record["programs"]).T
                    )
                else:
                    matrices.setdefault(record["block"], {})[record["band"]] = record
        for block in matrices.values():
            if self.row_band in block and self.column_band in block:
                self._add_product(block[self.row_band], block[self.column_band])

    def _add_product(self, *sides: dict) -> None:
        subscriber_ids = [np.frombuffer(side["accounts"], np.int64) for side in sides]
        _, *common_rows = np.intersect1d(
            *subscriber_ids, assume_unique=True, return_indices=True
        )
        bits = (
            np.frombuffer(side["bits"], np.uint8).reshape(len(ids), -1)
            for side, ids in zip(sides, subscriber_ids)
        )
        left, right = (
            np.unpackbits(side[rows], axis=1, count=len(self.shared))
            for side, rows in zip(bits, common_rows)
        )
        product = (np.float32(left).T @ np.float32(right)).astype(np.int64)
        self.shared += (
            np.triu(product, 1) if self.row_band == self.column_band else product
        )


def _merge_partial_counts(partials: DataFrame, size: int) -> DataFrame:
    """Merge the partial results of every `MERGE_FAN_IN` consecutive blocks into one per tile."""

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = _Tile(key, batches, size).shared
        rows, columns = np.nonzero(counts)
        cells = _pack_cells(rows, columns, counts[rows, columns], np.array([len(rows)]))
        yield pa.record_batch(
            [*(pa.repeat(value, 1) for value in key), cells],
            [*_TILE_KEY, "block", "cells"],
        )

    grouped = partials.withColumn(
        "branch", F.floor(F.col("block") / MERGE_FAN_IN).cast("int")
    ).groupBy(*_TILE_KEY, "branch")
    return grouped.applyInArrow(
        merge, "row_band int, column_band int, block int, cells binary"
    )


def _assign_program_bands(watched: DataFrame) -> tuple[DataFrame, int, int]:
    """Return a scratch table of each programme's `viewers`, `band` and index in it (`place`), plus band and pair counts."""
    num_programs, num_pairs = watched.agg(
        F.count_distinct("program_id"), F.count("*")
    ).first()
    num_bands = max(1, math.ceil(num_programs / PROGRAMS_PER_BAND))
    viewer_counts = watched.groupBy("program_id").agg(F.count("*").alias("viewers"))
    position = F.row_number().over(Window.partitionBy("band").orderBy("program_id")) - 1
    banded = viewer_counts.withColumn(
        "band", hash_bucket(num_bands, "program_id")
    ).withColumn("place", position)
    return materialize(banded), num_bands, num_pairs


def _find_long_histories(watched: DataFrame) -> tuple[DataFrame, int]:
    """Return a scratch table of the subscribers with long histories, and the number of blocks they require."""
    heavy_viewers = materialize(
        watched.groupBy("subsr_id")
        .count()
        .filter(F.col("count") > LONG_HISTORY)
        .drop("count")
    )
    return heavy_viewers, math.ceil(heavy_viewers.count() / LONG_HISTORIES_PER_BLOCK)


def reduce_tiles(watched: DataFrame, reducer: TileReducer, schema: str) -> DataFrame:
    """Apply `reducer` to each ordered pair of bands and its matrix of shared viewer counts, and return the rows.

    `watched` is a materialized table of watched pairs. A programme's shared viewer count with itself is 0.
    """
    spark = watched.sparkSession
    (programs, num_bands, num_pairs), (heavy_viewers, num_long_blocks) = (
        run_concurrently(
            spark,
            [
                lambda: _assign_program_bands(watched),
                lambda: _find_long_histories(watched),
            ],
        )
    )
    size = (programs.agg(F.max("place")).first()[0] or 0) + 1
    banded = (
        watched.select(PAIR)
        .join(programs, "program_id")
        .select("subsr_id", "band", "place")
    )

    num_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_pairs / PAIRS_PER_BLOCK)
    )
    short_histories = banded.repartition(num_blocks, "subsr_id").join(
        heavy_viewers, "subsr_id", "left_anti"
    )
    partials = short_histories.mapInArrow(_multiply_block, _COUNTS_SCHEMA).withColumn(
        "block", F.spark_partition_id()
    )
    long_histories = banded.join(heavy_viewers, "subsr_id", "left_semi").withColumn(
        "block", hash_bucket(num_long_blocks or 1, "subsr_id")
    )
    matrices = long_histories.groupBy("band", "block").applyInArrow(
        _build_bit_matrix, "band int, block int, accounts binary, bits binary"
    )
    # Add the bit matrices to the tree aggregation as late as possible, because they make the partial sums dense.
    while num_blocks > max(MERGE_FAN_IN, num_long_blocks):
        partials = _merge_partial_counts(partials, size)
        num_blocks = math.ceil(num_blocks / MERGE_FAN_IN)
    partials = partials.unionByName(
        _replicate_to_tiles(matrices, num_bands), allowMissingColumns=True
    )
    while num_long_blocks > MERGE_FAN_IN:
        partials = _merge_partial_counts(partials, size)
        num_long_blocks = math.ceil(num_long_blocks / MERGE_FAN_IN)

    def finalize_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = _Tile(key, batches, size)
        rows = tile.bands[tile.row_band]
        columns = tile.bands[tile.column_band]
        counts = tile.shared[: len(rows.ids), : len(columns.ids)]
        if rows is columns:
            yield reducer(rows, columns, counts + counts.T)
        else:
            yield from (
                reducer(rows, columns, counts),
                reducer(columns, rows, counts.T),
            )

    band_programs = F.sort_array(
        F.collect_list(F.array("program_id", "viewers"))
    ).alias("programs")
    partials = partials.unionByName(
        _replicate_to_tiles(programs.groupBy("band").agg(band_programs), num_bands),
        allowMissingColumns=True,
    )
    return partials.groupBy(_TILE_KEY).applyInArrow(finalize_tile, schema)
