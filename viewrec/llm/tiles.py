"""Skew-tolerant pairwise comparison within hash buckets.

Each bucket is split into blocks of bounded size, and each pair of blocks forms an independent tile.
Every pair of rows is compared in exactly one tile, and no task has to load an entire oversized bucket.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import to_vector
from viewrec.sources.scratch import materialize

BLOCK_ROWS = 1024

_BUCKET_KEYS = ["table", "bucket"]
TILE_KEYS = (*_BUCKET_KEYS, "first_block", "second_block")


def _replicate_to_tiles(
    members: DataFrame, block: Column, n_tiles: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its `block` with blocks 0 to `n_tiles - 1`."""
    replicas = members.filter(n_tiles > 0).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tile_cols = {
        "first_block": F.least(block, "other"),
        "second_block": F.greatest(block, "other"),
        "block": block,
    }
    return (
        replicas.withColumns(tile_cols)
        .drop("layout", "other")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "block")
    )


def assign_tiles(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign rows with `table`, `bucket` and `node` columns to tiles.

    Each output partition is sorted by `TILE_KEYS` and then `block`. Single-row buckets have no pairs to
    compare and are dropped.
    """
    bucket_sizes = members.groupBy(_BUCKET_KEYS).count().filter(F.col("count") > 1)
    layout = F.struct(F.ceil(F.col("count") / block_rows).alias("blocks")).alias(
        "layout"
    )
    layouts = materialize(bucket_sizes.select(*_BUCKET_KEYS, layout))
    n_blocks = F.col("layout.blocks")
    return _replicate_to_tiles(
        members.join(layouts, _BUCKET_KEYS),
        F.pmod(F.xxhash64("node"), n_blocks),
        n_blocks,
    )


def assign_cross_cluster_tiles(
    members: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Assign tiles like `assign_tiles` when rows in the same cluster (non-null `crowd`) need no comparison.

    The largest cluster in an oversized bucket gets dedicated blocks, which are paired only with the blocks
    of the remaining rows. This makes the work linear rather than quadratic in the size of that cluster.
    """
    cluster = F.when(F.col("crowd").isNotNull(), F.struct("count", "crowd"))
    cluster_sizes = (
        members.groupBy(*_BUCKET_KEYS, "crowd").count().groupBy(_BUCKET_KEYS)
    )
    oversized = cluster_sizes.agg(
        F.sum("count").alias("rows"), F.max(cluster).alias("largest")
    ).filter(F.col("rows") > block_rows)
    largest_size = F.coalesce("largest.count", F.lit(0))
    layout = F.struct(
        "largest.crowd",
        F.ceil(largest_size / block_rows).alias("inner_blocks"),
        F.ceil((F.col("rows") - largest_size) / block_rows).alias("outer_blocks"),
    )
    with_layout = members.join(
        materialize(oversized.select(*_BUCKET_KEYS, layout.alias("layout"))),
        _BUCKET_KEYS,
        "left",
    )
    n_inner = F.coalesce("layout.inner_blocks", F.lit(0))
    n_outer = F.coalesce("layout.outer_blocks", F.lit(1))
    in_largest_cluster = F.col("crowd") == F.col("layout.crowd")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest_cluster, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    return _replicate_to_tiles(
        with_layout,
        block,
        F.when(in_largest_cluster, n_outer).otherwise(n_outer + n_inner),
    )


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        values = to_vector(batch[key])
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans batches. Group sizes must be bounded."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_start := int(_group_starts(buffer, keys)[-1]):
            yield buffer[:last_start]
            buffer = buffer[last_start:]
    if buffer is not None:
        yield buffer


def tile_bounds(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, second-block start and end offsets of each tile.

    For a diagonal tile (a block paired with itself), the second-block start equals the tile start.
    """
    starts = _group_starts(batch, TILE_KEYS)
    in_first_only = to_vector(batch["block"]) != to_vector(batch["second_block"])
    return (
        starts,
        starts + np.add.reduceat(in_first_only.astype(np.int64), starts),
        np.append(starts[1:], len(batch)),
    )
