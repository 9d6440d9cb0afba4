"""SimHash near-duplicate detection using covering LSH, which has no false negatives (Pagh 2016)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import to_vector
from viewrec.llm.components import EDGES_SCHEMA, UnionFind, connected_components
from viewrec.llm.rows import (
    DOCUMENT_KEY_TYPE,
    document_key,
    nest_columns,
    unnest_columns,
)
from viewrec.llm.texts import make_text_udf
from viewrec.llm.tiles import (
    BLOCK_ROWS,
    TILE_KEYS,
    assign_tiles,
    tile_bounds,
    rebatch_by_group,
)
from viewrec.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Words are split on ASCII
    whitespace, and only A-Z are lowercased. A text shorter than `shingle_words` words forms a single
    shingle; a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded_texts], pa.int64()
        )

    return make_text_udf("bigint", lambda: fingerprint_batch)(text)


def covering_masks(radius: int) -> list[int]:
    """Return 64-bit masks such that, for any `radius` bit positions, at least one mask excludes them all.

    Each position is assigned a non-zero vector of `radius + 1` bits. Each non-zero vector `v` defines a
    mask of the positions whose vector has an odd dot product with `v`. For any `radius` vectors, some `v`
    is orthogonal to all of them, so its mask clears every differing bit.
    """
    if not 0 <= radius <= 8:
        raise ValueError(
            "the radius must lie between 0 and 8, as the number of tables doubles with each bit"
        )
    vectors = np.arange(1, 2 << radius)
    # Assign unit vectors first so that the position vectors span the space and no mask is empty.
    position_vectors = np.resize(
        vectors[np.argsort(np.bitwise_count(vectors) != 1, kind="stable")], 64
    )
    if len(vectors) > 64:
        position_vectors[radius + 1 :] = np.random.default_rng(0).choice(
            vectors, 63 - radius, replace=False
        )
    parity = np.bitwise_count(vectors[:, None] & position_vectors) % 2
    return np.packbits(parity, axis=1).view("<i8").ravel().tolist()


def _build_edges(fingerprints: DataFrame, radius: int, block_rows: int) -> DataFrame:
    """Build edges between distinct fingerprints (`node`).

    The edges give the same connected components as linking every pair within Hamming distance `radius`.
    """
    bucket_keys = F.array(
        *(F.col("node").bitwiseAND(F.lit(mask)) for mask in covering_masks(radius))
    )
    bucket_members = fingerprints.select(
        "node", F.posexplode(bucket_keys).alias("table", "bucket")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, TILE_KEYS):
            nodes, (starts, second_starts, ends) = to_vector(
                batch["node"]
            ), tile_bounds(batch)
            start, second_start, end = (
                np.repeat(bound, ends - starts)
                for bound in (starts, second_starts, ends)
            )
            left = np.flatnonzero(
                (second_start == start) | (np.arange(len(nodes)) < second_start)
            )
            right = np.maximum(left + 1, second_start[left])
            union_find = UnionFind(nodes)
            bits = nodes.view(np.uint64)
            # Vectorized across all tiles: each iteration compares every row with its next candidate.
            while (in_bounds := right < end[left]).any():
                left, right = left[in_bounds], right[in_bounds]
                is_match = np.bitwise_count(bits[left] ^ bits[right]) <= radius
                union_find.link(left[is_match], right[is_match])
                right += 1
            yield union_find.edges()

    return assign_tiles(bucket_members, block_rows).mapInArrow(find_edges, EDGES_SCHEMA)


def _build_group_tables(
    documents: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> list[DataFrame]:
    """Build the three mapping tables that define the near-duplicate groups.

    They map `document` to fingerprint (`node`), `node` to component `root`, and `root` to its canonical
    document (`leader`).
    """
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints = materialize(documents.select(document_key().alias("document"), node))
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("document").alias("leader"))
    )
    roots = connected_components(_build_edges(nodes, max_distance, block_rows))
    components = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    canonical_docs = materialize(
        components.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    return [fingerprints, components.drop("leader"), canonical_docs]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the component) for each input row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`; blank texts get no special
    handling. Duplicate rows are preserved. Rows with a null id are also linked, and a component with only
    null ids has a null `component_id`. Columns other than `doc_id` and `text` are ignored.
    """
    fingerprints, components, canonical_docs = _build_group_tables(
        documents, shingle_words, max_distance, block_rows
    )
    groups = fingerprints.join(components.join(canonical_docs, "root"), "node")
    return groups.select("document.doc_id", "node", "leader.doc_id").toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, chosen by smallest id and then lowest text hash."""
    *_, canonical_docs = _build_group_tables(
        documents, shingle_words, max_distance, BLOCK_ROWS
    )
    # To reuse the aggregate's partitioning, the join key must have its stored type and the join must be inner:
    # Spark would push a semi join below the aggregate. Canonical documents are unique, so there is no fan-out.
    deduped = nest_columns(
        documents, document=document_key().cast(DOCUMENT_KEY_TYPE)
    ).dropDuplicates(["document"])
    return unnest_columns(
        deduped.join(canonical_docs, F.col("document") == F.col("leader"))
    )
