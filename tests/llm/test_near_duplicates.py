"""Tests for text and vector near-duplicate detection and connected components against brute-force references."""

import math
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    row_multiset,
    reference_connected_components,
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from viewrec.llm.components import EDGES_SCHEMA, connected_components
from viewrec.llm.embedding_dedup import HyperplaneLSH, near_duplicate_vectors
from viewrec.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from viewrec.llm.tiles import TILE_KEYS, assign_tiles, assign_cross_cluster_tiles

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 4
    )
    roots = reference_connected_components(fingerprints, edges)
    ids_by_root = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    return [
        (
            row[0],
            fingerprint,
            min(ids_by_root[roots[fingerprint]] - {None}, default=None),
        )
        for row, fingerprint in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def edited_rows():
    """Return a chain of single-word edits, a cluster of near duplicates, exact duplicates and edge cases."""
    words = generate_text(1, 300).split()
    edit_chain = []
    for i in range(120):
        words[i * 7 % 300] = f"edit{i}"
        edit_chain.append(" ".join(words))
    cluster = [f"{generate_text(2, 200)} {generate_text(i, 4)}" for i in range(200)]
    return [
        *enumerate([*edit_chain, *cluster, *[generate_text(3, 50)] * 100], start=-50),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_every_bit_difference_at_hamming_radius(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = np.array(covering_masks(radius)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 30


@pytest.mark.parametrize("block_rows", [1024, 3])
def test_simhash_groups_match_brute_force(spark, setting, edited_rows, block_rows):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    documents_df = with_conflicting_columns(
        table(spark, edited_rows), "node", "fingerprint"
    )
    groups = near_duplicate_groups(documents_df, block_rows=block_rows).collect()
    expected = reference_simhash_groups(edited_rows)
    assert row_multiset(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups
    ) == row_multiset(expected)
    assert (
        len({group for *_, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) / 3
    )


def test_keeps_exactly_one_row_per_group(spark, edited_rows):
    documents_df = with_conflicting_columns(table(spark, edited_rows), "leader")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    # Id 2001 has two unrelated texts, so it is the representative of two groups.
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset(
        [*{(group,) for *_, group in reference_simhash_groups(edited_rows)}, (2001,)]
    )


def test_deduplication_shuffles_texts_and_representatives_once_each(
    spark, setting, output
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table(spark, [(1, generate_text(1, 20)), (2, generate_text(1, 20))]).write.parquet(
        output
    )
    deduplicated_df = drop_near_duplicates(spark.read.parquet(output))
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )
    assert row_multiset(deduplicated_df) == row_multiset([(1, generate_text(1, 20))])


def test_skewed_bucket_is_split_into_small_tiles_covering_all_pairs(spark):
    members_df = spark.range(200).select(
        F.col("id").alias("node"), F.lit(0).alias("table"), F.lit(5).alias("bucket")
    )
    tiles = [
        row[-1]
        for row in assign_tiles(members_df, 20)
        .groupBy(*TILE_KEYS)
        .agg(F.collect_list("node"))
        .collect()
    ]
    assert max(map(len, tiles)) < 70
    assert len(
        {pair for tile in tiles for pair in combinations(sorted(tile), 2)}
    ) == math.comb(200, 2)


def test_cross_cluster_tiles_pair_cluster_with_other_rows_without_self_join(spark):
    node = F.col("id").alias("node")
    cluster = F.when(F.col("id") >= 10, 1).alias("crowd")
    members_df = spark.range(2010).select(
        node, cluster, F.lit(0).alias("table"), F.lit(5).alias("bucket")
    )
    tiles = [
        row[-1]
        for row in assign_cross_cluster_tiles(members_df, 20)
        .groupBy(*TILE_KEYS)
        .agg(F.collect_list("node"))
        .collect()
    ]
    assert all(set(range(10)) <= set(tile) and len(tile) < 55 for tile in tiles)
    assert sorted(node for tile in tiles for node in tile if node >= 10) == list(
        range(10, 2010)
    )


def test_connected_components_on_path_star_and_random_graphs(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = np.random.default_rng(0)
    path = rng.permutation(400).tolist()
    edges = [*zip(path, path[1:]), *((-1, node) for node in range(500, 800))]
    edges += [
        pair
        for pair in rng.integers(1000, 1400, (250, 2)).tolist()
        if pair[0] != pair[1]
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, [(max(edge), min(edge)) for edge in edges], EDGES_SCHEMA)
    )
    assert row_multiset(components_df) == row_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def reference_vector_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_vector_near_duplicates_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    near_threshold = np.repeat(centres, 6, axis=0) + 0.33 * rng.normal(size=(180, 24))
    dense_cluster = centres[0] + np.repeat([0.05, 0.2], 90)[:, None] * rng.normal(
        size=(180, 24)
    )
    vectors = rng.permutation(
        np.vstack([near_threshold, dense_cluster, *[centres[1]] * 40, 3 * centres[1]])
    )
    embeddings_df = with_conflicting_columns(
        table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA),
        "vector",
        "node",
    )
    result_df = near_duplicate_vectors(
        embeddings_df, miss_rate=1e-7, block_rows=block_rows
    )
    assert row_multiset(result_df) == row_multiset(reference_vector_groups(vectors))


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (22, None),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *duplicate_rows,
        (23, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, None]]
    expected = [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert row_multiset(
        near_duplicate_vectors(table(spark, rows, EMBEDDINGS_SCHEMA))
    ) == row_multiset(expected)


def test_lsh_meets_target_miss_rate_across_corpus_sizes():
    for num_vectors in (0, 10**3, 10**6, 10**10):
        lsh = HyperplaneLSH.for_corpus(num_vectors, 0.9, 0.001)
        bit_flip_prob, rejected_distances = math.acos(0.9) / math.pi, range(
            lsh.sketch_distance + 1, 257
        )
        sketch_miss_rate = sum(
            math.comb(256, bits)
            * bit_flip_prob**bits
            * (1 - bit_flip_prob) ** (256 - bits)
            for bits in rejected_distances
        )
        assert (
            1 - (1 - bit_flip_prob) ** lsh.bits
        ) ** lsh.tables + sketch_miss_rate <= 0.001
        assert lsh.sketch_distance < 70
        assert num_vectors / 2**lsh.bits <= 256


def test_empty_tables_have_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
    assert near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
