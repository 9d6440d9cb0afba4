"""Tests for sharding and source mixing, which use only built-in DataFrame functions, against sequential references."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    row_multiset,
    edge_case_rows,
    table,
    with_conflicting_columns,
)
from viewrec.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from viewrec.llm.sharding import assign_shards, fisher_yates_position, write_shards

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def make_documents(spark, num_rows, num_partitions=3):
    return spark.range(num_rows, numPartitions=num_partitions).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text")
    )


def assert_balanced_and_contiguous(sharded_df, num_shards, num_rows):
    slots_by_shard = {}
    for row in sharded_df.select("shard", "slot").collect():
        slots_by_shard.setdefault(row.shard, []).append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard.get(shard, [])) for shard in range(num_shards)]
    assert sum(sizes) == num_rows and max(sizes) - min(sizes) <= 1


def test_positions_match_sequential_fisher_yates(spark):
    index, seed = F.col("id"), F.lit(11)
    swap_index = F.pmod(F.xxhash64(seed, index), index + 1)
    position = fisher_yates_position(index, F.lit(200), seed)
    swap_indices, positions = zip(
        *spark.range(200).select(swap_index, position).collect()
    )
    elements = list(range(200))
    for i, j in enumerate(swap_indices):
        elements[i], elements[j] = elements[j], elements[i]
    assert [elements[position] for position in positions] == list(range(200))


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation_counts = row_multiset(
        spark.range(24_000).select(
            *(fisher_yates_position(F.lit(n), F.lit(4), F.col("id")) for n in range(4))
        )
    )
    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    baseline_df, repartitioned_df, reseeded_df = (
        assign_shards(
            make_documents(spark, 1003, num_partitions), 7, seed, bucket_rows=20
        )
        for num_partitions, seed in ((1, 0), (5, 0), (5, 1))
    )
    assert_balanced_and_contiguous(baseline_df, 7, 1003)
    assert (
        row_multiset(baseline_df)
        == row_multiset(repartitioned_df)
        != row_multiset(reseeded_df)
    )
    shuffled_ids = [
        row.doc_id for row in baseline_df.orderBy("shard", "slot").collect()
    ]
    assert abs(np.corrcoef(shuffled_ids, range(1003))[0, 1]) < 0.1


def test_duplicate_rows_are_distributed_across_shards(spark):
    sharded_df = assign_shards(
        make_documents(spark, 900).withColumn("doc_id", F.least("doc_id", F.lit(600))),
        4,
        bucket_rows=20,
    )
    assert_balanced_and_contiguous(sharded_df, 4, 900)
    assert all(
        50 < count < 100
        for count in row_multiset(
            sharded_df.where("doc_id = 600").select("shard")
        ).values()
    )


@pytest.mark.parametrize("count", [0, 3, None])
def test_written_shards_contain_all_rows_in_slot_order(spark, output, count):
    rows = edge_case_rows()[:count]
    written_df = write_shards(
        with_conflicting_columns(table(spark, rows), "shard", "bucket"), output, 5
    )
    assert row_multiset(written_df.select("doc_id", "text", "bucket")) == row_multiset(
        (*row, "my bucket") for row in rows
    )
    assert_balanced_and_contiguous(written_df, 5, len(rows))
    for shard_dir in Path(output).glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: budget * weight / sum(remaining_weights.values())
            for source, weight in remaining_weights.items()
        }
        if not (
            capped := {
                source: 2 * sizes[source]
                for source in remaining_weights
                if shares[source] > 2 * sizes[source]
            }
        ):
            return targets | shares
        targets |= capped


@pytest.fixture(scope="module")
def sourced_rows():
    rng = np.random.default_rng(0)
    sources = ["big"] * 8 + ["Zed"] * 5 + ["a", "a", "é", "Ａ", "😀", "", None, None]
    rows = [
        (n, "w\t" * int(rng.lognormal(3, 1)), sources[n % len(sources)])
        for n in range(2000)
    ]
    return [
        *rows,
        *rows[:5],
        (None, "no id", "a"),
        (3000, None, "blank"),
        (3001, " ", "blank"),
        (3002, "a b", "a"),
    ]


def test_mix_plan_meets_source_targets_with_expected_copy_counts(spark, sourced_rows):
    documents_df = with_conflicting_columns(
        table(spark, sourced_rows, SOURCE_DOCUMENTS_SCHEMA), "origin", "size", "weight"
    )
    plan_rows = plan_mix(
        documents_df, cyclic_weights(documents_df, (3, 1, 2))
    ).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    assert row_multiset(row[:3] for row in plan_rows) == row_multiset(sourced_rows)
    assert (
        0
        < sum(targets[source] == 2 * size > 0 for source, size in sizes.items())
        < len(sizes) - 2
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(row.copies - row.target / max(1, row.source_size)) < 1
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source]
        for source, target in targets.items()
    )


def test_mix_depends_on_seed_not_partitioning(spark, sourced_rows):
    weights_df = table(
        spark,
        [("big", 1.0), (None, 2.0), (None, 2.0), ("a", -1.0)],
        "source string, weight double",
    )
    baseline, repartitioned, reseeded = (
        row_multiset(
            mix_sources(
                table(spark, sourced_rows, SOURCE_DOCUMENTS_SCHEMA, num_partitions),
                weights_df,
                MixConfig(0.5, 3, seed),
            )
        )
        for num_partitions, seed in ((1, 0), (6, 0), (6, 1))
    )
    assert baseline == repartitioned != reseeded
    assert {(row[2], row[-1]) for row in baseline} == {
        ("big", 0),
        (None, 0),
        (None, 1),
        (None, 2),
    }


def test_mix_meets_target_when_all_rows_are_duplicates(spark, monkeypatch):
    monkeypatch.setattr("viewrec.llm.mixing.ROWS_PER_CELL", 20)
    documents_df = make_documents(spark, 1000).withColumns(
        {"doc_id": F.lit(7), "source": F.lit("a")}
    )
    assert row_multiset(
        plan_mix(documents_df, cyclic_weights(documents_df, (1,))).select("copies")
    ) == {(1,): 500, (2,): 500}


def test_empty_input_returns_empty_mix(spark):
    documents_df = table(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    assert mix_sources(documents_df, cyclic_weights(documents_df, (1,))).collect() == []


def test_plans_avoid_python_udfs_cross_joins_and_extra_shuffles(spark, capsys):
    documents_df = make_documents(spark, 100).withColumn("source", F.lit("a"))
    assign_shards(documents_df, 4, bucket_rows=10).explain()
    sharding_plan = capsys.readouterr().out
    plan_mix(documents_df, cyclic_weights(documents_df, (1,))).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        sharding_plan + capsys.readouterr().out,
    )
    assert sharding_plan.partition("BroadcastExchange")[0].count("Exchange") == 1
