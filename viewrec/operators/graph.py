"""Algorithms on the bipartite watch graph, where each watched pair is an edge between a subscriber and a programme."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrec.functions.batches import to_vector
from viewrec.models.factors import stack_sides
from viewrec.operators.links import STEPS_PER_CHECKPOINT, links_by_subscriber
from viewrec.sources.scratch import materialize

MAX_EDGES_PER_TASK = 2_000_000

_EDGES_SCHEMA = "high bigint, low bigint"


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Build star edges from each node to the lowest node in its component, preserving connectivity."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [to_vector(edges["high"]), to_vector(edges["low"])], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[has_parent], "low": nodes[root[has_parent]]})


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, buffering a bounded number of edges at a time."""
    max_edges = MAX_EDGES_PER_TASK

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            if (num_edges := num_edges + len(batch)) > max_edges:
                yield _build_star_edges(buffer)
                buffer, num_edges = [], 0
        if buffer:
            yield _build_star_edges(buffer)

    return edges.mapInArrow(contract, _EDGES_SCHEMA)


def _run_star_step(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al. 2014).

    Minima use partial aggregation and are materialised, so Spark can split a high-degree node's skewed join partition.
    """

    def find_min_neighbours(df: DataFrame, join_key: str) -> DataFrame:
        return materialize(
            df.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("lowest"))
        )

    joined = edges.join(find_min_neighbours(edges, "low"), "low", "left")
    large_star = materialize(
        joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()
    )
    min_neighbours = find_min_neighbours(large_star, "high")
    relinked_edges = (
        large_star.join(min_neighbours, "high")
        .filter(F.col("low") != F.col("lowest"))
        .select("low", "lowest")
    )
    return min_neighbours.union(relinked_edges).toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("links") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node of the (`high`, `low`) edges to its component's lowest node, returned as `low`.

    Edges are contracted within each partition, and star steps reduce the rest until it forms a star forest or
    the edge count is small enough for a final single-partition contraction.
    """
    while True:
        edges = materialize(_contract_partitions(edges).distinct())
        if edges.count() <= MAX_EDGES_PER_TASK:
            return materialize(_contract_partitions(edges.coalesce(1)))
        if _is_star_forest(edges):
            return edges
        edges = _run_star_step(edges)


def connected_components(watched: DataFrame) -> DataFrame:
    """Label each node (`side`, `id`) with its `component` (the lowest programme id in it) and that component's size.

    Each subscriber is replaced by edges from their programmes to their lowest one, so the search runs on programmes only.
    """
    min_program_id = F.min("program_id").over(Window.partitionBy("subsr_id"))
    edges = materialize(
        watched.select(
            "subsr_id", F.col("program_id").alias("high"), min_program_id.alias("low")
        )
    )
    roots = find_component_roots(edges.select("high", "low")).toDF("anchor", "root")
    anchors = stack_sides(
        edges.filter(F.col("high") == F.col("low")).select(
            "subsr_id", F.col("low").alias("anchor")
        ),
        edges.select(
            F.col("high").alias("program_id"), F.col("high").alias("anchor")
        ).distinct(),
    )
    component = F.coalesce("root", "anchor").alias("component")
    nodes = materialize(
        anchors.join(roots, "anchor", "left").select("side", "id", component)
    )
    is_program = F.col("side") == "program"
    sizes = nodes.groupBy("component").agg(
        F.count_if(~is_program).alias("subscribers"),
        F.count_if(is_program).alias("programs"),
    )
    return nodes.join(materialize(sizes), "component").select(
        "side", "id", "component", "subscribers", "programs"
    )


def compute_personalized_pagerank(
    watched: DataFrame, subscriber: int, num_steps: int = 20, restart_prob: float = 0.15
) -> DataFrame:
    """Compute each programme's `score` by a random walk with restart, and flag whether the subscriber `watched` it.

    At each step, every node sends a fraction `restart_prob` of its probability mass to the subscriber and the rest
    along its edges, in proportion to their ratings. Programme scores depend only on those of two steps earlier, so one
    pass over the materialised table `watched` covers two steps and subscriber scores are never stored.
    """
    if num_steps < 1:
        raise ValueError("a walk takes at least one step")
    damping = 1 - restart_prob
    subscriber_window = Window.partitionBy("subsr_id")
    is_source = F.col("subsr_id") == subscriber
    program_totals = materialize(
        watched.groupBy("program_id").agg(F.sum("rating").alias("program_total"))
    )
    damped_rating = damping * F.col("rating")
    weighted = watched.join(program_totals, "program_id").withColumn(
        "inflow", damped_rating / F.col("program_total")
    )

    def with_outflow(links: DataFrame) -> DataFrame:
        return links.drop("program_total").withColumn(
            "outflow", damped_rating / F.sum("rating").over(subscriber_window)
        )

    with links_by_subscriber(weighted, with_outflow) as links:
        source_mass = 1.0 if num_steps % 2 else restart_prob
        scores = links.table.filter(is_source).select(
            "program_id", (F.col("outflow") * source_mass).alias("score")
        )
        incoming_mass = F.coalesce(
            F.sum(F.col("score") * F.col("inflow")).over(subscriber_window), F.lit(0.0)
        )
        outgoing_mass = (
            incoming_mass + F.when(is_source, restart_prob).otherwise(0.0)
        ) * F.col("outflow")
        for iteration in range(1, (num_steps + 1) // 2):
            if iteration % STEPS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
            contributions = links.with_program_values(scores).select(
                "program_id", outgoing_mass.alias("flow")
            )
            scores = contributions.groupBy("program_id").agg(
                F.sum("flow").alias("score")
            )
        positive_scores = materialize(scores.filter(F.col("score") > 0))
    watched_by_source = watched.filter(is_source).select(
        "program_id", F.lit(True).alias("watched")
    )
    return positive_scores.join(watched_by_source, "program_id", "left").fillna(
        False, ["watched"]
    )
