"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import to_vector
from viewrec.llm.tiles import rebatch_by_group
from viewrec.sources.scratch import materialize

EDGES_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Union-find over the nodes of one batch, reducing any number of links to at most one edge per node."""

    def __init__(self, node_ids: np.ndarray):
        self.nodes, self.places = np.unique(node_ids, return_inverse=True)
        self.roots = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the sets containing the nodes at each pair of row indices."""
        root_pairs = self.roots[self.places[np.stack([left_rows, right_rows])]]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self.roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
            root_pairs = self.roots[root_pairs]

    def edges(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its set."""
        is_child = self.roots != np.arange(len(self.nodes))
        return pa.record_batch(
            {"node": self.nodes[is_child], "parent": self.nodes[self.roots[is_child]]}
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["node"]):
        union_find = UnionFind(
            np.concatenate([to_vector(edges["node"]), to_vector(edges["parent"])])
        )
        union_find.link(*np.arange(2 * len(edges)).reshape(2, -1))
        yield union_find.edges()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    Edges point from a `node` to a smaller `parent` and come from forests, so a node has few parents,
    though a parent may have any number of children. Two steps alternate until every component is a star
    (after Kiveris et al. 2014): edges are contracted within each partition, then each edge is redirected
    to its parent's smallest parent. The second step is a join that Spark can split when a parent key is skewed.
    """
    while True:
        edges = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGES_SCHEMA)
        )
        endpoints = edges.unionByName(
            edges.select(F.col("parent").alias("node")), allowMissingColumns=True
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("parent").alias("root"),
            (F.min("parent") != F.max("parent")).alias("forks"),
            F.bool_or(F.col("parent").isNull()).alias("has_children"),
        )
        children = materialize(nodes.filter(F.col("root").isNotNull()))
        if not children.filter(F.col("forks") | F.col("has_children")).count():
            return children.select("node", "root")
        internal_nodes = children.filter("has_children").select(
            F.col("node").alias("parent"), "root"
        )
        edges = edges.join(internal_nodes, "parent", "left").select(
            "node", F.coalesce("root", "parent").alias("parent")
        )
