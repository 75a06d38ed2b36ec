"""Graph algorithms implemented as iterative joins. Each iteration is checkpointed, so executor loss recomputes only one."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from skytally.operators.lookup import Lookup
from skytally.workspace import materialize, passes

# Number of Arrow batches a task buffers at a time: five million edges at Spark's default batch size.
_BATCHES_PER_CONTRACTION = 500

_LEVELS_PER_MERGE = 8


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the smallest node ID in each `node`'s connected component. `edges` has two bigint columns.

    Each iteration contracts edges locally within each partition, then applies the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
    grows with the logarithm of a component's size rather than with its diameter, and is lowest when
    adjacent edges are co-located in the same partition.
    """
    return (
        _build_component_lookup(edges)
        .join(df)
        .select(*df.columns, coalesce("smallest", "node").alias("component"))
    )


def compute_page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from (source, target, weight) edges. Scores sum to 1.

    The score of a dangling node (one with no outgoing edges) is distributed evenly across all nodes.
    """
    edges = materialize(edges.toDF("node", "target", "weight"))
    targets = edges.select(col("target").alias("node"), lit(0).alias("weight"))
    outgoing_weights = (
        edges.select("node", "weight")
        .unionByName(targets)
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
    )
    nodes = Lookup(outgoing_weights, ["node"], count=F.count("*"))
    node_count = nodes.measured["count"]
    if not node_count:
        return nodes.table.select("node", lit(0.0).alias("score"))

    transitions = nodes.join(edges, "inner").select(
        "node", "target", (col("weight") / col("outgoing")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges from being dropped between iterations.
    self_loops = nodes.table.select(
        "node", col("node").alias("target"), lit(0.0).alias("share")
    )
    links = materialize(transitions.unionByName(self_loops).hint("rebalance"))

    scored_links = links
    scored_nodes = nodes.table
    score = lit(1 / node_count)
    for _ in range(iterations):
        inflow = F.sum(col("share") * score).alias("inflow")
        node_inflows = scored_links.groupBy(col("target").alias("node")).agg(inflow)
        inflow_lookup = Lookup(node_inflows, ["node"], total=F.sum("inflow"))
        # Redistribute the score lost to damping and dangling nodes evenly across all nodes.
        base_score = (1 - damping * inflow_lookup.measured["total"]) / node_count
        score = base_score + damping * col("inflow")
        scored_links = inflow_lookup.join(links, "inner")
        scored_nodes = inflow_lookup.table
    return scored_nodes.select("node", score.alias("score"))


def compute_hop_counts(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable `node` with `hops`, the length of the shortest directed path from any start node.

    Uses a breadth-first search that joins only the current frontier to the edges at each level.
    """
    edges = materialize(edges.toDF("node", "target"))
    new_nodes = start_nodes.toDF("node")
    levels: list[DataFrame] = []
    for hops in count():
        frontier = Lookup(new_nodes, ["node"], count=F.count("*"))
        levels.append(frontier.table.withColumn("hops", lit(hops).cast("bigint")))
        visited = reduce(DataFrame.unionByName, levels)
        if not frontier.measured["count"]:
            return visited
        if len(levels) > _LEVELS_PER_MERGE:
            visited = materialize(visited.hint("rebalance"))
            levels = [visited]
        neighbours = frontier.join(edges, "semi").select(col("target").alias("node"))
        min_hops = (
            neighbours.unionByName(visited, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        new_nodes = min_hops.filter("hops IS NULL").select("node")


def label_local_components(edge_index: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the smallest index in its component, within one task. `edge_index` has shape (2, n_edges)."""
    root = np.arange(node_count)
    while (root[edge_index[0]] != root[edge_index[1]]).any():
        np.minimum.at(root, root[edge_index].max(axis=0), root[edge_index].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def _build_component_lookup(edges: DataFrame) -> Lookup:
    """Build a lookup from each `node` to the `smallest` node in its component, which is null for the root itself."""
    edges = edges.toDF("child", "parent")
    with passes(edges.sparkSession) as checkpoint:
        while True:
            forest = checkpoint(
                edges.mapInArrow(_contract_edges, "child bigint, parent bigint")
            )
            child_nodes = forest.select(col("child").alias("node"), "parent")
            parent_nodes = forest.select(col("parent").alias("node"))
            node_stats = (
                child_nodes.unionByName(parent_nodes, allowMissingColumns=True)
                .groupBy("node")
                .agg(F.min("parent").alias("smallest"), F.count("*").alias("links"))
            )
            # Converged when every node with a parent has degree 1: each component is then a star around its root.
            nodes = Lookup(
                node_stats,
                ["node"],
                unsettled=F.count(when(col("links") > 1, col("smallest"))),
            )
            if not nodes.measured["unsettled"]:
                return nodes
            edges = _small_star(_large_star(forest, nodes)).distinct()


def _large_star(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_with_min = nodes.join(edges.withColumnRenamed("parent", "node"), "inner")
    return materialize(
        edges_with_min.select("child", coalesce("smallest", "node").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parent_lookup = Lookup(
        edges.groupBy("child").agg(F.min("parent").alias("smallest")), ["child"]
    )
    new_child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    return min_parent_lookup.join(edges, "inner").select(
        new_child.alias("child"), col("smallest").alias("parent")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges so that every non-root node points to the smallest node in its local component."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes, edge_index = np.unique(
            [edges["child"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
        )
        root = label_local_components(edge_index.reshape(2, -1), len(nodes))
        has_parent = nodes != nodes[root]
        yield pa.record_batch(
            {"child": nodes[has_parent], "parent": nodes[root][has_parent]}
        )
