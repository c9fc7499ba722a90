"""Connected components and PageRank, over edge tables with the node columns ``a`` and ``b``."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.skew import salted_left_join
from hirelens.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of edges a task contracts at a time, using roughly 100 MB of memory.
EDGES_PER_SLICE = 1_000_000

DAMPING = 0.85
# Convergence tolerance: PageRank stops once the L1 change in scores per iteration falls below this.
SETTLED = 1e-12


def connected_components(
    edges: DataFrame, edges_per_slice: int = EDGES_PER_SLICE
) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component`` id, which is one of that component's nodes.

    The graph is contracted until no edges remain. In each iteration, every task finds the local components
    of a slice of its edges and maps their nodes to a random representative (``centre``). A node mapped by
    several slices connects its representatives, and those edges form the next graph. Random representatives
    shrink even a path graph by a constant fraction per iteration, and a high-degree node costs only one row
    per slice. Finally, the labels are propagated back through the mappings.
    """
    mappings = []
    edges = edges.select("a", "b").filter("a != b")
    while not mappings or not edges.isEmpty():
        # Sort so that a retried task produces the same slices.
        rebalanced = edges.hint("rebalance", "a").sortWithinPartitions("a", "b")
        local_labels = rebalanced.mapInArrow(
            partial(_contract_slices, edges_per_slice, len(mappings)),
            "node long, centre long",
        )
        mapping = materialize(
            local_labels.groupBy("node").agg(
                F.expr("sort_array(collect_set(centre)) AS centres")
            ),
            "moves",
        )
        edges = mapping.selectExpr(
            "centres[0] AS a", "explode(slice(centres, 2, size(centres))) AS b"
        )
        mappings.append(mapping.selectExpr("node", "centres[0] AS centre"))

    labels = mappings.pop().withColumnRenamed("centre", "component")
    for mapping in reversed(mappings):
        joined = salted_left_join(
            mapping,
            labels.withColumnRenamed("node", "centre"),
            "centre",
            left_id="node",
        )
        labels = materialize(
            joined.select("node", F.coalesce("component", "centre").alias("component")),
            "labels",
        )
    return labels


def _contract_slices(
    edges_per_slice: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= edges_per_slice:
            yield _contract_edges(pa.Table.from_batches(buffer), seed)
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_edges(pa.Table.from_batches(buffer), seed)


def _contract_edges(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the representative of its component in ``edges``: the node with the lowest seeded hash."""
    nodes, a, b = _reindex_nodes(edges)
    multiplier1, multiplier2 = (
        np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64) | 1
    )
    hashes = nodes.astype(np.uint64) * multiplier1
    hash_order = np.argsort((hashes ^ hashes >> 32) * multiplier2)
    rank = np.argsort(hash_order)
    nodes, a, b = nodes[hash_order], rank[a], rank[b]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "centre": nodes[root]})


def _reindex_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, and both endpoints of each edge as indices into that array."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    return nodes, *np.split(endpoints, 2)


def pagerank(edges: DataFrame, tolerance: float = SETTLED) -> DataFrame:
    """Compute the ``degree``, total ``weight`` and PageRank ``score`` of each ``node`` in an undirected graph.

    ``edges`` must have one row per pair of distinct nodes, with a positive integer ``weight``.
    """
    directed_edges = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight"), "arcs"
    )
    nodes = directed_edges.groupBy(F.col("a").alias("node")).agg(
        F.count("*").alias("degree"), F.sum("weight").alias("weight")
    )
    if not (num_nodes := nodes.count()):
        return nodes.withColumn("score", F.lit(0.0))
    scores = nodes.withColumn("score", F.lit(1 / num_nodes))
    delta = 1.0
    while delta >= tolerance:
        contribs = scores.selectExpr("node AS a", "score / weight AS share")
        inflow = (
            directed_edges.join(contribs, "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.expr("sum(share * weight) AS inflow"))
        )
        updated = scores.withColumnRenamed("score", "before").join(inflow, "node")
        updated = materialize(
            updated.withColumn(
                "score", (1 - DAMPING) / num_nodes + DAMPING * F.col("inflow")
            ),
            "scores",
        )
        scores = updated.drop("before", "inflow")
        delta = updated.selectExpr("sum(abs(score - before))").first()[0]
    return scores
