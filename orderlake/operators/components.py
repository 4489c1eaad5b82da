"""Connected components by randomized contraction (after Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import join_lookup
from orderlake.sources.workspace import materialize

# With Spark's default Arrow batch size, a task holds half a million edges at a time.
BATCHES_PER_CHUNK = 50
BATCH_ROWS = 10_000


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the (``a``, ``b``) edges with its ``component``, a member node's id.

    Each iteration splits the edges into chunks of bounded size and contracts the nodes connected
    within a chunk into the one with the lowest random priority. Because edges are partitioned by
    node, the graph shrinks by a constant fraction per iteration even if it is one long chain, and
    the total work is linear. Nodes with only self-loops are excluded.
    """
    edges = _deduplicate_edges(edges)
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        roots = materialize(
            _find_roots_by_chunk(edges, len(contractions), batches_per_chunk)
        )
        contraction = materialize(
            roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        contractions.append(contraction)
        # A node assigned different roots in different chunks creates edges between those roots.
        edges = _deduplicate_edges(
            roots.join(contraction, "node").select("root", "component").toDF("a", "b")
        )

    # Later contractions are smaller, so resolve them from last to first.
    components = contractions.pop()
    for contraction in reversed(contractions):
        final_components = components.toDF("component", "final")
        components = materialize(
            join_lookup(contraction, final_components, ["component"], "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter("a != b").distinct())


def _find_roots_by_chunk(
    edges: DataFrame, iteration: int, batches_per_chunk: int
) -> DataFrame:
    """Return each ``node`` with its local ``root``, once for every chunk that contains it."""

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in map(pd.concat, batched(batches, batches_per_chunk)):
            endpoints = pd.concat([chunk["a"], chunk["b"]])
            priorities = pd.concat([chunk["priority_a"], chunk["priority_b"]])
            nodes = pd.Index(endpoints.iloc[np.argsort(priorities.to_numpy())].unique())
            a, b = nodes.get_indexer(endpoints).reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    return (
        edges.union(edges.select("b", "a"))
        .hint("rebalance", "a")
        # Full chunks contract the most, so avoid spreading a small graph over many partitions.
        .coalesce(1 + 2 * edges.count() // (batches_per_chunk * BATCH_ROWS))
        .sortWithinPartitions("a")
        .withColumns(
            {f"priority_{end}": F.xxhash64(F.lit(iteration), end) for end in "ab"}
        )
        .mapInPandas(find_roots, edges.toDF("node", "root").schema)
    )
