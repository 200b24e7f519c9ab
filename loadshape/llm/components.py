"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm import frames
from loadshape.operators.joins import skew_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Edges point from the larger id to the smaller. Each iteration contracts edges locally within tasks, then rewires
    them to the smallest neighbours. This halves the depth of every tree until the graph is a star forest.
    """
    edges = edge_list.toDF("node", "root")
    while True:
        edges = frames.materialize(
            edges.distinct().mapInArrow(_contract_edges, "node long, root long"),
            "edges",
        )
        if _is_star_forest(edges):
            return edges
        edges = _rewire_edges(edges)


def local_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest reachable node for each node in ``range(n_nodes)``, computed within a single task."""
    root = np.arange(n_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, endpoints = np.unique(
            np.concatenate([batch["node"], batch["root"]]), return_inverse=True
        )
        root = ids[
            local_component_roots(
                endpoints[: len(batch)], endpoints[len(batch) :], len(ids)
            )
        ]
        yield pa.record_batch({"node": ids[root < ids], "root": root[root < ids]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no id is both a child and a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("n")
    )
    return role_counts.filter(F.col("n") > 1).isEmpty()


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Apply pointer jumping to each node's edge to its smallest neighbour; move its other edges to that neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = skew_join(
        skew_join(edges, min_roots, ["node"]),
        min_roots.toDF("root", "beyond"),
        ["root"],
        "left",
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lowest")
    )
    return joined.select(node.alias("node"), F.coalesce("beyond", "root").alias("root"))
