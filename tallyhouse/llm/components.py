"""Distributed connected components for graphs too large for a single machine.

Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a
star rooted at its smallest node. In practice the iteration count is logarithmic in the component's
diameter. The small-star step runs union-find over a bounded block of edges, so any subgraph
contained in one block is resolved in a single pass.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from tallyhouse.llm.workspace import Workspace

BLOCK_EDGES = 1_000_000


def connected_components(edges: DataFrame, ws: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of non-null 64-bit ids. Self-loops and duplicate edges are allowed.
    """
    node_cols = edges.columns
    stars = _contract_edges(
        edges.select(
            greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
        )
    )
    while True:
        stars = ws.store(
            _contract_edges(stars.repartition("node").sortWithinPartitions("node"))
        )
        symmetric_edges = stars.toDF("centre", "neighbour").union(
            stars.select("root", "node")
        )
        centres = ws.summarize(
            symmetric_edges, ["centre"], F.min("neighbour").alias("smallest")
        )
        if centres.table.filter("smallest < centre AND n_rows > 1").isEmpty():
            return stars
        stars = centres.attach(stars.toDF("node", "centre"), spread_by="node").select(
            "node", least("centre", "smallest").alias("root")
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each block of edges into stars, keeping a node's consecutive edges in one block."""
    block_size = BLOCK_EDGES

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            if (
                sum(map(len, block)) >= block_size
                and batch["node"][0] != block[-1]["node"][-1]
            ):
                yield _build_star_edges(block)
                block = []
            block.append(batch)
        if block:
            yield _build_star_edges(block)

    return edges.mapInArrow(contract_blocks, "node long, root long")


def _build_star_edges(block: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column] for column in ("node", "root") for batch in block]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[root[is_leaf]]], ["node", "root"])
