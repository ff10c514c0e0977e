"""Exact Jaccard verification of the candidate sets in each bucket, one tile at a time.

Candidate pairs are never materialized as rows. A bucket's *probes* and *members* are each split
into blocks of bounded size. Each tile compares one probe block with one member block using NumPy.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm.jaccard.signatures import Threshold
from tallyhouse.llm.workspace import Workspace

# Target shingles per block. Each set adds a fixed overhead, so blocks of tiny sets stay small too.
BLOCK_SHINGLES = 2**17
SET_OVERHEAD = 1024
EDGE_COLUMNS = ("left", "right", "overlap", "union")


def find_similarity_edges(
    probes: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    threshold: Threshold,
    ws: Workspace,
    *,
    spanning: bool,
) -> DataFrame:
    """Return the ``left`` and ``right`` labels of similar sets, with ``overlap`` and ``union``.

    ``probes`` and ``members`` have ``bucket``, ``set_id``, ``size`` and ``label`` columns; ``sets``
    provides ``shingles``. With ``spanning``, each tile emits only enough edges to preserve the
    connectivity of its labels. Otherwise it emits every edge from a probe to a member with a
    larger label.
    """
    columns = ("bucket", "set_id", "size", "label")
    entries = probes.select(*columns, lit(True).alias("is_probe")).union(
        members.select(*columns, lit(False))
    )
    is_probe = col("is_probe")
    block_counts = ws.summarize(
        entries,
        ["bucket"],
        _blocks(is_probe).alias("probe_blocks"),
        _blocks(~is_probe).alias("member_blocks"),
    )
    tiles = (
        block_counts.attach(entries, spread_by="set_id")
        .join(sets.select("set_id", "shingles"), "set_id")
        .withColumn("probe_block", _explode_block_ids(is_probe, col("probe_blocks")))
        .withColumn("member_block", _explode_block_ids(~is_probe, col("member_blocks")))
        .select(
            "bucket", "probe_block", "member_block", "is_probe", "label", "shingles"
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold, spanning)

    schema = ", ".join(f"`{column}` long" for column in EDGE_COLUMNS)
    return tiles.groupBy("bucket", "probe_block", "member_block").applyInArrow(
        compare, schema
    )


def _blocks(side_filter: Column) -> Column:
    return ceil(F.sum(when(side_filter, col("size") + SET_OVERHEAD)) / BLOCK_SHINGLES)


def _explode_block_ids(side_filter: Column, n_blocks: Column) -> Column:
    assigned_block = array(pmod(xxhash64("set_id"), n_blocks))
    return explode(
        when(side_filter, assigned_block).otherwise(sequence(lit(0), n_blocks - 1))
    )


def _extract_tile_side(
    tile: pa.Table, is_probe: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    rows = tile.filter(pc.equal(tile["is_probe"], is_probe))
    sets = [np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()]
    return rows["label"].to_numpy(), sets


def _compare_tile(tile: pa.Table, threshold: Threshold, spanning: bool) -> pa.Table:
    (probe_labels, probes), (member_labels, members) = _extract_tile_side(
        tile, True
    ), _extract_tile_side(tile, False)
    edges = [np.empty((len(EDGE_COLUMNS), 0), np.int64)]
    if probes and members:
        sizes = np.array(list(map(len, members)))
        starts = np.cumsum(sizes) - sizes
        vocabulary, shingle_ids = np.unique(
            np.concatenate(members), return_inverse=True
        )
        labels = np.concatenate([member_labels, probe_labels])
        member_labels, probe_labels = np.split(labels, [len(members)])
        for probe_index, probe in enumerate(probes):
            indices = vocabulary.searchsorted(probe) % len(vocabulary)
            in_probe = np.zeros(len(vocabulary), np.int32)
            in_probe[indices[vocabulary[indices] == probe]] = 1
            overlap = np.add.reduceat(in_probe[shingle_ids], starts, dtype=np.int64)
            union = sizes + len(probe) - overlap

            probe_label = probe_labels[probe_index]
            is_candidate = (
                member_labels != probe_label
                if spanning
                else member_labels > probe_label
            )
            matches = np.flatnonzero(is_candidate & threshold.is_met(overlap, union))
            matched_labels, first_indices = np.unique(
                member_labels[matches], return_index=True
            )
            matches = matches[first_indices]
            edges.append(
                [
                    np.full(len(matches), probe_label),
                    matched_labels,
                    overlap[matches],
                    union[matches],
                ]
            )
            if spanning and len(matches):
                labels[np.isin(labels, matched_labels)] = probe_label
    return pa.table(list(np.concatenate(edges, axis=1)), EDGE_COLUMNS)
