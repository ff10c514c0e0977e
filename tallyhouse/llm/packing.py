"""Pack document pieces into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g free tokens. Each piece is placed to
minimise the sum of N(g) squared (Csirik et al., 2006). This keeps a range of gap sizes available,
so later pieces are likely to find an exact fit.

Pieces are hash-partitioned into shards of bounded size, and each shard is packed independently.
The packing tasks receive only piece lengths, not their contents.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.workspace import persist_result


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first, returning each item's zero-based bin index and offset in the bin.

    Ties go to the tightest fit. A new bin is opened only when an item fits in no existing bin.
    Opening bins earlier suits an unbounded stream, but leaves them underfilled on finite input.
    """
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must be between 1 and {capacity}")
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    n_bins, bins_by_gap = 0, defaultdict(list)
    # Change in the sum of squares when a bin is removed from, or added to, each gap size. Full bins
    # are not counted, and removing from a gap size with no bins has infinite cost.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    add_cost[0] = 0

    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        costs = remove_cost[length:] + add_cost[: capacity + 1 - length]
        best = int(costs.argmin())
        gap = length + best if costs[best] < np.inf else capacity
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
        bins_by_gap[gap - length].append(bin_id)
        bins[item], offsets[item] = bin_id, capacity - gap
        for gap_size in {gap, gap - length} - {0, capacity}:
            count = len(bins_by_gap[gap_size])
            remove_cost[gap_size], add_cost[gap_size] = (
                1 - 2 * count if count else np.inf
            ), 1 + 2 * count
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, shard_pieces: int = 8192
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, overwriting those columns if present.

    The job fails unless every ``length`` is between 1 and ``capacity``. Duplicate rows are packed
    separately. Sequences are filled contiguously from offset 0. Each shard of about
    ``shard_pieces`` rows may leave a sequence underfilled, so larger shards waste less space. Rows
    of equal length are placed in input order. Other columns are preserved, and empty input
    produces empty output.
    """
    # Materialise the generated IDs before using them, so task retries cannot change them.
    indexed_df = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("piece_id")
    )
    indexed_df = persist_result(indexed_df, "pieces")
    n_shards = max(math.ceil(indexed_df.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("piece_id")
        bins, offsets = pack_by_sum_of_squares(shard["length"].to_numpy(), capacity)
        seq_ids = bins * n_shards + shard["shard"].to_numpy()
        return pa.table(
            [shard["piece_id"], seq_ids, offsets], ["piece_id", "sequence", "offset"]
        )

    assignments_df = (
        indexed_df.select(
            pmod(xxhash64("piece_id"), lit(n_shards)).alias("shard"),
            "piece_id",
            col("row.length").cast("long").alias("length"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "piece_id long, sequence long, offset long")
    )
    passthrough_cols = pieces.drop("sequence_id", "offset").columns
    return indexed_df.join(assignments_df.hint("shuffle_hash"), "piece_id").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        col("sequence").alias("sequence_id"),
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces in offset order, one row per ``sequence_id``.

    ``offsets`` marks piece boundaries for attention masking, and ``doc_ids`` identifies the
    document each piece came from.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )
