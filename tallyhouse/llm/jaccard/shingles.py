"""Shingle hashing, and per-text counts of exclusive shingles (those found in no other text)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallyhouse.llm.texts import as_bytes, map_slices
from tallyhouse.llm.workspace import Workspace
from tallyhouse.session import get_shuffle_partitions

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum bytes of source text per bucket. Each bucket's shingles are counted in memory.
BUCKET_TEXT_BYTES = 10 * 2**20
# Maximum fan-out, in blocks per input batch. One shuffle stage covers 80 GB; two cover 700 TB.
MAX_PARCELS = 8192
# Sentinel owner for a shingle already known to occur in multiple texts.
MULTIPLE_OWNERS = 0
SHUFFLE_BLOCK_SCHEMA = "bucket int, keys binary, values binary"


def hash_shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``width``-word shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    count = len(word_hashes) - width + 1
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes = (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER + word_hashes[
            offset : offset + count
        ]
    hashes.sort()
    return hashes[_find_run_starts(hashes)]


def count_exclusive_shingles(
    texts: DataFrame, width: int, text_bytes: int, ws: Workspace
) -> DataFrame:
    """Count the shingles exclusive to each ``text_hash`` in ``texts``, as ``n_private``.

    Shingles are compared by truncated hash, so collisions may cause a slight undercount but never
    an overcount. Texts with no exclusive shingles are omitted. ``text_bytes``, the total size of
    all texts, determines the number of buckets.

    One row per shingle would be several times the size of the corpus, so shingles are shuffled in
    packed blocks, one per input batch and bucket, and deduplicated within each block. If there are
    too many buckets to fill a block for each, intermediate shuffle stages merge and repack them.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * (1 + text_bytes // (n_partitions * BUCKET_TEXT_BYTES))
    first_stage, *later_stages = _plan_shuffle_stages(n_buckets)

    def emit_shingle_blocks(batch: pa.RecordBatch) -> list[pa.Array]:
        texts_by_hash = dict(
            zip(batch["text_hash"].to_pylist(), as_bytes(batch["text"]))
        )
        sets = [hash_shingles(text, width) for text in texts_by_hash.values()]
        owners = np.repeat(
            np.array(list(texts_by_hash), np.int64), list(map(len, sets))
        )
        return first_stage.pack_shingles(np.concatenate(sets), owners).columns

    def emit_partial_counts(blocks: pa.Table) -> pa.Table:
        _, owners = _find_exclusive_owners(*_unpack_blocks(blocks, np.uint32, np.int64))
        owners, counts = np.unique(
            owners[owners != MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(first_stage.pack_counts(owners, counts))

    def sum_partial_counts(blocks: pa.Table) -> pa.Table:
        owners, totals = _sum_by_owner(*_unpack_blocks(blocks, np.int64, np.uint32))
        return pa.table([owners, totals], ["text_hash", "n_private"])

    blocks = map_slices(
        texts.select("text_hash", "text"), emit_shingle_blocks, SHUFFLE_BLOCK_SCHEMA
    )
    for stage in later_stages:
        blocks = _reshuffle_blocks(
            blocks, stage.pack_shingles, (np.uint64, np.int64), ws
        )
    # Buckets are few and equally sized, so assign them to partitions round-robin, not by hash.
    partitioned = blocks.repartitionById(n_partitions, "bucket")
    blocks = partitioned.groupBy("bucket").applyInArrow(
        emit_partial_counts, SHUFFLE_BLOCK_SCHEMA
    )
    for stage in later_stages:
        blocks = _reshuffle_blocks(blocks, stage.pack_counts, (np.int64, np.uint32), ws)
    return blocks.groupBy("bucket").applyInArrow(
        sum_partial_counts, "text_hash long, n_private long"
    )


@dataclass(frozen=True)
class _ShuffleStage:
    """One stage of a multi-stage shuffle, routing each key to within ``span`` of its final bucket.

    Each batch packs together all its keys for a range of ``span`` buckets, and picks one bucket in
    that range as the intermediate destination. An intermediate bucket therefore holds about as
    much data as a final one, and a hot key is spread across the whole range.
    """

    buckets: int
    span: int

    def pack_shingles(self, hashes: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        """Pack distinct shingles into blocks, each with its sole owner or ``MULTIPLE_OWNERS``."""
        unique_indices, exclusive_owners = _find_exclusive_owners(hashes, owners)
        owners[unique_indices] = exclusive_owners
        # Restore text order so that owners form runs, which compress well in the shuffle.
        unique_indices.sort()
        hashes = hashes[unique_indices]
        bucket_ids = (hashes >> np.uint64(32)) % np.uint64(self.buckets)
        # The upper 32 bits are only needed for routing, so the final stage drops them.
        keys = hashes if self.span > 1 else hashes.astype(np.uint32)
        return _build_shuffle_blocks(
            self._address(bucket_ids, keys), keys, owners[unique_indices]
        )

    def pack_counts(self, owners: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Sum the counts by owner and pack the totals into blocks."""
        owners, totals = _sum_by_owner(owners, counts)
        destinations = self._address(owners % self.buckets, owners)
        return _build_shuffle_blocks(destinations, owners, totals.astype(np.uint32))

    def _address(self, bucket_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (
            bucket_ids // self.span * self.span
            + xxhash.xxh3_64_intdigest(keys) % self.span
        )


def _plan_shuffle_stages(n_buckets: int) -> list[_ShuffleStage]:
    """Plan the fewest stages that reach every bucket with a fan-out of at most ``MAX_PARCELS``."""
    spans = [1]
    while spans[-1] * MAX_PARCELS < n_buckets:
        spans.append(spans[-1] * MAX_PARCELS)
    return [_ShuffleStage(n_buckets, span) for span in reversed(spans)]


def _reshuffle_blocks(
    blocks: DataFrame,
    pack: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    dtypes: tuple[type, type],
    ws: Workspace,
) -> DataFrame:
    def repack(bucket_blocks: pa.Table) -> pa.Table:
        return pa.table(pack(*_unpack_blocks(bucket_blocks, *dtypes)))

    # Materialize the intermediate bucket assignments first, so a task retry cannot reroute a key.
    return ws.store(blocks).groupBy("bucket").applyInArrow(repack, SHUFFLE_BLOCK_SCHEMA)


def _sum_by_owner(
    owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    owners, inverse = np.unique(owners, return_inverse=True)
    return owners, np.bincount(inverse, counts).astype(np.int64)


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _find_exclusive_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and that key's sole owner or ``MULTIPLE_OWNERS``."""
    order = np.argsort(keys)
    starts = _find_run_starts(keys[order])
    owners = owners[order]
    key_owners = np.minimum.reduceat(owners, starts)
    key_owners[key_owners != np.maximum.reduceat(owners, starts)] = MULTIPLE_OWNERS
    return order[starts], key_owners


def _build_shuffle_blocks(
    bucket_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    # Downcast because NumPy uses radix sort for narrow integer types.
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    starts = _find_run_starts(bucket_ids[order])
    packed = (_pack_column(column[order], starts) for column in (keys, values))
    unique_bucket_ids = bucket_ids[order[starts]].astype(np.int32)
    return pa.record_batch([unique_bucket_ids, *packed], ["bucket", "keys", "values"])


def _pack_column(column: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(column)) * column.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_blocks(
    blocks: pa.Table, key_type: type, value_type: type
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (
        bytearray().join(blocks[column].to_pylist()) for column in ("keys", "values")
    )
    return np.frombuffer(keys, key_type), np.frombuffer(values, value_type)
