"""Vectorized byte-pair encoding (BPE) merges over a batch of sequences.

The sequences are concatenated into one array of symbols. Each round merges the lowest-ranked pair
of every sequence in a few array operations, and removes sequences with no merges left from the
batch. The remaining symbols are the tokens.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

NO_MERGE = np.iinfo(np.int32).max
# Each round merges one pair per sequence, so sequences longer than this use a heap instead.
MAX_ROUNDS = 128


@dataclass(frozen=True)
class MergeTable:
    """The merge rules of a BPE vocabulary, stored as arrays.

    Attributes:
        pairs: sorted ``left << 32 | right`` keys of the mergeable pairs, followed by a sentinel.
        ranks, merged: the merge rank and resulting symbol of each pair.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: Mapping[tuple[int, int], tuple[int, int]]) -> "MergeTable":
        """Build a table from a mapping of symbol pairs to their rank and merged symbol."""
        rows = sorted(
            (left << 32 | right, *merge) for (left, right), merge in merges.items()
        )
        pairs, ranks, merged = zip(*rows, (np.iinfo(np.int64).max, NO_MERGE, 0))
        return cls(
            np.array(pairs), np.array(ranks, np.int32), np.array(merged, np.int32)
        )

    def survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's token count after merging. Rank ties go to the leftmost pair."""
        token_counts = lengths.copy()
        is_short = lengths <= MAX_ROUNDS
        token_counts[is_short] = self._merge_together(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        starts = np.cumsum(lengths) - lengths
        for i in np.flatnonzero(~is_short):
            token_counts[i] = self._merge_alone(symbols[starts[i] :][: lengths[i]])
        return token_counts

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in ``pairs``, or the sentinel index if it is not found."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, indices, len(self.pairs) - 1)

    def _merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to all sequences concatenated in ``symbols``; return their token counts."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        pair_ids = self._find(symbols, np.roll(symbols, -1))
        while len(active):
            ends = np.cumsum(lengths)
            pair_ids[ends - 1] = len(self.pairs) - 1
            # With the position in the low bits, the minimum is the leftmost lowest-ranked pair.
            priorities = self.ranks[pair_ids].astype(np.int64) << 32 | np.arange(
                len(symbols)
            )
            best = np.minimum.reduceat(priorities, ends - lengths)
            has_merge = best >> 32 != NO_MERGE
            positions = best[has_merge] & 0xFFFFFFFF

            symbols[positions] = self.merged[pair_ids[positions]]
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            pair_ids = pair_ids[keep_mask]
            active = active[has_merge]
            lengths = lengths[has_merge] - 1
            token_counts[active] = lengths

            positions = np.cumsum(keep_mask)[positions] - 1
            changed = np.concatenate([positions - 1, positions])
            pair_ids[changed] = self._find(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return token_counts

    def _merge_alone(self, symbols: np.ndarray) -> int:
        """Count one long sequence's tokens in O(n log n) using a heap and the same merge order."""
        symbols, end = symbols.copy(), len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        sentinel_id = len(self.pairs) - 1
        pair_ids = [*self._find(symbols[:-1], symbols[1:]).tolist(), sentinel_id]
        heap = sorted(zip(self.ranks[pair_ids].tolist(), range(end), pair_ids))
        n_tokens = end
        while heap[0][0] != NO_MERGE:
            _, pos, pair_id = heapq.heappop(heap)
            if pair_ids[pos] != pair_id:
                continue
            right = next_pos[pos]
            symbols[pos], pair_ids[right] = self.merged[pair_id], sentinel_id
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            pair_ids[pos] = sentinel_id
            n_tokens -= 1
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair_ids[left] = pair_id = int(
                        self._find(symbols[left], symbols[next_pos[left]])
                    )
                    heapq.heappush(heap, (int(self.ranks[pair_id]), left, pair_id))
        return n_tokens
