"""Simple tree matching (Yang, 1991): the maximum top-down matching between nodes of two trees.

Identical subtrees are matched directly, so the dynamic programming (DP) table covers only the
children left after trimming the common prefix and suffix. The result equals that of the full table.
"""

import math
from collections.abc import Generator, Iterator, Sequence

import numpy as np

from tallyhouse.llm.web.dom import Node

# These tags usually appear once per page, so they match regardless of their classes.
LANDMARK_TAGS = frozenset({"body", "main", "article", "h1"})
# Score cache capacity, in addition to one entry per node. Evicted scores are recomputed on demand.
MAX_CACHED_SCORES = 500_000


def match_trees(left: Node, right: Node) -> list[tuple[int, int]]:
    """Return pairs of matched node numbers, preserving parent-child relationships and order."""
    if not _are_similar(left, right):
        return []
    matcher = _TreeMatcher(left, right)
    pairs = []
    stack = [(left, right)]
    while stack:
        node_a, node_b = stack.pop()
        if matcher.shapes[node_a] == matcher.shapes[node_b]:
            pairs += zip(
                range(node_a.number, node_a.end), range(node_b.number, node_b.end)
            )
        else:
            pairs.append((node_a.number, node_b.number))
            stack += reversed(matcher.pair_children(node_a.children, node_b.children))
    return pairs


class _TreeMatcher:
    """Matches the subtrees of two trees. Identical subtrees share a shape id in ``shapes``."""

    def __init__(self, left: Node, right: Node) -> None:
        self.shapes: dict[Node, int] = {}
        self._scores: dict[tuple[int, int], int] = {}
        nodes, shape_ids = [left, right], {}
        for node in nodes:
            nodes += node.children
        for node in reversed(nodes):
            shape = (
                node.tag,
                node.words,
                *(self.shapes[child] for child in node.children),
            )
            self.shapes[node] = shape_ids.setdefault(shape, len(shape_ids))

    def pair_children(
        self, left: list[Node], right: list[Node]
    ) -> list[tuple[Node, Node]]:
        """Return the optimal alignment of two sibling lists, breaking ties by earliest match."""
        prefix_len, left_diff, right_diff = self._differing(left, right)
        pairs = list(zip(left[:prefix_len], right))
        i = 0
        j = 0
        for scores, row, next_row in self._table(left_diff, right_diff):
            while j < len(right_diff):
                if scores[j] and row[j] == next_row[j + 1] + scores[j]:
                    pairs.append((left_diff[i], right_diff[j]))
                    j += 1
                    break
                if row[j] == next_row[j]:
                    break
                j += 1
            else:
                break
            i += 1

        # Only the common suffix remains on one side. Pair each of its nodes with the first node
        # that matches its entire subtree.
        i, j = prefix_len + i, prefix_len + j
        left_is_shorter = len(left) - i <= len(right) - j
        while i < len(left) and j < len(right):
            if self._score(left[i], right[j]) == _subtree_size(
                left[i] if left_is_shorter else right[j]
            ):
                pairs.append((left[i], right[j]))
                i, j = i + 1, j + 1
            elif left_is_shorter:
                j += 1
            else:
                i += 1
        return pairs

    def _differing(self, left: list[Node], right: list[Node]) -> tuple[int, list, list]:
        """Return the common prefix length and both lists without their common prefix and suffix."""
        min_len = min(len(left), len(right))
        prefix_len = 0
        suffix_len = 0
        while (
            prefix_len < min_len
            and self.shapes[left[prefix_len]] == self.shapes[right[prefix_len]]
        ):
            prefix_len += 1
        while (
            prefix_len + suffix_len < min_len
            and self.shapes[left[~suffix_len]] == self.shapes[right[~suffix_len]]
        ):
            suffix_len += 1
        return (
            prefix_len,
            left[prefix_len : len(left) - suffix_len],
            right[prefix_len : len(right) - suffix_len],
        )

    def _kinds(self, nodes: Sequence[Node]) -> tuple[list[Node], np.ndarray]:
        """Return the nodes deduplicated by shape, and each input node's index into that list."""
        by_shape = {self.shapes[node]: node for node in nodes}
        indices = {shape: index for index, shape in enumerate(by_shape)}
        return list(by_shape.values()), np.array(
            [indices[self.shapes[node]] for node in nodes], int
        )

    def _table(self, left: list[Node], right: list[Node]) -> Iterator[tuple]:
        """Yield each ``left`` node's scores against ``right``, its DP row and the next DP row.

        To save memory, only one row per block is checkpointed; the others are recomputed on demand.
        """
        if not left or not right:
            return
        unique_nodes, inverse = self._kinds(right)
        block_size = max(64, math.isqrt(len(left)))

        def compute_block(start: int, next_row: np.ndarray) -> list[tuple]:
            rows = []
            for node in reversed(left[start : start + block_size]):
                scores = np.array(
                    [self._score(node, other) for other in unique_nodes], np.int32
                )[inverse]
                row = _compute_dp_row(next_row, scores)
                rows.append((scores, row, next_row))
                next_row = row
            return rows[::-1]

        starts = range(0, len(left), block_size)
        checkpoints = [np.zeros(len(right) + 1, np.int32)]
        for start in reversed(starts[1:]):
            checkpoints.append(compute_block(start, checkpoints[-1])[0][1])
        for start in starts:
            yield from compute_block(start, checkpoints.pop())

    def _score(self, left: Node, right: Node) -> int:
        """Return the size of the maximum matching between two subtrees.

        Uses an explicit stack because tree depth may exceed Python's recursion limit.
        """
        score = self._known_score(left, right)
        stack = [self._work_out(left, right)] if score is None else []
        while stack:
            try:
                stack.append(self._work_out(*stack[-1].send(score)))
                score = None
            except StopIteration as stop:
                stack.pop()
                score = stop.value
        return score

    def _known_score(self, left: Node, right: Node) -> int | None:
        if not _are_similar(left, right):
            return 0
        if not left.children or not right.children:
            return 1
        left_shape = self.shapes[left]
        right_shape = self.shapes[right]
        return (
            _subtree_size(left)
            if left_shape == right_shape
            else self._scores.get((left_shape, right_shape))
        )

    def _work_out(
        self, left: Node, right: Node
    ) -> Generator[tuple[Node, Node], int, int]:
        """Compute and cache the score of two similar nodes.

        Yields each child pair whose score is unknown; the caller must ``send`` that score back.
        """
        _, left_diff, right_diff = self._differing(left.children, right.children)
        unique_nodes, inverse = self._kinds(right_diff)
        row = np.zeros(len(right_diff) + 1, np.int32)
        for node in reversed(left_diff if right_diff else ()):
            scores = []
            for other in unique_nodes:
                known_score = self._known_score(node, other)
                scores.append(
                    (yield node, other) if known_score is None else known_score
                )
            row = _compute_dp_row(row, np.array(scores, np.int32)[inverse])
        if len(self._scores) > MAX_CACHED_SCORES + len(self.shapes):
            self._scores.clear()
        score = _subtree_size(left) - sum(map(_subtree_size, left_diff)) + int(row[0])
        self._scores[self.shapes[left], self.shapes[right]] = score
        return score


def _compute_dp_row(next_row: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Compute a DP row: entry j is the best score from this left child and right child j onward."""
    row = next_row.copy()
    np.maximum(next_row[:-1], next_row[1:] + scores, out=row[:-1])
    return np.maximum.accumulate(row[::-1])[::-1]


def _subtree_size(node: Node) -> int:
    return node.end - node.number


def _are_similar(left: Node, right: Node) -> bool:
    if left.tag != right.tag:
        return False
    meets_jaccard_threshold = 2 * len(left.words & right.words) >= len(
        left.words | right.words
    )
    return meets_jaccard_threshold or left.tag in LANDMARK_TAGS
