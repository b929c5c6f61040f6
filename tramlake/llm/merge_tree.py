"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at position ``i``, and each internal
node stores the minimum of its children, so the root identifies the leftmost lowest-rank pair. A
merge updates three leaves in ``O(log n)`` each, so a piece of ``n`` bytes takes ``O(n log n)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tramlake.llm.words import sizes_to_offsets, enumerate_runs

REMOVED_TOKEN = -1

# Approximate number of similar-length pieces at which vectorised merging becomes faster.
MIN_PIECES_PER_STEP = 24


class Merges:
    """A vocabulary's merge rules as ``(left, right, merged)`` token ids, highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._never = len(merges)
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        pair_ranks = sorted(
            ((left << 32) + right, rank)
            for (left, right), rank in self._rank_of.items()
        )
        self._pairs, self._ranks = np.array(
            [*pair_ranks, (2**63 - 1, self._never)]
        ).T.copy()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each piece until no rule applies. Return the tokens and piece offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        heights = np.frexp(np.maximum(lengths - 1, 0))[1]
        for height in np.unique(heights[heights > 0]).tolist():
            piece_indices = np.flatnonzero(heights == height)
            row, column = enumerate_runs(lengths[piece_indices])
            positions = offsets[piece_indices][row] + column
            # The extra last column is a sentinel both before the first symbol and after the last.
            padded = np.full(
                (len(piece_indices), (1 << height) + 1), REMOVED_TOKEN, np.int64
            )
            padded[row, column] = symbols[positions]
            if len(piece_indices) >= MIN_PIECES_PER_STEP:
                self._merge_in_step(padded, height)
            else:
                padded[:] = [
                    self._merge_one(piece, height) for piece in padded.tolist()
                ]
            symbols[positions] = padded[row, column]
        keep_mask = symbols != REMOVED_TOKEN
        return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]

    def _merge_one(self, symbols: list[int], height: int) -> list[int]:
        width = 1 << height
        tree = [self._never * width] * (2 * width)
        prev_pos = list(range(-1, width))
        next_pos = list(range(1, width + 2))

        def update_leaf(pos: int) -> None:
            node = width + pos
            rank = self._rank_of.get(
                (symbols[pos], symbols[next_pos[pos]]), self._never
            )
            min_key = rank * width + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node >> 1

        for pos in range(width):
            update_leaf(pos)
        while tree[1] < self._never * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), REMOVED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_leaf(pos)
        return symbols

    def _merge_in_step(self, symbols: np.ndarray, height: int) -> None:
        """Vectorised, in-place ``_merge_one``: one row per piece, one merge per row per pass."""
        n_pieces, width = len(symbols), 1 << height
        trees = np.zeros((n_pieces, 2 * width), np.int64)
        trees[:, width:] = self._rank(
            symbols[:, :-1], symbols[:, 1:]
        ) * width + np.arange(width)
        for size in (width >> level for level in range(1, height + 1)):
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, 0::2], children[:, 1::2])
        prev_pos = np.tile(np.arange(-1, width, dtype=np.int32), (n_pieces, 1))
        next_pos, nodes = prev_pos + 2, trees.ravel()

        def update_leaves(
            rows: np.ndarray, pos: np.ndarray, ranks: np.ndarray | int
        ) -> None:
            tree_offset = rows * 2 * width
            node = width + pos
            min_key = ranks * width + pos.astype(np.int64)
            for _ in range(height):
                nodes[flat_index := tree_offset + node] = min_key
                min_key = np.minimum(min_key, nodes[flat_index ^ 1])
                node = node >> 1
            nodes[tree_offset + 1] = min_key

        rows = np.arange(n_pieces)
        while len(rows := rows[trees[rows, 1] < self._never * width]):
            ranks, left = np.divmod(trees[rows, 1], width)
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            symbols[rows, left], symbols[rows, right] = (
                self._merged[ranks],
                REMOVED_TOKEN,
            )
            next_pos[rows, left], prev_pos[rows, successor] = successor, left
            update_leaves(rows, right, self._never)
            for pos in (left, np.maximum(prev_pos[rows, left], 0)):
                update_leaves(
                    rows,
                    pos,
                    self._rank(symbols[rows, pos], symbols[rows, next_pos[rows, pos]]),
                )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) + right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._never
        )
