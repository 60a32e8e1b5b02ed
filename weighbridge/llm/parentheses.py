"""An ordered forest encoded as balanced parentheses, navigated by a range min-max tree (Navarro and Sadakane, 2014).

A depth-first traversal writes "(" on entering a node and ")" on leaving it, which takes two bits per node. The *excess*
at a position is the number of "(" minus the number of ")" up to and including it. The minimum and maximum excess are
stored for each 64-bit block and for each node of a binary tree over the blocks, so a search skips every block that
can't contain the target excess.

All operations are vectorised over arrays of positions.
"""

from __future__ import annotations

import numpy as np

from weighbridge.llm.arrays import lengths_to_offsets

BLOCK_BITS = 64
NOT_FOUND = -1


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(BLOCK_BITS - len(bits) % BLOCK_BITS, bool))
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.blocks))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        low_bits_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        return self.ones_before[blocks] + np.bitwise_count(
            self.blocks[blocks] & low_bits_mask
        )


class BalancedParentheses:
    """A forest built from zero-based node depths in preorder. Node `i` opens at position `opens[i]`."""

    def __init__(self, depths: np.ndarray) -> None:
        self.opens = 2 * np.arange(len(depths)) - depths
        self._length = 2 * len(depths)
        is_open = np.zeros(self._length, bool)
        is_open[self.opens] = True
        self._open_bits = RankBitVector(is_open)
        self._leaf_bits = RankBitVector(is_open & ~np.roll(is_open, -1))

        # Heap layout: node 1 covers all blocks, and the nodes from `_first_block` on are the blocks themselves.
        excess = self._excess_within(np.arange(len(self._open_bits.blocks)))
        self._first_block = width = 1 << len(excess).bit_length()
        self._least, self._greatest = np.full(2 * width, self._length), np.full(
            2 * width, -self._length
        )
        self._least[width : width + len(excess)] = excess.min(axis=1)
        self._greatest[width : width + len(excess)] = excess.max(axis=1)
        while width := width // 2:
            self._least[width : 2 * width] = (
                self._least[2 * width : 4 * width].reshape(-1, 2).min(axis=1)
            )
            self._greatest[width : 2 * width] = (
                self._greatest[2 * width : 4 * width].reshape(-1, 2).max(axis=1)
            )

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the nodes that open before each position."""
        return self._open_bits.rank(positions)

    def rank_leaf(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as "()", that start before each position."""
        return self._leaf_bits.rank(positions)

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Return the next position whose excess is one lower, or `NOT_FOUND`.

        For a "(" this is the matching ")". For a ")" it is the ")" of the enclosing node.
        """
        targets = 2 * self.rank_open(positions + 1) - positions - 2
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        matches = self._scan(blocks, targets, after=bit_offsets)
        unresolved = np.flatnonzero(matches == NOT_FOUND)
        next_blocks = self._next_block_with(blocks[unresolved], targets[unresolved])
        unresolved = unresolved[next_blocks != NOT_FOUND]
        next_blocks = next_blocks[next_blocks != NOT_FOUND]
        matches[unresolved] = self._scan(
            next_blocks, targets[unresolved], after=np.full(len(unresolved), -1)
        )
        return np.where(matches < self._length, matches, NOT_FOUND)

    def _excess_within(self, blocks: np.ndarray) -> np.ndarray:
        """Return one row per block with the excess at each of its positions."""
        bits = np.unpackbits(
            self._open_bits.blocks[blocks].view(np.uint8), bitorder="little"
        ).reshape(-1, BLOCK_BITS)
        start_excess = 2 * self._open_bits.ones_before[blocks] - BLOCK_BITS * blocks
        return start_excess.astype(np.int32)[:, None] + np.cumsum(
            2 * bits.view(np.int8) - 1, axis=1, dtype=np.int8
        )

    def _scan(
        self, blocks: np.ndarray, targets: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        hits = (self._excess_within(blocks) == targets[:, None]) & (
            np.arange(BLOCK_BITS) > after[:, None]
        )
        return np.where(
            hits.any(axis=1), BLOCK_BITS * blocks + hits.argmax(axis=1), NOT_FOUND
        )

    def _next_block_with(self, blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Ascend until a right sibling's range contains the target, then descend to its leftmost matching block."""
        nodes = blocks + self._first_block
        ascending = np.arange(len(blocks))
        while len(ascending):
            current = nodes[ascending]
            sibling_matches = (current % 2 == 0) & self._spans(
                current | 1, targets[ascending]
            )
            nodes[ascending] = np.where(sibling_matches, current + 1, current // 2)
            ascending = ascending[~sibling_matches & (nodes[ascending] > 1)]
        is_found = nodes > 1
        while len(descending := np.flatnonzero(is_found & (nodes < self._first_block))):
            left = 2 * nodes[descending]
            nodes[descending] = left + ~self._spans(left, targets[descending])
        return np.where(is_found, nodes - self._first_block, NOT_FOUND)

    def _spans(self, nodes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Check whether each node contains its target. Excess changes in steps of one, so a min/max check is exact."""
        return (self._least[nodes] <= targets) & (targets <= self._greatest[nodes])
