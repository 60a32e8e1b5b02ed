"""Build the trie for one shard of sorted conversations, with shard-local statistics for each node.

Each row has a `path`, the 16-byte digests of consecutive turns, attached to a `stem`: either the root or a digest of
the preceding turns. Sorted rows give a preorder traversal of the trie, because each row adds only the nodes after its
longest common prefix with the previous row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weighbridge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)
from weighbridge.llm.batches import Batches
from weighbridge.llm.parentheses import NOT_FOUND, BalancedParentheses
from weighbridge.llm.words import text_bytes

DIGEST_BYTES = 16

SHARD_NODES_SCHEMA = (
    "shard bigint, level bigint, depth bigint, conv_id bigint, parent_conv_id bigint, n_tokens bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ending array<bigint>, spine binary, parent_spine binary"
)


def encode_shards(band_turns: int, batches: Batches) -> Batches:
    """Encode each batch as a trie shard. Shard IDs follow row order: by `partition`, then by batch index within it."""
    for batch_index, batch in enumerate(batches):
        if len(batch):
            yield _build_shard_nodes(
                batch, batch["partition"][0].as_py() << 32 | batch_index, band_turns
            )


class _Paths:
    """A shard's rows as symbol sequences (stem first), and the new trie nodes that each row adds."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = text_bytes(
            pc.binary_join_element_wise(batch["stem"], batch["path"], b"")
        )
        self.symbols = data.reshape(-1, DIGEST_BYTES)
        self.starts = offsets[:-1] // DIGEST_BYTES
        self.lengths = np.diff(offsets) // DIGEST_BYTES

        prefix_lengths = np.append(0, np.minimum(self.lengths[1:], self.lengths[:-1]))
        current = ranges(self.starts, prefix_lengths)
        previous = ranges(np.roll(self.starts, 1), prefix_lengths)
        mismatches = np.flatnonzero(
            (self.symbols[current] != self.symbols[previous]).any(axis=1)
        )
        mismatch_rows = lengths_to_segment_ids(prefix_lengths)[mismatches]
        np.minimum.at(
            prefix_lengths,
            mismatch_rows,
            current[mismatches] - self.starts[mismatch_rows],
        )

        n_added = self.lengths - prefix_lengths
        self.levels = ranges(prefix_lengths, n_added)
        self.first_rows = lengths_to_segment_ids(n_added)
        self.last_nodes = np.cumsum(n_added) - 1

    def names_along(self, row: int) -> list[bytes]:
        """Return a digest for each prefix of a row, which identifies its node consistently across shards."""
        hasher, digests = xxhash.xxh3_128(), []
        for symbol in self.symbols[
            self.starts[row] : self.starts[row] + self.lengths[row]
        ]:
            hasher.update(symbol.tobytes())
            digests.append(hasher.digest())
        return digests


def _build_shard_nodes(
    batch: pa.RecordBatch, shard_id: int, band_turns: int
) -> pa.RecordBatch:
    paths = _Paths(batch)
    conv_ids = batch["conv_id"].to_numpy()
    tree = BalancedParentheses(paths.levels)
    nodes = np.arange(len(paths.levels))
    closes = tree.find_close(tree.opens)
    subtree_ends = tree.rank_open(closes)

    def sum_subtree_nodes(node_values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(node_values)
        return prefix_sums[subtree_ends] - prefix_sums[nodes]

    # The rows that end within a node's subtree form a contiguous range.
    n_convs = sum_subtree_nodes(np.bincount(paths.last_nodes))
    first_rows = paths.first_rows
    end_rows = paths.first_rows + n_convs
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([first_rows, end_rows]).ravel()
    )[::2]

    def sum_subtree_rows(column: str) -> np.ndarray:
        prefix_sums = lengths_to_offsets(batch[column].to_numpy())
        return prefix_sums[end_rows] - prefix_sums[first_rows]

    is_stem = paths.levels == 0
    closing_nodes = np.full(2 * len(nodes), NOT_FOUND)
    closing_nodes[closes] = nodes
    parents = np.where(is_stem, NOT_FOUND, closing_nodes[tree.find_close(closes)])

    turn_indices = paths.starts[first_rows] - first_rows + paths.levels
    n_tokens = np.where(
        is_stem, 0, np.append(0, batch["tokens"].flatten().to_numpy())[turn_indices]
    )

    # A path that fills its band always continues in the next band, even if it has no turns left.
    is_terminal = paths.lengths <= band_turns
    terminal_ids = to_list_array(
        conv_ids[is_terminal],
        np.bincount(paths.last_nodes[is_terminal], minlength=len(nodes)),
    )

    spine_digests = np.full(len(nodes), None)
    spine_digests[first_rows == 0] = np.array(paths.names_along(0), object)
    spine_digests[end_rows == len(batch)] = np.array(
        paths.names_along(len(batch) - 1), object
    )
    return pa.record_batch(
        {
            "shard": np.full(len(nodes), shard_id),
            "level": paths.levels,
            "depth": batch["band"].to_numpy()[first_rows] * band_turns + paths.levels,
            "conv_id": min_conv_ids,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=is_stem),
            "n_tokens": n_tokens,
            "n_convs": n_convs,
            "n_children": np.bincount(parents[~is_stem], minlength=len(nodes)),
            "n_leaves": tree.rank_leaf(closes)
            - tree.rank_leaf(tree.opens)
            + sum_subtree_rows("leaves_below"),
            "saved_tokens": sum_subtree_nodes((n_convs - 1) * n_tokens)
            + sum_subtree_rows("saved_below"),
            "ending": terminal_ids,
            "spine": pa.array(spine_digests, pa.binary()),
            "parent_spine": pa.array(spine_digests[parents], pa.binary(), mask=is_stem),
        }
    )
