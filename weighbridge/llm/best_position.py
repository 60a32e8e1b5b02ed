"""Top-k retrieval with the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

Each term has a posting list sorted by descending impact. A document found in one list is scored immediately by random
access to the others, which marks its position as seen in all of them. A list's *best position* is the last position
of its contiguous seen prefix. Scanning resumes by direct access at the next position, and the sum of the impacts at
the best positions is an upper bound on the score of any unseen document. Random accesses advance the best positions
past the scanned entries, so this threshold drops faster than one based on the last scanned positions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from weighbridge.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges


class TopDocuments(NamedTuple):
    """The top documents in rank order, their scores, and the number of documents scored during the search."""

    documents: np.ndarray
    scores: np.ndarray
    n_scored: int


class ImpactLists:
    """Impact-ordered posting lists, built from flattened `documents` and `impacts` and the length of each list.

    Document ids must be zero-based and ascending within each list, and impacts must be non-negative.
    """

    def __init__(
        self, lengths: np.ndarray, documents: np.ndarray, impacts: np.ndarray
    ) -> None:
        list_ids = lengths_to_segment_ids(lengths).astype(np.int32)
        by_impact = np.lexsort((-impacts, list_ids))
        self._bounds = lengths_to_offsets(lengths)
        self._documents = documents[by_impact]
        self._impacts = impacts[by_impact]
        # Random-access index: each document's positions and the lists they belong to.
        self._positions = np.argsort(self._documents, kind="stable")
        self._lists = list_ids[self._positions]
        self._position_bounds = lengths_to_offsets(np.bincount(documents))
        self._seen = bytearray(len(documents))

    def top(
        self, list_ids: np.ndarray, k: int, growth: float = 1.5, floor: int = 1
    ) -> TopDocuments:
        """Return the top `k` documents by total impact over the given lists, excluding scores below `floor`.

        The first round reads one position per list, and each later round reads `growth` times as many as the last.
        Ties go to the lower document id. An unseen document could win a tie, so the search stops early only when the
        threshold is strictly below the kth score or the floor.
        """
        is_queried = np.zeros(len(self._bounds), bool)
        seen = np.frombuffer(self._seen, bool)
        is_queried[list_ids] = True
        cursors = self._bounds[list_ids]
        ends = self._bounds[list_ids + 1]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        seen_positions, n_scored, step = [], 0, 1.0
        while (is_active := cursors < ends).any():
            cursors = cursors[is_active]
            ends = ends[is_active]
            # There are no best positions in the first round, so use the head of each list.
            threshold = self._impacts[cursors - 1 if n_scored else cursors].sum()
            if threshold < (scores[-1] if len(top_ids) == k else floor):
                break
            accessed = ranges(cursors, np.minimum(ends - cursors, int(step)))
            new_ids = np.unique(self._documents[accessed[~seen[accessed]]]).astype(
                np.int64
            )
            positions, new_scores = self._random_access(new_ids, is_queried)
            seen[positions] = True
            seen_positions.append(positions)
            top_ids, scores = _select_top_k(
                np.append(top_ids, new_ids), np.append(scores, new_scores), k, floor
            )
            cursors = self._first_unseen(cursors, ends)
            n_scored = n_scored + len(new_ids)
            step = step * growth
        for positions in seen_positions:
            seen[positions] = False
        return TopDocuments(top_ids, scores, n_scored)

    def _random_access(
        self, documents: np.ndarray, is_queried: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' positions and scores in the queried lists. Each must appear in at least one."""
        starts = self._position_bounds[documents]
        entries = ranges(starts, self._position_bounds[documents + 1] - starts)
        entries = entries[is_queried[self._lists[entries]]]
        positions = self._positions[entries]
        return positions, np.add.reduceat(
            self._impacts[positions], np.searchsorted(entries, starts)
        )

    def _first_unseen(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each list's first unseen position, or its end offset if every position has been seen."""
        found = np.array(
            [
                self._seen.find(0, *bounds)
                for bounds in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
        )
        return np.where(found < 0, ends, found)


def _select_top_k(
    documents: np.ndarray, scores: np.ndarray, k: int, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    kth_score = np.partition(scores, -k)[-k] if len(scores) > k else 0
    candidates = np.flatnonzero(scores >= max(kth_score, floor))
    order = candidates[np.lexsort((documents[candidates], -scores[candidates]))[:k]]
    return documents[order], scores[order]
