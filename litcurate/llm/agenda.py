"""Byte-pair encoding (BPE) merges using a priority queue of adjacent symbol pairs.

A word starts as a sequence of characters. The queue holds every adjacent pair that forms a piece in
the vocabulary. The best-scoring pair is merged, leftmost first on ties, and the two new pairs
replace the three that the merge invalidates. This repeats until the queue is empty.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd

from litcurate.llm.batches import lengths_to_offsets

SYMBOL_BITS = 24

# Words of up to this many symbols use the vectorized merge; longer ones use a per-word heap.
_MAX_VECTORIZED_LENGTH = 48
_NO_MERGE_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Applies BPE merges from a table of packed `pairs` (left symbol in the high bits), their
    `ranks` (lowest merges first) and the resulting `pieces`."""

    def __init__(
        self, pairs: np.ndarray, ranks: np.ndarray, pieces: np.ndarray
    ) -> None:
        self._pairs = pd.Index(pairs)
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        self._pieces = pieces
        self._by_pair = dict(zip(pairs.tolist(), zip(ranks.tolist(), pieces.tolist())))

    def merge(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to non-empty words and return the new offsets and symbols."""
        finished = list(self._merge_side_by_side(offsets, symbols))
        for word_id in np.flatnonzero(np.diff(offsets) > _MAX_VECTORIZED_LENGTH):
            merged = self._merge_by_heap(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            finished.append((np.array([word_id]), np.array([merged])))
        lengths = np.zeros(len(offsets) - 1, np.int64)
        for word_ids, rows in finished:
            lengths[word_ids] = rows.shape[1]
        offsets = lengths_to_offsets(lengths)
        symbols = np.empty(offsets[-1], np.int32)
        for word_ids, rows in finished:
            symbols[offsets[word_ids, None] + np.arange(rows.shape[1])] = rows
        return offsets, symbols

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 if it is absent."""
        return self._pairs.get_indexer(left.astype(np.int64) << SYMBOL_BITS | right)

    def _merge_side_by_side(
        self, offsets: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indexes and symbols of fully merged words, one length at a time.

        Words of equal length are stacked in one matrix and their pair ranks in another. Each step
        merges every word's best pair, which moves it into the group that is one symbol shorter.
        """
        lengths = np.diff(offsets)
        initial_ranks = self._ranks[self._find(symbols[:-1], symbols[1:])]
        max_length = min(lengths.max(initial=1), _MAX_VECTORIZED_LENGTH)
        word_ids = np.empty(0, np.int64)
        rows = np.empty((0, max_length), np.int32)
        pair_ranks = np.empty((0, max_length - 1), np.int32)
        for length in range(max_length, 0, -1):
            new_word_ids = np.flatnonzero(lengths == length)
            indexes = offsets[new_word_ids, None] + np.arange(length)
            word_ids = np.concatenate([word_ids, new_word_ids])
            rows = np.concatenate([rows, symbols[indexes]])
            if length == 1:
                break
            pair_ranks = np.concatenate([pair_ranks, initial_ranks[indexes[:, :-1]]])
            best_pos = pair_ranks.argmin(axis=1)
            can_merge = (
                pair_ranks.ravel()[np.arange(len(best_pos)) * (length - 1) + best_pos]
                != _NO_MERGE_RANK
            )
            yield word_ids[~can_merge], rows.compress(~can_merge, axis=0)
            word_ids = word_ids[can_merge]
            best_pos = best_pos[can_merge]
            rows, pair_ranks = self._merge_best(rows, pair_ranks, can_merge, best_pos)
        yield word_ids, rows

    def _merge_best(
        self,
        rows: np.ndarray,
        pair_ranks: np.ndarray,
        row_mask: np.ndarray,
        best_pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `best_pos` in each selected row and update the adjacent pair ranks."""
        n_rows, length = len(best_pos), rows.shape[1]
        rows, pair_ranks = (
            matrix.compress(row_mask, axis=0).ravel() for matrix in (rows, pair_ranks)
        )
        old_idx, new_idx, rank_idx = (
            np.arange(n_rows) * (length - shrink) + best_pos for shrink in range(3)
        )
        rows[old_idx] = self._pieces[self._find(rows[old_idx], rows[old_idx + 1])]
        rows, pair_ranks = np.delete(rows, old_idx + 1), np.delete(pair_ranks, new_idx)
        for shift, has_neighbour in ((-1, best_pos > 0), (0, best_pos < length - 2)):
            left = new_idx[has_neighbour] + shift
            pair_ranks[rank_idx[has_neighbour] + shift] = self._ranks[
                self._find(rows[left], rows[left + 1])
            ]
        return rows.reshape(n_rows, length - 1), pair_ranks.reshape(n_rows, length - 2)

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        """Merge one long word using a heap and a linked list, skipping stale heap entries."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap: list[tuple[int, int, int]] = []

        def lookup_pair(left: int) -> tuple[int, int] | None:
            if left < 0 or symbols[left] is None or next_pos[left] == end:
                return None
            return self._by_pair.get(
                symbols[left] << SYMBOL_BITS | symbols[next_pos[left]]
            )

        def push_pair(left: int) -> None:
            if pair := lookup_pair(left):
                heapq.heappush(heap, (pair[0], left, pair[1]))

        for pos in range(end):
            push_pair(pos)
        while heap:
            rank, left, piece = heapq.heappop(heap)
            if lookup_pair(left) == (rank, piece):
                right = next_pos[left]
                symbols[left], symbols[right] = piece, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return [symbol for symbol in symbols if symbol is not None]
