"""No-random-access (NRA) top-k search (Fagin, Lotem and Naor, PODS 2001) over a segment of vectors.

Each dimension has a list of the segment's rows sorted by value. A query scans each list starting
from the end that contributes most to its score. The values seen so far bound a row's score: an
unseen value lies between the last value read from its list and that list's final value. The scan
stops once at most k rows can still be in the top k, and only those rows are scored exactly.

All queries in a batch scan the lists in lockstep, so their bounds are computed as matrix products.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Scan depths, as fractions of the list length, at which the score bounds are checked.
CHECKPOINTS = (1 / 8, 1 / 2, 3 / 4, 7 / 8, 31 / 32, 1)


class Vectors(NamedTuple):
    """Vector ids and an integer matrix with one row per id."""

    ids: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        """Return the selected rows."""
        return Vectors(self.ids[rows], self.values[rows])


def select_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that represents every bound and score of these vectors exactly."""
    max_l1_norm = np.abs(queries.astype(float)).sum(axis=1).max(initial=1)
    max_score = max_l1_norm * np.abs(candidates.astype(float)).max(initial=1)
    return (
        np.float32 if max_score < 2**24 else np.float64 if max_score < 2**52 else object
    )


class SortedLists:
    """Two descending lists per dimension: one of its values and one of their negations.

    A query's positive components weight the first list and its negative components the second, so
    all weights are non-negative. The segment must be sorted by id.
    """

    def __init__(self, segment: Vectors, dtype: type) -> None:
        self._ids = segment.ids
        columns = segment.values.T.astype(dtype)
        ascending = np.argsort(columns, axis=1)
        values = np.take_along_axis(columns, ascending, axis=1)
        self._rows = np.vstack([ascending[:, ::-1], ascending])
        self._values = np.vstack([values[:, ::-1], -values])
        self._readings: list[tuple[np.ndarray, np.ndarray]] = []
        self.depth = 0

    def _read_to(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Advance the scan to `depth` and return lower and upper value bounds per list and row."""
        previous_min = self._readings[-1][0] if self._readings else self._values[:, -1:]
        min_values = np.broadcast_to(previous_min, self._values.shape).copy()
        scan_range = slice(self.depth, depth)
        np.put_along_axis(
            min_values, self._rows[:, scan_range], self._values[:, scan_range], axis=1
        )
        self.depth = depth
        return min_values, np.maximum(min_values, self._values[:, depth - 1, None])

    def _checkpoints(self) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield the value bounds at each checkpoint and whether the scan is complete."""
        depths = np.unique(
            np.ceil(np.multiply(CHECKPOINTS, len(self._ids))).astype(int)
        )
        for i, depth in enumerate(depths):
            if depth > self.depth:
                self._readings.append(self._read_to(depth))
            yield *self._readings[i], depth == len(self._ids)

    def contenders(
        self, queries: Vectors, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs, as query and row indices, that include each query's top `k` rows.

        A row only qualifies if it reaches the query's `min_scores` entry. Self-matches (rows with
        the query's id) are excluded.
        """
        query_values = queries.values.astype(self._values.dtype)
        weights = np.maximum(np.hstack([query_values, -query_values]), 0)
        active, pairs = np.arange(len(weights)), []
        for min_values, max_values, is_complete in self._checkpoints():
            lower = weights[active] @ min_values
            upper = weights[active] @ max_values
            is_self_match = queries.ids[active, None] == self._ids
            lower[is_self_match] = -np.inf
            threshold = min_scores[active, None]
            if len(self._ids) >= k:
                lower.partition(-k, axis=1)
                threshold = np.maximum(threshold, lower[:, -k, None])
            # The cast never rounds the threshold above a score that this dtype can represent.
            threshold = threshold.astype(upper.dtype)
            is_candidate = (upper >= threshold) & ~is_self_match
            if is_complete:
                is_tied = is_candidate & (upper == threshold)
                is_candidate &= ~is_tied | (is_tied.cumsum(axis=1) <= k)
            is_done = is_complete | (np.count_nonzero(is_candidate, axis=1) <= k)
            done_idx, rows = np.nonzero(is_candidate[is_done])
            pairs.append(np.stack([active[is_done][done_idx], rows]))
            if not (active := active[~is_done]).size:
                break
        return tuple(np.concatenate(pairs, axis=1))
