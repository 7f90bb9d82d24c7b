"""A keyed permutation of `[0, size)` without a lookup table (Black and Rogaway, CT-RSA 2002)."""

import hashlib

import numpy as np

from litcurate.llm.batches import mix64

_NUM_ROUNDS = 8


class FeistelPermutation:
    """A Feistel network over the next power of four. Out-of-range values are re-encrypted until
    they fall below `size` (cycle walking), which takes fewer than four steps on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Return the permuted position of each value."""
        return self._walk(values, self._keys)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original value at each permuted position."""
        return self._walk(positions, self._keys[::-1])

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        left = values >> self._half_bits
        right = values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return right << self._half_bits | left

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the permutation has only {self.size} places")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
