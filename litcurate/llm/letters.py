"""Normalize texts to lowercase words for the classifiers."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from litcurate.llm.batches import to_code_points, lengths_to_offsets

SPACE = ord(" ")


class LetterNormalizer:
    """Converts texts to lowercase code points, collapsing each run of non-letters to one space."""

    def __init__(self) -> None:
        all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.char.isalpha(all_code_points.view("U1"))
        self._letter_or_space = np.where(is_letter, all_code_points, np.uint32(SPACE))

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and normalized code points. Each text starts and ends with a space;
        a text without letters becomes a single space."""
        offsets, code_points = to_code_points(
            [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        )
        code_points = self._letter_or_space[code_points]
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        return (
            lengths_to_offsets(
                np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
            ),
            code_points[keep_mask],
        )
