"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

In a text's word-by-word equality matrix, a run with period q is a contiguous sequence of matches on
the diagonal at lag q. The matrix is never materialized. Words are scanned in order, and each word's
previous occurrences extend the diagonals at their lags. A diagonal that is not extended has ended,
and its run is emitted immediately.

Enumerating all previous occurrences would be quadratic for frequent words, and most cannot be part
of a run. `find_previous_occurrences` prunes those, keeping at most one per doubling of the lag.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from litcurate.llm.batches import annotate, to_list_array, lengths_to_offsets

MIN_WORDS = 24
MIN_REPEATS = 3

_RUN_FIELDS = ["start", "length", "period"]
_OUTPUT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def _context_width(lag: int) -> int:
    """Return the smallest power of two greater than or equal to `lag`."""
    return 1 << (lag - 1).bit_length()


def find_previous_occurrences(word_ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return `(position, lag)`, sorted by position, for previous occurrences that may be in a run.

    A run of three periods matches over two of them, which exceeds the `_context_width` of its
    period. An occurrence is therefore a candidate only if it ends a match of that many words. Only
    the nearest such occurrence is kept, since a nearer match would imply a smaller period. Context
    ids are assigned by prefix doubling, and unique contexts are dropped from later rounds.
    """
    positions = np.arange(len(word_ids))
    contexts = word_ids
    width = 1
    occurrences = [np.empty((2, 0), np.int64)]
    while len(positions) > 1:
        order = np.argsort(contexts, kind="stable")
        positions = positions[order]
        is_repeat = np.diff(contexts[order]) == 0
        lags = np.diff(positions)
        is_candidate = is_repeat & (lags <= width) & (2 * lags > width)
        occurrences.append(np.stack([positions[1:][is_candidate], lags[is_candidate]]))

        has_duplicate = np.append(is_repeat, False) | np.append(False, is_repeat)
        context_ids = np.zeros(len(word_ids), np.int64)
        context_ids[positions[has_duplicate]] = np.cumsum(np.append(True, ~is_repeat))[
            has_duplicate
        ]
        positions = (
            np.flatnonzero((context_ids[:-width] > 0) & (context_ids[width:] > 0))
            + width
        )
        contexts = (
            context_ids[positions - width] * (len(word_ids) + 1)
            + context_ids[positions]
        )
        width *= 2
    positions, lags = np.concatenate(occurrences, axis=1)
    order = np.argsort(positions)
    return zip(memoryview(positions[order]), memoryview(lags[order]))


def scan_diagonals(
    occurrences: Iterable[tuple[int, int]], min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, length, period)` for each run as soon as its diagonal has ended.

    The only state is the match length of each lag that was active at the previous word.
    """
    active: dict[int, int] = {}
    prev_position = -1
    for position, matches in chain(groupby(occurrences, itemgetter(0)), [(None, ())]):
        continuing = active if position == prev_position + 1 else {}
        extended = {
            lag: continuing.pop(lag, _context_width(lag) - 1) + 1 for _, lag in matches
        }
        for lag, match_length in active.items():
            length = lag + match_length
            if length >= max(min_words, min_repeats * lag):
                yield prev_position + 1 - length, length, lag
        active, prev_position = extended, position


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return per-text offsets and the flattened words."""
    fields = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(fields.flatten(), "")
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        fields.offsets.to_numpy()
    ]
    return offsets, fields.flatten().filter(is_word)


def find_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> list[pa.Array]:
    """Return each text's periodic runs and the text with their repetitions removed."""
    offsets, words = _words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    # The same word gets a different id in each text, so runs never cross text boundaries.
    word_ids = text_indices * len(words) + words.dictionary_encode().indices.to_numpy()
    runs = sorted(
        scan_diagonals(find_previous_occurrences(word_ids), min_words, min_repeats)
    )
    starts, lengths, periods = np.array(runs, np.int64).reshape(-1, 3).T

    start_counts = np.bincount(starts + periods, minlength=len(words) + 1)
    end_counts = np.bincount(starts + lengths, minlength=len(words) + 1)
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_words = to_list_array(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    fields = [starts - offsets[text_indices[starts]], lengths, periods]
    return [
        to_list_array(
            np.searchsorted(starts, offsets),
            pa.StructArray.from_arrays(fields, _RUN_FIELDS),
        ),
        pc.binary_join(kept_words, pa.scalar(" ", words.type)),
    ]


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add each text's `runs` and its `collapsed` text, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span of at
    least `min_words` words and at least `min_repeats` times its smallest period. Runs may overlap
    or nest, and are listed as `(start, length, period)`, sorted by start and then period.
    `collapsed` drops the words after each run's first period and joins the rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. Rows are independent, so ids
    may be null or duplicated, and empty input returns no rows. A text of n words takes O(n log n)
    time in the worst case and about 150 bytes of task memory per word.
    """
    if min_repeats < 3:
        raise ValueError("a run must have at least three periods")
    return annotate(
        docs,
        _OUTPUT_SCHEMA,
        lambda: lambda texts: find_and_collapse_runs(texts, min_words, min_repeats),
    )
