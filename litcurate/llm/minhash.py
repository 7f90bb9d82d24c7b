"""Word shingling and b-bit MinHash sketches (Li and König, WWW 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from litcurate.llm.batches import (
    to_list_array,
    with_small_arrow_batches,
    lengths_to_offsets,
    mix64,
    split_batches,
)
from litcurate.llm.expressions import bitwise_or_all

_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent. With the defaults, the probability that a pair shares
    no LSH band is about 1e-6 at the threshold and 2e-9 at a similarity of 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 256
    band_rows: int = 5
    bits: int = 2
    # False negative rate of the estimate filter for a pair exactly at the threshold.
    estimate_risk: float = 1e-7
    seed: int = 1

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "a signature must fill 64-bit words with fields of 1, 2, 4 or 8 bits"
            )

    def links(self, intersection_size: int, size: int, other_size: int) -> bool:
        """Return whether two sets meet the Jaccard threshold, given their sizes and overlap."""
        return (
            100 * intersection_size
            >= self.percent * (size + other_size - intersection_size)
            > 0
        )

    def _corrected(self, num_matches: Column | int) -> Column | float:
        """Convert a match count to a Jaccard estimate, correcting for low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (num_matches / self.permutations - collision_prob) / (1 - collision_prob)

    def _field_ends(self) -> int:
        return sum(1 << position for position in range(0, 64, self.bits))

    def estimate(self, signature: Column, other: Column) -> Column:
        """Estimate the Jaccard similarity of two packed signatures using only bit counts."""
        mismatch_counts = []
        for word in range(self.permutations * self.bits // 64):
            diff = signature[word].bitwiseXOR(other[word])
            if self.bits > 1:
                shifted_diffs = (
                    F.shiftrightunsigned(diff, shift) for shift in range(self.bits)
                )
                diff = bitwise_or_all(shifted_diffs).bitwiseAND(self._field_ends())
            mismatch_counts.append(F.bit_count(diff))
        return self._corrected(self.permutations - reduce(add, mismatch_counts))

    def estimates(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Compute `estimate` in NumPy for one signature against each row of `others`."""
        diff, width = others ^ signature, 1
        while width < self.bits:
            diff |= diff >> np.uint64(width)
            width *= 2
        diff &= np.uint64(self._field_ends())
        return self._corrected(self.permutations - np.bitwise_count(diff).sum(axis=1))

    def least_estimate(self) -> float:
        """Return the minimum estimate a pair needs to qualify for an exact comparison."""
        trials = self.permutations
        p = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(trials + 1)
        )
        min_matches = sum(tail <= self.estimate_risk for tail in accumulate(pmf))
        return self._corrected(min_matches - 0.5)


def shingle_set(text: str, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return a text's word shingles, splitting on ASCII whitespace and lowercasing only A-Z."""
    tokens = text.encode().lower().split()
    return set(
        zip(*(tokens[offset:] for offset in range(min(shingle_words, len(tokens)))))
    )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's `shingle_set`."""
    fields = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(fields.flatten(), "")
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        fields.offsets.to_numpy()
    ].tolist()
    encoded = fields.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]

    def hash_ngrams(length: int, hashes: np.ndarray) -> np.ndarray:
        count = max(len(hashes) - length + 1, 0)
        columns = (hashes[offset : offset + count] for offset in range(length))
        return mix64(
            reduce(lambda acc, word_hash: acc * _HASH_STEP + word_hash, columns)
        )

    shingles = hash_ngrams(shingle_words, word_hashes)
    for start, end in zip(offsets, offsets[1:]):
        if end - start < shingle_words:
            yield hash_ngrams(max(end - start, 1), word_hashes[start:end])
        else:
            sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a set's MinHash under each permutation (a multiplication of odd 32-bit integers)."""
    odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLES_PER_CHUNK):
        permuted = odd_hashes[start : start + _SHINGLES_PER_CHUNK, None] * multipliers
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    # The low bits of a product are poorly mixed, so XOR the high bits into them.
    return minhashes ^ (minhashes >> np.uint32(15))


def _pack_signatures(minhashes: np.ndarray, bits: int) -> np.ndarray:
    fields = (minhashes & np.uint64((1 << bits) - 1)).reshape(
        len(minhashes), -1, 64 // bits
    )
    return (fields << np.arange(0, 64, bits, dtype=np.uint64)).sum(axis=2)


def _band_keys(minhashes: np.ndarray, band_rows: int) -> np.ndarray:
    num_bands = minhashes.shape[1] // band_rows
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(band_rows):
        keys = mix64(keys + minhashes[:, row * num_bands : (row + 1) * num_bands])
    return keys


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )


def sketch(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's `n_shingles`, shingle set `digest`, packed `signature` and LSH `bands`."""
    rng = np.random.default_rng(config.seed)
    multipliers = rng.integers(1 << 32, size=config.permutations, dtype=np.uint32) | 1

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = list(shingle_hashes(batch["text"], config.shingle_words))
            minhashes = np.array(
                [
                    _compute_minhashes(shingles, multipliers)
                    for shingles in shingle_sets
                ],
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxh3_128_digest, shingle_sets)),
                    "signature": _matrix_to_list_array(
                        _pack_signatures(minhashes, config.bits)
                    ),
                    "bands": _matrix_to_list_array(
                        _band_keys(minhashes, config.band_rows)
                    ),
                }
            )

    return with_small_arrow_batches(texts).mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>",
    )
