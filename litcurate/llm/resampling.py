"""Select documents that resemble a target by importance resampling (Xie et al., NeurIPS 2023).

The raw and target corpora are both represented by hashed word n-gram counts. A bucket's gain is the
log ratio of its target probability to its raw probability, and a text's weight is the mean gain of
its features. Adding Gumbel noise to the weights and taking the top k gives a weighted sample
without replacement. Logarithms are stored as fixed-point integers (thousandths), so results do not
depend on summation order.

N-gram strings are never materialised. Each text is normalised to single spaces and scanned once to
compute prefix CRCs, and an n-gram's CRC is derived from the prefix CRCs at its start and end.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.llm import prefix_crc
from litcurate.llm.batches import (
    annotate,
    get_byte_buffers,
    lengths_to_offsets,
    split_batches,
)
from litcurate.llm.counting import Occurrences, count_features
from litcurate.llm.documents import ensure_parallelism, valid_utf8_text
from litcurate.operators.ranking import add_global_row_number
from litcurate.scratch import measure

SAMPLE_PERCENT = 25
MIN_WORDS = 20
SEED = 7

_FIXED_POINT_SCALE = 1000
_SPACE = ord(" ")
# Word characters are ASCII letters (lowercased), digits and all non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else _SPACE
    for byte in range(256)
).lower()


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word offset and the bytes of all words, each preceded by one space."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    offsets, data = get_byte_buffers(pc.binary_join_element_wise(empty, texts, space))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = data != _SPACE
    precedes_word = np.append(~in_word[:-1] & in_word[1:], False)
    return (
        np.searchsorted(np.flatnonzero(precedes_word), offsets),
        data[in_word | precedes_word],
    )


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to `longest`, bucketed by CRC-32 modulo `buckets`."""

    longest: int = 2
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n starting at 1, yield the n-gram count per text and every n-gram's bucket."""
        word_offsets, data = _normalize_texts(texts)
        n_words = np.diff(word_offsets)
        ends = np.append(np.flatnonzero(data == _SPACE), len(data))
        # Words never contain a NUL byte, so it is safe to use as a delimiter.
        end_crcs = prefix_crc.running_crcs(
            data.tobytes().replace(b" ", b"\0 ").split(b"\0")[1:]
        )
        starts = ends + 1
        start_crcs = prefix_crc.extend_crcs(end_crcs, b" ")
        words_remaining = np.repeat(word_offsets[1:], n_words) - np.arange(
            word_offsets[-1]
        )
        for length in range(1, self.longest + 1):
            start_idx = np.flatnonzero(words_remaining >= length)
            end_idx = start_idx + length
            crcs = prefix_crc.between(
                start_crcs[start_idx],
                end_crcs[end_idx],
                ends[end_idx] - starts[start_idx],
            )
            yield np.maximum(n_words - length + 1, 0), crcs % self.buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios (`gains`). Model size is independent of corpus size."""

    features: HashedNgramFeatures
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's word count, feature count and mean feature gain, rounded down."""
        counts, total_gains = [], 0
        for count, buckets in self.features.of(texts):
            counts.append(count)
            total_gains = total_gains + np.diff(
                lengths_to_offsets(self.gains[buckets])[lengths_to_offsets(count)]
            )
        n_features = sum(counts)
        return list(
            map(
                pa.array,
                (counts[0], n_features, total_gains // np.maximum(n_features, 1)),
            )
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit an importance model by comparing the `text` feature distributions of both inputs.

    Counts use add-one smoothing, so either input may be empty. Duplicate rows are each counted, and
    null text has no features. Counts are pre-aggregated in each task before the shuffle.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Occurrences:
        for batch in split_batches(batches):
            for side in batch["side"].unique():
                texts = batch["text"].filter(pc.equal(batch["side"], side))
                yield from (
                    (side.as_py(), buckets, 1) for _, buckets in features.of(texts)
                )

    def label_texts(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.lit(side).alias("side"), valid_utf8_text().alias("text"))

    labeled_texts = ensure_parallelism(label_texts(docs, "raw")).union(
        label_texts(target, "target")
    )
    counts = count_features(labeled_texts, extract_features, features.buckets)
    raw_counts, target_counts = (
        counts.get(side, 0) + np.ones(features.buckets) for side in ("raw", "target")
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` columns. All are 0 for a text with no words.

    Each task needs about 40 bytes of memory per byte of its longest text.
    """
    return annotate(
        docs, "n_words long, n_features long, weight long", lambda: model.weigh
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived from the seed and `doc_id`, so task retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Sample by importance and return `(doc_id, n_features, weight, score, rank, kept)` per row.

    Among texts with at least `min_words` words, the top `percent` by score (count rounded down) are
    kept and ranked from 1. Ties are broken by smaller id, then by fewer features. Null text has no
    words. Rows with a null id have a null score and are not eligible. Duplicate rows are each
    eligible and get the same noise. Empty input returns no rows. Text is never shuffled: only the
    numeric columns are range-partitioned and sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    is_eligible = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    weighted = compute_importance_weights(
        docs.select(F.col("doc_id").cast("long"), "text"), model
    )
    scored, metrics = measure(
        weighted.drop("text").withColumn(
            "score", F.col("weight") + _gumbel_noise(seed)
        ),
        entrants=F.count_if(is_eligible),
    )
    sort_order = [F.desc("score"), "doc_id", "n_features"]
    ranked, _ = add_global_row_number(scored.filter(is_eligible), sort_order, "rank")
    rank = F.when(F.col("rank") <= metrics["entrants"] * percent // 100, F.col("rank"))
    return ranked.unionByName(
        scored.filter(~is_eligible), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_features",
        "weight",
        "score",
        rank.alias("rank"),
        rank.isNotNull().alias("kept"),
    )
