"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.llm.batches import annotate, split_batches
from litcurate.llm.counting import Occurrences, count_features
from litcurate.llm.documents import ensure_parallelism, valid_utf8_text
from litcurate.llm.letters import LetterNormalizer
from litcurate.sinks.tables import load_table, save_table

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 18
# Caps the broadcast size, as each language adds one megabyte of log-probabilities.
MAX_LANGUAGES = 256
MIN_SCORE = 0.65
# The prior odds that a text is in none of the model's languages.
UNKNOWN_LANGUAGE_ODDS = 0.01

_NUM_BUCKETS = 1 << BUCKET_BITS
# Sentinel bucket for n-grams that extend past the end of their text. It does not affect scores.
_OUT_OF_BOUNDS_BUCKET = _NUM_BUCKETS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 18
_GATHERED_CELLS = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their log-priors and a bucket-by-language matrix of log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one row per language, overwriting any existing model at `path`."""
        columns = {
            "language": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "buckets": pa.array(
                list(self.log_probabilities.T.copy()), pa.list_(pa.float32())
            ),
        }
        save_table(spark.createDataFrame(pa.table(columns)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model most recently saved at `path`."""
        table = load_table(spark, path).toArrow().sort_by("language")
        by_language = (
            pc.list_flatten(table["buckets"]).to_numpy().reshape(-1, _NUM_BUCKETS + 1)
        )
        languages = tuple(table["language"].to_pylist())
        return cls(languages, table["log_prior"].to_numpy(), by_language.T.copy())


def _ngram_buckets(
    offsets: np.ndarray, code_points: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash bucket of the n-gram starting at every position."""
    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(MAX_ORDER):
        shifted = code_points[shift:]
        hashes ^= hashes >> np.uint32(15)
        hashes[: len(shifted)] += shifted
        hashes *= _HASH_MULTIPLIER
        buckets = (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)
        for distance_from_end in range(1, shift + 1):
            buckets[np.maximum(offsets[1:] - distance_from_end, offsets[:-1])] = (
                _OUT_OF_BOUNDS_BUCKET
            )
        yield buckets


def _ngrams_by_language(batches: Iterator[pa.RecordBatch]) -> Occurrences:
    normalizer = LetterNormalizer()
    for batch in batches:
        for language in batch["lang"].unique():
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in split_batches([language_batch], limit=_SLICE_BYTES):
                for buckets in _ngram_buckets(*normalizer.read(chunk["text"])):
                    yield language.as_py(), buckets, 1


def fit_language_model(
    labeled_docs: DataFrame, smoothing: float = 0.01
) -> LanguageModel:
    """Fit the model on full-text n-gram counts per `lang`, skipping rows with a null text or `lang`.

    Each language spreads a `smoothing` fraction of its probability mass uniformly over all buckets,
    so an unseen n-gram favors neither low-resource nor high-resource languages. If there are no
    valid rows, the model has no languages.
    """
    valid_docs = (
        labeled_docs.select("lang", "text")
        .dropna()
        .withColumn("text", valid_utf8_text())
    )
    docs_per_language = dict(
        valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(docs_per_language) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    languages = tuple(sorted(docs_per_language))
    counts = count_features(
        ensure_parallelism(valid_docs), _ngrams_by_language, _NUM_BUCKETS + 1
    )
    log_probabilities = np.zeros((_NUM_BUCKETS + 1, len(languages)), np.float32)
    for column, language in enumerate(languages):
        frequencies = (
            counts[language][:_NUM_BUCKETS] / counts[language][:_NUM_BUCKETS].sum()
        )
        smoothed = (1 - smoothing) * frequencies + smoothing / _NUM_BUCKETS
        log_probabilities[:_NUM_BUCKETS, column] = np.log(smoothed)
    doc_counts = np.array(
        [docs_per_language[language] for language in languages], float
    )
    return LanguageModel(
        languages, np.log(doc_counts / max(doc_counts.sum(), 1)), log_probabilities
    )


def _log_likelihoods(
    matrix: np.ndarray, offsets: np.ndarray, code_points: np.ndarray
) -> np.ndarray:
    """Multiply the texts' sparse n-gram counts by `matrix`, in chunks to bound memory use."""
    totals = np.zeros((len(offsets) - 1, matrix.shape[1]))
    chunk_size = _GATHERED_CELLS // matrix.shape[1]
    for buckets in _ngram_buckets(offsets, code_points):
        for start in range(0, len(code_points), chunk_size):
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets[:-1], start + chunk_size)
            rows = matrix.take(buckets[start : start + chunk_size], axis=0)
            totals[first:last] += np.add.reduceat(
                rows, np.maximum(offsets[first:last] - start, 0)
            )
    return totals


def _unknown_language_evidence(lengths: np.ndarray) -> np.ndarray:
    """Return the joint log-probability for an unknown language, modeled as uniform over buckets."""
    ngram_counts = sum(np.maximum(lengths - shift, 0) for shift in range(MAX_ORDER))
    return (
        np.log(UNKNOWN_LANGUAGE_ODDS) - ngram_counts * np.log(_NUM_BUCKETS) / MAX_ORDER
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score` to each row, based only on its text.

    Null texts, texts without letters and models without languages yield `und` with a score of 0.
    A text in a script the model has not seen is still assigned a language, with a score near 0.
    Ties are broken by language name. No shuffle is needed.
    Empty input returns no rows. Texts are loaded whole, so task memory scales with the longest.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def make_predictor():
        normalizer = LetterNormalizer()

        def predict(texts: pa.Array) -> list[pa.Array]:
            label_indices = np.full(len(texts), len(log_priors))
            scores = np.zeros(len(texts))
            if len(log_priors):
                offsets, code_points = normalizer.read(texts)
                # Each position is counted once per n-gram order, so divide to avoid overcounting.
                log_joint = (
                    _log_likelihoods(broadcast_matrix.value, offsets, code_points)
                    / MAX_ORDER
                    + log_priors
                )
                with_unknown = np.column_stack(
                    [log_joint, _unknown_language_evidence(np.diff(offsets))]
                )
                posterior = np.exp(
                    log_joint.max(axis=1) - np.logaddexp.reduce(with_unknown, axis=1)
                )
                has_letters = np.diff(offsets) > 1
                label_indices = np.where(
                    has_letters, log_joint.argmax(axis=1), label_indices
                )
                scores = np.where(has_letters, posterior, scores)
            return [labels.take(label_indices), pa.array(scores)]

        return predict

    return annotate(
        docs, "lang_pred string, score double", make_predictor, _SLICE_BYTES
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` whose language is identified with at least `min_score`, unchanged."""
    scored = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored.filter(is_identified).select("row.*")
