"""Toxicity scoring with a factorization machine over hashed terms.

A term is a lowercased word or a word prefix, which acts as a stem and generalizes to inflected
forms. In addition to per-term weights, the model learns pairwise interactions, such as a word that
is only a slur when it occurs with the name of a group.

Every term contributes, but the model size is capped at about 9 MB. The most informative and
frequent terms get dedicated weights and factors, and the rest share hash buckets. If all terms
shared buckets, a long text would hit an insult's bucket through a hash collision.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.llm.batches import (
    SubstringHasher,
    annotate,
    to_list_array,
    with_small_arrow_batches,
    lengths_to_offsets,
    split_batches,
)
from litcurate.llm.documents import ensure_parallelism, valid_utf8_text
from litcurate.llm.factorization import (
    Examples,
    FactorizationMachine,
    fit_factorization_machine,
)
from litcurate.llm.letters import SPACE, LetterNormalizer
from litcurate.operators.joins import lookup_join, prefilter
from litcurate.scratch import discarding_scratch, materialize, measure
from litcurate.sinks.tables import load_table, save_table

THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6)
# Training sample limits: the number of distinct labelled texts and their approximate total size.
MAX_EXAMPLES = 50_000
MAX_EXAMPLE_BYTES = 128 << 20
OWN_CELLS = 1 << 18
SHARED_BUCKETS = 1 << 16

_HASH_BITS = 44
_EXAMPLES_PER_FETCH = 8192


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of term hashes.

    The hashes in `terms` map to the first features; the shared hash buckets follow.
    """

    terms: np.ndarray
    machine: FactorizationMachine

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table, overwriting any existing model at `path`."""
        parameters = self.machine.parameters
        rows = to_list_array(
            parameters.shape[1] * np.arange(len(parameters) + 1), parameters.ravel()
        )
        columns = {
            "terms": to_list_array(lengths_to_offsets([len(self.terms)]), self.terms),
            "bias": [self.machine.bias],
            "parameters": to_list_array(lengths_to_offsets([len(rows)]), rows),
        }
        save_table(spark.createDataFrame(pa.table(columns)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model most recently saved at `path`."""
        terms, bias, parameters = load_table(spark, path).first()
        machine = FactorizationMachine(bias, np.array(parameters, np.float32))
        return cls(np.array(terms, np.int64), machine)


def _distinct_pairs(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_idx << _HASH_BITS | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> _HASH_BITS, pairs & ((1 << _HASH_BITS) - 1)


class TermExtractor:
    """Extracts hashed terms from a batch of texts as `(text index, term)` pairs."""

    def __init__(self, vocabulary: np.ndarray | None = None) -> None:
        self._letters = LetterNormalizer()
        self._hasher = SubstringHasher()
        self._own = None if vocabulary is None else pd.Index(vocabulary)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct terms as hashes, or as feature ids if a vocabulary is set."""
        offsets, codes = self._letters.read(texts)
        spaces = np.flatnonzero(codes == SPACE)
        is_word = np.diff(spaces) > 1
        # Include the trailing space to distinguish a whole word from the stem of a longer one.
        starts = spaces[:-1][is_word] + 1
        ends = spaces[1:][is_word] + 1
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        spans = [(text_idx, starts, ends)]
        for length in STEM_LENGTHS:
            has_stem = ends - starts > length
            spans.append(
                (text_idx[has_stem], starts[has_stem], starts[has_stem] + length)
            )
        text_idx, starts, ends = map(np.concatenate, zip(*spans))
        hashes = self._hasher.between(self._hasher.prefix_sums(codes), starts - 1, ends)
        values = (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        if self._own is not None:
            vocab_idx = self._own.get_indexer(values)
            values = np.where(
                vocab_idx >= 0, vocab_idx, len(self._own) + values % SHARED_BUCKETS
            )
        return _distinct_pairs(text_idx, values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extractor = TermExtractor()
    for batch in split_batches(batches):
        text_idx, hashes = extractor.read(batch["text"])
        term_idx, terms = pd.factorize(hashes)
        flag_counts = {
            flag: np.bincount(
                term_idx[batch[flag].to_numpy()[text_idx] == 1], minlength=len(terms)
            )
            for flag in ("toxic", "drawn")
        }
        yield pa.record_batch(
            {"term": terms, "texts": np.bincount(term_idx), **flag_counts}
        )


def _log_likelihood(toxic: Column, texts: Column) -> Column:
    """Return the Bernoulli log-likelihood of `toxic` positives in `texts` at the observed rate."""
    return sum(
        F.when(n > 0, n * F.log(n / texts)).otherwise(0) for n in (toxic, texts - toxic)
    )


def deduplicate_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one `(text, toxic)` row per distinct labelled text."""
    doc_labels = labels.where(F.col("toxic").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long")
    )
    doc_labels = doc_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    candidates = prefilter(
        docs.select(F.col("doc_id").cast("long"), "text"), doc_labels, "doc_id"
    )
    labelled = lookup_join(
        candidates.withColumn("text", valid_utf8_text()), doc_labels, ["doc_id"]
    )
    return labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _select_top_terms(
    labelled: DataFrame, texts: int, toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the terms of the sampled texts that get dedicated features, with their evidence.

    A term's evidence is the log-likelihood gain from splitting all labelled texts on its presence.
    The best of n terms gains about log n by chance. Evidence is capped there so that the words of
    a text with many edited copies neither displace other terms nor escape regularization.
    """
    term_counts = (
        with_small_arrow_batches(
            ensure_parallelism(labelled.select("text", "toxic", "drawn"))
        )
        .mapInArrow(_count_terms, "term long, texts long, toxic long, drawn long")
        .groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in ("texts", "toxic", "drawn")))
    )
    with_term = _log_likelihood(F.col("toxic"), F.col("texts"))
    without_term = _log_likelihood(toxic - F.col("toxic"), texts - F.col("texts"))
    evidence = with_term + without_term - _log_likelihood(F.lit(toxic), F.lit(texts))
    terms, stats = measure(
        term_counts.where("drawn > 0").withColumn("evidence", evidence),
        terms=F.count("*"),
    )
    terms = terms.withColumn(
        "evidence", F.least("evidence", F.log1p(F.lit(stats["terms"])))
    )
    top_terms = terms.orderBy(
        (F.col("evidence") + F.log("drawn")).desc(), "term"
    ).limit(OWN_CELLS)
    return tuple(
        map(
            np.array,
            top_terms.select("term", "evidence").toArrow().sort_by("term").columns,
        )
    )


def _select_sample_keys(
    labelled: DataFrame, max_examples: int, max_bytes: int
) -> np.ndarray:
    """Return the smallest sample keys, sorted, until `max_examples` or `max_bytes` is reached."""
    candidates = (
        labelled.select("draw", "bytes").orderBy("draw").limit(max_examples).toArrow()
    )
    sample_keys, sizes = map(np.array, candidates.columns)
    return sample_keys[lengths_to_offsets(sizes)[:-1] < max_bytes]


def _load_sampled_examples(
    labelled: DataFrame, sample_keys: np.ndarray, terms: np.ndarray
) -> Examples:
    """Collect the sampled texts as training examples, in the order of the sorted `sample_keys`."""

    def make_featurizer():
        extractor = TermExtractor(terms)

        def featurize(batch: pa.Array) -> list[pa.Array]:
            text_idx, feature_ids = extractor.read(batch)
            offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
            return [to_list_array(offsets, feature_ids.astype(np.int32))]

        return featurize

    sample = annotate(
        labelled.where("drawn = 1"), "features array<int>", make_featurizer
    )
    sample = materialize(sample.select("draw", "toxic", "features"))
    examples, labels = [], []
    for start in range(0, len(sample_keys), _EXAMPLES_PER_FETCH):
        bounds = sample_keys[start : start + _EXAMPLES_PER_FETCH][[0, -1]].tolist()
        fetched = sample.where(F.col("draw").between(*bounds)).toArrow().sort_by("draw")
        examples += [features.values.to_numpy() for features in fetched["features"]]
        labels += fetched["toxic"].to_pylist()
    return Examples(examples, np.array(labels))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    rank: int = 4,
    weight_penalty: float = 6.0,
    factor_penalty: float = 10.0,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on the `docs` whose `toxic` value in `labels` is 0 or 1, ignoring the rest.

    Texts are deduplicated, and a text with conflicting labels counts as toxic. The model is fitted
    on the driver using a hash-based sample limited by `max_examples` and `max_bytes`, which
    together bound memory usage. Terms with more evidence across all labelled texts are regularized
    less, so the model does not overfit to incidental words in a few toxic texts. With no labels,
    for example on empty input, the model scores every text 0.5.
    """
    with discarding_scratch(docs.sparkSession):
        sampling_columns = {"draw": F.xxhash64("text"), "bytes": F.octet_length("text")}
        labelled, totals = measure(
            deduplicate_labelled_texts(docs, labels).withColumns(sampling_columns),
            texts=F.count("*"),
            toxic=F.zeroifnull(F.sum("toxic")),
        )
        sample_keys = _select_sample_keys(labelled, max_examples, max_bytes)
        is_sampled = F.col("draw") <= int(max(sample_keys, default=0))
        labelled = labelled.withColumn("drawn", is_sampled.cast("int"))
        terms, evidence = _select_top_terms(labelled, **totals)
        examples = _load_sampled_examples(labelled, sample_keys, terms)

    # Per-feature value in [0, 1]; higher means its evidence is more likely due to chance.
    uncertainty = 1 / (1 + np.append(evidence, np.zeros(SHARED_BUCKETS))) ** 2
    frequencies = np.zeros(len(uncertainty))
    for features in examples.features:
        frequencies[features] += 1
    # Factors of 1/n on a text's n terms would memorize it for 1/n of the penalty. To prevent this,
    # scale a term's penalty by up to n, based on its rarity and its uncertainty above the minimum.
    terms_per_text = frequencies.sum() / max(len(sample_keys), 1)
    extra_penalty = (
        terms_per_text * (uncertainty - uncertainty.min()) / np.maximum(frequencies, 1)
    )
    penalties = [
        weight_penalty * uncertainty,
        *[factor_penalty * (1 + extra_penalty)] * rank,
    ]
    return ToxicityModel(
        terms, fit_factorization_machine(examples, np.array(penalties, np.float32))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that each row's full text is toxic.

    The score depends only on the text. Null and empty texts are scored as texts with no terms. No
    shuffle is needed, and a task's memory usage scales with its longest text.
    """
    terms, machine = model.terms, model.machine

    def make_scorer():
        extractor = TermExtractor(terms)
        return lambda texts: [
            pa.array(machine.predict(*extractor.read(texts), len(texts)))
        ]

    return annotate(docs, "score double", make_scorer)
