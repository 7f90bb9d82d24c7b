"""Discover the topics in a set of articles with latent Dirichlet allocation (LDA).

Training uses batch variational Bayes, so every pass reads every article regardless of corpus size.
Spark's online optimizer samples a random mini-batch per iteration and cannot guarantee that. Tokens
are hashed into a fixed number of buckets, which bounds the model size without dropping any token.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.operators import corpus
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import top_n_per_key
from litcurate.scratch import materialize, measure
from litcurate.sizing import repartition_if_single_split

log = logging.getLogger(__name__)

MAX_PASSES = 16
# Training has converged when a pass reassigns less than this fraction of tokens to another topic.
TOLERANCE = 0.01

_VOCAB_BUCKETS = 1 << 17
# Document frequency bounds (minimum count, maximum fraction) for tokens. Numbers are also excluded.
_MIN_ARTICLES = 3
_MAX_DOC_FREQUENCY = 0.25
_STEPS_PER_ARTICLE = 12
_CELLS_PER_BATCH = 1 << 14

Batches = Iterator[pa.RecordBatch]


class _BatchFit(NamedTuple):
    """Inference results for some `rows` of a batch: their hash buckets (`cells`), topic mixtures
    (`mixes`) and expected token counts per topic and bucket (`shares`)."""

    rows: np.ndarray
    cells: np.ndarray
    mixes: np.ndarray
    shares: np.ndarray


def _iter_padded_batches(
    bags: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield groups of rows of similar length, with their buckets and counts as padded matrices."""
    lengths = bags["cells"].value_lengths().to_numpy()
    buckets, counts = (bags[name].flatten().to_numpy() for name in ("cells", "counts"))
    starts = np.cumsum(lengths) - lengths
    length_bins = np.ceil(4 * np.log2(lengths))
    for bin_rows in (
        np.flatnonzero(length_bins == bin_id) for bin_id in np.unique(length_bins)
    ):
        columns = np.arange(lengths[bin_rows].max())
        batch_size = max(_CELLS_PER_BATCH // len(columns), 1)
        for rows in np.split(bin_rows, range(batch_size, len(bin_rows), batch_size)):
            is_token = columns < lengths[rows, None]
            indexes = starts[rows, None] + columns * is_token
            yield rows, buckets[indexes], counts[indexes] * is_token


def _infer_article_topics(
    bags: pa.RecordBatch, word_topic_weights: np.ndarray
) -> Iterator[_BatchFit]:
    """Run the E-step, alternately updating each article's topic assignments and topic mixture."""
    prior = np.float32(1 / word_topic_weights.shape[1])
    for rows, buckets, counts in _iter_padded_batches(bags):
        word_topic = word_topic_weights[buckets]
        counts = counts[:, None]
        topic_word = word_topic.swapaxes(1, 2).copy()
        doc_topic = np.ones((len(rows), 1, word_topic_weights.shape[1]), np.float32)
        for _ in range(_STEPS_PER_ARTICLE):
            mixtures = prior + doc_topic * (
                (counts / (doc_topic @ topic_word)) @ word_topic
            )
            doc_topic = _approx_exp_digamma(mixtures)
        expected_counts = (
            topic_word * doc_topic.swapaxes(1, 2) * (counts / (doc_topic @ topic_word))
        )
        yield _BatchFit(rows, buckets, mixtures[:, 0], expected_counts.swapaxes(0, 1))


def _approx_exp_digamma(counts: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(counts)): about count - 0.5 for large counts, near 0 for small."""
    return counts**3 / (counts * (counts + 0.5) + 0.25)


@contextmanager
def _map_with_broadcast_model(
    bags: DataFrame, counts: np.ndarray, work: Callable[..., Batches], schema: str
) -> Iterator[DataFrame]:
    """Map `work` over `bags` with a model built from `counts`, broadcast until the block exits."""
    prior = 1 / counts.shape[1]
    n_used_buckets = max(counts.any(axis=1).sum(), 1)
    weights = _approx_exp_digamma(counts + prior) / (
        counts.sum(axis=0) + prior * n_used_buckets
    )
    model = bags.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    yield bags.mapInArrow(lambda batches: work(batches, model.value), schema)
    model.destroy()


def _compute_expected_counts(batches: Batches, odds: np.ndarray) -> Batches:
    totals = np.zeros(odds.shape[::-1])
    for batch in batches:
        for fit in _infer_article_topics(batch, odds):
            for topic_totals, expected_counts in zip(totals, fit.shares):
                np.add.at(
                    topic_totals,
                    fit.cells.ravel(),
                    expected_counts.astype(float).ravel(),
                )
    buckets = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch(
        [buckets, *totals[:, buckets]], ["cell", *_topic_columns(odds.shape[1])]
    )


def _infer_topic_mixtures(batches: Batches, odds: np.ndarray) -> Batches:
    for batch in batches:
        mixtures = np.empty((len(batch), odds.shape[1]))
        for fit in _infer_article_topics(batch, odds):
            mixtures[fit.rows] = fit.mixes
        mixtures /= mixtures.sum(axis=1, keepdims=True)
        yield pa.record_batch({"pmid": batch["pmid"], "mix": list(mixtures)})


def _topic_columns(n_topics: int) -> list[str]:
    return [f"topic_{topic}" for topic in range(n_topics)]


def _has_converged(deltas: list[float], tolerance: float) -> bool:
    """Check that the fraction of tokens reassigned per pass is below `tolerance` and not rising.

    Topics start out similar and diverge slowly at first. The first pass is ignored because it only
    replaces the random initialization.
    """
    return len(deltas) > 2 and deltas[-1] < tolerance and deltas[-1] <= deltas[-2]


def _fit_topic_mixtures(
    postings: DataFrame, n_topics: int, seed: int, max_passes: int, tolerance: float
) -> DataFrame:
    """Fit the model and return the topic mixture (`mix`) of each article in `postings`."""
    bucket = F.pmod(F.xxhash64("token"), _VOCAB_BUCKETS).alias("cell")
    bucket_counts = postings.groupBy("pmid", bucket).agg(
        F.sum("occurrences").cast("float").alias("count")
    )
    bag = F.sort_array(F.collect_list(F.struct("cell", "count")))
    bags = bucket_counts.groupBy("pmid").agg(
        bag["cell"].alias("cells"), bag["count"].alias("counts")
    )
    bags = materialize(repartition_if_single_split(bags, "pmid"))
    topic_columns = _topic_columns(n_topics)

    counts = np.random.default_rng(seed).gamma(100, 0.01, (_VOCAB_BUCKETS, n_topics))
    schema = ", ".join(["cell long", *(f"{topic} double" for topic in topic_columns)])
    deltas: list[float] = []
    for _ in range(max_passes):
        with _map_with_broadcast_model(
            bags, counts, _compute_expected_counts, schema
        ) as partial_counts:
            buckets, *totals = map(
                np.array,
                partial_counts.groupBy("cell").sum(*topic_columns).toArrow().columns,
            )
        prev_counts = counts
        counts = np.zeros_like(counts)
        counts[buckets] = np.column_stack(totals)
        deltas.append(
            np.abs(counts - prev_counts).sum()
            / max(counts.sum() + prev_counts.sum(), 1)
        )
        if _has_converged(deltas, tolerance):
            break
    log.info("learned the topics in %d passes", len(deltas))
    with _map_with_broadcast_model(
        bags, counts, _infer_topic_mixtures, "pmid long, mix array<double>"
    ) as mixtures:
        return materialize(mixtures)


def _get_top_words(
    postings: DataFrame, mixtures: DataFrame, n_words: int
) -> dict[int, str]:
    """Return the words that contribute most to each topic's KL divergence from the corpus."""
    weighted_postings = lookup_join(postings, mixtures, ["pmid"]).select(
        "token", "occurrences", F.posexplode("mix").alias("topic", "weight")
    )
    counts = materialize(
        weighted_postings.groupBy("token", "topic").agg(
            F.sum(F.col("occurrences") * F.col("weight")).alias("within"),
            F.sum("occurrences").alias("overall"),
        )
    )
    topic_shares = counts.groupBy("topic").agg(
        (F.sum("within") / F.sum("overall")).alias("share")
    )
    divergence = F.col("within") * F.log(
        F.col("within") / F.col("overall") / F.col("share")
    )
    with_shares = lookup_join(counts, topic_shares, ["topic"])
    top_tokens = top_n_per_key(
        with_shares, ["topic"], [F.desc(divergence), "token"], n_words, "rank"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("rank", "token")))
    return dict(
        top_tokens.groupBy("topic")
        .agg(F.array_join(sorted_tokens["token"], " "))
        .collect()
    )


def discover_topics(
    articles: DataFrame,
    n_topics: int = 16,
    n_words: int = 10,
    seed: int = 0,
    max_passes: int = MAX_PASSES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row per tokenized article and topic, with the topic's `weight` and `top_words`.

    An article's weights sum to 1, and `is_dominant` marks the highest. An article with no tokens in
    the vocabulary gets a uniform mixture. Training stops after `max_passes` over all articles, or
    once the fraction of tokens that a pass reassigns to another topic is below `tolerance`.
    """
    articles, metrics = measure(articles, articles=F.count("*"))
    vocabulary = corpus.compute_document_frequencies(articles).filter(
        F.col("frequency").between(
            _MIN_ARTICLES, _MAX_DOC_FREQUENCY * metrics["articles"]
        )
        & F.col("token").rlike("[a-z]{2}")
    )
    postings = materialize(
        lookup_join(corpus.postings(articles), vocabulary, ["token"], "left_semi")
    )
    fitted_mixtures = _fit_topic_mixtures(
        postings, n_topics, seed, max_passes, tolerance
    )
    words_by_topic = _get_top_words(postings, fitted_mixtures, n_words)

    mixture = F.coalesce("mix", F.array_repeat(F.lit(1 / n_topics), n_topics)).alias(
        "mix"
    )
    mixtures = articles.join(fitted_mixtures, "pmid", "left").select("pmid", mixture)
    dominant_topic = F.array_position("mix", F.array_max("mix")) - 1
    top_words = F.lit([words_by_topic.get(topic, "") for topic in range(n_topics)])
    return mixtures.select(
        "*", F.posexplode_outer("mix").alias("topic", "weight")
    ).select(
        "pmid",
        "topic",
        "weight",
        (F.col("topic") == dominant_topic).alias("is_dominant"),
        top_words[F.col("topic")].alias("top_words"),
    )
