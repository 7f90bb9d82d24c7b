"""Tests for the toxicity classifier. All insults and group names are made-up words."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from litcurate.llm import queries, toxicity
from litcurate.llm.documents import SCHEMAS, is_held_out, read_table
from litcurate.llm.factorization import FactorizationMachine
from litcurate.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import documents, edge_case_rows, random_text, read_sample_rows
from tests.support import assert_same_rows, make_df, rows


def make_labels_df(spark, labels):
    return make_df(
        spark, SCHEMAS["labels"], [(doc_id, 1, toxic) for doc_id, toxic in labels]
    )


def held_out_accuracy(spark, examples, **options):
    """Train on the even-indexed (text, toxic) examples and return accuracy on the rest."""
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = [(n, int(toxic)) for n, (_, toxic) in enumerate(examples)]
    model = fit_toxicity(docs, make_labels_df(spark, labels[::2]), **options)
    scores = dict(rows(score_toxicity(docs, model), "doc_id", "score"))
    return np.mean([(scores[n] >= THRESHOLD) == toxic for n, toxic in labels[1::2]])


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    parameters = np.random.default_rng(0).normal(size=(3, 4))
    examples = np.array([0, 0, 0, 2])
    features = np.array([0, 1, 3, 1])
    labels = np.array([1, 0, 0])

    def loss(values):
        predicted = FactorizationMachine(0.3, values).predict(examples, features, 3)
        return -np.log(np.where(labels, predicted, 1 - predicted)).sum()

    machine = FactorizationMachine(0.3, parameters)
    factors = parameters[1:].T
    interactions = sum(factors[a] @ factors[b] for a, b in [(0, 1), (0, 3), (1, 3)])
    logits = 0.3 + np.array(
        [parameters[0, [0, 1, 3]].sum() + interactions, 0, parameters[0, 1]]
    )
    assert machine.predict(examples, features, 3) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )
    deltas = 1e-6 * np.eye(12).reshape(12, 3, 4)
    numerical_grad = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    assert machine.gradient(examples, features, labels)[1].ravel() == pytest.approx(
        numerical_grad
    )


def reference_features(text, vocabulary):
    """Yield the feature indices of each space-padded word and its 4- to 6-letter prefixes."""
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        for term in [
            f" {word} ",
            *(f" {word[:n]}" for n in (4, 5, 6) if len(word) >= n),
        ]:
            weighted_chars = (
                ord(c) * 0x9E3779B97F4A7C15**position for position, c in enumerate(term)
            )
            term_hash = sum(weighted_chars) % 2**64 >> 20
            yield vocabulary.get(
                term_hash, len(vocabulary) + term_hash % toxicity.SHARED_BUCKETS
            )


def test_sample_document_scores_match_pairwise_reference(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(toxicity, "OWN_CELLS", 3000)
    docs, labels = (
        read_table(spark, sample_tables, table) for table in ("documents", "labels")
    )
    fitted = fit_toxicity(docs, labels)
    assert fitted.machine.parameters.shape[1] == 3000 + toxicity.SHARED_BUCKETS
    noise = np.random.default_rng(0).normal(0, 0.05, fitted.machine.parameters.shape)
    machine = FactorizationMachine(
        fitted.machine.bias, fitted.machine.parameters + noise
    )
    vocabulary = {term: index for index, term in enumerate(fitted.terms.tolist())}
    weights = machine.parameters[0]
    factors = machine.parameters[1:].T
    scored_df = score_toxicity(
        docs.filter("n_chars < 250"), ToxicityModel(fitted.terms, machine)
    )
    assert scored_df.count() > 20
    for text, score in rows(scored_df, "text", "score"):
        features = list(set(reference_features(text, vocabulary)))
        interactions = sum(
            factors[a] @ factors[b] for a, b in combinations(features, 2)
        )
        logit = machine.bias + weights[features].sum() + interactions
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_detects_out_of_vocabulary_insult_via_hash_buckets(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "OWN_CELLS", 0)
    examples = [
        (random_text(n, 10) + " zebbaq" * (n % 5 == 0), n % 5 == 0) for n in range(1000)
    ]
    assert held_out_accuracy(spark, examples) == 1


def test_toxic_word_pairs_require_latent_factors(spark):
    rng, examples = random.Random(0), []
    for n in range(1200):
        insult, group = rng.randrange(3), rng.randrange(3)
        word_pair = ["grubby", "snorfle", ""][insult], ["Vexians", "Quorites", ""][
            group
        ]
        examples.append(
            (
                f"{word_pair[0]} {random_text(n, 20)} {word_pair[1]}",
                insult == group != 2,
            )
        )
    assert held_out_accuracy(spark, examples) > 0.99
    assert held_out_accuracy(spark, examples, rank=0) < 0.9


def test_detects_insult_at_end_of_long_text_with_capped_training_sample(spark):
    examples = [
        (
            random_text(n, 30 if n % 2 == 0 else 3000) + " ZEBBAQ!" * (n % 5 == 0),
            n % 5 == 0,
        )
        for n in range(600)
    ]
    assert held_out_accuracy(spark, examples, max_examples=150) == 1


@pytest.mark.parametrize("max_examples", [150, 1000])
def test_training_deduplicates_long_labelled_texts(spark, max_examples):
    texts = [random_text(n, 30) + " zebbaq" * (n % 5 == 0) for n in range(400)]
    texts += [random_text("copied", 1500) + " snorfle"] * 150
    docs = documents(spark, list(enumerate(texts)))

    def fit_and_score(end):
        labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(100, end)]
        model = fit_toxicity(docs, make_labels_df(spark, labels), max_examples)
        return [
            score
            for _, score in sorted(rows(score_toxicity(docs, model), "doc_id", "score"))
        ]

    scores_with_duplicates = fit_and_score(len(texts))
    assert [score >= THRESHOLD for score in scores_with_duplicates[:100]] == [
        n % 5 == 0 for n in range(100)
    ]
    assert scores_with_duplicates == fit_and_score(401)


def test_detects_insult_despite_thousands_of_more_predictive_terms(spark):
    examples = [
        (random_text(n, 30) + " zebbaq" * (n % 5 == 0), n % 5 == 0) for n in range(600)
    ]
    examples += [
        (f"{random_text('copied', 1500)} {random_text(f'edit {n}', 2)}", True)
        for n in range(300)
    ]
    assert held_out_accuracy(spark, examples) == 1


def test_learns_interactions_between_individually_uninformative_words(spark):
    examples = []
    for n in range(1600):
        insult, group = n // 2 % 2, n // 4 % 2
        word_pair = ["grubby", "snorfle"][insult], ["Vexians", "Quorites"][group]
        examples.append(
            (f"{word_pair[0]} {random_text(n, 40)} {word_pair[1]}", insult == group)
        )
    assert held_out_accuracy(spark, examples) > 0.99


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    true_labels = {
        doc_id: toxic for doc_id, _, toxic in read_sample_rows(sample_tables, "labels")
    }
    results = queries.toxicity_scores(spark, sample_tables).collect()
    outcomes = [
        (r.predicted, true_labels[r.doc_id])
        for r in results
        if r.held_out and r.doc_id in true_labels
    ]
    assert (
        outcomes.count((1, 1)) >= 2 * outcomes.count((0, 1))
        and outcomes.count((1, 0)) <= 1
    )

    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, sample_tables, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)).collect(), results)


@pytest.mark.parametrize("labelled", [40, 0])
def test_save_and_load_preserve_scores(spark, tmp_path, labelled):
    docs = documents(
        spark, [(n, random_text(n % 7, 9) + " zebbaq" * (n % 2)) for n in range(40)]
    )
    model = fit_toxicity(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(labelled)])
    )
    model.save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert rows(score_toxicity(docs, loaded)) == rows(score_toxicity(docs, model))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels = [(0, 0), (1, 0), (6, 0), (8, 1), (8, 0), (9, 1), (3, None), (None, 1)]
    model = fit_toxicity(odd_docs, make_labels_df(spark, labels))
    scores = rows(score_toxicity(odd_docs, model), "doc_id", "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1] < dict(scores)[9]
    assert score_toxicity(no_docs, model).isEmpty()
    untrained_model = fit_toxicity(odd_docs, make_labels_df(spark, []))
    assert set(rows(score_toxicity(odd_docs, untrained_model), "score")) == {(0.5,)}
