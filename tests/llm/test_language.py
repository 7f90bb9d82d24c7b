import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from litcurate.llm import counting, language, queries
from litcurate.llm.documents import is_held_out, read_table
from litcurate.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import documents, edge_case_rows, read_sample_rows
from tests.support import assert_same_rows, physical_plan, rows

# Synthetic sentences in three writing systems.
TRAINING_SAMPLES = [
    (1, "The cat sat on the mat.", "en"),
    (2, "That hat, that cat!", "en"),
    (3, "Die Katze saß auf der Matte.", "de"),
    (4, "Кошка сидела на коврике", "ru"),
    (5, "猫がマットに座った", "ja"),
    (6, None, "fr"),
    (7, "sans langue", None),
]


def ngrams(text):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [
        padded[pos : pos + n] for n in range(1, 5) for pos in range(len(padded) - n + 1)
    ]


def brute_force(text):
    """Return the expected language and score using naive Bayes on unhashed n-grams."""
    joint_probs = {}
    for lang, n_docs in Counter(
        row[2] for row in TRAINING_SAMPLES if None not in row
    ).items():
        counts = Counter(
            gram
            for row in TRAINING_SAMPLES
            if row[2] == lang
            for gram in ngrams(row[1])
        )
        log_probs = (
            math.log(0.99 * counts[gram] / counts.total() + 0.01 / 2**18)
            for gram in ngrams(text)
        )
        joint_probs[lang] = n_docs / 5 * math.exp(sum(log_probs) / 4)
    best_lang = max(joint_probs, key=joint_probs.get)
    unknown_prob = 0.01 * 2 ** (-18 * len(ngrams(text)) / 4)
    return best_lang, pytest.approx(
        joint_probs[best_lang] / (sum(joint_probs.values()) + unknown_prob), abs=1e-4
    )


def test_predictions_match_unhashed_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(language, "_GATHERED_CELLS", 20)
    monkeypatch.setattr(counting, "_CELLS_PER_TASK", 1)
    texts = ["a", "Matte", "MAT", "at die", "кот 7", "マット", "e", "the 123 der"]
    model = fit_language_model(documents(spark, TRAINING_SAMPLES).coalesce(1))
    result_df = identify_languages(
        documents(spark, list(enumerate(texts))).coalesce(1), model
    )
    expected = [(n, *brute_force(text)) for n, text in enumerate(texts)]
    assert rows(result_df, "doc_id", "lang_pred", "score") == expected


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels = {doc_id: lang for doc_id, _, lang, *_ in read_sample_rows(sample_tables)}
    predictions = queries.predicted_languages(spark, sample_tables).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(is_correct) > len(labels) / 4 and sum(is_correct) > 0.98 * len(
        is_correct
    )

    masked_lang = F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    docs = read_table(spark, sample_tables, "documents").withColumn("lang", masked_lang)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.predicted_languages(spark, str(tmp_path)).collect(), predictions
    )


def test_language_ties_are_broken_alphabetically(spark):
    train_df = documents(
        spark, [(n, "the cat", lang) for n, lang in enumerate(["zz", "aa", "mm"])]
    )
    result_df = identify_languages(train_df, fit_language_model(train_df))
    assert set(rows(result_df, "lang_pred", F.round("score", 3))) == {("aa", 0.333)}


def test_long_text_is_not_truncated(spark):
    docs = documents(spark, [(1, "the cat " * 50_000 + "die Katze " * 90_000)])
    model = fit_language_model(documents(spark, TRAINING_SAMPLES))
    assert identify_languages(docs, model).first().lang_pred == "de"


def test_drops_ambiguous_and_unknown_language_texts(spark):
    docs = documents(
        spark, list(enumerate(["the cat", "e", "η γάτα κάθισε στο χαλί " * 99]))
    )
    filtered_df = drop_unidentified(
        docs, fit_language_model(documents(spark, TRAINING_SAMPLES))
    )
    assert rows(filtered_df, "text") == [("the cat",)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    expected = [
        (
            (doc_id, "en", 1.0)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text, *_ in edge_case_rows()
    ]
    result_df = identify_languages(odd_docs, model)
    assert_same_rows(
        rows(result_df, "doc_id", "lang_pred", F.round("score", 3)), expected
    )
    filtered_df = drop_unidentified(odd_docs, model)
    assert (
        filtered_df.dtypes == odd_docs.dtypes
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert rows(filtered_df, "doc_id") == rows(result_df.filter("score > 0"), "doc_id")
    assert identify_languages(no_docs, model).isEmpty()
    untrained_result_df = identify_languages(odd_docs, fit_language_model(no_docs))
    assert set(rows(untrained_result_df, "lang_pred", "score")) == {("und", 0.0)}


@pytest.mark.parametrize("lessons", [TRAINING_SAMPLES, []])
def test_save_and_load_preserves_predictions(spark, tmp_path, lessons):
    docs = documents(spark, TRAINING_SAMPLES)
    model = fit_language_model(documents(spark, lessons))
    model.save(spark, str(tmp_path))
    loaded_model = language.LanguageModel.load(spark, str(tmp_path))
    assert rows(identify_languages(docs, loaded_model)) == rows(
        identify_languages(docs, model)
    )


def test_rejects_too_many_languages_to_broadcast(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(documents(spark, [(n, "a", str(n)) for n in range(300)]))
