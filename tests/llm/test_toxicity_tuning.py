import random

from litcurate.llm.toxicity_tuning import evaluate_penalties
from tests.llm.corpora import documents, random_text
from tests.support import make_df


def labelled(spark, texts_and_labels):
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(texts_and_labels)])
    labels = [(n, label) for n, (_, label) in enumerate(texts_and_labels)]
    return docs, make_df(spark, "doc_id long, toxic int", labels)


def test_excessive_regularization_ranks_last(spark):
    # The insult is made up for the test.
    examples = [
        (random_text(n, 20) + " grobnik" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(400)
    ]
    examples += [(None, 0), ("", 1), ("no label", None)]
    best, worst = evaluate_penalties(
        *labelled(spark, examples), [(1e9, 1e9), (6.0, 10.0)]
    )
    assert (best.weight_penalty, best.factor_penalty) == (6.0, 10.0)
    assert (
        best.precision == 1 and best.recall > 0.9 and best.log_loss < worst.log_loss / 2
    )
    assert worst.precision is None and worst.recall == 0


def test_duplicate_texts_do_not_leak_into_validation(spark):
    rng = random.Random(0)
    examples = [(random_text(n, 20), rng.randrange(2)) for n in range(200)] * 10
    (trial,) = evaluate_penalties(*labelled(spark, examples), [(0.01, 10.0)])
    assert trial.log_loss > 0.6


def test_empty_input_returns_no_trials(spark):
    assert evaluate_penalties(*labelled(spark, [])) == []
