"""Evaluate the machine learning jobs on held-out data and synthetic data with known answers."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from litcurate.learning import expansions, missed_hits, relevance, topics
from litcurate.operators.corpus import tokenize_articles
from litcurate.queries import learning, search_sql
from litcurate.queries.search import tokenized_articles
from litcurate.scratch import materialize
from litcurate.sinks.tables import load_table
from litcurate.sources.tables import read_parquet
from tests import brute_force
from tests.support import (
    make_df,
    rows,
    shuffled_rows,
    sql_rows,
    read_table_rows,
    write_table,
)


def make_tokenized_articles(spark, folder, texts):
    records = [(pmid, 1, None, False, None, text) for pmid, text in enumerate(texts)]
    return tokenize_articles(
        read_parquet(spark, "abstracts", write_table(folder, "abstracts", records))
    )


@pytest.fixture(scope="module")
def screening(spark, sample_tables, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("relevance"))
    scores = relevance.screen_articles(
        spark, f"{sample_tables}/abstracts.parquet", output
    )
    return output, scores.collect()


def test_held_out_roc_auc_is_high_and_matches_reported_value(spark, screening):
    output, scores = screening
    held_out = [row for row in scores if row.split == relevance.TEST]
    pairs = itertools.product(
        *([r.score for r in held_out if r.on_topic is label] for label in (True, False))
    )
    pair_counts = Counter(
        (positive > negative) + (positive >= negative) for positive, negative in pairs
    )
    auc = (pair_counts[2] + pair_counts[1] / 2) / pair_counts.total()
    assert auc > 0.9
    assert load_table(spark, f"{output}/quality").first().roc_auc == pytest.approx(
        auc, abs=0.002
    )


def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_tables, screening, tmp_path
):
    flipped = [
        row._replace(on_topic=not row.on_topic) if row.pmid % 5 == 0 else row
        for row in read_table_rows(sample_tables, "abstracts")
    ]
    feed_path = write_table(tmp_path, "abstracts", flipped)
    scores = dict(
        rows(
            relevance.screen_articles(spark, feed_path, str(tmp_path)), "pmid", "score"
        )
    )
    assert scores == pytest.approx({row.pmid: row.score for row in screening[1]})


def test_saved_model_scores_new_abstracts(spark, sample_tables, screening, tmp_path):
    output, scores = screening
    renumbered = [
        row._replace(pmid=-row.pmid)
        for row in read_table_rows(sample_tables, "abstracts")
    ]
    feed_path = write_table(tmp_path, "abstracts", renumbered)
    new_scores = relevance.score_articles(
        spark, feed_path, f"{output}/model", str(tmp_path)
    )
    assert dict(rows(new_scores, "pmid", "score")) == {
        -row.pmid: row.score for row in scores
    }


def test_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)
    topic_names = ["heart", "liver", "brain", "blood", "nerve"]
    texts = [
        "the of "
        + " ".join(f"{topic_names[n % 5]}{rng.randrange(15)}" for _ in range(20))
        for n in range(500)
    ]
    articles = make_tokenized_articles(spark, tmp_path, [*texts, ""])
    topic_weights = topics.discover_topics(articles, n_topics=10).collect()
    totals = defaultdict(float)
    for row in topic_weights:
        totals[row.pmid] += row.weight
    assert totals == pytest.approx(dict.fromkeys(range(501), 1.0))
    matches = [
        topic_names[row.pmid % 5] in row.top_words
        for row in topic_weights
        if row.is_dominant
    ]
    assert len(matches) == 501 and sum(matches) > 475


def test_training_stops_when_topics_converge(spark, tmp_path, caplog):
    rng = random.Random(0)
    texts = [
        " ".join(f"on{n % 5}x{rng.randrange(15)}" for _ in range(20))
        for n in range(500)
    ]
    articles = make_tokenized_articles(spark, tmp_path, texts)
    with caplog.at_level("INFO", topics.log.name):
        topics_df = topics.discover_topics(articles, n_topics=10, max_passes=100)
    (passes,) = next(
        record.args for record in caplog.records if record.name == topics.log.name
    )
    dominant = rows(topics_df.filter("is_dominant"), "pmid", "top_words")
    assert (
        2 < passes < 40
        and sum(f"on{pmid % 5}x" in top_words for pmid, top_words in dominant) > 475
    )


def test_initial_plateau_is_not_treated_as_convergence():
    assert not topics._has_converged([0.9, 0.002], 0.01)
    assert not topics._has_converged([0.9, 0.002, 0.004], 0.01)
    assert topics._has_converged([0.9, 0.002, 0.2, 0.004], 0.01)


def test_finds_topic_of_rarest_words_in_large_corpus(spark, tmp_path):
    rng = random.Random(0)
    vocab_sizes = {"heart": 3500, "liver": 3500, "brain": 3500, "rare": 1200}
    labels = [
        "rare" if n % 20 == 0 else list(vocab_sizes)[n % 3] for n in range(12_600)
    ]
    texts = [
        " ".join(f"{label}{rng.randrange(vocab_sizes[label])}" for _ in range(30))
        for label in labels
    ]
    topics_df = topics.discover_topics(
        make_tokenized_articles(spark, tmp_path, texts), n_topics=8
    )
    dominant = dict(rows(topics_df.filter("is_dominant"), "pmid", "top_words"))
    match_counts = Counter(
        label for pmid, label in enumerate(labels) if label in dominant[pmid]
    )
    assert all(
        match_counts[label] > 0.9 * count for label, count in Counter(labels).items()
    )


def test_suggests_articles_for_every_profile_keyword(spark, tmp_path):
    keywords = [f"clue{n}" for n in range(12)]
    articles = make_tokenized_articles(
        spark, tmp_path, [*keywords, *[" ".join(keywords)] * 3]
    )
    hits = make_df(
        spark, "hit_file string, pmid long", [("a.csv", pmid) for pmid in (12, 13, 14)]
    )
    suggested = missed_hits.suggest_missed_hits(hits, articles, limit=20)
    assert rows(suggested, "pmid", "evidence") == list(enumerate(keywords))


def test_suggests_held_out_hits(spark, sample_tables):
    archived_pmids = {row[0] for row in sql_rows(sample_tables, search_sql.ARCHIVE)}
    rng = random.Random(0)
    lists = brute_force.hit_lists(sample_tables)
    held_out = {
        (name, rng.choice(sorted(pmids & archived_pmids)))
        for name, pmids in sorted(lists.items())
        if len(pmids & archived_pmids) >= 4
    }
    observed = {
        (name, pmid) for name, pmids in lists.items() for pmid in pmids
    } - held_out
    suggestions = missed_hits.suggest_missed_hits(
        make_df(spark, "hit_file string, pmid long", observed),
        tokenized_articles(spark, sample_tables),
    )
    suggested = set(rows(suggestions, "hit_file", "pmid"))
    assert not suggested & observed
    assert len(suggested & held_out) > 0.5 * len(held_out)


def test_proposes_alias_spelling_and_wording_expansions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(expansions, "_STRIDE", 2)
    # The disease names are synthetic.
    mentions = (
        ["Zorpel ataxia"] * 3
        + ["Quibble tremor, or Vexmoor disease"] * 2
        + ["Vexmoor disease"] * 3
        + ["Plenty syndrome"] * 4
        + ["late onset familial Wumbic type palsy"] * 3
    )
    texts = [f"{n} {mention} {n + 50}" for n, mention in enumerate(mentions)]
    background = ["ataxia tremor disease syndrome palsy"] * 300
    terms = [
        "Zorpal ataxia",
        "Zorpel palsy",
        "Quibble tremor",
        "Plenty syndrome",
        "Nothing",
        None,
    ]
    terms.append("Wumbic fever")
    proposed = expansions.learn_expansions(
        make_df(spark, "term string", zip(terms)),
        make_tokenized_articles(spark, tmp_path, texts + background),
    )
    assert rows(proposed, "term", "expansion", "source", "n_new_articles") == [
        ("Quibble tremor", "vexmoor disease", "alias", 3),
        ("Wumbic fever", "late onset familial wumbic type palsy", "wording", 3),
        ("Zorpal ataxia", "zorpel ataxia", "spelling", 3),
        ("Zorpel palsy", "zorpel ataxia", "wording", 3),
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.screen_relevance,
        learning.corpus_topics,
        learning.suggest_missed_hits,
        learning.learn_term_expansions,
    ],
)
def test_edge_cases_produce_no_nulls_and_empty_tables_no_rows(
    spark, odd_tables, empty_tables, query
):
    assert all(None not in row for row in query(spark, odd_tables).collect())
    assert query(spark, empty_tables).isEmpty()


def test_shuffles_no_phrases_for_token_without_frequent_neighbour(spark, tmp_path):
    # The tokens are synthetic.
    texts = [f"{n} {n + 100} loner {n + 200} {n + 300}" for n in range(60)]
    tokens_df = make_df(
        spark, "token string, frequency long", [("loner", 60), ("absent", 2)]
    )
    with shuffled_rows("addition") as shuffled:
        phrases = expansions.find_dominant_phrases(
            tokens_df, make_tokenized_articles(spark, tmp_path, texts)
        )
    assert rows(phrases) == [("loner", "loner")] and sum(shuffled) == 0


def test_terms_sharing_a_keyword_are_not_cross_joined_with_its_aliases(spark, tmp_path):
    # The disease names are synthetic. Only the articles for the first name contain "early".
    n_names = 20
    terms = [f"Zorpel x{n}" for n in range(30)]
    texts = [
        f"{n} zorpel {n + 100} name{n // 2} palsy {n + 200}" for n in range(2 * n_names)
    ]
    texts[:2] = [f"{text} early" for text in texts[:2]]
    articles = make_tokenized_articles(spark, tmp_path, texts + ["early palsy"] * 2000)
    terms_df = make_df(spark, "term string", zip([*terms, "Zorpel early"]))
    with shuffled_rows("expansion") as shuffled:
        proposed = materialize(expansions.learn_expansions(terms_df, articles))

    def make_expected_rows(term, n_new, second, third):
        return [(term, 1, "zorpel", n_new), (term, 2, second, 2), (term, 3, third, 2)]

    expected = make_expected_rows("Zorpel early", 38, "name1 palsy", "name10 palsy")
    expected += [
        row
        for term in terms
        for row in make_expected_rows(term, 40, "name0 palsy", "name1 palsy")
    ]
    columns = "term", "expansion_rank", "expansion", "n_new_articles"
    assert rows(proposed, *columns) == sorted(expected)
    assert max(shuffled) < len(terms) * n_names / 3
