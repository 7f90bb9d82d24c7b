"""Tests for the shuffle and scan costs of archiving, indexing and searching.

All abstracts are synthetic.
"""

import sys

import pytest
from pyspark.sql import functions as F

from litcurate import sizing
from litcurate.functions import text
from litcurate.operators import corpus
from litcurate.operators.search import TermMatcher
from litcurate.plans import indexes
from litcurate.scratch import materialize
from tests.odd_rows import LATE
from tests.support import assert_same_rows, make_df, physical_plan, rows, shuffled_rows


def build_title_index(spark, index_dir, titles):
    index = indexes.WordIndex(spark, str(index_dir))
    records = [(pmid, 1, LATE, False, title) for pmid, title in enumerate(titles)]
    index.update(indexes.Feed(make_df(spark, "abstracts", records)))
    return index


def test_initial_load_shuffles_only_articles_with_multiple_records(spark, tmp_path):
    originals = [(pmid, 1, LATE, False, "title", "old") for pmid in (*range(500), None)]
    updates = [(pmid, 2, LATE, pmid == 8, "title", "new") for pmid in (7, 8, None)]
    feed_df = make_df(spark, "abstracts", [*updates, *originals, originals[9]])
    archive = indexes.AbstractArchive(spark, str(tmp_path))
    with shuffled_rows("abstract") as shuffle_counts:
        archive.load(feed_df)
    assert rows(archive.records()) == rows(corpus.get_latest_revisions(feed_df))
    assert 0 < sum(shuffle_counts) <= 8


def test_index_and_term_tokenizers_agree_on_every_character(spark):
    code_points = [
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "X".join(map(chr, code_points[i : i + 999])).encode()
        for i in range(0, len(code_points), 999)
    ]
    # Empty input and synthetic invalid UTF-8 sequences.
    texts += [b"", b"a\xffb", b"a\xc3", b"\xa9a", b"a\xe2\x82\xc3\xa9b"]
    df = make_df(spark, "raw binary", zip(texts))
    for raw, token_string in df.select(
        "*", text.spaced_tokens(F.col("raw").cast("string"))
    ).collect():
        assert text.only_tokens(raw).decode().split() == token_string.split()


def test_posting_lists_from_untokenized_articles_match_postings(spark):
    texts = [
        (1, None, None),
        (2, "A", None),
        (3, "É e-ß", "e\nΘ字b"),
        (None, None, " ?! e"),
    ]
    for subset in (texts, texts[:1], texts[1:2]):
        articles_df = make_df(spark, "pmid long, title string, abstract string", subset)
        posting_lists = corpus.build_posting_lists(
            corpus.untokenized(articles_df)
        ).collect()
        postings = [
            (token, *entry)
            for token, *columns in posting_lists
            for entry in zip(*columns)
        ]
        assert_same_rows(
            postings, corpus.postings(corpus.tokenize_articles(articles_df)).collect()
        )


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_articles_are_rebuilt_across_arrow_batch_boundaries(spark, batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    tokens_by_pmid = {
        pmid: list("abcdefgh"[: (pmid or 4) % 8 + 1]) for pmid in (None, *range(20))
    }
    postings = [
        (token, pmid) for pmid, tokens in tokens_by_pmid.items() for token in tokens
    ]
    articles = corpus.rebuild_articles_from_postings(
        make_df(session, "token string, pmid long", postings)
    ).collect()
    assert_same_rows(
        [(pmid, sorted(words.split())) for pmid, words in articles],
        tokens_by_pmid.items(),
    )


def test_occurrence_counts_are_pruned_when_not_selected(spark, tmp_path):
    index = build_title_index(spark, tmp_path, ["a a b"])
    pruned_df = index.postings(lambda df: df.drop("occurrences"))
    assert "counts" not in physical_plan(pruned_df) and rows(pruned_df) == [
        ("a", 0),
        ("b", 0),
    ]
    assert rows(index.postings()) == [("a", 0, 2), ("b", 0, 1)]


def test_terms_too_large_to_broadcast_are_not_replicated_per_candidate(spark, tmp_path):
    titles = [
        f"name{pmid % 3} {'syndrome' if pmid % 2 else 'sign'}" for pmid in range(300)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(sizing.BROADCAST_SETTING, "-1")
    index = build_title_index(session, tmp_path, titles)
    terms = [f"name{n} syndrome" for n in range(3)]
    matcher = TermMatcher(make_df(session, "term string", zip(terms)))
    with shuffled_rows("clauses") as shuffle_counts:
        hits_df = materialize(matcher.match_index(index.postings))
    assert rows(hits_df) == sorted(
        (title, n) for n, title in enumerate(titles) if title in terms
    )
    assert sum(shuffle_counts) == len(terms)


def test_long_article_is_not_replicated_per_anchor_token(large_scale):
    terms = [f"name{n} syndrome" for n in range(100)]
    titles_df = make_df(
        large_scale, "pmid long, title string", [(1, " ".join(terms)), (2, "name1")]
    )
    matcher = TermMatcher(make_df(large_scale, "term string", zip(terms)))
    with shuffled_rows("words") as shuffle_counts:
        hits_df = materialize(
            matcher.match(corpus.tokenize_articles(titles_df, fields=["title"]))
        )
    assert rows(hits_df, "term", "pmid") == [(term, 1) for term in sorted(terms)]
    assert 0 < sum(shuffle_counts) < len(terms)
