"""Test prune loss results and their shuffle cost. All terms and hit lists are synthetic."""

import pytest

from litcurate import sizing
from litcurate.operators import counts, diagnostics
from litcurate.scratch import materialize
from tests.support import make_df, rows, shuffled_rows


def compute_prune_losses(spark, hit_counts, lists):
    decisions = counts.prune_terms(
        make_df(spark, "term string, hit_count long", hit_counts.items())
    )
    hit_rows = [(file, pmid) for file, pmids in lists.items() for pmid in pmids]
    hits = make_df(spark, "hit_file string, pmid long", hit_rows)
    return rows(materialize(diagnostics.compute_prune_loss(decisions, hits)))


def test_hit_rows_are_shuffled_once_without_file_names(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    terms = [f"term{n:02}" for n in range(20)]
    lists = {f"{term}.csv": range(200) for term in terms} | {"term00.csv": range(50)}
    with shuffled_rows("pmid") as shuffled_pmids, shuffled_rows(
        "hit_file"
    ) as shuffled_names:
        losses = compute_prune_losses(session, dict.fromkeys(terms, 200), lists)
    assert losses == [(term, "term00", 200, 150, 150) for term in terms[1:]]
    n_rows = sum(map(len, lists.values()))
    assert sum(shuffled_pmids) < 1.5 * n_rows and sum(shuffled_names) < n_rows / 10


def test_counts_each_article_once_in_edge_case_lists(spark, large_scale):
    hit_counts = {
        "a+": 1,
        "a-": 1,
        "b+": 1,
        "b-": 1,
        "b": 2,
        "b=": 2,
        "c": 2,
        "d": 2,
        "none": 0,
    }
    hit_counts |= {"unlisted": 3, "with list": 3}
    lists = {
        "a_.csv": [1, 1, 2, None],
        "b.csv": [3, 3],
        "b_.csv": [1, 2, 2, 3, 4, 4, None],
        "c.csv": [None],
        "none.csv": [4],
        "with list.csv": [0, -1, 3],
        "stray.csv": [0],
        None: [-1, None],
    }
    for session in (spark, large_scale):
        assert compute_prune_losses(session, hit_counts, lists) == [
            ("a-", "a+", 2, 0, 0),
            ("b+", "a+", 4, 2, 1),
            ("b-", "a+", 4, 2, 1),
            ("b=", "b", 4, 3, 1),
            ("c", "b", 0, 0, 0),
            ("d", "b", 0, 0, 0),
            ("with list", "unlisted", 3, 3, 2),
        ]


@pytest.mark.parametrize(
    "hit_counts, lists, expected",
    [
        ({}, {"a.csv": [1]}, []),
        ({"a": 1}, {"a.csv": [1]}, []),
        ({"a": 1, "b": 1}, {}, [("b", "a", 0, 0, 0)]),
    ],
)
def test_no_loss_without_dropped_terms_or_hit_lists(spark, hit_counts, lists, expected):
    assert compute_prune_losses(spark, hit_counts, lists) == expected


def test_articles_in_every_list_are_counted_once_when_salted(spark):
    session = spark.newSession()
    session.conf.set(sizing.ROWS_PER_SALT_SETTING, "5")
    terms = [f"term{n:02}" for n in range(20)]
    lists = {f"{term}.csv": [1, 2, 3] * 4 for term in terms} | {
        "a.csv": [1],
        "b.csv": [2],
    }
    losses = compute_prune_losses(
        session, dict.fromkeys(["a", *terms], 1) | {"b": 2}, lists
    )
    assert losses == [(term, "a", 3, 2, 1) for term in terms]


def test_heavily_duplicated_rows_are_reduced_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set(sizing.ROWS_PER_SALT_SETTING, "100")
    with shuffled_rows("pmid") as shuffled:
        losses = compute_prune_losses(
            session, {"a": 1, "b": 1}, {"a.csv": [1] * 900, "b.csv": [1] * 900 + [2]}
        )
    assert losses == [("b", "a", 2, 1, 1)] and max(shuffled) < 100
