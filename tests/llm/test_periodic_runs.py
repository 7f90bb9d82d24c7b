import hashlib
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from litcurate.llm import periodic_runs, queries
from litcurate.llm.periodic_runs import find_periodic_runs
from tests.llm.corpora import documents, edge_case_rows, random_text, read_sample_rows
from tests.support import assert_same_rows, physical_plan, rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(words, min_words=24, min_repeats=3):
    """Return the periodic runs and collapsed text by comparing words at every lag.

    Lags are tried in ascending order, so each run is reported with its smallest period.
    """
    vocab = {}
    word_ids = np.array([vocab.setdefault(w, len(vocab)) for w in words], np.int32)
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        matches = word_ids[lag:] == word_ids[:-lag]
        if np.count_nonzero(matches) >= (min_repeats - 1) * lag:
            boundaries = np.flatnonzero(
                np.diff(matches, prepend=False, append=False)
            ).tolist()
            for start, end in zip(boundaries[::2], boundaries[1::2]):
                if end + lag - start >= max(min_words, min_repeats * lag):
                    periods.setdefault((start, end + lag - start), lag)
    runs = sorted(
        ((*run, lag) for run, lag in periods.items()), key=lambda run: run[::2]
    )
    dropped = {
        pos for start, length, lag in runs for pos in range(start + lag, start + length)
    }
    return runs, " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def expected_digests(doc_id, words):
    runs, collapsed = brute_force(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    stats = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest() for text in (serialized, collapsed)
    )
    return doc_id, len(runs), *stats, *digests


def found_in(texts, *thresholds):
    runs, collapsed = periodic_runs.find_and_collapse_runs(pa.array(texts), *thresholds)
    run_tuples = [
        [tuple(run.values()) for run in doc_runs] for doc_runs in runs.to_pylist()
    ]
    return list(zip(run_tuples, collapsed.to_pylist()))


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return list(current[:length])


NESTED_REPEATS = st.recursive(
    st.sampled_from(["a ", "b\n", "c\t ", "\xa0 "]),
    lambda children: st.builds(
        lambda parts, count: "".join(parts) * count,
        st.lists(children, max_size=4),
        st.integers(1, 5),
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=3),
    st.integers(1, 24),
    st.integers(3, 4),
)
def test_runs_match_brute_force(texts, min_words, min_repeats):
    expected = [
        brute_force(split_words(text), min_words, min_repeats) for text in texts
    ]
    assert found_in(texts, min_words, min_repeats) == expected


@pytest.mark.parametrize("period", [1, 2, 7, 8, 9, 16, 17, 32, 33, 100])
def test_detects_run_at_minimum_length_but_not_below(period):
    length = max(24, 3 * period)
    run_words = [f"w{pos % period}" for pos in range(length)]
    actual = found_in(
        [" ".join(["x", *run_words, "y"]), " ".join(run_words[1:])], 24, 3
    )
    assert [runs for runs, _ in actual] == [[(1, length, period)], []]


@pytest.mark.parametrize(
    "words", [["a"] * 6000, (["a"] * 99 + ["b"]) * 60, fibonacci_word(6000)], ids=len
)
def test_cell_count_is_n_log_n_for_highly_repetitive_text(words):
    assert found_in([" ".join(words)], 24, 3) == [brute_force(words)]
    cells = periodic_runs.find_previous_occurrences(np.array(list(map(ord, words))))
    assert len(list(cells)) <= len(words) * len(words).bit_length()


def test_runs_are_yielded_lazily():
    cells = periodic_runs.find_previous_occurrences(np.array([1] * 30 + [2] * 1000))
    assert next(periodic_runs.scan_diagonals(cells, 24, 3)) == (0, 30, 1)
    # The scan consumed one cell of the second run to close the first, plus one of lookahead.
    assert next(cells) == (33, 1)


def test_query_matches_brute_force(spark, sample_tables):
    records = read_sample_rows(sample_tables)
    expected = [
        expected_digests(doc_id, split_words(text)) for doc_id, text, *_ in records
    ]
    assert_same_rows(queries.looping_passages(spark, sample_tables).collect(), expected)


def test_repeat_count_ties_resolve_to_earliest_run(spark):
    text = "a b " * 24 + "c " * 24 + "d e f " * 23
    result_df = queries.run_digests(documents(spark, [(1, text)]))
    assert rows(result_df, "n_runs", "start", "length", "period") == [(3, 0, 48, 2)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result_df = find_periodic_runs(odd_docs.withColumnRenamed("row", "runs"))
    expected = [
        (row[0], [], " ".join(split_words(row[1])), "theirs")
        for row in edge_case_rows()
    ]
    assert_same_rows(
        result_df.select("doc_id", "runs", "collapsed", "score").collect(), expected
    )
    assert find_periodic_runs(no_docs).isEmpty()


def test_collapses_long_runs_without_shuffle(spark):
    records = [(1, "la " * 500_000), (2, f"{random_text(2, 40_000)} " * 3)]
    result_df = find_periodic_runs(documents(spark, records)).drop("text")
    assert rows(result_df, "doc_id", "collapsed") == [
        (1, "la"),
        (2, random_text(2, 40_000)),
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_rejects_min_repeats_below_three(no_docs):
    with pytest.raises(ValueError, match="three periods"):
        find_periodic_runs(no_docs, min_repeats=2)
