import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from litcurate.llm import queries, repeats, suffix_sort
from litcurate.llm.documents import with_row_key
from litcurate.llm.repeats import remove_repeats
from tests.llm.corpora import documents, edge_case_rows, random_text, read_sample_rows
from tests.support import assert_same_rows


def brute_force(records, length=400):
    def hash_windows(data):
        return (hash(data[pos : pos + length]) for pos in range(len(data) - length + 1))

    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in records]
    counts = Counter(
        window_hash for _, data in encoded_docs for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for pos, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, mask) if not is_removed
        )


def found(docs, *args):
    return [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(remaining))
        for doc_id, n_bytes, spans, remaining in remove_repeats(docs, *args).collect()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=30), st.data()
)
def test_sort_suffixes_returns_sorted_order_and_lcp_array(parts, data):
    text = b"".join(parts)
    ends = [data.draw(st.sampled_from([len(text), pos])) for pos in range(len(text))]
    ends = [min(end + 20, len(text)) for end in ends]
    order, lcp = suffix_sort.sort_suffixes(
        text, np.arange(len(text)), np.array(ends, int)
    )
    suffixes = [text[pos : ends[pos]] for pos in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(text)))
    for previous, suffix, length in zip(suffixes, suffixes[1:], lcp[1:]):
        expected_length = len(os.path.commonprefix([previous, suffix]))
        assert length == expected_length or (
            length == 0 and expected_length < suffix_sort.SHALLOW_DEPTH
        )


def test_query_matches_brute_force(spark, sample_tables):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            bool(spans),
        )
        for doc_id, size, spans, remaining in brute_force(
            read_sample_rows(sample_tables)
        )
    ]
    assert_same_rows(
        queries.repeated_passages(spark, sample_tables).collect(), expected
    )


def test_repeat_must_reach_minimum_length_within_one_document(spark):
    short, exact, split = (
        random_text(seed, 99)[:size] for seed, size in enumerate([399, 400, 500])
    )
    texts = [f"1{short}2", f"3{short}4", f"é{exact}5", f"©{exact}6"]
    texts += [split[:250], split[250:], split]
    spans = {
        row[0]: row[2]
        for row in found(documents(spark, list(enumerate(texts))))
        if row[2]
    }
    assert spans == {2: [(1, 402)], 3: [(1, 402)]}


@pytest.mark.parametrize(("length", "share_size"), [(14, 4), (37, 1024), (120, 8)])
def test_overlapping_and_frequent_repeats_match_brute_force(spark, length, share_size):
    rng = random.Random(length)
    sizes = (1, 2, length // 3, length // 2, length - 1, length, 2 * length)
    blocks = ["".join(rng.choices("abé", k=size)) for size in sizes] + ["ab" * length]
    records = [(n, "".join(rng.choices(blocks, k=rng.randrange(6)))) for n in range(60)]
    records += [
        (n, random_text(n, 30) + rng.choice(blocks) + random_text(-n, 30))
        for n in range(60, 160)
    ]
    assert_same_rows(
        found(documents(spark, records), length, share_size),
        brute_force(records, length),
    )


def test_long_periodic_runs_do_not_cause_row_explosion(spark):
    runs = [
        "-" * 400,
        "=" * 400,
        "=" * 900_000,
        "la " * 134,
        "word " * 100_000,
        "ab" * 200 + "a",
    ]
    records = [
        (n, f"{random_text(n, 99)}{n}{run}{n}{random_text(-n - 1, 99)}")
        for n, run in enumerate(runs)
    ]
    docs = documents(spark, records)
    assert repeats._locate_excerpts(with_row_key(docs), 400).count() < 2000
    assert_same_rows(found(docs), brute_force(records))


def test_removes_only_repeats_confirmed_by_suffix_sort(spark, monkeypatch):
    def sort_with_zero_lcp(data, starts, ends):
        return np.arange(len(starts)), np.zeros(len(starts), int)

    monkeypatch.setattr(repeats, "sort_suffixes", sort_with_zero_lcp)
    records = [
        (1, random_text("twice", 200)),
        (2, random_text("twice", 200)),
        (3, "la " * 1000),
    ]
    assert [spans for _, _, spans, _ in found(documents(spark, records))] == [
        [],
        [],
        [],
    ]


def test_rows_with_duplicate_ids_have_separate_spans(large_scale):
    passage = random_text("passage", 80)
    records = [
        (1, passage + random_text(1, 50)),
        (1, random_text(2, 50) + passage),
        (None, passage),
        (0, ""),
    ]
    assert_same_rows(found(documents(large_scale, records)), brute_force(records))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_same_rows(found(odd_docs), brute_force(edge_case_rows()))
    assert found(no_docs) == []
