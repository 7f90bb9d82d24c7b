import random
import re
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litcurate.llm import crowds, links, minhash, queries, queries_sql
from litcurate.llm.minhash import SimilarityConfig
from litcurate.llm.near_duplicates import find_near_duplicates
from tests.brute_force import bfs_distances
from tests.llm.corpora import documents, edge_case_rows, random_text, sql_rows, words
from tests.support import assert_same_rows, make_df, rows, shuffled_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {
        tuple(tokens[pos : pos + 5])
        for pos in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force(records):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, *_ in records]
    neighbours = defaultdict(set)
    for (id_a, a), (id_b, b) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if 100 * len(a & b) >= 75 * len(a | b):
            neighbours[id_a].add(id_b)
            neighbours[id_b].add(id_a)
    for doc_id, doc_shingles in shingle_sets:
        component_id = min([doc_id, *bfs_distances(neighbours, {doc_id})])
        yield doc_id, len(
            doc_shingles
        ), component_id, doc_id is not None and doc_id == component_id


def make_near_duplicate_corpus():
    """Build a corpus of near-duplicate cases.

    Includes edited copies above and below the similarity threshold, boilerplate with unique
    suffixes, and a long chain of overlapping texts.
    """
    rng, texts = random.Random(1), []
    for n in range(250):
        edited = words("original", 100)
        for pos in rng.sample(range(100), rng.randint(1, 5)):
            edited[pos] = f"edit{n}"
        texts.append(" ".join(edited))
    texts += [
        f"{random_text('boilerplate', 64)} {random_text(n, rng.randint(7, 30))}"
        for n in range(200)
    ]
    texts += [
        " ".join(words("chain", 600)[pos : pos + 80]) for pos in range(0, 500, 10)
    ]
    texts += ["A b C", "a  B\nc", "É", "é"] * 10
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


def test_query_matches_reference_sql(spark, sample_tables):
    expected = sql_rows(sample_tables, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    assert rows(queries.near_duplicate_components(spark, sample_tables)) == expected


@pytest.mark.parametrize("crowd", [1, 1000])
def test_skewed_buckets_preserve_connectivity(spark, monkeypatch, crowd):
    monkeypatch.setattr(crowds, "CROWD", crowd)
    monkeypatch.setattr(crowds, "SIGNATURES_PER_BLOCK", 16)
    monkeypatch.setattr(crowds, "SHINGLES_PER_BLOCK", 2000)
    records = make_near_duplicate_corpus()
    assert_same_rows(
        find_near_duplicates(documents(spark, records)).collect(), brute_force(records)
    )


@pytest.mark.parametrize("copies", [200, 1000])
def test_shuffle_size_is_linear_for_copies_near_threshold(spark, copies):
    rng = random.Random(copies)
    original = words("original", 200)
    samples = (sorted(rng.sample(range(200), 194)) for _ in range(copies))
    records = [
        (n, " ".join(original[pos] for pos in positions))
        for n, positions in enumerate(samples)
    ]
    with shuffled_rows("doc_id") as shuffle_counts:
        actual = find_near_duplicates(documents(spark, records)).collect()
    assert_same_rows(actual, brute_force(records))
    assert 0 < sum(not row.kept for row in actual) < 0.7 * copies
    n_bands = SimilarityConfig.permutations // SimilarityConfig.band_rows
    assert max(shuffle_counts) <= n_bands * copies


def test_similarity_threshold_is_inclusive(large_scale):
    cases = [("exactly", 104), ("exactly", 79), ("just short", 105), ("just short", 79)]
    texts = [
        random_text(f"{name} {n}", size) for n in range(20) for name, size in cases
    ]
    result_df = find_near_duplicates(documents(large_scale, list(enumerate(texts))))
    assert rows(result_df.filter("NOT kept"), "doc_id") == [
        (n,) for n in range(1, 80, 4)
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        find_near_duplicates(odd_docs).collect(), brute_force(edge_case_rows())
    )
    assert find_near_duplicates(no_docs).isEmpty()


def test_prunes_candidates_that_share_only_boilerplate(spark):
    records = [
        (0, n, 96, f"{random_text('boilerplate', 80)} {random_text(n, 20)}")
        for n in range(300)
    ]
    group_df = make_df(
        spark, "group long, doc_id long, n_shingles long, text string", records
    )
    members_df = group_df.select("group", "doc_id")
    assert crowds.prune_isolated_members(
        members_df, group_df.drop("group"), SimilarityConfig()
    ).isEmpty()


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(spark, bits):
    config = SimilarityConfig(bits=bits, permutations=2048)
    overlap_sizes = [400, 300, 200, 40]
    texts = [random_text("base", n + 4) for n in overlap_sizes] + [
        random_text("unrelated", 400)
    ]
    sketches = minhash.sketch(documents(spark, list(enumerate(texts))), config)
    signature = sketches.filter("doc_id = 0").first().signature
    assert len(signature) * 64 == 2048 * bits
    pairs_df = sketches.withColumn(
        "other", F.from_json(F.lit(str(signature)), "array<long>")
    )
    estimates = rows(
        pairs_df, "doc_id", config.estimate(F.col("signature"), F.col("other"))
    )
    assert [value for _, value in estimates] == pytest.approx(
        [1, 0.75, 0.5, 0.1, 0], abs=0.07
    )
    packed = np.array([sig for _, sig in rows(sketches, "doc_id", "signature")]).view(
        np.uint64
    )
    assert list(config.estimates(packed[0], packed)) == [
        value for _, value in estimates
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAÉé \t\n\v\x1c\x85\xa0\0", max_size=40), min_size=1, max_size=5)
)
def test_hashed_and_unhashed_shingle_counts_match(texts):
    sizes = [len(shingles(text)) for text in texts]
    assert (
        list(map(len, minhash.shingle_hashes(pa.array(["cut off", *texts])[1:], 5)))
        == sizes
    )
    assert [len(minhash.shingle_set(text, 5)) for text in texts] == sizes


def test_components_are_independent_of_edge_partitioning(spark, monkeypatch):
    monkeypatch.setattr(links, "EDGES_PER_TASK", 15)
    chain = random.Random(2).sample(range(30), 30)
    edges = make_df(spark, "a long, b long", [*zip(chain, chain[1:]), (50, 50)])
    assert rows(links.components(edges)) == [(n, 0) for n in range(1, 30)]
