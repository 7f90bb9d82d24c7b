import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litcurate.llm import queries, queries_sql, top_k
from litcurate.llm.sorted_lists import SortedLists, Vectors, select_exact_dtype
from litcurate.llm.top_k import search_top_k
from tests.support import assert_result, physical_plan, rows


def embeddings(spark, input_rows):
    return spark.createDataFrame(input_rows, "vec_id long, embedding array<double>")


def brute_force(query_rows, corpus_rows, k):
    def quantize_valid_vectors(records):
        return [
            (vec_id, tuple(math.floor(256 * x) for x in vector))
            for vec_id, vector in records
            if None not in (vec_id, vector) and None not in vector
            if all(map(math.isfinite, vector))
        ]

    candidates_by_query = {}
    for query_id, query in set(quantize_valid_vectors(query_rows)):
        for vec_id, vector in quantize_valid_vectors(corpus_rows):
            if vec_id != query_id:
                score = sum(a * b for a, b in zip(query, vector))
                candidates_by_query.setdefault(query_id, []).append((-score, vec_id))
    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, candidates in candidates_by_query.items()
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
    )


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = queries.nearest_vectors(spark, sample_tables)
    assert_result(result_df, sample_tables, queries_sql.NEAREST_VECTORS)
    assert "Join" not in physical_plan(result_df)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.integers(0, 999),
    st.integers(1, 40),
    st.integers(1, 4),
    st.sampled_from([1, 9, 20, 29]),
)
def test_candidates_include_top_k_rows(seed, size, k, bits):
    values = np.random.default_rng(seed).integers(-(2**bits), 2**bits, (size, 3))
    segment = Vectors(np.arange(size), values)
    lists = SortedLists(segment, select_exact_dtype(values, values))
    query_indices, candidates = lists.contenders(segment, k, np.full(size, -np.inf))
    for query, scores in enumerate((values @ values.T).tolist()):
        expected = sorted(
            set(range(size)) - {query}, key=lambda row: (-scores[row], row)
        )[:k]
        assert (
            set(expected) <= set(candidates[query_indices == query])
            and sum(query_indices == query) < 2 * k
        )


def test_scan_stops_early_when_no_unseen_row_can_qualify():
    values = np.random.default_rng(1).integers(0, 10, (800, 8))
    values[[5, 70]] += 100
    lists = SortedLists(Vectors(np.arange(800), values), np.float32)
    query = Vectors(np.array([-1]), np.ones((1, 8), np.int64))
    assert lists.contenders(query, 2, np.array([-np.inf]))[1].tolist() == [5, 70]
    assert lists.contenders(query, 5, np.array([500.0]))[1].tolist() == [5, 70]
    assert lists.depth == 100


def test_matches_brute_force_with_blocks_shards_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "COMPONENTS_PER_BLOCK", 3000)
    monkeypatch.setattr(top_k, "ROWS_PER_SHARD", 400)
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.1, (1200, 512))
    vectors[::3] = vectors[0]
    input_rows = list(zip(rng.permutation(1200).tolist(), vectors.tolist()))
    result_df = search_top_k(
        embeddings(spark, input_rows[:12]), embeddings(spark, input_rows), 5
    )
    assert rows(result_df) == brute_force(input_rows[:12], input_rows, 5)


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_cases_and_empty_input(spark, k):
    vectors = [
        None,
        [],
        [1.0, None],
        [math.nan],
        [-math.inf, 1.0],
        [0.0, 0.0],
        [-0.001],
        [0.5] * 3,
    ]
    vectors += [[0.5] * 3, [3e6, -3e6 + 1], [3e6 + 1, 3e6], [1.0] * 5000]
    input_rows = [
        *enumerate(vectors),
        (7, [0.5] * 3),
        (6, [2.0]),
        (None, [9.0]),
        (-(2**63), [0.5] * 3),
    ]
    conflicting_columns = {
        name: F.lit("theirs") for name in ("vector", "tile", "block", "score", "rank")
    }
    edge_df = embeddings(spark, input_rows).withColumns(conflicting_columns)
    empty_df = embeddings(spark, [])
    assert rows(search_top_k(edge_df, edge_df, k)) == brute_force(
        input_rows, input_rows, k
    )
    assert (
        search_top_k(edge_df, empty_df, k).isEmpty()
        and search_top_k(empty_df, edge_df, k).isEmpty()
    )
