"""Compare the distributed algorithms with brute-force results on skewed and adversarial data."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from litcurate.operators import (
    catalog,
    counts,
    cover,
    graphs,
    joins,
    search,
    similarity,
)
from litcurate.operators.ranking import add_global_row_number, top_n_per_key
from litcurate.scratch import materialize
from tests import brute_force
from tests.odd_rows import mirror_path, increment_name
from tests.support import assert_same_rows, make_df, rows, shuffled_rows


def make_hits_df(spark, lists):
    hit_rows = [(name, pmid) for name, pmids in lists.items() for pmid in pmids]
    return make_df(spark, "hit_file string, pmid long", hit_rows)


def random_hit_lists(seed, n_lists, n_articles):
    """Generate hit lists of widely varying lengths, heavily skewed towards low pmids."""
    rng = random.Random(seed)
    return {
        f"list {n}": {
            int(n_articles * rng.random() ** 3)
            for _ in range(rng.choice([2, 6, 15, 60]))
        }
        for n in range(n_lists)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large_scale, how):
    keys = [1] * 40 + [None] * 9 + [2, 3, 3] + [4] * 7
    df = make_df(large_scale, "n long, key long", enumerate(keys))
    lookup_df = make_df(
        large_scale,
        "key long, name string",
        [(1, "a"), (1, "b"), (3, "c"), (None, "d")],
    )
    assert rows(joins.lookup_join(df, lookup_df, ["key"], how)) == rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_join_shuffles_only_matching_rows(large_scale, how):
    keys = [1] * 5 + [None] * 9 + list(range(2, 500))
    df = make_df(large_scale, "n long, key int", enumerate(keys))
    lookup_df = make_df(
        large_scale, "key long, name string", zip([1, 3, 2**40 + 2], "abc")
    )
    with shuffled_rows("n") as shuffled:
        joined_df = materialize(
            joins.lookup_join(df, lookup_df, ["key"], how, sparse=True)
        )
    assert (
        rows(joined_df) == rows(df.join(lookup_df, "key", how)) and max(shuffled) == 6
    )


def test_salting_splits_only_hot_keys(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(900_000).withColumn("key", key)
    salted_df = joins.add_salt(df, joins.find_hot_keys(df, ["key"]), ["key"])
    bucket_counts = rows(salted_df.groupBy("key", joins.SALT_COLUMN).count())
    assert max(count for _, _, count in bucket_counts) < 55_000
    assert {salt for key, salt, _ in bucket_counts if key} == {0}


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    kept_ids = {
        n
        for (n,) in joins.prefilter(
            spark.range(200_000), spark.range(500), "id"
        ).collect()
    }
    assert kept_ids >= set(range(500)) and len(kept_ids) < 520


def test_top_n_is_correct_when_limit_is_too_large_for_map_side_pruning(spark):
    df = spark.range(20_002).withColumn("hot", F.col("id") > 1)
    top_rows = rows(
        top_n_per_key(df, ["hot"], [F.desc("id")], 1500, "place"), "id", "place"
    )
    assert top_rows == [
        (0, 2),
        (1, 1),
        *((20_002 - rank, rank) for rank in range(1500, 0, -1)),
    ]


def test_global_row_number_spans_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).withColumn("tied", F.col("id") < 2000)
    numbered_df, total = add_global_row_number(df, ["tied", F.desc("id")], "number")
    assert (total, rows(numbered_df, "id", "number")) == (
        3000,
        [(n, 3000 - n) for n in range(3000)],
    )


def test_date_order_prefers_newer_package_across_groups(spark):
    paths = {
        grp: mirror_path(grp, increment_name(grp, f"2025-01-0{day}"))
        for grp, day in ["a9", "b2"]
    }
    lines = make_df(
        spark, "manifest_rows", [(path, 1, *[None] * 4, 7) for path in paths.values()]
    )
    for order, expected_group in [(catalog.PATH_ORDER, "b"), (catalog.DATE_ORDER, "a")]:
        assert rows(catalog.get_latest_lines(lines, order), "manifest_path") == [
            (paths[expected_group],)
        ]


def test_pruning_can_be_restricted_to_keyword_flagged_terms(spark):
    names = ["a", "b", "c Syndrome", "d syndrome"]
    counts_df = make_df(
        spark, "term string, hit_count long", [(name, 5) for name in names]
    )
    for only_flagged, expected in [(False, "aacc"), (True, "abcc")]:
        decisions = rows(
            counts.prune_terms(counts_df, only_flagged=only_flagged),
            "term",
            "kept_term",
        )
        assert "".join(term[0] for _, term in decisions) == expected


def test_phrases_are_counted_once_across_chunks_of_long_text(spark, monkeypatch):
    monkeypatch.setattr(search, "_LONG_TEXT_BYTES", 11)
    words = random.Random(5).choices(["a", "aa", "ss"], k=2000)
    phrases = {"a": ["a"], "a-a": ["a", "a"], "ß aa a aa": ["ss", "aa", "a", "aa"]}
    article = make_df(
        spark, "pmid long, title string, abstract string", [(1, None, " ".join(words))]
    )
    matches_df = search.find_phrases(
        make_df(spark, "term string", zip(phrases)), article
    )
    assert rows(matches_df) == [
        (
            term,
            1,
            0,
            sum(
                words[start : start + len(phrase)] == phrase
                for start in range(len(words))
            ),
        )
        for term, phrase in phrases.items()
    ]


def test_overlaps_match_all_pairs_comparison(spark):
    lists = random_hit_lists(1, 120, 80)
    shared_counts = {
        (a, b): len(lists[a] & lists[b])
        for a, b in itertools.combinations(sorted(lists), 2)
    }
    overlaps_df = similarity.find_overlapping_lists(
        make_hits_df(spark, lists), min_shared=3
    )
    assert rows(overlaps_df, "file_a", "file_b", "n_shared") == [
        (*pair, count) for pair, count in shared_counts.items() if count >= 3
    ]


def test_article_in_every_list_generates_no_candidate_pairs(spark):
    hits = make_hits_df(
        spark, {f"list {n}": {0, *range(9 * n + 1, 9 * n + 9)} for n in range(300)}
    )
    list_ids = similarity._assign_list_ids(hits)
    members = similarity._members(hits, list_ids, similarity._make_overlap_threshold(5))
    assert similarity._build_prefixes(members).isEmpty()


def test_clustering_is_exact_with_many_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LISTS_PER_TILE", 4)
    near_duplicates = {
        f"copy {n}": {*range(100 + n // 10 * 4, 110 + n // 10 * 4), -n}
        for n in range(30)
    }
    lists = (
        random_hit_lists(2, 60, 40) | near_duplicates | {"bridge": set(range(102, 112))}
    )
    adjacency = {
        a: {
            b for b in lists if 2 * len(lists[a] & lists[b]) >= len(lists[a] | lists[b])
        }
        for a in lists
    }
    expected = [
        (name, min([name, *brute_force.bfs_distances(adjacency, {name})]))
        for name in sorted(lists)
    ]
    clusters = similarity.cluster_lists(make_hits_df(spark, lists))
    assert rows(clusters, "hit_file", "cluster_file") == expected


def test_detects_fingerprint_collisions(spark, monkeypatch):
    original_hash = similarity._article_hash
    monkeypatch.setattr(
        similarity, "_article_hash", lambda n: original_hash(n) if n else F.col("pmid")
    )
    lists = {"a": {1, 2}, "b": {4, 7}, "c": {2, 1}, "d": {3}}
    assert rows(similarity.find_identical_lists(make_hits_df(spark, lists))) == [
        ("a", "a", 2, 2),
        ("c", "a", 2, 2),
    ]


def test_greedy_cover_is_independent_of_shortlist_size(spark, monkeypatch):
    monkeypatch.setattr(cover, "MAX_REGIONS", 8)
    lists = random_hit_lists(3, 25, 150)
    picks = cover.compute_greedy_cover(make_hits_df(spark, lists), max_picks=6)
    assert_same_rows(picks.collect(), brute_force.greedy_cover(lists, 6))


def test_long_randomly_ordered_chain_is_one_connected_component(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = make_df(
        spark, "a long, b long", [*itertools.pairwise(chain), (301, 300), (400, 400)]
    )
    assert rows(graphs.find_connected_components(edges)) == [
        *((n, 0) for n in range(1, 200)),
        (301, 300),
    ]


def test_computes_shortest_paths_in_long_cycle(spark):
    edges = make_df(spark, "a long, b long", [(n, (n + 1) % 40) for n in range(40)])
    expected = [(a, b, (b - a) % 40) for a, b in itertools.permutations(range(40), 2)]
    assert rows(graphs.compute_shortest_paths(edges)) == expected


def test_breadth_first_search_has_no_depth_limit(spark):
    edges = make_df(
        spark, "a long, b long", [*((n, n + 1) for n in range(15)), (15, 1), (2, 4)]
    )
    reached = graphs.breadth_first_search(edges, make_df(spark, "seed long", [(0,)]))
    assert rows(reached) == [
        (n, n if n < 4 else n - 1, 2 if n == 4 else n - 1) for n in range(1, 16)
    ]
