"""Find the remaining near-duplicate edges in LSH buckets that span several connected components.

Signatures are small, so they are compared in every such bucket. The connected components of the
resulting candidate pairs form *candidate clusters*. Only then are texts shuffled, each to a single
cluster regardless of its bucket count, where candidate pairs are verified on full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.llm.batches import split_batches
from litcurate.llm.links import components, with_component
from litcurate.llm.minhash import SimilarityConfig, shingle_hashes
from litcurate.llm.tiles import find_similarity_edges
from litcurate.operators.joins import lookup_join
from litcurate.scratch import materialize, measure

SIGNATURES_PER_BLOCK = 4096
SHINGLES_PER_BLOCK = 200_000
# Buckets with more members than this outside their main component have their isolated members
# pruned first. This is an optimization and does not affect the result.
CROWD = 256


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component groups; `is_main` flags the heaviest component."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.count("*").alias("parties"),
    )
    joined = lookup_join(
        members, groups.filter("parties > 1").drop("parties"), ["group"]
    )
    return joined.withColumn("is_main", F.col("component") == F.col("main")).drop(
        "main"
    )


def _count_unique_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each document's unique (`own`) shingles and those shared with others (`common`)."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = list(shingle_hashes(batch["text"], shingle_words))
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, shingle_sets))
            )
            shingles, first_indices, _, counts = np.unique_all(
                np.concatenate(shingle_sets).view(np.int64)
            )
            yield pa.record_batch(
                {"shingle": shingles, "doc_id": doc_ids[first_indices], "texts": counts}
            )

    unique_counts = (
        texts.select("doc_id", "text")
        .mapInArrow(count_shingles, "shingle long, doc_id long, texts long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("texts").alias("texts"))
        .filter("texts = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    sizes = texts.groupBy("doc_id").agg(
        F.min("n_shingles").alias("size"), F.count("*").alias("n")
    )
    single_text_docs = sizes.filter("n = 1").join(unique_counts, "doc_id")
    return single_text_docs.select(
        "doc_id", "own", (F.col("size") - F.col("own")).alias("common")
    )


def prune_isolated_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop bucket members with too many unique shingles to reach the similarity threshold.

    Boilerplate puts many texts that are not near duplicates into the same bucket. Only non-unique
    shingles can be in the intersection of two texts, while the unique ones of both add to the union.
    """
    texts = lookup_join(
        candidates, members.select("doc_id").distinct(), ["doc_id"], sparse=True
    )
    shingle_counts = _count_unique_shingles(texts, similarity.shingle_words)
    with_counts = materialize(lookup_join(members, shingle_counts, ["doc_id"], "left"))
    group_minimums = with_counts.groupBy("group").agg(
        F.min(F.zeroifnull("own")).alias("least_own")
    )
    union_size = F.col("common") + F.col("own") + F.col("least_own")
    can_match = F.coalesce(
        100 * F.col("common") >= similarity.percent * union_size, F.lit(True)
    )
    return (
        lookup_join(with_counts, group_minimums, ["group"])
        .filter(can_match)
        .select(members.columns)
    )


def find_remaining_edges(
    members: DataFrame,
    candidates: DataFrame,
    known_components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges that connect `known_components` as the full set of within-bucket edges would.

    `members` has `(bucket, doc_id)`; `candidates` has their `n_shingles`, `signature` and `text`.
    """
    bucket_members = members.select(
        F.col("bucket").alias("group"), "doc_id", F.lit(1).alias("weight")
    )
    buckets, metrics = measure(
        _find_unresolved_members(with_component(bucket_members, known_components)),
        members=F.count("*"),
    )
    if not metrics["members"]:
        return known_components.limit(0)
    non_main_counts = buckets.filter("NOT is_main").groupBy("group").count()
    skewed_groups = non_main_counts.filter(F.col("count") > CROWD).select("group")
    if not skewed_groups.isEmpty():
        skewed, regular = (
            lookup_join(buckets, skewed_groups, ["group"], how)
            for how in ("semi", "left_anti")
        )
        pruned = _find_unresolved_members(
            prune_isolated_members(skewed.drop("is_main"), candidates, similarity)
        )
        buckets = materialize(regular.unionByName(pruned))

    signatures = candidates.select("doc_id", "signature")
    candidate_components = components(
        find_similarity_edges(buckets, signatures, similarity, SIGNATURES_PER_BLOCK)
    )
    roots = candidate_components.select("component", "component").distinct()
    weights = candidates.select("doc_id", F.col("n_shingles").alias("weight"))
    clusters = (
        candidate_components.union(roots)
        .toDF("doc_id", "group")
        .join(weights, "doc_id")
    )
    clusters = materialize(
        _find_unresolved_members(
            materialize(with_component(clusters, known_components))
        )
    )
    return find_similarity_edges(clusters, candidates, similarity, SHINGLES_PER_BLOCK)
