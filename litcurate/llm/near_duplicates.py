"""Near-duplicate detection with b-bit MinHash.

Texts that share an LSH band are candidate pairs. Candidates are filtered by the similarity
estimated from their packed signatures, then verified on their full shingle sets. No step
generates a row for every pair in a bucket:

1. Texts with identical shingle sets are deduplicated.
2. Each text is compared with the most similar leaders of its buckets. This connects almost every
   near-duplicate cluster, however large, with a few comparisons per text.
3. Buckets that now fall within a single connected component are skipped. In the remaining
   buckets, regardless of size, `crowds` compares texts from different components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.llm import crowds
from litcurate.llm.documents import select_id_and_text, valid_utf8_text
from litcurate.llm.links import components, with_component
from litcurate.llm.minhash import SimilarityConfig, sketch
from litcurate.llm.tiles import find_similarity_edges
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import top_n_per_key
from litcurate.scratch import materialize

MAX_LEADER_CANDIDATES = 3


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return `(bucket, doc_id, leader)` for LSH buckets with more than one member.

    The leader is the member with the fewest shingles, since it is closest to the content that
    the members share.
    """
    banded = sketches.select(F.explode("bands").alias("bucket"), "doc_id", "n_shingles")
    leader_sort_key = F.shiftleft("n_shingles", 32) + F.hash("doc_id")
    buckets = banded.groupBy("bucket").agg(
        F.min_by("doc_id", leader_sort_key).alias("leader"),
        F.count("*").alias("members"),
    )
    shared_buckets = buckets.filter("members > 1").drop("members")
    return lookup_join(
        banded.drop("n_shingles"), shared_buckets, ["bucket"], sparse=True
    )


def _filter_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `(doc_id, other)` pairs whose similarity `estimate` meets the cutoff."""
    other_signatures = signatures.toDF("other", "other_shingles", "other_signature")
    joined = lookup_join(
        pairs.toDF("doc_id", "other").distinct(), other_signatures, ["other"]
    )
    estimate = config.estimate(F.col("signature"), F.col("other_signature"))
    scored_pairs = joined.join(signatures, "doc_id").withColumn("estimate", estimate)
    return scored_pairs.filter(F.col("estimate") >= config.least_estimate())


def _find_leader_edges(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = members.filter("doc_id != leader").select("doc_id", "leader")
    likely_pairs = _filter_candidate_pairs(
        pairs, candidates.select("doc_id", "n_shingles", "signature"), config
    )
    top_pairs = top_n_per_key(
        likely_pairs,
        ["doc_id"],
        [F.desc("estimate"), "other"],
        MAX_LEADER_CANDIDATES,
        "rank",
    )
    leader = F.struct(
        F.col("other").alias("doc_id"), F.lit(1).cast("long").alias("weight")
    )
    member = F.struct("doc_id", F.col("n_shingles").alias("weight"))
    exploded = top_pairs.select(
        F.col("other").alias("group"), F.inline(F.array(leader, member))
    )
    comparison_groups = exploded.distinct().withColumns(
        {"component": F.col("doc_id"), "is_main": F.col("doc_id") != F.col("group")}
    )
    return find_similarity_edges(
        materialize(comparison_groups), candidates, config, crowds.SHINGLES_PER_BLOCK
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `(doc_id, n_shingles, component_id, kept)` for every row.

    `component_id` is the smallest id in each connected component of the similarity graph, and that
    document is kept. A text shorter than a shingle counts as one shingle. A null or blank text has
    no shingles and matches nothing. Rows that share an id are treated as one document, which can
    match through any of their texts. A row with a null id matches nothing, has no component and is
    not kept. Empty input returns no rows. A task needs about 300 bytes of memory per word of the
    longest text it compares.
    """
    texts = select_id_and_text(docs).withColumn("text", valid_utf8_text())
    sketches = materialize(sketch(texts, config))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sketches = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "signature", "bands")
            ),
        )
    )
    canonical_ids = distinct_sketches.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    exact_edges = lookup_join(
        valid_sketches.select("digest", "doc_id"), canonical_ids, ["digest"]
    ).drop("digest")

    members = materialize(_bucket_members(distinct_sketches))
    candidate_sketches = distinct_sketches.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    signatures = candidate_sketches.select("doc_id", "n_shingles", "signature")
    candidates = materialize(lookup_join(texts, signatures, ["doc_id"], sparse=True))
    initial_components = components(_find_leader_edges(members, candidates, config))

    edges = exact_edges.union(initial_components).union(
        crowds.find_remaining_edges(members, candidates, initial_components, config)
    )
    return with_component(
        sketches.select("doc_id", "n_shingles"), components(edges)
    ).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(False)).alias("kept"),
    )
