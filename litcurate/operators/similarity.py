"""Exact set-similarity joins that find identical, overlapping or similar hit lists.

Three optimizations avoid an all-pairs comparison and keep the work close to the output size.

* Identical lists are deduplicated under one ID, and articles that appear in exactly the same lists
  are collapsed into one weighted row.
* Two lists that share at least k articles still share one after each drops its k - 1 most frequent
  articles, its *suffix*. Lists are therefore joined only on the remaining articles, their *prefix*,
  so an article returned by very many searches generates no candidate pairs on its own. This is the
  prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006). Suffix articles are counted afterwards,
  only for pairs that can still reach the threshold.
* Lists that share an article are spread across tasks, and no list is ever collected into an array.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcurate.operators.graphs import find_connected_components
from litcurate.operators.hit_lists import get_distinct_hit_pairs
from litcurate.operators.joins import lookup_join, size_aware_join
from litcurate.scratch import materialize, measure
from litcurate.sizing import task_count

# How many of an article's lists one task pairs with the rest; an article with more is a hot key.
LISTS_PER_TILE = 256

_MAX_TILES = 1024
_TIE_BREAK_BUCKETS = 64
# Tolerance that prevents floating-point error in a bound from excluding a valid pair.
_EPSILON = 1e-6


class OverlapThreshold(NamedTuple):
    """Minimum shared articles, as a function of size, for a list with any other and for a pair."""

    for_list: Callable[[Column], Column]
    for_pair: Callable[[Column, Column], Column]


def _make_overlap_threshold(count: int) -> OverlapThreshold:
    if count < 1:
        raise ValueError("lists must share at least one article")
    return OverlapThreshold(lambda size: F.lit(count), lambda a, b: F.lit(count))


def _make_jaccard_threshold(min_similarity: float) -> OverlapThreshold:
    if not 0 < min_similarity <= 1:
        raise ValueError("a similarity threshold lies above 0 and at most at 1")
    return OverlapThreshold(
        lambda size: F.greatest(F.ceil(size * min_similarity - _EPSILON), F.lit(1)),
        lambda a, b: F.ceil(
            (a + b) * (min_similarity / (1 + min_similarity)) - _EPSILON
        ),
    )


def _jaccard() -> Column:
    return F.col("n_shared") / (F.col("size_a") + F.col("size_b") - F.col("n_shared"))


def _article_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "pmid")


def _deduplicate_lists(files: DataFrame) -> DataFrame:
    return files.groupBy("list").agg(
        F.min("hit_file").alias("representative"),
        F.count("*").alias("n_files"),
        F.min("size").alias("size"),
    )


def _assign_list_ids(pairs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each hit_file's `size` and a `list` ID that two files share iff they are identical.

    The ID is an order-independent fingerprint, verified by checking that the union of the lists
    sharing it is no larger than any one of them. A hash collision causes a retry with the next seed.
    """
    fingerprint = F.bit_xor(_article_hash(seed)).alias("list")
    files = materialize(
        pairs.groupBy("hit_file").agg(fingerprint, F.count("*").alias("size"))
    )
    duplicate_lists = (
        _deduplicate_lists(files).filter(F.col("n_files") > 1).select("list", "size")
    )
    collisions = (
        lookup_join(
            pairs,
            lookup_join(files.drop("size"), duplicate_lists, ["list"]),
            ["hit_file"],
        )
        .groupBy("list", "size")
        .agg(F.count_distinct("pmid").alias("n_united"))
        .filter(F.col("n_united") > F.col("size"))
    )
    return files if collisions.isEmpty() else _assign_list_ids(pairs, seed + 1)


def _collapse_shared_articles(members: DataFrame) -> DataFrame:
    """Collapse articles found in the same two or more lists to one pmid with a frequency `level`.

    `weight` is the number of articles collapsed. Sets of lists are compared by 128-bit fingerprint.
    """
    article_stats = members.groupBy("pmid").agg(
        F.count("*").alias("n_lists"),
        F.bit_xor(F.xxhash64(F.lit(0), "list")).alias("low"),
        F.bit_xor(F.xxhash64(F.lit(1), "list")).alias("high"),
    )
    level = F.floor(4 * F.log2("n_lists")) * _TIE_BREAK_BUCKETS + F.pmod(
        "low", _TIE_BREAK_BUCKETS
    )
    return (
        article_stats.filter(F.col("n_lists") > 1)
        .groupBy("n_lists", "low", "high")
        .agg(F.min("pmid").alias("pmid"), F.count("*").alias("weight"))
        .select("pmid", "weight", level.alias("level"))
    )


def _members(
    pairs: DataFrame, files: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return each distinct list's shared articles as list, pmid and an `in_prefix` flag.

    Articles are ordered by frequency `level`. There are only a few thousand levels, so a list's
    `cutoff`, the lowest level in its suffix, comes from a small histogram however long the list is.
    """
    size = F.col("size")
    eligible_lists = (
        _deduplicate_lists(files)
        .filter(size >= threshold.for_list(size))
        .select(F.col("representative").alias("hit_file"), "list", size)
    )
    members = lookup_join(pairs, eligible_lists, ["hit_file"]).drop("hit_file")
    with_levels = materialize(
        lookup_join(members, _collapse_shared_articles(members), ["pmid"])
    )

    level_desc_window = Window.partitionBy("list").orderBy(F.desc("level"))
    in_suffix = F.col("n_above") < threshold.for_list(size)
    min_suffix_level = F.min(F.when(in_suffix, F.col("level")))
    cutoffs = (
        with_levels.groupBy("list", "size", "level")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("n_above", F.sum("weight").over(level_desc_window))
        .groupBy("list")
        .agg(
            F.coalesce(min_suffix_level, F.max("level") + 1).alias("cutoff"),
            F.zeroifnull(F.max(F.when(in_suffix, F.col("n_above")))).alias(
                "n_set_aside"
            ),
        )
    )
    with_cutoffs = lookup_join(with_levels, cutoffs, ["list"])
    return materialize(
        with_cutoffs.withColumn("in_prefix", F.col("level") < F.col("cutoff")).drop(
            "level"
        )
    )


def _build_prefixes(members: DataFrame) -> DataFrame:
    """Return shared prefix articles with their list count (`crowd`) and lowest list (`leader`)."""
    prefixes = members.filter("in_prefix")
    article_stats = prefixes.groupBy("pmid").agg(
        F.count("*").alias("crowd"), F.min("list").alias("leader")
    )
    return lookup_join(prefixes, article_stats.filter(F.col("crowd") > 1), ["pmid"])


def _generate_candidate_pairs(
    prefixes: DataFrame, active: Column, block: Column
) -> DataFrame:
    """Return one row per prefix article shared by list_a and list_b; list_a has the lower cutoff.

    Two lists are paired only if they are in different blocks and at least one of them is active.
    """
    lists = prefixes.withColumns({"active": active, "block": block})
    num_tiles = F.least(F.ceil(F.col("crowd") / LISTS_PER_TILE), F.lit(_MAX_TILES))
    salted = lists.filter("active").withColumn("tile", F.pmod("list", num_tiles))
    replicated = lists.select(
        "pmid",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        *(F.col(name).alias(f"other_{name}") for name in lists.columns),
    )
    is_canonical_pair = ~F.col("other_active") | (F.col("list") < F.col("other_list"))
    joined = (
        salted.repartition(task_count(prefixes.sparkSession), "pmid", "tile")
        .join(replicated.hint("shuffle_merge"), ["pmid", "tile"])
        .filter(is_canonical_pair & (F.col("block") != F.col("other_block")))
    )
    is_lower = (F.col("cutoff") < F.col("other_cutoff")) | (
        (F.col("cutoff") == F.col("other_cutoff"))
        & (F.col("list") < F.col("other_list"))
    )
    pair_cols = [
        F.when(use_left, F.col(name))
        .otherwise(F.col(f"other_{name}"))
        .alias(f"{name}_{side}")
        for name in ("list", "size", "n_set_aside")
        for side, use_left in (("a", is_lower), ("b", ~is_lower))
    ]
    return joined.select("weight", *pair_cols)


def _count_shared_articles(
    members: DataFrame, prefix_matches: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return list_a, list_b, their sizes and `n_shared` for candidates that reach the threshold.

    Every shared article below the lower of the two cutoffs is in both prefixes, so it is already
    counted in `prefix_matches`. Any other shared article is in the short suffix of list_a.
    """
    pair_cols = ["list_a", "list_b", "size_a", "size_b"]
    min_overlap = threshold.for_pair(F.col("size_a"), F.col("size_b"))
    candidates = materialize(
        prefix_matches.filter(F.least("size_a", "size_b") >= min_overlap)
        .groupBy(*pair_cols, "n_set_aside_a")
        .agg(F.sum("weight").alias("n_met"))
        .filter(F.col("n_met") + F.col("n_set_aside_a") >= min_overlap)
        .select(*pair_cols, "n_met")
    )
    suffixes_a = members.filter(~F.col("in_prefix")).select(
        F.col("list").alias("list_a"), "pmid"
    )
    members_b = members.select(F.col("list").alias("list_b"), "pmid", "weight")
    suffix_overlaps = (
        lookup_join(suffixes_a, candidates.select("list_a", "list_b"), ["list_a"])
        .join(members_b, ["list_b", "pmid"])
        .groupBy("list_a", "list_b")
        .agg(F.sum("weight").alias("n_further"))
    )
    return (
        candidates.join(suffix_overlaps, ["list_a", "list_b"], "left")
        .select(
            *pair_cols, (F.col("n_met") + F.zeroifnull("n_further")).alias("n_shared")
        )
        .filter(F.col("n_shared") >= min_overlap)
    )


def _find_matching_file_pairs(
    hits: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return the pairs (file_a < file_b) that reach the threshold, with sizes and `n_shared`."""
    pairs = materialize(get_distinct_hit_pairs(hits))
    files = _assign_list_ids(pairs)
    members = _members(pairs, files, threshold)
    prefix_matches = _generate_candidate_pairs(
        _build_prefixes(members), active=F.lit(True), block=F.col("list")
    )

    size = F.col("size")
    self_pairs = (
        _deduplicate_lists(files)
        .filter((F.col("n_files") > 1) & (size >= threshold.for_list(size)))
        .select("list", "list", size, size, size)
    )
    list_pairs = _count_shared_articles(members, prefix_matches, threshold).union(
        self_pairs
    )

    def alias_files(side: str) -> DataFrame:
        return files.select(
            F.col("list").alias(f"list_{side}"), F.col("hit_file").alias(side)
        )

    with_file_a = lookup_join(alias_files("a"), list_pairs, ["list_a"])
    repartitioned = with_file_a.repartition(
        task_count(hits.sparkSession), "a", "list_b"
    )
    # The number of pairs can be large even when the input files are small.
    return (
        size_aware_join(repartitioned, alias_files("b"), ["list_b"])
        .filter((F.col("list_a") != F.col("list_b")) | (F.col("a") < F.col("b")))
        .withColumns({"file_a": F.least("a", "b"), "file_b": F.greatest("a", "b")})
    )


def find_identical_lists(hits: DataFrame) -> DataFrame:
    """Return the searches whose article set equals that of at least one other search."""
    files = _assign_list_ids(get_distinct_hit_pairs(hits))
    duplicate_lists = (
        _deduplicate_lists(files).filter(F.col("n_files") > 1).drop("size")
    )
    return lookup_join(files, duplicate_lists, ["list"]).select(
        "hit_file", "representative", "n_files", F.col("size").alias("n_articles")
    )


def find_overlapping_lists(hits: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return search pairs sharing at least `min_shared` articles, with Jaccard and containment."""
    containment = (F.col("n_shared") / F.least("size_a", "size_b")).alias("containment")
    return _find_matching_file_pairs(hits, _make_overlap_threshold(min_shared)).select(
        "file_a", "file_b", "n_shared", _jaccard().alias("jaccard"), containment
    )


def find_similar_lists(hits: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return search pairs whose Jaccard similarity is at least `min_similarity`."""
    return (
        _find_matching_file_pairs(hits, _make_jaccard_threshold(min_similarity))
        .select("file_a", "file_b", _jaccard().alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )


def _find_spanning_edges(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return enough edges between similar lists to connect every cluster.

    A large group of near-duplicates has quadratically many edges, but a star is enough to connect
    it. So the leader of each hot key is compared first, and lists connected through those edges are
    not compared again.
    """

    def find_edges(prefix_matches: DataFrame) -> DataFrame:
        overlaps = _count_shared_articles(
            members, prefix_matches, _make_jaccard_threshold(min_similarity)
        )
        return overlaps.filter(_jaccard() >= min_similarity).select("list_a", "list_b")

    prefixes, stats = measure(
        _build_prefixes(members), crowd=F.zeroifnull(F.max("crowd"))
    )
    if stats["crowd"] <= LISTS_PER_TILE:
        return find_edges(
            _generate_candidate_pairs(prefixes, active=F.lit(True), block=F.col("list"))
        )

    hot_prefixes = prefixes.filter(F.col("crowd") > LISTS_PER_TILE)
    leaders = hot_prefixes.select(
        F.col("leader").alias("list"), F.lit(True).alias("leads")
    ).distinct()
    flagged = lookup_join(prefixes, leaders, ["list"], "left")
    star_edges = materialize(
        find_edges(
            _generate_candidate_pairs(
                flagged, F.col("leads").isNotNull(), F.col("list")
            )
        )
    )

    components = find_connected_components(star_edges).toDF("list", "block")
    blocks = lookup_join(prefixes, components, ["list"], "left")
    blocks = blocks.withColumn("block", F.coalesce("block", "list"))
    largest_block = F.max(F.struct("count", "block"))["block"].alias("main_block")
    largest_blocks = (
        blocks.groupBy("pmid", "block").count().groupBy("pmid").agg(largest_block)
    )
    blocks = materialize(lookup_join(blocks, largest_blocks, ["pmid"]))
    outside_largest_block = F.col("block") != F.col("main_block")
    return star_edges.union(
        find_edges(
            _generate_candidate_pairs(
                blocks, active=outside_largest_block, block=F.col("block")
            )
        )
    )


def cluster_lists(hits: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Cluster searches that are directly or transitively similar (connected components)."""
    pairs = materialize(get_distinct_hit_pairs(hits))
    files = _assign_list_ids(pairs)
    members = _members(pairs, files, _make_jaccard_threshold(min_similarity))
    components = find_connected_components(
        _find_spanning_edges(members, min_similarity)
    )
    clusters = lookup_join(
        files, components.toDF("list", "component"), ["list"], "left"
    ).select("hit_file", F.coalesce("component", "list").alias("cluster"))
    cluster_summary = clusters.groupBy("cluster").agg(
        F.min("hit_file").alias("cluster_file"), F.count("*").alias("n_files")
    )
    article_counts = (
        lookup_join(pairs, clusters, ["hit_file"])
        .groupBy("cluster")
        .agg(F.count_distinct("pmid").alias("n_articles"))
    )
    return lookup_join(
        clusters, cluster_summary.join(article_counts, "cluster"), ["cluster"]
    ).drop("cluster")
