"""Queries over the stored hit lists: size statistics, similarity and citation graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from litcurate.operators import citations, cover, hit_lists, similarity
from litcurate.plans.indexes import index_citations
from litcurate.queries.search import current_articles
from litcurate.scratch import new_scratch_path
from litcurate.sources.tables import read_table, table_location


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_rows")


def _read_citation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citation_links")


def approx_matched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles matched by the searches, per day and in total."""
    return hit_lists.estimate_daily_intake(_hits(spark, data_dir))


def approx_hit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of articles per search and searches per article."""
    return hit_lists.estimate_size_quantiles(_hits(spark, data_dir))


def review_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each search's articles for manual review."""
    return hit_lists.sample_for_review(_hits(spark, data_dir), sample_size, seed)


def yearly_hit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in each search's article count by publication year."""
    return hit_lists.compute_yearly_trend(
        _hits(spark, data_dir), current_articles(spark, data_dir)
    )


def identical_hit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches that returned exactly the same articles."""
    return similarity.find_identical_lists(_hits(spark, data_dir))


def hit_list_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find pairs of searches that share articles, with their containment scores."""
    return similarity.find_overlapping_lists(_hits(spark, data_dir), min_shared)


def approx_similar_hit_lists(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Find pairs of searches with near-duplicate results."""
    similar_pairs = similarity.find_similar_lists(
        _hits(spark, data_dir), min_similarity
    )
    return similar_pairs.withColumnRenamed("similarity", "approx_similarity")


def hit_list_clusters(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster searches by the similarity of their results."""
    return similarity.cluster_lists(_hits(spark, data_dir), min_similarity)


def greedy_search_cover(
    spark: SparkSession, data_dir: str, max_picks: int = 15
) -> DataFrame:
    """Greedily select up to `max_picks` searches to maximize article coverage."""
    return cover.compute_greedy_cover(_hits(spark, data_dir), max_picks)


def build_citation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the citation index and return each article's reference and citation counts."""
    links_path = table_location(data_dir, "citation_links")
    return citations.compute_degrees(
        index_citations(spark, links_path, new_scratch_path(spark, "citations")).links()
    )


def citation_snowball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that the hits cite, directly or transitively, but that no search matched."""
    return citations.find_transitive_citations(
        _hits(spark, data_dir), _read_citation_links(spark, data_dir)
    )


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by centrality in the citation graph to prioritize hits for reading."""
    return citations.rank_hits(
        _read_citation_links(spark, data_dir), _hits(spark, data_dir)
    )
