"""Machine learning queries that use the abstracts to improve the searches."""

from pyspark.sql import DataFrame, SparkSession

from litcurate.learning import expansions, missed_hits, relevance, topics
from litcurate.operators.corpus import tokenize_articles
from litcurate.operators.hit_lists import get_distinct_pmids
from litcurate.queries.search import current_articles, tokenized_articles
from litcurate.scratch import new_scratch_path
from litcurate.sources.tables import read_table, table_location


def screen_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each article is about a rare disease."""
    abstracts_path = table_location(data_dir, "abstracts")
    scores = relevance.screen_articles(
        spark, abstracts_path, new_scratch_path(spark, "relevance")
    )
    return scores.select("pmid", "split", "score", "predicted")


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of matched articles, with top words and per-article topic distributions."""
    matched_pmids = get_distinct_pmids(read_table(spark, data_dir, "hit_rows"))
    articles = current_articles(spark, data_dir).join(
        matched_pmids, "pmid", "left_semi"
    )
    return topics.discover_topics(tokenize_articles(articles))


def suggest_missed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, rank the articles it did not match by similarity to its hits."""
    hits = read_table(spark, data_dir, "hit_rows")
    return missed_hits.suggest_missed_hits(hits, tokenized_articles(spark, data_dir))


def learn_term_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn synonyms from the abstracts for disease terms with few or no hits."""
    terms = read_table(spark, data_dir, "query_terms")
    return expansions.learn_expansions(terms, tokenized_articles(spark, data_dir))
