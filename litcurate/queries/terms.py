"""Queries that normalize and rewrite search terms and derive their file names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions import terms
from litcurate.functions.text import ascii_fold
from litcurate.operators import search
from litcurate.operators.joins import lookup_join
from litcurate.sources.tables import read_table


def _transform_terms(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return read_table(spark, data_dir, "query_terms").withColumns(columns).drop("term")


def ascii_fold_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ASCII-folded form and the AND query of each input term."""
    term = F.col("term")
    return _transform_terms(
        spark, data_dir, folded=ascii_fold(term), and_query=terms.and_query(term)
    )


def and_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each input term to an AND query over its words."""
    return _transform_terms(spark, data_dir, and_query=terms.and_query(F.col("term")))


def normalized_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize "and/or" and "or/and" to "or" in each input term."""
    return _transform_terms(
        spark, data_dir, normalized=terms.normalize_connectives(F.col("term"))
    )


def grouped_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parenthesize every "word or word" pair in each input term."""
    return _transform_terms(
        spark, data_dir, grouped=terms.group_alternatives(F.col("term"))
    )


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag input terms that contain the keyword to which the remote service reduces a query."""
    return _transform_terms(
        spark, data_dir, has_keyword=terms.has_keyword(F.col("term"))
    )


def file_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slug of each input term."""
    return _transform_terms(spark, data_dir, slug=terms.slug(F.col("term")))


def distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms to search for, deduplicated by exact match."""
    return search.deduplicate_terms(read_table(spark, data_dir, "query_terms"))


def term_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's slug and flag collisions, where terms would write to the same files."""
    slugs_df = distinct_terms(spark, data_dir).withColumn(
        "slug", terms.slug(F.col("term"))
    )
    slug_counts_df = slugs_df.groupBy("slug").agg(F.count("*").alias("n_terms"))
    collides = (F.col("n_terms") > 1).alias("collides")
    return lookup_join(slugs_df, slug_counts_df, ["slug"]).select(
        "term", "slug", "n_terms", collides
    )
