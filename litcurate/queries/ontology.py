"""Queries over the disease ontology: vocabulary, hierarchy and matching articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators import ontology
from litcurate.plans import mentions, vocabulary
from litcurate.queries.search import tokenized_articles
from litcurate.scratch import new_scratch_path
from litcurate.sources.documents import records
from litcurate.sources.tables import read_table, table_location
from litcurate.sources.xml_files import parse_ontology


def _read_disorders(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(parse_ontology(read_table(spark, data_dir, "ontology_files")))


def xml_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract disorder names at any nesting depth from all well-formed XML files."""
    ontology_path = table_location(data_dir, "ontology_files")
    return vocabulary.extract_vocabulary(
        spark, ontology_path, new_scratch_path(spark, "vocabulary")
    )


def build_term_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered list of search terms from the ontology's distinct names."""
    ontology_path = table_location(data_dir, "ontology_files")
    return vocabulary.build_term_list(
        spark, ontology_path, new_scratch_path(spark, "terms")
    )


def vocabulary_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest releases and flag the diseases that need a new search."""
    files = read_table(spark, data_dir, "ontology_files")
    release_dates = ontology.get_latest_release_dates(files)
    disorders = records(
        parse_ontology(files.filter(F.col("released").isin(release_dates)))
    )
    return ontology.diff_releases(disorders, max(release_dates, default=None))


def disorder_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each disorder, across files and to any depth."""
    return ontology.find_ancestors(_read_disorders(spark, data_dir))


def disorder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the articles matching each disorder or any of its subtypes."""
    return ontology.rollup(
        _read_disorders(spark, data_dir), tokenized_articles(spark, data_dir)
    )


def vocabulary_to_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article matching a name in the ontology, with its full-text path."""
    return vocabulary.build_corpus(
        spark,
        ontology=table_location(data_dir, "ontology_files"),
        abstracts=table_location(data_dir, "abstracts"),
        manifests=table_location(data_dir, "manifest_rows"),
        output=new_scratch_path(spark, "corpus"),
    )


def tag_disease_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag disorder mentions in current titles and abstracts and return the stored result."""
    input_paths = (
        table_location(data_dir, table) for table in ("ontology_files", "abstracts")
    )
    return mentions.tag_mentions(
        spark, *input_paths, new_scratch_path(spark, "mentions")
    )
