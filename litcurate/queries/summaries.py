"""Queries on the hit counts reported by the remote search service and the derived work list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators import counts, diagnostics
from litcurate.plans.coverage import report_coverage
from litcurate.plans.quarantine import validate_xml
from litcurate.scratch import materialize, new_scratch_path
from litcurate.sources.tables import read_table, table_location
from litcurate.sources.xml_files import search_counts


def xml_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count of each stored summary, or 0 if the summary is invalid."""
    return search_counts(read_table(spark, data_dir, "search_summaries"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term with the hit count from its stored summary, or 0 if it has none."""
    terms_df = read_table(spark, data_dir, "query_terms")
    return counts.get_stored_counts(terms_df, xml_search_counts(spark, data_dir))


def terms_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term counts with `has_hits`, which separates terms to fetch from coverage gaps."""
    return term_counts(spark, data_dir).withColumn("has_hits", counts.has_hits())


def _get_prune_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.prune_terms(materialize(term_counts(spark, data_dir)))


def kept_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one term for each combination of hit count and keyword flag."""
    to_fetch_df = _get_prune_decisions(spark, data_dir).filter(
        F.col("decision") == counts.FETCH
    )
    return to_fetch_df.select("term", "hit_count", "has_keyword")


def prune_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the work list that specifies which terms to fetch and in what order."""
    return counts.build_work_list(term_counts(spark, data_dir))


def prune_keyword_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the work list, deduplicating by hit count only the terms that contain the keyword."""
    return counts.build_work_list(term_counts(spark, data_dir), only_flagged=True)


def prune_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the articles lost by pruning searches that have the same hit count as another."""
    hits_df = read_table(spark, data_dir, "hit_rows")
    return diagnostics.compute_prune_loss(
        _get_prune_decisions(spark, data_dir), hits_df
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported hit counts with stored IDs to find failed or incomplete fetches."""
    hits_df = read_table(spark, data_dir, "hit_rows")
    return diagnostics.reconcile_counts(xml_search_counts(spark, data_dir), hits_df)


def rank_diseases_by_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank diseases by descending article count and flag the least covered."""
    return counts.rank_diseases(xml_search_counts(spark, data_dir))


def least_covered(
    spark: SparkSession, data_dir: str, limit: int = counts.DEFAULT_MIN_COUNT
) -> DataFrame:
    """Return the diseases with the fewest articles."""
    return counts.get_least_covered(xml_search_counts(spark, data_dir), limit)


def coverage_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the diseases with no articles, without writing the report."""
    return counts.coverage(xml_search_counts(spark, data_dir))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coverage report job and return its count of diseases with no articles."""
    summaries_path = table_location(data_dir, "search_summaries")
    return report_coverage(spark, summaries_path, new_scratch_path(spark, "coverage"))


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the XML files of any type that must be refetched, with the rejection reason."""
    rejected_df = validate_xml(
        spark,
        output=new_scratch_path(spark, "quarantine"),
        article_sets=table_location(data_dir, "article_sets"),
        summaries=table_location(data_dir, "search_summaries"),
        ontology=table_location(data_dir, "ontology_files"),
    )
    return rejected_df.drop("content")
