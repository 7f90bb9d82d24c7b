"""Build a vocabulary table, a search term list or a full corpus from the disease ontology."""

import logging

from pyspark.sql import DataFrame, SparkSession

from litcurate.operators import ontology as classification
from litcurate.operators.catalog import build_live_catalog
from litcurate.operators.corpus import get_current_articles, tokenize_articles
from litcurate.operators.merge import join_catalog, aggregate_term_provenance
from litcurate.operators.search import find_articles
from litcurate.plans.catalog import read_lines
from litcurate.plans.quarantine import quarantine
from litcurate.scratch import materialize
from litcurate.sinks.csv import write_csv
from litcurate.sinks.tables import save_table
from litcurate.sources.documents import records, rejected
from litcurate.sources.inputs import read_input
from litcurate.sources.xml_files import parse_ontology

log = logging.getLogger(__name__)


def extract_vocabulary(spark: SparkSession, ontology: str, output: str) -> DataFrame:
    """Parse the ontology into `output/disorders`, quarantine malformed files, return the names."""
    parsed = parse_ontology(read_input(spark, "ontology_files", ontology))
    stored = save_table(parsed, f"{output}/disorders")
    quarantine(rejected(stored, "file_name"), f"{output}/quarantine")
    return classification.vocabulary(records(stored))


def build_term_list(
    spark: SparkSession, ontology: str, output: str, single_file: bool = False
) -> DataFrame:
    """Export the ontology's names as search terms to `output/terms`, in document order."""
    terms = classification.term_list(extract_vocabulary(spark, ontology, output))
    sorted_terms = terms.orderBy("term_no").select("rare_disease")
    log.info(
        "wrote the term list to %s",
        write_csv(sorted_terms, f"{output}/terms", single_file),
    )
    return terms


def build_corpus(
    spark: SparkSession,
    ontology: str,
    abstracts: str,
    manifests: str,
    output: str,
    single_file: bool = False,
) -> DataFrame:
    """Search for every ontology name without pruning, and join the hits to their full-text paths.

    Writes `output/corpus` and `output/corpus_csv`.
    """
    disorders = records(parse_ontology(read_input(spark, "ontology_files", ontology)))
    terms = materialize(classification.get_disorder_terms(disorders))
    articles = tokenize_articles(
        get_current_articles(read_input(spark, "abstracts", abstracts))
    )
    catalog = build_live_catalog(read_lines(spark, manifests))
    enriched_hits = join_catalog(
        aggregate_term_provenance(find_articles(terms, articles)), catalog
    )
    corpus = save_table(
        enriched_hits.select("pmid", "n_terms", "queries", "license", "article_path"),
        f"{output}/corpus",
    )
    log.info(
        "wrote the corpus to %s", write_csv(corpus, f"{output}/corpus_csv", single_file)
    )
    return corpus
