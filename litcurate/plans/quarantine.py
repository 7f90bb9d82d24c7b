"""Quarantine invalid input files so that they can be inspected and downloaded again."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.scratch import observe
from litcurate.sinks.tables import save_table
from litcurate.sources.inputs import read_input
from litcurate.sources.xml_files import find_malformed_files, unusable_summaries

log = logging.getLogger(__name__)


def quarantine(rejected_files: DataFrame, path: str) -> DataFrame:
    """Write rejected files to a table, and warn if there are any."""
    observed, metrics = observe(rejected_files, files=F.count("*"))
    stored = save_table(observed, path)
    if metrics.get["files"]:
        log.warning("%d rejected files are listed in %s", metrics.get["files"], path)
    return stored


def validate_xml(
    spark: SparkSession,
    output: str,
    article_sets: str | None = None,
    summaries: str | None = None,
    ontology: str | None = None,
) -> DataFrame:
    """Validate incoming XML files and write the invalid ones to `output/quarantine`."""
    checks = {
        "article_sets": (
            article_sets,
            lambda files: find_malformed_files(files, "xml_text"),
        ),
        "search_summaries": (summaries, unusable_summaries),
        "ontology_files": (
            ontology,
            lambda files: find_malformed_files(files, "content"),
        ),
    }
    rejected_dfs = [
        check(read_input(spark, table, location)).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table, (location, check) in checks.items()
        if location
    ]
    if not rejected_dfs:
        raise ValueError("name at least one location to validate")
    return quarantine(
        reduce(DataFrame.unionByName, rejected_dfs), f"{output}/quarantine"
    )
