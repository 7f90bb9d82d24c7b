"""Report how well the literature covers the searched diseases."""

import logging

from pyspark.sql import DataFrame, SparkSession

from litcurate.operators.counts import coverage, rank_diseases
from litcurate.session import run_concurrently
from litcurate.sinks.csv import write_csv
from litcurate.sources.inputs import read_input
from litcurate.sources.xml_files import search_counts

log = logging.getLogger(__name__)


def report_coverage(spark: SparkSession, summaries: str, output: str) -> DataFrame:
    """Export the diseases ranked by hit count to `output/ranking`, and log the least covered.

    Returns one row with the count and percentage of diseases that have no articles.
    """
    ranking = rank_diseases(
        search_counts(read_input(spark, "search_summaries", summaries))
    )
    totals = coverage(ranking)
    _, totals_row, least_covered = run_concurrently(
        spark,
        lambda: write_csv(ranking, f"{output}/ranking"),
        totals.first,
        ranking.filter("among_fewest").collect,
    )
    log.info("%d of %d diseases (%s%%) have no article", *totals_row)
    for row in sorted(least_covered):
        log.info(
            "rank %d: %s, %d articles",
            row["hit_rank"],
            row["disease"],
            row["hit_count"],
        )
    return totals
