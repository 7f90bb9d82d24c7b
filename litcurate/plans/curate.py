"""Run the end-to-end curation pipeline, for both the initial load and incremental daily runs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators.merge import diff_merged, aggregate_term_provenance
from litcurate.plans.catalog import DailyCatalog
from litcurate.plans.indexes import AbstractArchive, CitationIndex, WordIndex
from litcurate.plans.merge import copy_full_texts, write_merged
from litcurate.plans.mirror import open_mirror
from litcurate.plans.search import (
    PRUNED,
    build_term_matcher,
    search_and_store,
    open_term_store,
)
from litcurate.scratch import observe
from litcurate.session import run_concurrently
from litcurate.sinks.parts import last_run
from litcurate.sinks.tables import Table, load_table
from litcurate.sources.inputs import read_input

log = logging.getLogger(__name__)


class CurationPipeline:
    """Manages the stores of one curated corpus under a single root folder.

    Each stage processes only new data and commits when it finishes. The change report is written
    last and marks the run as complete, so repeating the call resumes an interrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        seed_manifests: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self.mirror = open_mirror(spark, f"{path}/mirror", seed, seed_manifests)
        self.catalog = DailyCatalog(spark, path)
        self.archive = AbstractArchive(spark, f"{path}/abstracts")
        self.words = WordIndex(spark, f"{path}/word_index")
        self.citations = CitationIndex(spark, f"{path}/citation_index")
        self.searches = open_term_store(spark, f"{path}/search")

    def run(
        self,
        abstracts: DataFrame,
        links: DataFrame,
        terms: DataFrame,
        server: tuple[DataFrame, DataFrame] | None = None,
        groups: Sequence[str] | None = None,
        mode: str = PRUNED,
        single_file: bool = False,
        full_texts: bool = False,
    ) -> DataFrame:
        """Ingest new abstracts and the `server` listings and packages, then search and merge.

        The mirror sync, both index updates and the term matcher build run concurrently, and the
        search waits for all of them. The catalog is updated from the mirror while the search runs.
        """

        def update_mirror() -> None:
            if server:
                self.mirror.sync(*server, groups)

        def update_word_index() -> None:
            self.archive.load(abstracts)
            self.words.update(self.archive)

        spark, path = self._spark, self._path
        *_, matcher = run_concurrently(
            spark,
            update_mirror,
            update_word_index,
            lambda: self.citations.update(links),
            lambda: build_term_matcher(terms, mode),
        )
        run_concurrently(
            spark,
            lambda: self.catalog.follow(self.mirror),
            lambda: search_and_store(
                terms, self.words.postings, self.searches, mode, matcher
            ),
        )
        matched_articles = self.catalog.aligned(
            aggregate_term_provenance(self.searches.last_hits())
        )
        last_reported_run = last_run(spark, f"{path}/changes")
        merged = write_merged(
            self.catalog.entries(), matched_articles, path, single_file
        )
        if full_texts:
            copy_full_texts(merged, self.mirror.path, f"{path}/corpus")
        self._report(merged, last_reported_run)
        return merged

    def changes(self) -> DataFrame:
        """Return the articles that the last run added, removed, or changed in the merged result."""
        return load_table(self._spark, f"{self._path}/changes")

    def _report(self, merged: DataFrame, last_reported_run: int) -> None:
        """Write the diff against the last reported result, under the new result's run number."""
        merged_table = Table(self._spark, f"{self._path}/merged", merged.schema)
        change_types = ("added", "removed", "changed")
        counts = {
            change_type: F.count_if(F.col("change") == change_type)
            for change_type in change_types
        }
        changes, observation = observe(
            diff_merged(merged_table.read(last_reported_run), merged), **counts
        )
        changes_table = Table(self._spark, f"{self._path}/changes", changes.schema)
        changes_table.replace(changes, merged_table.last_run())
        log.info(
            "%(added)d articles added, %(removed)d removed, %(changed)d changed",
            observation.get,
        )


def curate(
    spark: SparkSession,
    listings: str,
    packages: str,
    abstracts: str,
    links: str,
    terms: str,
    output: str,
    seed: str | None = None,
    seed_manifests: str | None = None,
    groups: Sequence[str] | None = None,
    mode: str = PRUNED,
    single_file: bool = False,
    full_texts: bool = False,
) -> DataFrame:
    """Sync the mirror, update the indexes, search all terms and merge the hits with the catalog.

    Use the same call for daily runs, which need only the new abstracts, and to resume after an
    interruption. `output/changes` lists the added, removed and changed articles. `full_texts` also
    copies the matched articles to `output/corpus`.
    """
    return CurationPipeline(spark, output, seed, seed_manifests).run(
        read_input(spark, "abstracts", abstracts),
        read_input(spark, "citation_links", links),
        read_input(spark, "query_terms", terms),
        (
            read_input(spark, "listings", listings),
            read_input(spark, "packages", packages),
        ),
        groups,
        mode,
        single_file,
        full_texts,
    )
