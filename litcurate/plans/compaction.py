"""Compact overlapping article sets into a deduplicated article store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators import article_sets
from litcurate.operators.joins import build_pushdown_predicate, lookup_join, prefilter
from litcurate.operators.ranking import last_per_key
from litcurate.scratch import cached, materialize, observe
from litcurate.session import run_concurrently
from litcurate.sinks.tables import Table, bloom_filter_options, save_table
from litcurate.sources import documents
from litcurate.sources.inputs import read_input
from litcurate.sources.xml_files import parse_article_sets

log = logging.getLogger(__name__)

_COPY_KEY_SCHEMA = "run_no int, file_name string, position int"


class ArticleStore:
    """Stores articles, set membership, quarantined records, and commit markers for finished sets.

    The markers are written last and the other tables are read only up to the last committed run,
    so an interrupted run is invisible to readers and can safely be retried.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._articles = Table(
            spark,
            f"{path}/articles",
            f"pmid long, {_COPY_KEY_SCHEMA}, title string, article_xml string",
            options=bloom_filter_options("pmid"),
        )
        self._membership = Table(
            spark,
            f"{path}/membership",
            f"{_COPY_KEY_SCHEMA}, set_name string, pmid long",
        )
        self._quarantine = Table(
            spark,
            f"{path}/quarantine",
            f"{_COPY_KEY_SCHEMA}, reason string, size_bytes long, content binary",
        )
        self._finished = Table(spark, f"{path}/finished_sets", "file_name string")

    def articles(self) -> DataFrame:
        """Return one record per pmid, with the `run_no` that inserted it."""
        return self._articles.read(self._finished.last_run())

    def stored_among(self, keys: DataFrame) -> DataFrame:
        """Return the stored articles whose pmid is in `keys`, possibly with false positives.

        Each row group has a Bloom filter on pmid, so for a small batch Parquet skips most row
        groups without a match. For a large batch the articles are prefiltered with a bitmap.
        """
        predicate = build_pushdown_predicate(keys, "pmid")
        if predicate is None:
            return prefilter(self.articles(), keys, "pmid")
        return self.articles().filter(predicate)

    def restore(self, sets: DataFrame) -> DataFrame:
        """Reconstruct sets by `file_name`, returning each `position` with its stored article."""
        file_names = sets.select("file_name").distinct()
        members = materialize(
            lookup_join(self.membership(), file_names, ["file_name"], "semi")
        )
        articles = self.stored_among(members).select("pmid", "title", "article_xml")
        restored = lookup_join(members, articles, ["pmid"])
        return restored.select("file_name", "position", *articles.columns)

    def membership(self) -> DataFrame:
        """Return one row per occurrence of an article in a finished set."""
        return self._membership.read(self._finished.last_run())

    def finished_sets(self) -> DataFrame:
        """Return the file names of the sets that have been ingested."""
        return self._finished.read()

    def quarantined(self) -> DataFrame:
        """Return the records without a pmid and the fully rejected sets not ingested since."""
        all_rejects = self._quarantine.read(self._finished.last_run())
        rejects = last_per_key(all_rejects, ["file_name", "position"], ["run_no"])
        is_set_level = F.col("position").isNull()
        return rejects.filter(~is_set_level).unionByName(
            self.unfinished(rejects.filter(is_set_level))
        )

    def unfinished(self, sets: DataFrame) -> DataFrame:
        """Return the sets that have not been ingested yet."""
        if not self._finished.last_run():
            return sets
        return lookup_join(sets, self.finished_sets(), ["file_name"], "left_anti")

    def compact(self, sets: DataFrame) -> None:
        """Ingest the unfinished sets. Stored articles are never overwritten.

        A malformed set is quarantined without a commit marker, so it can be ingested once repaired.
        """
        run = self._finished.last_run() + 1

        def append(table: Table, df: DataFrame) -> None:
            table.append(df.withColumn("run_no", F.lit(run)), run)

        with cached(parse_article_sets(self.unfinished(sets))) as parsed:
            new_articles = article_sets.deduplicate_articles(parsed)
            if run > 1:
                new_articles = new_articles.join(
                    self.stored_among(parsed), "pmid", "left_anti"
                )
            run_concurrently(
                sets.sparkSession,
                lambda: append(self._articles, new_articles),
                lambda: append(self._membership, article_sets.membership(parsed)),
                lambda: append(self._quarantine, article_sets.rejects(parsed)),
            )
            finished, observation = observe(
                documents.select_accepted_keys(parsed, "file_name"), sets=F.count("*")
            )
            self._finished.append(finished, run)
        log.info("run %d compacted %d article sets", run, observation.get["sets"])


def compact_sets(
    spark: SparkSession, folder: str, sets: str | None = None
) -> ArticleStore:
    """Compact new article sets, by default those in `folder/sets`, into the store in `folder`."""
    store = ArticleStore(spark, folder)
    store.compact(read_input(spark, "article_sets", sets or f"{folder}/sets"))
    return store


def restore_sets(
    spark: SparkSession, folder: str, output: str, names: Sequence[str]
) -> DataFrame:
    """Reconstruct the named article sets from the store in `folder` and write them to `output`."""
    sets = spark.createDataFrame(list(zip(names)), "file_name string")
    return save_table(ArticleStore(spark, folder).restore(sets), output)


def record_membership(spark: SparkSession, sets: str, output: str) -> DataFrame:
    """Write the set-to-article mapping to `output/membership`, without storing the articles."""
    parsed = parse_article_sets(read_input(spark, "article_sets", sets), with_xml=False)
    return save_table(article_sets.membership(parsed), f"{output}/membership")
