"""Queries over article sets and the compacted article store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from litcurate.operators import article_sets
from litcurate.plans.article_archive import archive_sets
from litcurate.plans.compaction import ArticleStore, compact_sets, record_membership
from litcurate.scratch import new_scratch_path
from litcurate.sources.tables import arrived_before, read_table, table_location
from litcurate.sources.xml_files import parse_article_sets

FIRST_RUN = datetime(2025, 1, 5)

_COPY_COLUMNS = ("file_name", "position", "title")


def _read_article_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_sets")


def _build_store_after_first_run(
    spark: SparkSession, data_dir: str, first_run: datetime
) -> ArticleStore:
    store = ArticleStore(spark, new_scratch_path(spark, "articles"))
    store.compact(
        _read_article_sets(spark, data_dir).filter(
            arrived_before("fetched_at", first_run)
        )
    )
    return store


def article_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article copy in the well-formed sets, with its XML."""
    copies = article_sets.copies(
        parse_article_sets(_read_article_sets(spark, data_dir))
    )
    return copies.select("pmid", *_COPY_COLUMNS, "article_xml")


def first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles across all sets, returning the copy that compaction would keep."""
    parsed = parse_article_sets(_read_article_sets(spark, data_dir), with_xml=False)
    return article_sets.deduplicate_articles(parsed).select("pmid", *_COPY_COLUMNS)


def set_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the membership table, with a row per occurrence of an article in a set."""
    sets_path = table_location(data_dir, "article_sets")
    return record_membership(spark, sets_path, new_scratch_path(spark, "membership"))


def compact_article_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all sets in a single run and return the deduplicated articles."""
    sets_path = table_location(data_dir, "article_sets")
    store = compact_sets(spark, new_scratch_path(spark, "articles"), sets_path)
    return store.articles().select("pmid", *_COPY_COLUMNS, "article_xml")


def pending_sets(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the sets still pending after compacting those fetched before `first_run`."""
    store = _build_store_after_first_run(spark, data_dir, first_run)
    return store.unfinished(_read_article_sets(spark, data_dir)).select(
        "file_name", "fetched_at"
    )


def compact_new_sets(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return the articles after compacting the sets fetched before `first_run`, then all sets."""
    store = _build_store_after_first_run(spark, data_dir, first_run)
    store.compact(_read_article_sets(spark, data_dir))
    return store.articles().select("pmid", "run_no", *_COPY_COLUMNS)


def restore_article_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every set from the compacted store, using the titles of the stored copies."""
    sets_path = table_location(data_dir, "article_sets")
    store = compact_sets(spark, new_scratch_path(spark, "articles"), sets_path)
    return store.restore(store.finished_sets()).select("pmid", *_COPY_COLUMNS)


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per set, the copies that compaction keeps and the duplicates that differ in title."""
    return article_sets.compute_dedup_stats(
        parse_article_sets(_read_article_sets(spark, data_dir), with_xml=False)
    )


def archive_article_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job and return the latest copy of each article as a typed record."""
    sets_path = table_location(data_dir, "article_sets")
    articles = archive_sets(
        spark, sets_path, new_scratch_path(spark, "archive")
    ).articles()
    return articles.select("pmid", *_COPY_COLUMNS, "abstract", "journal", "pub_year")
