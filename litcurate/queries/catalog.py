"""Queries over the full-text catalog, its history, and its merge with search hits."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import mirror_path, package_date
from litcurate.operators import catalog, corpus, history, merge
from litcurate.plans.catalog import StoredCatalog, build_catalog, build_history
from litcurate.plans.merge import export_articles, merge_hits
from litcurate.scratch import new_scratch_path
from litcurate.sinks.csv import read_csv, write_csv
from litcurate.sources.manifests import manifest_lines
from litcurate.sources.tables import arrived_before, read_table, table_location

_LINE_KEY = ("pmid", "manifest_path", "line_no")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_rows")


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hit_rows")


def merge_catalog_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched article with the searches that found it and its full-text path."""
    manifests_path = table_location(data_dir, "manifest_rows")
    hits_path = table_location(data_dir, "hit_rows")
    return merge_hits(
        spark, manifests_path, hits_path, new_scratch_path(spark, "merge")
    )


def merge_next_day(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Merge the hits with a bucketed catalog loaded incrementally in two batches split at `cut`."""
    folder = new_scratch_path(spark, "merge")
    is_before_cutoff = arrived_before("landed_at", cut)
    stored_catalog = StoredCatalog(spark, folder)
    stored_catalog.add(_lines(spark, data_dir).filter(is_before_cutoff))
    stored_catalog.add(_lines(spark, data_dir).filter(~is_before_cutoff))
    hits_path = table_location(data_dir, "hit_rows")
    return merge_hits(spark, folder, hits_path, folder, stored_catalog=True)


def live_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job and return one current, non-retracted row per article."""
    manifests_path = table_location(data_dir, "manifest_rows")
    entries = build_catalog(spark, manifests_path, new_scratch_path(spark, "catalog"))
    return entries.select(
        *_LINE_KEY, "accession_id", "article_file", "license", "article_path"
    )


def catalog_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from each article's latest package by date, regardless of group."""
    manifests_path = table_location(data_dir, "manifest_rows")
    entries = build_catalog(
        spark, manifests_path, new_scratch_path(spark, "catalog"), catalog.DATE_ORDER
    )
    date_col = package_date(F.col("manifest_path")).alias("package_date")
    return entries.select(
        "pmid",
        date_col,
        *_LINE_KEY[1:],
        "accession_id",
        "article_file",
        "license",
        "article_path"
    )


def merge_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched manifests with the hit lists and explode the result to a row per field."""
    packages_path, hits_path = (
        table_location(data_dir, table) for table in ("packages", "hit_rows")
    )
    merged = merge_hits(
        spark,
        packages_path,
        hits_path,
        new_scratch_path(spark, "merge"),
        all_columns=True,
    )
    return merged.select("pmid", F.explode("fields").alias("column_name", "value"))


def all_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing manifest lines with the fetched lines that have not landed yet."""
    path = mirror_path(F.col("grp"), F.col("manifest_name"))
    packages = read_table(spark, data_dir, "packages").withColumn("manifest_path", path)
    return catalog.union_lines(
        [_lines(spark, data_dir), manifest_lines(packages, "manifest_path")]
    )


def latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest manifest line for each article, including retracted articles."""
    return catalog.get_latest_lines(_lines(spark, data_dir)).select(
        *_LINE_KEY, "retracted"
    )


def unretracted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest manifest line for each article, unless that line marks it as retracted."""
    return latest_lines(spark, data_dir).filter(catalog.is_live()).select(*_LINE_KEY)


def article_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-text path for every manifest line."""
    return catalog.with_article_path(_lines(spark, data_dir)).select(
        *_LINE_KEY, "article_path"
    )


def exported_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the catalog's citations and paths through a CSV export."""
    entries = catalog.build_live_catalog(_lines(spark, data_dir))
    exported = entries.select("pmid", "citation", "last_updated", "article_path")
    folder = new_scratch_path(spark, "catalog-export")
    write_csv(exported, folder)
    return read_csv(spark, folder, exported.schema)


def shadowed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable full texts that the catalog drops due to a missing or duplicate article id."""
    return catalog.find_shadowed_articles(_lines(spark, data_dir))


def catalog_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 10)
) -> DataFrame:
    """Return a point-in-time snapshot of the catalog as of `day`, based on package date."""
    return history.get_catalog_as_of(_lines(spark, data_dir), day)


def catalog_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles whose catalog row is stale because another group's path sorts later."""
    return history.find_order_conflicts(_lines(spark, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each article's file, license and retraction flag."""
    manifests_path = table_location(data_dir, "manifest_rows")
    return build_history(spark, manifests_path, new_scratch_path(spark, "history"))


def daily_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, updated, withdrawn and restored articles and catalog size per package date."""
    return history.count_daily_changes(_lines(spark, data_dir))


def query_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit lists that contain each article."""
    return merge.aggregate_provenance(_hits(spark, data_dir))


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and max article id of the catalog, grouped hits and merged result."""
    return merge.compute_merge_stats(
        catalog.build_live_catalog(_lines(spark, data_dir)), _hits(spark, data_dir)
    )


def fulltext_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per search, the articles whose full text is usable, withheld or missing."""
    latest_entries = catalog.get_latest_lines(_lines(spark, data_dir))
    return merge.compute_fulltext_coverage(_hits(spark, data_dir), latest_entries)


def license_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize catalog and matched articles by group and license, to show what may be reused."""
    entries = catalog.build_live_catalog(_lines(spark, data_dir))
    return merge.license_breakdown(entries, _hits(spark, data_dir))


def newest_hits(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most recent articles with usable full text for each search."""
    entries = catalog.build_live_catalog(_lines(spark, data_dir))
    articles = corpus.get_current_articles(read_table(spark, data_dir, "abstracts"))
    return merge.get_most_recent_hits(_hits(spark, data_dir), entries, articles, limit)


def export_matched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the full text of every matched article, and report the copied and missing files."""
    return export_articles(
        spark,
        manifests=table_location(data_dir, "manifest_rows"),
        hits=table_location(data_dir, "hit_rows"),
        files=table_location(data_dir, "mirror_files"),
        output=new_scratch_path(spark, "export"),
    )
