"""Queries over published packages, mirrored packages and the server-to-mirror sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import BASELINE, INCREMENT, path_group
from litcurate.operators import packages
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import assign_balanced_partitions
from litcurate.plans import file_tree, mirror
from litcurate.plans import packages as jobs
from litcurate.plans.catalog import refresh_catalog
from litcurate.plans.merge import export_articles, merge_hits
from litcurate.plans.rollover import preview_rollover
from litcurate.plans.storage import reclaim_space
from litcurate.scratch import materialize, new_scratch_path
from litcurate.sinks.tables import load_table
from litcurate.sources.tables import read_table, table_location

_DIGEST_COLUMNS = ("size_bytes", "sha256")


def _filter_by_kind(packages_df: DataFrame, kind: str) -> DataFrame:
    return packages_df.filter(F.col("kind") == kind).select(
        "grp", "manifest_name", "package_date"
    )


def _sync_scratch_mirror(
    spark: SparkSession, data_dir: str, **options: str | bool
) -> mirror.Mirror:
    return mirror.sync_mirror(
        spark,
        listings=table_location(data_dir, "listings"),
        packages=table_location(data_dir, "packages"),
        mirror=new_scratch_path(spark, "mirror"),
        seed=table_location(data_dir, "mirror_files"),
        **options,
    )


def published_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline and incremental packages in the server's directory listings."""
    return packages.get_published_packages(read_table(spark, data_dir, "listings"))


def published_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline (full snapshot) packages published on the server."""
    return _filter_by_kind(published_packages(spark, data_dir), BASELINE)


def published_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily incremental packages published on the server."""
    return _filter_by_kind(published_packages(spark, data_dir), INCREMENT)


def landed_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages already in the mirror."""
    return packages.landed_packages(read_table(spark, data_dir, "mirror_files"))


def missing_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published baselines missing from the mirror; each forces a rebuild of its group."""
    landed = landed_packages(spark, data_dir)
    return packages.find_missing_packages(published_baselines(spark, data_dir), landed)


def missing_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published increments missing from the mirror, including gaps between landed dates."""
    landed = landed_packages(spark, data_dir)
    return packages.find_missing_packages(published_increments(spark, data_dir), landed)


def package_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each fetched package's kind, date and archive path from its name."""
    fetched = read_table(spark, data_dir, "packages").select(*packages.PACKAGE_KEY)
    return packages.with_archive(packages.with_kind_and_date(fetched))


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups a sync would rebuild and the packages it would ingest, in order."""
    return packages.sync_plan(
        published_packages(spark, data_dir), landed_packages(spark, data_dir)
    )


def unpack_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the fetched archives and return one row per full-text file."""
    members = jobs.unpack_packages(
        spark, table_location(data_dir, "packages"), new_scratch_path(spark, "members")
    )
    return members.select(
        "manifest_name", "member_no", "grp", "article_file", *_DIGEST_COLUMNS
    )


def unpack_schedule(spark: SparkSession, data_dir: str, tasks: int = 16) -> DataFrame:
    """Assign archives to `tasks` size-balanced tasks, largest archive first."""
    size = F.zeroifnull(F.length("archive_bytes")).cast("long").alias("size_bytes")
    archives = read_table(spark, data_dir, "packages").select("manifest_name", size)
    assignments = assign_balanced_partitions(
        materialize(archives), "size_bytes", ["manifest_name"], tasks
    )
    return assignments.withColumnRenamed("share", "task")


def latest_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each article file, with increments overriding baselines."""
    members = jobs.unpack_packages(
        spark,
        table_location(data_dir, "packages"),
        new_scratch_path(spark, "members"),
        latest_only=True,
    )
    return members.select(
        "grp", "article_file", "manifest_name", *_DIGEST_COLUMNS, "n_versions"
    )


def scan_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched manifests into one typed table, regardless of header differences."""
    manifest_rows = jobs.read_package_manifests(
        spark,
        table_location(data_dir, "packages"),
        new_scratch_path(spark, "manifests"),
    )
    return manifest_rows.drop("last_updated")


def package_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fetched package's manifest and archive are readable and consistent."""
    return packages.audit_packages(read_table(spark, data_dir, "packages"))


def mirror_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full texts that are listed in a manifest but missing or empty, or not listed at all."""
    manifest_rows = read_table(spark, data_dir, "manifest_rows")
    return packages.audit_mirror(
        manifest_rows, read_table(spark, data_dir, "mirror_files")
    )


def sync_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all groups and return the files in the mirror."""
    return (
        _sync_scratch_mirror(spark, data_dir)
        .files()
        .select("file_path", "written_by", *_DIGEST_COLUMNS)
    )


def sync_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync outcome of each planned package, to identify which need refetching."""
    seed_path = table_location(data_dir, "mirror_files")
    store = mirror.open_mirror(spark, new_scratch_path(spark, "mirror"), seed_path)
    listings, fetched = (
        read_table(spark, data_dir, table) for table in ("listings", "packages")
    )
    return store.sync(listings, fetched).select(
        "grp", "manifest_name", "step", "outcome"
    )


def resync_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages still pending after rerunning a sync; the rerun reads no archives."""
    listings, fetched = (
        read_table(spark, data_dir, table) for table in ("listings", "packages")
    )
    outcomes = _sync_scratch_mirror(spark, data_dir).sync(listings, fetched)
    return outcomes.select("grp", "manifest_name", "outcome")


def sync_file_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a file tree from the mirror, sync it in place and read back its files."""
    tree = file_tree.sync_file_tree(
        spark,
        listings=table_location(data_dir, "listings"),
        packages=table_location(data_dir, "packages"),
        root=new_scratch_path(spark, "tree"),
        seed=table_location(data_dir, "mirror_files"),
    )
    return tree.files()


def replaced_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in the groups that a sync rebuilt from a new baseline."""
    synced_mirror = _sync_scratch_mirror(spark, data_dir)
    files = synced_mirror.files().withColumn("grp", path_group(F.col("file_path")))
    rebuilt_files = lookup_join(
        files, synced_mirror.wiped_groups(), ["grp"], "left_semi"
    )
    return rebuilt_files.select("grp", "file_path", "written_by")


def sync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article files that a sync adds, changes or removes."""
    return _sync_scratch_mirror(spark, data_dir).changes()


def verify_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's baselines, article folders and anything still missing after a sync."""
    files = _sync_scratch_mirror(spark, data_dir).files()
    return packages.verify_mirror(read_table(spark, data_dir, "listings"), files)


def daily_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily mirror sync and return the refreshed catalog."""
    catalog = refresh_catalog(
        spark,
        listings=table_location(data_dir, "listings"),
        packages=table_location(data_dir, "packages"),
        output=new_scratch_path(spark, "refresh"),
        seed=table_location(data_dir, "mirror_files"),
        seed_manifests=table_location(data_dir, "manifest_rows"),
    )
    return catalog.select("pmid", "manifest_path", "line_no", "license", "article_path")


def sync_merge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sync, merge and export, and return the export status of each matched article."""
    manifests_path, hits_path = (
        table_location(data_dir, table) for table in ("manifest_rows", "hit_rows")
    )
    mirror_path = _sync_scratch_mirror(
        spark, data_dir, seed_manifests=manifests_path
    ).path
    merged = merge_hits(spark, mirror_path, hits_path, new_scratch_path(spark, "merge"))
    report = export_articles(
        spark, mirror_path, hits_path, mirror_path, new_scratch_path(spark, "export")
    )
    status = F.coalesce("status", F.lit("no_full_text")).alias("status")
    return merged.join(report.drop("article_path"), "pmid", "left").select(
        "pmid",
        "queries",
        "manifest_path",
        "license",
        "article_path",
        status,
        *_DIGEST_COLUMNS,
    )


def export_recent_articles(
    spark: SparkSession, data_dir: str, since: str = "2025-01-01"
) -> DataFrame:
    """Sync the mirror, then export matched articles from packages dated on or after `since`."""
    manifests_path, hits_path = (
        table_location(data_dir, table) for table in ("manifest_rows", "hit_rows")
    )
    mirror_path = _sync_scratch_mirror(
        spark, data_dir, seed_manifests=manifests_path
    ).path
    return export_articles(
        spark,
        mirror_path,
        hits_path,
        mirror_path,
        new_scratch_path(spark, "export"),
        since=since,
    )


def reclaim_mirror_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per group, the files eligible for deletion after a sync and those retained."""
    return reclaim_space(
        spark, _sync_scratch_mirror(spark, data_dir, copy_seed=True).path
    )


def baseline_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the fetched baselines affect each article whose catalog row they withdraw."""
    input_paths = (
        table_location(data_dir, table) for table in ("manifest_rows", "packages")
    )
    return preview_rollover(spark, *input_paths, new_scratch_path(spark, "rollover"))


def withdrawals_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles affected by the fetched baselines, per stored search and change type."""
    tables = ("manifest_rows", "packages", "hit_rows")
    output_path = new_scratch_path(spark, "rollover")
    manifests_path, packages_path, hits_path = (
        table_location(data_dir, table) for table in tables
    )
    preview_rollover(spark, manifests_path, packages_path, output_path, hits_path)
    return load_table(spark, f"{output_path}/affected_searches")
