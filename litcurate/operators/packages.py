"""Reconcile the packages published on the server with those in the local mirror."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litcurate.functions import packages as names
from litcurate.operators.joins import lookup_join, prefilter
from litcurate.operators.ranking import last_per_key
from litcurate.sources import documents
from litcurate.sources.archives import parse_archives
from litcurate.sources.manifests import manifest_rejection_reason, manifest_lines

PACKAGE_KEY = ["grp", "manifest_name"]
MEMBER_KEY = ["grp", "article_file"]


def with_kind_and_date(packages: DataFrame) -> DataFrame:
    """Add `kind` and `package_date`, parsed from the manifest name."""
    name = F.col("manifest_name")
    return packages.withColumns(
        {"kind": names.package_kind(name), "package_date": names.package_date(name)}
    )


def with_archive(packages: DataFrame) -> DataFrame:
    """Add `archive_name`, and `archive_path` relative to the server root."""
    archive = names.archive_name(F.col("manifest_name"))
    return packages.withColumns(
        {
            "archive_name": archive,
            "archive_path": names.group_path(F.col("grp"), archive),
        }
    )


def get_published_packages(listings: DataFrame) -> DataFrame:
    """Return the packages on each group's latest successfully fetched listing page."""
    fetched = listings.filter(F.col("html").isNotNull())
    latest_pages = last_per_key(fetched, ["grp"], ["fetched_at", "listing_id"])
    manifest_name = F.explode(
        names.extract_manifest_names(F.col("html"), F.col("grp"))
    ).alias("manifest_name")
    packages = with_kind_and_date(latest_pages.select("grp", manifest_name))
    return with_archive(packages.filter(F.col("package_date").isNotNull()))


def landed_packages(files: DataFrame) -> DataFrame:
    """Return the packages in the mirror. A package counts as landed once its manifest exists."""
    path = F.col("file_path")
    manifests = files.filter(names.is_mirrored_manifest(path)).select(
        names.path_group(path).alias("grp"),
        F.substring_index(path, "/", -1).alias("manifest_name"),
    )
    return with_kind_and_date(manifests).filter(F.col("package_date").isNotNull())


def find_missing_packages(published: DataFrame, landed: DataFrame) -> DataFrame:
    """Return published packages that have not landed, including gaps before the latest landed."""
    return published.join(landed, PACKAGE_KEY, "left_anti")


def sync_plan(published: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the packages to ingest, numbered by `step` within each group.

    A group that is missing a published baseline is rebuilt (`wipe`) from all its published
    packages. Any other group gets only its missing incremental packages. A group's packages all
    come from one listing page, which bounds the size of the window partitions.
    """
    is_baseline = F.col("kind") == names.BASELINE
    is_missing = F.col("held").isNull()
    group_window = Window.partitionBy("grp")
    landed_keys = landed.select(*PACKAGE_KEY, F.lit(True).alias("held"))
    # Within a group, incremental package names sort chronologically.
    step = F.row_number().over(group_window.orderBy(~is_baseline, "manifest_name"))
    return (
        published.join(landed_keys, PACKAGE_KEY, "left")
        .withColumn("wipe", F.bool_or(is_baseline & is_missing).over(group_window))
        .filter(F.col("wipe") | is_missing)
        .select(*PACKAGE_KEY, "kind", "package_date", "wipe", step.alias("step"))
    )


def _member_order() -> list:
    return [names.is_incremental(F.col("manifest_name")), "manifest_name", "member_no"]


def get_latest_members(members: DataFrame) -> DataFrame:
    """Return the latest archive member for each path.

    Incremental packages take precedence over baselines, and later packages over earlier ones.
    """
    return last_per_key(members, MEMBER_KEY, _member_order())


def get_latest_members_with_counts(members: DataFrame) -> DataFrame:
    """Return the latest member's metadata and `n_versions` per path, without reading content."""
    version = F.struct("manifest_name", "member_no", "size_bytes", "sha256")
    latest_version = F.max_by(version, F.struct(*_member_order())).alias("newest")
    aggregated = members.groupBy(MEMBER_KEY).agg(
        latest_version, F.count("*").alias("n_versions")
    )
    return aggregated.select(*MEMBER_KEY, "newest.*", "n_versions")


def select_member_contents(
    members: DataFrame, requested: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the `requested` members with their content, filtering them before any shuffle."""
    candidates = prefilter(members, requested, "sha256")
    return lookup_join(candidates, requested.select(join_keys), join_keys, "left_semi")


def audit_packages(packages: DataFrame) -> DataFrame:
    """Check that each package's manifest and archive are readable and list the same files."""
    article_file = F.col("article_file")
    in_manifest = F.col("listed")
    in_archive = F.col("packed")
    # A row with a null file name marks the manifest, or the archive, as valid.
    lines = manifest_lines(packages, "manifest_name").filter(article_file.isNotNull())
    valid_manifests = packages.filter(
        manifest_rejection_reason(F.col("manifest_bytes")).isNull()
    )
    manifest_entries = lines.select("manifest_name", article_file).union(
        valid_manifests.select("manifest_name", F.lit(None))
    )
    archives = parse_archives(packages, ["manifest_name"], with_content=False)
    is_extracted = F.coalesce(F.col("verdict") == documents.ACCEPTED, F.lit(True))
    entries = manifest_entries.withColumns(
        {"listed": F.lit(True), "packed": F.lit(False)}
    ).union(archives.select("manifest_name", article_file, F.lit(False), is_extracted))
    files = entries.groupBy("manifest_name", "article_file").agg(
        F.bool_or(in_manifest).alias("listed"), F.bool_or(in_archive).alias("packed")
    )

    manifest_ok = F.bool_or(in_manifest)
    archive_ok = F.bool_or(in_archive)
    has_name = article_file.isNotNull()
    status = (
        F.when(~archive_ok, "bad_archive")
        .when(~manifest_ok, "bad_manifest")
        .when(F.bool_or(in_manifest != in_archive), "mismatch")
        .otherwise("ok")
    )
    return files.groupBy("manifest_name").agg(
        status.alias("status"),
        F.when(manifest_ok, F.count_if(has_name & in_manifest)).alias("n_listed"),
        F.when(archive_ok, F.count_if(has_name & in_archive)).alias("n_members"),
        F.when(manifest_ok & archive_ok, F.count_if(in_manifest & ~in_archive)).alias(
            "n_missing"
        ),
        F.when(manifest_ok & archive_ok, F.count_if(in_archive & ~in_manifest)).alias(
            "n_unlisted"
        ),
    )


def audit_mirror(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Find full-text files that are listed in a manifest but missing or empty, or are orphaned."""
    expected_path = names.article_path(F.col("manifest_path"), F.col("article_file"))
    expected_files = (
        lines.filter(F.col("article_file").isNotNull())
        .groupBy(expected_path.alias("file_path"))
        .agg(F.count("*").alias("n_lines"))
    )
    actual_files = files.select(
        "file_path", F.zeroifnull(F.octet_length("content")).alias("size")
    )
    is_listed = F.col("n_lines").isNotNull()
    problem = (
        F.when(F.col("size").isNull(), "missing")
        .when(is_listed & (F.col("size") == 0), "empty")
        .when(~is_listed & F.col("file_path").endswith(".xml"), "orphan")
    )
    findings = expected_files.join(actual_files, "file_path", "full").select(
        "file_path", problem.alias("problem"), F.zeroifnull("n_lines").alias("n_lines")
    )
    return findings.filter(F.col("problem").isNotNull())


def verify_mirror(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Report baseline, article folder and missing package counts for each listed group."""
    path = F.col("file_path")
    is_baseline = F.col("kind") == names.BASELINE
    is_missing = F.col("held").isNull()
    published = get_published_packages(listings).withColumn("offered", F.lit(True))
    landed = landed_packages(files).withColumn("held", F.lit(True))
    package_stats = (
        published.join(landed, [*PACKAGE_KEY, "kind", "package_date"], "full")
        .groupBy("grp")
        .agg(
            F.count_if(is_baseline & ~is_missing).alias("n_baselines"),
            F.count_if(is_baseline & is_missing).alias("n_missing_baselines"),
            F.count_if(~is_baseline & is_missing).alias("n_missing_increments"),
            F.min(F.when(is_missing, F.col("package_date"))).alias(
                "first_missing_date"
            ),
            (F.bool_or("offered") & ~F.bool_or(is_missing)).alias("complete"),
        )
    )
    folder_pattern = rf"(?s)\A{re.escape(names.MIRROR_ROOT)}/oa_(?>.*?/xml/)([^/]+)/"
    folder = F.nullif(F.regexp_extract(path, folder_pattern, 1), F.lit(""))
    folder_counts = (
        files.filter(path.endswith(".xml"))
        .groupBy(names.path_group(path).alias("grp"))
        .agg(F.count_distinct(folder).alias("n_folders"))
    )
    groups = listings.select("grp").distinct()
    report = groups.join(package_stats, "grp", "left").join(
        folder_counts, "grp", "left"
    )
    return (
        report.fillna(0)
        .fillna(False)
        .select(
            "grp",
            "n_baselines",
            "n_folders",
            "n_missing_baselines",
            "n_missing_increments",
            "first_missing_date",
            "complete",
        )
    )


def compute_file_changes(
    previous_files: DataFrame, written_files: DataFrame, wiped_groups: DataFrame
) -> DataFrame:
    """Return the article files that a sync added, removed or changed."""
    path = F.col("file_path")
    old_hash = F.col("old_sha256")
    new_hash = F.col("new_sha256")
    old_files = previous_files.filter(path.endswith(".xml")).select(
        path,
        names.path_group(path).alias("grp"),
        F.col("sha256").alias("old_sha256"),
        F.lit(True).alias("existed"),
    )
    flagged = lookup_join(
        old_files,
        wiped_groups.select("grp", F.lit(True).alias("wiped")),
        ["grp"],
        "left",
    )
    new_files = written_files.filter(path.endswith(".xml")).select(
        path, F.col("sha256").alias("new_sha256")
    )
    change_type = (
        F.when(F.col("existed").isNull(), "added")
        .when(new_hash.isNull() & F.col("wiped"), "removed")
        .when(new_hash.isNotNull() & ~new_hash.eqNullSafe(old_hash), "changed")
    )
    diff = flagged.join(new_files, "file_path", "full").select(
        path, change_type.alias("change"), old_hash, new_hash
    )
    return diff.filter(F.col("change").isNotNull())


def compute_storage_by_group(
    files: DataFrame, count_col: str, size_col: str
) -> DataFrame:
    """Return the file count and total bytes per `grp`; ungrouped files fall under a null `grp`."""
    grp = F.regexp_substr(
        names.path_group(F.col("file_path")), F.lit(r"\A[^/]+\z")
    ).alias("grp")
    totals = F.count("*").alias(count_col), F.zeroifnull(F.sum("size_bytes")).alias(
        size_col
    )
    return files.groupBy(grp).agg(*totals)
