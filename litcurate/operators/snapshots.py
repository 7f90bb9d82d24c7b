"""Determine which manifests remain active after a new baseline replaces a group's snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litcurate.functions import packages as names
from litcurate.operators.catalog import is_live, get_latest_lines
from litcurate.operators.joins import size_aware_join

# A manifest is ingested either as a complete file or as individual lines that reference its path.
MANIFEST_KEY = ["manifest_path", "is_whole"]
WITHDRAWAL_FIELDS = (
    "pmid long, effect string, old_manifest_path string, new_manifest_path string"
)


def extract_package_manifests(packages: DataFrame) -> DataFrame:
    """Return the manifest of each fetched package, with its path in the mirror."""
    path = names.mirror_path(F.col("grp"), F.col("manifest_name"))
    return packages.select(path.alias("manifest_path"), "manifest_bytes")


def with_in_force_flag(
    manifests: DataFrame, root: str = names.MIRROR_ROOT
) -> DataFrame:
    """Add an `in_force` flag that tells whether each distinct `MANIFEST_KEY` is still active.

    A baseline, even an empty one, supersedes all earlier-dated manifests in its group. A complete
    file supersedes individual lines with the same path. A path that is not a package path under
    `root` has no group. A group has roughly one listing page of manifests, which bounds the size of
    the window partitions.
    """
    path, is_whole = map(F.col, MANIFEST_KEY)
    package_date = F.when(
        names.is_mirrored_manifest(path, root), names.package_date(path)
    )
    partition_cols = [
        F.when(package_date.isNotNull(), names.path_group(path, root)),
        F.when(package_date.isNull(), path),
    ]
    baseline_date = F.when(names.package_kind(path) == names.BASELINE, package_date)
    is_outdated = package_date < F.max(baseline_date).over(
        Window.partitionBy(*partition_cols)
    )
    is_replaced = ~is_whole & F.bool_or(is_whole).over(Window.partitionBy(path))
    return manifests.withColumn(
        "in_force", ~is_replaced & ~F.coalesce(is_outdated, F.lit(False))
    )


def find_withdrawn_articles(
    old_lines: DataFrame, new_lines: DataFrame, active_manifests: DataFrame
) -> DataFrame:
    """Classify the articles whose latest line in `old_lines` is not in an active manifest.

    A previously live article is 'dropped' if it is absent from `new_lines`, 'withheld' if its latest
    line there has a retraction flag other than 'no', and 'replaced' otherwise. A newly live article
    is 'restored'. Articles live in neither snapshot are excluded, as are lines with a null pmid.
    Each side is first deduplicated by pmid, so tables bucketed by pmid join without a shuffle.
    """

    def select_status(lines: DataFrame, prefix: str) -> DataFrame:
        path = F.col("manifest_path").alias(f"{prefix}_manifest_path")
        return lines.select("pmid", path, is_live().alias(f"{prefix}_live"))

    latest_old_lines = get_latest_lines(old_lines.dropna(subset=["pmid"]))
    superseded = select_status(
        size_aware_join(latest_old_lines, active_manifests, MANIFEST_KEY, "left_anti"),
        "old",
    )
    was_live = F.col("old_live")
    is_now_live = F.col("new_live")
    effect = (
        F.when(is_now_live, F.when(was_live, "replaced").otherwise("restored"))
        .when(is_now_live.isNull(), "dropped")
        .otherwise("withheld")
    )
    return (
        superseded.join(
            select_status(get_latest_lines(new_lines), "new"), "pmid", "left"
        )
        .filter(was_live | is_now_live)
        .select(
            "pmid", effect.alias("effect"), "old_manifest_path", "new_manifest_path"
        )
    )
