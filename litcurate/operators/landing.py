"""Decide which planned packages to land. Each group lands in order until its first failure."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcurate.operators.joins import build_pushdown_predicate, lookup_join
from litcurate.operators.packages import (
    landed_packages,
    get_published_packages,
    sync_plan,
)
from litcurate.sources.documents import ACCEPTED

# Outcomes of a planned package. HELD_BACK means an earlier package in its group failed.
LANDED = "landed"
HELD_BACK = "held_back"
NOT_FETCHED = "not_fetched"
NO_MANIFEST = "no_manifest"
BAD_ARCHIVE = "bad_archive"

# A package's manifest is written after all its members.
MANIFEST_MEMBER_NO = 2**31 - 1


def with_delivery_stamps(packages: DataFrame) -> DataFrame:
    """Add `source_file` and a `stamp` that only changes when a package is redelivered.
    Both are derived from file metadata, so no archives are read.

    Packages in a table use their Parquet file's stamp. Rows with no backing file get nulls.
    """
    stamp = F.lit(None).cast("long")
    source_file = F.lit(None).cast("string")
    if "archive_bytes" not in packages.columns:
        return packages.withColumns(
            {"stamp": fingerprint(packages), "source_file": source_file}
        )
    try:
        metadata = packages.metadataColumn("_metadata")
    except AnalysisException:
        return packages.withColumns({"stamp": stamp, "source_file": source_file})
    stamp = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return packages.withColumns({"stamp": stamp, "source_file": metadata["file_path"]})


def fingerprint(packages: DataFrame) -> Column:
    """Return a hash for detecting package changes. For a table, this reads the whole archive."""
    archive_column = (
        "archive_bytes" if "archive_bytes" in packages.columns else "archive_stamp"
    )
    return F.xxhash64("manifest_bytes", F.isnull("manifest_bytes"), archive_column)


def build_sync_plan(
    listings: DataFrame, landed_files: DataFrame, packages: DataFrame
) -> DataFrame:
    """Build the sync plan with each fetched package's `stamp`, `source_file` and `has_manifest`."""
    has_manifest = F.col("manifest_bytes").isNotNull().alias("has_manifest")
    fetched = packages.select("manifest_name", has_manifest, "stamp", "source_file")
    plan = sync_plan(get_published_packages(listings), landed_packages(landed_files))
    return plan.join(fetched, "manifest_name", "left")


def select_planned_packages(packages: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the stamped packages listed in a materialized plan, with the plan's `grp`.
    For a multi-file table, predicate pushdown skips files that contain no planned package.
    """
    if "archive_bytes" in packages.columns and len(packages.inputFiles()) > 1:
        if (
            file_predicate := build_pushdown_predicate(plan, "source_file")
        ) is not None:
            packages = packages.filter(file_predicate | F.col("source_file").isNull())
    return lookup_join(
        packages.drop("grp"), plan.select("manifest_name", "grp"), ["manifest_name"]
    )


def _holds_for_all_earlier_steps(condition: Column) -> Column:
    preceding_window = (
        Window.partitionBy("grp")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.bool_and(condition).over(preceding_window), F.lit(True))


def _is_available() -> Column:
    return F.col("has_manifest").eqNullSafe(True)


def is_ready_to_land() -> Column:
    """Check that a package and all earlier ones in its group have a manifest. Reads no archives."""
    return _is_available() & _holds_for_all_earlier_steps(_is_available())


def outcome() -> Column:
    """Return each planned package's outcome, given the `verdict` on each archive ready to land."""
    is_accepted = F.col("verdict").eqNullSafe(ACCEPTED)
    return (
        F.when(~_holds_for_all_earlier_steps(is_accepted), HELD_BACK)
        .when(F.col("has_manifest").isNull(), NOT_FETCHED)
        .when(~_is_available(), NO_MANIFEST)
        .when(~is_accepted, BAD_ARCHIVE)
        .otherwise(LANDED)
    )


def build_outcome_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count planned, landed and failed packages."""
    return {
        "planned": F.count("*"),
        "landed": F.count_if(F.col("outcome") == LANDED),
        "bad": F.count_if(~F.col("outcome").isin(LANDED, HELD_BACK)),
    }
