"""Convert fetched packages into tables of full texts and manifest lines."""

from pyspark.sql import DataFrame, SparkSession

from litcurate.operators.packages import (
    get_latest_members_with_counts,
    select_member_contents,
)
from litcurate.plans.quarantine import quarantine
from litcurate.session import run_concurrently
from litcurate.sinks.tables import load_table, save_table
from litcurate.sizing import repartition_if_single_split
from litcurate.sources import documents
from litcurate.sources.archives import parse_archives
from litcurate.sources.inputs import read_input
from litcurate.sources.manifests import manifest_lines, rejected_manifests


def unpack_packages(
    spark: SparkSession, packages: str, output: str, latest_only: bool = False
) -> DataFrame:
    """Unpack all archives to `output/unpacked`, quarantine corrupt ones and return the members.

    Full texts are written directly from the archives to that table, which also has a `verdict` row
    per archive. With `latest_only`, incremental packages are then applied over baselines, and the
    table `output/latest`, which references the latest member for each path, is returned instead.
    `read_latest_contents` resolves those references, so no text is written twice.
    """
    parsed = parse_archives(read_input(spark, "packages", packages))
    unpacked = save_table(parsed, f"{output}/unpacked")
    quarantine(documents.rejected(unpacked, "manifest_name"), f"{output}/quarantine")
    members = documents.records(unpacked).drop("document_bytes")
    if latest_only:
        return save_table(get_latest_members_with_counts(members), f"{output}/latest")
    return members


def read_latest_contents(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest member for each path, with its content, from `unpack_packages` output."""
    members = documents.records(load_table(spark, f"{output}/unpacked")).drop(
        "document_bytes"
    )
    latest = load_table(spark, f"{output}/latest")
    return select_member_contents(members, latest, ["manifest_name", "member_no"])


def read_package_manifests(
    spark: SparkSession, packages: str, output: str
) -> DataFrame:
    """Write all manifest lines to `output/lines` and quarantine the names of rejected manifests."""
    manifests = read_input(spark, "packages", packages).select(
        "manifest_name", "manifest_bytes"
    )
    lines, _ = run_concurrently(
        spark,
        lambda: save_table(
            manifest_lines(repartition_if_single_split(manifests), "manifest_name"),
            f"{output}/lines",
        ),
        lambda: quarantine(
            rejected_manifests(manifests, "manifest_name"),
            f"{output}/rejected_manifests",
        ),
    )
    return lines
