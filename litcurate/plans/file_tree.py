"""Maintain the mirror as a tree of regular files, so that any tool can open an `article_path`."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.filesystem import is_mounted, make_directory, qualify_path
from litcurate.functions.packages import (
    MIRROR_ROOT,
    safe_folder_name,
    is_mirrored_manifest,
    mirror_path,
    path_group,
)
from litcurate.operators import landing
from litcurate.operators.catalog import union_lines
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import last_per_key
from litcurate.scratch import materialize, measure
from litcurate.sinks import trees
from litcurate.sinks.tables import Table, save_table
from litcurate.sinks.trees import FILE, FOLDER, LINK, INTERNAL_FOLDER
from litcurate.sizing import repartition_if_single_split, task_count
from litcurate.sources import documents
from litcurate.sources.archives import parse_archives
from litcurate.sources.files import list_entries, list_files, with_content
from litcurate.sources.inputs import read_input

log = logging.getLogger(__name__)

PRESENT = "present"
REFUSED = "refused"
# Outcome of a valid package whose group cannot sync until conflicting files are deleted.
BLOCKED = "blocked"

_SNAPSHOTS_FOLDER = f"{INTERNAL_FOLDER}/snapshots"
# Depth of a group's manifests and article folders below the root: `mirror/oa_GRP/xml/NAME`.
_GROUP_DEPTH = 4
# Depths at which the tree fans out: first into groups, then into their article folders.
_BRANCH_DEPTHS = (2, _GROUP_DEPTH)
_VERSION_KEY = ["file_path", "step", "member_no"]


def _group_folder_path() -> Column:
    """Return the path of a group's folder."""
    return F.concat(F.lit(f"{MIRROR_ROOT}/oa_"), "grp", F.lit("/xml"))


def _with_group(files: DataFrame) -> DataFrame:
    return files.withColumn("grp", path_group(F.col("file_path")))


def _get_latest_landed_files(members: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the latest archive member or manifest per path in the landed packages, with its `step`."""
    steps = landed.select("manifest_name", "step")
    articles = lookup_join(documents.records(members), steps, ["manifest_name"])
    manifests = landed.withColumns(
        {
            "article_file": F.col("manifest_name"),
            "member_no": F.lit(landing.MANIFEST_MEMBER_NO),
            "content": F.col("manifest_bytes"),
            "sha256": F.sha2("manifest_bytes", 256),
        }
    )
    path = mirror_path(F.col("grp"), F.col("article_file"))
    versions = union_lines([articles, manifests]).withColumn("file_path", path)
    latest_keys = last_per_key(
        versions.select(_VERSION_KEY), _VERSION_KEY[:1], _VERSION_KEY[1:]
    )
    superseded_keys = versions.select(_VERSION_KEY).join(
        latest_keys, _VERSION_KEY, "left_anti"
    )
    current = lookup_join(
        versions, superseded_keys, _VERSION_KEY, "left_anti", sparse=True
    )
    return current.select("file_path", "step", "sha256", "content")


class FileTree:
    """A mirror that stores the file with path P at `root + P`.

    The tree itself is the sync state: a package is committed once its manifest exists, and a
    group's manifests are written in order, after all articles. Files are never deleted or moved
    out. Instead, on a mounted file system, each group's folder is a symlink to a snapshot folder.
    A new baseline is written to another snapshot and the symlink is then swapped, so readers see
    either the old files or the new ones. If a group's folder is a regular directory, its old files
    are listed in `in_the_way` and the group is blocked until they are deleted manually.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = qualify_path(spark, root)
        metadata_dir = self._root + INTERNAL_FOLDER
        self._refused = Table(spark, f"{metadata_dir}/refused", "file_path string")
        self._in_the_way = Table(
            spark, f"{metadata_dir}/in_the_way", "file_path string"
        )
        self._outcomes = Table(
            spark,
            f"{metadata_dir}/packages",
            "grp string, step int, manifest_name string, outcome string",
        )

    def lay_out(self, files: DataFrame) -> None:
        """Seed the tree from `(file_path, content)` rows, unless it is already initialized."""
        if not self._outcomes.last_run():
            seed_columns = {"step": F.lit(0), "sha256": F.sha2("content", 256)}
            no_wiped_groups = self._spark.createDataFrame(
                [], "grp string, n_held long"
            ).limit(0)
            self._write(
                repartition_if_single_split(files).withColumns(seed_columns),
                no_wiped_groups,
            )
            self._outcomes.replace(self._outcomes.read())

    def sync(
        self,
        listings: DataFrame,
        packages: DataFrame,
        groups: Sequence[str] | None = None,
    ) -> DataFrame:
        """Land the listed packages missing from the tree and return each package's outcome."""
        if groups is not None:
            listings = listings.filter(F.col("grp").isin(*groups))
        packages = landing.with_delivery_stamps(packages)
        existing_manifests = materialize(
            self._list(_GROUP_DEPTH).filter(is_mirrored_manifest(F.col("file_path")))
        )
        plan = landing.build_sync_plan(listings, existing_manifests, packages)
        plan = materialize(plan.withColumn("due", landing.is_ready_to_land()))
        ready_packages = landing.select_planned_packages(packages, plan.filter("due"))
        members = materialize(parse_archives(ready_packages))
        outcomes, metrics = measure(
            plan.join(
                documents.select_verdicts(members, "manifest_name"),
                "manifest_name",
                "left",
            )
            .withColumn("outcome", landing.outcome())
            .join(
                ready_packages.select("manifest_name", "manifest_bytes"),
                "manifest_name",
                "left",
            ),
            **landing.build_outcome_aggregates(),
        )
        is_landed = F.col("outcome") == landing.LANDED
        wiped = plan.filter("wipe").select("grp").distinct()
        wiped = wiped.join(
            existing_manifests.groupBy("grp").agg(F.count("*").alias("n_held")),
            "grp",
            "left",
        )
        blocked = self._write(
            _get_latest_landed_files(members, outcomes.filter(is_landed)), wiped
        )

        flagged = lookup_join(
            outcomes, blocked.withColumn("waits", F.lit(True)), ["grp"], "left"
        )
        outcome = F.when(is_landed & F.col("waits"), BLOCKED).otherwise(
            F.col("outcome")
        )
        self._outcomes.replace(flagged.withColumn("outcome", outcome))
        log.info("%(landed)d of %(planned)d planned packages are sound", metrics)
        if metrics["bad"]:
            log.warning(
                "%d bad packages are listed in %s", metrics["bad"], self._outcomes.path
            )
        return self._outcomes.read()

    def files(self) -> DataFrame:
        """Read every file and return its `status`, size and digest. Refused paths have only a status."""
        present = with_content(self._list()).select(
            "file_path",
            F.lit(PRESENT).alias("status"),
            F.octet_length("content").cast("long").alias("size_bytes"),
            F.sha2("content", 256).alias("sha256"),
        )
        return union_lines(
            [present, self._refused.read().withColumn("status", F.lit(REFUSED))]
        )

    def in_the_way(self) -> DataFrame:
        """Return each `file_path` that must be deleted before its group can be synced."""
        return self._in_the_way.read()

    def released(self) -> DataFrame:
        """Return each snapshot `folder` no symlink points to. Safe to delete while no sync runs."""
        entries = list_entries(
            self._spark, self._root, _GROUP_DEPTH - 1, _BRANCH_DEPTHS
        ).filter("is_folder")
        folders = materialize(
            trees.stat_paths(entries.selectExpr("path AS file_path"), self._root)
        )
        link_targets = folders.select(
            F.concat(F.lit(f"{_SNAPSHOTS_FOLDER}/"), "target").alias("file_path")
        )
        snapshots = folders.filter(
            F.col("file_path").startswith(f"{_SNAPSHOTS_FOLDER}/")
        )
        unreferenced = snapshots.join(link_targets, "file_path", "left_anti")
        return unreferenced.select(
            F.concat(F.lit(self._root), "file_path").alias("folder")
        )

    def _list(self, depth: float = math.inf) -> DataFrame:
        make_directory(self._spark, self._root)
        files = list_files(
            self._spark, self._root, depth, _BRANCH_DEPTHS, without=INTERNAL_FOLDER
        )
        return _with_group(files.select(F.col("name").alias("file_path"), "location"))

    def _write(self, files: DataFrame, wiped: DataFrame) -> DataFrame:
        """Write files to the tree, replacing the entire contents of the `wiped` groups.

        Returns the groups that were left unchanged because existing files block them.
        """
        is_valid = trees.is_valid_path(F.col("file_path"))
        paths = materialize(_with_group(files.select("file_path", "sha256")))
        valid_paths = paths.filter(is_valid)
        folders = materialize(
            trees.stat_paths(trees.get_ancestor_folders(valid_paths, "grp"), self._root)
        )
        conflicts = folders.filter(F.col("kind") == FILE).select("grp", "file_path")
        groups, metrics = measure(
            self._groups(valid_paths, conflicts, wiped), to_list=F.count_if("to_list")
        )
        blocking_files = conflicts.limit(0)
        if metrics["to_list"]:
            blocking_files, retained_files = self._sort_out(
                groups.filter("to_list"), valid_paths, conflicts
            )
            files = union_lines([files, retained_files])
        self._in_the_way.replace(blocking_files)
        blocked = materialize(blocking_files.select("grp").distinct())
        groups = groups.join(blocked, "grp", "left_anti")

        paths = lookup_join(paths, blocked, ["grp"], "left_anti")
        refused = self._refuse(
            paths, folders, groups, wiped.join(blocked, "grp", "left_anti")
        )
        skipped = blocked.union(groups.filter("is_done").select("grp"))
        files = lookup_join(
            _with_group(files), refused, ["file_path"], "left_anti", sparse=True
        )
        files = lookup_join(files, skipped, ["grp"], "left_anti", sparse=True)
        self._publish(
            files, groups.dropna(subset=["snapshot"]).select("grp", "snapshot")
        )
        return blocked

    def _groups(
        self, paths: DataFrame, conflicts: DataFrame, wiped: DataFrame
    ) -> DataFrame:
        """Return each changed group's folder `kind` and, if it needs one, its new `snapshot`.

        A group needs a snapshot if it is new, is wiped, or has a file where a folder is required.
        The name is derived from the snapshot's initial content and its predecessor, so a retry
        writes to the same snapshot. A rebuild that stopped at a bad package is flagged `is_done`
        as long as repeating it would land the same files.
        """
        wipe = F.col("wipe")
        kind = F.col("kind")
        path = F.col("file_path")
        group_inputs = [
            paths.select(
                "grp",
                F.xxhash64(path, "sha256").alias("digest"),
                is_mirrored_manifest(path).alias("is_manifest"),
            ),
            conflicts.select("grp", F.lit(True).alias("obstructed")),
            wiped.withColumn("wipe", F.lit(True)),
        ]
        groups = (
            union_lines(group_inputs)
            .groupBy("grp")
            .agg(
                F.hex(F.zeroifnull(F.bit_xor("digest"))).alias("digest"),
                (F.count_if("is_manifest") == F.zeroifnull(F.sum("n_held"))).alias(
                    "holds_as_many"
                ),
                *((F.count(flag) > 0).alias(flag) for flag in ("wipe", "obstructed")),
            )
        )
        group_folders = groups.withColumn("file_path", _group_folder_path()).filter(
            trees.is_valid_path(path)
        )
        prefix = F.concat(
            safe_folder_name(F.col("grp")), F.lit("-"), "digest", F.lit("-")
        )
        is_done = (
            wipe
            & F.col("holds_as_many")
            & F.col("target").startswith(prefix).eqNullSafe(True)
        )
        removes_files = wipe | F.col("obstructed")
        needs_snapshot = F.lit(is_mounted(self._root)) & (
            kind.isNull() | removes_files & (kind == LINK)
        )
        snapshot_path = F.concat(
            F.lit(f"{_SNAPSHOTS_FOLDER}/"), prefix, F.hex(F.xxhash64("target"))
        )
        return trees.stat_paths(materialize(group_folders), self._root).withColumns(
            {
                "is_done": is_done,
                "snapshot": F.when(needs_snapshot & ~is_done, snapshot_path),
                "to_list": F.col("obstructed") | wipe & kind.eqNullSafe(FOLDER),
            }
        )

    def _sort_out(
        self, groups: DataFrame, paths: DataFrame, conflicts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the groups' existing files that must be deleted manually, and those to copy into
        a new snapshot that omits the conflicting files."""
        group_states = groups.select(
            "grp", "wipe", F.col("kind").eqNullSafe(LINK).alias("is_link")
        )
        existing_files = materialize(lookup_join(self._list(), group_states, ["grp"]))
        unmatched_files = existing_files.join(paths, "file_path", "left_anti")
        obsolete_files = union_lines(
            [
                unmatched_files.filter("wipe"),
                lookup_join(conflicts, group_states, ["grp"]),
            ]
        )
        blocking_files, metrics = measure(
            obsolete_files.filter("NOT is_link").select("grp", "file_path").distinct(),
            files=F.count("*"),
        )
        if metrics["files"]:
            log.warning(
                "delete the %d files that %s lists",
                metrics["files"],
                self._in_the_way.path,
            )
        retained_files = unmatched_files.filter("is_link AND NOT wipe").join(
            conflicts, "file_path", "left_anti"
        )
        return blocking_files, materialize(
            with_content(retained_files.select("file_path", "location"))
        )

    def _refuse(
        self, paths: DataFrame, folders: DataFrame, groups: DataFrame, wiped: DataFrame
    ) -> DataFrame:
        """Record and return the file paths that are invalid or collide with a folder path."""
        is_valid = trees.is_valid_path(F.col("file_path"))
        incremental_groups = groups.filter("kind IS NOT NULL AND NOT wipe").select(
            "grp"
        )
        added_paths = materialize(
            lookup_join(paths.filter(is_valid), incremental_groups, ["grp"], "semi")
        )
        violations = [
            paths.filter(~is_valid),
            paths.join(folders, "file_path", "semi"),
            trees.stat_paths(added_paths, self._root).filter(F.col("kind") == FOLDER),
            folders.filter(F.col("kind") == FILE).join(
                incremental_groups, "grp", "semi"
            ),
        ]
        refused, metrics = measure(
            union_lines(violations).select("file_path"), paths=F.count("*")
        )
        previously_refused = lookup_join(
            _with_group(self._refused.read()), wiped, ["grp"], "left_anti"
        )
        self._refused.replace(
            previously_refused.select("file_path").union(refused).distinct()
        )
        if metrics["paths"]:
            log.warning(
                "some paths are refused; they are listed in %s", self._refused.path
            )
        return refused

    def _publish(self, files: DataFrame, snapshots: DataFrame) -> None:
        """Write the articles, then each group's manifests in order, and then swap the symlinks."""
        relative_path = F.substr("file_path", F.length(_group_folder_path()) + 1)
        destination = F.coalesce(F.concat("snapshot", relative_path), "file_path")
        output_files = lookup_join(files, snapshots, ["grp"], "left").withColumn(
            "place", destination
        )
        is_manifest = is_mirrored_manifest(F.col("file_path"))
        trees.put_files(output_files.filter(~is_manifest), self._root)
        manifests = output_files.filter(is_manifest).repartition(
            task_count(self._spark), "grp"
        )
        trees.put_files(manifests.sortWithinPartitions("step"), self._root)
        links = snapshots.select(
            _group_folder_path().alias("file_path"), F.col("snapshot").alias("place")
        )
        trees.point_links(links, self._root)


def sync_file_tree(
    spark: SparkSession,
    listings: str,
    packages: str,
    root: str,
    seed: str | None = None,
    groups: Sequence[str] | None = None,
) -> FileTree:
    """Sync the file tree at `root/mirror`, for some or all groups.

    A new tree is first initialized from `seed`, an on-disk mirror or a table. The tables in
    `root/.litcurate` list each package's outcome (`packages`), invalid or colliding paths
    (`refused`), snapshots that are safe to delete (`released`) and files that must be deleted
    before their group can sync (`in_the_way`).
    """
    tree = FileTree(spark, root)
    if seed:
        tree.lay_out(with_content(read_input(spark, "mirror_files", seed)))
    tree.sync(
        read_input(spark, "listings", listings),
        read_input(spark, "packages", packages),
        groups,
    )
    save_table(tree.released(), f"{root}{INTERNAL_FOLDER}/released")
    return tree
