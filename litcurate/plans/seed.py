"""Seed data for a mirror: the files and manifest lines it starts with before its first sync."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.filesystem import qualify_path
from litcurate.functions.packages import (
    MIRROR_ROOT,
    safe_folder_name,
    is_mirrored_manifest,
    path_group,
)
from litcurate.operators.catalog import union_lines
from litcurate.operators.joins import lookup_join, make_partition_filter
from litcurate.scratch import materialize, measure
from litcurate.sinks.parts import read_metadata, write_metadata
from litcurate.sinks.tables import Table
from litcurate.sizing import estimate_row_bytes
from litcurate.sources.files import with_content
from litcurate.sources.inputs import is_table, read_input
from litcurate.sources.manifests import LINE_FIELDS, manifest_lines, read_manifest_tree

# Groups below this size are hashed into shared partitions of roughly this size.
PARTITION_BYTES = 16 << 20


def with_folder(df: DataFrame) -> DataFrame:
    """Add a `folder` column with the directory of each row's source file."""
    folder_uri = F.regexp_replace(F.input_file_name(), r"/[^/]*\z", "")
    return df.withColumn(
        "folder", F.url_decode(F.replace(folder_uri, F.lit("+"), F.lit("%2B")))
    )


class _GroupPartitionedCopy:
    """A copy of mirror rows, partitioned so that a group can be dropped by deleting whole folders.

    Large groups get dedicated partitions and small groups share them, so the partition count
    scales with data size rather than with the number of groups. The initial copy is run 1. Each
    release is a further run, which is committed once its group-to-partition mapping is written.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: str, path_column: str
    ) -> None:
        self._rows = Table(spark, path, f"{fields}, group string", partition_by="group")
        self._places = Table(
            spark, f"{path}_places", "grp string, group string, gone boolean"
        )
        self._grp = path_group(F.col(path_column)).alias("grp")

    def tables(self) -> list[str]:
        """Return the paths of the data table and the group-to-partition mapping table."""
        return [self._rows.path, self._places.path]

    def store(self, df: DataFrame, sizes: DataFrame, size_col: Column) -> None:
        """Write the initial copy of `df`.

        `sizes` has the same paths as `df` but is cheaper to evaluate `size_col` on.
        """
        grp = F.col("grp")
        is_small = F.col("bytes") < PARTITION_BYTES
        group_sizes, small_totals = measure(
            sizes.groupBy(self._grp).agg(F.sum(size_col).alias("bytes")),
            bytes=F.sum(F.when(is_small, F.col("bytes"))),
        )
        large_groups = group_sizes.filter(~is_small).select(
            grp, safe_folder_name(grp).alias("own")
        )
        bucket = F.pmod(
            F.xxhash64(grp), math.ceil((small_totals["bytes"] or 1) / PARTITION_BYTES)
        )
        joined = lookup_join(df.select("*", self._grp), large_groups, ["grp"], "left")
        partition = F.when(grp.isNull(), safe_folder_name(grp)).otherwise(
            F.coalesce("own", F.hex(bucket))
        )
        self._rows.replace(
            joined.withColumn("group", partition).hint("rebalance", "group"), 1
        )

    def read(self) -> DataFrame:
        """Read the active partitions. Released partitions are pruned and never opened."""
        if committed_run := self._places.last_run():
            filter_active = make_partition_filter(
                self._places.read().filter("NOT gone"), "group"
            )
            return filter_active(self._rows.read(committed_run))
        return self._rows.read(1)

    def release(self, wiped_groups: DataFrame) -> DataFrame:
        """Release `wiped_groups` and return the rows of deletable partitions, with their `folder`.

        Rows that have no newer copy are flagged as `gone`."""
        self._give_up(wiped_groups.select("grp", F.lit(True).alias("wiped")))
        partition_map = self._places.read()
        stored = with_folder(self._rows.read(self._places.last_run())).select(
            "*", self._grp
        )
        active_partitions = partition_map.filter("NOT gone").select("group").distinct()
        deletable = lookup_join(stored, active_partitions, ["group"], "anti")
        return lookup_join(
            deletable, partition_map.filter("gone"), ["grp", "group"], "left"
        )

    def _give_up(self, wiped_groups: DataFrame) -> None:
        """Flag wiped groups as `gone` and move groups sharing their partitions to new ones."""
        committed_run = self._places.last_run()
        partition_map = self._places.read()
        if not committed_run:
            partition_map = (
                self.read()
                .select(self._grp, "group", F.lit(False).alias("gone"))
                .distinct()
            )
        is_wiped = F.col("wiped").isNotNull()
        is_gone = F.col("gone")
        run = max(committed_run, 1)
        partition_map, metrics = measure(
            partition_map.join(wiped_groups, "grp", "left"),
            wiped=F.count_if(is_wiped & ~is_gone),
        )
        if metrics["wiped"]:
            run += 1
            stale_partitions = materialize(
                partition_map.filter(is_wiped & ~is_gone).select("group").distinct()
            )
            new_partition = F.concat(F.lit(f"{run}-"), F.md5("group"))
            affected_rows = make_partition_filter(stale_partitions, "group")(
                self._rows.read(run - 1)
            )
            retained_rows = lookup_join(
                affected_rows.select("*", self._grp), wiped_groups, ["grp"], "anti"
            )
            self._rows.append(retained_rows.withColumn("group", new_partition), run)
            renames = stale_partitions.withColumn("new_name", new_partition)
            partition_map = lookup_join(
                partition_map, renames, ["group"], "left"
            ).withColumn(
                "group", F.coalesce(F.when(~is_wiped, F.col("new_name")), "group")
            )
        if run > committed_run:
            self._places.replace(
                partition_map.withColumn("gone", is_gone | is_wiped), run
            )


class Seed:
    """An existing mirror that bootstraps a store, read in place or copied and partitioned by group.

    Its location is saved in the store's metadata, so later commands only need the store's path.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._note = f"{path}/origin"
        self._files = _GroupPartitionedCopy(
            spark,
            f"{path}/files",
            "file_path string, size_bytes long, content binary",
            "file_path",
        )
        self._lines = _GroupPartitionedCopy(
            spark, f"{path}/lines", LINE_FIELDS, "manifest_path"
        )
        self._origin = read_metadata(spark, self._note)

    def __bool__(self) -> bool:
        return bool(self._origin)

    def tables(self) -> list[str]:
        """Return the table paths of a copied seed."""
        return [*self._files.tables(), *self._lines.tables()]

    def plant(self, files_path: str | None, lines_path: str | None, copy: bool) -> None:
        """Initialize the seed from mirror files and the manifest lines that describe them.

        Without `lines_path`, the lines are read from the manifests in `files_path`.
        """
        locations = [
            location and qualify_path(self._spark, location)
            for location in (files_path, lines_path)
        ]
        origin = dict(zip(("files", "lines"), locations))
        if self:
            if any(origin[kind] not in (None, self._origin[kind]) for kind in origin):
                raise ValueError(f"the mirror already has another seed: {self._origin}")
            return
        self._origin = origin | {"copied": False}
        if copy:
            self._copy(self.files(), self.lines())
            self._origin["copied"] = True
        write_metadata(self._spark, self._note, self._origin)

    def files(self) -> DataFrame:
        """Return one row per `file_path`, suitable as input to `sources.files.with_content`."""
        if not self or self._origin["copied"] or not self._origin["files"]:
            return self._files.read()
        return read_input(self._spark, "mirror_files", self._origin["files"])

    def manifests(self) -> DataFrame:
        """Return `manifest_path` and `manifest_bytes` for the seed's manifest files."""
        manifest_files = with_content(
            self.files().filter(is_mirrored_manifest(F.col("file_path")))
        )
        return manifest_files.select("file_path", "content").toDF(
            "manifest_path", "manifest_bytes"
        )

    def lines(self) -> DataFrame:
        """Return the manifest lines, using the same paths as the files."""
        if not self or self._origin["copied"]:
            return self._lines.read()
        location = self._origin["lines"] or self._origin["files"]
        if not is_table(location):
            return read_manifest_tree(self._spark, location, MIRROR_ROOT)
        if self._origin["lines"]:
            return read_input(self._spark, "manifest_rows", location)
        return manifest_lines(self.manifests(), "manifest_path")

    def release(self, wiped_groups: DataFrame) -> DataFrame:
        """Release a copied seed's data for `wiped_groups`, as `Mirror.release` does."""
        if self and self._origin["copied"]:
            deletable = union_lines(
                copy.release(wiped_groups) for copy in (self._files, self._lines)
            )
        else:
            deletable = with_folder(self._files.read().limit(0)).withColumn(
                "gone", F.lit(True)
            )
        removed_path = F.when(F.col("gone"), F.col("file_path"))
        return deletable.select("folder", removed_path.alias("file_path"), "size_bytes")

    def _copy(self, files: DataFrame, lines: DataFrame) -> None:
        loaded_files = with_content(files).withColumn(
            "size_bytes", F.octet_length("content")
        )
        # A directory listing already has the sizes; using it avoids reading each file twice.
        file_sizes = files if "size_bytes" in files.columns else loaded_files
        self._files.store(
            loaded_files,
            file_sizes,
            F.octet_length("file_path") + F.zeroifnull("size_bytes"),
        )
        self._lines.store(lines, lines, estimate_row_bytes(lines.schema))
