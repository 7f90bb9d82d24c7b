"""Keep a local mirror of the server's full-text packages up to date."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import safe_folder_name, mirror_path, path_group
from litcurate.operators import landing
from litcurate.operators.catalog import union_lines
from litcurate.operators.joins import lookup_join, make_partition_filter, prefilter
from litcurate.operators.landing import LANDED, MANIFEST_MEMBER_NO
from litcurate.operators.packages import PACKAGE_KEY, compute_file_changes
from litcurate.operators.ranking import last_per_key
from litcurate.plans.seed import Seed, with_folder
from litcurate.scratch import materialize, measure, observe
from litcurate.sinks.tables import Table
from litcurate.sources.archives import parse_archives
from litcurate.sources.documents import select_verdicts
from litcurate.sources.files import with_content
from litcurate.sources.inputs import is_table, read_input
from litcurate.sources.manifests import manifest_lines

log = logging.getLogger(__name__)

# Below this size, writing and listing a dedicated partition costs more than unpacking the archive.
DEDICATED_PARTITION_BYTES = 1 << 20

_FILE_COLUMNS = ("file_path", "written_by", "size_bytes", "sha256")
_MEMBER_KEY = ["file_path", "unpacked_in", "manifest_name", "member_no"]
_INVENTORY_SCHEMA = (
    "package string, unpacked_in int, grp string, manifest_name string, fingerprint long, "
    "verdict string, member_no int, article_file string, size_bytes long, sha256 string"
)


def _with_digest(files: DataFrame) -> DataFrame:
    size = F.octet_length("content").cast("long")
    return files.withColumns({"size_bytes": size, "sha256": F.sha2("content", 256)})


def _members_to_files(members: DataFrame) -> DataFrame:
    path = mirror_path(F.col("grp"), F.col("article_file"))
    return members.filter(F.col("verdict").isNull()).withColumn("file_path", path)


def _manifests_to_files(packages: DataFrame) -> DataFrame:
    column_mapping = {"manifest_path": "file_path", "manifest_bytes": "content"}
    return packages.withColumnsRenamed(column_mapping).withColumn(
        "member_no", F.lit(MANIFEST_MEMBER_NO)
    )


def _prefilter_by_path(
    files: DataFrame, requested_paths: DataFrame | None
) -> DataFrame:
    return (
        files
        if requested_paths is None
        else prefilter(files, requested_paths, "file_path")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = last_per_key(versions, ["file_path"], ["run", "step", "member_no"])
    return latest.withColumn("written_by", F.col("manifest_name"))


class Mirror:
    """A mirror stored as three tables, layered over an optional initial `seed`.

    `members` holds the unpacked archives, each written once, partitioned by `package`. `inventory`
    has the same rows without their content. `packages` is written last and holds each planned
    package's outcome and manifest. A member is visible only once its package is marked as landed
    there, and only until its group is next wiped. As a result, sync cost scales with the new data,
    an interrupted sync has no visible effect, and a wiped snapshot is freed as whole partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.seed = Seed(spark, f"{path}/seed")
        self._members = Table(
            spark, f"{path}/members", f"{_INVENTORY_SCHEMA}, content binary", "package"
        )
        self._inventory = Table(spark, f"{path}/inventory", _INVENTORY_SCHEMA)
        self._packages = Table(
            spark,
            f"{path}/packages",
            "run int, grp string, step int, manifest_name string, wipe boolean, outcome string, "
            "stamp long, fingerprint long, unpacked_in int, verdict string, manifest_bytes binary",
        )

    def tables(self) -> list[str]:
        """Return the paths of the three mirror tables and the seed's tables."""
        table_paths = [
            table.path for table in (self._members, self._inventory, self._packages)
        ]
        return [*table_paths, *self.seed.tables()]

    def last_run(self) -> int:
        """Return the number of completed syncs."""
        return self._packages.last_run()

    def sync(
        self,
        listings: DataFrame,
        packages: DataFrame,
        groups: Sequence[str] | None = None,
    ) -> DataFrame:
        """Land the listed packages that are missing from the mirror and return their outcomes.

        A group with a new baseline is wiped first. Its packages land in order up to the first
        bad one, without affecting other groups. An archive that an earlier sync unpacked or
        rejected is re-read only if it was redelivered, and unpacked again only if it changed.
        """
        run = self.last_run() + 1
        if groups is not None:
            listings = listings.filter(F.col("grp").isin(*groups))
        packages = landing.with_delivery_stamps(packages)
        needs_unpacking = F.col("due") & F.col("verdict").isNull()
        plan, plan_metrics = measure(
            self._plan(listings, packages).withColumn(
                "due", landing.is_ready_to_land()
            ),
            unopened=F.count_if(needs_unpacking),
            wipes=F.count_if("wipe"),
        )
        ready_packages = landing.select_planned_packages(packages, plan.filter("due"))
        groups_to_wipe = plan.filter("wipe").select("grp").distinct()
        if plan_metrics["unopened"]:
            to_unpack = landing.select_planned_packages(
                packages, plan.filter(needs_unpacking)
            )
            verdicts = self._unpack(to_unpack, run)
            merged_columns = {
                name: F.coalesce(F.col("new")[name], name)
                for name in verdicts.columns[1:]
            }
            updates = verdicts.select(
                "manifest_name", F.struct(*merged_columns).alias("new")
            )
            plan = plan.join(updates, "manifest_name", "left").withColumns(
                merged_columns
            )

        manifest_if_landed = F.when(F.col("outcome") == LANDED, F.col("manifest_bytes"))
        outcomes, observation = observe(
            plan.withColumns({"run": F.lit(run), "outcome": landing.outcome()})
            .join(
                ready_packages.select("manifest_name", "manifest_bytes"),
                "manifest_name",
                "left",
            )
            .withColumn("manifest_bytes", manifest_if_landed),
            **landing.build_outcome_aggregates(),
        )
        if plan_metrics["wipes"] and run > 1:
            retained = lookup_join(
                self._packages.read(), groups_to_wipe, ["grp"], "left_anti"
            )
            self._packages.replace(union_lines([retained, outcomes]), run)
        else:
            self._packages.append(outcomes, run)
        log.info("landed %(landed)d of %(planned)d planned packages", observation.get)
        if observation.get["bad"]:
            log.warning(
                "%d bad packages are listed in %s",
                observation.get["bad"],
                self._packages.path,
            )
        return (
            self._packages.last_written()
            .filter(F.col("run") == run)
            .drop("manifest_bytes")
        )

    def news(self, since: int) -> tuple[bool, bool]:
        """Return whether any package landed and whether any group was wiped after run `since`."""
        recent = self._packages.read().filter(F.col("run") > since)
        any_landed, any_wiped = recent.agg(
            F.bool_or(F.col("outcome") == LANDED), F.bool_or("wipe")
        ).first()
        return bool(any_landed), bool(any_wiped)

    def wiped_groups(self, through: int | None = None) -> DataFrame:
        """Return the rebuilt groups, with the run of each group's latest wipe as `wiped_in`."""
        wipes = self._packages.read(through).filter("wipe")
        return wipes.groupBy("grp").agg(F.max("run").alias("wiped_in"))

    def surviving(self, df: DataFrame, through: int | None = None) -> DataFrame:
        """Return rows whose `grp` has not been wiped since their `run`. Seed rows have run 0."""
        with_wipe_run = lookup_join(df, self.wiped_groups(through), ["grp"], "left")
        return with_wipe_run.filter(F.col("run") >= F.zeroifnull("wiped_in")).drop(
            "wiped_in"
        )

    def landed(self, through: int | None = None) -> DataFrame:
        """Return the landed packages that have not since been wiped, with their `manifest_path`."""
        packages = self._packages.read(through).filter(F.col("outcome") == LANDED)
        path = mirror_path(F.col("grp"), F.col("manifest_name"))
        return packages.withColumn("manifest_path", path)

    def still_held(self, seed_rows: DataFrame) -> DataFrame:
        """Return seed manifests or lines whose `manifest_path` was not wiped or overwritten."""
        landed_paths = self.landed().select("manifest_path")
        not_overwritten = lookup_join(
            seed_rows, landed_paths, ["manifest_path"], "left_anti"
        )
        origin_columns = {"run": F.lit(0), "grp": path_group(F.col("manifest_path"))}
        return self.surviving(not_overwritten.withColumns(origin_columns))

    def lines(self) -> DataFrame:
        """Return the lines of all readable manifests currently in the mirror."""
        lines = manifest_lines(self.landed(), "manifest_path")
        return (
            union_lines([lines, self.still_held(self.seed.lines())])
            if self.seed
            else lines
        )

    def files(self, through: int | None = None) -> DataFrame:
        """Return each file's path, size, digest and source package (`written_by`)."""
        through = self.last_run() if through is None else through
        versions = self._written(self.landed(through), through)
        if self.seed:
            seed = _with_digest(with_content(self._seed_files(through)))
            versions = union_lines([versions, seed.drop("content")])
        return _get_latest_versions(versions).select(*_FILE_COLUMNS)

    def contents(self, requested_paths: DataFrame | None = None) -> DataFrame:
        """Return `file_path` and `content` for all files, or prefiltered to `requested_paths`.

        The prefilter may let a few other paths through. The latest version of each path is
        resolved from the inventory. Spark then reads only the partitions containing one and drops
        their few outdated members in place, so no current text is shuffled.
        """
        through, landed = self.last_run(), self.landed()
        current = materialize(
            _get_latest_versions(self._written(landed, through, requested_paths))
        )
        prune_partitions = make_partition_filter(current, "package")
        inventory_files, member_files = (
            _prefilter_by_path(
                _members_to_files(prune_partitions(table.read(through))),
                requested_paths,
            )
            for table in (self._inventory, self._members)
        )
        outdated = inventory_files.join(current, _MEMBER_KEY, "left_anti").select(
            _MEMBER_KEY
        )
        manifest_paths = current.filter(
            F.col("member_no") == MANIFEST_MEMBER_NO
        ).select("file_path")
        sources = [
            lookup_join(member_files, outdated, _MEMBER_KEY, "left_anti", sparse=True),
            lookup_join(
                _manifests_to_files(landed),
                manifest_paths,
                ["file_path"],
                "semi",
                sparse=True,
            ),
        ]
        if self.seed:
            synced_paths = current.select("file_path")
            remaining_paths = (
                None
                if requested_paths is None
                else requested_paths.join(synced_paths, "file_path", "left_anti")
            )
            seed = self._seed_files(through, remaining_paths)
            sources.append(
                with_content(
                    lookup_join(seed, synced_paths, ["file_path"], "anti", True)
                )
            )
        return union_lines(source.select("file_path", "content") for source in sources)

    def changes(self, run: int | None = None) -> DataFrame:
        """Return the article files added, changed or removed by a sync (default: the latest).

        This reads the state before that sync, so call it before releasing the replaced data.
        """
        run = self.last_run() if run is None else run
        written = _get_latest_versions(
            self._written(self.landed(run).filter(F.col("run") == run), run)
        )
        wiped = self.wiped_groups(run).filter(F.col("wiped_in") == run)
        return compute_file_changes(self.files(run - 1), written, wiped)

    def release(self) -> DataFrame:
        """Release unreferenced members. Returns `(folder, file_path, size_bytes)` for the rows of
        partitions that can then be deleted, with a null path for members that were relocated.
        """
        package_key = ["manifest_name", "unpacked_in"]
        retained_packages = materialize(
            self.landed().select(package_key).union(self._waiting().select(package_key))
        )
        self._forget_all_but(retained_packages)
        through = self.last_run()
        active_partitions = self._inventory.read(through).select("package").distinct()
        unreferenced = lookup_join(
            with_folder(self._members.read(through)),
            active_partitions,
            ["package"],
            "anti",
        )
        flagged = lookup_join(
            unreferenced,
            retained_packages.withColumn("moved", F.lit(True)),
            package_key,
            "left",
        )
        path = F.when(
            F.isnull("moved"), mirror_path(F.col("grp"), F.col("article_file"))
        )
        released_members = flagged.select(
            "folder", path.alias("file_path"), "size_bytes"
        )
        return released_members.union(self.seed.release(self.wiped_groups()))

    def _forget_all_but(self, retained_packages: DataFrame) -> None:
        """Remove all other packages from the inventory, in a separate run that lands nothing.

        Retained members that share a partition with a removed package move to a new partition.
        The inventory is written last, because a partition is only read once it is listed there.
        """
        run = self.last_run() + 1
        inventory = self._inventory.read(run - 1)
        obsolete = lookup_join(
            inventory, retained_packages, retained_packages.columns, "anti"
        )
        stale_partitions, metrics = measure(
            obsolete.select("package").distinct(), partitions=F.count("*")
        )
        if not metrics["partitions"]:
            return
        new_partition = F.concat(F.lit(f"{run}-"), F.md5("package"))
        select_stale = make_partition_filter(stale_partitions, "package")
        moved_members, moved_inventory = (
            lookup_join(
                select_stale(df), retained_packages, retained_packages.columns
            ).withColumn("package", new_partition)
            for df in (self._members.read(run - 1), inventory)
        )
        unchanged_inventory = lookup_join(
            inventory, stale_partitions, ["package"], "anti"
        )
        self._members.append(moved_members, run)
        self._packages.append(self._packages.read(0), run)
        self._inventory.replace(unchanged_inventory.unionByName(moved_inventory), run)

    def _plan(self, listings: DataFrame, packages: DataFrame) -> DataFrame:
        """Return the packages to land, with archive metadata recorded by earlier syncs.

        A group whose rebuild was interrupted is replanned from the start. If its landed packages
        match the start of that plan, a wipe would be a no-op, so the rebuild resumes instead.
        """
        through = self.last_run()
        plan = landing.build_sync_plan(
            listings, self._manifest_paths(through), packages
        )
        if not through:
            empty_metadata = self._packages.read().select(
                "fingerprint", "unpacked_in", "verdict"
            )
            return union_lines([plan, empty_metadata])
        plan = self._recognised(plan, packages)
        landed = self.landed().drop("manifest_bytes")
        unplanned = landed.join(
            plan, [*PACKAGE_KEY, "step", "fingerprint"], "left_anti"
        )
        resumable_groups = self.wiped_groups().join(
            unplanned.select("grp").distinct(), "grp", "left_anti"
        )
        not_wiped = F.lit(False).alias("wipe")
        join_keys = [*PACKAGE_KEY, "fingerprint"]
        pending_metadata = self._waiting().select(
            *join_keys, not_wiped, "unpacked_in", "verdict"
        )
        return (
            lookup_join(plan, resumable_groups, ["grp"], "left")
            .withColumn("wipe", F.col("wipe") & F.col("wiped_in").isNull())
            .join(
                landed.select(*PACKAGE_KEY, not_wiped),
                [*PACKAGE_KEY, "wipe"],
                "left_anti",
            )
            .join(pending_metadata, [*join_keys, "wipe"], "left")
        )

    def _recognised(self, plan: DataFrame, packages: DataFrame) -> DataFrame:
        """Add the `fingerprint` of each planned package that an earlier sync has opened.

        The stored fingerprint is reused if the delivery stamp is unchanged. Only the remaining
        packages are read and rehashed.
        """
        fingerprinted = self._packages.read().filter(F.col("fingerprint").isNotNull())
        last_seen = last_per_key(fingerprinted, ["manifest_name"], ["run"]).select(
            "manifest_name", F.col("stamp").alias("seen_as"), "fingerprint"
        )
        is_unchanged = F.coalesce(F.col("stamp") == F.col("seen_as"), F.lit(False))
        needs_rehash = F.col("fingerprint").isNotNull() & ~is_unchanged
        plan, metrics = measure(
            plan.join(last_seen, "manifest_name", "left"),
            doubts=F.count_if(needs_rehash),
        )
        if not metrics["doubts"]:
            return plan
        rehashed = landing.select_planned_packages(
            packages, plan.filter(needs_rehash)
        ).select("manifest_name", landing.fingerprint(packages).alias("hashed"))
        current_fingerprint = F.when(is_unchanged, F.col("fingerprint")).otherwise(
            F.col("hashed")
        )
        joined = plan.join(rehashed, "manifest_name", "left")
        return materialize(joined.withColumn("fingerprint", current_fingerprint))

    def _waiting(self) -> DataFrame:
        """Return the packages that did not land in their group's latest sync."""
        packages = self._packages.read().drop("manifest_bytes")
        latest_runs = packages.groupBy("grp").agg(F.max("run").alias("run"))
        return lookup_join(
            packages.filter(F.col("outcome") != LANDED), latest_runs, ["grp", "run"]
        )

    def _unpack(self, packages: DataFrame, run: int) -> DataFrame:
        """Unpack, hash and store package members in one pass, and return each archive's verdict.

        Small archives unpacked by the same task share a partition. This avoids shuffling text and
        ensures each partition is written by a single task, whatever the task and package counts.
        """
        metadata_columns = {
            "fingerprint": landing.fingerprint(packages),
            "unpacked_in": F.lit(run),
        }
        members = parse_archives(
            packages.withColumns(metadata_columns),
            ["manifest_name", "grp", *metadata_columns],
        )
        is_large = F.col("document_bytes") >= DEDICATED_PARTITION_BYTES
        shared_suffix = F.hex(F.spark_partition_id())
        suffix = F.when(is_large, safe_folder_name(F.col("manifest_name"))).otherwise(
            shared_suffix
        )
        partition_name = F.concat(F.lit(f"{run}-"), suffix)
        self._members.append(members.withColumn("package", partition_name), run)
        self._inventory.append(self._members.last_written(), run)
        return select_verdicts(
            self._inventory.last_written(), "manifest_name", *metadata_columns
        )

    def _seed_files(
        self, through: int, requested_paths: DataFrame | None = None
    ) -> DataFrame:
        origin_columns = {"grp": path_group(F.col("file_path")), "run": F.lit(0)}
        files = _prefilter_by_path(self.seed.files(), requested_paths).withColumns(
            origin_columns
        )
        return self.surviving(files, through) if through else files

    def _manifest_paths(self, through: int) -> DataFrame:
        """Return a superset of the mirror's manifest paths, without reading the members."""
        paths = self.landed(through).select(F.col("manifest_path").alias("file_path"))
        return (
            paths.union(self._seed_files(through).select("file_path"))
            if self.seed
            else paths
        )

    def _written(
        self,
        packages: DataFrame,
        through: int,
        requested_paths: DataFrame | None = None,
    ) -> DataFrame:
        """Return metadata for every file the packages wrote: members first, then manifests."""
        join_keys = ["unpacked_in", "manifest_name"]
        members = _prefilter_by_path(
            _members_to_files(self._inventory.read(through)), requested_paths
        )
        articles = lookup_join(
            members, packages.select(*join_keys, "run", "step"), join_keys
        )
        written = union_lines(
            [
                articles,
                _with_digest(
                    _prefilter_by_path(_manifests_to_files(packages), requested_paths)
                ),
            ]
        )
        return written.select(
            *_MEMBER_KEY, "package", "size_bytes", "sha256", "run", "step"
        )


def open_mirror(
    spark: SparkSession,
    mirror: str,
    seed: str | None = None,
    seed_manifests: str | None = None,
    copy_seed: bool = False,
) -> Mirror:
    """Open the mirror in the folder `mirror`, initialising a new one from the seed if given."""
    store = Mirror(spark, mirror)
    if seed or seed_manifests:
        if store.last_run() and not store.seed:
            raise ValueError(
                f"{mirror} has been synced without a seed and cannot take one now"
            )
        store.seed.plant(seed, seed_manifests, copy_seed)
    return store


def find_mirror(spark: SparkSession, location: str) -> Mirror | None:
    """Return the sync-managed mirror at `location` or in its daily-run subfolder, else None."""
    folders = [] if is_table(location) else [location, f"{location}/mirror"]
    stores = (Mirror(spark, folder) for folder in folders)
    return next((store for store in stores if store.seed or store.last_run()), None)


def read_files(
    spark: SparkSession, location: str, requested_paths: DataFrame
) -> DataFrame:
    """Read the content of each requested file_path from a sync-managed mirror, a directory tree
    or a table. The filter is approximate, so a few other files may be included."""
    if mirror := find_mirror(spark, location):
        return mirror.contents(requested_paths)
    return with_content(
        _prefilter_by_path(read_input(spark, "mirror_files", location), requested_paths)
    )


def sync_mirror(
    spark: SparkSession,
    listings: str,
    packages: str,
    mirror: str,
    seed: str | None = None,
    seed_manifests: str | None = None,
    groups: Sequence[str] | None = None,
    copy_seed: bool = False,
) -> Mirror:
    """Bring a mirror up to date from fetched listing pages and packages, for some or all groups.

    The first sync may build on `seed`, an existing mirror on disk or in a table. `seed_manifests`
    supplies its manifest lines if the seed lacks their text. The mirror records both locations and
    reads them in place, unless `copy_seed` copies them into the mirror.
    """
    store = open_mirror(spark, mirror, seed, seed_manifests, copy_seed)
    store.sync(
        read_input(spark, "listings", listings),
        read_input(spark, "packages", packages),
        groups,
    )
    return store
