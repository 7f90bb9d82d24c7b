"""Build the catalog and its history, and update the catalog incrementally from the mirror."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators.catalog import (
    DATE_ORDER,
    PATH_ORDER,
    get_latest_lines,
    build_live_catalog,
    select_live_entries,
    get_precedence_order,
    union_lines,
)
from litcurate.operators.history import build_validity_periods
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import last_per_key
from litcurate.plans.mirror import Mirror, find_mirror, sync_mirror
from litcurate.session import run_concurrently
from litcurate.sinks.tables import BucketedTable, Table, save_table
from litcurate.sizing import repartition_if_single_split
from litcurate.sources.inputs import is_table, read_input
from litcurate.sources.manifests import (
    LINE_FIELDS,
    manifest_lines,
    read_manifest_tree,
    rejected_manifests,
)

log = logging.getLogger(__name__)

CATALOG_COLUMNS = (
    "pmid",
    "article_file",
    "citation",
    "accession_id",
    "last_updated",
    "license",
    "retracted",
    "manifest_path",
    "line_no",
    "article_path",
)
_LINEAGE_COLUMNS = ("run", "grp", "manifest_path")


def read_lines(
    spark: SparkSession, manifests: str, display_root: str | None = None
) -> DataFrame:
    """Read manifest lines from a synced mirror, a directory tree, or a table.

    Raises for any other folder. For a tree, `display_root` replaces the root in returned paths.
    """
    if is_table(manifests):
        return read_input(spark, "manifest_rows", manifests)
    if mirror := find_mirror(spark, manifests):
        return mirror.lines()
    return read_manifest_tree(spark, manifests, display_root)


def build_catalog(
    spark: SparkSession, manifests: str, output: str, order: str = PATH_ORDER
) -> DataFrame:
    """Write the catalog of a mirror's current, non-retracted articles to `output/catalog`."""
    catalog = build_live_catalog(read_lines(spark, manifests), order).select(
        *CATALOG_COLUMNS
    )
    table = BucketedTable(spark, f"{output}/catalog", catalog.schema, "pmid")
    table.replace(catalog)
    return table.read()


def build_history(spark: SparkSession, manifests: str, output: str) -> DataFrame:
    """Write each article's validity periods to `output/history`."""
    return save_table(
        build_validity_periods(read_lines(spark, manifests)), f"{output}/history"
    )


class StoredCatalog:
    """The `catalog` table: each batch's latest manifest line per article, including retractions.

    The table is bucketed by pmid. Daily batches are appended without rewriting existing rows, and
    neither deduplicating by article nor joining with the search hits shuffles the catalog.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{LINE_FIELDS}, line_order string, synced int"
        self.table = BucketedTable(spark, f"{path}/catalog", schema, "pmid")

    def add(
        self, lines: DataFrame, order: str = PATH_ORDER, sync_run: int | None = None
    ) -> None:
        """Append lines, which may arrive in any order. Re-adding lines does not affect `entries`."""
        self.table.append(self._winners(lines, order, sync_run))

    def rebuild(
        self, lines: DataFrame, order: str = PATH_ORDER, sync_run: int | None = None
    ) -> None:
        """Overwrite the catalog from the given lines. Required when lines have been removed."""
        self.table.replace(self._winners(lines, order, sync_run))

    def entries(self) -> DataFrame:
        """Return one current, non-retracted row per article. Also reads `build_catalog` output."""
        date_col, *path_keys = get_precedence_order(DATE_ORDER)
        date_key = F.when(F.col("line_order") == DATE_ORDER, date_col)
        latest = last_per_key(self.table.read(), ["pmid"], [date_key, *path_keys])
        return select_live_entries(latest).select(*CATALOG_COLUMNS)

    @staticmethod
    def _winners(lines: DataFrame, order: str, sync_run: int | None) -> DataFrame:
        metadata_columns = {
            "line_order": F.lit(order),
            "synced": F.lit(sync_run).cast("int"),
        }
        return get_latest_lines(lines, order).withColumns(metadata_columns)


def _update_incrementally(
    table: Table, parse: Callable[..., DataFrame], mirror: Mirror
) -> DataFrame:
    """Append rows from newly landed manifests to a table, and drop the rows of wiped groups."""
    table_run = table.last_run()
    mirror_run = mirror.last_run()
    has_landed, has_wiped = (
        mirror.news(table_run) if table_run else (mirror_run > 0, False)
    )
    if has_landed or has_wiped:
        new_rows = parse(
            repartition_if_single_split(
                mirror.landed().filter(F.col("run") > table_run)
            ),
            *_LINEAGE_COLUMNS,
        )
        if has_wiped:
            table.replace(
                mirror.surviving(table.read()).unionByName(new_rows), mirror_run
            )
        else:
            table.append(new_rows, mirror_run)
    return table.read()


class DailyCatalog:
    """A catalog updated incrementally from a mirror, at a cost proportional to each sync's new data.

    Each landed manifest is parsed once, into `manifest_lines` or `rejected_manifests`. These tables
    share the mirror's run numbers, so they catch up on any syncs missed after an interruption. New
    lines are appended to the `StoredCatalog`. It is rebuilt only when lines have been removed,
    since they may have superseded others.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = Table(
            spark, f"{path}/manifest_lines", f"run int, grp string, {LINE_FIELDS}"
        )
        self._rejects = Table(
            spark,
            f"{path}/rejected_manifests",
            "run int, grp string, manifest_path string, reason string",
        )
        self._catalog = StoredCatalog(spark, path)
        self._winners = self._catalog.table

    def entries(self) -> DataFrame:
        """Return one current, non-retracted row per article."""
        if not self._winners.last_run():
            raise FileNotFoundError(
                f"no catalog has been stored at {self._winners.path}"
            )
        return self._catalog.entries()

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition rows with the catalog by pmid, so joining with `entries` needs no shuffle."""
        return self._winners.aligned(df)

    def rejected(self) -> DataFrame:
        """Return the landed manifests that could not be decoded, with the reason."""
        return self._rejects.read().select("manifest_path", "reason")

    def follow(self, mirror: Mirror, order: str = PATH_ORDER) -> None:
        """Apply the changes from the mirror's syncs. Writes nothing if there are no changes."""
        _, reject_count = run_concurrently(
            mirror.spark,
            lambda: _update_incrementally(self._lines, manifest_lines, mirror),
            lambda: _update_incrementally(
                self._rejects, rejected_manifests, mirror
            ).count(),
        )
        if reject_count:
            log.warning(
                "%d rejected manifests are listed in %s",
                reject_count,
                self._rejects.path,
            )
        since_run = self._reflected_sync(order)
        has_landed, has_wiped = mirror.news(since_run) if since_run else (True, True)
        new_lines = self._lines.read().filter(F.col("run") > since_run)
        if has_wiped or (has_landed and self._landed_on_winners(mirror, since_run)):
            seed_lines = [mirror.still_held(mirror.seed.lines())] if mirror.seed else []
            lines = union_lines([self._lines.read(), *seed_lines])
            self._catalog.rebuild(lines, order, mirror.last_run())
        elif has_landed and not new_lines.isEmpty():
            self._catalog.add(new_lines, order, mirror.last_run())
        log.info(
            "the catalog in %s reflects sync %d", self._winners.path, mirror.last_run()
        )

    def _reflected_sync(self, order: str) -> int:
        """Return the last sync recorded in the catalog, or 0 if it was built with another order."""
        if not self._winners.last_run():
            return 0
        stored = self._winners.read().filter(F.col("line_order") == order)
        return stored.agg(F.zeroifnull(F.max("synced"))).first()[0]

    def _landed_on_winners(self, mirror: Mirror, since_run: int) -> bool:
        """Check whether a new manifest overwrote a seed manifest that the catalog references."""
        new_paths = (
            mirror.landed().filter(F.col("run") > since_run).select("manifest_path")
        )
        stored_paths = self._winners.read().select("manifest_path").distinct()
        return not lookup_join(
            stored_paths, new_paths, ["manifest_path"], "left_semi"
        ).isEmpty()


def refresh_catalog(
    spark: SparkSession,
    listings: str,
    packages: str,
    output: str,
    seed: str | None = None,
    seed_manifests: str | None = None,
    groups: Sequence[str] | None = None,
    order: str = PATH_ORDER,
) -> DataFrame:
    """Run the daily refresh: sync `output/mirror`, then update `output/catalog` from it.

    `seed` and `seed_manifests` are the files and manifest lines of a mirror that existed before
    the first run.
    """
    mirror = sync_mirror(
        spark, listings, packages, f"{output}/mirror", seed, seed_manifests, groups
    )
    catalog = DailyCatalog(spark, output)
    catalog.follow(mirror, order)
    return catalog.entries()
