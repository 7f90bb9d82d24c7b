"""Streaming catalog in which a new baseline supersedes its group's previous snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import MIRROR_ROOT
from litcurate.operators.catalog import union_lines
from litcurate.operators.joins import size_aware_join
from litcurate.operators.snapshots import (
    MANIFEST_KEY,
    WITHDRAWAL_FIELDS,
    with_in_force_flag,
    find_withdrawn_articles,
)
from litcurate.plans.catalog import StoredCatalog
from litcurate.scratch import measure
from litcurate.sinks.tables import BucketedTable, Table
from litcurate.sources.manifests import (
    LINE_FIELDS,
    manifest_rejection_reason,
    manifest_lines,
)
from litcurate.streaming.base import StreamingJob

log = logging.getLogger(__name__)


class MirrorStream(StreamingJob):
    """Maintains the catalog of active manifests from streams of manifest files and individual lines.

    The latest line per article is not enough state: when a snapshot is withdrawn, the lines that
    it superseded must take effect again. The `lines` table therefore stores all active lines,
    bucketed by pmid like the catalog. A normal batch only appends to both tables. A batch with
    withdrawals rewrites them bucket by bucket, without a shuffle. The `manifests` table lists the
    active manifests and is written last to commit the batch; it is also used to filter out
    late-arriving lines from a superseded snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, root: str = MIRROR_ROOT) -> None:
        super().__init__(path)
        self._root = root
        self._catalog = StoredCatalog(spark, path)
        self._lines = BucketedTable(
            spark, f"{path}/lines", f"{LINE_FIELDS}, is_whole boolean", "pmid"
        )
        self._rejects = Table(
            spark, f"{path}/rejected_manifests", "manifest_path string, reason string"
        )
        self._withdrawals = Table(
            spark, f"{path}/withdrawals", f"run int, {WITHDRAWAL_FIELDS}"
        )
        self._manifests = Table(
            spark, f"{path}/manifests", "manifest_path string, is_whole boolean"
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Union a `(manifest_path, manifest_bytes)` stream with any number of line streams."""
        file_stream, *line_streams = streams
        rejection_reason = manifest_rejection_reason(F.col("manifest_bytes"))
        flagged_files = file_stream.withColumns(
            {"is_whole": F.lit(True), "reason": rejection_reason}
        )
        return union_lines(
            [
                flagged_files,
                *(
                    stream.withColumn("is_whole", F.lit(False))
                    for stream in line_streams
                ),
            ]
        )

    def absorb(self, batch: DataFrame, run: int) -> None:
        if self._manifests.last_run() == run:
            return
        batch, metrics = measure(batch, rejects=F.count("reason"))
        if metrics["rejects"]:
            self._rejects.append(batch.dropna(subset=["reason"]), run)
            log.warning(
                "%d manifests are rejected; see %s",
                metrics["rejects"],
                self._rejects.path,
            )
        accepted = batch.filter(F.col("reason").isNull())
        active_manifests, withdrawn_count = self._standing(accepted)

        def filter_active_lines(lines: DataFrame) -> DataFrame:
            return size_aware_join(lines, active_manifests, MANIFEST_KEY, "semi")

        if self._lines.last_run() < run:
            parsed_lines = manifest_lines(accepted.filter("is_whole"), *MANIFEST_KEY)
            self._lines.append(
                filter_active_lines(
                    union_lines([parsed_lines, accepted.filter("NOT is_whole")])
                ),
                run,
            )
        if withdrawn_count:
            active_lines = filter_active_lines(self._lines.read())
            if self._withdrawals.last_run() < run:
                withdrawals = find_withdrawn_articles(
                    self._lines.read(run - 1), active_lines, active_manifests
                )
                self._withdrawals.append(withdrawals.withColumn("run", F.lit(run)), run)
            self._lines.replace(active_lines, run)
            self.compact()
            log.info("batch %d withdrew %d manifests", run, withdrawn_count)
        else:
            self._catalog.add(self._lines.last_written())
        self._manifests.replace(active_manifests, run)

    def compact(self) -> None:
        self._catalog.rebuild(self._lines.read())

    def result(self) -> DataFrame:
        return self._catalog.entries()

    def rejected(self) -> DataFrame:
        """Return the manifests skipped because they could not be decoded, with the reason."""
        return self._rejects.read().distinct()

    def withdrawals(self) -> DataFrame:
        """Return every batch's `find_withdrawn_articles` output, with the batch number as `run`."""
        return self._withdrawals.read()

    def _standing(self, accepted: DataFrame) -> tuple[DataFrame, int]:
        """Return the manifests active after a batch and how many previously active ones it withdrew."""
        previously_active = self._manifests.read().withColumn("held", F.lit(True))
        grouped_by_manifest = union_lines([previously_active, accepted]).groupBy(
            MANIFEST_KEY
        )
        flagged_manifests, metrics = measure(
            with_in_force_flag(
                grouped_by_manifest.agg(F.bool_or("held").alias("held")), self._root
            ),
            withdrawn=F.count_if(F.col("held") & ~F.col("in_force")),
        )
        return (
            flagged_manifests.filter("in_force").select(MANIFEST_KEY),
            metrics["withdrawn"],
        )
