"""Load fetched article sets into an archive of abstracts that can be indexed and searched."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators import article_sets, corpus
from litcurate.operators.joins import prefilter
from litcurate.operators.ranking import last_per_key
from litcurate.scratch import materialize, measure
from litcurate.sinks.tables import Table
from litcurate.sources.inputs import read_input
from litcurate.sources.tables import SCHEMAS
from litcurate.sources.xml_files import parse_article_descriptions

log = logging.getLogger(__name__)

# Deduplication keeps the most recently fetched record.
_DEDUP_ORDER = ("received_at", "file_name", "position")


class ArticleArchive:
    """Stores the latest record of each article in the `AbstractArchive` format.

    A record is written only if it is newer than the stored one, with the load's run number as its
    revision. The word index therefore sees only changes, even when sets arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        lineage_schema = "file_name string, position int"
        self._records = Table(spark, path, f"{SCHEMAS['abstracts']}, {lineage_schema}")
        self._quarantine = Table(
            spark,
            f"{path.rstrip('/')}_quarantine",
            f"{lineage_schema}, reason string, size_bytes long, content binary, run int",
        )

    def load(self, sets: DataFrame) -> None:
        """Upsert the sets' articles. Malformed sets and records without a pmid are quarantined."""
        parsed = materialize(parse_article_descriptions(sets))
        self._set_aside(article_sets.rejects(parsed))

        run = self._records.last_run() + 1
        incoming = article_sets.copies(parsed).withColumnRenamed(
            "fetched_at", "received_at"
        )
        latest = last_per_key(incoming, ["pmid"], _DEDUP_ORDER)
        if run > 1:
            sort_key = F.struct(*_DEDUP_ORDER)
            stored = corpus.get_latest_revisions(
                prefilter(self._records.read(), incoming, "pmid")
            )
            joined = latest.join(
                stored.select("pmid", sort_key.alias("stored")), "pmid", "left"
            )
            is_newer = F.coalesce(sort_key > F.col("stored"), F.lit(True))
            latest, metrics = measure(joined.filter(is_newer), articles=F.count("*"))
            if not metrics["articles"]:
                return
        self._records.append(
            latest.withColumns({"revision": F.lit(run), "deleted": F.lit(False)})
        )

    def articles(self) -> DataFrame:
        """Return the latest revision of each article."""
        stored = self._records.read()
        return (
            corpus.drop_superseded_revisions(stored)
            if self._records.last_run() > 1
            else stored
        )

    def quarantined(self) -> DataFrame:
        """Return the fully rejected sets (null `position`) and the records without a pmid."""
        return last_per_key(self._quarantine.read(), ["file_name", "position"], ["run"])

    def _set_aside(self, rejects: DataFrame) -> None:
        keys = ["file_name", "position", "reason", "size_bytes"]
        existing_keys = self.quarantined().select(F.struct(*keys).alias("known"))
        new_rejects = rejects.join(
            existing_keys, F.struct(*keys) == F.col("known"), "left_anti"
        )
        new_rejects, metrics = measure(new_rejects, rejects=F.count("*"))
        if metrics["rejects"]:
            run = self._quarantine.last_run() + 1
            self._quarantine.append(new_rejects.withColumn("run", F.lit(run)), run)
            log.warning(
                "%d rejects are listed in %s", metrics["rejects"], self._quarantine.path
            )


def archive_sets(spark: SparkSession, sets: str, archive: str) -> ArticleArchive:
    """Load XML article sets into an archive, from which the word index can be built.

    Rejected input is written to the sibling table `ARCHIVE_quarantine`.
    """
    store = ArticleArchive(spark, archive)
    store.load(read_input(spark, "article_sets", sets))
    return store
