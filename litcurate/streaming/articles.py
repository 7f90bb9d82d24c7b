"""Streaming jobs for article content: full-text packages, article sets and abstracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litcurate.operators import corpus
from litcurate.operators.joins import lookup_join
from litcurate.operators.packages import get_latest_members, select_member_contents
from litcurate.operators.ranking import last_per_key
from litcurate.operators.search import TermMatcher
from litcurate.plans.compaction import ArticleStore
from litcurate.scratch import cached
from litcurate.session import run_concurrently
from litcurate.sinks.tables import Table
from litcurate.sources import documents
from litcurate.sources.archives import MEMBER_FIELDS, parse_archives
from litcurate.streaming.base import StreamingJob


def _repartition_small_batch(batch: DataFrame) -> DataFrame:
    """Repartition a batch with few partitions so that its documents are parsed on all cores."""
    parallelism = batch.sparkSession.sparkContext.defaultParallelism
    return (
        batch.repartition(parallelism)
        if 2 * batch.rdd.getNumPartitions() < parallelism
        else batch
    )


class PackageStream(StreamingJob):
    """Maintains the latest full text per path from packages that may arrive out of order.

    Content is written once, in the batch that delivers it. Only the small metadata table that
    tracks the latest archive member per path is ever shuffled or rewritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self._contents = Table(
            spark,
            f"{path}/contents",
            f"run int, grp string, manifest_name string, {MEMBER_FIELDS}",
        )
        metadata_schema = StructType(
            [field for field in self._contents.schema if field.name != "content"]
        )
        self._members = Table(spark, f"{path}/members", metadata_schema)
        self._quarantine = Table(
            spark,
            f"{path}/quarantine",
            "manifest_name string, reason string, size_bytes long, content binary, run int",
        )

    def absorb(self, batch: DataFrame, run: int) -> None:
        with cached(
            parse_archives(_repartition_small_batch(batch)).withColumn(
                "run", F.lit(run)
            )
        ) as parsed:
            rejected_archives = documents.rejected(parsed, "manifest_name", "run")
            run_concurrently(
                batch.sparkSession,
                lambda: self._contents.append(documents.records(parsed), run),
                lambda: self._quarantine.append(rejected_archives, run),
            )
        self._members.append(
            get_latest_members(self._contents.last_written().drop("content")), run
        )

    def compact(self) -> None:
        self._members.replace(self.result(), self._members.last_run())

    def result(self) -> DataFrame:
        """Return the latest archive member per path, with its content size and digest."""
        return get_latest_members(self._members.read())

    def contents(self, members: DataFrame) -> DataFrame:
        """Return the given rows of `result` with their content."""
        return select_member_contents(
            self._contents.read(), members, ["run", "manifest_name", "member_no"]
        )

    def quarantined(self) -> DataFrame:
        """Return the archives that could not be read completely."""
        return last_per_key(self._quarantine.read(), ["manifest_name"], ["run"])


class ArticleSetStream(StreamingJob):
    """Ingests a stream of article sets into an article store.

    The store skips sets that it has already processed, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self.store = ArticleStore(spark, path)

    def absorb(self, batch: DataFrame, run: int) -> None:
        self.store.compact(_repartition_small_batch(batch))

    def result(self) -> DataFrame:
        """Return each stored article with its number of copies and of sets that contain it."""
        grouped_by_pmid = self.store.membership().groupBy("pmid")
        counts = grouped_by_pmid.agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("file_name").alias("n_sets"),
        )
        return counts.join(self.store.articles(), "pmid")


def _filter_latest_revisions(hits: DataFrame) -> DataFrame:
    latest_revisions = hits.groupBy("pmid").agg(F.max("revision").alias("revision"))
    return lookup_join(
        hits, latest_revisions, ["pmid", "revision"], "left_semi"
    ).distinct()


class SavedSearchStream(StreamingJob):
    """Maintains the hits for a fixed term list from a stream of revisions and deletions.

    Each revision is stored as a marker row with a null term alongside its hits. For a deletion or
    a revision without matches, this row acts as a tombstone for the hits of earlier revisions.
    """

    def __init__(self, spark: SparkSession, path: str, terms: DataFrame) -> None:
        super().__init__(path)
        self._matcher = TermMatcher(terms)
        self._hits = Table(
            spark, f"{path}/hits", "term string, pmid long, revision int"
        )

    def absorb(self, batch: DataFrame, run: int) -> None:
        hits = self._matcher.match(
            corpus.tokenize_articles(corpus.get_current_articles(batch), "revision")
        )
        revision_markers = batch.groupBy("pmid").agg(
            F.max("revision").alias("revision")
        )
        self._hits.append(
            hits.unionByName(revision_markers, allowMissingColumns=True), run
        )

    def compact(self) -> None:
        self._hits.replace(
            _filter_latest_revisions(self._hits.read()), self._hits.last_run()
        )

    def result(self) -> DataFrame:
        latest_hits = _filter_latest_revisions(self._hits.read())
        return latest_hits.dropna(subset=["term"]).select("term", "pmid", "revision")
