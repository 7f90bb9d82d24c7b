"""Local archive of abstracts, and the word and citation indexes used by searches."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.operators import corpus
from litcurate.operators.citations import clean_links
from litcurate.operators.joins import lookup_join
from litcurate.scratch import measure, observe
from litcurate.sinks.parts import last_run, read_metadata, write_metadata
from litcurate.sinks.tables import Table, bloom_filter_options
from litcurate.sources.inputs import is_table, read_input
from litcurate.sources.tables import SCHEMAS

# A filter or projection applied to a table before any shuffle.
RowFilter = Callable[[DataFrame], DataFrame]

# Below this article count, the postings fill about one row group and are not worth a shuffle.
ARTICLES_TO_CLUSTER = 100_000

_RANGE_PREFIX_LENGTH = 3


def _find_newer_revisions(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the pmid and revision of records that are absent from or newer than `existing`.

    The other columns of `existing` are included. Both inputs must have at most one row per
    article. No text columns are read.
    """
    is_newer = F.col("known_revision").isNull() | (
        F.col("revision") > F.col("known_revision")
    )
    existing = existing.withColumnRenamed("revision", "known_revision")
    return (
        records.select("pmid", "revision")
        .join(existing, "pmid", "left")
        .filter(is_newer)
    )


def _make_pmid_filter(pmids: DataFrame) -> RowFilter:
    return lambda df: lookup_join(
        df, pmids.select("pmid"), ["pmid"], "semi", sparse=True
    )


class AbstractArchive:
    """Stores the latest revision of every article.

    The archive is itself an append-only feed: only records newer than the stored ones are added.
    Deletion notices are kept as tombstones, so a late-arriving older revision cannot restore a
    deleted article.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = Table(spark, path, SCHEMAS["abstracts"])

    def load(self, feed: DataFrame) -> None:
        """Append any new revisions from a batch of the feed. Batches may arrive out of order."""
        if not self._records.last_run():
            self._records.append(corpus.get_latest_revisions_low_shuffle(feed))
            return
        existing = (
            self._records.read()
            .groupBy("pmid")
            .agg(F.max("revision").alias("revision"))
        )
        newer = _find_newer_revisions(corpus.get_latest_revisions(feed), existing)
        changed, metrics = measure(newer, articles=F.count("*"))
        if metrics["articles"]:
            self._records.append(
                corpus.get_latest_revisions(_make_pmid_filter(changed)(feed))
            )

    def records(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the latest record for each article, including deletion notices."""
        stored = (
            row_filter(self._records.read()) if row_filter else self._records.read()
        )
        return (
            corpus.drop_superseded_revisions(stored)
            if self._records.last_run() > 1
            else stored
        )

    def articles(self) -> DataFrame:
        """Return the articles that are not deleted."""
        return self.records().filter(~F.col("deleted"))


class Feed:
    """A feed of revisions and deletions that is indexed directly, without an archive."""

    def __init__(self, df: DataFrame) -> None:
        self._rows = df

    def records(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the latest record for each article, including deletion notices."""
        return corpus.get_latest_revisions(
            row_filter(self._rows) if row_filter else self._rows
        )


def articles_of(source: AbstractArchive | Feed, wanted: DataFrame) -> DataFrame:
    """Return the current articles for the `wanted` pmids, without shuffling any other text."""
    return source.records(_make_pmid_filter(wanted)).filter(~F.col("deleted"))


def _sort_by_token(
    postings: DataFrame, articles: int, *secondary_keys: str
) -> DataFrame:
    """Sort postings or posting lists by token within each partition.

    If the article count `articles` is large enough, rows are first rebalanced by token prefix,
    which avoids the sampling pass of range partitioning. Spark splits the skewed partition of a
    very common word across several tasks.
    """
    if articles >= ARTICLES_TO_CLUSTER:
        with_prefix = postings.withColumn(
            "range", F.left("token", F.lit(_RANGE_PREFIX_LENGTH))
        )
        postings = with_prefix.hint("rebalance", "range")
    return postings.sortWithinPartitions("token", *secondary_keys)


class WordIndex:
    """Inverted index of token counts per article. Lookups skip other tokens' Parquet row groups.

    An update writes rows that each hold a posting list for one token. Compacted and legacy indexes
    have one row per `pmid` with its `occurrences`. Both formats are read together.

    An update tokenises only the changed articles and appends their postings. The table of indexed
    revisions is written last and records which older postings are superseded. Those remain in
    storage, excluded by an anti join, until `compact` rewrites the index.

    With `any_script`, all scripts are transliterated to ASCII. That index has its own subfolder,
    so one location can hold both variants without mixing their tokens.
    """

    def __init__(
        self, spark: SparkSession, path: str, any_script: bool = False
    ) -> None:
        path = f"{path}/any_script" if any_script else path
        self._words = (
            corpus.tokenized_in_any_script if any_script else corpus.untokenized
        )
        self._postings = Table(
            spark,
            f"{path}/postings",
            f"{corpus.POSTING_LIST_FIELDS}, pmid long, occurrences long, run int",
            options=bloom_filter_options("token"),
        )
        self._revisions = Table(
            spark,
            f"{path}/revisions",
            "pmid long, revision int, run int, retired_run int",
        )

    def update(self, source: AbstractArchive | Feed) -> None:
        """Index the new, revised and deleted articles of an archive or a feed."""
        run = self._revisions.last_run() + 1
        revisions = source.records(lambda df: df.select(corpus.REVISION_KEY))
        newer = _find_newer_revisions(revisions, self._current("retired_run"))
        changed, metrics = measure(newer, articles=F.count("*"))
        if metrics["articles"]:
            records = source.records(_make_pmid_filter(changed) if run > 1 else None)
            posting_lists = corpus.build_posting_lists(
                self._words(records.filter(~F.col("deleted")))
            )
            with_run = posting_lists.withColumn("run", F.lit(run))
            self._postings.append(_sort_by_token(with_run, metrics["articles"]), run)
        elif self._postings.last_run() == run:
            # Discard postings left by an interrupted attempt at this run.
            self._postings.append(self._postings.read(0), run)
        self._revisions.append(changed.withColumn("run", F.lit(run)), run)

    def compact(self) -> None:
        """Rewrite the index without superseded postings, if there are any."""
        run = self._revisions.last_run()
        counts = self._revisions.read().agg(
            F.count("*"), F.count_if(F.isnull("retired_run"))
        )
        n_entries, n_articles = counts.first()
        if n_articles < n_entries:
            current = self._without_retired(self._stored(run))
            self._postings.replace(_sort_by_token(current, n_articles, "pmid"), run)
            self._revisions.replace(self._current("run"), run)

    def postings(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return token, pmid and occurrences for all current articles, optionally filtered.

        `row_filter` receives the rows as stored, so it must call `corpus.explode_postings` to
        filter on anything but the token. If it drops the occurrences, they are not read.
        """
        run = self._revisions.last_run()
        if not run:
            raise FileNotFoundError(f"no index has been built at {self._postings.path}")
        postings = self._stored(run, row_filter)
        current = self._without_retired(postings) if run > 1 else postings
        return current.select(
            "token", "pmid", *current.drop("token", "pmid", "run").columns
        )

    def lookup(self, token: str) -> DataFrame:
        """Return the postings for one token."""
        return self.postings(lambda df: df.filter(F.col("token") == token))

    def changes(self) -> DataFrame:
        """Return the postings the last update inserted, updated or deleted.

        Call this before `compact`.
        """
        run = self._revisions.last_run()
        previous = self._stored(run - 1)
        return corpus.diff_postings(
            old=lookup_join(
                previous, self._retired(since=run), ["pmid", "run"], "left_semi"
            ),
            new=self._stored(run).filter(F.col("run") == run),
        )

    def _stored(self, through: int, row_filter: RowFilter | None = None) -> DataFrame:
        """Return one row per stored posting, applying `row_filter` before exploding the lists."""
        stored = self._postings.read(through)
        return corpus.explode_postings(row_filter(stored) if row_filter else stored)

    def _current(self, run: str) -> DataFrame:
        """Return each article's indexed revision and the run that indexed it, aliased as `run`."""
        grouped = self._revisions.read().groupBy("pmid")
        return grouped.agg(F.max("revision").alias("revision"), F.max("run").alias(run))

    def _without_retired(self, postings: DataFrame) -> DataFrame:
        return lookup_join(
            postings, self._retired(since=1), ["pmid", "run"], "left_anti"
        )

    def _retired(self, since: int) -> DataFrame:
        """Return the pmid and run of postings superseded in run `since` or later."""
        entries = self._revisions.read().filter(F.col("run") >= since)
        return entries.select("pmid", F.col("retired_run").alias("run")).dropna()


class CitationIndex:
    """Stores cleaned links twice, sorted by citing and by cited pmid, to enable data skipping."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._by_citing = Table(spark, f"{path}/by_citing", SCHEMAS["citation_links"])
        self._by_cited = Table(spark, f"{path}/by_cited", SCHEMAS["citation_links"])
        self._source = f"{path}/source"

    def rebuild(self, raw_links: DataFrame) -> int:
        """Overwrite the index and return its link count.

        The links are read and cleaned once, and the second table is derived from the first. Each
        file is sorted independently, so a highly cited article spans many files.
        """
        links, observation = observe(clean_links(raw_links), links=F.count("*"))
        self._by_citing.replace(links.sortWithinPartitions("citing_pmid"))
        self._by_cited.replace(self.links().sortWithinPartitions("cited_pmid"))
        return observation.get["links"]

    def update(self, raw_links: DataFrame) -> None:
        """Rebuild the index unless a single-scan checksum shows that the links are unchanged.

        The first build has no checksum to compare against, so it computes one during the write.
        """
        spark = raw_links.sparkSession
        link_json = F.to_json(F.struct("citing_pmid", "cited_pmid"))
        checksum_expr = F.sum(F.xxhash64(link_json).cast("decimal(20)"))

        def build_state(checksum: Decimal | None) -> list:
            return [
                str(checksum),
                self._by_citing.last_run(),
                self._by_cited.last_run(),
            ]

        if saved_state := read_metadata(spark, self._source):
            checksum = raw_links.agg(checksum_expr).first()[0]
            if saved_state == build_state(checksum):
                return
            self.rebuild(raw_links)
        else:
            observed, observation = observe(raw_links, checksum=checksum_expr)
            n_links = self.rebuild(observed)
            # Spark drops metrics observed upstream of a shuffle that turns out to be empty.
            checksum = (
                observation.get["checksum"]
                if n_links
                else raw_links.agg(checksum_expr).first()[0]
            )
        write_metadata(spark, self._source, build_state(checksum))

    def links(self) -> DataFrame:
        """Return all (citing_pmid, cited_pmid) pairs."""
        return self._by_citing.read()

    def cited_by(self, pmid: int) -> DataFrame:
        """Return the articles that the given article cites."""
        return (
            self._by_citing.read()
            .filter(F.col("citing_pmid") == pmid)
            .select("cited_pmid")
        )

    def citing(self, pmid: int) -> DataFrame:
        """Return the articles that cite the given article."""
        return (
            self._by_cited.read()
            .filter(F.col("cited_pmid") == pmid)
            .select("citing_pmid")
        )


def archive_abstracts(
    spark: SparkSession, abstracts: str, archive: str
) -> AbstractArchive:
    """Load a feed of revisions and deletions into the archive of abstracts."""
    store = AbstractArchive(spark, archive)
    store.load(read_input(spark, "abstracts", abstracts))
    return store


def open_abstracts(spark: SparkSession, location: str) -> AbstractArchive | Feed:
    """Open the archive at `location`, or a feed if the location is a `.parquet` table."""
    if is_table(location):
        return Feed(read_input(spark, "abstracts", location))
    if not last_run(spark, location):
        raise FileNotFoundError(f"no abstracts have been archived at {location}")
    return AbstractArchive(spark, location)


def index_abstracts(
    spark: SparkSession, archive: str, index: str, any_script: bool = False
) -> WordIndex:
    """Build or incrementally update the word index from an archive or a `.parquet` feed.

    Set `any_script` to build the index used by `search-any-script`.
    """
    store = WordIndex(spark, index, any_script)
    store.update(open_abstracts(spark, archive))
    return store


def compact_index(spark: SparkSession, index: str, any_script: bool = False) -> None:
    """Rewrite the word index without the stale postings of revised and deleted articles."""
    WordIndex(spark, index, any_script).compact()


def index_citations(spark: SparkSession, links: str, index: str) -> CitationIndex:
    """Build the citation index."""
    store = CitationIndex(spark, index)
    store.rebuild(read_input(spark, "citation_links", links))
    return store
