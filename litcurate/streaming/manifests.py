"""Streaming jobs for manifest lines: catalog, merged result, retraction alerts and monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import package_date
from litcurate.operators.catalog import (
    is_live,
    get_latest_lines,
    union_lines,
    with_article_path,
)
from litcurate.operators.hit_lists import get_distinct_hit_pairs
from litcurate.operators.joins import lookup_join, prefilter
from litcurate.operators.merge import aggregate_provenance
from litcurate.operators.ranking import last_per_key
from litcurate.plans.catalog import CATALOG_COLUMNS, StoredCatalog
from litcurate.plans.merge import MERGED_COLUMNS
from litcurate.scratch import materialize, measure
from litcurate.sinks.tables import Table
from litcurate.sources.manifests import LINE_FIELDS
from litcurate.streaming.base import StreamingJob


class CatalogStream(StreamingJob):
    """Maintains the catalog from an append-only stream of manifest lines.

    Retractions are stored as tombstones and filtered out on read, so a late-arriving line with
    lower precedence than the retraction cannot restore the article.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self._catalog = StoredCatalog(spark, path)

    def absorb(self, batch: DataFrame, run: int) -> None:
        self._catalog.add(batch)

    def compact(self) -> None:
        self._catalog.rebuild(self._catalog.table.read())

    def result(self) -> DataFrame:
        return self._catalog.entries()


def _get_latest_articles(articles: DataFrame) -> DataFrame:
    return last_per_key(articles, ["pmid"], ["run"])


class MergedStream(StreamingJob):
    """Maintains the merged result from a stream of hit lines and a stream of manifest lines.

    Only the articles affected by a batch are shuffled and rewritten. Both tables are sorted by
    pmid, so Parquet can skip row groups outside the batch's pmid range. Hit lines are deduplicated
    by file and line number, so a redelivered line is counted only once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(path)
        self._hits = Table(
            spark, f"{path}/hits", "hit_file string, line_no long, pmid long"
        )
        self._articles = Table(
            spark, f"{path}/merged", f"{LINE_FIELDS}, queries string, run int"
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return union_lines(streams).filter(F.col("pmid").isNotNull())

    def absorb(self, batch: DataFrame, run: int) -> None:
        self._hits.append(
            batch.dropna(subset=["hit_file"]).sortWithinPartitions("pmid"), run
        )
        batch_pmids, pmid_bounds = measure(
            batch.select("pmid").distinct(), low=F.min("pmid"), high=F.max("pmid")
        )

        def filter_to_batch_pmids(df: DataFrame) -> DataFrame:
            in_range = df.filter(
                F.col("pmid").between(pmid_bounds["low"], pmid_bounds["high"])
            )
            return lookup_join(
                in_range, batch_pmids, ["pmid"], "left_semi", sparse=True
            )

        hits = filter_to_batch_pmids(self._hits.read(run)).distinct()
        existing_articles = _get_latest_articles(
            filter_to_batch_pmids(self._articles.read(run - 1))
        )
        lines = union_lines([existing_articles.drop("queries"), batch]).dropna(
            subset=["manifest_path"]
        )
        articles = get_latest_lines(lines).join(
            aggregate_provenance(hits), "pmid", "full"
        )
        sorted_articles = articles.withColumn("run", F.lit(run)).sortWithinPartitions(
            "pmid"
        )
        self._articles.append(sorted_articles, run)

    def compact(self) -> None:
        run = self._articles.last_run()
        self._hits.replace(
            self._hits.read().distinct().sortWithinPartitions("pmid"), run
        )
        self._articles.replace(_get_latest_articles(self._articles.read()), run)

    def result(self) -> DataFrame:
        hit_articles = with_article_path(
            _get_latest_articles(self._articles.read()).dropna(subset=["queries"])
        )
        masked_columns = {
            name: F.when(is_live(), F.col(name))
            for name in CATALOG_COLUMNS
            if name != "pmid"
        }
        return hit_articles.withColumns(masked_columns).select(*MERGED_COLUMNS)


class RetractionAlertStream(StreamingJob):
    """Maintains one alert per search and matched article that a manifest line reports as retracted.

    Retraction notices are aggregated in the state store, which has one entry per retracted article.
    """

    def __init__(self, spark: SparkSession, path: str, hits: DataFrame) -> None:
        super().__init__(path)
        self._hits = hits
        self._alerts = Table(
            spark,
            f"{path}/alerts",
            "hit_file string, pmid long, first_notice_at timestamp_ntz, n_notices long",
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (lines,) = streams
        notices = lines.filter((F.col("pmid") > 0) & (F.col("retracted") == "yes"))
        return notices.groupBy("pmid").agg(
            F.min("landed_at").alias("first_notice_at"), F.count("*").alias("n_notices")
        )

    def absorb(self, batch: DataFrame, run: int) -> None:
        # Materialize the batch so it is fully consumed exactly once, which commits the state store.
        notice_counts = materialize(batch)
        affected_hits = get_distinct_hit_pairs(
            prefilter(self._hits, notice_counts, "pmid")
        )
        self._alerts.append(lookup_join(affected_hits, notice_counts, ["pmid"]), run)

    def compact(self) -> None:
        self._alerts.replace(self.result(), self._alerts.last_run())

    def result(self) -> DataFrame:
        return last_per_key(self._alerts.read(), ["hit_file", "pmid"], ["n_notices"])


class LandingMonitor(StreamingJob):
    """Tracks manifest counts, line counts and arrival delays per arrival date."""

    def __init__(
        self, spark: SparkSession, path: str, grace_period_days: int = 1
    ) -> None:
        super().__init__(path)
        self._days_of_grace = grace_period_days
        metric_fields = "n_lines long, n_late_lines long, max_delay_days int"
        self._manifests = Table(
            spark,
            f"{path}/manifests",
            f"landed_day date, manifest_path string, {metric_fields}",
        )
        self._days = Table(
            spark, f"{path}/days", f"landed_day date, n_manifests long, {metric_fields}"
        )

    def absorb(self, batch: DataFrame, run: int) -> None:
        landed_day = F.col("landed_at").cast("date")
        delay_days = F.datediff(landed_day, package_date(F.col("manifest_path")))
        line_metrics = batch.select(
            landed_day.alias("landed_day"),
            "manifest_path",
            F.lit(1).alias("n_lines"),
            F.when(delay_days > self._days_of_grace, 1)
            .otherwise(0)
            .alias("n_late_lines"),
            delay_days.alias("max_delay_days"),
        )
        if self._manifests.last_run() < run:
            combined_metrics = self._manifests.read().unionByName(line_metrics)
            self._manifests.replace(
                self._totals(combined_metrics, "landed_day", "manifest_path"), run
            )
        daily_metrics = self._totals(self._manifests.read(run), "landed_day")
        self._days.replace(
            daily_metrics.withColumnRenamed("n_rows", "n_manifests"), run
        )

    def result(self) -> DataFrame:
        return self._days.read()

    @staticmethod
    def _totals(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias("n_rows"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_late_lines").alias("n_late_lines"),
            F.max("max_delay_days").alias("max_delay_days"),
        )
