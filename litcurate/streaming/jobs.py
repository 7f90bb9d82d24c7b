"""Entry points for the streaming jobs.

Each job monitors input directories for new files, which are Parquet files of an input table unless
stated otherwise. With an `interval` such as '5 minutes' it runs until stopped; without one it
processes the available data and returns, which suits scheduled runs. Either way it resumes from the
checkpoint in `output`. With `compact`, a scheduled run also rewrites its tables without superseded
rows, after which the older directories can be deleted.
"""

from pyspark.sql import DataFrame, SparkSession

from litcurate.operators.snapshots import extract_package_manifests
from litcurate.sources.inputs import read_input
from litcurate.sources.manifests import stream_manifest_tree
from litcurate.streaming.articles import (
    ArticleSetStream,
    PackageStream,
    SavedSearchStream,
)
from litcurate.streaming.base import read_stream
from litcurate.streaming.manifests import (
    CatalogStream,
    LandingMonitor,
    MergedStream,
    RetractionAlertStream,
)
from litcurate.streaming.snapshots import MirrorStream


def follow_catalog(
    spark: SparkSession,
    manifests: str,
    output: str,
    interval: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Update the catalog from an append-only stream of manifest lines."""
    lines = read_stream(spark, "manifest_rows", manifests)
    return CatalogStream(spark, output).run(lines, interval=interval, compact=compact)


def follow_mirror(
    spark: SparkSession, mirror: str, output: str, interval: str | None = None
) -> DataFrame:
    """Update the catalog as manifest CSV files arrive in an on-disk mirror.

    A new baseline withdraws all earlier manifests in its group, and `output/withdrawals` records
    the effect on each article. Manifests that cannot be decoded are skipped and listed in
    `output/rejected_manifests`.
    """
    job = MirrorStream(spark, output, root=mirror.rstrip("/"))
    return job.run(stream_manifest_tree(spark, mirror), interval=interval)


def follow_snapshots(
    spark: SparkSession,
    manifests: str,
    packages: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Update the catalog as manifest lines and packages arrive, applying new baselines.

    A package's manifest supersedes the lines with the same manifest path. Otherwise this behaves
    like `follow-mirror`.
    """
    manifest_files = extract_package_manifests(read_stream(spark, "packages", packages))
    lines = read_stream(spark, "manifest_rows", manifests)
    return MirrorStream(spark, output).run(manifest_files, lines, interval=interval)


def follow_merged(
    spark: SparkSession,
    manifests: str,
    hits: str,
    output: str,
    interval: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Update the merged result as manifest lines and hit lines arrive."""
    streams = read_stream(spark, "hit_rows", hits), read_stream(
        spark, "manifest_rows", manifests
    )
    return MergedStream(spark, output).run(*streams, interval=interval, compact=compact)


def follow_retractions(
    spark: SparkSession,
    manifests: str,
    hits: str,
    output: str,
    interval: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Alert on articles in static hit lists that incoming manifest lines report as retracted."""
    job = RetractionAlertStream(spark, output, read_input(spark, "hit_rows", hits))
    lines = read_stream(spark, "manifest_rows", manifests)
    return job.run(lines, interval=interval, compact=compact)


def follow_landings(
    spark: SparkSession, manifests: str, output: str, interval: str | None = None
) -> DataFrame:
    """Track daily volume and arrival delay metrics for manifests and their lines."""
    lines = read_stream(spark, "manifest_rows", manifests)
    return LandingMonitor(spark, output).run(lines, interval=interval)


def follow_packages(
    spark: SparkSession,
    packages: str,
    output: str,
    interval: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Extract packages as they arrive and keep the latest full text per path."""
    stream = read_stream(spark, "packages", packages)
    return PackageStream(spark, output).run(stream, interval=interval, compact=compact)


def follow_article_sets(
    spark: SparkSession, sets: str, output: str, interval: str | None = None
) -> DataFrame:
    """Compact article sets as they arrive."""
    stream = read_stream(spark, "article_sets", sets)
    return ArticleSetStream(spark, output).run(stream, interval=interval)


def follow_searches(
    spark: SparkSession,
    abstracts: str,
    terms: str,
    output: str,
    interval: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Update the hits for a fixed term list as abstracts are added, revised or deleted."""
    job = SavedSearchStream(spark, output, read_input(spark, "query_terms", terms))
    return job.run(
        read_stream(spark, "abstracts", abstracts), interval=interval, compact=compact
    )
