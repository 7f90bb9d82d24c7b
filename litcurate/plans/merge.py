"""Build the main output: the searches that matched each article and the path to its full text."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import MIRROR_ROOT, package_date
from litcurate.operators.catalog import PATH_ORDER, build_live_catalog
from litcurate.operators.hit_lists import get_distinct_pmids
from litcurate.operators.merge import (
    build_control_aggregates,
    aggregate_provenance,
    outer_join_catalog,
)
from litcurate.plans.all_columns import merge_all_columns
from litcurate.plans.catalog import CATALOG_COLUMNS, DailyCatalog, read_lines
from litcurate.plans.mirror import read_files
from litcurate.scratch import materialize, observe
from litcurate.session import run_concurrently
from litcurate.sinks.csv import write_csv
from litcurate.sinks.files import write_files
from litcurate.sinks.tables import save_table
from litcurate.sources.hit_lists import read_hit_lists
from litcurate.sources.inputs import read_input
from litcurate.sources.manifests import read_manifest_tree

log = logging.getLogger(__name__)

MERGED_COLUMNS = (
    *(column for column in CATALOG_COLUMNS if column != "line_no"),
    "queries",
)


def write_merged(
    catalog: DataFrame, grouped_hits: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Write each matched article with its catalog row to `output/merged` and `output/merged_csv`.

    Control totals for both inputs are collected during the same join that produces the result.
    """
    joined, observation = observe(
        outer_join_catalog(catalog, grouped_hits), **build_control_aggregates()
    )
    merged = save_table(
        joined.filter("in_hits").select(*MERGED_COLUMNS), f"{output}/merged"
    )
    log.info(
        "catalog: %(catalog_rows)d rows, highest pmid %(catalog_max_pmid)s",
        observation.get,
    )
    log.info(
        "grouped hits: %(hits_rows)d rows, highest pmid %(hits_max_pmid)s",
        observation.get,
    )
    export_path = write_csv(merged, f"{output}/merged_csv", single_file)
    log.info(
        "merged: %d rows, exported to %s", observation.get["hits_rows"], export_path
    )
    return merged


def merge_hits(
    spark: SparkSession,
    manifests: str,
    hits: str,
    output: str,
    order: str = PATH_ORDER,
    single_file: bool = False,
    stored_catalog: bool = False,
    all_columns: bool = False,
) -> DataFrame:
    """Merge hit lists with the catalog of a mirror's manifests, overwriting any previous result.

    `manifests` is a sync-managed mirror, an on-disk mirror or a table of manifest lines. Any other
    folder fails the job before it writes. With `stored_catalog` it is instead the output of a
    catalog job, a daily run or a stream, whose catalog is bucketed and so needs no shuffle.
    `all_columns` keeps every manifest column; a table input must then be a packages table.
    """
    if stored_catalog and all_columns:
        raise ValueError("a stored catalog has only the usual columns")
    grouped_hits = aggregate_provenance(read_input(spark, "hit_rows", hits))
    if all_columns:
        return merge_all_columns(manifests, grouped_hits, output, order, single_file)
    if stored_catalog:
        daily_catalog = DailyCatalog(spark, manifests)
        catalog = daily_catalog.entries()
        grouped_hits = daily_catalog.aligned(grouped_hits)
    else:
        catalog = build_live_catalog(read_lines(spark, manifests), order)
    return write_merged(catalog, grouped_hits, output, single_file)


def merge_folders(
    spark: SparkSession,
    manifests: str,
    hits: str,
    output: str,
    shown_root: str | None = None,
    every_file: bool = False,
    signed_ids: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Merge a folder of hit CSVs with a directory tree of manifest CSVs, reading both concurrently.

    `shown_root` replaces the tree's root in output paths. With `every_file`, all files are read
    recursively regardless of name, so the folders must contain nothing else. With `signed_ids`,
    any 64-bit integer is accepted as a pmid in manifests, as it is in hit lists.
    """
    lines, hit_lines = run_concurrently(
        spark,
        lambda: read_manifest_tree(
            spark, manifests, shown_root, every_file, signed_ids
        ),
        lambda: read_hit_lists(spark, hits, every_file),
    )
    return write_merged(
        build_live_catalog(lines), aggregate_provenance(hit_lines), output, single_file
    )


def copy_full_texts(
    articles: DataFrame, mirror: str, output: str, as_files: bool = False
) -> DataFrame:
    """Copy the full texts of the given articles from the mirror to `output/articles`.

    Returns `output/report`, which gives each article's status as 'copied' or 'missing'.
    The mirror is filtered at the scan, so unrequested texts are never shuffled. `as_files` also
    writes each text as a separate file, at its article path under `output/files`.
    """
    articles = materialize(articles.select("pmid", "article_path").dropna())
    files = read_files(
        articles.sparkSession, mirror, articles.toDF("pmid", "file_path")
    )
    available_files = files.select(
        F.col("file_path").alias("article_path"), "content"
    ).dropna()
    texts = articles.join(available_files, "article_path").withColumns(
        {
            "size_bytes": F.octet_length("content").cast("long"),
            "sha256": F.sha2("content", 256),
        }
    )
    copied = save_table(texts, f"{output}/articles")
    if as_files:
        output_files = copied.select(F.col("article_path").alias("name"), "content")
        blocks = output_files.dropDuplicates(["name"]).withColumn("block_no", F.lit(0))
        write_files(blocks, f"{output}/files", nested=True)
    digests = copied.select("pmid", "size_bytes", "sha256")
    is_missing = F.col("sha256").isNull()
    status = F.when(is_missing, "missing").otherwise("copied").alias("status")
    report, observation = observe(
        articles.join(digests, "pmid", "left").select(
            "pmid", "article_path", status, "size_bytes", "sha256"
        ),
        missing=F.count_if(is_missing),
    )
    report = save_table(report, f"{output}/report")
    if observation.get["missing"]:
        log.warning(
            "%d full texts are missing; see %s/report",
            observation.get["missing"],
            output,
        )
    return report


def export_articles(
    spark: SparkSession,
    manifests: str,
    hits: str,
    files: str,
    output: str,
    as_files: bool = False,
    since: str | None = None,
) -> DataFrame:
    """Export the current full text of every article in the hit lists from a mirror.

    For a sync-managed or on-disk mirror, `manifests` and `files` are the same folder.
    `since` (yyyy-mm-dd) limits the export to articles from packages dated on or after that day.
    For a sync-managed mirror, only the partitions containing those articles are read.
    """
    catalog = build_live_catalog(read_lines(spark, manifests, MIRROR_ROOT))
    if since:
        catalog = catalog.filter(
            package_date(F.col("manifest_path")) >= date.fromisoformat(since)
        )
    articles = catalog.join(
        get_distinct_pmids(read_input(spark, "hit_rows", hits)), "pmid"
    )
    return copy_full_texts(articles, files, output, as_files)
