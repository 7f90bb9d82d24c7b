"""Read a job's input from either a Parquet table or raw files.

A location that ends in `.parquet` is a table. Any other location is read as raw files:

    listings, packages   a copy of the server: `oa_GRP/xml/` with `*.html` pages and packages
    mirror_files         a mirror on disk, whose files are listed but not yet opened
    manifest_rows        a mirror on disk, of which only the manifests are read
    ontology_files       a folder of `*.xml`, optionally in one `yyyy-mm-dd` subfolder per release
    query_terms          a CSV file or export, with the terms in its first column
    hit_rows             a folder of `*.csv` hit lists
    search_summaries     a folder of `*.xml`
    article_sets         a folder of `*.xml`
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import (
    ARCHIVE_SUFFIX,
    MANIFEST_SUFFIX,
    MIRROR_ROOT,
    archive_name,
    path_group,
)
from litcurate.scratch import materialize
from litcurate.sinks.parts import list_active_parts
from litcurate.sources.files import list_files, with_content
from litcurate.sources.hit_lists import read_hit_lists
from litcurate.sources.manifests import read_manifest_tree
from litcurate.sources.tables import read_parquet

# Depth of a group's packages and article folders below the root: `oa_GRP/xml/NAME`.
_GROUP_DEPTH = 3


def _files(spark: SparkSession, folder: str, suffix: str, depth: int = 1) -> DataFrame:
    """Materialize a file listing so all job steps see the same files and Spark knows the count."""
    return materialize(
        list_files(spark, folder, depth).filter(F.col("name").endswith(suffix))
    )


def read_term_list(spark: SparkSession, location: str) -> DataFrame:
    """Read the first column of a CSV file or export as `term`, regardless of its header."""
    exports = list_active_parts(spark, location)
    reader = spark.read.schema("term string").options(
        header=True, multiLine=True, escape='"'
    )
    return reader.csv(exports[-1].path if exports else location)


def read_mirror_folder(
    spark: SparkSession, folder: str, depth: float = math.inf
) -> DataFrame:
    """List the files under a folder, with paths that treat the folder as the mirror root.

    Executors list the article folders in parallel. Use `files.with_content` to read the files.
    """
    files = list_files(spark, folder, depth, forks=(1, _GROUP_DEPTH))
    path = F.concat(F.lit(MIRROR_ROOT), "name").alias("file_path")
    return materialize(files.select(path, "modified_at", "size_bytes", "location"))


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved directory listing pages from a copy of the server."""
    files = read_mirror_folder(spark, folder, _GROUP_DEPTH)
    pages = with_content(files.filter(F.col("file_path").endswith(".html"))).select(
        F.xxhash64("file_path").alias("listing_id"),
        path_group(F.col("file_path")).alias("grp"),
        F.col("modified_at").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )
    return pages.filter(F.col("grp").isNotNull())


def read_package_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read packages from a copy of the server. Archives stay on disk until a task streams them."""
    path = F.col("file_path")
    files = read_mirror_folder(spark, folder, _GROUP_DEPTH)
    group_files = files.filter(path_group(path).isNotNull())
    manifests = with_content(group_files.filter(path.endswith(MANIFEST_SUFFIX)))
    archives = group_files.filter(path.endswith(ARCHIVE_SUFFIX)).select(
        path.alias("archive_path"),
        "location",
        F.col("size_bytes").alias("archive_bytes_size"),
        F.xxhash64("size_bytes", "modified_at").alias("archive_stamp"),
    )
    join_condition = archive_name(F.col("file_path")) == F.col("archive_path")
    return manifests.join(archives, join_condition, "left").select(
        F.substring_index("file_path", "/", -1).alias("manifest_name"),
        path_group(F.col("file_path")).alias("grp"),
        F.col("modified_at").alias("fetched_at"),
        F.col("content").alias("manifest_bytes"),
        F.col("location").alias("archive_bytes_location"),
        "archive_bytes_size",
        "archive_stamp",
    )


def read_ontology_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ontology files, dated by subfolder name with a fallback to the modification date."""
    name = F.substr("name", F.lit(2))
    release_date = F.coalesce(
        F.substring_index(name, "/", 1).try_cast("date"),
        F.col("modified_at").cast("date"),
    )
    return _files(spark, folder, ".xml", depth=2).select(
        name.alias("file_name"),
        release_date.alias("released"),
        F.col("location").alias("content_location"),
        F.col("size_bytes").alias("content_size"),
    )


def read_xml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the search summary or article set XML files in a folder."""
    return _files(spark, folder, ".xml").select(
        F.col("name").alias("file_name"),
        F.col("modified_at").alias("fetched_at"),
        F.col("location").alias("xml_text_location"),
        F.col("size_bytes").alias("xml_text_size"),
    )


_RAW_READERS = {
    "listings": read_listing_pages,
    "packages": read_package_folder,
    "mirror_files": read_mirror_folder,
    "manifest_rows": read_manifest_tree,
    "ontology_files": read_ontology_folder,
    "query_terms": read_term_list,
    "hit_rows": read_hit_lists,
    "search_summaries": read_xml_folder,
    "article_sets": read_xml_folder,
}


def is_table(location: str) -> bool:
    """Return whether a location refers to a Parquet file or folder rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_input(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read an input table from Parquet or from the corresponding raw files."""
    if is_table(location) or table not in _RAW_READERS:
        return read_parquet(spark, table, location)
    return _RAW_READERS[table](spark, location)
