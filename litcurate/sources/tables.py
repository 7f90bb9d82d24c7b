"""Schemas and readers for the input tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    # One row per fetched directory listing page of a group.
    "listings": "listing_id long, grp string, fetched_at timestamp_ntz, html string",
    # One row per fetched package.
    "packages": (
        "manifest_name string, grp string, fetched_at timestamp_ntz, "
        "manifest_bytes binary, archive_bytes binary"
    ),
    # One row per file in an existing mirror.
    "mirror_files": "file_path string, modified_at timestamp_ntz, content binary",
    # One row per manifest line in the mirror.
    "manifest_rows": (
        "manifest_path string, line_no long, article_file string, citation string, "
        "accession_id string, last_updated timestamp_ntz, pmid long, license string, "
        "retracted string, landed_at timestamp_ntz"
    ),
    # One row per XML file in a disease classification release.
    "ontology_files": "file_name string, released date, content binary",
    # One row per line of a search term list.
    "query_terms": "term_no long, term string",
    # One row per revision or deletion notice in the abstract feed.
    "abstracts": (
        "pmid long, revision int, received_at timestamp_ntz, deleted boolean, title string, "
        "abstract string, journal string, pub_year int, lang string, on_topic boolean"
    ),
    # One row per stored remote search response.
    "search_summaries": "file_name string, fetched_at timestamp_ntz, xml_text string",
    # One row per line of a stored hit list.
    "hit_rows": "hit_file string, line_no long, pmid long, fetched_at timestamp_ntz",
    # One row per XML file of records fetched for a search.
    "article_sets": "file_name string, fetched_at timestamp_ntz, xml_text string",
    # One row per citation from one article to another.
    "citation_links": "citing_pmid long, cited_pmid long",
}


def read_parquet(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read Parquet data using the schema of the given input table."""
    return spark.read.schema(SCHEMAS[table]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a folder that stores each table as `TABLE.parquet`."""
    return read_parquet(spark, table, table_location(data_dir, table))


def stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Return a file stream reader that picks up every arriving file, regardless of its age."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def table_location(data_dir: str, table: str) -> str:
    """Return the path of an input table within `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def arrived_before(column: str, cutoff: datetime) -> Column:
    """Test whether a `timestamp_ntz` column precedes a naive `cutoff`, in any session time zone."""
    return F.col(column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
