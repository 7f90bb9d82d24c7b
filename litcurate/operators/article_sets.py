"""Deduplicate overlapping sets of article records to one copy per article.

`parsed` is the output of `sources.xml_files.parse_article_sets`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.functions.text import remove_suffix
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import first_per_key
from litcurate.scratch import materialize
from litcurate.sources import documents

NO_PMID = "no_pmid"

# Prefer the copy from the smallest set, breaking ties by file name and position.
_DEDUP_ORDER = ("document_bytes", "file_name", "position")


def copies(parsed: DataFrame) -> DataFrame:
    """Return the records with a non-null pmid from all accepted sets."""
    return documents.records(parsed).filter(F.col("pmid").isNotNull())


def deduplicate_articles(parsed: DataFrame) -> DataFrame:
    """Return one record per pmid, preferring the copy from the smallest set."""
    deduplicated = first_per_key(copies(parsed), ["pmid"], _DEDUP_ORDER)
    return deduplicated.select("pmid", "file_name", "position", "title", "article_xml")


def membership(parsed: DataFrame) -> DataFrame:
    """Return every occurrence of an article in a set, so that the sets can be reconstructed."""
    set_name = remove_suffix(F.col("file_name"), ".xml").alias("set_name")
    return copies(parsed).select("file_name", "position", set_name, "pmid")


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected sets (null `position`) and the individual records without a pmid."""
    content = F.col("article_xml").cast("binary")
    missing_pmid = documents.records(parsed).filter(F.col("pmid").isNull())
    return missing_pmid.select(
        "file_name",
        "position",
        F.lit(NO_PMID).alias("reason"),
        F.octet_length(content).cast("long").alias("size_bytes"),
        content.alias("content"),
    ).unionByName(documents.rejected(parsed, "file_name"), allowMissingColumns=True)


def compute_dedup_stats(parsed: DataFrame) -> DataFrame:
    """Count the copies, stored copies, exclusive articles and title conflicts per accepted set."""
    parsed = materialize(parsed)
    winner = F.col("winner")
    articles = (
        copies(parsed)
        .groupBy("pmid")
        .agg(
            F.min(F.struct(*_DEDUP_ORDER, "title")).alias("winner"),
            (F.min("file_name") == F.max("file_name")).alias("in_one_set"),
        )
    )
    is_stored = (winner["file_name"] == F.col("file_name")) & (
        winner["position"] == F.col("position")
    )
    stats = (
        lookup_join(copies(parsed), articles, ["pmid"])
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_if(is_stored).alias("n_stored"),
            F.count_if(is_stored & F.col("in_one_set")).alias("n_only_here"),
            F.count_if(~F.col("title").eqNullSafe(winner["title"])).alias(
                "n_title_conflicts"
            ),
        )
    )
    return (
        documents.select_accepted_keys(parsed, "file_name")
        .join(stats, "file_name", "left")
        .fillna(0)
    )
