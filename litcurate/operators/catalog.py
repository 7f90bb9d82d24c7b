"""Build the catalog: one current, non-retracted manifest line per article."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.functions.packages import article_path, is_incremental, package_date
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import last_per_key

PATH_ORDER = "path"
DATE_ORDER = "date"


def get_precedence_order(order: str = PATH_ORDER) -> list[Column]:
    """Return the sort columns that order manifest lines from lowest to highest precedence.

    Path order sorts incremental packages after baselines, then by path and line number, so the
    group takes precedence over the date. Date order sorts by package date first, then by path order.
    """
    manifest_path = F.col("manifest_path")
    by_path = [is_incremental(manifest_path), manifest_path, F.col("line_no")]
    if order == PATH_ORDER:
        return by_path
    if order == DATE_ORDER:
        return [package_date(manifest_path), *by_path]
    raise ValueError(f"order must be {PATH_ORDER!r} or {DATE_ORDER!r}, not {order!r}")


def is_live() -> Column:
    """Check that `retracted` is exactly 'no'. Null or any other value counts as retracted."""
    return F.col("retracted").eqNullSafe("no")


def union_lines(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def get_latest_lines(lines: DataFrame, order: str = PATH_ORDER) -> DataFrame:
    """Return the latest full line per pmid, including retractions. Null pmids form one group."""
    return last_per_key(lines, ["pmid"], get_precedence_order(order))


def with_article_path(lines: DataFrame) -> DataFrame:
    """Add the path of each line's full text."""
    return lines.withColumn(
        "article_path", article_path(F.col("manifest_path"), F.col("article_file"))
    )


def select_live_entries(latest_lines: DataFrame) -> DataFrame:
    """Drop retractions from the latest lines and add `article_path`."""
    return with_article_path(latest_lines.filter(is_live()))


def build_live_catalog(lines: DataFrame, order: str = PATH_ORDER) -> DataFrame:
    """Return the latest line of each non-retracted article, with `article_path`.

    Retractions are filtered out after deduplication, so an older line never replaces one.
    """
    return select_live_entries(get_latest_lines(lines, order))


def find_shadowed_articles(lines: DataFrame) -> DataFrame:
    """Find live full texts left out of the catalog because another takes precedence for their pmid."""
    keyed = lines.withColumns(
        {"_unknown": F.col("pmid").isNull(), "_pmid": F.zeroifnull("pmid")}
    )
    with_accession_id = keyed.filter(F.col("accession_id").isNotNull())
    live_texts = last_per_key(
        with_accession_id, ["accession_id"], get_precedence_order()
    ).filter(is_live())
    latest_lines = get_latest_lines(keyed).select(
        "_unknown", "_pmid", F.col("accession_id").alias("winner_accession_id")
    )
    reason = F.when(F.col("_pmid") == 0, "no_pmid").otherwise("shared_pmid")
    return (
        lookup_join(live_texts, latest_lines, ["_unknown", "_pmid"])
        .filter(~F.col("accession_id").eqNullSafe(F.col("winner_accession_id")))
        .withColumn("reason", reason)
        .select(
            "accession_id", "pmid", "manifest_path", "winner_accession_id", "reason"
        )
    )
