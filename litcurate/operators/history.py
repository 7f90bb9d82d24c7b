"""Catalog history, ordered by package date (event time) rather than arrival time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcurate.functions.packages import package_date
from litcurate.operators.catalog import (
    DATE_ORDER,
    PATH_ORDER,
    is_live,
    get_latest_lines,
    get_precedence_order,
)
from litcurate.operators.ranking import last_per_key

_TRACKED_COLUMNS = ("article_file", "license", "retracted")


def select_dated_lines(lines: DataFrame) -> DataFrame:
    """Add `package_date` and keep the manifest lines with a valid pmid and date."""
    dated_lines = lines.withColumn("package_date", package_date(F.col("manifest_path")))
    return dated_lines.filter((F.col("pmid") > 0) & F.col("package_date").isNotNull())


def _get_last_line_per_day(lines: DataFrame) -> DataFrame:
    """Keep the last line per article and day, which bounds the size of per-article windows."""
    return last_per_key(
        select_dated_lines(lines), ["pmid", "package_date"], get_precedence_order()
    )


def get_catalog_as_of(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Return a snapshot of the catalog at the end of `as_of_date`."""
    lines_to_date = select_dated_lines(lines).filter(
        F.col("package_date") <= F.lit(as_of_date)
    )
    catalog = get_latest_lines(lines_to_date, DATE_ORDER).filter(is_live())
    return catalog.select(
        "pmid", "package_date", "manifest_path", "article_file", "license"
    )


def find_order_conflicts(lines: DataFrame) -> DataFrame:
    """Return the articles whose latest line differs between path order and date order."""
    line = F.struct("manifest_path", "line_no", "package_date", is_live().alias("live"))

    def latest_by(order: str) -> Column:
        return F.max_by(line, F.struct(*get_precedence_order(order))).alias(order)

    by_path = F.col(PATH_ORDER)
    by_date = F.col(DATE_ORDER)
    latest_lines = (
        select_dated_lines(lines)
        .groupBy("pmid")
        .agg(latest_by(PATH_ORDER), latest_by(DATE_ORDER))
    )
    return latest_lines.filter(by_path != by_date).select(
        "pmid",
        by_path["manifest_path"].alias("path_winner"),
        by_date["manifest_path"].alias("date_winner"),
        F.datediff(by_date["package_date"], by_path["package_date"]).alias(
            "days_behind"
        ),
        by_path["live"].alias("live_by_path"),
        by_date["live"].alias("live_by_date"),
    )


def build_validity_periods(lines: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each article's file, licence and retraction flag."""
    article_window = Window.partitionBy("pmid").orderBy("package_date")
    state = F.struct(*_TRACKED_COLUMNS)
    changes = (
        _get_last_line_per_day(lines)
        .withColumn("unchanged", state.eqNullSafe(F.lag(state).over(article_window)))
        .filter(~F.col("unchanged"))
    )
    return changes.select(
        "pmid",
        F.col("package_date").alias("valid_from"),
        F.lead("package_date").over(article_window).alias("valid_to"),
        F.row_number().over(article_window).alias("version"),
        *_TRACKED_COLUMNS,
    )


def count_daily_changes(lines: DataFrame) -> DataFrame:
    """Count added, updated, withdrawn, restored and total live articles per package date."""
    article_window = Window.partitionBy("pmid").orderBy("package_date")
    live, was_live = is_live(), F.col("was_live")
    daily_counts = (
        _get_last_line_per_day(lines)
        .withColumn("was_live", F.lag(live).over(article_window))
        .groupBy("package_date")
        .agg(
            F.count_if(live & was_live.isNull()).alias("n_added"),
            F.count_if(live & was_live).alias("n_updated"),
            F.count_if(~live & was_live).alias("n_withdrawn"),
            F.count_if(live & ~was_live).alias("n_restored"),
        )
    )
    net_change = F.col("n_added") + F.col("n_restored") - F.col("n_withdrawn")
    # The unpartitioned window is safe: it holds one row per day, regardless of article count.
    return daily_counts.withColumn(
        "n_live", F.sum(net_change).over(Window.orderBy("package_date"))
    )
