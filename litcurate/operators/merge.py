"""Join search hits with the full-text catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.functions.packages import path_group
from litcurate.operators.catalog import is_live
from litcurate.operators.hit_lists import get_distinct_pmids, get_distinct_hit_pairs
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import top_n_per_key

SEPARATOR = "|"


def aggregate_provenance(hits: DataFrame, search_column: str = "hit_file") -> DataFrame:
    """Build `queries` per article: the `search_column` values of its hits, sorted and concatenated.

    Duplicate lines are counted first and expanded last, so the collected list has one entry per
    search, regardless of how many lines reference the article.
    """
    hit_counts = (
        hits.filter(F.col("pmid").isNotNull()).groupBy("pmid", search_column).count()
    )

    def expand_entry(entry: Column) -> Column:
        duplicates = F.repeat(
            F.concat(F.lit(SEPARATOR), entry[search_column]),
            entry["count"].cast("int") - 1,
        )
        return F.concat(entry[search_column], duplicates)

    entries = F.sort_array(F.collect_list(F.struct(search_column, "count")))
    queries = F.array_join(F.transform(entries, expand_entry), SEPARATOR)
    return hit_counts.groupBy("pmid").agg(queries.alias("queries"))


def aggregate_term_provenance(hits: DataFrame) -> DataFrame:
    """Aggregate distinct (term, pmid) hits into `n_terms` and a `queries` string per article."""
    queries = F.array_join(F.sort_array(F.collect_list("term")), SEPARATOR)
    return hits.groupBy("pmid").agg(
        F.count("*").alias("n_terms"), queries.alias("queries")
    )


def join_catalog(grouped_hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join the grouped hits to the catalog. Unknown or retracted articles get nulls.

    Both sides have one row per pmid and are already partitioned by it, so the join adds no shuffle.
    """
    return grouped_hits.join(catalog, "pmid", "left")


def outer_join_catalog(catalog: DataFrame, grouped_hits: DataFrame) -> DataFrame:
    """Full outer join on pmid, adding the flags `in_catalog` and `in_hits` (true or null)."""
    return catalog.withColumn("in_catalog", F.lit(True)).join(
        grouped_hits.withColumn("in_hits", F.lit(True)), "pmid", "full"
    )


def build_control_aggregates() -> dict[str, Column]:
    """Return aggregates for the row count and maximum pmid of each side of `outer_join_catalog`."""
    aggregates = {}
    for side in ("catalog", "hits"):
        aggregates[f"{side}_rows"] = F.count(f"in_{side}")
        aggregates[f"{side}_max_pmid"] = F.max(
            F.when(F.col(f"in_{side}"), F.col("pmid"))
        )
    return aggregates


def compute_merge_stats(catalog: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the row count and maximum pmid of the catalog, grouped hits and merged result."""
    stats = outer_join_catalog(catalog.select("pmid"), get_distinct_pmids(hits)).select(
        [
            aggregate.alias(name)
            for name, aggregate in build_control_aggregates().items()
        ]
    )
    # The merged result contains exactly the articles in the hits, so it shares their stats.
    dataset_stats = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.col(f"{side}_rows").alias("n_rows"),
            F.col(f"{side}_max_pmid").alias("max_pmid"),
        )
        for dataset, side in (
            ("catalog", "catalog"),
            ("hits", "hits"),
            ("merged", "hits"),
        )
    ]
    return stats.select(F.inline(F.array(*dataset_stats)))


def diff_merged(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the articles added, removed or changed between two merged results."""
    compared_columns = ("queries", "license", "article_path")
    old, new = F.col("old"), F.col("new")
    joined = before.select("pmid", F.struct(*compared_columns).alias("old")).join(
        after.select("pmid", F.struct(*compared_columns).alias("new")), "pmid", "full"
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    sides = ("old", "new")
    values = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in compared_columns
        for side in sides
    ]
    return joined.filter(~old.eqNullSafe(new)).select(
        "pmid", change_type.alias("change"), *values
    )


def compute_fulltext_coverage(hits: DataFrame, latest_lines: DataFrame) -> DataFrame:
    """Count the articles per search whose full text is available, withheld or absent."""
    availability = latest_lines.select("pmid", is_live().alias("live"))
    live = F.col("live")
    counts = (
        lookup_join(get_distinct_hit_pairs(hits), availability, ["pmid"], "left")
        .groupBy("hit_file")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if(live).alias("n_live"),
            F.count_if(~live).alias("n_withheld"),
            F.count_if(live.isNull()).alias("n_absent"),
        )
    )
    return counts.withColumn("live_share", F.col("n_live") / F.col("n_articles"))


def license_breakdown(catalog: DataFrame, hits: DataFrame) -> DataFrame:
    """Count all and matched catalog rows by group and licence, with subtotals and a grand total."""
    hit_pmids = get_distinct_pmids(hits).withColumn("found", F.lit(True))
    level = F.get(F.lit(["license", "group", "all"]), F.bit_count(F.grouping_id()))
    grp = F.regexp_substr(path_group(F.col("manifest_path")), F.lit(r"\A[^/]+\z"))
    totals = (
        catalog.select("pmid", grp.alias("grp"), "license")
        .join(hit_pmids, "pmid", "left")
        .rollup("grp", "license")
        .agg(
            level.alias("level"),
            F.count("*").alias("articles"),
            F.count("found").alias("matched"),
        )
    )
    # A rollup of an empty DataFrame has no grand total row, but the report always needs one.
    grand_total = catalog.sparkSession.range(0, 1, 1, 1).select(
        F.lit("all").alias("level")
    )
    return (
        totals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", "grp", "license")
        .agg(
            F.zeroifnull(F.sum("articles")).alias("n_articles"),
            F.zeroifnull(F.sum("matched")).alias("n_matched"),
        )
    )


def get_most_recent_hits(
    hits: DataFrame, catalog: DataFrame, articles: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the `limit` most recently published articles with usable full text per search."""
    fulltext_articles = (
        catalog.filter(F.col("article_path").isNotNull())
        .join(articles.select("pmid", "pub_year"), "pmid", "left")
        .select("pmid", "pub_year", "article_path")
    )
    newest_first = [F.desc_nulls_last("pub_year"), F.desc("pmid")]
    fulltext_hits = lookup_join(
        get_distinct_hit_pairs(hits), fulltext_articles, ["pmid"]
    )
    top_hits = top_n_per_key(
        fulltext_hits, ["hit_file"], newest_first, limit, "hit_rank"
    )
    return top_hits.select("hit_file", "pmid", "hit_rank", "pub_year", "article_path")
