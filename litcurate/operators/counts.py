"""Use hit counts to select the searches to fetch and to find diseases with no literature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.functions.terms import KEYWORD, has_keyword, summary_file
from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import add_global_row_number
from litcurate.operators.search import deduplicate_terms
from litcurate.scratch import cached, materialize

FETCH = "fetch"
SAME_COUNT = "same_count"
NO_HITS = "no_hits"
DEFAULT_MIN_COUNT = 5


def hit_counts(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each distinct term with its `hit_count`, which is 0 for a term with no hits."""
    counts = hits.groupBy("term").agg(F.count("*").alias("hit_count"))
    return (
        deduplicate_terms(terms)
        .join(counts, "term", "left")
        .fillna(0, subset=["hit_count"])
    )


def count_exclusive_hits(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each distinct term with its `hit_count` and `n_exclusive`, the hits unique to it.

    Grouping sets on term and on article compute both metrics from a single run of the search.
    """
    is_term_group = F.col("pmid").isNull()
    counts = (
        hits.select("term", "pmid", F.col("term").alias("finder"))
        .groupingSets([["term"], ["pmid"]], "term", "pmid")
        .agg(F.count("*").alias("n"), F.max("finder").alias("finder"))
        .filter(is_term_group | (F.col("n") == 1))
        .groupBy(F.col("finder").alias("term"))
        .agg(
            F.sum(F.when(is_term_group, F.col("n"))).alias("hit_count"),
            F.count_if(~is_term_group).alias("n_exclusive"),
        )
    )
    return deduplicate_terms(terms).join(counts, "term", "left").fillna(0)


def get_stored_counts(terms: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each distinct term with the `hit_count` from its stored summary, or 0 if it has none."""
    term_files = deduplicate_terms(terms).withColumn(
        "file_name", summary_file(F.col("term"))
    )
    joined = lookup_join(
        term_files, summaries.select("file_name", "hit_count"), ["file_name"], "left"
    )
    return joined.select("term", F.zeroifnull("hit_count").alias("hit_count"))


def has_hits() -> Column:
    """Check whether a term's `hit_count` is positive."""
    return F.col("hit_count") > 0


def prune_terms(
    counts: DataFrame, keyword: str = KEYWORD, only_flagged: bool = False
) -> DataFrame:
    """Add `has_keyword`, `decision` and `kept_term` to each term in `counts`.

    The search service ignores unknown words, so many names resolve to the same search and return
    equal counts. Among terms with the same `hit_count` and `has_keyword`, only the one that sorts
    first is fetched. This also drops unrelated terms whose counts happen to match;
    `only_flagged` restricts the rule to terms that contain the keyword.
    """
    flagged = counts.withColumn("has_keyword", has_keyword(F.col("term"), keyword))
    dedup_keys = ["hit_count", "has_keyword"]
    is_prunable = has_hits() & F.col("has_keyword") if only_flagged else has_hits()
    kept_terms = (
        flagged.filter(is_prunable)
        .groupBy(dedup_keys)
        .agg(F.min("term").alias("smallest"))
    )
    kept_term = F.when(has_hits(), F.coalesce("smallest", "term"))
    decision = (
        F.when(~has_hits(), NO_HITS)
        .when(kept_term == F.col("term"), FETCH)
        .otherwise(SAME_COUNT)
    )
    return lookup_join(flagged, kept_terms, dedup_keys, "left").select(
        "term", *dedup_keys, decision.alias("decision"), kept_term.alias("kept_term")
    )


def build_work_list(counts: DataFrame, only_flagged: bool = False) -> DataFrame:
    """Return the pruning decisions with a `fetch_order` that runs the smallest searches first."""
    decisions = prune_terms(materialize(counts), only_flagged=only_flagged)
    to_fetch = decisions.filter(F.col("decision") == FETCH).select("term", "hit_count")
    numbered, _ = add_global_row_number(to_fetch, ["hit_count", "term"], "fetch_order")
    return decisions.join(numbered.drop("hit_count"), "term", "left")


def coverage(counts: DataFrame) -> DataFrame:
    """Return one row with the number of diseases without articles, the total and the percentage."""
    totals = counts.agg(
        F.count_if(F.col("hit_count") == 0).alias("n_without_articles"),
        F.count("*").alias("n_diseases"),
    )
    # Use decimal arithmetic so that floating-point error does not affect half-up rounding.
    percent = F.try_divide(
        F.col("n_without_articles").cast("decimal(19,0)") * 100, "n_diseases"
    )
    return totals.withColumn(
        "percent_without_articles", F.round(percent, 2).cast("double")
    )


def rank_diseases(summaries: DataFrame, bottom_n: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Rank diseases by descending hit count, as input for a log-scale chart."""
    with cached(summaries.select("file_name", "disease", "hit_count")) as counts:
        ranked, total = add_global_row_number(
            counts, [F.desc("hit_count"), "file_name"], "hit_rank"
        )
    return ranked.select(
        "hit_rank",
        "disease",
        "hit_count",
        F.when(has_hits(), F.log10("hit_count")).alias("log10_hits"),
        (F.col("hit_rank") > total - bottom_n).alias("among_fewest"),
    )


def get_least_covered(
    summaries: DataFrame, limit: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Return the `limit` diseases with the fewest hits, without computing the full ranking."""
    sorted_summaries = summaries.orderBy("hit_count", F.desc("file_name"))
    return sorted_summaries.limit(limit).select("disease", "hit_count")
