"""Statistics and sampling over stored hit lists, given as `(hit_file, pmid)` rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litcurate.operators.joins import lookup_join
from litcurate.operators.ranking import top_n_per_key

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def get_distinct_hit_pairs(hits: DataFrame) -> DataFrame:
    """Return the distinct (hit_file, pmid) pairs, excluding null pmids (empty lines)."""
    return hits.filter(F.col("pmid").isNotNull()).select("hit_file", "pmid").distinct()


def get_distinct_pmids(hits: DataFrame) -> DataFrame:
    """Return the distinct non-null pmids across all searches."""
    return hits.filter(F.col("pmid").isNotNull()).select("pmid").distinct()


def compute_list_sizes(hit_pairs: DataFrame) -> DataFrame:
    """Count `n_articles` per hit_file. `hit_pairs` must already be deduplicated."""
    return hit_pairs.groupBy("hit_file").agg(F.count("*").alias("n_articles"))


def sample_for_review(
    hits: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` articles per search, with inverse-probability weights.

    Rows are ranked by a seeded hash of search and article, so input order does not matter.
    """
    hit_pairs = get_distinct_hit_pairs(hits)
    hash_order = [F.xxhash64(F.lit(seed), "hit_file", "pmid"), "pmid"]
    sampled = top_n_per_key(hit_pairs, ["hit_file"], hash_order, sample_size, "draw")
    weight = F.col("n_articles") / F.least("n_articles", F.lit(sample_size))
    with_sizes = sampled.join(compute_list_sizes(hit_pairs), "hit_file")
    return with_sizes.select("hit_file", "pmid", "n_articles", weight.alias("weight"))


def compute_yearly_trend(hits: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the article count, running total and yearly share per search and publication year."""
    pub_years = articles.filter(F.col("pub_year").isNotNull()).select(
        "pmid", "pub_year"
    )
    yearly_totals = pub_years.groupBy("pub_year").agg(F.count("*").alias("n_published"))
    search_window = Window.partitionBy("hit_file").orderBy(
        F.col("pub_year").cast("long")
    )
    article_sum = F.sum("n_articles")
    trend = (
        lookup_join(get_distinct_hit_pairs(hits), pub_years, ["pmid"])
        .groupBy("hit_file", "pub_year")
        .agg(F.count("*").alias("n_articles"))
        .select(
            "*",
            article_sum.over(search_window).alias("n_cumulative"),
            F.zeroifnull(article_sum.over(search_window.rangeBetween(-1, -1))).alias(
                "n_previous_year"
            ),
        )
    )
    share = (F.col("n_articles") / F.col("n_published")).alias("share_of_year")
    return lookup_join(trend, yearly_totals, ["pub_year"]).select(*trend.columns, share)


def estimate_daily_intake(hits: DataFrame) -> DataFrame:
    """Count lines and approximate distinct articles (daily and cumulative) per fetch day."""
    daily_sketches = (
        hits.filter(F.col("pmid").isNotNull())
        .groupBy(F.col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("pmid", _SKETCH_BITS).alias("sketch"),
        )
    )
    # The unpartitioned window is safe: one fixed-size sketch per day, regardless of hit count.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("fetch_day"))
    return daily_sketches.select(
        "fetch_day",
        "n_lines",
        F.hll_sketch_estimate("sketch").alias("approx_articles"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_articles_so_far"),
    )


def estimate_size_quantiles(
    hits: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of articles per search and of searches per article."""
    is_per_search = F.col("pmid").isNull()
    measure_name = F.when(is_per_search, "articles_per_search").otherwise(
        "searches_per_article"
    )
    counts = (
        get_distinct_hit_pairs(hits)
        .groupingSets([["hit_file"], ["pmid"]], "hit_file", "pmid")
        .count()
    )
    quantiles = F.percentile_approx(
        "count", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    summary = counts.groupBy(measure_name.alias("measure")).agg(
        F.count("*").alias("n_values"),
        F.lit(list(percentiles)).alias("percentile"),
        quantiles.alias("approx_value"),
    )
    exploded = summary.select(
        "measure", "n_values", F.inline(F.arrays_zip("percentile", "approx_value"))
    )
    return exploded.select("measure", "percentile", "n_values", "approx_value")
