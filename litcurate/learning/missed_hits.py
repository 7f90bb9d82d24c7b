"""Suggest articles that a search probably missed, based on its stored hits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.operators import corpus
from litcurate.operators.hit_lists import get_distinct_hit_pairs, compute_list_sizes
from litcurate.operators.joins import lookup_join, prefilter
from litcurate.operators.ranking import top_n_per_key
from litcurate.scratch import materialize


def learn_profiles(
    hit_pairs: DataFrame, articles: DataFrame, min_dice: float = 0.2
) -> DataFrame:
    """Return all discriminative tokens for each hit_file, each with a `weight`.

    The weight is the Dice coefficient between the hit list and the articles containing the token.
    A token that reaches `min_dice` has a document frequency of at most a fixed multiple of the list
    size, so common tokens are pruned before any shuffle and candidates scale linearly with hits.
    """
    matched_pairs = lookup_join(
        hit_pairs, articles.select("pmid"), ["pmid"], "left_semi"
    )
    with_list_sizes = lookup_join(
        hit_pairs, compute_list_sizes(matched_pairs), ["hit_file"]
    )
    tokens = lookup_join(with_list_sizes, articles, ["pmid"]).select(
        "hit_file", "n_articles", corpus.explode_distinct_tokens()
    )

    def dice_coefficient(n_shared: Column) -> Column:
        return 2 * n_shared / (F.col("n_articles") + F.col("frequency"))

    doc_frequencies = corpus.compute_document_frequencies(articles).filter(
        F.col("frequency") > 1
    )
    support = F.col("count")
    return (
        lookup_join(tokens, doc_frequencies, ["token"])
        .filter(dice_coefficient(F.least("n_articles", "frequency")) >= min_dice)
        .groupBy("hit_file", "token", "n_articles", "frequency")
        .count()
        .filter(
            (support >= F.least(F.lit(2), "n_articles"))
            & (support < F.col("frequency"))
        )
        .select("hit_file", "token", dice_coefficient(support).alias("weight"))
        .filter(F.col("weight") >= min_dice)
    )


def suggest_missed_hits(
    hits: DataFrame, articles: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the `limit` tokenized articles outside each hit list that best match its profile.

    `score` is the sum of squared weights of the profile tokens in an article, so one strong token
    outweighs several weak ones. `evidence` lists those tokens by descending weight.
    """
    hit_pairs = materialize(get_distinct_hit_pairs(hits))
    articles = materialize(articles)
    profiles = materialize(learn_profiles(hit_pairs, articles))
    tokens = prefilter(
        articles.select("pmid", corpus.explode_distinct_tokens()), profiles, "token"
    )
    matches = F.sort_array(F.collect_list(F.struct("weight", "token")), asc=False)
    score = F.aggregate(
        matches["weight"], F.lit(0.0), lambda acc, weight: acc + weight * weight
    )
    candidates = (
        lookup_join(tokens, profiles, ["token"])
        .groupBy("hit_file", "pmid")
        .agg(
            score.alias("score"), F.array_join(matches["token"], " ").alias("evidence")
        )
        .join(hit_pairs, ["hit_file", "pmid"], "left_anti")
    )
    ranked = top_n_per_key(
        candidates, ["hit_file"], [F.desc("score"), "pmid"], limit, "hit_rank"
    )
    return ranked.select("hit_file", "pmid", "hit_rank", "score", "evidence")
