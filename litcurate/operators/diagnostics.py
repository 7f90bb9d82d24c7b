"""Diagnose missing search results: failed fetches, over-pruning and out-of-vocabulary tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.functions.terms import hit_file, matches_clauses
from litcurate.functions.text import join_tokens, remove_suffix
from litcurate.operators import corpus, search
from litcurate.operators.counts import FETCH, SAME_COUNT
from litcurate.operators.hit_lists import get_distinct_hit_pairs
from litcurate.operators.joins import (
    SALT_COLUMN,
    find_hot_keys,
    lookup_join,
    prefilter,
    split_by_key_filter,
    replicate_per_salt,
    add_salt,
)
from litcurate.operators.ranking import first_per_key
from litcurate.scratch import materialize, measure
from litcurate.sources.documents import ACCEPTED


def reconcile_counts(summaries: DataFrame, hits: DataFrame) -> DataFrame:
    """Compare each search's reported hit count with its distinct stored pmids, per file stem."""
    announced = F.col("announced")
    fetched = F.col("fetched")
    reported_counts = summaries.filter(F.col("file_name").endswith(".xml")).select(
        F.col("disease").alias("stem"),
        F.when(F.col("status") == ACCEPTED, F.col("hit_count")).alias("announced"),
        F.lit(True).alias("has_summary"),
    )
    fetched_counts = (
        hits.filter(F.col("hit_file").endswith(".csv"))
        .groupBy("hit_file")
        .agg(F.count_distinct("pmid").alias("fetched"))
        .select(remove_suffix(F.col("hit_file"), ".csv").alias("stem"), "fetched")
    )
    status = (
        F.when(F.col("has_summary").isNull(), "no_summary")
        .when(announced.isNull(), "bad_summary")
        .when(fetched == announced, "ok")
        .when(fetched > announced, "over")
        .when(fetched == 0, "not_fetched")
        .otherwise("short")
    )
    joined = reported_counts.join(fetched_counts, "stem", "full").fillna(
        0, subset=["fetched"]
    )
    return joined.select("stem", announced, fetched, status.alias("status"))


def _with_unique_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique id to each row and materialize the result so the ids are stable across reads."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()))


def _compute_loss_metrics(
    hits: DataFrame, fetched: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Compute the `compute_prune_loss` metrics per `comparison_no` with a non-empty dropped list.

    Hits are shuffled once, by pmid, with numeric ids in place of file names. An article's `holders`
    array stays small at any scale, because at most two lists are fetched per hit count.
    """
    valid_hits = hits.filter(F.col("pmid").isNotNull()).select("hit_file", "pmid")
    join_keys = ["pmid"]
    fetched_hits = lookup_join(valid_hits, fetched, ["hit_file"]).withColumn(
        "hit_file", F.col("kept_no")
    )
    lists_by_pmid = (
        get_distinct_hit_pairs(fetched_hits)
        .groupBy("pmid")
        .agg(F.collect_set("hit_file").alias("holders"))
    )
    dropped_hits = lookup_join(
        valid_hits, comparisons.drop("kept_file"), ["hit_file"]
    ).drop("hit_file")
    hot_keys, metrics = measure(
        find_hot_keys(valid_hits, join_keys), articles=F.count("*")
    )
    if metrics["articles"]:
        # Deduplicate hot-key rows first, because identical rows would all get the same salt.
        hot_rows, other_rows = split_by_key_filter(dropped_hits, hot_keys, "pmid")
        dropped_hits = add_salt(
            other_rows.union(hot_rows.distinct()), hot_keys, join_keys
        )
        lists_by_pmid = replicate_per_salt(lists_by_pmid, hot_keys, join_keys)
        join_keys = ["pmid", SALT_COLUMN]
    # Deduplication reuses the shuffle and sort that the join needs anyway.
    deduplicated = first_per_key(
        dropped_hits.repartition(*join_keys), [*join_keys, "comparison_no"], ["kept_no"]
    )
    in_kept = F.array_contains("holders", F.col("kept_no")).eqNullSafe(True)
    return (
        deduplicated.join(lists_by_pmid, join_keys, "left")
        .groupBy("comparison_no")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if(~in_kept).alias("n_not_in_kept"),
            F.count_if(F.col("holders").isNull()).alias("n_lost"),
        )
    )


def compute_prune_loss(decisions: DataFrame, hits: DataFrame) -> DataFrame:
    """Count each `SAME_COUNT` term's articles: total, not in its kept term, and in no fetched list.

    `decisions` is the output of `counts.prune_terms`, in which every `kept_term` is fetched.
    """
    decisions = materialize(decisions.withColumn("hit_file", hit_file(F.col("term"))))
    fetched_files = (
        decisions.filter(F.col("decision") == FETCH).select("hit_file").distinct()
    )
    fetched = _with_unique_id(fetched_files, "kept_no")
    dropped = decisions.filter(F.col("decision") == SAME_COUNT).select(
        "term", "kept_term", "hit_file", hit_file(F.col("kept_term")).alias("kept_file")
    )
    file_keys = ["hit_file", "kept_file"]
    kept_files = fetched.withColumnRenamed("hit_file", "kept_file")
    file_pairs = lookup_join(
        dropped.select(file_keys).distinct(), kept_files, ["kept_file"]
    )
    comparisons = _with_unique_id(file_pairs, "comparison_no")
    losses = comparisons.drop("kept_no").join(
        _compute_loss_metrics(hits, fetched, comparisons), "comparison_no"
    )
    return (
        lookup_join(dropped, losses.drop("comparison_no"), file_keys, "left")
        .drop(*file_keys)
        .fillna(0)
    )


def compare_local_to_remote(
    terms: DataFrame, articles: DataFrame, hits: DataFrame
) -> DataFrame:
    """Compute local search precision and recall for each term that has a stored remote hit list."""
    remote_counts = hits.groupBy("hit_file").agg(
        F.count_distinct("pmid").alias("n_remote")
    )
    term_files = search.deduplicate_terms(terms).withColumn(
        "hit_file", hit_file(F.col("term"))
    )
    remote_hits = get_distinct_hit_pairs(hits).withColumn("remote", F.lit(True))
    local_counts = (
        search.find_articles(terms, articles)
        .withColumn("hit_file", hit_file(F.col("term")))
        .join(remote_hits, ["hit_file", "pmid"], "left")
        .groupBy("term")
        .agg(F.count("*").alias("n_local"), F.count("remote").alias("n_both"))
    )
    joined = (
        lookup_join(term_files, remote_counts, ["hit_file"])
        .join(local_counts, "term", "left")
        .fillna(0)
    )
    return joined.select(
        "term",
        "n_local",
        "n_remote",
        "n_both",
        F.try_divide("n_both", "n_local").alias("local_precision"),
        F.try_divide("n_both", "n_remote").alias("local_recall"),
    )


def _hash_edit_patterns(word: Column, replacement: str, n_removed: int) -> Column:
    """Hash the word with `replacement` substituted for `n_removed` characters at each position."""
    return F.transform(
        F.sequence(F.lit(0), F.length(word) - n_removed),
        lambda pos: F.xxhash64(
            F.concat(
                F.left(word, pos),
                F.lit(replacement),
                F.substr(word, pos + 1 + n_removed),
            )
        ),
    )


def find_spelling_suggestions(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each `token` with every vocabulary `suggestion` one edit away and its `frequency`.

    Words are joined on single-wildcard patterns. A pattern matches at most one vocabulary word per
    character of the alphabet, so groups stay small and no all-pairs comparison is needed.
    """
    token = F.col("token")
    words, metrics = measure(
        words.select(token).distinct(), length=F.max(F.length(token))
    )
    replaced = _hash_edit_patterns(token, "?", 1)
    inserted = _hash_edit_patterns(token, "?", 0)
    deleted = _hash_edit_patterns(token, "", 1)
    query_patterns = words.select(
        token,
        F.explode(F.array_distinct(F.concat(replaced, inserted, deleted))).alias(
            "pattern"
        ),
    )
    vocabulary_patterns = vocabulary.filter(
        F.length(token) <= (metrics["length"] or 0) + 1
    ).select(
        token.alias("suggestion"),
        "frequency",
        F.explode(F.array_append(replaced, F.xxhash64(token))).alias("pattern"),
    )
    candidates = prefilter(vocabulary_patterns, query_patterns, "pattern").join(
        query_patterns, "pattern"
    )
    matches = candidates.filter(F.levenshtein(token, "suggestion", 1) == 1)
    return matches.select(token, "suggestion", "frequency").distinct()


def diagnose_zero_hits(terms: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the unknown tokens of zero-hit terms, each with its most frequent spelling suggestion."""
    vocabulary = materialize(corpus.compute_document_frequencies(articles))
    term_tokens = lookup_join(
        search.explode_term_tokens(terms), vocabulary, ["token"], "left"
    )
    known_tokens = join_tokens(
        F.collect_list(F.when(F.col("frequency").isNotNull(), F.col("token")))
    )
    unknown_tokens = F.collect_list(F.when(F.col("frequency").isNull(), F.col("token")))
    terms_with_unknowns = materialize(
        term_tokens.groupBy("term")
        .agg(
            matches_clauses(known_tokens, F.first("clauses")).alias("viable"),
            unknown_tokens.alias("unknown"),
        )
        .filter(F.array_size("unknown") > 0)
    )
    # A term with an unknown token can only match through the other alternative of an OR group.
    matched_terms = (
        search.find_articles(terms_with_unknowns.filter("viable"), articles)
        .select("term")
        .distinct()
    )
    zero_hit_tokens = materialize(
        terms_with_unknowns.join(matched_terms, "term", "left_anti").select(
            "term", F.explode("unknown").alias("token")
        )
    )
    best_suggestion = F.min(F.struct(-F.col("frequency"), "suggestion", "frequency"))
    suggestions = (
        find_spelling_suggestions(zero_hit_tokens, vocabulary)
        .groupBy("token")
        .agg(
            best_suggestion["suggestion"].alias("suggestion"),
            best_suggestion["frequency"].alias("suggestion_articles"),
        )
    )
    with_suggestions = lookup_join(zero_hit_tokens, suggestions, ["token"], "left")
    return with_suggestions.select("term", "token", "suggestion", "suggestion_articles")
