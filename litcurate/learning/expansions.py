"""Learn query expansions from the abstracts for disease terms with few or no hits.

Each low-hit term yields *seed* tokens in three ways, recorded in the result's `source` column:

* `wording`: the term's rarest token, which authors may use within a different name;
* `spelling`: a vocabulary token one edit away from an out-of-vocabulary token of the term;
* `alias`: another rare token that frequently co-occurs with one of the above.

Each seed is extended to the dominant phrase in which it appears in the articles. These phrases are
then searched, and those that match articles the term missed are proposed as expansions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.operators import corpus
from litcurate.operators.counts import hit_counts
from litcurate.operators.diagnostics import find_spelling_suggestions
from litcurate.operators.joins import lookup_join, prefilter
from litcurate.operators.ranking import first_per_key, top_n_per_key
from litcurate.operators.search import find_articles, explode_term_tokens
from litcurate.scratch import materialize, measure
from litcurate.session import run_concurrently

# A token can identify a disease if it has letters and occurs in at most this fraction of articles.
_RARE_TOKEN_RATIO = 0.02
# Number of tokens on each side of a token in its context window.
_CONTEXT_RADIUS = 5
# Tokens tried per phrase extension round. The stride grows while full extensions have support.
_STRIDE = 8
_MAX_STRIDE = 512
# Neighbours are first counted in this many hash buckets, to prune tokens that cannot be extended.
_NEIGHBOUR_BUCKETS = 32
# Minimum support for a pattern: an article count, and a fraction of the articles it could occur in.
_MIN_ARTICLES = 2
_MIN_PHRASE_SUPPORT = 0.6
_MIN_ALIAS_SUPPORT = 0.2
# Shorter tokens have too many matches at edit distance 1 to reliably indicate a misspelling.
_MIN_MISSPELLED_LENGTH = 6
_SPELLING_CONFIDENCE = 0.9


def _extract_context_windows(articles: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each occurrence of `tokens` with its pmid, `index` and context window (`near`)."""
    indexed_tokens = F.posexplode_outer("tokens").alias("index", "token")
    occurrences = corpus.with_token_array(articles).select("*", indexed_tokens)
    left_size = F.least("index", F.lit(_CONTEXT_RADIUS))
    context = F.slice(
        "tokens", F.col("index") - left_size + 1, left_size + _CONTEXT_RADIUS + 1
    )
    windows = prefilter(occurrences, tokens, "token").select(
        "pmid", "token", "index", context.alias("near")
    )
    return lookup_join(
        windows, tokens.select("token", "frequency").distinct(), ["token"]
    )


def _find_seed_tokens(
    low_hit_terms: DataFrame, vocabulary: DataFrame, is_rare: Column
) -> DataFrame:
    term_tokens = materialize(
        lookup_join(
            explode_term_tokens(low_hit_terms).drop("clauses"),
            vocabulary,
            ["token"],
            "left",
        )
    )
    rarest = first_per_key(
        term_tokens.filter(is_rare), ["term"], ["frequency", "token"]
    )
    is_misspelled = F.col("frequency").isNull() & (
        F.length("token") >= _MIN_MISSPELLED_LENGTH
    )
    oov_tokens = term_tokens.filter(is_misspelled).drop("frequency")
    corrections = lookup_join(
        oov_tokens,
        find_spelling_suggestions(oov_tokens, vocabulary.filter(is_rare)),
        ["token"],
    )
    wording_seeds = rarest.select(
        "term", "token", "frequency", F.lit("wording"), F.lit(1.0)
    )
    spelling_seeds = corrections.select(
        "term",
        "suggestion",
        "frequency",
        F.lit("spelling"),
        F.lit(_SPELLING_CONFIDENCE),
    )
    return wording_seeds.union(spelling_seeds).toDF(
        "term", "token", "frequency", "source", "confidence"
    )


def _find_aliases(
    seeds: DataFrame, articles: DataFrame, rare_tokens: DataFrame
) -> DataFrame:
    """Return rare tokens that co-occur with a seed (`alias_of`), with their support (`share`)."""
    neighbours = _extract_context_windows(articles, seeds).select(
        "pmid", "token", "frequency", F.explode("near").alias("alias")
    )
    support = F.col("n_together") / F.least("frequency", "alias_frequency")
    return (
        lookup_join(neighbours, rare_tokens.toDF("alias", "alias_frequency"), ["alias"])
        .filter(F.col("alias") != F.col("token"))
        .groupBy("token", "frequency", "alias", "alias_frequency")
        .agg(F.count_distinct("pmid").alias("n_together"))
        .filter(
            (F.col("n_together") >= _MIN_ARTICLES) & (support >= _MIN_ALIAS_SUPPORT)
        )
        .select("alias", "alias_frequency", "token", support)
        .toDF("token", "frequency", "alias_of", "share")
    )


def _is_plausible_expansion() -> Column:
    """Check that an alias expansion is a distinct name: multiple tokens, none of them the seed."""
    tokens = F.split("expansion", " ")
    return (F.array_size(tokens) > 1) & ~F.array_contains(tokens, F.col("alias_of"))


def _min_support_count() -> Column:
    """Return the number of articles a phrase must occur in to be a token's dominant phrase."""
    return F.greatest(F.col("frequency") * _MIN_PHRASE_SUPPORT, F.lit(_MIN_ARTICLES))


def _flag_extendable_words(tokens: DataFrame, articles: DataFrame) -> DataFrame:
    """Flag whether each token found in the articles may extend to a longer phrase (`may_grow`).

    The count of the adjacent token's hash bucket on a given side is an upper bound on a phrase's
    support. Each task therefore shuffles only a few counts per token, however often it occurs.
    """
    center = F.least("index", F.lit(_CONTEXT_RADIUS))
    neighbour_hashes = F.array(
        *(F.hash(F.get("near", center + offset)) for offset in (-1, 1))
    )
    return (
        _extract_context_windows(articles, tokens)
        .select(
            "token",
            "frequency",
            F.posexplode(neighbour_hashes).alias("side", "neighbour"),
        )
        .groupBy("token", "frequency", "side", F.pmod("neighbour", _NEIGHBOUR_BUCKETS))
        .count()
        .groupBy("token", "frequency")
        .agg(F.bool_or(F.col("count") >= _min_support_count()).alias("may_grow"))
    )


def _extend_phrases(
    places: DataFrame, articles: DataFrame, rightwards: bool
) -> DataFrame:
    """Extend each token's phrase in one direction for as long as it meets the minimum support.

    `places` holds the phrase spans, as `first` and `last` indexes into an article's tokens.
    Returns the updated spans of the occurrences that match the extended phrase.
    """
    first = F.col("first")
    last = F.col("last")
    n_added = F.col("taken")
    n_available = F.array_size("tokens") - last - 1 if rightwards else first
    start = last + 1 if rightwards else first - n_added
    extension = F.array_join(F.slice("tokens", start + 1, n_added), " ")
    new_bounds = {"last": last + n_added} if rightwards else {"first": first - n_added}
    extension_keys = ["token", "taken", "addition"]
    finished = []
    stride = _STRIDE
    while True:
        matching_articles = prefilter(articles, places, "pmid")
        candidates = materialize(
            lookup_join(corpus.with_token_array(matching_articles), places, ["pmid"])
            .withColumn(
                "taken",
                F.explode(F.sequence(F.lit(0), F.least(n_available, F.lit(stride)))),
            )
            .select(*places.columns, n_added, extension.alias("addition"))
        )
        supported = (
            candidates.groupBy(*extension_keys, "frequency")
            .agg(F.count_distinct("pmid").alias("n_articles"))
            .filter((n_added == 0) | (F.col("n_articles") >= _min_support_count()))
        )
        longest_first = [F.desc("taken"), F.desc("n_articles"), "addition"]
        best_extensions = first_per_key(supported, ["token"], longest_first).select(
            extension_keys
        )
        extended, metrics = measure(
            lookup_join(candidates, best_extensions, extension_keys).withColumns(
                new_bounds
            ),
            growing=F.count_if(n_added == stride),
        )
        finished.append(extended.filter(n_added < stride).select(places.columns))
        places = extended.filter(n_added == stride).select(places.columns)
        if not metrics["growing"]:
            return reduce(DataFrame.union, finished)
        stride = min(4 * stride, _MAX_STRIDE)


def find_dominant_phrases(tokens: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the phrase of any length (`expansion`) that surrounds each token in most articles.

    A token without a dominant phrase is its own expansion.
    """
    index = F.col("index")
    tokens = materialize(_flag_extendable_words(tokens, articles))
    spans = _extract_context_windows(articles, tokens.filter("may_grow")).select(
        "token", "frequency", "pmid", index.alias("first"), index.alias("last")
    )
    spans = _extend_phrases(
        _extend_phrases(materialize(spans), articles, rightwards=True), articles, False
    )
    examples = first_per_key(spans, ["token"], ["pmid", "first"])
    phrase = F.slice("tokens", F.col("first") + 1, F.col("last") - F.col("first") + 1)
    with_text = corpus.with_token_array(
        lookup_join(articles, examples, ["pmid"], sparse=True)
    )
    extended = with_text.select("token", F.array_join(phrase, " ").alias("expansion"))
    return extended.union(tokens.filter("NOT may_grow").select("token", "token"))


def _generate_alias_candidates(
    seeds: DataFrame, names: DataFrame, margins: DataFrame, limit: int
) -> DataFrame:
    """Return the alias `names` of each term's seeds that could rank in the term's top `limit`.

    Many terms may share a seed with many aliases, so aliases are ranked once per seed. An alias
    ranks lower for a term only if it matches one of that term's hits, and at most `n_spare` do.
    """
    quotas, max_quota = measure(
        seeds.join(margins, "term", "left").withColumn(
            "n_wanted", limit + F.zeroifnull("n_spare")
        ),
        wanted=F.zeroifnull(F.max("n_wanted")),
    )
    rank_order = [F.desc("share"), F.desc("n_found"), "expansion"]
    ranked = materialize(
        top_n_per_key(names, ["token"], rank_order, max_quota["wanted"], "name_no")
    )
    alias_counts = ranked.groupBy("token").agg(F.max("name_no").alias("n_names"))
    ranks = F.sequence(F.lit(1), F.least("n_wanted", "n_names").cast("int"))
    term_ranks = lookup_join(quotas, alias_counts, ["token"]).withColumn(
        "name_no", F.explode(ranks)
    )
    return lookup_join(term_ranks, ranked, ["token", "name_no"]).select(
        "term",
        "expansion",
        F.lit("alias").alias("source"),
        (F.col("confidence") * F.col("share")).alias("confidence"),
    )


def _count_new_articles(
    candidates: DataFrame, expansion_hits: DataFrame, hits: DataFrame
) -> DataFrame:
    """Add `n_new_articles` (`n_found` minus overlap with the term's hits) and keep rows above 0.

    Avoids joining each term to all hits of its expansions, as many terms may share an expansion.
    """
    join_keys = ["term", "expansion"]
    overlap = lookup_join(
        candidates.select(join_keys).join(hits, "term"),
        expansion_hits,
        ["expansion", "pmid"],
    )
    with_overlap = candidates.join(
        overlap.groupBy(join_keys).agg(F.count("*").alias("n_known")), join_keys, "left"
    )
    n_new = F.col("n_found") - F.zeroifnull("n_known")
    return with_overlap.withColumn("n_new_articles", n_new).filter(
        F.col("n_new_articles") > 0
    )


def learn_expansions(
    terms: DataFrame, articles: DataFrame, max_hits: int = 2, limit: int = 3
) -> DataFrame:
    """Return up to `limit` query expansions for each term with at most `max_hits` hits.

    Columns: term, hit_count, expansion, expansion_rank, source, confidence (0 to 1), and
    n_new_articles (the number of articles matched by the expansion but not by the term).
    """
    articles, metrics = measure(articles, articles=F.count("*"))
    vocabulary, hits = run_concurrently(
        articles.sparkSession,
        lambda: materialize(corpus.compute_document_frequencies(articles)),
        lambda: materialize(find_articles(terms, articles)),
    )
    max_rare_frequency = _RARE_TOKEN_RATIO * metrics["articles"]
    is_rare = (F.col("frequency") <= max_rare_frequency) & F.col("token").rlike(
        "[a-z]{4}"
    )
    low_hit_terms = materialize(
        hit_counts(terms, hits).filter(F.col("hit_count") <= max_hits)
    )
    existing_hits = (
        lookup_join(hits, low_hit_terms, ["term"], "semi")
        .select("term", "pmid")
        .distinct()
    )

    seeds = materialize(_find_seed_tokens(low_hit_terms, vocabulary, is_rare))
    aliases = materialize(_find_aliases(seeds, articles, vocabulary.filter(is_rare)))
    tokens = seeds.select("token", "frequency").union(
        aliases.select("token", "frequency")
    )
    phrases = materialize(find_dominant_phrases(tokens, articles))
    seed_phrases = lookup_join(seeds, phrases, ["token"])
    alias_phrases = (
        lookup_join(aliases, phrases, ["token"])
        .filter(_is_plausible_expansion())
        .groupBy(F.col("alias_of").alias("token"), "expansion")
        .agg(F.max("share").alias("share"))
    )

    search_terms = (
        seed_phrases.select("expansion")
        .union(alias_phrases.select("expansion"))
        .toDF("term")
    )
    expansion_hits = materialize(
        find_articles(search_terms, articles).withColumnRenamed("term", "expansion")
    )
    expansion_counts = expansion_hits.groupBy("expansion").agg(
        F.count("*").alias("n_found")
    )
    overlap_counts = lookup_join(
        existing_hits, expansion_hits.groupBy("pmid").count(), ["pmid"]
    )
    margins = overlap_counts.groupBy("term").agg(F.sum("count").alias("n_spare"))
    alias_candidates = _generate_alias_candidates(
        seeds,
        lookup_join(alias_phrases, expansion_counts, ["expansion"]),
        margins,
        limit,
    )

    confidence_order = [F.desc("confidence"), F.desc("source")]
    candidates = alias_candidates.union(seed_phrases.select(alias_candidates.columns))
    deduplicated = first_per_key(candidates, ["term", "expansion"], confidence_order)
    with_new_counts = _count_new_articles(
        materialize(lookup_join(deduplicated, expansion_counts, ["expansion"])),
        expansion_hits,
        existing_hits,
    )
    rank_order = [*confidence_order, F.desc("n_new_articles"), "expansion"]
    ranked = top_n_per_key(
        with_new_counts, ["term"], rank_order, limit, "expansion_rank"
    )
    return ranked.join(low_hit_terms, "term").select(
        "term",
        "hit_count",
        "expansion",
        "expansion_rank",
        "source",
        "confidence",
        "n_new_articles",
    )
