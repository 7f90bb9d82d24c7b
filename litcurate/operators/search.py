"""Match all search terms against articles in a single join.

Joining on every token of every term would pair each term containing "syndrome" with each article
containing it. Instead, the join key is the term's *anchor*: the rarest token that a match must
contain (two tokens if it is anchored on an "(a or b)" group). The rest of the term is then checked
against the tokens of the few articles that contain the anchor.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.functions import text
from litcurate.functions.scripts import Romanizer, has_syllable_run, tokens_and_runs
from litcurate.functions.terms import (
    alternative_clauses,
    clause_tokens,
    phrase_clauses,
    matches_clauses,
)
from litcurate.operators import corpus
from litcurate.operators.joins import build_pushdown_predicate, lookup_join, prefilter
from litcurate.operators.ranking import top_n_per_key
from litcurate.scratch import materialize, measure
from litcurate.sizing import (
    broadcast_limit,
    is_input_within_limit,
    estimate_row_bytes,
    repartition_if_single_split,
)

# Parses a term into clauses: one of the `*_clauses` functions.
Syntax = Callable[[Column], Column]
# Applies a filter function to a stored index and returns the current postings that pass it.
IndexReader = Callable[[Callable[[DataFrame], DataFrame]], DataFrame]

# Standard BM25 parameters: term frequency saturation and document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# Up to this index size, pruning row groups and articles costs more than it saves.
SMALL_INDEX_BYTES = 32 << 20

_LONG_TEXT_BYTES = 8 << 10
# Roughly the size of a term with its clauses. Smaller articles are shuffled to join the terms.
_SHORT_ARTICLE_BYTES = 400


def deduplicate_terms(terms: DataFrame) -> DataFrame:
    """Return the distinct non-null terms, using exact string comparison."""
    return terms.filter(F.col("term").isNotNull()).select("term").distinct()


def explode_term_tokens(
    terms: DataFrame, syntax: Syntax = alternative_clauses
) -> DataFrame:
    """Return one row per distinct term and `token`, with the term's `clauses`."""
    parsed = repartition_if_single_split(deduplicate_terms(terms), "term").withColumn(
        "clauses", syntax(F.col("term"))
    )
    term_tokens = parsed.withColumn(
        "token", F.explode_outer(clause_tokens(F.col("clauses")))
    )
    return term_tokens.filter(F.col("token").isNotNull())


def _select_anchor_tokens(clauses: Column, frequencies: Column) -> Column:
    """Return the rarest token of each alternative, from the clause with the lowest total cost.

    Frequency ties go to the longest token, since long words tend to be rarer. A phrase is never
    used as an anchor.
    """

    def get_rarest_token(alternative: Column) -> Column:
        return F.array_min(
            F.transform(
                F.filter(alternative, lambda token: ~token.contains(" ")),
                lambda token: F.struct(
                    (frequencies[token] + 1 / F.length(token)).alias("cost"),
                    token.alias("token"),
                ),
            )
        )

    def with_total_cost(anchors: Column) -> Column:
        cost = F.aggregate(anchors["cost"], F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(cost.alias("cost"), anchors["token"].alias("tokens"))

    clause_anchors = F.transform(
        clauses, lambda clause: F.transform(clause, get_rarest_token)
    )
    return F.array_distinct(
        F.array_min(F.transform(clause_anchors, with_total_cost))["tokens"]
    )


def _deduplicate_long_text(words: Column) -> Column:
    """Deduplicate the tokens of a long text, since it is scanned once per candidate term."""
    deduplicated = text.join_tokens(F.array_distinct(text.split_tokens(words)))
    return F.when(F.octet_length(words) > _LONG_TEXT_BYTES, deduplicated).otherwise(
        words
    )


class TermMatcher:
    """A preprocessed term list that can be matched against any number of article sets.

    Token frequency is estimated from the number of terms that use the token. This avoids a scan of
    the articles and bounds the candidates that an article's token can generate, however common it
    is in the corpus. The estimate affects only performance, never the results.
    """

    def __init__(self, terms: DataFrame, syntax: Syntax = alternative_clauses) -> None:
        term_tokens = explode_term_tokens(terms, syntax)
        frequencies = F.map_from_entries(F.collect_list(F.struct("token", "count")))
        anchored_terms = (
            lookup_join(term_tokens, term_tokens.groupBy("token").count(), ["token"])
            .groupBy("term")
            .agg(F.first("clauses").alias("clauses"), frequencies.alias("frequencies"))
            .withColumn(
                "anchors", _select_anchor_tokens(F.col("clauses"), F.col("frequencies"))
            )
            .select("*", F.posexplode_outer("anchors").alias("anchor_no", "token"))
            .withColumn("earlier_anchor", F.get("anchors", F.col("anchor_no") - 1))
            .select("term", "clauses", "token", "earlier_anchor")
        )
        self._anchored, stats = measure(
            anchored_terms,
            bytes=F.sum(estimate_row_bytes(anchored_terms.schema)),
            longest=F.max(F.octet_length("term")),
        )
        self._bytes = stats["bytes"] or 0
        self.longest_term_bytes = stats["longest"] or 0

    def tokens(self) -> DataFrame:
        """Return every `token` of every term, possibly with duplicates."""
        return self._anchored.select(
            F.explode(clause_tokens(F.col("clauses"))).alias("token")
        )

    def relevant(self, postings: DataFrame) -> DataFrame:
        """Filter postings to the terms' tokens without a shuffle; false positives may remain.

        Unless there are too many tokens, the predicate is pushed down to the Parquet reader.
        """
        predicate = build_pushdown_predicate(self.tokens(), "token")
        if predicate is None:
            return self._with_any(postings, self.tokens())
        return postings.filter(predicate)

    def _of_candidates(self, postings: DataFrame) -> DataFrame:
        """Return a superset of the `relevant` postings of articles with an anchor, in one scan.

        Posting lists are materialized and filtered by anchor token before they are exploded.
        """
        if is_input_within_limit(
            postings, min(SMALL_INDEX_BYTES, broadcast_limit(postings.sparkSession))
        ):
            return self._with_any(postings, self.tokens())
        relevant_postings = materialize(
            self.relevant(postings).drop("counts", "occurrences")
        )
        anchor_postings = self._with_any(
            relevant_postings, self._anchored.select("token")
        )
        return prefilter(
            corpus.explode_postings(relevant_postings),
            corpus.explode_postings(anchor_postings),
            "pmid",
        )

    def match_index(self, read_index: IndexReader) -> DataFrame:
        """Return the (term, pmid) hits from a single scan of an inverted index. For a large index,
        only the terms' tokens in candidate articles are shuffled."""
        return self.match(
            corpus.rebuild_articles_from_postings(read_index(self._of_candidates))
        ).drop("clauses")

    def match(
        self,
        articles: DataFrame,
        key: Sequence[str] = ("pmid",),
        passing: Column | None = None,
    ) -> DataFrame:
        """Return one row per `term` and matching tokenized article, with the term's `clauses`.

        The `key` columns uniquely identify an article. Rows where `passing` is true skip matching
        and are emitted once with a null term, so one scan can yield hits and pass-through rows.
        """
        words = F.col("words")
        # An article that contains both anchors of a term is counted only under the first.
        is_duplicate = F.coalesce(
            text.has_token(words, F.col("earlier_anchor")), F.lit(False)
        )
        is_hit = ~is_duplicate & matches_clauses(words, F.col("clauses"))
        # As a filter, this predicate would be pushed into the join and disable codegen for it.
        term = F.explode(F.when(is_hit, F.array("term"))).alias("term")
        compacted = articles.withColumn("words", _deduplicate_long_text(words))
        candidates = self._candidates(compacted, key, passing)
        return candidates.select(term, "clauses", *articles.drop("words").columns)

    def _with_any(self, postings: DataFrame, tokens: DataFrame) -> DataFrame:
        """Filter postings to `tokens`, a subset of the term list's tokens.

        No bitmap prefilter is needed when the whole term list is small enough to broadcast.
        """
        if self._bytes <= broadcast_limit(postings.sparkSession):
            return postings.join(F.broadcast(tokens), "token", "left_semi")
        return prefilter(postings, tokens, "token")

    def _candidates(
        self, articles: DataFrame, key: Sequence[str], passing: Column | None
    ) -> DataFrame:
        token = corpus.explode_distinct_tokens()
        anchored_terms = self._anchored
        if passing is not None:
            # The empty token never occurs in text. It joins to a null sentinel term with no clauses.
            sentinel_term = anchored_terms.sparkSession.range(1).selectExpr(
                "'' token", "array() clauses"
            )
            anchored_terms = anchored_terms.unionByName(
                sentinel_term, allowMissingColumns=True
            )
            words = F.when(passing, text.join_tokens(F.lit(""))).otherwise(
                F.col("words")
            )
            articles = articles.withColumn("words", words)
        if self._bytes <= broadcast_limit(articles.sparkSession):
            return articles.select("*", token).join(
                F.broadcast(anchored_terms), "token"
            )
        token_count = text.count_tokens(F.col("words"))
        avg_exploded_row_bytes = F.try_divide(
            F.sum(token_count * estimate_row_bytes(articles.schema)), F.sum(token_count)
        )
        articles, stats = measure(articles, bytes=F.zeroifnull(avg_exploded_row_bytes))
        if stats["bytes"] <= _SHORT_ARTICLE_BYTES:
            candidate_articles = prefilter(
                articles.select("*", token), anchored_terms, "token"
            )
            return lookup_join(
                materialize(candidate_articles), anchored_terms, ["token"]
            )
        anchor_postings = prefilter(
            articles.select(*key, token), anchored_terms, "token"
        )
        candidates = lookup_join(
            materialize(anchor_postings), anchored_terms, ["token"]
        )
        return lookup_join(materialize(candidates), articles, key)


def find_articles(
    terms: DataFrame, articles: DataFrame, syntax: Syntax = alternative_clauses
) -> DataFrame:
    """Match terms against tokenized articles; return the term and the article's other columns."""
    return TermMatcher(terms, syntax).match(articles).drop("clauses")


def _parse_clauses_with_runs(spelling: Column) -> Column:
    return alternative_clauses(spelling, tokens_and_runs)


def _search_transliterated_terms(
    terms: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `search_fn` on the terms' ASCII transliterations and return the (term, pmid) hits."""
    romanize = Romanizer(terms.select("term"))
    transliterated = materialize(
        deduplicate_terms(terms).withColumn("spelling", romanize(F.col("term")))
    )
    hits = search_fn(transliterated.select(F.col("spelling").alias("term")))
    hits_by_spelling = materialize(hits.withColumnRenamed("term", "spelling"))
    return lookup_join(hits_by_spelling, transliterated, ["spelling"]).select(
        "term", "pmid"
    )


def find_in_any_script(terms: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the (term, pmid) hits after transliterating terms and articles to ASCII.

    In scripts written without spaces, each character is a token, and characters that are adjacent
    in a term must also be adjacent in the article. Homophones match each other.
    """
    tokenized = corpus.tokenized_in_any_script(articles)
    return _search_transliterated_terms(
        terms,
        lambda ascii_terms: find_articles(
            ascii_terms, tokenized, _parse_clauses_with_runs
        ),
    )


def look_up_in_any_script(
    terms: DataFrame,
    read_index: IndexReader,
    fetch_articles: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the same hits as `find_in_any_script`, using an index of transliterated articles.

    The index resolves every term except those that require adjacent characters. For those, it
    yields candidate articles that contain all the characters. Only these candidates are loaded by
    pmid through `fetch_articles` and transliterated again for verification.
    """

    def search_index(ascii_terms: DataFrame) -> DataFrame:
        needs_verification = has_syllable_run(F.col("term"))
        candidate_hits, stats = measure(
            TermMatcher(ascii_terms).match_index(read_index),
            in_doubt=F.count_if(needs_verification),
        )
        if not stats["in_doubt"]:
            return candidate_hits
        candidate_articles = fetch_articles(
            candidate_hits.filter(needs_verification).select("pmid").distinct()
        )
        texts = materialize(candidate_articles.select("pmid", *corpus.TEXT_FIELDS))
        verified_hits = find_articles(
            ascii_terms.filter(needs_verification),
            corpus.tokenized_in_any_script(texts),
            _parse_clauses_with_runs,
        )
        return candidate_hits.filter(~needs_verification).unionByName(verified_hits)

    return _search_transliterated_terms(terms, search_index)


def _postings_to_articles(postings: DataFrame) -> DataFrame:
    return postings.groupBy("pmid").agg(
        text.join_tokens(F.collect_list("token")).alias("words")
    )


def _pieces(articles: DataFrame, step: int, overlap: int) -> DataFrame:
    """Split each text `field`'s space-separated tokens into overlapping chunks every `step` bytes."""
    token_bytes = text.spaced_tokens(F.col("text")).cast("binary")
    chunk_starts = F.sequence(F.lit(1), F.octet_length("spaced"), F.lit(step))
    chunk = F.substr("spaced", "start", F.lit(step + overlap)).cast("string")
    fields = F.map_from_arrays(
        F.lit(list(corpus.TEXT_FIELDS)), F.array(*corpus.TEXT_FIELDS)
    )
    return (
        articles.select("pmid", F.explode(fields).alias("field", "text"))
        .withColumn("spaced", token_bytes)
        .withColumn("start", F.explode(chunk_starts))
        .select("pmid", "field", "start", chunk.alias("piece"))
    )


def find_phrases(terms: DataFrame, articles: DataFrame) -> DataFrame:
    """Count the exact phrase matches of each term in each article's title and abstract.

    Long texts are searched in chunks, so the cost is not text length times matching terms. Chunks
    overlap by the longest phrase, and a match inside an overlap is counted in the next chunk.
    """
    matcher = TermMatcher(terms, phrase_clauses)
    # Normalization never lengthens a term, and a phrase is padded with a space on each side.
    overlap = matcher.longest_term_bytes + 2
    step = max(_LONG_TEXT_BYTES, overlap)
    chunk, phrase = F.col("piece"), F.col("phrase")
    chunks = _pieces(articles, step, overlap).withColumn(
        "words", text.join_tokens(chunk)
    )
    overlap_count = F.when(
        F.octet_length(chunk) > step,
        text.occurrences(F.substr(chunk, F.lit(step + 1)), phrase),
    )
    match_count = text.occurrences(chunk, phrase) - F.coalesce(overlap_count, F.lit(0))
    field_counts = [
        F.sum(F.when(F.col("field") == field, match_count).otherwise(0)).alias(
            f"n_in_{field}"
        )
        for field in corpus.TEXT_FIELDS
    ]
    return (
        matcher.match(chunks, key=["pmid", "field", "start"])
        .withColumn("phrase", F.trim(text.spaced_tokens(F.col("term"))))
        .groupBy("term", "pmid")
        .agg(*field_counts)
        .filter(F.col("n_in_title") + F.col("n_in_abstract") > 0)
    )


def rank_by_bm25(terms: DataFrame, articles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` hits per term among tokenized articles, ranked by BM25 score."""
    words = F.col("words")
    term_freq = F.col("count")
    doc_freq = F.col("n_holding")
    matcher = TermMatcher(terms)
    articles, corpus_stats = measure(
        articles.withColumn("length", text.count_tokens(words)),
        articles=F.count("*"),
        mean_length=F.avg("length"),
    )
    tokens = articles.select(
        "pmid", "length", F.explode(text.split_tokens(words)).alias("token")
    )
    postings = materialize(
        matcher.relevant(tokens).groupBy("pmid", "length", "token").count()
    )
    doc_frequencies = postings.groupBy("token").agg(F.count("*").alias("n_holding"))

    idf = F.log(1 + (corpus_stats["articles"] - doc_freq + 0.5) / (doc_freq + 0.5))
    saturation = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / (corpus_stats["mean_length"] or 1.0)
    )
    scoring_tokens = (
        matcher.match(_postings_to_articles(postings))
        .select(
            "term", "pmid", F.explode(clause_tokens(F.col("clauses"))).alias("token")
        )
        .join(postings, ["pmid", "token"])
    )
    scored = (
        lookup_join(scoring_tokens, doc_frequencies, ["token"])
        .groupBy("term", "pmid")
        .agg(
            F.sum(idf * (BM25_K1 + 1) * term_freq / (term_freq + saturation)).alias(
                "score"
            )
        )
    )
    rank_order = [F.desc(F.round("score", 6)), "pmid"]
    top_hits = top_n_per_key(scored, ["term"], rank_order, limit, "hit_rank")
    return top_hits.select("term", "pmid", "hit_rank", "score")
