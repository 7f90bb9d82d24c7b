"""Run a term list against the word index and store each term's count and hits."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.terms import (
    alternative_clauses,
    has_keyword,
    hit_file,
    summary_file,
    word_clauses,
)
from litcurate.operators import counts
from litcurate.operators.catalog import union_lines
from litcurate.operators.joins import lookup_join
from litcurate.operators.search import (
    IndexReader,
    TermMatcher,
    deduplicate_terms,
    find_articles,
    find_in_any_script,
    look_up_in_any_script,
)
from litcurate.plans.indexes import (
    WordIndex,
    articles_of,
    index_abstracts,
    open_abstracts,
)
from litcurate.scratch import materialize, measure
from litcurate.session import run_concurrently
from litcurate.sinks.csv import write_hit_lists
from litcurate.sinks.files import write_files
from litcurate.sinks.tables import Table
from litcurate.sources.inputs import read_input

log = logging.getLogger(__name__)

# Search modes. WORDS requires every word of a term. ALTERNATIVES supports "(a or b)" groups.
# PRUNED also supports them, but counts hits first and fetches only the terms that have hits
# and whose count is attributable to the term itself.
WORDS = "words"
ALTERNATIVES = "alternatives"
PRUNED = "pruned"
MODES = (WORDS, ALTERNATIVES, PRUNED)


class HitStore:
    """A keyed store of hit lists, each of which is replaced atomically.

    Backed by one table with two partitions: one with a row per search, and one with a row per hit.
    Each run rewrites the table with its new rows plus the existing rows of keys it did not search.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: str,
        of_searches: Sequence[str],
        of_hits: Sequence[str],
    ) -> None:
        """Open the store with the schema `fields`, whose first column is the key.

        `of_searches` and `of_hits` list the columns specific to search rows and to hit rows.
        """
        self._table = Table(
            spark, f"{path}/results", f"{fields}, run int, kind string", "kind"
        )
        self._key = self._table.schema.names[0]
        self._of_searches = of_searches
        self._of_hits = of_hits

    def last_run(self) -> int:
        """Return the number of completed runs."""
        return self._table.last_run()

    def replace(self, searches: DataFrame, hits: DataFrame) -> None:
        """Upsert each key in `searches` with its rows in `hits`, leaving other keys unchanged."""
        run = self.last_run() + 1
        dfs_by_kind = {"search": searches, "hit": hits}
        dfs = [
            df.withColumns({"run": F.lit(run), "kind": F.lit(k)})
            for k, df in dfs_by_kind.items()
        ]
        if run > 1:
            searched_keys = searches.select(self._key)
            dfs.append(
                lookup_join(self._table.read(), searched_keys, [self._key], "left_anti")
            )
        self._table.replace(union_lines(dfs), run)

    def searches(self) -> DataFrame:
        """Return one row per key, with the `run` that last searched it."""
        return self._table.read().filter("kind = 'search'").drop("kind", *self._of_hits)

    def hits(self) -> DataFrame:
        """Return the rows of all current hit lists, with their `run`."""
        return (
            self._table.read().filter("kind = 'hit'").drop("kind", *self._of_searches)
        )

    def last_hits(self) -> DataFrame:
        """Return the hits written by the latest run."""
        return self.hits().filter(F.col("run") == self.last_run())


def open_term_store(spark: SparkSession, path: str) -> HitStore:
    """Open the store of local search results, keyed by term."""
    fields = (
        "term string, hit_count long, has_keyword boolean, decision string, pmid long"
    )
    return HitStore(spark, path, fields, of_searches=["decision"], of_hits=["pmid"])


def open_file_store(spark: SparkSession, path: str) -> HitStore:
    """Open the store of hit lists keyed by file name, as a remote search returns them."""
    fields = "hit_file string, line_no long, pmid long"
    return HitStore(spark, path, fields, of_searches=[], of_hits=["line_no", "pmid"])


def build_term_matcher(terms: DataFrame, mode: str) -> TermMatcher:
    """Build a matcher for the term list using one of the search `MODES`."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return TermMatcher(terms, word_clauses if mode == WORDS else alternative_clauses)


def search_and_store(
    terms: DataFrame,
    read_index: IndexReader,
    store: HitStore,
    mode: str,
    matcher: TermMatcher | None = None,
) -> None:
    """Search for the terms and upsert their counts and hits, reusing `matcher` if given."""
    hits = (matcher or build_term_matcher(terms, mode)).match_index(read_index)
    _store_hits(terms, hits, store, prune=mode == PRUNED)


def _store_hits(
    terms: DataFrame, hits: DataFrame, store: HitStore, prune: bool
) -> None:
    hits = materialize(hits)
    term_counts = counts.hit_counts(terms, hits)
    if prune:
        searches = counts.prune_terms(materialize(term_counts))
    else:
        decision = F.when(counts.has_hits(), counts.FETCH).otherwise(counts.NO_HITS)
        searches = term_counts.withColumns(
            {"has_keyword": has_keyword(F.col("term")), "decision": decision}
        )
    should_fetch = F.col("decision") == counts.FETCH
    searches, metrics = measure(
        searches, counted=F.count("*"), fetched=F.count_if(should_fetch)
    )
    store.replace(searches, lookup_join(hits, searches.filter(should_fetch), ["term"]))
    log.info("counted %(counted)d terms and fetched the hits of %(fetched)d", metrics)


def _filter_to_affected_files(store: HitStore, df: DataFrame) -> DataFrame:
    """Add `hit_file` and keep the rows whose term shares a file with a term of the latest run."""
    with_hit_file = df.withColumn("hit_file", hit_file(F.col("term")))
    run = store.last_run()
    if run <= 1:
        return with_hit_file
    latest_searches = store.searches().filter(F.col("run") == run)
    affected_files = latest_searches.select(
        hit_file(F.col("term")).alias("hit_file")
    ).distinct()
    return lookup_join(with_hit_file, affected_files, ["hit_file"], "left_semi")


def export_hit_lists(store: HitStore, folder: str) -> int:
    """Write `SLUG.csv` for each term of the latest run. Terms with the same slug share a file."""
    rows = store.hits().unionByName(store.searches(), allowMissingColumns=True)
    return write_hit_lists(
        _filter_to_affected_files(store, rows.select("term", "pmid")), folder
    )


def export_summaries(store: HitStore, folder: str) -> int:
    """Write `SLUG.xml` with the hit count of each term of the latest run.

    If several terms have the same slug, the highest count is written.
    """
    summary = F.format_string(
        "<SearchResult><Count>%d</Count></SearchResult>\n", F.max("hit_count")
    )
    files = (
        _filter_to_affected_files(store, store.searches())
        .groupBy(summary_file(F.col("term")).alias("name"))
        .agg(F.lit(0).alias("block_no"), summary.alias("content"))
    )
    return write_files(files, folder)


def _export_results(
    store: HitStore, output: str, hit_lists: bool, summaries: bool = False
) -> None:
    if hit_lists:
        log.info("wrote %d hit lists", export_hit_lists(store, f"{output}/csv"))
    if summaries:
        log.info("wrote %d summaries", export_summaries(store, f"{output}/summaries"))


def search_terms(
    spark: SparkSession,
    terms: str,
    index: str,
    output: str,
    mode: str = WORDS,
    hit_lists: bool = False,
    summaries: bool = False,
) -> HitStore:
    """Search for a list of terms and upsert the results into `output` by term.

    `hit_lists` also writes one CSV per term to `output/csv`, and `summaries` writes one XML count
    per term to `output/summaries`. The merge and the coverage report read these folders.
    """
    store = open_term_store(spark, output)
    read_index = WordIndex(spark, index).postings
    search_and_store(read_input(spark, "query_terms", terms), read_index, store, mode)
    _export_results(store, output, hit_lists, summaries)
    return store


def index_and_search(
    spark: SparkSession,
    terms: str,
    archive: str,
    output: str,
    mode: str = WORDS,
    hit_lists: bool = False,
    summaries: bool = False,
) -> HitStore:
    """Update the word index in `output/word_index` and search it for a list of terms.

    Combines `index` and `search` in one call, building the term matcher concurrently with the
    index write. `archive` is an archive of abstracts or a `.parquet` feed.
    """
    store = open_term_store(spark, output)
    query_terms = read_input(spark, "query_terms", terms)
    index, matcher = run_concurrently(
        spark,
        lambda: index_abstracts(spark, archive, f"{output}/word_index"),
        lambda: build_term_matcher(query_terms, mode),
    )
    search_and_store(query_terms, index.postings, store, mode, matcher)
    _export_results(store, output, hit_lists, summaries)
    return store


def search_any_script(
    spark: SparkSession,
    terms: str,
    archive: str,
    output: str,
    hit_lists: bool = False,
    index: str | None = None,
) -> HitStore:
    """Search for a list of terms after transliterating both terms and abstracts to ASCII.

    This lets a Cyrillic or Chinese name match articles in either its own script or Latin script.
    `archive` is an archive of abstracts or a `.parquet` feed. Results are stored, and exported
    with `hit_lists`, in the same way as for `search`.

    Without an `index`, every search transliterates all abstracts again. With one, only abstracts
    not yet indexed are transliterated and added, and the terms are looked up in the index. Both
    return the same hits, provided that `archive` contains everything indexed previously.
    """
    store = open_term_store(spark, output)
    query_terms = read_input(spark, "query_terms", terms)
    source = open_abstracts(spark, archive)
    if index:
        read_index = index_abstracts(spark, archive, index, any_script=True).postings
        hits = look_up_in_any_script(
            query_terms, read_index, partial(articles_of, source)
        )
    else:
        hits = find_in_any_script(
            query_terms, source.records().filter(~F.col("deleted"))
        )
    _store_hits(query_terms, hits, store, prune=False)
    _export_results(store, output, hit_lists)
    return store


def import_hit_lists(hits: DataFrame, store: HitStore) -> None:
    """Upsert fetched hit lists into a store keyed by file, preserving every line."""
    store.replace(hits.select("hit_file").distinct(), hits)


def refresh_hit_lists(terms: DataFrame, articles: DataFrame, store: HitStore) -> None:
    """Search tokenized articles and replace the terms' hit lists in a store keyed by file."""
    hit_file_col = hit_file(F.col("term")).alias("hit_file")
    hits = (
        find_articles(terms, articles, word_clauses)
        .select(hit_file_col, "pmid")
        .distinct()
    )
    files = deduplicate_terms(terms).select(hit_file_col).distinct()
    store.replace(files, hits.withColumn("line_no", F.col("pmid")))
