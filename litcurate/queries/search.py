"""Queries that index and search the abstracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.terms import KEYWORD, has_keyword, hit_file, word_clauses
from litcurate.functions.text import ascii_fold
from litcurate.operators import corpus, counts, diagnostics, search
from litcurate.plans import full_texts, indexes
from litcurate.plans import search as jobs
from litcurate.plans.curate import CurationPipeline, curate
from litcurate.scratch import new_scratch_path
from litcurate.sources.hit_lists import read_hit_lists
from litcurate.sources.tables import arrived_before, read_table, table_location


def current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each article, excluding deleted articles."""
    return corpus.get_current_articles(read_table(spark, data_dir, "abstracts"))


def tokenized_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the title and abstract of each current article."""
    return corpus.tokenize_articles(current_articles(spark, data_dir))


def _read_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_terms")


def _index_and_search(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    mode: str,
    hit_lists: bool = False,
) -> jobs.HitStore:
    terms_path, abstracts_path = (
        table_location(data_dir, table) for table in ("query_terms", "abstracts")
    )
    return jobs.index_and_search(
        spark, terms_path, abstracts_path, output_path, mode, hit_lists
    )


def archive_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job and return the current stored record for each article."""
    abstracts_path = table_location(data_dir, "abstracts")
    articles = indexes.archive_abstracts(
        spark, abstracts_path, new_scratch_path(spark, "archive")
    ).articles()
    return articles.select(
        "pmid", "revision", "title", "abstract", "journal", "pub_year", "lang"
    )


def folded_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current article's title and abstract, ASCII-folded as for indexing."""
    folded_cols = [
        ascii_fold(F.col(field)).alias(field) for field in corpus.TEXT_FIELDS
    ]
    return current_articles(spark, data_dir).select("pmid", *folded_cols)


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token frequencies for each current article without persisting an index."""
    return corpus.postings(tokenized_articles(spark, data_dir))


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index over all current abstracts and return its stored postings."""
    abstracts_path = table_location(data_dir, "abstracts")
    return indexes.index_abstracts(
        spark, abstracts_path, new_scratch_path(spark, "index")
    ).postings()


def update_search_index(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Index abstracts received before `cut`, then return the changes from indexing the rest."""
    abstracts = read_table(spark, data_dir, "abstracts")
    index = indexes.WordIndex(spark, new_scratch_path(spark, "index"))
    before_cutoff = arrived_before("received_at", cut)
    index.update(indexes.Feed(abstracts.filter(before_cutoff)))
    index.update(indexes.Feed(abstracts.filter(~before_cutoff)))
    return index.changes()


def approx_common_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that occur in too many articles to be useful search terms on their own."""
    common_tokens = corpus.find_common_tokens(tokenized_articles(spark, data_dir))
    return common_tokens.withColumnRenamed("frequency", "approx_articles")


def search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles containing every word of a term, in a single pass without an index."""
    articles = tokenized_articles(spark, data_dir)
    return search.find_articles(
        _read_query_terms(spark, data_dir), articles, word_clauses
    )


def search_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matching articles for all terms at once, with support for "(a or b)" groups."""
    return search.find_articles(
        _read_query_terms(spark, data_dir), tokenized_articles(spark, data_dir)
    )


def search_any_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate terms and abstracts from any script to ASCII and return the stored hits."""
    input_paths = (
        table_location(data_dir, table) for table in ("query_terms", "abstracts")
    )
    store = jobs.search_any_script(
        spark, *input_paths, new_scratch_path(spark, "search")
    )
    return store.hits().select("term", "pmid")


def search_any_script_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits of `search_any_script` using a stored index of the transliterated text."""
    input_paths = (
        table_location(data_dir, table) for table in ("query_terms", "abstracts")
    )
    output_path = new_scratch_path(spark, "search")
    store = jobs.search_any_script(
        spark, *input_paths, output_path, index=f"{output_path}/word_index"
    )
    return store.hits().select("term", "pmid")


def search_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the index for each term, requiring all of its words, and return the stored hits."""
    store = _index_and_search(
        spark, data_dir, new_scratch_path(spark, "search"), jobs.WORDS, True
    )
    return store.hits().select(
        "term", "pmid", hit_file(F.col("term")).alias("hit_file")
    )


def exported_hit_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the local search hits as one CSV per term and read them back."""
    output_path = new_scratch_path(spark, "search")
    _index_and_search(spark, data_dir, output_path, jobs.WORDS, hit_lists=True)
    return read_hit_lists(spark, f"{output_path}/csv").select("hit_file", "pmid")


def search_count_prune_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hits after pruning searches with zero or duplicate hit counts."""
    store = _index_and_search(
        spark, data_dir, new_scratch_path(spark, "search"), jobs.PRUNED
    )
    return store.hits().select("term", "pmid", "hit_count", "has_keyword")


def rerun_replace_hits(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Rerun the searches for terms containing `keyword` and return all stored hit lists."""
    store = jobs.open_file_store(spark, new_scratch_path(spark, "hits"))
    jobs.import_hit_lists(read_table(spark, data_dir, "hit_rows"), store)
    terms = _read_query_terms(spark, data_dir).filter(
        has_keyword(F.col("term"), keyword)
    )
    jobs.refresh_hit_lists(terms, tokenized_articles(spark, data_dir), store)
    grouped_hits = (
        store.hits().filter(F.col("pmid").isNotNull()).groupBy("hit_file", "pmid")
    )
    return grouped_hits.agg(
        F.count("*").alias("n_lines"), (F.max("run") == store.last_run()).alias("rerun")
    )


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term's total hits and the hits that no other term matches."""
    return counts.count_exclusive_hits(
        _read_query_terms(spark, data_dir), search_alternatives(spark, data_dir)
    )


def search_restricted(
    spark: SparkSession,
    data_dir: str,
    fields: tuple[str, ...] = ("title",),
    language: str | None = "eng",
    years: tuple[int, int] | None = (2015, 2024),
) -> DataFrame:
    """Return the hits for all terms, filtered by field, language and publication year."""
    filtered_articles = corpus.filter_articles(
        current_articles(spark, data_dir), language, years
    )
    articles = corpus.tokenize_articles(filtered_articles, "pub_year", fields=fields)
    return search.find_articles(_read_query_terms(spark, data_dir), articles)


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles containing a term as an exact phrase, with its occurrences per field."""
    return search.find_phrases(
        _read_query_terms(spark, data_dir), current_articles(spark, data_dir)
    )


def search_top_ranked(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top `limit` articles for each term, ranked by BM25."""
    return search.rank_by_bm25(
        _read_query_terms(spark, data_dir), tokenized_articles(spark, data_dir), limit
    )


def zero_hit_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary words and spelling suggestions for terms with no hits."""
    articles = tokenized_articles(spark, data_dir)
    return diagnostics.diagnose_zero_hits(_read_query_terms(spark, data_dir), articles)


def local_remote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's local search results with its stored hit list from the remote service."""
    articles = tokenized_articles(spark, data_dir)
    hits = read_table(spark, data_dir, "hit_rows")
    return diagnostics.compare_local_to_remote(
        _read_query_terms(spark, data_dir), articles, hits
    )


def curate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (sync, index, search and merge) and return the merged result."""
    merged = curate(
        spark,
        listings=table_location(data_dir, "listings"),
        packages=table_location(data_dir, "packages"),
        abstracts=table_location(data_dir, "abstracts"),
        links=table_location(data_dir, "citation_links"),
        terms=table_location(data_dir, "query_terms"),
        output=new_scratch_path(spark, "curate"),
        seed=table_location(data_dir, "mirror_files"),
        seed_manifests=table_location(data_dir, "manifest_rows"),
    )
    return merged.select("pmid", "queries", "manifest_path", "license", "article_path")


def curate_next_run(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Curate as of `cut`, then return the changes from ingesting packages and later abstracts."""
    seed_paths = (
        table_location(data_dir, table) for table in ("mirror_files", "manifest_rows")
    )
    tables = ("abstracts", "citation_links", "query_terms", "listings", "packages")
    abstracts, links, terms, listings, packages = (
        read_table(spark, data_dir, t) for t in tables
    )
    pipeline = CurationPipeline(spark, new_scratch_path(spark, "curate"), *seed_paths)
    before_cutoff = arrived_before("received_at", cut)
    pipeline.run(abstracts.filter(before_cutoff), links, terms)
    pipeline.run(
        abstracts.filter(~before_cutoff), links, terms, server=(listings, packages)
    )
    return pipeline.changes()


def search_full_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the bodies of the mirrored full texts for all terms and return the stored hits."""
    tables = ("manifest_rows", "mirror_files", "abstracts", "query_terms")
    input_paths = (table_location(data_dir, table) for table in tables)
    store = full_texts.search_full_texts(
        spark, *input_paths, new_scratch_path(spark, "full-texts")
    )
    return store.hits().drop("run")
