"""Search the mirrored full texts for terms that titles and abstracts may not mention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.functions.packages import MIRROR_ROOT
from litcurate.functions.text import spaced_tokens
from litcurate.operators import corpus
from litcurate.operators.catalog import build_live_catalog
from litcurate.operators.joins import lookup_join, prefilter
from litcurate.operators.search import TermMatcher, deduplicate_terms
from litcurate.plans.catalog import read_lines
from litcurate.plans.indexes import open_abstracts
from litcurate.plans.mirror import read_files
from litcurate.plans.quarantine import quarantine
from litcurate.plans.search import HitStore
from litcurate.scratch import materialize
from litcurate.session import run_concurrently
from litcurate.sources import documents
from litcurate.sources.inputs import read_input
from litcurate.sources.xml_files import parse_full_texts

MISSING = "missing"


def open_full_text_store(spark: SparkSession, path: str) -> HitStore:
    """Open the store of full-text search results, keyed by term."""
    schema = "term string, pmid long, article_path string, found_by_abstract boolean"
    return HitStore(
        spark, path, schema, [], of_hits=["pmid", "article_path", "found_by_abstract"]
    )


def _find_unreadable_articles(
    articles: DataFrame, search_results: DataFrame
) -> DataFrame:
    with_verdicts = lookup_join(
        articles,
        documents.select_verdicts(search_results, "file_path"),
        ["file_path"],
        "left",
    )
    reason = F.coalesce("verdict", F.lit(MISSING)).alias("reason")
    return with_verdicts.select(*articles.columns, reason).filter(
        F.col("reason") != documents.ACCEPTED
    )


def search_full_texts(
    spark: SparkSession,
    manifests: str,
    files: str,
    abstracts: str,
    terms: str,
    output: str,
) -> HitStore:
    """Search the body of every current, non-retracted full text, supporting "(a or b)" groups.

    The hits overwrite previous results for the same terms in `output`. Each hit is flagged with
    whether the article's title and abstract also match. Missing or malformed full texts produce no
    hits and are listed in `output/unreadable`. Parsing and searching happen in a single pass,
    unless the term list is too large to broadcast.
    """
    catalog = build_live_catalog(read_lines(spark, manifests, MIRROR_ROOT)).dropna(
        subset=["pmid"]
    )
    query_terms = read_input(spark, "query_terms", terms)
    articles, matcher = run_concurrently(
        spark,
        lambda: materialize(
            catalog.select("pmid", F.col("article_path").alias("file_path"))
        ),
        lambda: TermMatcher(query_terms),
    )
    parsed = parse_full_texts(read_files(spark, files, articles)).select(
        "file_path",
        "verdict",
        F.col("verdict").isNotNull().alias("is_verdict"),
        spaced_tokens(F.col("body")).alias("words"),
    )
    matcher_output = matcher.match(
        parsed, ["file_path", "is_verdict"], passing=F.col("is_verdict")
    )
    search_results = materialize(matcher_output.select("term", "file_path", "verdict"))
    matches = documents.records(search_results)
    hits, _ = run_concurrently(
        spark,
        lambda: materialize(lookup_join(articles, matches, ["file_path"])),
        lambda: quarantine(
            _find_unreadable_articles(articles, search_results), f"{output}/unreadable"
        ),
    )

    records = open_abstracts(spark, abstracts).records(
        lambda df: prefilter(df, hits, "pmid")
    )
    abstract_matches = matcher.match(
        corpus.tokenize_articles(records.filter(~F.col("deleted")))
    )
    abstract_flags = abstract_matches.select("term", "pmid", F.lit(True).alias("also"))
    flagged_hits = hits.join(abstract_flags, ["term", "pmid"], "left")
    output_columns = {
        "article_path": F.col("file_path"),
        "found_by_abstract": F.col("also").isNotNull(),
    }
    store = open_full_text_store(spark, output)
    store.replace(
        deduplicate_terms(query_terms), flagged_hits.withColumns(output_columns)
    )
    return store
