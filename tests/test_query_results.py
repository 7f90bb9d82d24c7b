"""Compare every query that has an exact result with its DuckDB SQL or brute-force reference."""

from concurrent.futures import ThreadPoolExecutor
from xml.etree import ElementTree

import pytest

from litcurate.queries import (
    article_sets,
    catalog,
    catalog_sql,
    hit_lists,
    hit_lists_sql,
    ontology,
    packages,
    packages_sql,
    search,
    search_sql,
    summaries,
    terms,
    terms_sql,
)
from tests import brute_force
from tests.support import assert_result, rows, read_table_rows


def _terms_by_outcome(folder):
    return [(term, count, count > 0) for term, count in brute_force.term_counts(folder)]


def _kept_terms(folder):
    return [row[:3] for row in brute_force.work_list(folder) if row[3] == "fetch"]


def _first_copies(folder):
    return [copy[:4] for copy in brute_force.stored_copies(folder)]


def _expected_greedy_cover(folder):
    return brute_force.greedy_cover(brute_force.hit_lists(folder))


EXPECTED = {
    catalog.merge_catalog_hits: catalog_sql.MERGED,
    catalog.merge_next_day: catalog_sql.MERGED,
    catalog.live_catalog: catalog_sql.LIVE_CATALOG,
    catalog.catalog_by_date: catalog_sql.CATALOG_BY_DATE,
    catalog.merge_all_columns: brute_force.all_merged_fields,
    catalog.latest_lines: catalog_sql.LATEST_LINES,
    catalog.unretracted_lines: catalog_sql.UNRETRACTED_LINES,
    catalog.article_paths: catalog_sql.ARTICLE_PATHS,
    catalog.exported_catalog: catalog_sql.EXPORTED_CATALOG,
    catalog.shadowed_articles: catalog_sql.SHADOWED_ARTICLES,
    catalog.catalog_as_of: catalog_sql.CATALOG_AS_OF,
    catalog.catalog_order_conflicts: catalog_sql.ORDER_CONFLICTS,
    catalog.catalog_history: catalog_sql.VALIDITY_PERIODS,
    catalog.daily_catalog_changes: catalog_sql.DAILY_CHANGES,
    catalog.query_provenance: catalog_sql.PROVENANCE,
    catalog.merge_stats: catalog_sql.MERGE_STATS,
    catalog.fulltext_coverage: catalog_sql.FULLTEXT_COVERAGE,
    catalog.license_breakdown: catalog_sql.LICENSE_BREAKDOWN,
    catalog.newest_hits: catalog_sql.NEWEST_HITS,
    catalog.export_matched_articles: catalog_sql.EXPORT_REPORT,
    packages.published_packages: packages_sql.PUBLISHED_PACKAGES,
    packages.published_baselines: packages_sql.PUBLISHED_BASELINES,
    packages.published_increments: packages_sql.PUBLISHED_INCREMENTS,
    packages.landed_packages: packages_sql.LANDED_PACKAGES,
    packages.missing_baselines: packages_sql.MISSING_BASELINES,
    packages.missing_increments: packages_sql.MISSING_INCREMENTS,
    packages.package_fields: packages_sql.PACKAGE_FIELDS,
    packages.sync_plan: packages_sql.SYNC_PLAN,
    packages.mirror_audit: packages_sql.MIRROR_PROBLEMS,
    packages.unpack_packages: brute_force.members,
    packages.unpack_schedule: packages_sql.UNPACK_SCHEDULE,
    packages.latest_member: brute_force.latest_members,
    packages.scan_manifests: brute_force.manifest_lines,
    packages.package_audit: brute_force.package_audit,
    packages.sync_mirror: brute_force.synced_files,
    packages.replaced_snapshots: brute_force.rebuilt_files,
    packages.sync_outcomes: brute_force.sync_outcomes,
    packages.resync_outcomes: brute_force.waiting_packages,
    packages.sync_file_tree: brute_force.synced_tree,
    packages.export_recent_articles: brute_force.recent_exports,
    packages.sync_changes: brute_force.sync_changes,
    packages.verify_sync: brute_force.sync_report,
    packages.daily_catalog_refresh: brute_force.refreshed_catalog,
    packages.sync_merge_export: brute_force.merged_and_exported,
    packages.reclaim_mirror_space: brute_force.reclaimed_space,
    terms.ascii_fold_terms: terms_sql.FOLDED_TERMS,
    terms.and_queries: terms_sql.AND_QUERIES,
    terms.normalized_terms: terms_sql.NORMALIZED_TERMS,
    terms.grouped_terms: terms_sql.GROUPED_TERMS,
    terms.keyword_flags: terms_sql.KEYWORD_FLAGS,
    terms.file_stems: terms_sql.FILE_STEMS,
    terms.distinct_terms: terms_sql.DISTINCT_TERMS,
    terms.term_slugs: terms_sql.TERM_SLUGS,
    search.archive_abstracts: search_sql.ARCHIVE,
    search.folded_articles: search_sql.FOLDED_ARTICLES,
    search.postings: search_sql.POSTINGS,
    search.build_search_index: search_sql.POSTINGS,
    search.update_search_index: search_sql.POSTING_CHANGES,
    search.approx_common_tokens: search_sql.COMMON_TOKENS,
    search.search_all_words: search_sql.WORD_HITS,
    search.search_alternatives: search_sql.ALTERNATIVE_HITS,
    search.search_local: search_sql.WORD_HITS_WITH_FILES,
    search.exported_hit_lists: search_sql.EXPORTED_HIT_LISTS,
    search.search_count_prune_fetch: search_sql.PRUNED_HITS,
    search.rerun_replace_hits: search_sql.HITS_AFTER_RERUN,
    search.count_hits: search_sql.HIT_COUNTS,
    search.search_restricted: search_sql.RESTRICTED_HITS,
    search.search_phrases: search_sql.PHRASE_HITS,
    search.search_top_ranked: search_sql.TOP_RANKED_HITS,
    search.zero_hit_diagnosis: search_sql.UNKNOWN_WORDS,
    search.local_remote_agreement: search_sql.LOCAL_REMOTE_AGREEMENT,
    search.curate_end_to_end: brute_force.curated,
    search.curate_next_run: brute_force.next_run_changes,
    search.search_full_texts: brute_force.full_text_hits,
    summaries.xml_search_counts: brute_force.search_counts,
    summaries.term_counts: brute_force.term_counts,
    summaries.terms_by_outcome: _terms_by_outcome,
    summaries.kept_terms: _kept_terms,
    summaries.prune_work_list: brute_force.work_list,
    summaries.prune_keyword_only: brute_force.keyword_work_list,
    summaries.prune_loss: brute_force.prune_loss,
    summaries.reconcile_counts: brute_force.reconciled_counts,
    summaries.rank_diseases_by_hits: brute_force.ranking,
    summaries.least_covered: brute_force.least_covered,
    summaries.coverage_figures: brute_force.coverage,
    summaries.coverage_report: brute_force.coverage,
    summaries.quarantine_malformed: brute_force.quarantined,
    ontology.xml_vocabulary: brute_force.vocabulary,
    ontology.build_term_list: brute_force.term_list,
    ontology.vocabulary_release_diff: brute_force.release_diff,
    ontology.disorder_ancestors: brute_force.ancestors,
    ontology.disorder_rollup: brute_force.rollup,
    ontology.vocabulary_to_corpus: brute_force.ontology_corpus,
    ontology.tag_disease_mentions: brute_force.mentions,
    article_sets.restore_article_sets: brute_force.restored_sets,
    article_sets.first_copies: _first_copies,
    article_sets.set_membership: brute_force.membership,
    article_sets.pending_sets: brute_force.pending_sets,
    article_sets.compact_new_sets: brute_force.copies_of_two_runs,
    article_sets.compaction_savings: brute_force.savings,
    article_sets.archive_article_sets: brute_force.archived_copies,
    hit_lists.yearly_hit_trend: hit_lists_sql.YEARLY_TREND,
    hit_lists.identical_hit_lists: hit_lists_sql.IDENTICAL_LISTS,
    hit_lists.hit_list_overlap: hit_lists_sql.OVERLAPPING_LISTS,
    hit_lists.approx_similar_hit_lists: hit_lists_sql.SIMILAR_LISTS,
    hit_lists.hit_list_clusters: hit_lists_sql.LIST_CLUSTERS,
    hit_lists.build_citation_index: hit_lists_sql.CITATION_DEGREES,
    hit_lists.greedy_search_cover: _expected_greedy_cover,
    hit_lists.citation_snowball: brute_force.snowball,
    hit_lists.citation_rank: brute_force.page_rank,
}


@pytest.fixture(scope="module")
def comparisons(request, check):
    """Run the selected comparisons concurrently, since each mostly waits on small tables."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        query: pool.submit(check, query, EXPECTED[query]) for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference(comparisons, query):
    comparisons[query].result()


def test_large_scale_plans_match_reference_on_sample_tables(large_scale, sample_tables):
    def assert_matches_reference(query):
        assert_result(query(large_scale, sample_tables), sample_tables, EXPECTED[query])

    salted_or_bitmap_queries = [
        packages.sync_merge_export,
        search.search_count_prune_fetch,
        search.update_search_index,
        search.search_top_ranked,
        search.search_full_texts,
        catalog.newest_hits,
        hit_lists.hit_list_overlap,
        article_sets.compaction_savings,
    ]
    with ThreadPoolExecutor(len(salted_or_bitmap_queries)) as pool:
        list(pool.map(assert_matches_reference, salted_or_bitmap_queries))


@pytest.mark.parametrize(
    ("option", "default", "columns"),
    [
        (catalog.catalog_by_date, catalog.live_catalog, ("pmid", "manifest_path")),
        (summaries.prune_keyword_only, summaries.prune_work_list, ("term", "decision")),
    ],
)
def test_option_result_differs_from_default(
    spark, odd_tables, option, default, columns
):
    assert rows(option(spark, odd_tables), *columns) != rows(
        default(spark, odd_tables), *columns
    )


def test_stored_and_fetched_lines_are_unioned_by_name(check):
    def select_fields(line):
        return line.line_no, line.pmid, line.landed_at

    def build_expected_rows(folder):
        fetched = [
            (line[1], line[5], None) for line in brute_force.manifest_lines(folder)
        ]
        return [*map(select_fields, read_table_rows(folder, "manifest_rows")), *fetched]

    check(catalog.all_manifest_lines, build_expected_rows, select_fields)


def test_stored_xml_round_trips(check):
    def parse_row(row):
        return *row[:-1], brute_force.element_to_tuple(
            ElementTree.fromstring(row.article_xml)
        )

    check(article_sets.article_copies, brute_force.copies, parse_row)
    check(article_sets.compact_article_sets, brute_force.stored_copies, parse_row)
