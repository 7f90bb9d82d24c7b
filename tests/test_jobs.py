"""Tests for job outputs, failure recovery and idempotent reruns."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from litcurate.operators import landing
from litcurate.plans import (
    catalog,
    compaction,
    indexes,
    merge,
    mirror,
    packages,
    search,
)
from litcurate.plans.curate import curate
from litcurate.plans.quarantine import validate_xml
from litcurate.queries import search_sql
from litcurate.sinks.tables import load_table
from litcurate.sources.tables import read_table
from tests import brute_force
from tests.odd_rows import (
    LATE,
    article,
    article_set_xml,
    baseline,
    mirror_path,
    increment_name,
    manifest,
    listing_html,
    tar_gz,
)
from tests.support import (
    assert_same_rows,
    make_df,
    rows,
    sql_rows,
    stopped_at,
    superseded_folders,
    read_table_rows,
    copy_without_folders,
    write_table,
)


def server(directory, *package_specs):
    """Write the listings and packages tables and return their paths.

    Each (manifest name, pmid) spec produces a package containing one article.
    """
    names = [name for name, _ in package_specs]
    groups = sorted({name.split("_")[1] for name in names})
    listing_rows = [
        (listing_id, grp, LATE, listing_html(*names))
        for listing_id, grp in enumerate(groups)
    ]
    package_rows = [
        (
            name,
            "",
            LATE,
            manifest(f"{pmid}.xml,,,{pmid},,no"),
            tar_gz((f"{pmid}.xml", b"text")),
        )
        for name, pmid in package_specs
    ]
    return write_table(directory, "listings", listing_rows), write_table(
        directory, "packages", package_rows
    )


def test_sync_reports_why_packages_were_not_ingested(spark, odd_tables, tmp_path):
    listings_df, packages_df = (
        read_table(spark, odd_tables, table) for table in ("listings", "packages")
    )
    store = mirror.open_mirror(
        spark, str(tmp_path), f"{odd_tables}/mirror_files.parquet"
    )
    outcomes_df = store.sync(listings_df, packages_df, ["bare", "gap", "lost"])
    assert rows(outcomes_df, "grp", "step", "outcome") == [
        ("bare", 1, landing.NO_MANIFEST),
        ("bare", 2, landing.HELD_BACK),
        ("gap", 1, landing.LANDED),
        ("gap", 2, landing.LANDED),
        ("gap", 3, landing.BAD_ARCHIVE),
        ("gap", 4, landing.HELD_BACK),
        ("lost", 1, landing.NOT_FETCHED),
        ("lost", 2, landing.HELD_BACK),
    ]


def test_daily_refresh_recovers_from_failure_at_each_write(spark, odd_tables, tmp_path):
    tables = ("listings", "packages", "mirror_files", "manifest_rows")
    listings_path, packages_path, seed_path, lines_path = (
        f"{odd_tables}/{table}.parquet" for table in tables
    )

    def refresh():
        return catalog.refresh_catalog(
            spark, listings_path, packages_path, str(tmp_path), seed_path, lines_path
        )

    def read_mirror_files():
        return (
            mirror.open_mirror(spark, f"{tmp_path}/mirror", seed_path)
            .files()
            .drop("content")
        )

    with stopped_at("mirror/packages"):
        refresh()
    assert read_mirror_files().count() == len(
        read_table_rows(odd_tables, "mirror_files")
    )
    for table in ("manifest_lines", "catalog"):
        with stopped_at(table):
            refresh()
    catalog_df = refresh().select(
        "pmid", "manifest_path", "line_no", "license", "article_path"
    )
    assert_same_rows(catalog_df.collect(), brute_force.refreshed_catalog(odd_tables))
    assert_same_rows(
        read_mirror_files().collect(), brute_force.synced_files(odd_tables)
    )
    assert rows(catalog.DailyCatalog(spark, str(tmp_path)).rejected()) == [
        (mirror_path("c.+", increment_name("c.+", "2025-01-01")), "open_quote"),
        (mirror_path("gap", increment_name("gap", "2025-01-02")), "not_utf8"),
    ]


def test_full_pipeline_produces_same_output_after_failure(spark, odd_tables, tmp_path):
    tables = "listings packages abstracts citation_links query_terms mirror_files manifest_rows"
    *inputs, seed_path, lines_path = (
        f"{odd_tables}/{table}.parquet" for table in tables.split()
    )
    with stopped_at("merged", after_writing=True):
        curate(spark, *inputs, str(tmp_path), seed_path, lines_path)
    merged_df = curate(
        spark, *inputs, str(tmp_path), seed_path, lines_path, full_texts=True
    )
    result = rows(
        merged_df, "pmid", "queries", "manifest_path", "license", "article_path"
    )
    assert_same_rows(result, brute_force.curated(odd_tables))
    changes = rows(load_table(spark, f"{tmp_path}/changes"), "pmid", "change")
    assert changes == [(row[0], "added") for row in result]
    digests = {
        path: digest for path, *_, digest in brute_force.synced_files(odd_tables)
    }
    report = rows(load_table(spark, f"{tmp_path}/corpus/report"), "pmid", "sha256")
    assert report == [(row[0], digests.get(row[-1])) for row in result if row[-1]]


def test_new_baseline_replaces_group_and_catalog_falls_back_to_other_group(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/out"
    old_baseline = baseline("b", day="2024-06-18")
    june_inputs = server(
        tmp_path / "june",
        (baseline("a"), 1),
        (old_baseline, 2),
        (increment_name("b", "2024-07-01"), 1),
    )
    before_df = catalog.refresh_catalog(spark, *june_inputs, output_dir)
    assert rows(before_df, "article_path") == [
        (mirror_path("b", "1.xml"),),
        (mirror_path("b", "2.xml"),),
    ]

    december_inputs = server(
        tmp_path / "december", (baseline("a"), 1), (baseline("b"), 2)
    )
    after_df = catalog.refresh_catalog(spark, *december_inputs, output_dir)
    assert rows(after_df, "article_path") == [
        (mirror_path("a", "1.xml"),),
        (mirror_path("b", "2.xml"),),
    ]
    changes_df = mirror.open_mirror(spark, f"{output_dir}/mirror").changes()
    assert rows(changes_df, "file_path", "change") == [
        (mirror_path("b", "1.xml"), "removed")
    ]


def test_rejected_files_are_quarantined_with_their_content(spark, odd_tables, tmp_path):
    packages.unpack_packages(
        spark, f"{odd_tables}/packages.parquet", str(tmp_path), True
    )
    contents_df = packages.read_latest_contents(spark, str(tmp_path))
    assert rows(contents_df, "grp", "article_file", F.sha2("content", 256)) == sorted(
        (*member[:2], member[4]) for member in brute_force.latest_members(odd_tables)
    )
    quarantined = dict(
        rows(load_table(spark, f"{tmp_path}/quarantine"), "manifest_name", "content")
    )
    assert quarantined == {
        package.manifest_name: package.archive_bytes
        for package in read_table_rows(odd_tables, "packages")
        if package.grp == "junk"
        or package.manifest_name == increment_name("gap", "2025-01-05")
    }
    rejected_df = validate_xml(
        spark, f"{tmp_path}/xml", summaries=f"{odd_tables}/search_summaries.parquet"
    )
    assert ("not_integer", b"<R><Count>many</Count></R>") in rows(
        rejected_df, "reason", "content"
    )


def test_compaction_recovers_from_failure_and_retries_malformed_sets(spark, tmp_path):
    def make_sets_df(**xml_by_name):
        return make_df(
            spark,
            "article_sets",
            [(name, LATE, xml) for name, xml in xml_by_name.items()],
        )

    store = compaction.ArticleStore(spark, str(tmp_path))
    large_xml = article_set_xml(article(1), article("?"))
    with stopped_at("finished_sets"):
        store.compact(make_sets_df(withdrawn=article_set_xml(article(1))))
    store.compact(make_sets_df(large=large_xml, cut="<Set>", none=article_set_xml()))
    assert rows(store.quarantined(), "file_name", "reason") == [
        ("cut", "malformed"),
        ("large", "no_pmid"),
    ]
    for _ in range(2):
        store.compact(
            make_sets_df(large="not parsed again", cut=article_set_xml(article(1)))
        )
        assert rows(store.articles(), "pmid", "file_name", "run_no") == [
            (1, "large", 1)
        ]
        assert rows(store.membership(), "file_name", "pmid") == [
            ("cut", 1),
            ("large", 1),
        ]
    assert rows(store.finished_sets()) == [("cut",), ("large",), ("none",)]
    assert rows(store.quarantined(), "file_name", "position") == [("large", 2)]


def test_archive_and_index_handle_out_of_order_batches(spark, odd_tables, tmp_path):
    feed_df = read_table(spark, odd_tables, "abstracts")
    archive = indexes.AbstractArchive(spark, f"{tmp_path}/archive")
    index = indexes.WordIndex(spark, f"{tmp_path}/index")
    with stopped_at("revisions"):
        index.update(indexes.Feed(feed_df))
    for batch_df in (
        feed_df.filter("revision % 2 = 0"),
        feed_df.filter("revision < 3"),
        feed_df,
        feed_df,
    ):
        archive.load(batch_df)
        index.update(archive)
    articles_df = archive.articles().drop("received_at", "deleted", "on_topic")
    assert_same_rows(articles_df.collect(), sql_rows(odd_tables, search_sql.ARCHIVE))
    assert_same_rows(
        index.postings().collect(), sql_rows(odd_tables, search_sql.POSTINGS)
    )
    assert index.changes().isEmpty()
    assert rows(index.lookup("la")) == [("la", 4, 3)]


def test_citation_index_supports_lookups_in_both_directions(
    spark, odd_tables, tmp_path
):
    index = indexes.index_citations(
        spark, f"{odd_tables}/citation_links.parquet", str(tmp_path)
    )
    assert (rows(index.cited_by(1)), rows(index.citing(200))) == (
        [(2,), (200,)],
        [(1,), (5,)],
    )


def test_subsequent_search_overwrites_only_its_own_terms(spark, tmp_path):
    def run_search(terms, postings):
        terms_df = make_df(spark, "term string", zip(terms))
        postings_df = make_df(spark, "token string, pmid long", postings)
        search.search_and_store(
            terms_df, lambda filter_fn: filter_fn(postings_df), store, "words"
        )
        search.export_hit_lists(store, f"{tmp_path}/csv")

    store = search.open_term_store(spark, str(tmp_path))
    run_search(["a+", "a-", "b", "c"], [("a", 1), ("b", 2), ("c", 3)])
    with stopped_at("results"):
        run_search(["c"], [("c", 9)])
    assert ("c", 3) in rows(store.hits(), "term", "pmid")
    run_search(["a+", "b"], [("a", 4), ("c", 5)])
    assert rows(store.hits(), "term", "pmid") == [("a+", 4), ("a-", 1), ("c", 3)]
    assert ("b", 0) in rows(store.searches(), "term", "hit_count")
    assert {
        file.name: file.read_text() for file in Path(tmp_path, "csv").iterdir()
    } == {
        "a_.csv": "PMID\n1\n4\n",
        "b.csv": "PMID\n",
        "c.csv": "PMID\n3\n",
    }

    run_search(["a-", "c"], [("c", 6)])
    stale_dirs = superseded_folders(spark, str(tmp_path))
    assert len(stale_dirs) == len(list(tmp_path.glob("results/*"))) - 1 == 2
    vacuumed_store = search.open_term_store(
        spark, copy_without_folders(tmp_path, stale_dirs, f"{tmp_path}-slim")
    )
    assert rows(vacuumed_store.hits(), "term", "pmid") == [("a+", 4), ("c", 6)]


def test_merge_logs_row_counts_and_max_pmid(spark, tmp_path, caplog):
    path = mirror_path("g", baseline("g"))
    lines = [
        (path, pmid, "a.xml", None, None, None, pmid, None, "no") for pmid in (1, 2, 9)
    ]
    manifests_path = write_table(tmp_path, "manifest_rows", lines)
    hits_path = write_table(tmp_path, "hit_rows", [("a.csv", 1, 2), ("a.csv", 2, 5)])
    with caplog.at_level(logging.INFO, "litcurate"):
        merge.merge_hits(spark, manifests_path, hits_path, str(tmp_path))
    assert caplog.messages[:2] == [
        "catalog: 3 rows, highest pmid 9",
        "grouped hits: 2 rows, highest pmid 5",
    ]


def test_exported_content_matches_mirror(spark, odd_tables, tmp_path):
    inputs = (
        f"{odd_tables}/{name}.parquet"
        for name in ("manifest_rows", "hit_rows", "mirror_files")
    )
    merge.export_articles(spark, *inputs, str(tmp_path), as_files=True)
    exported_df = load_table(spark, f"{tmp_path}/articles")
    content_by_path = {
        file.file_path: file.content
        for file in read_table_rows(odd_tables, "mirror_files")
    }
    assert rows(exported_df, "pmid", "content") == [
        (pmid, content_by_path[mirror_path("gap", f"A/{pmid}.xml")])
        for pmid in (1, 3, 7, 11)
    ]
    assert (
        Path(f"{tmp_path}/files{mirror_path('gap', 'A/1.xml')}").read_bytes() == b"one"
    )


def test_search_raises_when_index_is_missing(spark, odd_tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        search.search_terms(
            spark, f"{odd_tables}/query_terms.parquet", f"{tmp_path}/no", str(tmp_path)
        )


def test_index_and_search_resumes_after_failure(spark, odd_tables, tmp_path):
    inputs = [f"{odd_tables}/{name}.parquet" for name in ("query_terms", "abstracts")]
    with stopped_at("postings", after_writing=True):
        search.index_and_search(spark, *inputs, str(tmp_path))
    assert not search.open_term_store(spark, str(tmp_path)).last_run()
    store = search.index_and_search(
        spark, *inputs, str(tmp_path), hit_lists=True, summaries=True
    )
    assert_same_rows(
        rows(store.hits(), "term", "pmid"), sql_rows(odd_tables, search_sql.WORD_HITS)
    )
    assert any(tmp_path.glob("csv/*.csv")) and any(tmp_path.glob("summaries/*.xml"))
