"""Test that incremental runs scale with the new data and that superseded data can be deleted."""

import random
from pathlib import Path

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from litcurate.operators import corpus, search
from litcurate.plans import catalog, indexes, merge, mirror, storage
from litcurate.plans.article_archive import ArticleArchive
from litcurate.scratch import materialize
from litcurate.sinks.tables import load_table
from litcurate.sources.tables import read_parquet, read_table
from tests import brute_force
from tests.odd_rows import LATE, baseline, mirror_path, increment_name
from tests.servers import package, server
from tests.support import (
    assert_same_rows,
    make_df,
    rows,
    scanned_rows,
    shuffled_rows,
    stopped_at,
    superseded_folders,
    copy_without_folders,
    write_table,
)


def list_data_files(folder):
    return sorted(Path(folder).glob("**/*.parquet"))


def read_stored_values(folder, column):
    return (
        ds.dataset(list_data_files(folder))
        .to_table([column])[column]
        .drop_null()
        .to_pylist()
    )


def abstracts(spark, folder, texts, revision=1):
    records = [
        (pmid, revision, LATE, False, "title", text) for pmid, text in texts.items()
    ]
    return read_parquet(spark, "abstracts", write_table(folder, "abstracts", records))


def test_sync_retries_with_corrupt_archive_store_each_text_once(spark, tmp_path):
    first = baseline("g")
    second = baseline("g", "B2")
    daily = increment_name("g", "2025-01-01")
    valid_packages = [package(first, 1, 2), package(daily, 2)]
    output = f"{tmp_path}/out"
    corrupt_server = server(
        tmp_path / "stuck", *valid_packages, package(second, 3, damaged=True)
    )
    catalog.refresh_catalog(spark, *corrupt_server, output)
    files_before = set(list_data_files(output))
    for _ in range(2):
        assert rows(
            catalog.refresh_catalog(spark, *corrupt_server, output), "pmid"
        ) == [(1,), (2,)]
    assert {file.parts[-3] for file in set(list_data_files(output)) - files_before} == {
        "packages"
    }
    assert len(read_stored_values(f"{output}/mirror/packages", "manifest_bytes")) == 1

    fixed_server = server(tmp_path / "mended", *valid_packages, package(second, 3))
    entries = catalog.refresh_catalog(spark, *fixed_server, output)
    assert rows(entries, "manifest_path") == [
        (mirror_path("g", n),) for n in (first, second, daily)
    ]
    files = (
        mirror.find_mirror(spark, output)
        .contents()
        .filter(F.col("file_path").endswith(".xml"))
    )
    texts = [content.decode() for _, content in rows(files, "file_path", "content")]
    assert texts == [first, daily, second]
    assert len(read_stored_values(f"{output}/mirror/members", "content")) == 4


def test_increment_is_upserted_and_baseline_rollover_releases_only_its_group(
    spark, tmp_path
):
    output = f"{tmp_path}/out"
    other_package = package(baseline("a"), *range(10, 40))
    june = [other_package, package(baseline("b", day="2024-06-18"), 1, 2)]
    catalog.refresh_catalog(spark, *server(tmp_path / "june", *june), output)
    retraction = package(increment_name("b", "2024-07-01"), 1, 10, retracted="yes")
    july = catalog.refresh_catalog(
        spark, *server(tmp_path / "july", *june, retraction), output
    )
    assert rows(july, "pmid") == list(zip([2, *range(11, 40)]))
    assert len(read_stored_values(f"{output}/catalog", "pmid")) == 32 + 2
    assert superseded_folders(spark, output) == []

    december = server(tmp_path / "december", other_package, package(baseline("b"), 3))
    expected = rows(catalog.refresh_catalog(spark, *december, output))
    assert [row[0] for row in expected] == [3, *range(10, 40)]
    with stopped_at("inventory"):
        storage.reclaim_space(spark, output)
    storage.reclaim_space(spark, output)
    released = [
        name for (name,) in rows(load_table(spark, f"{output}/mirror/released"))
    ]
    pruned_dir = copy_without_folders(
        output, released + superseded_folders(spark, output), tmp_path / "slim"
    )
    current = {baseline("a"), baseline("b")}
    assert {
        text.decode()
        for text in read_stored_values(f"{pruned_dir}/mirror/members", "content")
    } == current
    assert (
        set(read_stored_values(f"{pruned_dir}/mirror/packages", "manifest_name"))
        == current
    )
    assert len(read_stored_values(f"{pruned_dir}/manifest_lines", "pmid")) == 31
    full_mirror, pruned_mirror = (
        mirror.find_mirror(spark, folder) for folder in (output, pruned_dir)
    )
    assert rows(pruned_mirror.files()) == rows(full_mirror.files())
    digests = rows(full_mirror.files(), "file_path", "sha256")
    for store in (full_mirror, pruned_mirror):
        assert rows(store.contents(), "file_path", F.sha2("content", 256)) == digests
    assert (
        rows(catalog.refresh_catalog(spark, *december, pruned_dir, order="date"))
        == expected
    )


def test_mirror_is_complete_after_reclaiming_space(spark, odd_tables, tmp_path):
    tables = ("listings", "packages", "mirror_files", "manifest_rows")
    listings, fetched, seed, lines = (
        f"{odd_tables}/{table}.parquet" for table in tables
    )
    folder = f"{tmp_path}/mirror"
    mirror.sync_mirror(spark, listings, fetched, folder, seed, lines, copy_seed=True)
    storage.reclaim_space(spark, folder)
    released = [name for (name,) in rows(load_table(spark, f"{folder}/released"))]
    pruned_dir = copy_without_folders(folder, released, tmp_path / "slim")
    assert not {b"old", b"wiped in vain"} & set(
        read_stored_values(f"{pruned_dir}/seed/files", "content")
    )
    files = (
        mirror.sync_mirror(spark, listings, fetched, pruned_dir).files().drop("content")
    )
    assert_same_rows(files.collect(), brute_force.synced_files(odd_tables))
    entries = catalog.build_catalog(spark, pruned_dir, str(tmp_path))
    assert_same_rows(
        rows(entries, "pmid", "manifest_path", "line_no", "license", "article_path"),
        brute_force.refreshed_catalog(odd_tables),
    )


def test_export_shuffles_only_requested_texts(spark, large_scale, tmp_path):
    packages = [
        package(baseline("g"), *range(500)),
        package(increment_name("g", "2025-01-01"), 7),
    ]
    for count in (1, 2):
        mirror.sync_mirror(
            spark, *server(tmp_path / str(count), *packages[:count]), f"{tmp_path}/m"
        )
    requested_df = make_df(
        large_scale, "pmid long, article_path string", [(7, mirror_path("g", "7.xml"))]
    )
    with shuffled_rows("content") as shuffled:
        report = merge.copy_full_texts(requested_df, f"{tmp_path}/m", f"{tmp_path}/out")
    assert max(shuffled) == 1 and rows(report, "size_bytes") == [(len(packages[1][0]),)]


def test_daily_update_shuffles_only_changed_abstracts(large_scale, tmp_path):
    archive = indexes.AbstractArchive(large_scale, f"{tmp_path}/archive")
    index = indexes.WordIndex(large_scale, f"{tmp_path}/index")
    initial_df = abstracts(
        large_scale, tmp_path / "old", dict.fromkeys(range(500), "old")
    )
    archive.load(initial_df)
    index.update(archive)
    feed = initial_df.union(
        abstracts(large_scale, tmp_path / "new", {7: "new", 900: "new"}, revision=2)
    )
    with shuffled_rows("abstract") as shuffled:
        archive.load(feed)
        index.update(archive)
    assert max(shuffled) == 3 and rows(index.lookup("new"), "pmid") == [(7,), (900,)]
    files_before = list_data_files(tmp_path / "archive")
    archive.load(feed)
    assert list_data_files(tmp_path / "archive") == files_before

    index.compact()
    superseded = superseded_folders(large_scale, f"{tmp_path}/index")
    pruned_dir = copy_without_folders(tmp_path / "index", superseded, tmp_path / "slim")
    assert read_stored_values(f"{pruned_dir}/postings", "token").count("old") == 499
    assert indexes.WordIndex(large_scale, pruned_dir).postings().count() == 2 * 501


def test_index_update_scans_archive_at_most_three_times(spark, tmp_path):
    archive = indexes.AbstractArchive(spark, f"{tmp_path}/archive")
    index = indexes.WordIndex(spark, f"{tmp_path}/index")
    archive.load(abstracts(spark, tmp_path / "old", dict.fromkeys(range(500), "old")))
    index.update(archive)
    archive.load(abstracts(spark, tmp_path / "new", {7: "new", 900: "new"}, revision=2))
    with scanned_rows("archive") as scanned:
        index.update(archive)
    assert rows(index.lookup("new"), "pmid") == [(7,), (900,)]
    assert index.lookup("old").count() == 499 and 0 < len(scanned) <= 3


def test_record_with_null_pmid_or_revision_is_never_superseded(spark, large_scale):
    superseded = [(1, 1), (1, 1), (1, 2), (3, -1)]
    retained = [
        (None, None),
        (None, 1),
        (None, 2),
        (1, None),
        (1, 3),
        (2, None),
        (3, 0),
        (3, 0),
    ]
    for session in (spark, large_scale):
        for schema in ("pmid long, revision int", "abstracts"):
            for keys, expected in ((superseded + retained, retained), ([], [])):
                latest = corpus.drop_superseded_revisions(
                    make_df(session, schema, keys)
                )
                assert rows(latest, "pmid", "revision") == expected


def test_long_term_list_scans_few_postings_and_shuffles_only_candidates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexes, "ARTICLES_TO_CLUSTER", 1000)
    monkeypatch.setattr(search, "SMALL_INDEX_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1000")
    index = indexes.WordIndex(session, f"{tmp_path}/index")
    texts = {
        pmid: f"syndrome name{pmid} "
        + " ".join(f"{letter}{pmid}" for letter in "abcdefghijkl")
        for pmid in range(1200)
    }
    index.update(indexes.Feed(abstracts(session, tmp_path, texts)))
    terms = {f"name{n} syndrome": n for n in range(5)}
    unmatched_terms = [
        f"{letter}{n}x syndrome" for letter in "abcdefghijkl" for n in range(0, 1200, 7)
    ]
    terms_df = make_df(session, "term string", zip([*terms, *unmatched_terms]))
    with shuffled_rows("pmid") as shuffled, scanned_rows("postings") as scanned:
        hits = search.TermMatcher(terms_df).match_index(index.postings)
        assert dict(rows(materialize(hits))) == terms
    assert len(unmatched_terms) > 2000 and sum(scanned) <= index.postings().count() / 4
    assert max(shuffled) <= 10


def test_article_sets_can_be_archived_in_any_order_and_indexed(
    spark, odd_tables, tmp_path
):
    sets_df = read_table(spark, odd_tables, "article_sets")
    archive_dir = f"{tmp_path}/archive"
    names = [name for (name,) in rows(sets_df, "file_name")]
    in_first_batch = F.col("file_name").isin(
        random.Random(1).sample(names, len(names) // 2)
    )
    store = ArticleArchive(spark, archive_dir)
    for batch_df in (
        sets_df.filter(in_first_batch),
        sets_df.filter(~in_first_batch),
        sets_df,
    ):
        files_before = list_data_files(tmp_path)
        store.load(batch_df)
    assert (
        list_data_files(tmp_path) == files_before and store.quarantined().count() == 6
    )
    columns = "pmid file_name position title abstract journal pub_year".split()
    assert_same_rows(
        rows(store.articles(), *columns), brute_force.archived_copies(odd_tables)
    )
    index = indexes.index_abstracts(spark, archive_dir, f"{tmp_path}/index")
    assert rows(index.lookup("bold")) == [("bold", 5, 1)]


def test_small_seed_groups_share_a_folder_and_are_released_independently(
    spark, tmp_path
):
    # The groups are synthetic; each has one article whose content is the group name.
    groups = [f"g{n}" for n in range(30)]
    folder = f"{tmp_path}/mirror"
    seed_rows = [(mirror_path(grp, "1.xml"), LATE, grp.encode()) for grp in groups]
    seed = write_table(
        tmp_path, "mirror_files", [*seed_rows, ("/stray", LATE, b"stray")]
    )
    mirror.open_mirror(spark, folder, seed, copy_seed=True)
    assert len(list_data_files(f"{folder}/seed/files")) == 2

    for count in (1, 2):
        replaced_groups = groups[:count]
        remote = server(
            tmp_path / str(count),
            *(package(baseline(grp), 2) for grp in replaced_groups),
        )
        store = mirror.sync_mirror(spark, *remote, folder)
        current = rows(store.files())
        if count == 1:
            with stopped_at("files_places"):
                storage.reclaim_space(spark, folder)
            assert rows(store.files()) == current
        report = storage.reclaim_space(spark, folder).filter("n_released > 0")
        assert rows(report, "grp", "n_released", "released_bytes") == [
            (g, 1, 2) for g in replaced_groups
        ]
    files_before = list_data_files(f"{folder}/seed")
    storage.reclaim_space(spark, folder)
    assert list_data_files(f"{folder}/seed") == files_before

    released = [name for (name,) in rows(load_table(spark, f"{folder}/released"))]
    pruned_dir = copy_without_folders(folder, released, tmp_path / "slim")
    remaining = sorted(
        text.decode()
        for text in read_stored_values(f"{pruned_dir}/seed/files", "content")
    )
    assert remaining == sorted([*groups[2:], "stray"])
    assert (
        rows(mirror.find_mirror(spark, pruned_dir).files())
        == rows(store.files())
        == current
    )
