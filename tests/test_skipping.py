"""Tests that jobs avoid unnecessary scans and shuffles. Files are corrupted to detect reads."""

import os
import random
import tracemalloc

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from litcurate.operators import search
from litcurate.plans import catalog, compaction, indexes, merge, mirror
from litcurate.scratch import materialize
from litcurate.sources import documents, files
from litcurate.sources.inputs import read_input
from litcurate.sources.tables import read_table
from tests.odd_rows import (
    LATE,
    article,
    article_set_xml,
    baseline,
    mirror_path,
    increment_name,
    tar_gz,
)
from tests.servers import package, server
from tests.support import (
    make_df,
    put_files,
    rows,
    scanned_rows,
    shuffled_rows,
    write_table,
)


def corrupt_column(path, column):
    """Overwrite a column of a Parquet file, preserving the file's size and timestamps."""
    row_group = pq.read_metadata(path).row_group(0)
    original_stat = os.stat(path)
    chunk = row_group.column(pq.read_schema(path).names.index(column))
    with open(path, "r+b") as stream:
        stream.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        stream.write(b"\xff" * chunk.total_compressed_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_single_package_export_prunes_other_partitions(spark, large_scale, tmp_path):
    names = [
        baseline("g"),
        *(increment_name("g", f"2025-01-0{day}") for day in (1, 2, 3)),
    ]
    texts = {
        name: random.Random(name).randbytes(mirror.DEDICATED_PARTITION_BYTES)
        for name in names
    }
    packages = [
        (
            *package(name, n, n + 1)[:4],
            tar_gz((f"{n}.xml", texts[name]), (f"{n + 1}.xml", b"old")),
        )
        for n, name in enumerate(names)
    ]
    mirror.sync_mirror(spark, *server(tmp_path, *packages), f"{tmp_path}/mirror")
    data_files = list(tmp_path.glob("mirror/members/*/package=*/*.parquet"))
    assert len(data_files) == 4
    for file in data_files:
        if "2025_01_02" not in file.parent.name:
            file.write_bytes(b"damaged")
    for session in (spark, large_scale):
        requested_df = make_df(
            session, "pmid long, article_path string", [(2, mirror_path("g", "2.xml"))]
        )
        report_df = merge.copy_full_texts(
            requested_df, f"{tmp_path}/mirror", f"{tmp_path}/out"
        )
        assert rows(report_df, "status", "size_bytes") == [
            ("copied", len(texts[names[2]]))
        ]


def test_sync_reads_only_new_archives(spark, tmp_path):
    valid = [package(baseline("a"), 1), package(baseline("b"), 2)]
    rejected = [
        package(baseline("b", "B2"), damaged=True),
        package(increment_name("b", "2025-01-01"), 3),
    ]
    new = package(increment_name("a", "2025-01-01"), 4)
    listings, _ = server(tmp_path / "server", *valid, *rejected, new)
    table = f"{tmp_path}/packages.parquet"
    store = mirror.open_mirror(spark, f"{tmp_path}/mirror")

    def sync():
        inputs = read_input(spark, "listings", listings), read_input(
            spark, "packages", table
        )
        return [
            outcome
            for _, outcome in rows(store.sync(*inputs), "manifest_name", "outcome")
        ]

    first_batch_file = write_table(table, "packages", [*valid, *rejected], "first")
    assert sync() == ["landed", "not_fetched", "landed", "bad_archive", "held_back"]
    corrupt_column(first_batch_file, "archive_bytes")
    assert sync() == ["not_fetched", "bad_archive", "held_back"]
    write_table(table, "packages", [new], "second")
    assert sync() == ["landed", "bad_archive", "held_back"]


def test_merge_after_incremental_refresh_does_not_shuffle_catalog(spark, tmp_path):
    daily_packages = [
        package(baseline("g"), 1, 2, 3),
        package(increment_name("g", "2025-01-01"), 2, 4),
    ]
    for day in (1, 2):
        catalog.refresh_catalog(
            spark, *server(tmp_path / str(day), *daily_packages[:day]), str(tmp_path)
        )
    for table in spark.sql("SHOW TABLES LIKE 'litcurate_*'").collect():
        spark.sql(f"DROP TABLE IF EXISTS {table.tableName}")

    hits = write_table(
        tmp_path, "hit_rows", [("a.csv", pmid, pmid) for pmid in (1, 2, 9)]
    )
    new_session = spark.newSession()
    output = str(tmp_path)
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for num_partitions in ("3", "8", "20"):
        new_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        with shuffled_rows("manifest_path") as catalog_shuffles, shuffled_rows(
            "hit_file"
        ) as hit_shuffles:
            merged_df = merge.merge_hits(
                new_session, output, hits, output, stored_catalog=True
            )
        assert hit_shuffles and not catalog_shuffles
        names = rows(merged_df, "pmid", F.substring_index("manifest_path", "/", -1))
        assert names == [
            (1, daily_packages[0][0]),
            (2, daily_packages[1][0]),
            (9, None),
        ]


def test_compacting_small_batch_scans_few_stored_pmids(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    store = compaction.ArticleStore(session, str(tmp_path))

    def compact(name, pmids):
        text = article_set_xml(*map(article, pmids))
        store.compact(make_df(session, "article_sets", [(name, LATE, text)]))

    compact("large", range(2, 4002, 2))
    # The batch spans the full ID range, so min/max statistics cannot prune anything.
    with scanned_rows("articles") as scan_counts:
        compact("small", [1000, *range(1, 4002, 100)])
    assert 1 <= sum(scan_counts) <= 100
    assert rows(store.articles().groupBy("file_name").count()) == [
        ("large", 2000),
        ("small", 41),
    ]


def test_matching_sample_terms_scans_index_once(
    spark, sample_tables, tmp_path, monkeypatch
):
    index = indexes.index_abstracts(
        spark, f"{sample_tables}/abstracts.parquet", str(tmp_path)
    )
    matcher = search.TermMatcher(read_table(spark, sample_tables, "query_terms"))
    for threshold in (search.SMALL_INDEX_BYTES, 0):
        monkeypatch.setattr(search, "SMALL_INDEX_BYTES", threshold)
        with scanned_rows("postings") as scan_counts:
            materialize(matcher.match_index(index.postings))
        assert len(scan_counts) == 1


def test_unchanged_citations_are_not_reindexed(spark, tmp_path):
    index = indexes.CitationIndex(spark, str(tmp_path))
    for links in ([(1, 2), (1, 3)], [(1, 3), (1, 2)], [(1, 2), (3, 1)]):
        index.update(make_df(spark, "citation_links", links))
    assert len(os.listdir(tmp_path / "by_cited")) == 2 and rows(index.citing(1)) == [
        (3,)
    ]


def test_initial_citation_index_build_reads_links_once(spark, tmp_path):
    links = [(n % 7, 100 - n) for n in range(50)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_df(spark, "citation_links", links)
    index = indexes.CitationIndex(spark, str(tmp_path))
    index.update(raw_df.mapInArrow(count_rows, raw_df.schema))
    assert rows_read.value == len(links)
    for side in ("citing", "cited"):
        tables = [
            pq.read_table(file) for file in tmp_path.glob(f"by_{side}/*/*.parquet")
        ]
        keys_per_file = [table[f"{side}_pmid"].to_pylist() for table in tables]
        assert sum(map(len, keys_per_file)) == len(links) and all(
            keys == sorted(keys) for keys in keys_per_file
        )


@pytest.mark.parametrize(
    "links, clean",
    [
        ([], []),
        ([(1, 1), (1, None), (None, 2)], []),
        ([(1, 2), (1, 2), (2, 2), (3, 2), (None, None)], [(1, 2), (3, 2)]),
    ],
)
def test_citation_update_cleans_links_and_is_idempotent(spark, tmp_path, links, clean):
    file_df = read_input(
        spark, "citation_links", write_table(tmp_path, "citation_links", links)
    )
    for name, raw_df in (
        ("file", file_df),
        ("memory", make_df(spark, "citation_links", links)),
    ):
        index = indexes.CitationIndex(spark, f"{tmp_path}/{name}")
        for _ in range(2):
            index.update(raw_df)
        assert rows(index.links()) == clean and rows(index.citing(2)) == [
            r[:1] for r in clean
        ]
        assert len(os.listdir(tmp_path / name / "by_cited")) == 1


def test_partition_size_is_at_most_mean_plus_largest_archive(spark, tmp_path):
    sizes = [9000 if n % 8 == 0 else 10 + n for n in range(64)]
    names = [increment_name("g", f"{2000 + n}-01-01") for n in range(64)]
    for name, size in zip(names, sizes):
        archive = name.replace("filelist.csv", "tar.gz")
        put_files(tmp_path / "raw/oa_g/xml", {name: b"", archive: bytes(size)})
    package_rows = [
        (name, "g", LATE, b"", bytes(size)) for name, size in zip(names, sizes)
    ]
    for location in (
        f"{tmp_path}/raw",
        write_table(tmp_path, "packages", package_rows),
    ):
        packages_df = read_input(spark, "packages", location)
        repartitioned_df = documents.repartition_by_size(
            packages_df, "archive_bytes", ["manifest_name"]
        )
        partition_bytes = [0] * repartitioned_df.rdd.getNumPartitions()
        for name, partition_id in rows(
            repartitioned_df, "manifest_name", F.spark_partition_id()
        ):
            partition_bytes[partition_id] += sizes[names.index(name)]
        assert (
            len(partition_bytes) > 1
            and sum(partition_bytes) == sum(sizes)
            and partition_bytes[0] >= max(sizes)
        )
        assert max(partition_bytes) <= sum(sizes) / len(partition_bytes) + max(sizes)


def test_directory_listing_memory_does_not_grow_with_file_count(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_ENTRIES_PER_PAGE", 50)

    def measure_peak_memory(num_files):
        put_files(tmp_path, {f"{n}.csv": b"" for n in range(num_files)})
        tracemalloc.start()
        assert (
            sum(1 for _ in files._walk_entries(f"file:{tmp_path}", "", 1, False, ""))
            == num_files
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert 2 * measure_peak_memory(300) > measure_peak_memory(9000)


def test_remote_directory_listing_is_paginated(spark, tmp_path, monkeypatch):
    put_files(
        tmp_path, {f"_{n} é.csv": bytes(n) for n in range(5)} | {"sub/other.csv": b""}
    )
    put_files(tmp_path, {"%escaped/digest": b"x", "%escaped/digest.name": b"a/b.csv"})
    columns = (
        "name",
        "location",
        "size_bytes",
        F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss"),
    )
    expected = rows(files.list_files(spark, str(tmp_path)), *columns)
    monkeypatch.setattr(files, "is_mounted", lambda location: False)
    monkeypatch.setattr(files, "_ENTRIES_PER_PAGE", 3)
    listing_df = files.list_files(spark, str(tmp_path))
    assert len(expected) == 6 and rows(listing_df, *columns) == expected
    assert len(listing_df.inputFiles()) == 3
