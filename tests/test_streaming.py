"""Tests that each stream matches its batch job despite out-of-order input and restarts."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from litcurate.queries import catalog_sql, search_sql
from litcurate.sinks.parts import FULL_KIND, list_active_parts
from litcurate.streaming import jobs
from litcurate.streaming.articles import ArticleSetStream, PackageStream
from tests import brute_force
from tests.odd_rows import increment_name, manifest
from tests.support import (
    assert_same_rows,
    put_files,
    rows,
    shuffled_rows,
    sql_rows,
    stopped_at,
    read_table_rows,
    write_table,
)


@pytest.fixture
def feed(spark, odd_tables, tmp_path):
    """Ingest tables in three randomly ordered batches, failing the job after it writes the second.

    Spark has not yet committed that batch, so it is replayed on restart. A final run finds no new
    input. With `check_compaction`, the job must also return the same rows after compaction.
    """

    def run(job, last_table, *tables, check_compaction=False):
        input_dirs = [f"{tmp_path}/{table}" for table in tables]
        for batch_no in range(3):
            for table, input_dir in zip(tables, input_dirs):
                records = read_table_rows(odd_tables, table)
                random.Random(0).shuffle(records)
                write_table(
                    input_dir, table, records[batch_no::3], name=f"piece{batch_no}"
                )
            if batch_no == 1:
                with stopped_at(last_table, after_writing=True):
                    job(*input_dirs, f"{tmp_path}/out")
            else:
                job(*input_dirs, f"{tmp_path}/out")
        output_files = sorted(tmp_path.glob("out/**/*.parquet"))
        result = job(*input_dirs, f"{tmp_path}/out")
        assert sorted(tmp_path.glob("out/**/*.parquet")) == output_files
        if check_compaction:
            assert rows(job(*input_dirs, f"{tmp_path}/out", compact=True)) == rows(
                result
            )
            (part,) = list_active_parts(spark, f"{tmp_path}/out/{last_table}")
            assert part.kind == FULL_KIND
        return result

    return run


def test_catalog(spark, feed, odd_tables):
    catalog_df = feed(
        partial(jobs.follow_catalog, spark),
        "catalog",
        "manifest_rows",
        check_compaction=True,
    )
    columns = "pmid manifest_path line_no accession_id article_file license article_path".split()
    assert_same_rows(
        rows(catalog_df, *columns), sql_rows(odd_tables, catalog_sql.LIVE_CATALOG)
    )


def test_late_arriving_older_manifest_does_not_restore_retracted_article(
    spark, tmp_path
):
    def ingest_manifest(day, *lines):
        name = f"bulk/oa_g/xml/{increment_name('g', day)}"
        put_files(tmp_path, {name: manifest(*lines), f"{name}.tmp": b"\xff"})
        os.utime(tmp_path / name, (datetime.fromisoformat(day).timestamp(),) * 2)
        return rows(
            jobs.follow_mirror(spark, f"{tmp_path}/bulk", f"{tmp_path}/out"),
            "article_path",
        )

    assert ingest_manifest("2025-01-09", "1.xml,,,1,,no", "1.xml,,,1,,yes") == []
    assert ingest_manifest("2024-01-02", "1.xml,,,1,,no", "2.xml,,,2,,no") == [
        (f"{tmp_path}/bulk/oa_g/xml/2.xml",)
    ]


def test_merged_result_deduplicates_redelivered_rows(spark, feed, odd_tables, tmp_path):
    write_table(
        tmp_path / "hit_rows",
        "hit_rows",
        read_table_rows(odd_tables, "hit_rows")[:9],
        "twice",
    )
    merged_df = feed(
        partial(jobs.follow_merged, spark),
        "merged",
        "manifest_rows",
        "hit_rows",
        check_compaction=True,
    )
    assert_same_rows(merged_df.collect(), sql_rows(odd_tables, catalog_sql.MERGED))


def test_retraction_alerts(spark, feed, odd_tables):
    def run_job(input_dir, output_dir, **options):
        hits_path = f"{odd_tables}/hit_rows.parquet"
        return jobs.follow_retractions(
            spark, input_dir, hits_path, output_dir, **options
        )

    retraction_times = defaultdict(list)
    for line in read_table_rows(odd_tables, "manifest_rows"):
        if line.retracted == "yes":
            retraction_times[line.pmid].append(line.landed_at)
    expected = [
        (name, pmid, min(retraction_times[pmid]), len(retraction_times[pmid]))
        for name, pmids in brute_force.hit_lists(odd_tables).items()
        for pmid in pmids & retraction_times.keys()
    ]
    assert_same_rows(
        feed(run_job, "alerts", "manifest_rows", check_compaction=True).collect(),
        expected,
    )


def test_alert_batch_shuffles_only_hits_for_retracted_articles(large_scale, tmp_path):
    hits_path = write_table(
        tmp_path, "hit_rows", [(f"{n % 3}.csv", n, n // 3) for n in range(3000)]
    )
    write_table(
        tmp_path / "inbox", "manifest_rows", [("m", 1, *[None] * 4, 7, None, "yes")]
    )
    with shuffled_rows("hit_file") as shuffle_counts:
        alerts_df = jobs.follow_retractions(
            large_scale, f"{tmp_path}/inbox", hits_path, f"{tmp_path}/out"
        )
    assert alerts_df.count() == max(shuffle_counts) == 3


def test_landing_monitor(spark, feed, odd_tables):
    delay = f"landed_at::DATE - {catalog_sql.package_date('manifest_path')}"
    expected_sql = f"""
        SELECT landed_at::DATE, count(DISTINCT manifest_path), count(*),
            count(*) FILTER ({delay} > 1), max({delay})
        FROM manifest_rows GROUP BY 1"""
    daily_stats_df = feed(
        lambda *paths: jobs.follow_landings(spark, *paths), "days", "manifest_rows"
    )
    assert_same_rows(daily_stats_df.collect(), sql_rows(odd_tables, expected_sql))


def test_packages(spark, feed, odd_tables, tmp_path):
    members_df = feed(
        partial(jobs.follow_packages, spark),
        "members",
        "packages",
        check_compaction=True,
    )
    assert_same_rows(
        rows(
            members_df, "grp", "article_file", "manifest_name", "size_bytes", "sha256"
        ),
        [member[:-1] for member in brute_force.latest_members(odd_tables)],
    )
    store = PackageStream(spark, f"{tmp_path}/out")
    assert store.quarantined().count() == 7
    content_length = F.length("content")
    with shuffled_rows("content") as shuffle_counts:
        file_sizes = rows(
            store.contents(members_df.filter("grp = 'gap'")),
            "article_file",
            content_length,
        )
    assert file_sizes == [
        ("6.xml", 23),
        ("A/1.xml", 23),
        ("A/2.xml", 2000),
    ] and not any(shuffle_counts)


def test_article_sets(spark, feed, odd_tables, tmp_path):
    articles_df = feed(
        lambda *paths: jobs.follow_article_sets(spark, *paths),
        "membership",
        "article_sets",
    )
    copies = [copy[:3] for copy in brute_force.copies(odd_tables)]
    assert set(rows(articles_df, "pmid", "file_name", "position")) <= set(copies)
    assert rows(articles_df, "pmid", "n_copies") == sorted(
        Counter(copy[0] for copy in copies).items()
    )
    assert ArticleSetStream(spark, f"{tmp_path}/out").store.quarantined().count() == 6


def test_saved_searches(spark, feed, odd_tables):
    def run_job(input_dir, output_dir, **options):
        terms_path = f"{odd_tables}/query_terms.parquet"
        return jobs.follow_searches(spark, input_dir, terms_path, output_dir, **options)

    hits_df = feed(run_job, "hits", "abstracts", check_compaction=True)
    assert_same_rows(
        rows(hits_df, "term", "pmid"), sql_rows(odd_tables, search_sql.ALTERNATIVE_HITS)
    )
