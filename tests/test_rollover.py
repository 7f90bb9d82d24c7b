"""Tests for streaming a mirror across baseline rollovers. Packages and articles are synthetic."""

import shutil
from pathlib import Path

import pytest

from litcurate.plans.catalog import build_catalog
from litcurate.plans.rollover import preview_rollover
from litcurate.queries.packages import baseline_withdrawals, withdrawals_by_search
from litcurate.sinks.tables import load_table
from litcurate.streaming import jobs
from litcurate.streaming.snapshots import MirrorStream
from tests import brute_force
from tests.odd_rows import LATE, baseline, mirror_path, increment_name, manifest
from tests.support import put_files, rows, shuffled_rows, stopped_at, write_table

JUNE = baseline("b", day="2024-06-18")
JULY = increment_name("b", "2024-07-01")
DECEMBER = baseline("b")


def line(path, pmid, retracted="no"):
    return path, pmid, f"{pmid}.xml", None, None, None, pmid, None, retracted, LATE


@pytest.fixture
def deliver(spark, tmp_path):
    """Ingest manifest rows and (name, content) manifests, and return the resulting catalog."""
    deliveries = []

    def run(lines=(), manifests=()):
        deliveries.append(name := f"delivery{len(deliveries)}")
        packages = [
            (name, name.split("_")[1], LATE, content) for name, content in manifests
        ]
        if lines or packages:
            write_table(tmp_path / "lines", "manifest_rows", lines, name)
            write_table(tmp_path / "packages", "packages", packages, name)
        folders = (f"{tmp_path}/{folder}" for folder in ("lines", "packages", "out"))
        entries = rows(jobs.follow_snapshots(spark, *folders), "pmid", "manifest_path")
        return {pmid: Path(path).name for pmid, path in entries}

    return run


def test_baseline_supersedes_its_group_despite_failure_at_every_write(deliver):
    old_lines = [line(mirror_path("b", JULY), pmid) for pmid in (1, 2, 3)]
    other_lines = [
        line(mirror_path("a", baseline("a")), 2),
        line(f"/elsewhere/oa_b/xml/{JUNE}", 4),
    ]
    assert deliver([*old_lines, *other_lines]) == {1: JULY, 2: JULY, 3: JULY, 4: JUNE}
    with stopped_at("lines", after_writing=True):
        deliver(manifests=[(DECEMBER, manifest("1.xml,,,1,,yes", "5.xml,,,5,,no"))])
    for table in ("catalog", "manifests"):
        with stopped_at(table, after_writing=True):
            deliver()
    expected = {2: baseline("a"), 4: JUNE, 5: DECEMBER}
    assert deliver() == expected
    after_late_data = deliver(
        [line(mirror_path("b", JULY), 6)], [(JUNE, manifest("7.xml,,,7,,no"))]
    )
    assert after_late_data == expected


def test_only_valid_manifests_replace_or_withdraw_entries(spark, deliver, tmp_path):
    same_day = increment_name("b", "2024-12-17")
    lines = [
        line(mirror_path("b", name), pmid)
        for pmid, name in enumerate([JUNE, JULY, same_day])
    ]
    # These two manifests are intentionally malformed.
    malformed = [(JUNE, b"PMID\n\xff\n"), (baseline("b", "B2"), b'PMID\n"1\n')]
    assert deliver(lines, malformed) == {0: JUNE, 1: JULY, 2: same_day}
    replaced = deliver(manifests=[(JULY, manifest("9.xml,,,9,,no"))])
    assert replaced == {0: JUNE, 2: same_day, 9: JULY}
    assert deliver(manifests=[(DECEMBER, b"")]) == {2: same_day}
    assert rows(MirrorStream(spark, f"{tmp_path}/out").rejected()) == [
        (mirror_path("b", JUNE), "not_utf8"),
        (mirror_path("b", baseline("b", "B2")), "open_quote"),
    ]


def test_streaming_catalog_matches_batch_after_group_is_deleted(spark, tmp_path):
    mirror_dir = tmp_path / "bulk"
    output = f"{tmp_path}/out"
    large_manifest = manifest(*(f"{pmid}.xml,,,{pmid},,no" for pmid in range(2, 300)))
    put_files(mirror_dir, {f"oa_a/xml/{baseline('a')}": large_manifest})
    put_files(
        mirror_dir,
        {f"oa_b/xml/{JULY}": manifest("old.xml,,,1,,no", "old.xml,,,2,,yes")},
    )
    assert rows(jobs.follow_mirror(spark, str(mirror_dir), output), "pmid")[:2] == [
        (1,),
        (3,),
    ]

    shutil.rmtree(mirror_dir / "oa_b")
    put_files(mirror_dir, {f"oa_b/xml/{DECEMBER}": manifest("new.xml,,,1,,yes")})
    with shuffled_rows("citation") as shuffle_counts:
        streamed_df = jobs.follow_mirror(spark, str(mirror_dir), output)
    assert rows(streamed_df) == rows(
        build_catalog(spark, str(mirror_dir), f"{tmp_path}/batch")
    )
    assert rows(streamed_df, "pmid")[:2] == [(2,), (3,)] and max(shuffle_counts) == 1


def test_stream_logs_each_withdrawal_exactly_once_across_restarts(
    spark, deliver, tmp_path
):
    old = mirror_path("b", JULY)
    new = mirror_path("b", DECEMBER)
    other = mirror_path("a", baseline("a"))
    retracted_by_pmid = {1: "no", 2: "no", 3: "no", 4: "yes", 5: "yes"}
    deliver(
        [
            *(line(old, *item) for item in retracted_by_pmid.items()),
            line(other, 4),
            line(other, 6),
        ]
    )
    snapshot = manifest("2.xml,,,2,,yes", "3.xml,,,3,,no", "7.xml,,,7,,no")
    with stopped_at("withdrawals"):
        deliver(manifests=[(DECEMBER, snapshot)])
    with stopped_at("manifests"):
        deliver()
    assert sorted(deliver()) == [3, 4, 6, 7]
    assert rows(MirrorStream(spark, f"{tmp_path}/out").withdrawals()) == [
        (2, 1, "dropped", old, None),
        (2, 2, "withheld", old, new),
        (2, 3, "replaced", old, new),
        (2, 4, "restored", old, other),
    ]


def test_preview_rollover_from_directories(spark, tmp_path):
    local_manifest = manifest("1.xml,,,1,,no", "2.xml,,,2,,no", "unknown.xml,,,,,no")
    put_files(tmp_path / "bulk", {f"oa_b/xml/{JULY}": local_manifest})
    put_files(tmp_path / "server", {f"oa_b/xml/{DECEMBER}": manifest("2.xml,,,2,,yes")})
    put_files(
        tmp_path / "csv", {"Zorp.csv": b"PMID\n1\n1\n2\n", "Quux.csv": b"PMID\n9\n"}
    )
    folders = (f"{tmp_path}/{name}" for name in ("bulk", "server", "out", "csv"))
    articles_df = preview_rollover(spark, *folders)
    assert rows(articles_df, "pmid", "effect") == [(1, "dropped"), (2, "withheld")]
    searches_df = load_table(spark, f"{tmp_path}/out/affected_searches")
    assert rows(searches_df) == [("Zorp.csv", 1, 1, 0, 0)]


def test_withdrawn_articles(check):
    check(baseline_withdrawals, brute_force.withdrawals)


def test_affected_searches(check):
    check(withdrawals_by_search, brute_force.withdrawals_by_search)
