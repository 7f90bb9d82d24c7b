"""Test that a sync's file count scales with tasks, not tasks * packages, using synthetic data."""

import pytest

from litcurate import scratch, sizing
from litcurate.queries import packages, search
from litcurate.sources.tables import SCHEMAS
from tests.odd_rows import LATE, baseline, listing_html
from tests.servers import package
from tests.support import write_table

NUM_SPLITS = 4


@pytest.mark.parametrize(
    "query",
    [
        packages.sync_mirror,
        packages.sync_changes,
        packages.resync_outcomes,
        packages.replaced_snapshots,
        packages.export_recent_articles,
        packages.sync_outcomes,
        search.curate_next_run,
        packages.daily_catalog_refresh,
        search.curate_end_to_end,
    ],
)
def test_small_archives_are_written_to_one_file_per_task(
    spark, tmp_path, monkeypatch, query
):
    names = [baseline(f"g{n}") for n in range(200)]
    tables_dir = tmp_path / "tables"
    listings = [(n, f"g{n}", LATE, listing_html(name)) for n, name in enumerate(names)]
    for table in SCHEMAS.keys() - {"packages"}:
        write_table(tables_dir, table, listings if table == "listings" else [])
    fetched = [package(name, n) for n, name in enumerate(names)]
    for n in range(NUM_SPLITS):
        write_table(
            tables_dir / "packages.parquet",
            "packages",
            fetched[n::NUM_SPLITS],
            f"split{n}",
        )
    monkeypatch.setattr(sizing, "_SPLIT_BYTES", 0)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")

    query(spark, str(tables_dir)).collect()
    data_files = [
        str(file) for file in tmp_path.glob("shared/**/members/*/package=*/*.parquet")
    ]
    assert 1 <= len(data_files) <= NUM_SPLITS
    assert spark.read.parquet(*data_files).dropna(subset=["content"]).count() == len(
        names
    )
