"""Tests for syncing the mirror to a directory tree. All packages and articles are synthetic."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from litcurate.plans.catalog import build_catalog
from litcurate.plans.file_tree import FileTree, sync_file_tree
from litcurate.sinks import trees
from litcurate.sinks.tables import load_table
from litcurate.sources.inputs import read_input
from tests.odd_rows import LATE, baseline, mirror_path, increment_name, manifest, tar_gz
from tests.servers import package, server
from tests.support import make_df, put_files, rows

JUNE = baseline("b", day="2024-06-18")
JULY = increment_name("b", "2024-07-01")
DECEMBER = baseline("b")


def read_file_tree(directory):
    """What any tool finds below a folder, as {relative path: content}."""
    walk = os.walk(directory, followlinks=True)
    files = (Path(parent, name) for parent, _, names in walk for name in names)
    return {str(file.relative_to(directory)): file.read_bytes() for file in files}


def sync(spark, tree, server_dir, *packages):
    listings_path, packages_path = server(server_dir, *packages)
    inputs = read_input(spark, "listings", listings_path), read_input(
        spark, "packages", packages_path
    )
    return dict(rows(tree.sync(*inputs), "manifest_name", "outcome"))


def test_new_baseline_atomically_replaces_one_group(spark, tmp_path):
    root = tmp_path / "the root"
    other_package = package(baseline("a"), 1)
    june_inputs = server(
        tmp_path / "june", other_package, package(JUNE, 2, 3), package(JULY, 3)
    )
    sync_file_tree(spark, *june_inputs, str(root))
    before = read_file_tree(root / "mirror")
    original_stat = (root / "mirror/oa_a/xml/1.xml").stat()
    assert len(before) == 6 and before["oa_b/xml/3.xml"] == JULY.encode()

    corrupt_package = package(baseline("b", "B2"), 5, damaged=True)
    december_inputs = server(
        tmp_path / "december", other_package, package(DECEMBER, 2, 4), corrupt_package
    )
    with patch.object(trees, "point_links", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            sync_file_tree(spark, *december_inputs, str(root))
    assert read_file_tree(root / "mirror") == before
    for _ in range(2):
        sync_file_tree(spark, *december_inputs, str(root))
    assert sorted(read_file_tree(root / "mirror/oa_b/xml")) == [
        "2.xml",
        "4.xml",
        DECEMBER,
    ]
    assert (
        root / "mirror/oa_a/xml/1.xml"
    ).stat().st_mtime_ns == original_stat.st_mtime_ns
    ((released_path,),) = rows(load_table(spark, f"{root}/.litcurate/released"))
    assert JULY in read_file_tree(released_path.removeprefix("file:"))

    entries = rows(
        build_catalog(spark, f"{root}/mirror", f"{tmp_path}/out"), "article_path"
    )
    assert [Path(path).read_text() for (path,) in entries] == [
        baseline("a"),
        DECEMBER,
        DECEMBER,
    ]


def test_regular_directory_is_appended_to_but_never_cleared(spark, tmp_path):
    group_dir = tmp_path / "root/mirror/oa_b/xml"
    tree = FileTree(spark, f"{tmp_path}/root")
    put_files(group_dir, {JUNE: b"", "2.xml": b"old"})
    packages = [package(JUNE, 2), package(JULY, 3)]
    original_put_files = trees.put_files

    def write_articles_then_fail(files_df, root):
        original_put_files(files_df, root)
        raise InterruptedError

    with patch.object(trees, "put_files", write_articles_then_fail), pytest.raises(
        InterruptedError
    ):
        sync(spark, tree, tmp_path / "july", *packages)
    assert sorted(read_file_tree(group_dir)) == ["2.xml", "3.xml", JUNE]
    assert sync(spark, tree, tmp_path / "july", *packages) == {JULY: "landed"}

    before = read_file_tree(group_dir)
    assert sync(spark, tree, tmp_path / "december", package(DECEMBER, 2)) == {
        DECEMBER: "blocked"
    }
    assert read_file_tree(group_dir) == before
    for (path,) in rows(tree.in_the_way()):
        Path(f"{tmp_path}/root{path}").unlink()
    assert sync(spark, tree, tmp_path / "december", package(DECEMBER, 2)) == {
        DECEMBER: "landed"
    }
    assert read_file_tree(group_dir) == {
        "2.xml": DECEMBER.encode(),
        DECEMBER: package(DECEMBER, 2)[3],
    }


def test_rejects_invalid_paths_and_prevents_path_traversal(spark, tmp_path):
    tree = FileTree(spark, f"{tmp_path}/deep/root")
    invalid_paths = [
        "relative",
        "/../up",
        "/a//b",
        "/nul\0",
        "/" + "é" * 128,
        "/abcd" * 201,
        "/x",
    ]
    seed_paths = [
        mirror_path("b", name)
        for name in (JUNE, "was a file", "folder/kept", "_é %20+*")
    ]
    tree.lay_out(
        make_df(
            spark,
            "file_path string, content binary",
            zip([*invalid_paths, "/x/y", *seed_paths]),
        )
    )
    unsafe_names = ["../../../../escaped", "/absolute", "./dotted", "folder"]
    archive = tar_gz(
        *((name, b"new") for name in [*unsafe_names, "was a file/inside"]),
        ("link", "/"),
    )
    sync(
        spark,
        tree,
        tmp_path / "server",
        package(JUNE),
        (JULY, "b", LATE, manifest(), archive),
    )

    rejected_paths = [
        *invalid_paths,
        *(mirror_path("b", name) for name in [*unsafe_names, "was a file"]),
    ]
    added_sizes = {
        mirror_path("b", "was a file/inside"): 3,
        mirror_path("b", JULY): len(manifest()),
    }
    expected_sizes = (
        dict.fromkeys(["/x/y", *seed_paths], 0)
        | added_sizes
        | dict.fromkeys(rejected_paths)
    )
    assert rows(tree.files(), "file_path", "status", "size_bytes") == sorted(
        (path, "refused" if size is None else "present", size)
        for path, size in expected_sizes.items()
    )
    assert os.listdir(tmp_path / "deep") == ["root"]


def test_group_listing_is_distributed_across_partitions(spark, tmp_path):
    put_files(
        tmp_path, {f"mirror/oa_g{n}/xml/{baseline(f'g{n}')}": b"" for n in range(32)}
    )
    listing_df = FileTree(spark, str(tmp_path))._list(depth=4)
    counts = [
        count for _, count in rows(listing_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(counts) == 32 and max(counts) <= 8


def test_snapshot_write_overwrites_files_from_interrupted_run_in_place(spark, tmp_path):
    snapshot = f"{trees.INTERNAL_FOLDER}/snapshots/new"
    put_files(f"{tmp_path}{snapshot}", {"half": b"wh", "longer": b"whole and more"})
    expected = {
        "half": b"whole",
        "longer": b"whole",
        "deep/er/new": b"whole",
        "empty": b"",
    }
    file_rows = [
        (f"{snapshot}/{name}", content or None) for name, content in expected.items()
    ]
    trees.put_files(
        make_df(spark, "place string, content binary", file_rows), f"file:{tmp_path}"
    )
    assert read_file_tree(f"{tmp_path}{snapshot}") == expected
    assert os.listdir(f"{tmp_path}{trees.INTERNAL_FOLDER}") == ["snapshots"]
