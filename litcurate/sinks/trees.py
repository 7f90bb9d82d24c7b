"""Inspect and write a directory tree of regular files from the executors.

Paths start with a slash and are relative to the tree's root, which is a fully qualified location.
"""

import io
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.filesystem import is_mounted, resolve_arrow_path
from litcurate.sinks.files import write_file_atomically

# Directory under the root for internal files that are not part of the published tree.
INTERNAL_FOLDER = "/.litcurate"
FILE, FOLDER, LINK = "file", "folder", "link"

_STAGING_FOLDER = f"{INTERNAL_FOLDER}/unfinished"
_MAX_PATH_BYTES = 1000
_MAX_SEGMENT_BYTES = 255


def is_valid_path(path: Column) -> Column:
    """Check that `path` is a valid file path that stays under the root."""

    def is_valid_segment(segment: Column) -> Column:
        return F.octet_length(segment).between(1, _MAX_SEGMENT_BYTES) & ~segment.isin(
            ".", ".."
        )

    return (
        path.startswith("/")
        & ~path.contains("\0")
        & (F.octet_length(path) <= _MAX_PATH_BYTES)
        & F.forall(F.split(F.substr(path, F.lit(2)), "/"), is_valid_segment)
    )


def get_ancestor_folders(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the distinct ancestor directories of `files` as `file_path`, along with `keep_cols`."""
    parent = F.regexp_replace("file_path", r"/[^/]*\z", "").alias("parent")
    depth = F.explode(F.sequence(F.lit(1), F.size(F.split("parent", "/")))).alias(
        "depth"
    )
    ancestor = F.expr("substring_index(parent, '/', depth)").alias("file_path")
    levels_df = files.select(*keep_cols, parent).distinct().select("*", depth)
    return levels_df.filter("depth > 1").select(*keep_cols, ancestor).distinct()


def stat_paths(df: DataFrame, root: str) -> DataFrame:
    """Stat each `file_path` and add its `kind` (null if missing) and, for symlinks, its `target`."""

    def stat_path(fs: FileSystem, path: str) -> dict:
        if is_mounted(root) and os.path.islink(path):
            return {"kind": LINK, "target": posixpath.basename(os.readlink(path))}
        kind_by_type = {FileType.File: FILE, FileType.Directory: FOLDER}
        return {"kind": kind_by_type.get(fs.get_file_info(path).type)}

    @F.arrow_udf("kind string, target string")
    def stat_udf(paths: pa.Array) -> pa.Array:
        fs, base_path = resolve_arrow_path(root)
        statuses = [stat_path(fs, base_path + path) for path in paths.to_pylist()]
        return pa.array(
            statuses, pa.struct({"kind": pa.string(), "target": pa.string()})
        )

    # Wrap the UDF in a generator function so Spark does not re-evaluate it for a downstream filter.
    return df.select("*", F.inline_outer(F.array(stat_udf("file_path"))))


def _for_each_partition(df: DataFrame, func: Callable[[Iterable[tuple]], None]) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(row for batch in batches for row in zip(*batch.to_pydict().values()))
        return iter(())

    df.mapInArrow(process_partition, "done boolean").count()


def _write_in_place(path: str, content: bytes) -> None:
    """Write a file in place on a mounted file system, without truncating first so retries are safe."""
    flags = os.O_WRONLY | os.O_CREAT
    try:
        fd = os.open(path, flags, 0o666)
    except FileNotFoundError:
        os.makedirs(posixpath.dirname(path), exist_ok=True)
        fd = os.open(path, flags, 0o666)
    with open(fd, "wb", buffering=io.DEFAULT_BUFFER_SIZE) as stream:
        stream.write(content)
        if os.fstat(fd).st_size > len(content):
            stream.truncate()


def put_files(files: DataFrame, root: str) -> None:
    """Write each row's `content` to the path in `place`, in partition order and without a shuffle.

    Files are staged outside the tree and then renamed into it, so the tree never contains a partial
    file. A mounted file system serializes these renames, so there, paths under `INTERNAL_FOLDER`
    are written in place. This is safe because they only become visible once a symlink points to them.
    """

    def write_partition(rows: Iterable[tuple[str, bytes | None]]) -> None:
        fs, base_path = resolve_arrow_path(root)
        ensure_dir = lru_cache(maxsize=64)(fs.create_dir)
        for target_path, content in rows:
            if is_mounted(root) and target_path.startswith(f"{INTERNAL_FOLDER}/"):
                _write_in_place(base_path + target_path, content or b"")
                continue
            ensure_dir(base_path + _STAGING_FOLDER)
            ensure_dir(posixpath.dirname(base_path + target_path))
            write_file_atomically(
                fs,
                base_path + target_path,
                [content or b""],
                base_path + _STAGING_FOLDER,
            )

    _for_each_partition(files.select("place", "content"), write_partition)


def point_links(links: DataFrame, root: str) -> None:
    """Atomically symlink each `file_path` to the directory in `place`. Requires a mounted root."""

    def create_symlinks(rows: Iterable[tuple[str, str]]) -> None:
        _, base_path = resolve_arrow_path(root)
        for path, target_dir in rows:
            parent = posixpath.dirname(path)
            temp_link = f"{base_path}{_STAGING_FOLDER}/{uuid.uuid4().hex}"
            for directory in (_STAGING_FOLDER, parent, target_dir):
                os.makedirs(base_path + directory, exist_ok=True)
            os.symlink(posixpath.relpath(target_dir, parent), temp_link)
            os.replace(temp_link, base_path + path)

    _for_each_partition(links.select("file_path", "place"), create_symlinks)
