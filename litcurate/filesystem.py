"""Shared file system helpers, using Hadoop for tables and Arrow inside tasks."""

import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# A file whose name is not a valid path is stored in this subdirectory under a hash of the name,
# with a sidecar file that holds the original name.
ESCAPED_FOLDER = "%escaped"
NAME_SUFFIX = ".name"
_MAX_SEGMENT_BYTES = 255
_MAX_NAME_BYTES = 2048


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme of the file system Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended for scratch tables written by this process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's direct children. Empty if the directory does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def iter_children(spark: SparkSession, directory: str) -> Iterator[arrow_fs.FileInfo]:
    """Yield a directory's direct children, using a paginated listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        file_type = (
            arrow_fs.FileType.Directory
            if status.isDirectory()
            else arrow_fs.FileType.File
        )
        name = status.getPath().getName()
        mtime_ns = status.getModificationTime() * 1_000_000
        yield arrow_fs.FileInfo(
            name, file_type, size=status.getLen(), mtime_ns=mtime_ns
        )


def is_mounted(location: str) -> bool:
    """Return whether a qualified location is on a locally mounted file system."""
    return location.startswith("file:")


def to_local_path(location: str) -> str:
    """Convert a qualified location to a local path. The location must satisfy `is_mounted`."""
    return "/" + location.removeprefix("file:").lstrip("/")


def resolve_arrow_path(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path of a qualified location, without URL-decoding the path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), to_local_path(location)
    authority, _, path = rest.removeprefix("//").partition("/")
    fs, base_path = arrow_fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return fs, f"{base_path.rstrip('/')}/{path}"


def open_location(location: str) -> BinaryIO:
    """Open a qualified location for buffered, seekable reading."""
    fs, path = resolve_arrow_path(location)
    return io.BufferedReader(fs.open_input_file(path))


def to_storage_path(name: str, nested: bool) -> str:
    """Return the relative path at which the file `name` is stored.

    In a flat directory, a name is a single path segment. In a `nested` tree, it is a path from the
    tree's root with a leading slash. Valid names are used as is; invalid names are escaped.
    """
    segments = name.split("/")[1:] if nested else [name]
    is_valid = (
        (name.startswith("/") if nested else "/" not in name)
        and "\0" not in name
        and len(name.encode()) <= _MAX_NAME_BYTES
        and all(segment not in ("", ".", "..", ESCAPED_FOLDER) for segment in segments)
        and all(len(segment.encode()) <= _MAX_SEGMENT_BYTES for segment in segments)
    )
    if is_valid:
        return "/".join(segments)
    return f"{ESCAPED_FOLDER}/{hashlib.sha256(name.encode()).hexdigest()}"
