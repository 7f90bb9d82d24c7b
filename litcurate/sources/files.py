"""List raw files on the executors.

Spark's file sources skip names that start with `_` or `.`, which is how files are named when a
search term starts with punctuation. This listing includes them.

Entries are fetched and emitted in pages, so memory use does not grow with folder size. Arrow cannot
paginate a remote listing, so a flat remote folder is paginated through Hadoop instead. For a remote
tree, each task holds one folder's listing in memory at a time.
"""

import io
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.filesystem import (
    ESCAPED_FOLDER,
    NAME_SUFFIX,
    is_mounted,
    resolve_arrow_path,
    to_local_path,
    open_location,
    iter_children,
    qualify_path,
)
from litcurate.scratch import materialize_pages
from litcurate.sizing import task_count
from litcurate.sources.documents import to_arrow_batches

_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes long, modified_at timestamp_ntz, name string"
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.unfinished")
_ENTRIES_PER_PAGE = 10_000


def _paginate(items: Iterable) -> Iterator[list]:
    items = iter(items)
    while page := list(islice(items, _ENTRIES_PER_PAGE)):
        yield page


def _list_children(location: str) -> Iterator[FileInfo]:
    fs, folder = resolve_arrow_path(location)
    if not is_mounted(location):
        yield from fs.get_file_info(FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for page in _paginate(entry.path for entry in entries):
            yield from fs.get_file_info(page)


def _build_entries(
    root: str, path: str, children: Iterable[FileInfo], nested: bool
) -> Iterator[dict]:
    """Yield listing entries for the children of `root + path`."""
    is_escaped = path == f"/{ESCAPED_FOLDER}"
    for info in children:
        child_path = f"{path}/{info.base_name}"
        if info.type == FileType.Directory:
            yield {"path": child_path, "is_folder": True}
        is_temp_or_sidecar = (
            _TEMP_FILE_PATTERN.fullmatch(info.base_name)
            or is_escaped
            and child_path.endswith(NAME_SUFFIX)
        )
        if info.type != FileType.File or is_temp_or_sidecar:
            continue
        name = child_path if nested else info.base_name
        if is_escaped:
            with open_location(root + child_path + NAME_SUFFIX) as stream:
                name = stream.read().decode()
        yield {
            "path": child_path,
            "is_folder": False,
            "size_bytes": info.size,
            "modified_at": info.mtime,
            "name": name,
        }


def _walk_entries(
    root: str, path: str, levels: float, nested: bool, without: str
) -> Iterator[dict]:
    """Yield entries up to `levels` below `root + path`, leaving last-level folders unexpanded."""
    for entry in _build_entries(root, path, _list_children(root + path), nested):
        if entry["path"] == without:
            continue
        if entry["is_folder"] and (levels > 1 or entry["path"] == f"/{ESCAPED_FOLDER}"):
            yield from _walk_entries(root, entry["path"], levels - 1, nested, without)
        else:
            yield entry


def list_entries(
    spark: SparkSession,
    folder: str,
    depth: float = 1,
    forks: Sequence[int] = (1,),
    without: str = "",
) -> DataFrame:
    """Like `list_files`, but include each entry's `path` and the folders at the last level."""
    root = qualify_path(spark, folder)
    nested = depth > 1

    def expand_folders(entries: DataFrame, levels: float) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                yield batch.filter([not row["is_folder"] for row in rows])
                paths = (row["path"] for row in rows if row["is_folder"])
                descendants = (
                    e
                    for path in paths
                    for e in _walk_entries(root, path, levels, nested, without)
                )
                for page in _paginate(descendants):
                    yield pa.RecordBatch.from_pylist(page, batch.schema)

        return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA)

    if not nested and not is_mounted(root):
        pages = _paginate(_build_entries(root, "", iter_children(spark, root), nested))
        entries = materialize_pages(spark, _ENTRY_SCHEMA, pages)
        return expand_folders(
            entries.filter(f"NOT is_folder OR path = '/{ESCAPED_FOLDER}'"), 1
        )
    root_entry = F.from_json(F.lit('{"path": "", "is_folder": true}'), _ENTRY_SCHEMA)
    entries = spark.range(0, 1, 1, 1).select(root_entry.alias("top")).select("top.*")
    stage_depths = [*(level for level in forks if level < depth), depth]
    entries = expand_folders(entries, stage_depths[0])
    for current_depth, next_depth in pairwise(stage_depths):
        entries = expand_folders(
            entries.repartition(task_count(spark)), next_depth - current_depth
        )
    return entries


def list_files(
    spark: SparkSession,
    folder: str,
    depth: float = 1,
    forks: Sequence[int] = (1,),
    without: str = "",
) -> DataFrame:
    """List files up to `depth` levels below a folder: name, location, size_bytes, modified_at.

    At depth 1, `name` is the base name. Otherwise it is the path relative to `folder`, with a
    leading slash, and subfolders are repartitioned at each level in `forks` to be listed in
    parallel. The subfolder whose path equals `without` is excluded.
    """
    location = F.concat(F.lit(qualify_path(spark, folder)), "path").alias("location")
    files = list_entries(spark, folder, depth, forks, without).filter(
        ~F.col("is_folder")
    )
    return files.select("name", location, "size_bytes", "modified_at")


def _read_file_bytes(location: str) -> tuple[bytes]:
    # Bypass Arrow where possible: for small files, its overhead exceeds the cost of the read.
    stream = (
        io.FileIO(to_local_path(location))
        if is_mounted(location)
        else open_location(location)
    )
    with stream:
        return (stream.read(),)


def with_content(files: DataFrame) -> DataFrame:
    """Replace each file's `location` with its `content`, unless that column already exists.

    Filter the listing first, since every file in it is opened.
    """
    if "content" in files.columns:
        return files

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        schema = pa.schema({"content": pa.binary()})
        for locations in batches:
            for batch in to_arrow_batches(
                map(_read_file_bytes, locations.to_pylist()), schema
            ):
                yield batch["content"]

    repartitioned_df = files.repartition(task_count(files.sparkSession))
    return repartitioned_df.withColumn("content", read_contents("location")).drop(
        "location"
    )
