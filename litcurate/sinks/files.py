"""Executor-side writers for files whose names come from the data.

Spark's built-in writers generate their own file names. Use these writers for outputs whose file
names are meaningful, such as one hit list per search.
"""

import fnmatch
import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.filesystem import (
    ESCAPED_FOLDER,
    NAME_SUFFIX,
    resolve_arrow_path,
    make_directory,
    open_location,
    qualify_path,
    to_storage_path,
)
from litcurate.sizing import task_count

_LINES_PER_BLOCK = 1 << 14
_COPY_BUFFER_BYTES = 1 << 20


def write_file_atomically(
    fs: FileSystem, path: str, blocks: Iterable[bytes], staging_dir: str | None = None
) -> None:
    """Write to a temporary file and rename it, so a failed task leaves no partial file at `path`.

    The temporary file is created in `staging_dir`, which defaults to the target's directory.
    """
    temp_path = (
        f"{staging_dir or posixpath.dirname(path)}/.{uuid.uuid4().hex}.unfinished"
    )
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
    fs.move(temp_path, path)


def write_files(
    blocks_df: DataFrame, output_dir: str, header: bytes = b"", nested: bool = False
) -> int:
    """Write `(name, block_no, content)` rows as one file per name and return the file count.

    Files are streamed block by block, so their size is not limited by memory. Other files in
    `output_dir` are left untouched. With `nested`, names are paths such as `/a/b.xml`.
    """
    output_uri = qualify_path(blocks_df.sparkSession, output_dir)
    make_directory(blocks_df.sparkSession, output_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(output_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        ensure_dir = lru_cache(maxsize=64)(fs.create_dir)
        file_count = 0
        for name, file_rows in itertools.groupby(rows, key=itemgetter(0)):
            relative_path = to_storage_path(name, nested)
            ensure_dir(posixpath.dirname(f"{root}/{relative_path}"))
            if relative_path.startswith(f"{ESCAPED_FOLDER}/"):
                write_file_atomically(
                    fs, f"{root}/{relative_path}{NAME_SUFFIX}", [name.encode()]
                )
            contents = itertools.chain([header], map(itemgetter(1), file_rows))
            write_file_atomically(fs, f"{root}/{relative_path}", contents)
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    partitioned_df = blocks_df.repartition(task_count(blocks_df.sparkSession), "name")
    sorted_df = partitioned_df.sortWithinPartitions("name", "block_no")
    counts_df = sorted_df.select("name", F.col("content").cast("binary")).mapInArrow(
        write_partition, "files long"
    )
    return counts_df.agg(F.zeroifnull(F.sum("files"))).first()[0]


def write_text_files(
    lines_df: DataFrame,
    output_dir: str,
    header: str,
    nested: bool = False,
    block: int = _LINES_PER_BLOCK,
) -> int:
    """Write `(name, line_no, line)` rows as UTF-8 files that start with a header line.

    Line numbers must be unique within a file and may have gaps. A null line only ensures that
    its file is created. Lines are sorted and concatenated in parallel, in ranges of `block` line
    numbers, so the task that writes a very large file only has to copy bytes.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    blocks_df = (
        lines_df.withColumn("line", F.concat("line", F.lit("\n")))
        .groupBy("name", F.expr(f"line_no div {block}").alias("block_no"))
        .agg(F.array_join(sorted_lines["line"], "").alias("content"))
    )
    return write_files(blocks_df, output_dir, f"{header}\n".encode(), nested)


def concatenate_csv(spark: SparkSession, input_dir: str, output_file: str) -> None:
    """Concatenate Spark's CSV part files in a single task, keeping only the first header."""
    source_uri = qualify_path(spark, input_dir)
    target_uri = qualify_path(spark, output_file)

    def read_blocks() -> Iterator[bytes]:
        fs, path = resolve_arrow_path(source_uri)
        names = [info.base_name for info in fs.get_file_info(FileSelector(path))]
        for index, name in enumerate(sorted(fnmatch.filter(names, "part-*.csv"))):
            with open_location(f"{source_uri}/{name}") as stream:
                if index:
                    stream.readline()
                yield from iter(partial(stream.read, _COPY_BUFFER_BYTES), b"")

    spark.range(0, 1, 1, 1).foreach(
        lambda _: write_file_atomically(*resolve_arrow_path(target_uri), read_blocks())
    )
