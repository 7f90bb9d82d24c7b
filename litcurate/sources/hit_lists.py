"""Read a folder containing one CSV file of article ids per search."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.filesystem import open_location
from litcurate.scratch import materialize
from litcurate.sizing import task_count
from litcurate.sources.documents import to_arrow_batches
from litcurate.sources.files import list_files

_RANGE_BYTES = 8 << 20
_RANGE_SCHEMA = pa.schema(
    {"hit_file": pa.string(), "start": pa.int64(), "lines": pa.binary()}
)


def _read_lines_in_range(location: str, size: int, start: int) -> bytes:
    """Read the lines that begin in a byte range, after its first byte. This skips the header."""
    with open_location(location) as stream:
        stream.seek(start)
        remaining = min(_RANGE_BYTES, size - start) - len(stream.readline())
        return stream.read(remaining) + stream.readline() if remaining >= 0 else b""


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (
        (name, start, _read_lines_in_range(location, size, start))
        for batch in batches
        for name, location, size, start in zip(*batch.to_pydict().values())
    )
    return to_arrow_batches(ranges, _RANGE_SCHEMA)


def read_hit_lists(
    spark: SparkSession, folder: str, every_file: bool = False
) -> DataFrame:
    """Return one row per id in the folder's files: hit_file, line_no (ordered, with gaps), pmid.

    Ids are read from the first column regardless of its header, and non-numeric lines are skipped.
    Files are read in byte ranges, so a very large list is split across many tasks. Only `*.csv`
    files are read unless `every_file` is set.
    """
    files = list_files(spark, folder).filter(
        F.lit(every_file) | F.col("name").endswith(".csv")
    )
    start_offsets = F.sequence(F.lit(0), "size_bytes", F.lit(_RANGE_BYTES))
    ranges = (
        files.select(
            "name", "location", "size_bytes", F.explode(start_offsets).alias("start")
        )
        .repartition(task_count(spark))
        .mapInArrow(_read_ranges, "hit_file string, start long, lines binary")
    )
    lines = F.split(F.col("lines").cast("string"), "\n")
    first_field = F.btrim(F.substring_index("line", ",", 1), F.lit('" \t\r'))
    hits = ranges.select(
        "hit_file", "start", F.posexplode(lines).alias("index", "line")
    ).select(
        "hit_file",
        (F.col("start") + F.col("index") + 1).alias("line_no"),
        first_field.try_cast("long").alias("pmid"),
    )
    return materialize(hits.filter(F.col("pmid").isNotNull()))
