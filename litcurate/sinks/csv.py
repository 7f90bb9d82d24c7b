"""CSV exports with UTF-8 encoding, a header row, quotes escaped by doubling and no trimming."""

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litcurate.sinks import parts
from litcurate.sinks.files import concatenate_csv, write_text_files
from litcurate.sizing import task_count

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Hit lists are sparse in the ID range, and even a full block is only a few megabytes.
_IDS_PER_BLOCK = 1 << 20


def format_csv_line(*values: Column) -> Column:
    """Format values as a CSV record. Nulls become empty fields and empty strings are quoted."""

    def format_field(value: Column) -> Column:
        text = value.cast("string")
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(
            F.when(text.rlike(r'[",\r\n]|\A\s*\z'), quoted), text, F.lit("")
        )

    return F.concat_ws(",", *map(format_field, values))


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> str:
    """Export `rows` as CSV, replacing the previous export at `path`, and return the output path.

    Each task writes its own file, and the file names sort in row order. With `single_file`, the
    files are then concatenated for single-machine consumers: an export at `NAME` or `NAME_csv`
    produces the sibling file `NAME.csv`.
    """
    part_path = parts.next_part_path(rows.sparkSession, path, parts.FULL_KIND)
    parts.part_writer(rows).options(**_CSV_OPTIONS, **_NO_TRIM_OPTIONS).csv(part_path)
    return (
        _merge_csv_parts(rows.sparkSession, part_path, path)
        if single_file
        else part_path
    )


def write_records(
    records_df: DataFrame, headers: list[str], path: str, single_file: bool = False
) -> str:
    """Like `write_csv`, for rows of a unique integer key and an array of values matching `headers`.

    Unlike Spark column names, headers can be arbitrary text and may differ only in case.
    """
    spark = records_df.sparkSession
    header_buffer = io.StringIO()
    csv.writer(header_buffer).writerow(headers)
    key, values = (records_df[column] for column in records_df.columns)
    lines_df = records_df.select(
        F.format_string("part-%05d.csv", F.pmod(F.hash(key), task_count(spark))).alias(
            "name"
        ),
        key.alias("line_no"),
        F.array_join(
            F.transform(values, lambda value: format_csv_line(value)), ","
        ).alias("line"),
    )
    placeholder_df = spark.range(1).select(F.lit("part-00000.csv"), "id", F.lit(None))
    part_path = parts.next_part_path(spark, path, parts.FULL_KIND)
    write_text_files(
        lines_df.union(placeholder_df),
        part_path,
        header_buffer.getvalue().removesuffix("\r\n"),
    )
    parts.mark_complete(spark, part_path)
    return _merge_csv_parts(spark, part_path, path) if single_file else part_path


def _merge_csv_parts(spark: SparkSession, part_path: str, path: str) -> str:
    output_file = path.rstrip("/").removesuffix("_csv") + ".csv"
    concatenate_csv(spark, part_path, output_file)
    return output_file


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the current export at `path`. Empty strings are read as null."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **_NO_TRIM_OPTIONS)
    return reader.csv(
        parts.get_current_part_path(spark, path), multiLine=True, mode="FAILFAST"
    )


def write_hit_lists(hits_df: DataFrame, output_dir: str) -> int:
    """Write `(hit_file, pmid)` rows as one CSV per search, with a `PMID` header and ascending IDs.

    A null pmid represents a search with no hits and produces a header-only file.
    """
    lines_df = hits_df.select(
        F.col("hit_file").alias("name"),
        F.col("pmid").alias("line_no"),
        F.col("pmid").cast("string").alias("line"),
    )
    return write_text_files(
        lines_df.distinct(), output_dir, "PMID", block=_IDS_PER_BLOCK
    )
