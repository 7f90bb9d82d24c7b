"""Read manifests: CSV files whose columns are resolved by name and whose line order matters.

Spark's CSV reader applies a schema by position, provides no line numbers, and silently accepts
invalid UTF-8 and unclosed quotes. Records and fields are therefore extracted with regular
expressions, which keeps parsing in the JVM.
"""

import io
import logging
import math
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.filesystem import qualify_path
from litcurate.functions.packages import MANIFEST_SUFFIX
from litcurate.functions.text import identifier
from litcurate.scratch import measure
from litcurate.sizing import is_tiny, task_count
from litcurate.sources import documents
from litcurate.sources.documents import DocumentRejectedError
from litcurate.sources.files import list_files
from litcurate.sources.tables import stream_reader

log = logging.getLogger(__name__)

# Maps each output column to its name in the manifest header.
HEADINGS = {
    "article_file": "Article File",
    "citation": "Article Citation",
    "accession_id": "AccessionID",
    "last_updated": "LastUpdated (YYYY-MM-DD HH:MM:SS)",
    "pmid": "PMID",
    "license": "License",
    "retracted": "Retracted",
}
LINE_FIELDS = (
    "manifest_path string, line_no long, article_file string, citation string, "
    "accession_id string, last_updated timestamp_ntz, pmid long, license string, retracted string"
)
# Matches baseline and incremental manifest paths, relative to the mirror root.
_MANIFEST_PATH_PATTERN = (
    r"\A/oa_[^/]*/xml/oa_[^/]*_xml\.([^/]*\.baseline|incr)\.[^/]*\.filelist\.csv\z"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_NON_EMPTY_RECORD_PATTERN = rf"(?!\r?\n|\z)({_RECORD_PATTERN})(?:\r?\n)?"
_WHOLE_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_TERMINATED_RECORD_PATTERN = re.compile(rf"({_RECORD_PATTERN})\r?\n")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BLOCK_CHARACTERS = 4 << 20
_BLOCK_RECORDS = 10_000


def _decode_text(content: Column) -> Column:
    text = content.cast("string")
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def manifest_rejection_reason(content: Column) -> Column:
    """Return the rejection reason ('missing', 'not_utf8' or 'open_quote'), or null if valid."""
    return (
        F.when(content.isNull(), "missing")
        .when(~F.is_valid_utf8(content.cast("string")), "not_utf8")
        .when(~_decode_text(content).rlike(_WHOLE_FILE_PATTERN), "open_quote")
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_header(text: Column | str) -> Column:
    return F.transform(
        _split_raw_fields(F.regexp_extract(text, _NON_EMPTY_RECORD_PATTERN, 1)),
        _unquote,
    )


def _split_into_blocks(texts: DataFrame) -> DataFrame:
    """Split valid CSV `text` at record boundaries into blocks with a header and `lines_before`."""
    block_pattern = F.lit(
        rf"(?:(?:\r?\n)*+{_NON_EMPTY_RECORD_PATTERN}){{1,{_BLOCK_RECORDS}}}+"
    )
    block_texts = F.regexp_extract_all("text", block_pattern, 0)
    block_no = F.col("block_no").cast("long")
    block = F.col("block")
    blocks = (
        texts.withColumn(
            "header", F.regexp_extract("text", _NON_EMPTY_RECORD_PATTERN, 0)
        )
        .select("*", F.posexplode(block_texts).alias("block_no", "block"))
        .withColumn(
            "text", F.when(block_no > 0, F.concat("header", block)).otherwise(block)
        )
        .withColumn("lines_before", F.greatest(block_no * _BLOCK_RECORDS - 1, F.lit(0)))
        .drop("header", "block_no", "block")
    )
    if is_tiny(texts):
        return blocks
    return blocks.repartition(task_count(texts.sparkSession))


def _lines(
    blocks: DataFrame,
    *keep: str,
    read_pmid: Callable[[Column], Column] = identifier,
    all_columns: bool = False,
) -> DataFrame:
    """Parse blocks of CSV `text` into data rows, offsetting line numbers by `lines_before`."""

    def get_field_index(heading: Column) -> Column:
        return F.array_position("header", heading).cast("int") - 1

    def get_field_value(field_index: Column) -> Column:
        return _unquote(F.get("fields", field_index))

    headings = F.array_distinct(F.array_compact("header"))
    # If referenced only once, inside a `transform`, the header would be re-parsed for each heading.
    header_columns = {
        "places": F.array(
            *(get_field_index(F.lit(heading)) for heading in HEADINGS.values())
        )
    }
    values = {
        name: get_field_value(F.col("places")[index])
        for index, name in enumerate(HEADINGS)
    }
    values["last_updated"] = values["last_updated"].try_cast("timestamp_ntz")
    values["pmid"] = read_pmid(values["pmid"])
    if all_columns:
        header_columns |= {
            "headings": headings,
            "all_places": F.transform(headings, get_field_index),
        }
        values["fields"] = F.map_from_arrays(
            "headings", F.transform("all_places", get_field_value)
        )
    all_records = F.regexp_extract_all("text", F.lit(_NON_EMPTY_RECORD_PATTERN), 1)
    fields_df = (
        blocks.withColumn("header", _parse_header("text"))
        .withColumns(header_columns)
        .select("*", F.posexplode(all_records).alias("line_no", "record"))
        .filter(F.col("line_no") > 0)
        .withColumn("fields", _split_raw_fields(F.col("record")))
    )
    typed_columns = [value.alias(name) for name, value in values.items()]
    return fields_df.select(
        *keep,
        (F.col("lines_before") + F.col("line_no")).alias("line_no"),
        *typed_columns,
    )


def _decode_valid_manifests(packages: DataFrame, *keep: str) -> DataFrame:
    content = F.col("manifest_bytes")
    valid_df = packages.filter(manifest_rejection_reason(content).isNull())
    return valid_df.select(*keep, _decode_text(content).alias("text"))


def manifest_lines(
    packages: DataFrame, *keep: str, all_columns: bool = False
) -> DataFrame:
    """Parse each valid `manifest_bytes` into lines, with the `keep` columns of its package.

    Missing columns, empty fields and pmids that are not 1 to 18 digits become null.
    `all_columns` adds `fields`, a map from each heading in the manifest to the line's text value.
    """
    return _lines(
        _split_into_blocks(_decode_valid_manifests(packages, *keep)),
        *keep,
        all_columns=all_columns,
    )


def manifest_headings(packages: DataFrame) -> DataFrame:
    """Return the distinct `heading` values across all valid `manifest_bytes`."""
    headings = F.explode(F.array_compact(_parse_header("text"))).alias("heading")
    return _decode_valid_manifests(packages).select(headings).distinct()


def rejected_manifests(packages: DataFrame, *keep: str) -> DataFrame:
    """Return the `keep` columns and rejection reason for packages with an invalid manifest."""
    reason = manifest_rejection_reason(F.col("manifest_bytes"))
    return packages.select(*keep, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _iter_csv_blocks(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    """Split a file at record boundaries, yielding `(lines_before, text)` for each CSV block."""
    reader = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
    header = ""
    pending = ""
    lines_before = 0
    chunk = True
    while chunk:
        try:
            chunk = reader.read(max(_BLOCK_CHARACTERS, len(pending)))
        except UnicodeDecodeError as error:
            raise DocumentRejectedError from error
        text = header + pending + (chunk or "\r\n")
        end = n_records = 0
        while record := _TERMINATED_RECORD_PATTERN.match(text, end):
            end = record.end()
            if record[1]:
                header = header or record[0]
                n_records += 1
        if n_records > 1:
            yield lines_before, text[:end]
            lines_before += n_records - 1
        pending = text[end:]
    if pending:
        raise DocumentRejectedError


def list_manifests(spark: SparkSession, root: str) -> DataFrame:
    """List the manifests of a mirror on disk without scanning its article folders."""
    return list_files(spark, root, depth=3).filter(
        F.col("name").rlike(_MANIFEST_PATH_PATTERN)
    )


def require_empty(spark: SparkSession, root: str) -> None:
    """Raise if `root` contains any files. A mirror with no manifests is valid only when empty."""
    if not list_files(spark, root, depth=math.inf).isEmpty():
        raise ValueError(
            f"{root} is no mirror: it holds files, but no manifest in oa_GROUP/xml/"
        )


def read_manifest_tree(
    spark: SparkSession,
    root: str,
    shown_root: str | None = None,
    every_file: bool = False,
    signed_ids: bool = False,
) -> DataFrame:
    """Read the lines of all manifests in a mirror on disk, with their `manifest_path`.

    Paths are prefixed with `shown_root`, which defaults to `root`. Article folders are not scanned
    unless `every_file` is set, which treats every file in the tree as a manifest. Large files are
    split into blocks and parsed in parallel. A manifest that cannot be decoded fails the job, since
    a catalog built without it could reinstate a retracted article. The job also fails if the folder
    is not a mirror. With `signed_ids`, any 64-bit integer is a valid pmid, as in hit lists.
    """
    shown_root = root.rstrip("/") if shown_root is None else shown_root
    files = (
        list_files(spark, root, math.inf) if every_file else list_manifests(spark, root)
    )
    manifests = files.select(
        F.concat(F.lit(shown_root), "name").alias("manifest_path"),
        F.col("location").alias("manifest_location"),
    )
    blocks, metrics = measure(
        documents.parse_documents(
            manifests,
            "manifest",
            _iter_csv_blocks,
            "lines_before long, text string",
            ["manifest_path"],
        ),
        manifests=F.count("verdict"),
        unreadable=F.min(
            F.when(F.col("verdict") == documents.MALFORMED, F.col("manifest_path"))
        ),
    )
    if metrics["unreadable"]:
        raise ValueError(f"{metrics['unreadable']} is not a UTF-8 CSV file")
    if not metrics["manifests"]:
        require_empty(spark, root)
    log.info("read %d manifests below %s", metrics["manifests"], root)
    read_pmid = (lambda text: text.try_cast("long")) if signed_ids else identifier
    return _lines(documents.records(blocks), "manifest_path", read_pmid=read_pmid)


def stream_manifest_tree(
    spark: SparkSession, root: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream `(manifest_path, manifest_bytes)` for each fully written manifest that arrives in a
    mirror on disk. Manifests deleted by a new baseline before they are read are skipped.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = stream_reader(spark, schema, files_per_batch).format("binaryFile")
    files = reader.load(
        f"{root}/oa_*/xml/oa_*{MANIFEST_SUFFIX}", ignoreMissingFiles=True
    )
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, root)) + 1))
    return files.filter(relative_path.rlike(_MANIFEST_PATH_PATTERN)).select(
        F.concat(F.lit(root.rstrip("/")), relative_path).alias("manifest_path"),
        F.col("content").alias("manifest_bytes"),
    )
