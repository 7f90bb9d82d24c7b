"""Parse documents that Spark has no exact reader for into rows, all-or-nothing per document.

A document is either stored inline in `COLUMN` or, if the table has `COLUMN_location` instead, is a
file of any size that the task streams from the shared file system. Files are balanced across tasks
by size when a `COLUMN_size` column is present.
"""

import io
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from litcurate.filesystem import open_location
from litcurate.operators.ranking import assign_balanced_partitions
from litcurate.sizing import is_single_split, task_count

ACCEPTED = "ok"
EMPTY = "empty"
MALFORMED = "malformed"

Parser = Callable[[BinaryIO], Iterator[tuple]]

_VERDICT_FIELDS = "verdict string, document_bytes long, rejected_content binary"
_VERDICT_COLUMNS = ("verdict", "document_bytes", "rejected_content")
_HELD_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 256


class DocumentRejectedError(Exception):
    """Raised by a parser to reject a document, including any records already yielded."""

    def __init__(self, reason: str = MALFORMED) -> None:
        super().__init__(reason)
        self.reason = reason


def _estimate_row_bytes(row: tuple) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        len(value) for value in row if isinstance(value, (str, bytes))
    )


def _parse_validated_records(
    open_document: Callable[[], BinaryIO], parser: Parser, validator: Parser
) -> Iterable[tuple]:
    """Validate the entire document before returning any of its records.

    Records are buffered up to a size limit. A larger document is validated first, then re-parsed.
    """

    def read_with(reader: Parser) -> Iterator[tuple]:
        with open_document() as stream:
            yield from reader(stream)

    buffered, buffered_bytes = [], 0
    for record in read_with(parser):
        buffered.append(record)
        buffered_bytes += _estimate_row_bytes(record)
        if buffered_bytes > _HELD_BYTES:
            deque(read_with(validator), maxlen=0)
            return read_with(parser)
    return buffered


def _iter_document_rows(
    source: bytes | str | None, parser: Parser, validator: Parser, width: int
) -> Iterator[tuple]:
    """Yield a document's verdict row, then its records. `source` is its content or location."""
    content = None if isinstance(source, str) else source
    open_document = partial(
        open_location if isinstance(source, str) else io.BytesIO, source
    )
    with open_document() as stream:
        size = stream.seek(0, io.SEEK_END)
    verdict, records = EMPTY, ()
    if size:
        try:
            verdict, records = ACCEPTED, _parse_validated_records(
                open_document, parser, validator
            )
        except DocumentRejectedError as rejection:
            verdict = rejection.reason
    yield (None,) * width + (verdict, size, None if verdict == ACCEPTED else content)
    for record in records:
        yield (*record, None, size, None)


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of bounded byte size."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _estimate_row_bytes(row)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*batch)), schema=schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.record_batch(list(zip(*batch)), schema=schema)


def repartition_by_size(
    documents: DataFrame, column: str, keep: Sequence[str]
) -> DataFrame:
    """Select the `keep` columns and each document or its location, balancing partitions by bytes.

    For files on disk, no partition exceeds an even share by more than one file. The same bound
    applies to the inline documents in each split of a small table. A large table is not
    repartitioned, since Spark already splits it by bytes.
    """
    spark = documents.sparkSession
    size_col = f"{column}_size"
    location_col = f"{column}_location"
    if column in documents.columns:
        inline_df = documents.select(*keep, F.col(column).cast("binary"))
        if not is_single_split(inline_df):
            return inline_df
        cores = spark.sparkContext.defaultParallelism
        sorted_df = inline_df.sortWithinPartitions(F.length(column).desc(), *keep)
        partition_id = (
            (F.monotonically_increasing_id() + F.spark_partition_id()) % cores
        ).cast("int")
        return (
            sorted_df.withColumn("share", partition_id)
            .repartitionById(cores, "share")
            .drop("share")
        )
    num_tasks = task_count(spark)
    if size_col not in documents.columns:
        return documents.select(*keep, location_col).repartition(num_tasks)
    balanced_df = assign_balanced_partitions(
        documents.select(*keep, location_col, size_col),
        size_col,
        [location_col],
        num_tasks,
    )
    return balanced_df.repartitionById(num_tasks, "share").select(*keep, location_col)


def parse_documents(
    documents: DataFrame,
    column: str,
    parser: Parser,
    fields: str,
    keep: Sequence[str],
    validator: Parser | None = None,
) -> DataFrame:
    """Run `parser`, which yields tuples matching `fields`, over each document in `column`.

    The result has one row per document with its `verdict`, and one row per record of an accepted
    document. All rows include the `keep` columns and `document_bytes`. Split the result with
    `records`, `select_verdicts` and `rejected`, so one pass feeds both the output and the
    quarantine. The optional `validator` is a cheaper check that must reject exactly the same
    documents as the parser.
    """
    record_fields = StructType.fromDDL(fields).fields
    passthrough_fields = [documents.schema[name] for name in keep]
    schema = StructType(
        passthrough_fields + record_fields + StructType.fromDDL(_VERDICT_FIELDS).fields
    )
    arrow_schema = to_arrow_schema(schema)
    width = len(record_fields)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*passthrough_values, *row)
            for batch in batches
            for *passthrough_values, source in zip(*batch.to_pydict().values())
            for row in _iter_document_rows(source, parser, validator or parser, width)
        )
        return to_arrow_batches(rows, arrow_schema)

    return repartition_by_size(documents, column, keep).mapInArrow(
        parse_batches, schema
    )


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the records of the accepted documents."""
    return parsed_df.where(F.col("verdict").isNull()).drop(
        "verdict", "rejected_content"
    )


def select_verdicts(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per document with its keys and verdict ('ok' or the rejection reason)."""
    return parsed_df.where(F.col("verdict").isNotNull()).select(*keys, "verdict")


def select_accepted_keys(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys of the accepted documents, including those with no records."""
    return parsed_df.where(F.col("verdict") == ACCEPTED).select(*keys)


def rejected(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Return rejected documents: keys, reason, size_bytes and content (null for files on disk)."""
    verdict, size, content = map(F.col, _VERDICT_COLUMNS)
    return parsed_df.where(verdict != ACCEPTED).select(
        *keys,
        verdict.alias("reason"),
        size.alias("size_bytes"),
        content.alias("content"),
    )
