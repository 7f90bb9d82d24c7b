"""Arrow batch utilities for tasks: size-bounded slicing, ragged arrays and substring hashing."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litcurate.llm.documents import ensure_parallelism, valid_utf8_text

# Texts are processed in slices of about this size to bound the size of a task's arrays.
SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless it is already set, and return `df` unchanged.

    With Spark's default, a batch of texts can use tens of megabytes off-heap, twice per task.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices of total size about `limit`. Larger items are never split."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(start_offsets // limit, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a non-null string or binary array into slices of about `limit` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes in `column`."""
    return (
        batch[chunk] for batch in batches for chunk in slice_texts(batch[column], limit)
    )


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    make_annotator: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed from each full text. Only texts leave the JVM.

    `make_annotator` runs once per task and returns a function from a slice of texts to the columns.
    """
    schema = StructType.fromDDL(schema_ddl)

    @F.arrow_udf(schema)
    def annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = make_annotator()
        for texts in batches:
            for chunk in slice_texts(texts, limit):
                yield pa.StructArray.from_arrays(annotator(texts[chunk]), schema.names)

    # Wrap the UDF in a generator expression so Spark does not re-evaluate it for a later filter.
    annotation_columns = F.inline_outer(F.array(annotations(valid_utf8_text())))
    return (
        with_small_arrow_batches(ensure_parallelism(docs))
        .drop(*schema.names)
        .select("*", annotation_columns)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from segments of `values`, without copying them."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and code points of the concatenated texts."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return lengths_to_offsets(lengths), np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SubstringHasher:
    """Computes polynomial hashes of arbitrary substrings, each from two prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def prefix_sums(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the prefix sums that `between` needs for a sequence of unsigned integers."""
        if len(self._powers) <= len(symbols):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(symbols) * 5 // 4 + 1, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=sums[1:])
        return sums

    def between(
        self, sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each substring. Equal substrings have equal hashes at any position."""
        return (sums[ends] - sums[starts]) * self._inverse_powers[starts]
