"""Write token ids to binary shards, pre-shuffled into training order.

Documents are concatenated in an order determined by the shuffle key and split into fixed-length
sequences. A Feistel permutation assigns each sequence a slot. Each shard holds a contiguous range
of slots, stored as a headerless file of little-endian ids with a fixed stride. A trainer reads the
shards sequentially and can resume from any slot with a single seek. The same documents and key
produce byte-identical output on any cluster.
"""

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcurate.filesystem import (
    resolve_arrow_path,
    make_directory,
    open_location,
    qualify_path,
    write_text,
)
from litcurate.llm.batches import (
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from litcurate.llm.feistel import FeistelPermutation
from litcurate.llm.prefix_sums import with_exclusive_prefix_sum
from litcurate.scratch import bucketed
from litcurate.sinks import parts
from litcurate.sizing import task_count

SEQUENCE_LENGTH = 2048
# Each task assembles one shard at a time in memory (32 MiB with the defaults).
SEQUENCES_PER_SHARD = 8192
LAYOUT_FILE = "layout.json"
INDEX_TABLE = "index"

_SHARD_CHUNK_SCHEMA = "shard int, places array<long>, lengths array<long>, docs array<long>, tokens binary"
_INDEX_SCHEMA = (
    "slot long, sequence long, shard int, byte_offset long, n_tokens long, crc32 long,"
    " doc_ids array<long>"
)
_CHUNK_SLICE_BYTES = 8 << 20
_BATCH_BITS = 16


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot, stored alongside the shards as `LAYOUT_FILE`."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.key)

    def slots(self, shard: int) -> range:
        start = shard * self.sequences_per_shard
        return range(start, min(start + self.sequences_per_shard, self.n_sequences))


def get_shard_path(directory: str, shard: int) -> str:
    """Return the path of a shard file."""
    return f"{directory}/shard-{shard:07d}.bin"


def get_token_dtype(vocabulary_size: int) -> str:
    """Return the narrowest little-endian dtype that fits every token id."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def pack_token_ids(encoded: DataFrame, vocabulary_size: int) -> DataFrame:
    """Pack the `ids` from any tokenizer into bytes and return `(doc_id, tokens)`.

    Rows with no ids are dropped. A null or out-of-vocabulary id fails the job.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch["ids"].flatten(), -1).to_numpy()
            if ids.min() < 0 or ids.max() >= vocabulary_size:
                raise ValueError(
                    f"a token id is null or not between 0 and {vocabulary_size - 1}"
                )
            offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            tokens = to_binary_array(
                offsets, ids.astype(get_token_dtype(vocabulary_size))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "tokens": tokens.cast(pa.binary())}
            )

    non_empty = encoded.select(F.col("doc_id").cast("long"), "ids").filter(
        F.size("ids") > 0
    )
    return non_empty.mapInArrow(pack_batches, "doc_id long, tokens binary")


def _split_into_shard_chunks(
    docs: pa.RecordBatch, layout: ShardLayout
) -> pa.RecordBatch:
    """Split documents at sequence boundaries and group the fragments into one chunk per shard."""
    seq_len = layout.sequence_length
    tokens = get_byte_buffers(docs["tokens"])[1].view(layout.dtype)
    doc_starts = docs["position"].to_numpy()
    doc_sizes = docs["n_tokens"].to_numpy()
    fragment_counts = (
        (doc_starts + doc_sizes - 1) // seq_len - doc_starts // seq_len + 1
    )
    sequences = concat_ranges(doc_starts // seq_len, fragment_counts)
    doc_idx = np.repeat(np.arange(len(docs)), fragment_counts)
    slots = layout.permutation.forward(sequences)
    order = np.argsort(slots)
    slots = slots[order]
    sequences = sequences[order]
    doc_idx = doc_idx[order]

    starts = np.maximum(sequences * seq_len, doc_starts[doc_idx])
    lengths = (
        np.minimum((sequences + 1) * seq_len, (doc_starts + doc_sizes)[doc_idx])
        - starts
    )
    shards, shard_offsets = divmod(
        slots * seq_len + starts % seq_len, layout.sequences_per_shard * seq_len
    )
    source_offsets = (
        lengths_to_offsets(doc_sizes)[doc_idx] + starts - doc_starts[doc_idx]
    )
    fragments = [
        tokens[offset : offset + size]
        for offset, size in zip(source_offsets.tolist(), lengths.tolist())
    ]
    shards, chunk_starts = np.unique(shards, return_index=True)
    bounds = np.append(chunk_starts, len(fragments))
    # Most repeats in a token stream are bigrams, which are shorter than zstd's default min_match.
    zstd_params = zstandard.ZstdCompressionParameters.from_level(5, min_match=4)
    compress = zstandard.ZstdCompressor(compression_params=zstd_params).compress
    return pa.record_batch(
        {
            "shard": shards.astype(np.int32),
            "places": to_list_array(bounds, shard_offsets),
            "lengths": to_list_array(bounds, lengths),
            "docs": to_list_array(bounds, docs["doc_id"].take(doc_idx)),
            "tokens": [
                compress(np.concatenate(fragments[a:b]))
                for a, b in zip(bounds, bounds[1:])
            ],
        }
    )


def _write_file_atomically(location: str, content: np.ndarray) -> None:
    """Write a file atomically. Task retries are idempotent because they write the same bytes."""
    fs, path = resolve_arrow_path(location)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, path)


def _write_shard(
    shard: int, chunks: Iterable[pa.StructScalar], layout: ShardLayout, directory: str
) -> pa.RecordBatch:
    """Assemble a shard from its chunks, write the file, and return one index row per sequence."""
    slots = np.array(layout.slots(shard))
    seq_len = layout.sequence_length
    content = np.full(len(slots) * seq_len, layout.pad_id, layout.dtype)
    token_counts = np.zeros(len(slots), np.int64)
    all_offsets = []
    all_doc_ids = []
    for chunk in chunks:
        offsets, lengths = (
            np.array(chunk[name].values) for name in ("places", "lengths")
        )
        tokens = zstandard.decompress(chunk["tokens"].as_buffer())
        content[concat_ranges(offsets, lengths)] = np.frombuffer(tokens, layout.dtype)
        np.add.at(token_counts, offsets // seq_len, lengths)
        all_offsets.append(offsets)
        all_doc_ids += chunk["docs"].as_py()
    _write_file_atomically(get_shard_path(directory, shard), content)

    offsets = np.concatenate(all_offsets)
    doc_ids = pa.array(all_doc_ids, pa.int64()).take(np.argsort(offsets))
    return pa.record_batch(
        {
            "slot": slots,
            "sequence": layout.permutation.inverse(slots),
            "shard": np.full(len(slots), shard, np.int32),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": token_counts,
            "crc32": list(map(zlib.crc32, content.reshape(-1, seq_len))),
            "doc_ids": to_list_array(
                lengths_to_offsets(np.bincount(offsets // seq_len)), doc_ids
            ),
        }
    )


def _with_token_offsets(docs: DataFrame) -> DataFrame:
    """Add `position`, each document's start offset in the global token stream.

    Only the lengths are sorted. Offsets are joined back as one array per `batch` of rows. The table
    is bucketed by that column, so the join does not shuffle the tokens.
    """
    sort_keys = ["turn", "doc_id", "row"]
    offsets = with_exclusive_prefix_sum(
        docs.drop("tokens"), [], sort_keys, F.col("n_tokens"), "position"
    )
    positions_by_row = F.sort_array(F.collect_list(F.struct("row", "position")))[
        "position"
    ]
    batch_offsets = offsets.groupBy("batch").agg(positions_by_row.alias("positions"))
    position = F.col("positions")[(F.col("row") % (1 << _BATCH_BITS)).cast("int")]
    joined = docs.filter("n_tokens > 0").join(
        batch_offsets.hint("shuffle_hash"), "batch"
    )
    return joined.select("doc_id", "n_tokens", "tokens", position.alias("position"))


def _write_shards(docs: DataFrame, layout: ShardLayout, directory: str) -> None:
    """Partition tokens by shard range (their only shuffle) and write the shards and the index."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens", _CHUNK_SLICE_BYTES):
            yield _split_into_shard_chunks(batch, layout)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_struct_array())
        for shard, shard_chunks in groupby(
            chunks, lambda chunk: chunk["shard"].as_py()
        ):
            yield _write_shard(shard, shard_chunks, layout, directory)

    n_partitions = max(1, min(layout.n_shards, task_count(docs.sparkSession)))
    partition_id = (F.col("shard") / max(1, layout.n_shards) * n_partitions).cast("int")
    by_shard = docs.mapInArrow(split_into_chunks, _SHARD_CHUNK_SCHEMA).repartitionById(
        n_partitions, partition_id
    )
    index = by_shard.sortWithinPartitions("shard").mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    index.write.parquet(f"{directory}/{INDEX_TABLE}")


def write_training_shards(
    packed: DataFrame,
    output_path: str,
    vocabulary_size: int,
    pad_id: int,
    shuffle_key: str,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
) -> str:
    """Write training shards to a new directory under `output_path` and return its path.

    `packed` has `(doc_id, tokens)`, as returned by `pack_token_ids`. The directory contains the
    shards, `LAYOUT_FILE`, an index table with one row per sequence, and a completion marker that is
    written last. Every token is written exactly once, and only the last sequence is padded with
    `pad_id`. Rows with null or empty tokens are skipped, rows with a null or duplicate `doc_id` are
    kept, and empty input produces no shards. A task must fit one shard and all the tokens of a
    document in memory.
    """
    spark = packed.sparkSession
    dtype = get_token_dtype(vocabulary_size)
    indexed_docs = packed.select(
        F.col("doc_id").cast("long"),
        "tokens",
        F.zeroifnull(F.length("tokens") / np.dtype(dtype).itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.xxhash64(F.lit(shuffle_key), F.col("doc_id").cast("long"), "tokens").alias(
            "turn"
        ),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("batch", F.shiftright("row", _BATCH_BITS))
    with bucketed(indexed_docs, "batch", task_count(spark), "zstd") as bucketed_docs:
        n_tokens = bucketed_docs.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0]
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, dtype, pad_id, shuffle_key
        )
        directory = qualify_path(
            spark, parts.next_part_path(spark, output_path, parts.FULL_KIND)
        )
        make_directory(spark, directory)
        _write_shards(_with_token_offsets(bucketed_docs), layout, directory)
    write_text(spark, f"{directory}/{LAYOUT_FILE}", json.dumps(asdict(layout)))
    parts.mark_complete(spark, directory)
    return directory


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the index: one row per sequence with its location, checksum and ordered document ids."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{directory}/{INDEX_TABLE}")


def read_sequences(directory: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in `directory` in training order, starting at `start_slot`."""
    with open_location(f"{directory}/{LAYOUT_FILE}") as stream:
        layout = ShardLayout(**json.load(stream))
    for shard in range(start_slot // layout.sequences_per_shard, layout.n_shards):
        with open_location(get_shard_path(directory, shard)) as stream:
            n_skipped = min(
                max(start_slot - layout.slots(shard).start, 0), len(layout.slots(shard))
            )
            stream.seek(n_skipped * layout.stride)
            while sequence := stream.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)
