import hashlib
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from xxhash import xxh64_intdigest

from litcurate.llm import pieces, queries
from litcurate.llm.feistel import FeistelPermutation
from litcurate.llm.training_order import (
    pack_token_ids,
    read_index,
    read_sequences,
    write_training_shards,
)
from litcurate.sinks.parts import get_current_part_path
from tests.support import rows

EOS_ID = 0


def random_token_lists(count, vocabulary_size):
    rng = random.Random(0)
    lengths = [rng.choice([0, 3, 15, 16, 200]) for _ in range(count)]
    return [
        [*rng.choices(range(1, vocabulary_size), k=length), EOS_ID]
        for length in lengths
    ]


def write(spark, input_rows, output_dir, key="key", vocabulary_size=1000, partitions=3):
    encoded_df = spark.createDataFrame(
        input_rows, "doc_id long, ids array<int>"
    ).repartition(partitions)
    packed_df = pack_token_ids(encoded_df, vocabulary_size)
    return write_training_shards(
        packed_df, str(output_dir), vocabulary_size, EOS_ID, key, 16, 10
    )


def read_shard_bytes(shard_dir):
    return [
        file.read_bytes()
        for file in sorted(Path(shard_dir.removeprefix("file:")).glob("*.bin"))
    ]


def read_shard_documents(spark, shard_dir, end):
    """Reconstruct each document's token list from the sequences in the shard files."""
    index = read_index(spark, shard_dir).collect()
    sequences = list(read_sequences(shard_dir))
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    assert all(zlib.crc32(sequences[row.slot]) == row.crc32 for row in index)
    sorted_index = sorted(index, key=lambda row: row.sequence)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    )
    return [
        ids.tolist() for ids in np.split(stream, np.flatnonzero(stream == end)[:-1] + 1)
    ]


def reference_slot(value, size, key):
    """Apply eight Feistel rounds with the SplitMix64 mixer, cycle-walking until in range."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    left, right = divmod(value, 1 << half_bits)
    for round_key in struct.unpack("<8Q", hashlib.shake_256(key.encode()).digest(64)):
        mixed = (right + round_key) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            mixed = (mixed ^ mixed >> shift) * factor % 2**64
        left, right = right, left ^ mixed % (1 << half_bits)
    slot = right << half_bits | left
    return slot if slot < size else reference_slot(slot, size, key)


def reference_shards(input_rows, key):
    """Return the expected bytes of each shard, with ten 16-token sequences per shard."""

    def sort_key(row):
        """Return Spark's xxhash64 of the key, ID and tokens, offset to sort as a signed long."""
        digest = 42
        for field in (
            key.encode(),
            struct.pack("<q", row[0]),
            np.array(row[1], "<u2").tobytes(),
        ):
            digest = xxh64_intdigest(field, digest)
        return (digest + 2**63) % 2**64

    stream = [token for _, ids in sorted(input_rows, key=sort_key) for token in ids]
    sequences = np.array(stream + [EOS_ID] * (-len(stream) % 16), "<u2").reshape(-1, 16)
    slots = [
        reference_slot(index, len(sequences), key) for index in range(len(sequences))
    ]
    permuted = sequences[np.argsort(slots)]
    return [
        permuted[start : start + 10].tobytes() for start in range(0, len(permuted), 10)
    ]


def test_shards_match_reference_implementation(spark, tmp_path):
    input_rows = list(enumerate(random_token_lists(60, 1000)))
    assert read_shard_bytes(write(spark, input_rows, tmp_path)) == reference_shards(
        input_rows, "key"
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    slots = permutation.forward(values)
    assert sorted(slots) == list(values) and list(permutation.inverse(slots)) == list(
        values
    )


def test_slots_are_uncorrelated_and_depend_on_key():
    values = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(2**40 + 1, key).forward(values) for key in "ab"
    )
    correlations = np.corrcoef([values, slots_a, slots_b, np.roll(slots_a, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


@pytest.mark.parametrize(("vocabulary_size", "id_bytes"), [(1 << 16, 2), (200_000, 4)])
def test_all_tokens_round_trip(spark, tmp_path, vocabulary_size, id_bytes):
    token_lists = random_token_lists(60, vocabulary_size)
    shard_dir = write(
        spark, list(enumerate(token_lists)), tmp_path, vocabulary_size=vocabulary_size
    )
    assert shard_dir.endswith(get_current_part_path(spark, str(tmp_path)))
    assert set(map(len, read_shard_bytes(shard_dir)[:-1])) == {10 * 16 * id_bytes}
    sequences = rows(read_index(spark, shard_dir), "sequence", "doc_ids")
    indexed_ids = [doc_id for _, doc_ids in sequences for doc_id in doc_ids]
    assert sorted(set(indexed_ids)) == list(range(60))
    assert read_shard_documents(spark, shard_dir, EOS_ID) == [
        token_lists[n] for n in dict.fromkeys(indexed_ids)
    ]
    all_sequences = np.array(list(read_sequences(shard_dir)))
    for slot in (9, 10, 37, len(all_sequences), len(all_sequences) + 1):
        assert (
            np.array(list(read_sequences(shard_dir, slot))).tolist()
            == all_sequences[slot:].tolist()
        )


def test_output_depends_on_key_not_row_order_or_partitioning(
    spark, large_scale, tmp_path
):
    input_rows = list(enumerate(random_token_lists(60, 1000)))
    baseline = read_shard_bytes(write(spark, input_rows, tmp_path))
    assert (
        read_shard_bytes(write(large_scale, input_rows[::-1], tmp_path, partitions=7))
        == baseline
    )
    assert (
        read_shard_bytes(write(spark, input_rows, tmp_path, key="another")) != baseline
    )


def test_out_of_range_token_id_fails_without_publishing(spark, tmp_path):
    with pytest.raises(PythonException, match="between 0 and 999"):
        write(spark, [(1, [5, 1000])], tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_part_path(spark, str(tmp_path))


def test_handles_edge_cases_and_empty_input(spark, odd_docs, tmp_path):
    encoded_df = pieces.encode_pieces(odd_docs, check=False)
    shard_dir = write_training_shards(
        pieces.pack_pieces(odd_docs), str(tmp_path), 32_000, 2, "key"
    )
    assert sorted(read_shard_documents(spark, shard_dir, end=2)) == [
        ids for (ids,) in rows(encoded_df, "ids")
    ]
    for input_rows in ([], [(1, None), (2, [])]):
        shard_dir = write(spark, input_rows, tmp_path)
        assert read_index(spark, shard_dir).isEmpty() and not list(
            read_sequences(shard_dir)
        )


def test_query_covers_all_corpus_tokens(spark, sample_tables):
    sequences = queries.training_sequences(spark, sample_tables).collect()
    token_counts = dict(
        rows(queries.piece_round_trips(spark, sample_tables), "doc_id", "n_tokens")
    )
    assert sum(row.n_tokens for row in sequences) == sum(token_counts.values())
    assert {
        doc_id for row in sequences for doc_id in row.doc_ids
    } == token_counts.keys()
