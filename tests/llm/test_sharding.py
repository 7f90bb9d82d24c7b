import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from litcurate.llm import queries
from litcurate.llm.sharding import plan_shards, write_shards
from tests.llm.corpora import documents, edge_case_rows, read_sample_rows
from tests.support import assert_same_rows, rows


def check_and_get_shard_sizes(assignments, input_rows):
    """Check row sizes, checksums and slot contiguity, then return each shard's size in bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in input_rows]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded],
    )
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in shards.values()
    )
    return {shard: sum(row.size for row in group) for shard, group in shards.items()}


def test_query_balances_shard_sizes_to_within_one_document(spark, sample_tables):
    assignments = queries.balanced_shards(spark, sample_tables).collect()
    sizes = check_and_get_shard_sizes(assignments, read_sample_rows(sample_tables))
    mean_size = sum(sizes.values()) / 24
    max_doc_size = max(row.size for row in assignments)
    assert sizes == pytest.approx(dict.fromkeys(range(24), mean_size), abs=max_doc_size)


def test_rows_with_identical_metadata_are_split_by_target_size(large_scale):
    input_rows = [(n, "é" * 46, "en", "hot", 46) for n in range(1000)]
    _, assignments_df = plan_shards(
        documents(large_scale, input_rows), target_bytes=21_000
    )
    assert check_and_get_shard_sizes(
        assignments_df.collect(), input_rows
    ) == dict.fromkeys(range(5), 20_000)


def test_splits_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(0)
    xs = rng.sample(range(301), 301)
    ys = rng.sample(range(301), 301)
    points = [(n, "a" * rng.randrange(400), xs[n], ys[n]) for n in range(301)]

    def reference_leaves(members, count):
        if count == 1:
            return [sorted(point[0] for point in members)]
        axis = max(
            (2, 3),
            key=lambda a: max(p[a] for p in members) - min(p[a] for p in members),
        )
        members = sorted(members, key=lambda point: point[axis])
        sizes = [len(point[1]) + 8 for point in members]
        left = (count + 1) // 2
        split = min(
            range(len(sizes)),
            key=lambda n: abs(sum(sizes[:n]) - sum(sizes) * left / count),
        )
        return reference_leaves(members[:split], left) + reference_leaves(
            members[split:], count - left
        )

    docs = spark.createDataFrame(points, "doc_id long, text string, x int, y int")
    _, assignments_df = plan_shards(docs, 7, dimensions=["x", "y"])
    actual = rows(
        assignments_df.groupBy("shard").agg(F.sort_array(F.collect_list("doc_id")))
    )
    assert actual == list(enumerate(reference_leaves(points, 7)))


def test_edge_case_rows_are_written_to_assigned_shards(spark, odd_docs, tmp_path):
    tree, assignments_df = plan_shards(odd_docs, 3)
    assert check_and_get_shard_sizes(
        assignments_df.collect(), edge_case_rows()
    ).keys() <= {0, 1, 2}
    written_df = spark.read.parquet(write_shards(odd_docs, tree, str(tmp_path)))
    assert rows(written_df, "doc_id", "shard") == rows(
        assignments_df, "doc_id", "shard"
    )
    assert rows(written_df.drop("shard")) == rows(odd_docs.drop("shard"))


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert plan_shards(no_docs)[1].isEmpty() and plan_shards(no_docs, 3)[1].isEmpty()
    with pytest.raises(ValueError, match="number of shards"):
        plan_shards(no_docs, 0)
