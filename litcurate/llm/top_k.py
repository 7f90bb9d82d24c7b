"""Exact top-k inner product search for any number of queries and rows.

Queries are partitioned into blocks and rows into shards, with one task per block-shard pair. The
task keeps the block in memory and streams the shard in segments, searching each through its
`sorted_lists` index. The current k-th best score carries over between segments, so later segments
terminate earlier. Nothing is broadcast, and each task emits up to k rows per query.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.llm.batches import with_small_arrow_batches
from litcurate.llm.sorted_lists import SortedLists, Vectors, select_exact_dtype
from litcurate.operators.ranking import top_n_per_key
from litcurate.scratch import measure
from litcurate.sizing import task_count

SCALE = 256
# Target number of vector components per query block, and approximate maximum rows per shard.
COMPONENTS_PER_BLOCK = 1 << 22
ROWS_PER_SHARD = 1 << 18

_COMPONENTS_PER_SEGMENT = 1 << 16
_BOUNDS_PER_CHUNK = 1 << 17


class _TopKAccumulator:
    """Tracks the running top `k` rows for each query in a batch."""

    def __init__(self, queries: Vectors, k: int) -> None:
        self._queries, self._k = queries, k
        self._query = self._ids = self._scores = np.empty(0, np.int64)
        self._to_reach = np.full(len(queries.ids), -np.inf, object)

    def search(self, segment: Vectors, sorted_lists: SortedLists, dtype: type) -> None:
        """Find a segment's candidates, score them exactly, and merge them into the top k."""
        query_idx, row_idx = sorted_lists.contenders(
            self._queries, self._k, self._to_reach
        )
        products = (
            self._queries.values[query_idx].astype(dtype) * segment.values[row_idx]
        )
        scores = np.append(self._scores, products.sum(axis=1).astype(np.int64))
        query_idx = np.append(self._query, query_idx)
        ids = np.append(self._ids, segment.ids[row_idx])
        order = np.lexsort((ids, ~scores, query_idx))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self._query, self._ids, self._scores = (
            query_idx[top_k],
            ids[top_k],
            scores[top_k],
        )
        self._to_reach[query_idx[kth]] = scores[kth]

    def rows(self) -> pa.RecordBatch:
        """Return the current top-k rows with their scores."""
        query_ids = self._queries.ids[self._query]
        return pa.record_batch(
            {"query_id": query_ids, "vec_id": self._ids, "score": self._scores}
        )


def _to_padded_vectors(batch: pa.RecordBatch, width: int) -> Vectors:
    """Convert a record batch to `Vectors`, zero-padding each vector to `width`."""
    lengths = batch["vector"].value_lengths().to_numpy()
    values = np.zeros((len(batch), width), np.int64)
    values[np.arange(width) < lengths[:, None]] = batch["vector"].flatten().to_numpy()
    return Vectors(batch["vec_id"].to_numpy(), values)


def _search_tile(
    batches: Iterable[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition that contains a query block followed by a shard sorted by id."""
    batches = iter(batches)
    query_batches = []
    shard_head = []
    for batch in batches:
        n_queries = batch["is_query"].true_count
        query_batches.append(batch[:n_queries])
        if n_queries < len(batch):
            shard_head.append(batch[n_queries:])
            break
    if not shard_head:
        return
    queries = _to_padded_vectors(pa.concat_batches(query_batches), width)
    segment_rows = max(_COMPONENTS_PER_SEGMENT // width, 4 * k)
    chunk_size = max(_BOUNDS_PER_CHUNK // segment_rows, 1)
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, len(queries.ids), chunk_size)
    )
    accumulators = [_TopKAccumulator(queries.take(chunk), k) for chunk in chunks]
    for batch in chain(shard_head, batches):
        for start in range(0, len(batch), segment_rows):
            segment = _to_padded_vectors(batch[start : start + segment_rows], width)
            dtype = select_exact_dtype(queries.values, segment.values)
            sorted_lists = SortedLists(segment, dtype)
            for accumulator in accumulators:
                accumulator.search(segment, sorted_lists, dtype)
    yield from (accumulator.rows() for accumulator in accumulators)


def quantize_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return `(vec_id, vector)`, quantizing each component x of `embedding` to `floor(scale * x)`.

    Rows with a null id, a null embedding, or any null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(scale * x)).alias("vector")
    valid_rows = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_rows.select(F.col("vec_id").cast("long"), vector)


def _hash_partition_id(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), count).cast("int")


def _explode_partition_ids(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def search_top_k(
    queries: DataFrame, embeddings: DataFrame, k: int, scale: int = SCALE
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the `k` highest inner products of each query.

    Both inputs have `vec_id` and `embedding` and go through `quantize_embeddings` first, so scores
    are exact integers; a score that overflows 64 bits fails the job. Ties are broken by the smaller
    id, and a query never matches a row with its own id. If there are fewer than `k` other rows, all
    are returned, and an empty input returns no rows. Short or empty vectors are zero-padded.
    Duplicate rows match once per occurrence, and queries with the same id share one ranking. The
    partitioning hash includes the id, so identical vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_stats = measure(
        quantize_embeddings(queries, scale).distinct(),
        count=F.count("*"),
        width=F.max(F.size("vector")),
    )
    width = query_stats["width"] or 1
    n_rows = embeddings.count()
    n_blocks = max(math.ceil(query_stats["count"] * width / COMPONENTS_PER_BLOCK), 1)
    n_segments = math.ceil(n_rows * width / _COMPONENTS_PER_SEGMENT)
    shards_for_parallelism = min(
        math.ceil(task_count(queries.sparkSession) / n_blocks), n_segments
    )
    n_shards = max(math.ceil(n_rows / ROWS_PER_SHARD), shards_for_parallelism, 1)

    def assign_tiles(
        df: DataFrame, is_query: bool, block: Column, shard: Column
    ) -> DataFrame:
        return df.select("*", block.alias("block"), shard.alias("shard")).select(
            (F.col("block") * n_shards + F.col("shard")).alias("tile"),
            F.lit(is_query).alias("is_query"),
            "vec_id",
            F.slice("vector", 1, width).alias("vector"),
        )

    tiles = assign_tiles(
        queries, True, _hash_partition_id(n_blocks), _explode_partition_ids(n_shards)
    ).union(
        assign_tiles(
            quantize_embeddings(embeddings, scale),
            False,
            _explode_partition_ids(n_blocks),
            _hash_partition_id(n_shards),
        )
    )
    top_k_per_tile = (
        with_small_arrow_batches(tiles)
        .repartitionById(n_blocks * n_shards, "tile")
        .sortWithinPartitions(F.desc("is_query"), "vec_id")
        .mapInArrow(
            partial(_search_tile, width=width, k=k),
            "query_id long, vec_id long, score long",
        )
    )
    ranked = top_n_per_key(
        top_k_per_tile, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
