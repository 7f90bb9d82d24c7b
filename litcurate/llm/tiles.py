"""Compare documents within groups of any size without materializing a row per pair.

Each group is split into blocks, and a task processes one tile (a pair of blocks) at a time. Within
a tile, each document is compared with all its candidates in one vectorized XOR and popcount over
the packed signatures. Pairs that are already connected are skipped, so a task only emits edges that
add a new connection.

Members flagged `is_main` are not compared with each other, so the cost of a huge group of
near-duplicates is its size times the small number of non-main members. For non-main members, the
work within tiles is quadratic, and each member is shuffled once per block of its group.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.llm.minhash import SimilarityConfig, shingle_set
from litcurate.operators.joins import lookup_join
from litcurate.sizing import task_count
from litcurate.sources.documents import to_arrow_batches

_MAX_BLOCK_SUBDIVISIONS = 10
_TILE_KEY = ("group", "first_block", "second_block")
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "neighbour": pa.int64()})


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per member and tile it belongs to."""
    is_main = F.col("is_main")
    block = F.col("block")
    partner = F.col("partner")
    outer = F.col("outer_blocks")
    inner = F.col("inner_blocks")

    def sum_weight(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")))

    def count_blocks(condition: Column, target_weight: Column | int) -> Column:
        return F.least(
            F.ceil(sum_weight(condition) / target_weight), F.count_if(condition)
        )

    # Non-main members are replicated to every main block, so use smaller main blocks when there
    # are few of them to replicate.
    min_weight = block_weight // _MAX_BLOCK_SUBDIVISIONS
    inner_weight = F.least(
        F.greatest(sum_weight(~is_main), F.lit(min_weight)), F.lit(block_weight)
    )
    is_large = sum_weight(is_main) > inner_weight
    block_counts = members.groupBy("group").agg(
        count_blocks(~is_main, block_weight).alias("outer_blocks"),
        F.when(is_large, count_blocks(is_main, inner_weight))
        .otherwise(0)
        .alias("inner_blocks"),
    )
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(is_main & (inner > 0), outer + F.pmod(doc_hash, inner)).otherwise(
        F.pmod(doc_hash, outer)
    )
    partners = F.sequence(
        F.lit(0), F.when(block < outer, outer + inner).otherwise(outer) - 1
    )
    return (
        lookup_join(members, block_counts, ["group"])
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(partners))
        .select(
            "group",
            F.least(block, partner).alias("first_block"),
            F.greatest(block, partner).alias("second_block"),
            ((block <= partner) & ~is_main).alias("asks"),
            "doc_id",
            "component",
        )
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile from a partition sorted by tile key."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = np.diff([rows[name].to_numpy() for name in _TILE_KEY]).any(axis=0)
        bounds = [0, *np.flatnonzero(key_changes) + 1, len(rows)]
        *complete_tiles, last_tile = (
            rows[start:end] for start, end in pairwise(bounds)
        )
        yield from complete_tiles
        pending = [last_tile]
    yield from pending


def _find_tile_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig, min_estimate: float
) -> Iterator[tuple[int, int]]:
    ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy()
    signatures = (
        tile["signature"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    has_texts = "text" in tile.column_names
    n_probes = tile["asks"].true_count
    is_diagonal = tile["first_block"][0] == tile["second_block"][0]
    # An estimated match says nothing about the rest of a component, so without texts each member
    # starts with its own label.
    labels = (components if has_texts else ids).copy()
    shingle_ids: dict[tuple, int] = {}

    @cache
    def get_shingle_ids(row: int) -> set[int]:
        shingles = shingle_set(tile["text"][row].as_py(), similarity.shingle_words)
        return {
            shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
        }

    def is_similar(row: int, other: int) -> bool:
        left = get_shingle_ids(row)
        right = get_shingle_ids(other)
        return similarity.links(len(left & right), len(left), len(right))

    for row in range(n_probes):
        start = row + 1 if is_diagonal else n_probes
        is_unconnected = (labels[start:] != labels[row]) & (
            components[start:] != components[row]
        )
        others = start + np.flatnonzero(is_unconnected)
        candidates = others[
            similarity.estimates(signatures[row], signatures[others]) >= min_estimate
        ]
        for other in candidates.tolist():
            if labels[other] != labels[row] and (
                not has_texts or is_similar(row, other)
            ):
                labels[labels == labels[other]] = labels[row]
                yield ids[row], ids[other]


def find_similarity_edges(
    members: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return edges that connect all similar members of each group.

    Each tile emits fewer edges than it has members. `members` must be materialized, with columns
    `(group, doc_id, component, is_main, weight)`. `signatures` has `doc_id` and `signature`. If it
    also has `text`, pairs are verified against their full shingle sets; otherwise, any pair that
    the similarity estimate does not rule out counts as similar.
    """
    min_estimate = similarity.least_estimate()

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for tile in _rebatch_by_tile(batches)
            for edge in _find_tile_edges(tile, similarity, min_estimate)
        )
        return to_arrow_batches(edges, _EDGE_SCHEMA)

    return (
        lookup_join(
            signatures, _assign_tiles(members, block_weight), ["doc_id"], sparse=True
        )
        .repartition(task_count(members.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("asks"))
        .mapInArrow(find_partition_edges, "node long, neighbour long")
    )
