"""Aggregate hashed feature counts over a corpus into a few fixed-width tables."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litcurate.llm.batches import to_list_array, with_small_arrow_batches

# Counts are shuffled as sparse blocks so that many tasks can aggregate one table in parallel.
_NUM_BLOCKS = 64
_BLOCK_SCHEMA = "name string, block int, cells array<int>, counts array<long>"
_CELLS_PER_TASK = 1 << 23

Occurrences = Iterable[tuple[str, np.ndarray, np.ndarray | int]]


def _to_sparse_blocks(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while tables:
        name, table = tables.popitem()
        buckets = np.flatnonzero(table)
        blocks, starts = np.unique(
            buckets * _NUM_BLOCKS // len(table), return_index=True
        )
        offsets = np.append(starts, len(buckets))
        yield pa.record_batch(
            {
                "name": pa.repeat(name, len(blocks)),
                "block": blocks.astype(np.int32),
                "cells": to_list_array(offsets, buckets.astype(np.int32)),
                "counts": to_list_array(offsets, table[buckets]),
            }
        )


def _sum_occurrences(occurrences: Occurrences, width: int) -> Iterator[pa.RecordBatch]:
    tables: dict[str, np.ndarray] = {}
    for name, buckets, counts in occurrences:
        if name not in tables:
            if len(tables) * width >= _CELLS_PER_TASK:
                yield from _to_sparse_blocks(tables)
            tables[name] = np.zeros(width, np.int64)
        np.add.at(tables[name], buckets, counts)
    yield from _to_sparse_blocks(tables)


def _blocks_to_occurrences(blocks: Iterable[pa.RecordBatch]) -> Occurrences:
    for batch in blocks:
        for name, buckets, counts in zip(
            batch["name"].to_pylist(), batch["cells"], batch["counts"]
        ):
            yield name, buckets.values.to_numpy(), counts.values.to_numpy()


def count_features(
    df: DataFrame,
    extract_features: Callable[[Iterator[pa.RecordBatch]], Occurrences],
    width: int,
) -> dict[str, np.ndarray]:
    """Sum the `(table name, buckets, counts)` that `extract_features` yields for each partition.

    The result holds `width` counters per name regardless of corpus size. The caller is responsible
    for bounding the number of names.
    """
    partial_counts = with_small_arrow_batches(df).mapInArrow(
        lambda batches: _sum_occurrences(extract_features(batches), width),
        _BLOCK_SCHEMA,
    )
    by_block = partial_counts.repartition("name", "block").sortWithinPartitions("name")
    totals = by_block.mapInArrow(
        lambda blocks: _sum_occurrences(_blocks_to_occurrences(blocks), width),
        _BLOCK_SCHEMA,
    )
    tables: dict[str, np.ndarray] = {}
    for name, buckets, counts in _blocks_to_occurrences(totals.toArrow().to_batches()):
        if name not in tables:
            tables[name] = np.zeros(width, np.int64)
        tables[name][buckets] = counts
    return tables
