"""Exact deduplication by tree-merging sorted digest runs, using only DataFrame operations.

Each partition starts with one run: the digests of its own texts. Partitions are numbered in a base
of at most `fan_in`. In shuffle i, partitions whose numbers differ only in digit i exchange slices
of their runs. Each receives the digests whose digit i matches its own and merges them into a single
sorted run with one entry per text. Every digest range is thus reduced along its own binomial tree,
and no partition ever holds more than its share of the corpus. Even a text with a billion copies
contributes at most `fan_in` entries to each merge.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcurate.llm.documents import select_id_and_text
from litcurate.operators.joins import lookup_join
from litcurate.scratch import materialize
from litcurate.sizing import task_count

WHITE_SPACE = " \t\n\v\f\r"
FAN_IN = 8

# Guard against digest collisions: entries merge only if an independent hash and the length match too.
_FINGERPRINT_COLUMNS = ("digest", "checksum", "n_bytes")


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _compute_fingerprints(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    normalized_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, F.col("text")
    )
    texts = select_id_and_text(docs).select("doc_id", F.length("text"), normalized_text)
    return texts.toDF("doc_id", "n_chars", "squeezed").select(
        "doc_id",
        "n_chars",
        digest(F.col("squeezed")).alias("digest"),
        F.xxhash64("squeezed").alias("checksum"),
        F.octet_length("squeezed").alias("n_bytes"),
        F.spark_partition_id().alias("origin"),
    )


def _merge_tree_shape(min_partitions: int, fan_in: int) -> tuple[int, int]:
    """Return the fewest levels, then the smallest base, that give at least `min_partitions`."""
    levels = max(1, math.ceil(math.log2(min_partitions) / math.log2(fan_in)))
    return levels, next(
        base for base in range(1, fan_in + 2) if base**levels >= min_partitions
    )


def merge_runs(fingerprints: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge fingerprints into one entry per distinct text, with its `best` row and `group_size`."""
    levels, base = _merge_tree_shape(task_count(fingerprints.sparkSession), fan_in)
    num_partitions = base**levels
    sort_key = F.struct(F.isnull("doc_id"), -F.col("n_chars"), "doc_id")
    runs = fingerprints.select(
        (F.col("origin") % num_partitions).alias("holder"),
        *_FINGERPRINT_COLUMNS,
        sort_key.alias("best"),
        F.lit(1).alias("group_size"),
    )
    partition_id = F.col("holder")
    root_partition = F.pmod(F.hash("digest"), num_partitions)
    for level in range(1, levels + 1):
        subtree_size = base**level
        next_partition = (
            partition_id - partition_id % subtree_size + root_partition % subtree_size
        )
        runs = (
            runs.withColumn("holder", next_partition)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("holder", *_FINGERPRINT_COLUMNS)
            .groupBy("holder", *_FINGERPRINT_COLUMNS)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("holder")


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = FAN_IN, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, digest)` per row, without shuffling any text.

    Texts are compared with all ASCII whitespace removed, and null is treated as empty. Each group
    keeps the text with the most code points, breaking ties by smallest id. Every occurrence of a
    repeated row is counted, and all occurrences get the same result. A row with a null id counts
    toward its group but is never kept.
    Empty input returns no rows. Texts are loaded whole, so task memory scales with the longest.
    """
    fingerprints = materialize(_compute_fingerprints(docs, digest))
    duplicate_groups = merge_runs(fingerprints, fan_in).filter(F.col("group_size") > 1)
    canonical_docs = duplicate_groups.select(
        *_FINGERPRINT_COLUMNS, F.col("best.doc_id").alias("keep_id"), "group_size"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(
        fingerprints, canonical_docs, _FINGERPRINT_COLUMNS, "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(keep_id == F.col("doc_id"), F.lit(False)).alias("kept"),
        "digest",
    )
