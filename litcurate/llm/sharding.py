"""Partition documents into equal-sized shards of similar documents using a k-d tree over metadata.

Each node is split along its widest dimension at the byte-weighted median, until the leaves reach
the target size. A node with an odd number of leaves is split at the corresponding quantile instead.
All nodes of a level are processed together: each pass refines a per-node histogram until the exact
split point is found. Only histograms are collected to the driver, and the tree is evaluated as a
column expression, so assigning rows to shards needs no join.
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from litcurate.llm.documents import text_or_empty
from litcurate.llm.prefix_sums import with_exclusive_prefix_sum
from litcurate.scratch import measure
from litcurate.sinks import parts

ROW_OVERHEAD_BYTES = 8
TARGET_BYTES = 1 << 30
DIMENSIONS = ("lang", "source", "n_chars")
# Bounds the size of the query plan, which embeds the tree with one node per shard.
MAX_SHARDS = 1 << 18

# A row's key in a dimension is its value quantised to this many bits, followed by a hash of its id
# as a tiebreaker. This allows even a heavily skewed value to be split across shards.
_SCALE_BITS = 24
_TIE_BITS = 38
_HISTOGRAM_CELLS = 1 << 14
_MIN_BINS = 16


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def _size() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def _coordinates(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Convert dimensions to doubles, hashing non-numeric ones. Null, NaN and infinity give null."""

    def to_coordinate(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.when(
                F.abs(docs[name].cast("double")) < math.inf, docs[name].cast("double")
            )
        return F.when(docs[name].isNotNull(), F.hash(docs[name]).cast("double"))

    return list(map(to_coordinate, dimensions))


@dataclass
class KdTree:
    """A k-d tree that maps rows to shards.

    `extents` holds each dimension's min and max. For each level, `levels` holds every node's split
    axis and the largest key that goes left. Node n has children 2n and 2n + 1 on the next level.
    `leaves` holds the shard range of each node on the deepest level.
    """

    dimensions: Sequence[str]
    extents: Sequence[tuple[float, float]]
    leaves: list[range]
    levels: list[tuple[list[int], list[int]]] = field(default_factory=list)

    def keys(self, coordinates: Sequence[Column], id_hash: Column) -> Column:
        """Return a row's key in each dimension. Values outside the extents are clamped."""
        keys, max_quantized = [], (1 << _SCALE_BITS) - 1
        for coordinate, (low, high) in zip(coordinates, self.extents):
            normalized = F.zeroifnull(
                F.try_divide(coordinate / 2 - low / 2, F.lit(high / 2 - low / 2))
            )
            quantized = (
                F.least(F.greatest(normalized, F.lit(0)), F.lit(1)) * max_quantized
            ).cast("long")
            keys.append(
                F.shiftleft(quantized, _TIE_BITS)
                + id_hash.bitwiseAND((1 << _TIE_BITS) - 1)
            )
        return F.array(*keys)

    def descend(self, points: DataFrame) -> DataFrame:
        """Traverse the tree using each row's `keys` and add its leaf `node` and `shard`."""
        node = F.col("node")
        points = points.withColumn("node", F.lit(0))
        for axes, split_keys in self.levels:
            goes_right = (
                F.col("keys")[_long_array_literal(axes)[node].cast("int")]
                > _long_array_literal(split_keys)[node]
            )
            points = points.withColumn("node", 2 * node + goes_right.cast("int"))
        # The explode stops Spark from inlining every level's expression into a downstream filter.
        points = points.withColumn("node", F.explode(F.array(node)))
        first_shards = _long_array_literal([shards.start for shards in self.leaves])
        return points.withColumn("shard", first_shards[node].cast("int"))

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a `shard` column. Also works for rows that were not used to build the tree."""
        keys = self.keys(_coordinates(docs, self.dimensions), F.xxhash64("doc_id"))
        points = docs.select(F.struct("*").alias("row"), keys.alias("keys"))
        assigned = self.descend(points).withColumn(
            "row", F.col("row").dropFields("shard")
        )
        return assigned.select("row.*", "shard")


@dataclass
class _SplitSearch:
    """The key range containing a node's split, and how many of its bytes should go left."""

    low: int
    high: int
    wanted: float

    def narrow(self, histogram: Sequence[tuple[int, int, int]]) -> None:
        """Narrow the range to the `(min key, max key, bytes)` bin that contains the quantile."""
        bins = sorted(histogram)
        bytes_before = [0, *accumulate(size for *_, size in bins[:-1])]
        bin_idx = bisect_right(bytes_before, self.wanted) - 1
        low, high, size = bins[bin_idx]
        self.wanted -= bytes_before[bin_idx]
        split_before_key = low == high and self.wanted < size / 2
        self.low, self.high = (low - 1, low - 1) if split_before_key else (low, high)


def _weighted_quantiles(df: DataFrame, searches: list[_SplitSearch]) -> list[int]:
    """Given `(node, key, size)` rows, return each node's split key closest to its byte target."""
    node = F.col("node")
    while n_active := sum(search.low < search.high for search in searches):
        n_bins = max(_MIN_BINS, _HISTOGRAM_CELLS // n_active)
        widths = [search.high - search.low or -1 for search in searches]
        offset = (
            F.col("key")
            - _long_array_literal([search.low for search in searches])[node]
        )
        shift = _long_array_literal(
            [(width // n_bins).bit_length() for width in widths]
        )[node].cast("int")
        bins = (
            df.filter(offset.between(0, _long_array_literal(widths)[node]))
            .groupBy(node, F.call_function("shiftright", offset, shift))
            .agg(F.min("key"), F.max("key"), F.sum("size"))
        )
        histograms = defaultdict(list)
        for node_id, _, *bin_stats in bins.collect():
            histograms[node_id].append(tuple(bin_stats))
        for node_id, histogram in histograms.items():
            searches[node_id].narrow(histogram)
    return [search.low for search in searches]


def _split_shard_range(shards: range) -> tuple[range, range]:
    middle = (len(shards) + 1) // 2
    return shards[:middle], shards[middle:]


def _split_leaves(tree: KdTree, points: DataFrame) -> None:
    """Split each leaf that covers multiple shards. Other leaves send all rows to the left child."""
    assigned = tree.descend(points)
    keys = [F.col("keys")[axis] for axis in range(len(tree.dimensions))]
    bounding_boxes = F.array(*(F.array(F.min(key), F.max(key)) for key in keys))
    child_ranges = list(map(_split_shard_range, tree.leaves))
    sentinel_key = 1 << (_SCALE_BITS + _TIE_BITS)
    axes = [0] * len(child_ranges)
    searches = [_SplitSearch(sentinel_key, sentinel_key, 0) for _ in child_ranges]
    for node, size, box in (
        assigned.groupBy("node").agg(F.sum("size"), bounding_boxes).collect()
    ):
        left, right = child_ranges[node]
        if right:
            widths = [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in box]
            axes[node] = widths.index(max(widths))
            searches[node] = _SplitSearch(
                *box[axes[node]], size * len(left) / len(tree.leaves[node])
            )
    key = F.col("keys")[_long_array_literal(axes)[F.col("node")].cast("int")]
    split_keys = _weighted_quantiles(
        assigned.select("node", key.alias("key"), "size"), searches
    )
    tree.levels.append((axes, split_keys))
    tree.leaves = [shards for pair in child_ranges for shards in pair]


def plan_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> tuple[KdTree, DataFrame]:
    """Build the k-d tree and return it with `(doc_id, size, text_crc32, shard, slot)` per row.

    If `shards` is given, it overrides `target_bytes` and the corpus is divided into that many equal
    parts. A row's size is its text's UTF-8 length (0 for null) plus 8. `slot` is the zero-based row
    number within a shard, ordered by id hash. A null is treated as its dimension's minimum.

    Rows with the same id and metadata always share a shard, and texts are never split, so a shard
    may be empty if rows are few or very large. Empty input returns no rows. Texts are loaded whole,
    so task memory scales with the longest text.
    """
    metadata = docs.select(
        "doc_id",
        _size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.array(*_coordinates(docs, dimensions)).alias("coordinates"),
    )
    coordinates = [F.col("coordinates")[axis] for axis in range(len(dimensions))]
    extents = [
        F.array(F.zeroifnull(F.min(c)), F.zeroifnull(F.max(c))) for c in coordinates
    ]
    metadata, metrics = measure(
        metadata, size=F.zeroifnull(F.sum("size")), extents=F.to_json(F.array(*extents))
    )
    n_shards = (
        max(1, math.ceil(metrics["size"] / target_bytes)) if shards is None else shards
    )
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be between 1 and {MAX_SHARDS}, not {n_shards}"
        )

    tree = KdTree(dimensions, json.loads(metrics["extents"]), [range(n_shards)])
    points = metadata.withColumn("id_hash", F.xxhash64("doc_id"))
    points = points.withColumn("keys", tree.keys(coordinates, F.col("id_hash")))
    while any(len(leaf) > 1 for leaf in tree.leaves):
        _split_leaves(tree, points)

    assigned = tree.descend(points).select(
        "doc_id", "size", "text_crc32", "shard", "id_hash"
    )
    sort_order = ["id_hash", "text_crc32", "size"]
    return tree, with_exclusive_prefix_sum(
        assigned, ["shard"], sort_order, F.lit(1), "slot"
    ).drop("id_hash")


def write_shards(docs: DataFrame, tree: KdTree, output: str) -> str:
    """Write Parquet partitioned into `shard=N` directories and return their parent path.

    This is the only step that shuffles text. The rebalance hint lets Spark split a shard that is
    too large for one task.
    """
    path = parts.next_part_path(docs.sparkSession, output, parts.FULL_KIND)
    rebalanced = tree.assign(docs).hint("rebalance", "shard")
    parts.part_writer(rebalanced).partitionBy("shard").parquet(path)
    return path
