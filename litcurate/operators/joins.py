"""Skew-resistant joins using broadcasting, salting and key prefiltering."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from litcurate.scratch import materialize, measure
from litcurate.sizing import (
    broadcast_limit,
    is_tiny,
    max_pushed_keys,
    estimate_row_bytes,
    rows_per_salt,
)

SALT_COLUMN = "_salt"
# Cap on the number of salted keys, which bounds their broadcast size. Any other key holds less
# than 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 4096
# Maximum number of partition values to broadcast. Above this, no partitions are pruned.
MAX_NAMED_PARTITIONS = 500_000

_FILTER_WORDS = 1 << 21
_FILTER_BITS = 64 * _FILTER_WORDS
_MATCH_ONLY_JOIN_TYPES = ("inner", "semi", "left_semi", "leftsemi")
_LARGE_DATA_TYPES = (BinaryType, ArrayType, MapType, StructType)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys that need salting, each with its number of salt buckets."""
    num_salts = F.ceil(F.count("*") / rows_per_salt(df.sparkSession)).alias("_salts")
    hot_keys = df.groupBy(*keys).agg(num_salts).filter(F.col("_salts") > 1)
    return hot_keys.orderBy(F.desc("_salts"), *keys).limit(MAX_HOT_KEYS)


def add_salt(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each row a salt for its key, hashed from the row so retries are deterministic.

    Rows with a null join key never match, so they can be spread across all partitions.
    """
    row_hash = F.xxhash64(
        *(f.name for f in df.schema if not isinstance(f.dataType, _LARGE_DATA_TYPES))
    )
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("_salts", F.lit(1)))
    )
    return (
        df.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn(SALT_COLUMN, salt)
        .drop("_salts")
    )


def replicate_per_salt(
    lookup: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each lookup row once per salt bucket of its key."""
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    return (
        lookup.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn(SALT_COLUMN, salts)
        .drop("_salts")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sparse: bool = False,
) -> DataFrame:
    """Join using `size_aware_join`, or a plain Spark join if the input files of `df` are tiny."""
    if is_tiny(df):
        return df.join(lookup, list(keys), how)
    return size_aware_join(df, lookup, keys, how, sparse)


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sparse: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join that handles key skew in `df`.

    The lookup is broadcast if its estimated size fits the limit, which avoids shuffling `df`.
    Otherwise hot keys are salted. Set `sparse` when few rows match on the first join key: if the
    lookup keys fit in a bitmap filter, it keeps most unmatched rows out of the shuffle.
    A sparse left or anti join reads `df` twice, so `df` must be deterministic.
    """
    keys = list(keys)
    lookup, stats = measure(
        lookup,
        bytes=F.zeroifnull(F.sum(estimate_row_bytes(lookup.schema))),
        keys=F.count(keys[0]),
    )
    if stats["bytes"] <= broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), keys, how)
    if not sparse or stats["keys"] > _FILTER_BITS:
        return _salted_join(df, lookup, keys, how)
    joined = _salted_join(prefilter(df, lookup, keys[0]), lookup, keys, how)
    if how in _MATCH_ONLY_JOIN_TYPES:
        return joined
    unmatched = _bitmap_join(df, lookup, keys[0], "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    hot_keys, stats = measure(find_hot_keys(df, keys), keys=F.count("*"))
    if not stats["keys"]:
        return df.join(lookup, keys, how)
    salted_df = add_salt(df, hot_keys, keys)
    salted_lookup = replicate_per_salt(lookup, hot_keys, keys)
    return salted_df.join(salted_lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter `df` ahead of a join with `lookup`, without shuffling it.

    All matching rows pass, along with a few false positives. The lookup keys are hashed into a
    bitmap with a fixed number of words, so the broadcast size is bounded.
    """
    return _bitmap_join(df, lookup, key, "left_semi")


def split_by_key_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible `lookup` matches and definite non-matches, without shuffling it.

    `key` must have the same type on both sides. Rows with equal keys, including null, stay together.
    """
    lookup_keys = materialize(lookup.select(key))
    return _apply_bitmap_filter(
        df, lookup_keys, key, "left_semi"
    ), _apply_bitmap_filter(df, lookup_keys, key, "left_anti")


def _bitmap_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    # Cast because equal numbers of different widths hash differently. Null keys never match.
    lookup = lookup.select(
        F.col(key).try_cast(df.schema[key].dataType).alias(key)
    ).dropna()
    return _apply_bitmap_filter(df, lookup, key, how)


def _apply_bitmap_filter(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = F.pmod(F.xxhash64(key), _FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(key), 64)
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitmap), is_bit_set, how)


def build_pushdown_predicate(lookup: DataFrame, key: str) -> Column | None:
    """Build an IN predicate from the `key` values in `lookup`, or None if there are too many.

    Unlike a join, the predicate is pushed down to the Parquet reader, which skips row groups whose
    statistics, dictionary or Bloom filter rule out all the values.
    """
    limit = max_pushed_keys(lookup.sparkSession)
    values = [
        row[0]
        for row in lookup.select(key).dropna().distinct().limit(limit + 1).collect()
    ]
    if len(values) > limit:
        return None
    if values and all(str(value).isalnum() for value in values):
        # Sending one SQL expression to the JVM is much cheaper than one call per literal.
        return F.expr(f"{key} IN ({', '.join(map(repr, values))})")
    return F.col(key).isin(values)


def make_partition_filter(
    lookup: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows whose `column` value appears in `lookup`.

    The semi join triggers dynamic partition pruning, so only the matching partitions of a table
    partitioned by `column` are read.
    """
    partitions, stats = measure(lookup.groupBy(column).count(), names=F.count("*"))
    if stats["names"] > MAX_NAMED_PARTITIONS:
        return lambda df: size_aware_join(
            df, partitions.select(column), [column], "left_semi"
        )
    # Spark only applies dynamic partition pruning if this side has a filter on another column.
    broadcast_partitions = F.broadcast(partitions.filter("count > 0").select(column))
    return lambda df: df.join(broadcast_partitions, column, "left_semi")
