"""Size checks used to choose between equivalent query plans. None of them affects results."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from litcurate.filesystem import file_size

BROADCAST_SETTING = "spark.litcurate.broadcastBytes"
TINY_INPUT_SETTING = "spark.litcurate.tinyInputBytes"
ROWS_PER_SALT_SETTING = "spark.litcurate.rowsPerSalt"
BUCKETS_SETTING = "spark.litcurate.buckets"
PUSHED_KEYS_SETTING = "spark.litcurate.pushedKeys"

_DEFAULT_BROADCAST_BYTES = 128 << 20
_DEFAULT_TINY_INPUT_BYTES = 2 << 20
_DEFAULT_ROWS_PER_SALT = 50_000
_DEFAULT_PUSHED_KEYS = 20_000
_SPLIT_BYTES = 128 << 20
_MAX_FILES_TO_SIZE = 64
_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes a job may broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def rows_per_salt(spark: SparkSession) -> int:
    """Return the target row count per salt value. Join keys with more rows are salted."""
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(_DEFAULT_ROWS_PER_SALT)))


def max_pushed_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys to collect and push down as a Parquet filter."""
    return int(spark.conf.get(PUSHED_KEYS_SETTING, str(_DEFAULT_PUSHED_KEYS)))


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new bucketed table. Defaults to the shuffle partition
    count if that was set explicitly, otherwise to one bucket per core."""
    configured = spark.conf.get(
        BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions", None)
    )
    return int(configured or spark.sparkContext.defaultParallelism)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of one row in a broadcast table, including overhead."""
    total = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(schema)).cast(
        "long"
    )
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            total += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            total += 4 * F.zeroifnull(F.octet_length(F.to_json(field.name))).cast(
                "long"
            )
    return total


def is_input_within_limit(df: DataFrame, limit: int) -> bool:
    """Return whether `df` is known to come from a few files totaling at most `limit` bytes."""
    files = df.inputFiles()
    if not 0 < len(files) <= _MAX_FILES_TO_SIZE:
        return False
    return sum(file_size(df.sparkSession, unquote(uri)) for uri in files) <= limit


def is_tiny(df: DataFrame) -> bool:
    """Return whether the input is so small that detecting skew would cost more than it saves."""
    limit = df.sparkSession.conf.get(TINY_INPUT_SETTING, str(_DEFAULT_TINY_INPUT_BYTES))
    return is_input_within_limit(df, int(limit))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work that is far more expensive than its row size suggests."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def is_single_split(df: DataFrame) -> bool:
    """Return whether the input is small enough that Spark may read it in a single task."""
    return is_input_within_limit(df, _SPLIT_BYTES)


def repartition_if_single_split(df: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a single-split input across all cores before expensive per-row work."""
    if not is_single_split(df):
        return df
    # Repeat the key, or Spark may treat this as a duplicate of the previous shuffle and remove it.
    keys = [key, key] if key else []
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
