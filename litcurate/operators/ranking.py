"""Rank and number rows by an explicit order, without moving a whole key or table to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcurate.scratch import materialize
from litcurate.sizing import task_count


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark pushes a small `row_number` limit into each map task before the shuffle, so a hot key
    contributes only a few rows per task. For a larger limit, keys are salted and each salt bucket
    is reduced to its top rows first.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), task_count(df.sparkSession))
        df = take_top_n(df, *keys, salt)
    return take_top_n(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in ascending order. Null is treated as a regular key value."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> tuple[DataFrame, Column, Column, int]:
    """Range-partition and sort the rows, collecting only two aggregates per partition.

    Returns the rows with their partition ID (`_range`) and row ID (`_place`), the first row ID in
    each row's partition, the cumulative `weight` of all preceding partitions, and the total weight.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_place"), F.sum(weight)).collect()
    )
    offsets = [[0, 0]] * (
        max((row["_range"] for row in partition_stats), default=0) + 1
    )
    total = 0
    for partition_id, first_row_id, partition_weight in sorted(partition_stats):
        offsets[partition_id] = [first_row_id, total]
        total += partition_weight
    offset = F.from_json(F.lit(str(offsets)), "array<array<long>>")[F.col("_range")]
    return sorted_df, offset[0], offset[1], total


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 1 in a total order; return the numbered rows and the row count."""
    sorted_df, first_row_id, partition_offset, total = _range_partition_with_offsets(
        df, order_by, F.lit(1)
    )
    row_number = F.col("_place") - first_row_id + partition_offset + 1
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_place"), total


def assign_balanced_partitions(
    df: DataFrame, size_col: str, tiebreakers: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add a zero-based partition ID, `share`, so no partition exceeds an even split plus one row.

    Rows are sorted by size, descending, and their cumulative size is split into equal intervals. A
    row larger than one interval therefore gets its own partition, among the lowest-numbered ones,
    which are scheduled first. Small rows come last and fill the remaining capacity.
    """
    row_size = F.zeroifnull(size_col)
    sorted_df, _, partition_offset, total = _range_partition_with_offsets(
        df, [row_size.desc(), *tiebreakers], row_size
    )
    running_window = Window.partitionBy("_range").orderBy("_place")
    row_offset = partition_offset + F.sum(row_size).over(running_window) - row_size
    target_size = F.lit(max(-(-total // num_partitions), 1))
    partition_id = F.least(
        F.call_function("div", row_offset, target_size), F.lit(num_partitions - 1)
    ).cast("int")
    return sorted_df.withColumn("share", partition_id).drop("_range", "_place")
