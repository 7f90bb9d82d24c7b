"""Distributed prefix sums that avoid a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litcurate.operators.joins import lookup_join
from litcurate.sizing import task_count

_RANGES_PER_TASK = 16


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over the preceding rows in the same group.

    The first of `order_cols` must be a uniformly distributed 64-bit hash. Its high bits partition
    each group into ranges, a few per task. Each range is summed independently and offset by the
    total of the preceding ranges. `df` is read twice, so it should be materialized.
    """

    def exclusive_sum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    range_bits = (_RANGES_PER_TASK * task_count(df.sparkSession)).bit_length()
    range_keys = [*group_cols, "_range"]
    with_range = df.withColumn("_range", F.shiftright(order_cols[0], 64 - range_bits))
    range_totals = with_range.groupBy(*range_keys).agg(F.sum(weight).alias("_shift"))
    range_offsets = range_totals.withColumn(
        "_shift", exclusive_sum(F.col("_shift"), group_cols, ["_range"])
    )
    with_offset = lookup_join(with_range, range_offsets, range_keys)
    return with_offset.withColumn(
        output_col, F.col("_shift") + exclusive_sum(weight, range_keys, order_cols)
    ).select(*df.columns, output_col)
