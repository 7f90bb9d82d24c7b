"""Building blocks for column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitwise_or_all(columns: Iterable[Column]) -> Column:
    """Return the bitwise OR of the integer columns."""
    return reduce(lambda acc, column: acc.bitwiseOR(column), columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _cumulative_sums(start: Column, numbers: Column) -> Column:
    """Return `start` followed by the running totals. Each step copies the array, so keep it short."""
    return F.aggregate(
        numbers,
        F.array(start.cast("int")),
        lambda totals, number: F.array_append(
            totals, F.element_at(totals, -1) + number
        ),
    )


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an integer array, which must be bound with `let`.

    The array is summed in blocks of roughly the cube root of its length, which keeps the cost of
    copying close to linear.
    """
    block_size = F.cbrt(F.size(numbers)).cast("int") + 32
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size(numbers), F.lit(1)), block_size
    )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(_cumulative_sums(F.lit(0), block_sums), 1, F.size(blocks))
        return F.zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(
                _cumulative_sums(offset, block), 2, block_size
            ),
        )

    return F.flatten(
        let(
            F.transform(
                block_starts, lambda start: F.slice(numbers, start, block_size)
            ),
            scan_blocks,
        )
    )
