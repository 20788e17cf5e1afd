"""Array expressions whose cost scales linearly with array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

# Appending copies an array, so running totals are built in blocks of this length.
BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), lambda x: body(x))[0]


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an array."""

    def prefix_sums(initial: Column, values: Column) -> Column:
        initial_array = array(initial).cast("array<bigint>")
        return aggregate(
            values,
            initial_array,
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(0), size(values), lit(BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start + 1, BLOCK_SIZE))

    def accumulate_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("bigint")
        block_sums = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(zero, block_sums), 1, size(blocks))
        return flatten(
            zip_with(
                offsets,
                blocks,
                lambda offset, block: F.slice(
                    prefix_sums(offset, block), 2, BLOCK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)
