"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without floating-point precision loss."""
    return F.call_function("div", dividend, F.lit(divisor))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def array_offsets(sizes: Column) -> Column:
    """Return the exclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements
    to avoid quadratic cost.
    """

    def append_running_sum(acc: Column, x: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + x)

    def prefix_sums(values: Column, start: Column) -> Column:
        return F.slice(
            F.aggregate(values, F.array(start), append_running_sum), 1, F.size(values)
        )

    def blockwise_prefix_sums(blocks: Column) -> Column:
        block_offsets = prefix_sums(F.transform(blocks, array_sum), F.lit(0))
        return F.flatten(F.zip_with(blocks, block_offsets, prefix_sums))

    def split_into_blocks(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        block_starts = F.sequence(F.lit(1), F.size(values), block_size)
        return F.transform(
            block_starts, lambda start: F.slice(values, start, block_size)
        )

    return let(let(sizes, split_into_blocks), blockwise_prefix_sums)


def find_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of `pattern` in `text` with the nth element of `replacements`."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(parts, "")
