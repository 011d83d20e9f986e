"""Places within a text that is cut into arrays, worked out as SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def worked_out(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value worked out once."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def sums_before(values: Column) -> Column:
    """For each number of an array the sum of those before it.

    Sums are taken within blocks and over whole blocks, so that the work hardly grows faster than the array.
    """

    def within(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, at: before + _total(F.slice(block, F.lit(1), at)))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, _total)
        every = lambda totals: F.transform(blocks, lambda block, k: worked_out(_total(F.slice(totals, F.lit(1), k)), lambda before: within(block, before)))
        return F.flatten(worked_out(totals, every))

    def cut(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
        return worked_out(F.transform(numbers, lambda k: F.slice(values, k * BLOCK + 1, F.lit(BLOCK))), joined)

    return worked_out(values, cut)
