"""Array expressions for texts with very many parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _totals(values: Column, before: Column) -> Column:
    """``before`` plus the sum of the elements up to each one. The growing array is copied at each step."""
    begin = F.struct(before.alias("at"), F.array().cast("array<bigint>").alias("totals"))

    def step(done: Column, value: Column) -> Column:
        at = done["at"] + value
        return F.struct(at.alias("at"), F.concat(done["totals"], F.array(at)).alias("totals"))

    return F.aggregate(values, begin, step, lambda done: done["totals"])


def running_totals(values: Column) -> Column:
    """The sum of the elements of an array of bigint up to each one, itself included.

    The array is summed in blocks of about the square root of its size, so that no long array is copied
    at each element. An empty array gives an empty one.
    """
    nothing = F.lit(0).cast("bigint")

    def in_blocks(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, nothing, lambda a, b: a + b))
        before = F.zip_with(_totals(sums, nothing), sums, lambda total, own: total - own)
        return F.flatten(F.zip_with(blocks, before, _totals))

    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int"))
    blocks = F.transform(F.sequence(F.lit(0), F.size(values), width), lambda first: F.slice(values, first + 1, width))
    # an array of one element binds the blocks once
    return F.element_at(F.transform(F.array(blocks), in_blocks), 1)
