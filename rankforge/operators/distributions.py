"""Exact running counts of values, for percentiles and for comparing distributions.

Values are counted first. The distinct values of a group are then cut into slices by a function that never
falls as the value rises; counts run within each slice and over the slices, so no task sorts all
values of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Steps per factor of two in which 32-bit floats are cut; a slice then holds at most some 33,000 different ones.
STEPS = 256


def float_slice(value: Column) -> Column:
    """A slice number for a 32-bit float that never falls as the value rises."""
    size = F.floor(F.log2(F.least(F.abs(value.cast("double")), F.lit(1e39))) * STEPS).cast("int") + 160 * STEPS
    return F.when(value == 0, F.lit(0)).when(value > 0, size).otherwise(-size)


def running_counts(counts: DataFrame, group_cols: list[str], value_col: str, count_cols: list[str], value_slice: Column) -> DataFrame:
    """Turn each of ``count_cols`` into the count of all values of the group up to this row's.

    ``counts`` has one row per group and value; group columns must not be null.
    """
    rows = counts.withColumn("_slice", value_slice)
    keys = [*group_cols, "_slice"]
    slices = rows.groupBy(*keys).agg(*(F.sum(c).alias(f"_all_{c}") for c in count_cols))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(*keys, *(F.coalesce(F.sum(f"_all_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in count_cols))
    so_far = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({c: F.sum(c).over(so_far) for c in count_cols}).join(before, keys)
    return rows.withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in count_cols}).select(*counts.columns)


def percentile(running: str, total: str, value: str, percent: int) -> Column:
    """Aggregate: the smallest value up to which ``percent`` percent of the group's values lie."""
    return F.min(F.when(F.col(running) * 100 >= F.col(total) * percent, F.col(value)))
