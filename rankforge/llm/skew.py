"""Joins of rows with a table of their groups, for keys that may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one row in so many counts as large, so there are fewer large groups than this.
SHARES = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, without ``size``, the group's number of rows.

    Large groups are few whatever the input, so they are broadcast, and their rows stay where they are. Only
    the rows of the other groups are shuffled by ``key``. Rows without a group are left out. ``groups`` is
    read four times and ``rows`` twice, so both are best stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * SHARES > total
    large, other = groups.where(is_large).drop(size), groups.where(~is_large).drop(size)
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(other, key)
    return rows.join(F.broadcast(large), key).unionByName(rest)
