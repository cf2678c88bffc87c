"""Calibration: the rising step function that best turns scores into probabilities (isotonic regression).

Neighbouring scores whose hit rates fall are pooled until the rates rise. This is done within ranges of
scores first, then over the pools of many ranges, so only the last pools meet in one task. The rates are those of
a convex curve through whole numbers, of which n pairs allow some n^(2/3) at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.session import default_partitions

POOL_SCHEMA = "low double, high double, pairs bigint, hits bigint, check_pairs bigint, check_hits bigint"
#: So many ranges are pooled by one task of the next step.
RANGES_AT_ONCE = 32


def pool_falling_rates(rows: Iterator[tuple]) -> list[list]:
    """Pool rows (as in ``POOL_SCHEMA``, by rising score) until the share of hits rises from pool to pool.

    A row without pairs adds its checks to the pool before it; the first one stays as it is.
    """
    pools: list[list] = []
    for low, high, pairs, hits, *checks in rows:
        if pools and not pairs:
            pools[-1][4:] = [a + b for a, b in zip(pools[-1][4:], checks)]
            continue
        while pools and pools[-1][2] and pools[-1][3] * pairs >= hits * pools[-1][2]:
            low, _, *before = pools.pop()
            pairs, hits, *checks = (a + b for a, b in zip(before, (pairs, hits, *checks)))
        pools.append([low, high, pairs, hits, *checks])
    return pools


def _pooled(rows: DataFrame, ranges: int) -> DataFrame:
    names = rows.columns

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pools = pool_falling_rates(row for batch in batches for row in batch.astype(object).itertuples(index=False, name=None))
        if pools:
            yield pd.DataFrame(pools, columns=names)

    return rows.repartitionByRange(ranges, "low").sortWithinPartitions("low").mapInPandas(pool, POOL_SCHEMA)


def calibrate(scored: DataFrame) -> DataFrame:
    """Levels of equal probability from rows of ``score``, ``hit`` and ``fitted``; rows not fitted are checks.

    One row per level, by rising score: level from 1, min_score and max_score of the fitted rows, their n_pairs,
    n_hits and probability, and check_pairs and check_hits from min_score up to the next level's. The first
    level takes all lower scores. Without fitted rows there are no levels.
    """
    fitted, hit = F.col("fitted"), F.col("hit")
    rows = scored.groupBy("score").agg(
        F.count_if(fitted).alias("pairs"), F.count_if(fitted & hit).alias("hits"),
        F.count_if(~fitted).alias("check_pairs"), F.count_if(~fitted & hit).alias("check_hits"))
    ranges = default_partitions(scored.sparkSession)
    rows = _pooled(rows.select(F.col("score").alias("low"), F.col("score").alias("high"), *rows.columns[1:]), ranges)
    while ranges > 1:
        ranges = -(-ranges // RANGES_AT_ONCE)
        rows = _pooled(rows, ranges)
    known = F.col("pairs") > 0
    level = F.greatest(F.count_if(known).over(Window.orderBy("low")), F.lit(1)).cast("int")  # one row per pool
    return rows.withColumn("level", level).groupBy("level").agg(
        F.min(F.when(known, F.col("low"))).alias("min_score"), F.max(F.when(known, F.col("high"))).alias("max_score"),
        F.sum("pairs").alias("n_pairs"), F.sum("hits").alias("n_hits"), (F.sum("hits") / F.sum("pairs")).alias("probability"),
        F.sum("check_pairs").alias("check_pairs"), F.sum("check_hits").alias("check_hits")).where("n_pairs > 0")
