"""Seeded train / validation / test split that keeps each query whole.

The split of a query depends only on a hash of its id, so it is a filter
after the scan (no shuffle), and a query never changes split as data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.sources.outputs import publish


def _c(c):
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


SEED = 42
SPLITS = ("train", "validation", "test")
VAL_FRAC = 0.10
TEST_FRAC = 0.10


def split_unit(query_id: Column, seed: int = SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<query_id>') as a fraction of 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), query_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").cast("double") / F.lit(float(2 ** 32))


def split_of(query_id: Column | str = "query_id", seed: int = SEED,
             val_frac: float = VAL_FRAC, test_frac: float = TEST_FRAC) -> Column:
    """'test' below test_frac, 'validation' below the sum of both, else 'train'."""
    query_id = _c(query_id)
    u = split_unit(query_id, seed)
    return (
        F.when(u < test_frac, F.lit("test"))
        .when(u < test_frac + val_frac, F.lit("validation"))
        .otherwise(F.lit("train"))
    )


def with_split(pairs: DataFrame, seed: int = SEED, val_frac: float = VAL_FRAC,
               test_frac: float = TEST_FRAC) -> DataFrame:
    return pairs.withColumn("split", split_of(F.col("query_id"), seed, val_frac, test_frac))


def split_frame(pairs: DataFrame, name: str, seed: int = SEED, val_frac: float = VAL_FRAC,
                test_frac: float = TEST_FRAC) -> DataFrame:
    """Only the rows of one split."""
    return pairs.where(split_of(F.col("query_id"), seed, val_frac, test_frac) == name)


def write_splits(pairs: DataFrame, place: str, seed: int = SEED) -> DataFrame:
    """Replace the table at ``place`` by the pairs with their split, one folder for each; returns it."""
    return publish(with_split(pairs, seed), place, by="split", parts=SPLITS)
