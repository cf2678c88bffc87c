"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """(text, label) of at most ``rows_per_class`` labelled documents of each class, chosen by a hash of doc_id.

    ``labels`` has doc_id and label; null and other labels than 0 and 1 are left out. The chosen ids
    are at most twice ``rows_per_class`` rows, so they may be broadcast to the scan of the documents.
    """
    chosen = reduce(
        DataFrame.union,
        [
            labels.where(F.col("doc_id").isNotNull() & (F.col("label") == value))
            .select("doc_id", F.col("label").cast("int"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(rows_per_class)
            for value in (0, 1)
        ],
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
