"""Pipeline from crawled documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and reread as
the next stage's documents. All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm.contamination import without_leaks
from rankforge.llm.exact_duplicates import keep_first, single_delivery_index
from rankforge.llm.near_duplicates import near_duplicates
from rankforge.llm.packing import pack
from rankforge.llm.scratch import stored
from rankforge.llm.toxicity import toxicity_score, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that score as toxic, by a model trained on the folder's labels.

    Each row is judged by its own text; a null text counts as empty.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return docs.where(toxicity_score(train_toxicity_model(docs, labels))("text") < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those whose texts are the same but for blanks.

    All empty and null texts are the same; of repeated rows one stays.
    """
    with single_delivery_index(docs) as index:
        return keep_first(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are alike by 80 % or more.

    Where rows share a doc_id, each is judged by its own text. Texts without words, and rows without
    doc_id, resemble nothing and stay.
    """
    key = F.col("doc_id")
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        key = F.when(key.isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    name = "dropped"
    while name in map(str.lower, docs.columns):
        name += "_"
    dropped = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, key == F.col(name), "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the folder's benchmark, whole or edited.

    Each row is judged by its own text; empty and null texts stay.
    """
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into training sequences of power-of-two length; an empty or null text gives one token."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
