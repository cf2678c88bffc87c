"""Exact duplicates against a digest index that outlives the job.

The index is a table (digest, keep_id) bucketed and sorted by digest. A delivery is reduced to one row
per digest, sort-merge anti-joined with the index, and what is new is appended. Only the delivery is
shuffled, and a rerun after a stop appends nothing twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm.scratch import stored
from rankforge.llm.skew import join_groups
from rankforge.session import release_at_exit, scratch_path

BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: str) -> F.Column:
    """SHA-256 of a text column (UTF-8, null as empty) after replacing each run of blanks by one space."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " "), 256)


@contextmanager
def single_delivery_index(docs: DataFrame) -> Iterator[DigestIndex]:
    """An empty index for documents that no earlier delivery can repeat."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, scratch_path(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString(), buckets)
    yield index
    index.forget()


class DigestIndex:
    """The digests kept so far under ``path``, each with the doc_id of the row that stays."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 200):
        """Opens the index, or makes an empty one. ``buckets`` holds for the index's whole life."""
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def forget(self) -> None:
        """Take the index, made in this run for a single delivery, out of the catalog; its files go when the session ends."""
        self.spark.sql(f"DROP TABLE {self.name}")
        release_at_exit(self.spark, self.path)

    def append(self, rows: DataFrame) -> None:
        """Add (digest, keep_id) rows, one sorted file for each bucket."""
        rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Mark the documents whose text ``index`` or an earlier row of ``docs`` already has, and extend the index.

    Reads ``doc_id`` and ``text``; other columns are ignored. Of equal texts the smallest doc_id stays,
    unless an earlier delivery has the text: then that delivery's row does.

    Returns one row per input row: doc_id, keep_id, group_size (equal texts in this delivery), kept,
    text_sha256. A null text counts as empty. A row without doc_id stays only if no other row has its
    text. Rows that repeat both doc_id and text are all marked alike. An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", F.unhex(text_digest("text")).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(groups.join(index.table(), "digest", "left_anti"))
    decided = groups.drop("keep_id").join(index.table(), "digest").withColumn("rows", F.col("group_size"))
    return join_groups(digests, stored(decided, "digest-groups"), "digest", "rows").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_first(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``deduplicate`` keeps.

    Of rows that repeat both doc_id and text one stays. Only the keys of what goes are sent to the documents.
    """
    digest = "digest"
    while digest in map(str.lower, docs.columns):
        digest += "_"
    marks = stored(deduplicate(docs, index).select(F.col("doc_id").alias("id"), "text_sha256", "kept"), "marks")
    rows = docs.withColumn(digest, text_digest("text"))

    def same(keys: DataFrame) -> F.Column:
        return rows["doc_id"].eqNullSafe(keys["id"]) & (rows[digest] == keys["text_sha256"])

    dropped = marks.where("not kept").select("id", "text_sha256").distinct()
    repeated = stored(marks.where("kept").groupBy("id", "text_sha256").count().where("count > 1").select("id", "text_sha256"), "repeated")
    if repeated.isEmpty():
        return rows.join(dropped, same(dropped), "left_anti").select(docs.columns)
    once = rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", digest])
    gone = dropped.union(repeated)
    return rows.join(gone, same(gone), "left_anti").union(once).select(docs.columns)
