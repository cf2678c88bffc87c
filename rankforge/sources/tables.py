"""Readers for the project's tables, always with a declared schema."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.schema import (
    CANDIDATE_SCHEMA, DOC_COLUMNS, NODE_SCHEMA, PAIR_SCHEMA, REQUEST_SCHEMA, RUN_SCHEMA,
)

SCHEMAS = {
    "judged_pairs": PAIR_SCHEMA,
    "rerank_requests": REQUEST_SCHEMA,
    "rerank_candidates": CANDIDATE_SCHEMA,
    "ranker_nodes": NODE_SCHEMA,
    "ranker_runs": RUN_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table or folder of chunks with the declared schema of ``name``.

    Only ``*.parquet`` files are read, so a JSON manifest or marker files in
    the same folder are skipped.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a dataset folder."""
    return read_parquet(spark, table_path(folder, name), name)


def read_pair_chunks(spark: SparkSession, folder: str, max_chunks: int | None = None) -> DataFrame:
    """Read judged pairs from a folder of Parquet chunks, optionally only the first ones by name.

    ``max_chunks`` is for quick trial runs on a slice of a delivery; listing
    file names happens on the driver and touches no data.
    """
    if max_chunks is None:
        return read_parquet(spark, folder, "judged_pairs")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        str(st.getPath().toString()) for st in fs.listStatus(hadoop_path)
        if st.getPath().getName().endswith(".parquet")
    )
    chosen = names[:max_chunks]
    if not chosen:
        return spark.createDataFrame([], PAIR_SCHEMA)
    return spark.read.schema(PAIR_SCHEMA).parquet(*chosen)


def _table_files(spark: SparkSession, folder: str, table: str) -> list[tuple]:
    """Change time, name and size of each of a table's files, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getModificationTime(), status.getPath().toString(), status.getLen()))
    return sorted(found)


def table_version(spark: SparkSession, folder: str, table: str) -> str:
    """A digest of the names, sizes and change times of a table's files; it differs once the data does."""
    return hashlib.sha256(repr(_table_files(spark, folder, table)).encode()).hexdigest()


def delivery_name(spark: SparkSession, folder: str, table: str) -> str:
    """A digest of a table's oldest file: it stays while files are added, and changes when the table is replaced."""
    return hashlib.sha256(repr(_table_files(spark, folder, table)[:1]).encode()).hexdigest()[:12]


def landing_place(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """The folder in which a table's files land and the pattern of their names: its own folder, or the dataset's for a single file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(folder, table), "*.parquet"
    return folder, f"{table}*.parquet"


def read_candidate_files(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Candidates from JSON files that each hold one request's array of candidate objects.

    Each file is one request: ``request_id`` is the name of its folder where folders are called
    ``request_id=...``, else the file name without its extension. ``position`` is the 0-based index of the object in the
    array, so input order survives (a plain JSON read would lose it). Fields
    follow the candidate schema; a missing field reads as null, which
    ``candidate_defaults`` then fills. ``received_at`` is the file's change time. A file is parsed whole by one task,
    and files are spread over tasks, so many requests read in parallel.
    """
    item = T.StructType([T.StructField(n, t, True) for n, t in DOC_COLUMNS]
                        + [T.StructField("note", T.StringType(), True)])
    files = spark.read.option("wholetext", True).option("pathGlobFilter", pattern).text(path)
    by_name = F.regexp_replace("_metadata.file_name", r"\.[^.]*$", "")
    items = files.select(
        (F.col("request_id").cast("string") if "request_id" in files.columns else by_name).alias("request_id"),
        F.posexplode(F.from_json("value", T.ArrayType(item))).alias("position", "c"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
    return items.select("request_id", F.col("position").cast("int"), "c.*", "received_at")
