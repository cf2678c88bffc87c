"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankforge.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet where every executor can read it, and return the written table.

    This cuts the lineage, so losing an executor costs at most the step being run. The folder is
    new for each call and goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
