"""Fixed places for what jobs write, replaced as a whole by each run.

Outputs lie under the setting ``spark.rankforge.output.dir``, by default in the warehouse folder, in one folder
for each dataset. A table's new rows are written beside the old ones and take their place when all are there, so
a stopped run leaves the old table and two runs leave one. Models are kept in numbered versions; the
highest number is the one in service, and a version gets its number once it is complete.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "spark.rankforge.output.dir"
#: A table without a column to part it by lies in one part.
PART, WHOLE = "part", "all"


def output_place(spark: SparkSession, folder: str, name: str) -> str:
    """Where the output ``name`` of a dataset folder belongs; always the same."""
    root = spark.conf.get(OUTPUT_SETTING, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/rankforge"
    folder = folder.rstrip("/")
    return f"{root.rstrip('/')}/{folder.rpartition('/')[2]}-{hashlib.sha256(folder.encode()).hexdigest()[:8]}/{name}"


def publish(df: DataFrame, place: str, by: str | None = None, parts: tuple[str, ...] = (), max_rows_per_file: int = 0) -> DataFrame:
    """Replace the table at ``place`` by ``df`` and return the written table.

    With ``by``, each of the ``parts``, all values that the column may have, is a folder of its own.
    Spark keeps the new files apart until all are written, then swaps them in part by part.
    """
    if by is None:
        df, parts = df.withColumn(PART, F.lit(WHOLE)), (WHOLE,)
    column = by or PART
    rows = Observation()
    observed = df.observe(rows, *(F.count_if(F.col(column) == part).alias(part) for part in parts))
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_rows_per_file)
    writer.partitionBy(column).parquet(place)
    for part in parts:
        if not rows.get[part]:  # Spark replaces only parts that have new rows
            df.sparkSession.createDataFrame([], df.drop(column).schema).write.mode("overwrite").parquet(f"{place}/{column}={part}")
    return read_published(df.sparkSession, place, by)


def read_published(spark: SparkSession, place: str, by: str | None = None) -> DataFrame:
    """The table that ``publish`` wrote at ``place``."""
    table = spark.read.option("pathGlobFilter", "*.parquet").parquet(place)
    return table if by else table.drop(PART)


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def add_version(spark: SparkSession, place: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the latest version at ``place``; returns its path."""
    fresh = f"{place}/_unfinished-{uuid.uuid4().hex[:12]}"
    write(fresh)
    latest = latest_version(spark, place)
    path = f"{place}/{int(latest.rpartition('/')[2]) + 1 if latest else 1:08}"
    source, files = _file_system(spark, fresh)
    if not files.rename(source, spark._jvm.org.apache.hadoop.fs.Path(path)):
        raise RuntimeError(f"{path} could not be put in place")
    return path


def latest_version(spark: SparkSession, place: str) -> str | None:
    """The path of the latest complete version at ``place``; None without one."""
    path, files = _file_system(spark, place)
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    numbers = sorted(n for n in names if n.isdigit())
    return f"{place}/{numbers[-1]}" if numbers else None
