"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A lookup table of up to so many rows, each a key and a number, fits in every executor.
LOOKUP_ROWS = 1_000_000

# Settings that matter for every job: adaptive execution re-plans joins and
# splits skewed shuffle partitions at runtime; UTC keeps timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Settings fixed when the session starts. Skipping the Python call site of
# every Column call matters for the boosting loop, whose plan building is
# otherwise dominated by those round trips.
STATIC_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(builder: SparkSession.Builder | None = None) -> SparkSession.Builder:
    """A session builder carrying the static and runtime settings the jobs rely on."""
    b = builder or SparkSession.builder
    for key, value in {**STATIC_CONF, **RECOMMENDED_CONF}.items():
        b = b.config(key, value)
    return b


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs rely on (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext). Jobs that cut lineage or stage intermediate tables write
    under it, so that every executor can read what another one wrote. Only a
    local-mode session (one machine) without the setting gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="run-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/rankforge-{name}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    """Shuffle width used when a job has to pick one itself."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df, name: str) -> tuple:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage with one job (a reliable checkpoint would compute
    its input twice) and later scans prune columns. Returns the new
    DataFrame and the folder, which the caller may ``release`` when done.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def narrow_lookup(table: DataFrame, most: int = LOOKUP_ROWS) -> DataFrame:
    """A stored table of keys and numbers, sent to every executor if it has at most ``most`` rows.

    Spark's own threshold for that is low, and above it a join moves the other side too, with all its texts.
    """
    return F.broadcast(table) if table.count() <= most else table


def release(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``materialize`` created in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def release_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``materialize`` created in this run once the session's JVM ends."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(p)
