"""Validation of delivered judged pairs.

Deliveries repeat chunks and sometimes re-judge a pair. Cleaning turns NaN
into null, collapses exact repeats, rejects rows with an impossible grade and
rejects every row of a (query_id, doc_id) key that still has two different
judgments, because nothing says which one is current. What survives has one
row per key and is the input of every other job.

Plan: a count per pair key, which moves keys but no texts, finds the keys that
came more than once. All other rows are judged where they lie. Only the rows of
repeated keys are moved: one aggregation collapses repeats (with a map-side
partial step, so a huge group of copies never lands in one task), then one
exchange on the pair key counts the valid judgments per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.schema import PAIR_DOUBLES, PAIR_NAMES
from rankforge.session import materialize, narrow_lookup, release_at_exit, scratch_path
from rankforge.sources.outputs import publish


def _c(c):
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


MIN_GRADE = 0
MAX_GRADE = 4
KEY = ["query_id", "doc_id"]
OUTCOMES = ("clean", "bad_grade", "conflict")
#: So many hashes of repeated keys, of four bytes each, are sent to every executor.
REPEATED_KEYS = 4_000_000


def nan_to_null(df: DataFrame, columns: list[str] = PAIR_DOUBLES) -> DataFrame:
    """Replace NaN by null in the given double columns."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def valid_grade(col: Column | str = "relevance") -> Column:
    """True when the grade is present and on the 0-4 scale."""
    col = _c(col)
    return col.isNotNull() & col.between(MIN_GRADE, MAX_GRADE)


def _tag_repeated(rows: DataFrame) -> DataFrame:
    """Distinct rows with their ``outcome``, where keys may come more than once."""
    rows = rows.distinct()
    valid = valid_grade()
    n_valid = F.sum(valid.cast("int")).over(Window.partitionBy(*KEY))
    outcome = (
        F.when(~valid, F.lit("bad_grade"))
        .when(n_valid >= 2, F.lit("conflict"))
        .otherwise(F.lit("clean"))
    )
    return rows.withColumn("outcome", outcome)


def tag_pairs(raw: DataFrame) -> DataFrame:
    """Distinct input rows with an ``outcome`` column: clean, bad_grade or conflict.

    Repeated keys are told by a short hash, written to the shared checkpoint folder and sent to every
    executor, so that the texts of all other rows stay where they are. A single row that shares a hash with
    them is judged along with them.
    """
    rows = nan_to_null(raw.select(*PAIR_NAMES))
    key_hash = F.hash(*KEY).alias("_key")
    repeated = raw.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key_hash).distinct()
    repeated, path = materialize(repeated, "repeated-keys")
    release_at_exit(raw.sparkSession, path)
    repeated = narrow_lookup(repeated, REPEATED_KEYS)
    hashed = rows.select("*", key_hash)
    single = hashed.join(repeated, "_key", "left_anti").select(*PAIR_NAMES)
    # grouping makes -0.0 the 0.0 that it equals; single rows follow suit
    single = single.withColumns({c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in PAIR_DOUBLES})
    single = single.withColumn("outcome", F.when(valid_grade(), F.lit("clean")).otherwise(F.lit("bad_grade")))
    return single.unionByName(_tag_repeated(hashed.join(repeated, "_key", "left_semi").select(*PAIR_NAMES)))


def clean_pairs(raw: DataFrame) -> DataFrame:
    """The clean pair table: one row per surviving key, all 19 columns unchanged."""
    return tag_pairs(raw).where(F.col("outcome") == "clean").select(*PAIR_NAMES)


def quarantine_pairs(raw: DataFrame) -> DataFrame:
    """Each distinct rejected row once, with its ``reason``."""
    tagged = tag_pairs(raw)
    return (
        tagged.where(F.col("outcome") != "clean")
        .select(*PAIR_NAMES, F.col("outcome").alias("reason"))
    )


def publish_clean_pairs(raw: DataFrame, place: str) -> tuple[DataFrame, DataFrame]:
    """Replace the clean table and the quarantine table at ``place``; returns both as written.

    Rows are cleaned once. Clean pairs and each reason of rejection lie in folders of their own.
    """
    tagged = publish(tag_pairs(raw), place, by="outcome", parts=OUTCOMES)
    clean = tagged.where(F.col("outcome") == "clean").select(*PAIR_NAMES)
    return clean, tagged.where(F.col("outcome") != "clean").select(*PAIR_NAMES, F.col("outcome").alias("reason"))


_STAGED: dict[tuple[str, str], str] = {}


def staged_clean_pairs(spark: SparkSession, raw: DataFrame, source_key: str) -> DataFrame:
    """Clean pairs written once per session to the shared checkpoint folder and read back.

    Jobs that take several passes over the clean pairs (size checks, fits,
    joins) read this Parquet copy instead of repeating the cleaning shuffles;
    column pruning then keeps each pass narrow.
    """
    key = (spark.sparkContext.applicationId, source_key)
    path = _STAGED.get(key)
    if path is None:
        path = scratch_path(spark, "clean-pairs")
        clean_pairs(raw).write.mode("overwrite").parquet(path)
        _STAGED[key] = path
    return spark.read.parquet(path)
