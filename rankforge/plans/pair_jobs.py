"""Jobs over the judged-pair table: cleaning, splitting, profiling, text prep, writing.

Each job takes a session and a dataset folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.text import bigrams, full_text as full_text_col, tokens
from rankforge.operators import cleaning
from rankforge.operators.split import split_of, write_splits
from rankforge.plans.common import clean, raw_pairs
from rankforge.schema import PAIR_NAMES
from rankforge.session import apply_recommended_conf
from rankforge.sources.outputs import output_place, publish
from rankforge.sources.tables import read_pair_chunks, table_path

MAX_ROWS_PER_FILE = 100_000
GRADES = [0, 1, 2, 3, 4]


def clean_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean pair table (NaN as null, repeats collapsed, bad and conflicting rows set aside) and return it.

    The rejected rows go to a quarantine table beside it.
    """
    apply_recommended_conf(spark)
    return cleaning.publish_clean_pairs(raw_pairs(spark, folder), output_place(spark, folder, "clean-pairs"))[0]


def quarantine_pairs(spark: SparkSession, folder: str, max_chunks: int | None = None) -> DataFrame:
    """Distinct rejected rows with reason bad_grade or conflict.

    ``max_chunks`` looks only at the first files of a delivery, to judge it before it is read whole.
    """
    apply_recommended_conf(spark)
    return cleaning.quarantine_pairs(read_pair_chunks(spark, table_path(folder, "judged_pairs"), max_chunks))


def query_split(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the train, validation and test pairs, dealt by a seeded hash of query_id; returns each pair's split."""
    return write_splits(clean(spark, folder), output_place(spark, folder, "splits")).select("query_id", "doc_id", "split")


def split_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs, queries and pairs per grade in each split."""
    df = clean(spark, folder).withColumn("split", split_of(F.col("query_id")))
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("query_id").alias("n_queries"),
        *[F.count_if(F.col("relevance") == g).alias(f"n_grade{g}") for g in GRADES],
    )


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Number of clean pairs and distinct queries."""
    return clean(spark, folder).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("query_id").alias("n_queries")
    )


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clean pairs per relevance grade that occurs."""
    return (
        clean(spark, folder).groupBy("relevance").agg(F.count(F.lit(1)).alias("n_pairs"))
        .orderBy("relevance")
    )


def group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Graded documents per query, the group sizes a ranking learner needs."""
    return clean(spark, folder).groupBy("query_id").agg(F.count("relevance").alias("n_docs"))


def full_text(spark: SparkSession, folder: str) -> DataFrame:
    """Title, one space, body for every clean pair."""
    return clean(spark, folder).select("query_id", "doc_id", full_text_col().alias("full_text"))


def tokenize_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Query, title, body and full-text tokens of every clean pair."""
    df = clean(spark, folder).select(
        "query_id", "doc_id",
        tokens("query").alias("query_tokens"),
        tokens("doc_title").alias("title_tokens"),
        tokens("doc_body").alias("body_tokens"),
    )
    return df.withColumn("full_tokens", F.concat("title_tokens", "body_tokens"))


def query_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent token pairs of every distinct query text."""
    q = clean(spark, folder).select("query").distinct()
    return q.select("query", bigrams(tokens("query")).alias("bigrams"))


def write_pair_files(pairs: DataFrame, place: str, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Replace the dataset at ``place`` by the pairs, in Parquet files of at most ``max_rows`` rows; returns it."""
    return publish(pairs.select(*PAIR_NAMES), place, max_rows_per_file=max_rows)


def manifest(written: DataFrame) -> DataFrame:
    """One manifest row for a written pair dataset; files are counted from the scan's metadata."""
    n_files = written.select("_metadata.file_path").distinct().count()
    stats = written.agg(
        F.count(F.lit(1)).alias("num_pairs"),
        F.count_distinct("query_id").alias("num_queries"),
        F.count_distinct("doc_id").alias("num_docs"),
    )
    return stats.select(
        "num_pairs", "num_queries", "num_docs",
        F.lit(n_files).cast("long").alias("num_chunks"),
        F.array(*[F.lit(g) for g in GRADES]).alias("rel_labels"),
    )


def write_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean pairs in files of at most 100,000 rows and read the dataset back."""
    return write_pair_files(clean(spark, folder), output_place(spark, folder, "pairs"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean pairs, then record the dataset's manifest as JSON beside the files."""
    place = output_place(spark, folder, "pairs-with-manifest")
    found = manifest(write_pair_files(clean(spark, folder), place))
    found.coalesce(1).write.mode("overwrite").json(f"{place}/_manifest")
    return found


# Reference SQL (DuckDB) for the jobs above, over tables registered as views
# under their names. CLEAN_PAIRS_CTE defines ``clean`` for the others.
_DOUBLES = ["ctr", "dwell_time_sec", "skip_rate", "conversion_rate", "avg_position", "bookmark_rate"]
_RAW_SELECT = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _DOUBLES else c for c in PAIR_NAMES
)
PAIR_COLUMNS_SQL = ", ".join(PAIR_NAMES)
# Full Unicode lowercasing maps U+0130 to 'i' plus U+0307; DuckDB's lower() maps it
# to a plain 'i', so the reference SQL spells that one mapping out.
def lower_full_sql(expr: str) -> str:
    return f"lower(replace(coalesce({expr}, ''), '\u0130', 'i\u0307'))"


CLEAN_PAIRS_CTE = f"""
nan_free AS (SELECT {_RAW_SELECT} FROM judged_pairs),
distinct_rows AS (SELECT DISTINCT * FROM nan_free),
tagged AS (
  SELECT *,
         CASE WHEN relevance IS NULL OR relevance NOT BETWEEN 0 AND 4 THEN 'bad_grade'
              WHEN sum(CASE WHEN relevance BETWEEN 0 AND 4 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY query_id, doc_id) >= 2 THEN 'conflict'
              ELSE 'clean' END AS outcome
  FROM distinct_rows),
clean AS (SELECT {PAIR_COLUMNS_SQL} FROM tagged WHERE outcome = 'clean'),
tok AS (
  SELECT query_id, doc_id, query, relevance,
         regexp_extract_all({lower_full_sql("query")}, '[a-z0-9]+') AS qt,
         regexp_extract_all({lower_full_sql("doc_title")}, '[a-z0-9]+') AS tt,
         regexp_extract_all({lower_full_sql("doc_body")}, '[a-z0-9]+') AS bt
  FROM clean)"""

SPLIT_SQL_EXPR = (
    "CASE WHEN CAST(('0x' || substr(md5('42:' || query_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1 THEN 'test' "
    "WHEN CAST(('0x' || substr(md5('42:' || query_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2 THEN 'validation' "
    "ELSE 'train' END"
)

CLEAN_PAIRS_SQL = f"WITH {CLEAN_PAIRS_CTE} SELECT * FROM clean"
QUARANTINE_PAIRS_SQL = (
    f"WITH {CLEAN_PAIRS_CTE} SELECT {PAIR_COLUMNS_SQL}, outcome AS reason FROM tagged WHERE outcome <> 'clean'"
)
QUERY_SPLIT_SQL = f"WITH {CLEAN_PAIRS_CTE} SELECT query_id, doc_id, {SPLIT_SQL_EXPR} AS split FROM clean"
SPLIT_PROFILE_SQL = f"""WITH {CLEAN_PAIRS_CTE}, s AS (SELECT *, {SPLIT_SQL_EXPR} AS split FROM clean)
SELECT split, count(*)::BIGINT AS n_pairs, count(DISTINCT query_id)::BIGINT AS n_queries,
  {", ".join(f"count(*) FILTER (WHERE relevance = {g})::BIGINT AS n_grade{g}" for g in GRADES)}
FROM s GROUP BY split"""
DATASET_PROFILE_SQL = (
    f"WITH {CLEAN_PAIRS_CTE} SELECT count(*)::BIGINT AS n_pairs, count(DISTINCT query_id)::BIGINT AS n_queries "
    "FROM clean"
)
LABEL_DISTRIBUTION_SQL = (
    f"WITH {CLEAN_PAIRS_CTE} SELECT relevance, count(*)::BIGINT AS n_pairs FROM clean GROUP BY relevance"
)
GROUP_SIZES_SQL = (
    f"WITH {CLEAN_PAIRS_CTE} SELECT query_id, count(relevance)::BIGINT AS n_docs FROM clean GROUP BY query_id"
)
FULL_TEXT_SQL = (
    f"WITH {CLEAN_PAIRS_CTE} SELECT query_id, doc_id, "
    "coalesce(doc_title, '') || ' ' || coalesce(doc_body, '') AS full_text FROM clean"
)
TOKENIZE_FIELDS_SQL = (
    f"WITH {CLEAN_PAIRS_CTE} SELECT query_id, doc_id, qt AS query_tokens, tt AS title_tokens, "
    "bt AS body_tokens, list_concat(tt, bt) AS full_tokens FROM tok"
)
QUERY_BIGRAMS_SQL = f"""WITH {CLEAN_PAIRS_CTE},
q AS (SELECT DISTINCT query, regexp_extract_all({lower_full_sql("query")}, '[a-z0-9]+') AS t FROM clean)
SELECT query, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) AS bigrams FROM q"""
