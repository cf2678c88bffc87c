"""Declared schemas, feature order and neutral defaults.

Every reader applies a declared schema instead of inferring one, so a
malformed file fails loudly and column types never drift between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a judged pair, in storage order.
PAIR_COLUMNS = [
    ("query_id", T.StringType()),
    ("doc_id", T.StringType()),
    ("query", T.StringType()),
    ("relevance", T.IntegerType()),
    ("doc_title", T.StringType()),
    ("doc_body", T.StringType()),
    ("doc_skills", T.StringType()),
    ("years_exp", T.IntegerType()),
    ("num_bullets", T.IntegerType()),
    ("company", T.StringType()),
    ("degree", T.StringType()),
    ("ctr", T.DoubleType()),
    ("dwell_time_sec", T.DoubleType()),
    ("skip_rate", T.DoubleType()),
    ("conversion_rate", T.DoubleType()),
    ("impressions", T.LongType()),
    ("clicks", T.LongType()),
    ("avg_position", T.DoubleType()),
    ("bookmark_rate", T.DoubleType()),
]
PAIR_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PAIR_COLUMNS])
PAIR_NAMES = [n for n, _ in PAIR_COLUMNS]
PAIR_DOUBLES = [n for n, t in PAIR_COLUMNS if isinstance(t, T.DoubleType)]

# Document and signal columns shared by pairs and live candidates.
DOC_COLUMNS = PAIR_COLUMNS[1:2] + PAIR_COLUMNS[4:]

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType(), True),
    T.StructField("query", T.StringType(), True),
    T.StructField("top_k", T.IntegerType(), True),
    T.StructField("submitted_at", T.TimestampType(), True),
    T.StructField("client", T.StringType(), True),
])

CANDIDATE_SCHEMA = T.StructType(
    [T.StructField("request_id", T.StringType(), True),
     T.StructField("position", T.IntegerType(), True)]
    + [T.StructField(n, t, True) for n, t in DOC_COLUMNS]
    + [T.StructField("note", T.StringType(), True),
       T.StructField("received_at", T.TimestampType(), True)]
)
CANDIDATE_NAMES = [f.name for f in CANDIDATE_SCHEMA.fields]

NODE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), True),
    T.StructField("tree", T.IntegerType(), True),
    T.StructField("node", T.IntegerType(), True),
    T.StructField("feature", T.StringType(), True),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("left", T.IntegerType(), True),
    T.StructField("right", T.IntegerType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("gain", T.DoubleType(), True),
])
NODE_NAMES = [f.name for f in NODE_SCHEMA.fields]

RUN_SCHEMA = T.StructType([
    T.StructField("run", T.StringType(), True),
    T.StructField("query_id", T.StringType(), True),
    T.StructField("doc_id", T.StringType(), True),
    T.StructField("score", T.DoubleType(), True),
])

# The 25 ranking features in model order.
BM25_FEATURES = ["bm25_title", "bm25_body", "bm25_full"]
TEXT_FEATURES = [
    "tfidf_cosine", "exact_match_frac", "query_coverage",
    "idf_weighted_overlap", "title_exact_match",
]
SIGNAL_FEATURES = [
    "ctr", "ctr_logodds", "dwell_time_sec", "log_dwell", "dwell_norm",
    "skip_rate", "conversion_rate", "bookmark_rate", "ctr_position_adj",
    "engagement_score", "log_clicks", "log_impressions", "avg_position",
]
QUALITY_FEATURES = ["log_doc_len", "years_exp_norm", "bullet_density", "skill_count"]
ALL_FEATURES = BM25_FEATURES + TEXT_FEATURES + SIGNAL_FEATURES + QUALITY_FEATURES

# Neutral values given to candidate fields that arrive empty at inference time.
CANDIDATE_DEFAULTS = {
    "doc_title": "", "doc_body": "", "doc_skills": "", "years_exp": 0,
    "num_bullets": 0, "company": "", "degree": "",
    "ctr": 0.05, "dwell_time_sec": 30.0, "skip_rate": 0.5,
    "conversion_rate": 0.05, "bookmark_rate": 0.01, "impressions": 100,
    "clicks": 5, "avg_position": 5.0,
}

METRIC_REPORT_COLUMNS = [
    "model", "k", "ndcg", "ndcg_std", "mean_ap", "mrr", "precision", "recall", "n_queries",
]
