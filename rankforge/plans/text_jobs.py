"""Jobs for corpus statistics, BM25 and the text-match features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.text import tokens
from rankforge.operators.corpus import CorpusStats, fit_corpus, weighted_terms
from rankforge.operators.features import KEY, text_match_features
from rankforge.operators.ranking import rank_within_groups
from rankforge.plans.common import all_pairs_model, clean, split_pairs, train_model
from rankforge.plans.pair_jobs import CLEAN_PAIRS_CTE, SPLIT_SQL_EXPR
from rankforge.session import scratch_path

SCORE_DIGITS = 9


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean token length of title, body and full text over all clean pairs."""
    s = all_pairs_model(spark, folder).stats
    rows = [("title", s.n_rows, s.avgdl_title), ("body", s.n_rows, s.avgdl_body),
            ("full", s.n_rows, s.avgdl_full)]
    return spark.createDataFrame(rows, "field string, n_rows bigint, avgdl double")


def bm25_field_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequencies and BM25 idf of every term in title, body and full text."""
    idf = all_pairs_model(spark, folder).stats.idf_table()
    return idf.select("term", "df_title", "df_body", "df_full", "idf_title", "idf_body", "idf_full")


def bm25_idf(spark: SparkSession, folder: str) -> DataFrame:
    """df and BM25 idf of every full-text term over all clean pairs."""
    idf = all_pairs_model(spark, folder).stats.idf_table()
    return idf.where(F.col("df_full") > 0).select("term", F.col("df_full").alias("df"),
                                                  F.col("idf_full").alias("idf"))


def tfidf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """df and smoothed TF-IDF idf of every full-text term over all clean pairs."""
    idf = all_pairs_model(spark, folder).stats.idf_table()
    return idf.where(F.col("df_full") > 0).select("term", F.col("df_full").alias("df"),
                                                  F.col("tfidf_idf").alias("idf"))


def feature_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary fitted on the clean train split, with every idf."""
    return train_model(spark, folder).stats.idf_table()


def feature_model_io(spark: SparkSession, folder: str) -> DataFrame:
    """Save the train-split statistics as tables, load them in a new session, return the vocabulary."""
    stats = train_model(spark, folder).stats
    path = scratch_path(spark, "feature-model")
    stats.save(path)
    loaded = CorpusStats.load(spark.newSession(), path)
    return loaded.with_scalars()


def bm25_score(spark: SparkSession, folder: str) -> DataFrame:
    """Full-text BM25 of every clean pair, statistics fitted on all clean pairs."""
    stats = all_pairs_model(spark, folder).stats
    feats = text_match_features(clean(spark, folder), stats, cosine=False)
    return feats.select(*KEY, F.col("bm25_full").alias("bm25_score"))


def bm25_features(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 against title, body and full text, each with its own field statistics."""
    stats = all_pairs_model(spark, folder).stats
    feats = text_match_features(clean(spark, folder), stats, cosine=False)
    return feats.select(*KEY, "bm25_title", "bm25_body", "bm25_full")


def graded_by_bm25(pairs: DataFrame, stats: CorpusStats) -> DataFrame:
    """Pairs with their rounded full-text BM25 and grade."""
    feats = text_match_features(pairs, stats, cosine=False).select(
        *KEY, F.round("bm25_full", SCORE_DIGITS).alias("bm25_score"))
    return feats.join(pairs.select(*KEY, "relevance"), KEY)


def rank_by_bm25(pairs: DataFrame, stats: CorpusStats) -> DataFrame:
    """Pairs with their rounded full-text BM25 and rank within the query (ties by doc_id)."""
    return rank_within_groups(
        graded_by_bm25(pairs, stats), ["query_id"], [F.col("bm25_score").desc(), F.col("doc_id").asc()]
    ).select(*KEY, "bm25_score", "relevance", "rank")


def bm25_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's clean pairs ranked by full-text BM25, best first."""
    return rank_by_bm25(clean(spark, folder), all_pairs_model(spark, folder).stats)


class BM25Baseline:
    """A standalone ranker: BM25 of the query against the full text."""

    def __init__(self, stats: CorpusStats | None = None):
        self.stats = stats

    def fit(self, pairs: DataFrame) -> "BM25Baseline":
        self.stats = fit_corpus(pairs)
        return self

    def predict_scores(self, pairs: DataFrame) -> DataFrame:
        feats = text_match_features(pairs, self.stats, cosine=False)
        return feats.select(*KEY, F.col("bm25_full").alias("bm25_score"))

    def rank(self, pairs: DataFrame) -> DataFrame:
        return rank_by_bm25(pairs, self.stats)


def bm25_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """BM25 fitted on the train split's full text, scoring the test pairs."""
    model = BM25Baseline(train_model(spark, folder).stats)
    return model.predict_scores(split_pairs(spark, folder, "test"))


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse TF-IDF vectors of every clean pair's query and full text (all-pairs idf)."""
    stats = all_pairs_model(spark, folder).stats
    terms = weighted_terms(stats.common_terms)
    sides = {"query": tokens("query"), "doc": F.concat(tokens("doc_title"), tokens("doc_body"))}
    listed = clean(spark, folder).select(*KEY, F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), toks.alias("toks")) for side, toks in sides.items()))).alias("s"))
    listed = listed.select(*KEY, "s.side", terms("s.toks").alias("terms"))

    def weighed(wanted: Callable[[Column], Column]) -> DataFrame:
        return listed.select(*KEY, "side", F.explode(F.filter("terms", wanted)).alias("t")).select(*KEY, "side", "t.*")

    found = weighed(lambda t: t["idf"].isNotNull()).select(*KEY, "side", "term", (F.col("share") * F.col("idf")).alias("weight"))
    if stats.common_terms.complete:
        return found
    # only rare terms are moved to the vocabulary
    rare = weighed(lambda t: t["idf"].isNull()).join(stats.idf_table().select("term", "tfidf_idf"), "term", "left")
    return found.unionByName(rare.select(*KEY, "side", "term", (F.col("share") * F.coalesce("tfidf_idf", F.lit(1.0))).alias("weight")))


def _text(spark: SparkSession, folder: str, cosine: bool) -> DataFrame:
    stats = all_pairs_model(spark, folder).stats
    return text_match_features(clean(spark, folder), stats, cosine=cosine)


def tfidf_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF cosine of query and full text for every clean pair."""
    return _text(spark, folder, True).select(*KEY, "tfidf_cosine")


def exact_match_frac(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct query terms present in the full text."""
    return _text(spark, folder, False).select(*KEY, "exact_match_frac")


def query_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of query bigrams found in the space-joined full-text tokens."""
    return _text(spark, folder, False).select(*KEY, "query_coverage")


def idf_weighted_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of smoothed idf over the query terms present in the full text."""
    return _text(spark, folder, False).select(*KEY, "idf_weighted_overlap")


def title_exact_match(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct query terms present in the title."""
    return _text(spark, folder, False).select(*KEY, "title_exact_match")


def text_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five text-match features of every clean pair."""
    return _text(spark, folder, True).select(
        *KEY, "tfidf_cosine", "exact_match_frac", "query_coverage", "idf_weighted_overlap",
        "title_exact_match")


# Reference SQL (DuckDB). ``tok`` (from CLEAN_PAIRS_CTE) holds each clean
# pair's query, title and body tokens; ``fit_rows`` are the rows statistics
# are fitted on.


def fit_cte(fit_filter: str) -> str:
    return f"""
fit_rows AS (SELECT * FROM tok WHERE {fit_filter}),
stats AS (
  SELECT count(*) AS n,
         coalesce(avg(len(tt)), 1e0) AS avg_t, coalesce(avg(len(bt)), 1e0) AS avg_b,
         coalesce(avg(len(tt) + len(bt)), 1e0) AS avg_f
  FROM fit_rows),
fit_terms AS (
  SELECT query_id, doc_id, term, max(in_t) AS in_t, max(in_b) AS in_b FROM (
    SELECT query_id, doc_id, unnest(tt) AS term, 1 AS in_t, 0 AS in_b FROM fit_rows
    UNION ALL SELECT query_id, doc_id, unnest(bt) AS term, 0 AS in_t, 1 AS in_b FROM fit_rows)
  GROUP BY query_id, doc_id, term),
vocab AS (
  SELECT term, sum(in_t)::BIGINT AS df_title, sum(in_b)::BIGINT AS df_body, count(*)::BIGINT AS df_full
  FROM fit_terms GROUP BY term),
idf AS (
  SELECT term, df_title, df_body, df_full,
    CASE WHEN df_title > 0 THEN ln((n - df_title + 0.5e0) / (df_title + 0.5e0) + 1e0) ELSE 0e0 END AS idf_title,
    CASE WHEN df_body > 0 THEN ln((n - df_body + 0.5e0) / (df_body + 0.5e0) + 1e0) ELSE 0e0 END AS idf_body,
    CASE WHEN df_full > 0 THEN ln((n - df_full + 0.5e0) / (df_full + 0.5e0) + 1e0) ELSE 0e0 END AS idf_full,
    ln((n + 1e0) / (df_full + 1e0)) + 1e0 AS tfidf_idf
  FROM vocab, stats)"""


def score_cte(score_filter: str, source: str = "tok") -> str:
    """Per scored row: BM25 x3 and the text-match features against the fitted ``idf``."""
    return f"""
rows AS (SELECT * FROM {source} WHERE {score_filter}),
q_terms AS (
  SELECT query_id, doc_id, term, count(*) AS qc FROM (
    SELECT query_id, doc_id, unnest(qt) AS term FROM rows) GROUP BY query_id, doc_id, term),
d_terms AS (
  SELECT query_id, doc_id, term, count(*) FILTER (WHERE f = 't') AS tf_t,
         count(*) FILTER (WHERE f = 'b') AS tf_b FROM (
    SELECT query_id, doc_id, 't' AS f, unnest(tt) AS term FROM rows
    UNION ALL SELECT query_id, doc_id, 'b' AS f, unnest(bt) AS term FROM rows)
  GROUP BY query_id, doc_id, term),
lens AS (
  SELECT query_id, doc_id, len(qt) AS ql, len(tt) AS dlt, len(bt) AS dlb,
         array_to_string(list_concat(tt, bt), ' ') AS joined,
         list_transform(range(1, len(qt)), lambda i: qt[i] || ' ' || qt[i + 1]) AS grams
  FROM rows),
per_term AS (
  SELECT q.query_id, q.doc_id, q.term, q.qc,
         coalesce(d.tf_t, 0) AS tf_t, coalesce(d.tf_b, 0) AS tf_b,
         coalesce(i.idf_title, 0e0) AS idf_title, coalesce(i.idf_body, 0e0) AS idf_body,
         coalesce(i.idf_full, 0e0) AS idf_full, coalesce(i.tfidf_idf, 1e0) AS tidf,
         l.ql, l.dlt, l.dlb
  FROM q_terms q
  JOIN lens l USING (query_id, doc_id)
  LEFT JOIN d_terms d USING (query_id, doc_id, term)
  LEFT JOIN idf i USING (term)),
q_side AS (
  SELECT query_id, doc_id,
    sum(CASE WHEN (SELECT avg_t FROM stats) = 0 THEN 0e0 ELSE idf_title * (tf_t * 2.5e0)
        / (tf_t + 1.5e0 * (0.25e0 + 0.75e0 * dlt / (SELECT avg_t FROM stats)) + 1e-9) END) AS bm25_title,
    sum(CASE WHEN (SELECT avg_b FROM stats) = 0 THEN 0e0 ELSE idf_body * (tf_b * 2.5e0)
        / (tf_b + 1.5e0 * (0.25e0 + 0.75e0 * dlb / (SELECT avg_b FROM stats)) + 1e-9) END) AS bm25_body,
    sum(CASE WHEN (SELECT avg_f FROM stats) = 0 THEN 0e0 ELSE idf_full * ((tf_t + tf_b) * 2.5e0)
        / ((tf_t + tf_b) + 1.5e0 * (0.25e0 + 0.75e0 * (dlt + dlb) / (SELECT avg_f FROM stats)) + 1e-9) END)
      AS bm25_full,
    count(*) AS n_q,
    count(*) FILTER (WHERE tf_t + tf_b > 0) AS common,
    count(*) FILTER (WHERE tf_t > 0) AS common_title,
    coalesce(sum(tidf) FILTER (WHERE tf_t + tf_b > 0), 0e0) AS overlap,
    coalesce(sum((qc / greatest(ql, 1)::DOUBLE * tidf) * ((tf_t + tf_b) / greatest(dlt + dlb, 1)::DOUBLE * tidf))
             FILTER (WHERE tf_t + tf_b > 0), 0e0) AS dot,
    sqrt(sum(pow(qc / greatest(ql, 1)::DOUBLE * tidf, 2))) AS qnorm
  FROM per_term GROUP BY query_id, doc_id),
d_norm AS (
  SELECT d.query_id, d.doc_id,
    sqrt(sum(pow((d.tf_t + d.tf_b) / greatest(l.dlt + l.dlb, 1)::DOUBLE * coalesce(i.tfidf_idf, 1e0), 2))) AS dnorm
  FROM d_terms d JOIN lens l USING (query_id, doc_id) LEFT JOIN idf i USING (term)
  GROUP BY d.query_id, d.doc_id),
feats AS (
  SELECT l.query_id, l.doc_id,
    coalesce(s.bm25_title, 0e0) AS bm25_title, coalesce(s.bm25_body, 0e0) AS bm25_body,
    coalesce(s.bm25_full, 0e0) AS bm25_full,
    CASE WHEN coalesce(s.common, 0) > 0 THEN s.dot / (s.qnorm * n.dnorm + 1e-9) ELSE 0e0 END AS tfidf_cosine,
    CASE WHEN coalesce(s.n_q, 0) > 0 THEN s.common / s.n_q ELSE 0e0 END AS exact_match_frac,
    CASE WHEN len(l.grams) > 0
         THEN len(list_filter(l.grams, lambda g: contains(l.joined, g))) / len(l.grams)
         WHEN coalesce(s.n_q, 0) > 0 THEN s.common / s.n_q ELSE 0e0 END AS query_coverage,
    coalesce(s.overlap, 0e0) AS idf_weighted_overlap,
    CASE WHEN coalesce(s.n_q, 0) > 0 THEN s.common_title / s.n_q ELSE 0e0 END AS title_exact_match
  FROM lens l LEFT JOIN q_side s USING (query_id, doc_id) LEFT JOIN d_norm n USING (query_id, doc_id))"""


_ALL = "true"
TRAIN_FILTER = f"{SPLIT_SQL_EXPR} = 'train'"
_TRAIN = TRAIN_FILTER
_TEST = f"{SPLIT_SQL_EXPR} = 'test'"
_WITH_ALL = f"WITH {CLEAN_PAIRS_CTE}, {fit_cte(_ALL)}"

CORPUS_STATS_SQL = f"""{_WITH_ALL}
SELECT 'title' AS field, n::BIGINT AS n_rows, avg_t AS avgdl FROM stats
UNION ALL SELECT 'body', n::BIGINT, avg_b FROM stats
UNION ALL SELECT 'full', n::BIGINT, avg_f FROM stats"""
BM25_IDF_SQL = f"{_WITH_ALL} SELECT term, df_full AS df, idf_full AS idf FROM idf WHERE df_full > 0"
BM25_FIELD_STATS_SQL = (
    f"{_WITH_ALL} SELECT term, df_title, df_body, df_full, idf_title, idf_body, idf_full FROM idf"
)
TFIDF_IDF_SQL = f"{_WITH_ALL} SELECT term, df_full AS df, tfidf_idf AS idf FROM idf WHERE df_full > 0"
FEATURE_FIT_SQL = f"WITH {CLEAN_PAIRS_CTE}, {fit_cte(_TRAIN)} SELECT * FROM idf"
FEATURE_MODEL_IO_SQL = f"""WITH {CLEAN_PAIRS_CTE}, {fit_cte(_TRAIN)}
SELECT term, df_title, df_body, df_full, n::BIGINT AS n_rows, avg_t AS avgdl_title, avg_b AS avgdl_body,
       avg_f AS avgdl_full FROM idf, stats"""
_FEATS_ALL = f"{_WITH_ALL}, {score_cte(_ALL)}"
# Text features of every clean pair with statistics fitted on the train split.
TRAIN_FIT_TEXT_FEATURES_CTE = f"{CLEAN_PAIRS_CTE}, {fit_cte(_TRAIN)}, {score_cte(_ALL)}"
# Text features of every clean pair with statistics fitted on all clean pairs.
ALL_PAIRS_TEXT_FEATURES_CTE = f"{CLEAN_PAIRS_CTE}, {fit_cte(_ALL)}, {score_cte(_ALL)}"
BM25_SCORE_SQL = f"{_FEATS_ALL} SELECT query_id, doc_id, bm25_full AS bm25_score FROM feats"
BM25_FEATURES_SQL = f"{_FEATS_ALL} SELECT query_id, doc_id, bm25_title, bm25_body, bm25_full FROM feats"
BM25_RANK_SQL = f"""{_FEATS_ALL}
SELECT f.query_id, f.doc_id, round(f.bm25_full, 9) AS bm25_score, c.relevance,
       row_number() OVER (PARTITION BY f.query_id ORDER BY round(f.bm25_full, 9) DESC, f.doc_id)::INT AS rank
FROM feats f JOIN clean c USING (query_id, doc_id)"""
BM25_BASELINE_SQL = f"""WITH {CLEAN_PAIRS_CTE}, {fit_cte(_TRAIN)}, {score_cte(_TEST)}
SELECT query_id, doc_id, bm25_full AS bm25_score FROM feats"""
TFIDF_COSINE_SQL = f"{_FEATS_ALL} SELECT query_id, doc_id, tfidf_cosine FROM feats"
EXACT_MATCH_FRAC_SQL = f"{_FEATS_ALL} SELECT query_id, doc_id, exact_match_frac FROM feats"
QUERY_COVERAGE_SQL = f"{_FEATS_ALL} SELECT query_id, doc_id, query_coverage FROM feats"
IDF_WEIGHTED_OVERLAP_SQL = f"{_FEATS_ALL} SELECT query_id, doc_id, idf_weighted_overlap FROM feats"
TITLE_EXACT_MATCH_SQL = f"{_FEATS_ALL} SELECT query_id, doc_id, title_exact_match FROM feats"
TEXT_FEATURES_SQL = f"""{_FEATS_ALL}
SELECT query_id, doc_id, tfidf_cosine, exact_match_frac, query_coverage, idf_weighted_overlap, title_exact_match
FROM feats"""
TFIDF_VECTORS_SQL = f"""{_FEATS_ALL}
SELECT q.query_id, q.doc_id, 'query' AS side, q.term,
       q.qc / greatest(l.ql, 1)::DOUBLE * coalesce(i.tfidf_idf, 1e0) AS weight
FROM q_terms q JOIN lens l USING (query_id, doc_id) LEFT JOIN idf i USING (term)
UNION ALL
SELECT d.query_id, d.doc_id, 'doc' AS side, d.term,
       (d.tf_t + d.tf_b) / greatest(l.dlt + l.dlb, 1)::DOUBLE * coalesce(i.tfidf_idf, 1e0) AS weight
FROM d_terms d JOIN lens l USING (query_id, doc_id) LEFT JOIN idf i USING (term)"""
